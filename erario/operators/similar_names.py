"""Joining names that differ by a few typing errors.

Comparing every name with every other grows with the square of the table.  Instead each
name is listed under all texts left after deleting up to two of its characters: two names
at most two edits apart share one of them, so an ordinary join finds all pairs worth
comparing.  Names that merely begin alike share none, so a common prefix costs nothing.
A name of n characters has about n*n/2 such texts.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names further apart don't match.
MOST_EDITS = 2


def fold_letters(name: Column) -> Column:
    """``name`` without accents, in upper case, trimmed and with single spaces."""

    @F.arrow_udf("string")
    def plain(names: pa.Array) -> pa.Array:
        letters = pc.replace_substring_regex(pc.utf8_normalize(names, form="NFD"), r"\p{M}", "")
        return pc.utf8_upper(pc.utf8_normalize(letters, form="NFC"))

    return F.trim(F.regexp_replace(plain(name), " +", " "))


def _shortened(name: str) -> Column:
    """Hashes of all texts that deleting none, one or two characters of ``name`` leaves."""
    # Position 0 stands for no character.
    return F.expr(
        f"""array_distinct(flatten(transform(sequence(0, length({name})), i -> transform(sequence(i, length({name})), j ->
            xxhash64(concat(substring({name}, 1, i - 1), substring({name}, i + 1, j - i - 1), substring({name}, j + 1)))))))"""
    )


def nearest_names(entries: DataFrame, registry: DataFrame, group: str, name: str, entity: str) -> DataFrame:
    """``(group, name, distance, n_nearest, matched)`` per different entry with a registered name at most two edits away.

    Names are compared within their ``group`` only.  ``distance`` is the least number of
    characters to insert, delete or replace, ``n_nearest`` counts the entities at that
    distance and ``matched`` is the entity if there is just one.
    """
    known = registry.groupBy(F.col(group).alias("_g"), F.col(name).alias("_known"))
    known = known.agg(F.count(F.lit(1)).alias("_n"), F.min(entity).alias("_id"))
    known = known.withColumn("_key", F.explode(_shortened("_known")))
    asked = entries.select(group, name).distinct().withColumn("_key", F.explode(_shortened(name)))
    pairs = asked.join(known.withColumnRenamed("_g", group), [group, "_key"]).select(group, name, "_known", "_n", "_id").distinct()
    near = pairs.withColumn("distance", F.levenshtein(name, "_known", MOST_EDITS)).where("distance >= 0")
    counted = near.groupBy(group, name, "distance").agg(F.sum("_n").alias("n_nearest"), F.min("_id").alias("_id"))
    best = counted.groupBy(group, name).agg(F.min(F.struct("distance", "n_nearest", "_id")).alias("_b"))
    return best.select(
        group, name, "_b.distance", "_b.n_nearest", F.when(F.col("_b.n_nearest") == 1, F.col("_b._id")).alias("matched")
    )
