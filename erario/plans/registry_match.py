"""Finding the registered entity that another source's misspelt name means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.operators.similar_names import fold_letters, nearest_names


def match_entity_names(entries: DataFrame, entities: DataFrame) -> DataFrame:
    """Each entry ``(entry_id, uf, entry_name)`` with the registered entity of its state that it means.

    Case, accents and extra spaces don't matter.  ``distance`` is the number of typing errors
    to the nearest registered name, null above two; ``n_nearest`` counts the entities that
    near.  Only a single nearest entity is a match: a tie is left open.  Entries without a
    state or a name match nothing, and repeated entries each keep their row.
    """
    asked = entries.select("entry_id", "uf", "entry_name", fold_letters(F.col("entry_name")).alias("_name"))
    known = entities.select("entity_id", "uf", fold_letters(F.col("name")).alias("_name"))
    found = nearest_names(asked, known, "uf", "_name", "entity_id")
    return asked.join(found, ["uf", "_name"], "left").select(
        "entry_id", "uf", "entry_name", F.col("matched").alias("matched_id"), "distance", F.coalesce("n_nearest", F.lit(0)).alias("n_nearest")
    )
