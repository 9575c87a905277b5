"""Data-quality reports over the loaded sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.periods import month_from_label, month_from_parts
from erario.functions.text import fold_name


def month_label_check(sheet: DataFrame) -> DataFrame:
    """Each distinct period label against the sheet's year and month columns."""
    distinct = sheet.select("co_periodo", "yr", "mo").distinct()
    label = month_from_label("co_periodo")
    parts = month_from_parts("yr", "mo")
    return distinct.select(
        "co_periodo",
        "yr",
        "mo",
        label.alias("label_period"),
        parts.alias("part_period"),
        F.coalesce(label == parts, F.lit(False)).alias("agrees"),
    )


def state_name_check(sheet: DataFrame, entities: DataFrame) -> DataFrame:
    """Map each spelling of a state name to the registry state and count disagreeing rows.

    Rows are first counted per spelling, code and entity (map-side combined),
    so the joins see only distinct combinations, and the sheet is read once.  Spellings match a registry
    state after trimming, collapsing spaces and ignoring case and accents.
    """
    counted = sheet.groupBy("state", "id_uf", "entity_id").agg(F.count(F.lit(1)).alias("_rows"))
    registry = entities.select("entity_id", F.col("state").alias("_entity_state"))
    canon = entities.select(F.col("state").alias("canonical")).distinct()
    with_entity = counted.join(registry, "entity_id", "left")
    rows = with_entity.join(canon, fold_name(with_entity["state"]) == fold_name(canon["canonical"]), "left")
    mismatch = (
        F.col("_entity_state").isNull()
        | F.col("canonical").isNull()
        | (F.col("_entity_state") != F.col("canonical"))
    )
    return rows.groupBy("state", "id_uf").agg(
        F.max("canonical").alias("canonical"),
        F.sum("_rows").alias("n_rows"),
        F.coalesce(F.sum(F.when(mismatch, F.col("_rows"))), F.lit(0)).cast("bigint").alias("n_mismatch"),
    )
