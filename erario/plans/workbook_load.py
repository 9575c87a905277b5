"""Bringing workbook exports into the current revenue table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.periods import month_from_parts
from erario.schema import KEY, MEASURES
from erario.sources.revenue import registry


def load_workbooks(parsed: DataFrame, current: DataFrame, entities: DataFrame) -> DataFrame:
    """The newest row per entity-month over workbooks and sheet, taken whole.

    A workbook counts as a load made at the start of its snapshot day.  The
    sheet wins at equal times; among workbooks the latest snapshot wins, then
    the greatest file, then the first line.  ``file_id`` is null on rows of
    the sheet.  One aggregation picks all winners, map-side first.
    """
    valid = parsed.filter(F.col("yr").between(1, 9999) & F.col("mo").between(1, 12))
    exported = valid.select(
        "entity_id", month_from_parts("yr", "mo").alias("period"), *MEASURES,
        F.col("snapshot").cast("timestamp").alias("loaded_at"), "file_id", (-F.col("line_no")).alias("_line"),
    )
    loaded = current.select(
        *KEY, *MEASURES, "loaded_at", F.lit(None).cast("bigint").alias("file_id"), F.lit(0).alias("_line")
    )
    row = F.struct(*MEASURES, "loaded_at", "file_id")
    rank = F.struct("loaded_at", F.col("file_id").isNull(), "file_id", "_line")
    newest = loaded.unionByName(exported).groupBy(*KEY).agg(F.max_by(row, rank).alias("_w"))
    return newest.join(registry(entities), "entity_id", "inner").select(
        "entity_id", F.col("_registry_state").alias("state"), "period", "_w.*"
    )
