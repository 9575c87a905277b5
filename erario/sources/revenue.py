"""Validated reads of the loaded revenue sheet.

The sheet holds one row per entity, month and load.  Validation keeps rows
with a real month (1-12) and an entity known to the registry; every other row
goes to a reject table with its reason, so each input row is accounted for
exactly once.  The state name is taken from the registry: the sheet's own
text varies in case, accents and spacing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.periods import month_from_parts
from erario.operators.columns import require_columns
from erario.schema import MEASURES, REQUIRED_SHEET_COLUMNS


def valid_month(mo: Column | str = "mo") -> Column:
    mo = F.col(mo) if isinstance(mo, str) else mo
    return F.coalesce(mo.between(1, 12), F.lit(False))


def period_after(after: dt.date | None) -> Column:
    """Rows whose month is strictly after ``after``.

    The year bound is redundant with the month bound but lets Parquet skip
    row groups and partitions on ``yr``; a bound on the derived month alone
    prunes nothing.
    """
    if after is None:
        return F.lit(True)
    month = month_from_parts("yr", "mo")
    return (F.col("yr") >= after.year) & (month > F.lit(after))


def checked_sheet(sheet: DataFrame) -> DataFrame:
    """The sheet, after checking that every required column is present."""
    return require_columns(sheet, REQUIRED_SHEET_COLUMNS, "revenue sheet")


def registry(entities: DataFrame) -> DataFrame:
    """``entity_id -> state`` from the entity registry."""
    return entities.select("entity_id", F.col("state").alias("_registry_state"))


def scan_revenue(sheet: DataFrame, entities: DataFrame) -> DataFrame:
    """Valid sheet rows (repeats kept) with the registry state and a month date."""
    sheet = checked_sheet(sheet)
    rows = sheet.filter(valid_month()).join(registry(entities), "entity_id", "inner")
    return rows.select(
        "entity_id",
        F.col("_registry_state").alias("state"),
        month_from_parts("yr", "mo").alias("period"),
        *MEASURES,
        "loaded_at",
    )


def revenue_rejects(sheet: DataFrame, entities: DataFrame) -> DataFrame:
    """Sheet rows that fail validation, copied whole with a ``reason``.

    ``bad_month`` when the month is outside 1-12, otherwise ``unknown_entity``
    when the registry lacks the entity.
    """
    sheet = checked_sheet(sheet)
    known = entities.select("entity_id").distinct().withColumn("_known", F.lit(True))
    flagged = sheet.join(known, "entity_id", "left")
    reason = F.when(~valid_month(), F.lit("bad_month")).when(F.col("_known").isNull(), F.lit("unknown_entity"))
    return flagged.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(*sheet.columns, "reason")
