"""Reporting spans, gaps and evenly spaced calendars of monthly series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def period_extent(panel: DataFrame, by: Sequence[str], period: str = "period") -> DataFrame:
    """First and last period and the number of rows per series."""
    return panel.groupBy(*by).agg(
        F.min(period).alias("first_period"),
        F.max(period).alias("last_period"),
        F.count(F.lit(1)).alias("n_months"),
    )


def missing_months(panel: DataFrame, by: Sequence[str], period: str = "period") -> DataFrame:
    """Calendar months absent inside each series' span, with their neighbours.

    Only the gaps are expanded (from each row to the next present one), so the
    work is proportional to the rows plus the missing months.
    """
    w = Window.partitionBy(*by).orderBy(period)
    nxt = panel.select(*by, F.col(period).alias("prev_period"), F.lead(period).over(w).alias("next_period"))
    gaps = nxt.filter(F.add_months("prev_period", 1) < F.col("next_period"))
    months = F.sequence(
        F.add_months("prev_period", 1), F.add_months("next_period", -1), F.expr("INTERVAL 1 MONTH")
    )
    return gaps.select(*by, F.explode(months).alias(period), "prev_period", "next_period")


def _month_number(c: str):
    return F.year(c) * 12 + F.month(c)


def period_calendar(panel: DataFrame, by: Sequence[str], step_months: int, period: str = "period") -> DataFrame:
    """Periods ``first + k * step`` up to the last period of each series, flagged if present.

    Each present row expands to the calendar periods from itself up to the
    next present row (itself only for the last), so the series is read once
    and the work is proportional to its rows plus the calendar periods.
    """
    if step_months < 1:
        raise ValueError("step_months must be at least 1")
    series = Window.partitionBy(*by)
    rows = panel.select(
        *by,
        F.col(period).alias("_at"),
        F.min(period).over(series).alias("_first"),
        F.lead(period).over(series.orderBy(period)).alias("_next"),
    )
    offset = _month_number("_at") - _month_number("_first")
    first_step = F.floor((offset + F.lit(step_months - 1)) / F.lit(step_months)).cast("int") * F.lit(step_months)
    start = F.add_months("_first", first_step)
    end = F.coalesce(F.add_months("_next", -1), F.col("_at"))
    steps = F.when(start <= end, F.sequence(start, end, F.make_ym_interval(F.lit(0), F.lit(step_months))))
    cal = rows.select(*by, "_at", F.explode(steps).alias(period))
    return cal.select(*by, period, (F.col(period) == F.col("_at")).alias("present"))
