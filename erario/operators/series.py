"""Per-series operators: previous-row change, rebasing and stacking.

Series are partitioned by their entity columns and ordered by period.  After
versions are resolved an entity holds at most one row per month, so a series
partition is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.numeric import ratio, relative_change


def _series_window(by: Sequence[str]) -> Window:
    return Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))


def previous_change(df: DataFrame, by: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """Replace each column by its relative change from the previous row of its series.

    The previous row is the previous one present, even across a calendar gap;
    the first row of a series is null.
    """
    w = _series_window(by).orderBy(order)
    return df.withColumns({c: relative_change(F.col(c), F.lag(c).over(w)) for c in columns})


def rebase_to_first(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    columns: Sequence[str],
    base_name: str | None = None,
) -> DataFrame:
    """Divide each column by its value in the series' earliest row, as double.

    A null or zero base nulls the whole series.  ``base_name`` (optional) adds
    the earliest ``order`` value as a column.
    """
    w = _series_window(by)
    out = df.withColumns({c: ratio(F.col(c), F.min_by(c, order).over(w)) for c in columns})
    if base_name:
        out = out.withColumn(base_name, F.min(order).over(w))
    return out


def stack_bounds(parts: Sequence[Column], result_type: str = "decimal(38,2)") -> list[tuple[Column, Column]]:
    """Lower and upper bar bounds of stacked parts, computed within one row.

    Parts stack in the given order; non-negative values grow upward from 0 and
    negative ones downward from 0, each sign on its own.  A null part has null
    bounds and adds nothing to the others.
    """
    bounds = []
    up = F.lit(0).cast(result_type)
    down = F.lit(0).cast(result_type)
    for p in parts:
        p = p.cast(result_type)
        low = F.when(p >= 0, up).when(p < 0, down + p)
        high = F.when(p >= 0, up + p).when(p < 0, down)
        bounds.append((low.cast(result_type), high.cast(result_type)))
        up = (up + F.when(p > 0, p).otherwise(F.lit(0))).cast(result_type)
        down = (down + F.when(p < 0, p).otherwise(F.lit(0))).cast(result_type)
    return bounds
