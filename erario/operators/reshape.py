"""Wide <-> long reshaping with explicit category order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def category_order(c: Column | str, levels: Sequence[str]) -> Column:
    """1-based position of ``c`` in ``levels``; null for a value outside them."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.array_position(F.array(*[F.lit(v) for v in levels]), c), F.lit(0)).cast("int")


def unpivot_measures(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    name: str,
    value: str,
    order: str | None = None,
    value_type: T.DataType | None = None,
) -> DataFrame:
    """Turn ``columns`` into ``(name, value)`` rows, keeping null values.

    ``order`` (optional) receives the 1-based position of the column in
    ``columns``.  Measures of different types are cast to ``value_type`` (or
    left to Spark's widening when not given).
    """
    src = df
    if value_type is not None:
        src = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in columns])
    out = src.unpivot(list(ids), list(columns), name, value)
    if order:
        out = out.withColumn(order, category_order(name, columns))
    return out


def unpivot_except(df: DataFrame, ids: Sequence[str], name: str, value: str) -> DataFrame:
    """Unpivot every column not in ``ids``; the ``ids`` (a carried total, say) repeat on each row."""
    return df.unpivot(list(ids), [c for c in df.columns if c not in ids], name, value)


def pivot_unique(
    df: DataFrame,
    ids: Sequence[str],
    name: str,
    value: str,
    levels: Sequence[str],
) -> DataFrame:
    """Long to wide: one column per level holding the single matching value.

    Absent cells are null.  Two rows for one cell fail the job: cells are
    never combined.
    """
    aggs = []
    for level in levels:
        hit = F.col(name) == F.lit(level)
        n = F.count(F.when(hit, F.lit(1)))
        cell = F.max(F.when(hit, F.col(value)))
        aggs.append(
            F.when(n > 1, F.raise_error(F.lit(f"duplicate cell for {level}")).cast(df.schema[value].dataType))
            .otherwise(cell)
            .alias(level)
        )
    return df.groupBy(*ids).agg(*aggs)


def unpivot_rows(df: DataFrame, ids: Sequence[str], rows: Sequence[dict[str, Column]]) -> DataFrame:
    """Unpivot into several value columns at once.

    Each entry of ``rows`` maps output column names to expressions over one
    input row; every input row yields ``len(rows)`` output rows in that order.
    """
    structs = [F.struct(*[expr.alias(name) for name, expr in row.items()]) for row in rows]
    return df.select(*ids, F.inline(F.array(*structs)))
