"""Checked column selection, dropping and renaming, and one function over many columns.

Spark silently ignores dropping or renaming a column that is not there; a
misspelt measure would then pass unnoticed.  These helpers raise instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """A required column is absent from the input."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or raise if any of ``columns`` is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Drop columns that must exist."""
    require_columns(df, columns)
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename ``old -> new`` for columns that must exist."""
    require_columns(df, mapping.keys())
    return df.withColumnsRenamed(mapping)


def column_range(df: DataFrame, first: str, last: str) -> list[str]:
    """Inclusive run of column names from ``first`` to ``last``, in either direction."""
    cols = df.columns
    require_columns(df, [first, last])
    i, j = cols.index(first), cols.index(last)
    return cols[i : j + 1] if i <= j else cols[j : i + 1][::-1]


def select_range(df: DataFrame, keys: Sequence[str], first: str, last: str) -> DataFrame:
    """Keep ``keys`` followed by the inclusive column run ``first..last``."""
    return df.select(*keys, *[c for c in column_range(df, first, last) if c not in keys])


def select_except_range(df: DataFrame, first: str, last: str) -> DataFrame:
    """Every column except the inclusive run ``first..last`` (given in either direction)."""
    dropped = set(column_range(df, first, last))
    return df.select(*[c for c in df.columns if c not in dropped])


def select_except_positions(df: DataFrame, keys: Sequence[str], positions: Iterable[int]) -> DataFrame:
    """``keys`` followed by the other columns, leaving out 1-based ``positions`` among those others.

    Positions count the non-key columns only, so with ``keys = ["entity_id"]``
    position 1 is the first column after the keys are set aside.
    """
    require_columns(df, keys)
    others = [c for c in df.columns if c not in keys]
    skip = set(positions)
    bad = [p for p in skip if not 1 <= p <= len(others)]
    if bad:
        raise IndexError(f"column positions out of range 1..{len(others)}: {sorted(bad)}")
    return df.select(*keys, *[c for i, c in enumerate(others, start=1) if i not in skip])


def map_columns(df: DataFrame, columns: Sequence[str], f: Callable[[Column], Column]) -> DataFrame:
    """Replace each of ``columns`` by ``f`` applied to it, in one projection."""
    require_columns(df, columns)
    return df.withColumns({c: f(F.col(c)) for c in columns})


def aggregate_columns(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], f: Callable[[Column], Column]
) -> DataFrame:
    """One row per ``by`` group with the aggregate ``f`` of each of ``columns``, under its own name."""
    require_columns(df, [*by, *columns])
    return df.groupBy(*by).agg(*[f(F.col(c)).alias(c) for c in columns])
