"""Resolving repeated and revised loads into current versions.

A load is identified by ``loaded_at``.  Exact repeats of a load collapse into
one version; among versions of a key the latest wins.  Both steps are
aggregations, so Spark combines repeats map-side before anything is shuffled:
a key (or a group of copies) holding a large share of all rows never lands
whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def load_versions(rows: DataFrame, key: Sequence[str], values: Sequence[str], version: str = "loaded_at") -> DataFrame:
    """One row per ``(key, version)``.

    Rows of one load are repeats; should they differ, each column takes its
    greatest non-null value among them, so the result does not depend on row
    order.
    """
    return rows.groupBy(*key, version).agg(*[F.max(c).alias(c) for c in values])


def latest_versions(
    versions: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
    version: str = "loaded_at",
    cluster_by: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key carrying the latest version's values and ``n_versions``.

    ``versions`` must already hold one row per ``(key, version)`` (see
    :func:`load_versions`).  With ``cluster_by`` the versions are
    hash-partitioned on those columns first, so later per-entity windows and
    aggregates reuse the partitioning instead of shuffling again.
    """
    if cluster_by:
        versions = versions.repartition(*cluster_by)
    latest = F.max(F.struct(version, *values)).alias("_l")
    return versions.groupBy(*key).agg(latest, F.count(F.lit(1)).cast("int").alias("n_versions")).select(
        *key, *[F.col(f"_l.{c}").alias(c) for c in values], F.col(f"_l.{version}").alias(version), "n_versions"
    )


def latest_rows(
    rows: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
    version: str = "loaded_at",
    also_as_of: dt.datetime | None = None,
) -> DataFrame:
    """One row per key with the latest version's values, in a single aggregation.

    Structs compare field by field with nulls lowest, so the maximum of
    ``(version, value)`` is a column's greatest non-null value in the latest
    load: the same row :func:`load_versions` followed by
    :func:`latest_versions` keeps.  Repeats and older versions of a key are
    combined map-side, so only one row per key and map task is shuffled.

    With ``also_as_of`` the columns ``was_<name>`` hold the version and values that were
    the latest at that earlier time; they are null for a key that had none yet.  Each load
    counts on one side of that time only, so most keys take no more room than without it.
    """
    if also_as_of is None:
        return rows.groupBy(*key).agg(*latest_values(values, version), F.max(version).alias(version))
    later = F.coalesce(F.col(version) > F.lit(also_as_of), F.lit(False))
    found = [F.max(version).alias(version), F.max(F.when(~later, F.col(version))).alias(f"was_{version}")]
    for c in values:
        was, now = (F.max(F.when(side, F.struct(version, c))) for side in (~later, later))
        found += [F.coalesce(now, was)[c].alias(c), was[c].alias(f"was_{c}")]
    return rows.groupBy(*key).agg(*found)


def latest_values(values: Sequence[str], version: str = "loaded_at") -> list[Column]:
    """Aggregates giving each column's greatest non-null value in the group's latest version."""
    return [F.max(F.struct(version, c))[c].alias(c) for c in values]


def version_summary(versions: DataFrame, key: Sequence[str], value: str, version: str = "loaded_at") -> DataFrame:
    """Per key: number of versions, first and last load and ``value`` in each."""
    return versions.groupBy(*key).agg(
        F.count(F.lit(1)).cast("int").alias("n_versions"),
        F.min(version).alias("first_loaded_at"),
        F.max(version).alias("last_loaded_at"),
        F.min_by(value, version).alias(f"{value}_first"),
        F.max_by(value, version).alias(f"{value}_last"),
    )
