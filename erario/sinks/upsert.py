"""The current revenue table, brought up to date with each set of new loads.

The stored table keeps every load of an entity-month, by year, and only grows.  Reading it
resolves the loads: the newest wins, an older one changes no amount, and a load stored
twice counts once, whatever the order of arrival.  That takes one aggregation, which
combines the loads of an entity-month before they are shuffled.

The table stores nothing of the entity registry; it is joined on reading, so a renamed
state or a removed entity shows at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.operators.versions import latest_rows, latest_versions, load_versions
from erario.schema import KEY, MEASURES
from erario.sinks.appended import append_rows, read_rows
from erario.sources.revenue import registry

LOADS = f"entity_id bigint, period date, loaded_at timestamp, {', '.join(f'{c} decimal(22,2)' for c in MEASURES)}, yr int"


def unseen_loads(spark: SparkSession, folder: str, versions: DataFrame) -> DataFrame:
    """The rows of ``versions`` that the table lacks or holds with other amounts."""
    stored = read_rows(spark, folder, LOADS)
    same = [versions[c] == stored[c] for c in KEY] + [versions[c].eqNullSafe(stored[c]) for c in ("loaded_at", *MEASURES)]
    return versions.join(stored, same, "left_anti")


def add_loads(folder: str, loads: DataFrame) -> None:
    """Add loads of entity-months; rows may repeat."""
    append_rows(loads.select(*KEY, "loaded_at", *MEASURES, F.year("period").alias("yr")), folder, "yr")


def _stored_loads(spark: SparkSession, folder: str, years: Sequence[int] | None) -> DataFrame:
    loads = read_rows(spark, folder, LOADS)
    return loads if years is None else loads.filter(F.col("yr").isin(list(years)))


def read_current(spark: SparkSession, folder: str, entities: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """The latest load of every registered entity's months (of ``years``), with the registry's state."""
    latest = latest_versions(load_versions(_stored_loads(spark, folder, years), KEY, MEASURES), KEY, MEASURES)
    return latest.join(registry(entities), "entity_id").select(
        "entity_id", F.col("_registry_state").alias("state"), "period", *MEASURES, "loaded_at", "n_versions"
    )


def read_amounts(
    spark: SparkSession, folder: str, entities: DataFrame, values: Sequence[str], years: Sequence[int] | None = None
) -> DataFrame:
    """The money columns ``values`` of :func:`read_current`; only these are read and shuffled, and only once."""
    latest = latest_rows(_stored_loads(spark, folder, years), KEY, values)
    return latest.join(registry(entities), "entity_id").select(
        "entity_id", F.col("_registry_state").alias("state"), "period", *values
    )
