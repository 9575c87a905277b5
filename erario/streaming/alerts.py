"""Streaming list of revisions that move an entity-month's total.

Each micro-batch adds its loads to the loads seen so far and compares those of the
entity-months it touched again, so a load that arrives late between two others corrects
the list.  A repeated batch changes nothing, so a stop and restart neither loses an alert
nor repeats one.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from erario.operators.versions import latest_rows, load_versions
from erario.plans.panel import revision_steps, sheet_versions, version_steps
from erario.schema import KEY
from erario.sinks.appended import append_rows, read_rows

LOADS = "entity_id bigint, period date, loaded_at timestamp, total decimal(22,2), yr int"
STEPS = (
    "entity_id bigint, period date, loaded_at timestamp, total_before decimal(22,2), total decimal(22,2), "
    "written_at timestamp, yr int"
)


class AlertTables:
    """The folder of the loads seen so far and the steps between them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")


def touched_steps(loads: DataFrame, fresh: DataFrame) -> DataFrame:
    """The steps between the ``loads`` of every entity-month in ``fresh``.

    Joined by entity-month alone, the loads of one are together already when they are compared.
    """
    return version_steps(load_versions(loads.join(fresh.select(*KEY), KEY, "left_semi"), KEY, ["total"]))


def apply_batch(tables: AlertTables, rows: DataFrame, entities: DataFrame) -> None:
    """Add one batch of loads and compare the loads of the entity-months it touches again."""
    known = sheet_versions(rows, values=["total"]).join(entities.select("entity_id"), "entity_id", "left_semi")
    fresh = known.withColumn("yr", F.year("period")).persist()
    try:
        append_rows(fresh, f"{tables.root}/loads", "yr")
        years = [r.yr for r in fresh.select("yr").distinct().collect()]
        loads = read_rows(tables.spark, f"{tables.root}/loads", LOADS).filter(F.col("yr").isin(years))
        steps = touched_steps(loads, fresh)
        steps = steps.withColumns({"written_at": F.current_timestamp(), "yr": F.year("period")})
        append_rows(steps, f"{tables.root}/steps", "yr")
    finally:
        fresh.unpersist()


def start_alert_stream(
    stream: DataFrame, entities: DataFrame, tables: AlertTables, checkpoint: str
) -> StreamingQuery:
    """Process the loads that have landed, then stop."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(tables, batch, entities)

    return (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_alerts(tables: AlertTables, fraction: Decimal) -> DataFrame:
    """Loads that moved an entity-month's total by more than ``fraction`` of the load before."""
    stored = read_rows(tables.spark, f"{tables.root}/steps", STEPS)
    steps = latest_rows(stored, [*KEY, "loaded_at"], ["total_before", "total"], "written_at")
    return revision_steps(steps, fraction)
