"""Tables that are updated and published again: nothing is lost, and empty tables stay readable."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from erario.sinks.appended import append_rows, read_rows
from erario.sinks.snapshots import publish, read_published
from erario.streaming import alerts, revenue
from tests.fixtures import entities, sheet, sheet_row


def rows(spark, pairs):
    return spark.createDataFrame(pairs, "part string, value int")


def test_appended_tables_are_readable_from_the_start(spark, scratch):
    def content():
        return sorted((r["part"], r["value"]) for r in read_rows(spark, f"{scratch}/t", "value int, part string").collect())

    assert content() == []
    append_rows(rows(spark, []), f"{scratch}/t", "part")
    assert content() == []
    append_rows(rows(spark, [("a", 1), ("b", 2)]), f"{scratch}/t", "part")
    append_rows(rows(spark, [("a", 3)]), f"{scratch}/t", "part")
    assert content() == [("a", 1), ("a", 3), ("b", 2)]


def test_large_partition_is_written_by_several_tasks(spark, scratch):
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    try:
        append_rows(spark.range(200_000).repartition(8).selectExpr("'a' as part", "int(id) as value"), f"{scratch}/t", "part")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    table = spark.read.parquet(f"{scratch}/t")
    assert len(table.inputFiles()) > 1 and table.count() == 200_000


def alert_days(spark, tables):
    return sorted(r.loaded_at.day for r in alerts.read_alerts(tables, Decimal("0.05")).collect())


def test_late_load_corrects_the_alerts(spark, scratch):
    """The loads are made up for the test."""
    tables = alerts.AlertTables(spark, scratch)

    def arrive(day, total):
        loaded = dt.datetime(2020, 2, day)
        batch = sheet(spark, [sheet_row("X", 2020, 1, [total] * 10, loaded_at=loaded)])
        alerts.apply_batch(tables, batch, entities(spark))

    assert alert_days(spark, tables) == []
    arrive(1, 100)
    arrive(9, 108)
    assert alert_days(spark, tables) == [9]
    # Between the two, so neither step passes 5% any more.
    arrive(5, 104)
    assert alert_days(spark, tables) == []
    arrive(5, 104)
    arrive(12, 200)
    assert alert_days(spark, tables) == [12]


def test_loads_are_shuffled_once_to_be_compared(spark):
    """Joined to a large batch, the loads of an entity-month stay together for the comparison."""
    loads = spark.range(9).selectExpr("id as entity_id", "date'2020-01-01' as period", "now() as loaded_at", "1.00 as total")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = alerts.touched_steps(loads, loads.where("entity_id > 3"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 2


def test_repeats_of_a_load_count_once_on_reading(spark, scratch):
    """A batch stores its loads as they come, without an aggregation.  The loads are made up for the test."""
    tables = revenue.RevenueTables(spark, scratch)
    load = sheet_row("X", 2020, 1, [100] * 10, loaded_at=dt.datetime(2020, 2, 1))
    revenue.apply_batch(tables, sheet(spark, [load, load]), entities(spark), 0)
    assert spark.read.parquet(f"{scratch}/loads").count() == 2
    assert [(r.total, r.n_versions) for r in tables.current(entities(spark)).collect()] == [(100, 1)]


def test_empty_publication_replaces_a_full_one(spark, scratch):
    publish(rows(spark, [("a", 1)]), f"{scratch}/p", ["part"])
    publish(rows(spark, []), f"{scratch}/p", ["part"])
    assert read_published(spark, f"{scratch}/p").count() == 0
