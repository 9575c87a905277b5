"""Streaming jobs end in the same tables as their batch forms, across restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from erario.plans import analyses, panel
from erario.presets import INDEX_AFTER
from erario.sources import workbooks
from erario.sources.tables import read_table
from erario.streaming import revenue as rstream
from erario.streaming import workbooks as wstream
from tests.compare import assert_same_rows, rows_of_spark


def _arrivals(df, folder, n_files, seed=7):
    """Write ``df`` as ``n_files`` Parquet files in random row order, one folder per file."""
    shuffled = df.withColumn("_f", (F.rand(seed) * n_files).cast("int"))
    paths = []
    for i in range(n_files):
        path = f"{folder}/part-{i:03d}"
        shuffled.filter(F.col("_f") == i).drop("_f").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(spark, paths, landing):
    for p in paths:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(landing)


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


def test_revenue_stream_restart_matches_batch(spark, folder, scratch):
    sheet = read_table(spark, folder, "revenue_sheet")
    entities = read_table(spark, folder, "tax_entities")
    paths = _arrivals(sheet, f"{scratch}/files", 6)
    landing = f"{scratch}/landing"
    tables = rstream.RevenueTables(spark, f"{scratch}/tables")
    # A first run over half the files, then a restart after the rest landed.
    for batch in (paths[:3], paths[3:]):
        _land(spark, batch, landing)
        stream = rstream.sheet_stream(spark, landing, files_per_batch=2)
        q = rstream.start_revenue_stream(stream, entities, tables, f"{scratch}/ckpt", totals=True, index=True)
        q.awaitTermination()

    current = tables.current(entities)
    expected = panel.current_versions(sheet, entities)
    assert_same_rows(rows_of_spark(current), rows_of_spark(expected.select(*current.columns)), "current")

    totals = rstream.read_totals(tables)
    exp_totals = rstream.state_month_totals(expected)
    assert_same_rows(rows_of_spark(totals), rows_of_spark(exp_totals.select(*totals.columns)), "totals")

    index = rstream.read_index(tables)
    exp_index = analyses.nominal_index(panel.clean_panel(sheet, entities), INDEX_AFTER)
    assert_same_rows(rows_of_spark(index), rows_of_spark(exp_index.select(*index.columns)), "index")

    rejects = rstream.read_rejects(tables)
    exp_rejects = read_table(spark, folder, "revenue_sheet").filter("mo < 1 or mo > 12")
    assert rejects.count() == exp_rejects.count()


def test_replayed_batch_changes_nothing(spark, folder, scratch):
    sheet = read_table(spark, folder, "revenue_sheet")
    entities = read_table(spark, folder, "tax_entities")
    tables = rstream.RevenueTables(spark, f"{scratch}/tables")
    first, second = sheet.randomSplit([0.5, 0.5], seed=3)
    rstream.apply_batch(tables, first, entities, 0)
    rstream.apply_batch(tables, second, entities, 1)
    before = rows_of_spark(tables.current(entities))
    rejects = rows_of_spark(rstream.read_rejects(tables))
    rstream.apply_batch(tables, second, entities, 1)
    assert_same_rows(rows_of_spark(rstream.read_rejects(tables)), rejects, "rejects of a replay")
    assert_same_rows(rows_of_spark(tables.current(entities)), before, "replay")
    # Re-sending old loads as a new batch changes values not at all.
    rstream.apply_batch(tables, first, entities, 2)
    assert_same_rows(rows_of_spark(tables.current(entities)), before, "old loads again")


def test_derived_tables_shuffle_only_their_amounts(spark, folder, scratch):
    """State-month totals need two of the ten amounts, and the latest load in one aggregation."""
    entities = read_table(spark, folder, "tax_entities")
    tables = rstream.RevenueTables(spark, scratch)
    rstream.apply_batch(tables, read_table(spark, folder, "revenue_sheet"), entities, 0)
    got = tables.amounts(entities, ["icms", "total"])
    current = tables.current(entities)
    assert_same_rows(rows_of_spark(got), rows_of_spark(current.select(*got.columns)), "amounts")
    plan = tables.amounts(entities, ["icms", "total"])._jdf.queryExecution().executedPlan().toString()
    assert "sec_fuels" not in plan and plan.count("Exchange hashpartitioning(entity_id") == 1


def test_workbook_stream_matches_batch(spark, folder, scratch):
    files = read_table(spark, folder, "sheet_files")
    lines = read_table(spark, folder, "revenue_lines")
    paths = _arrivals(files, f"{scratch}/files", 3)
    landing = f"{scratch}/landing"
    rows_path, rejects_path = f"{scratch}/rows", f"{scratch}/rejects"
    for batch in (paths[:2], paths[2:]):
        _land(spark, batch, landing)
        stream = wstream.sheet_files_stream(spark, landing, files_per_batch=1)
        for q in wstream.start_workbook_ingest(stream, lines, rows_path, rejects_path, f"{scratch}/ckpt"):
            q.awaitTermination()
    got = spark.read.parquet(rows_path)
    expected = workbooks.ingest_workbooks(files, lines)
    assert_same_rows(rows_of_spark(got.select(*expected.columns)), rows_of_spark(expected), "rows")
    got_rej = spark.read.parquet(rejects_path)
    exp_rej = workbooks.sheet_rejects(files, lines)
    assert_same_rows(rows_of_spark(got_rej.select(*exp_rej.columns)), rows_of_spark(exp_rej), "rejects")
