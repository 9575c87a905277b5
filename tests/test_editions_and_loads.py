"""Editions, single-state bulletin, forecast, workbook loads and revision steps on small made-up rows."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from erario import jobs
from erario.operators.versions import latest_rows, latest_versions, load_versions
from erario.plans import bulletin
from erario.plans.forecast import revenue_forecast
from erario.plans.panel import clean_panel, earlier_panel, revision_steps, version_steps
from erario.plans.workbook_load import load_workbooks
from erario.schema import MEASURES, PANEL_COLUMNS
from tests.compare import assert_same_rows, rows_of_spark
from tests.fixtures import entities, golden_sheet, lines, prices, sheet, sheet_row


@pytest.fixture
def folder(spark, scratch):
    tables = {"revenue_sheet": golden_sheet(spark), "tax_entities": entities(spark), "price_index": prices(spark), "revenue_lines": lines(spark)}
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_differing_rows_of_one_load_merge_by_column(spark):
    rows = spark.createDataFrame([(1, 1, 9, 9), (1, 2, 5, None), (1, 2, None, 3), (1, 2, 4, 7)], "k int, loaded_at int, a int, b int")
    assert latest_rows(rows, ["k"], ["a", "b"]).collect() == [(1, 5, 7, 2)]
    two_steps = latest_versions(load_versions(rows, ["k"], ["a", "b"]), ["k"], ["a", "b"])
    assert two_steps.collect() == [(1, 5, 7, 2, 2)]


def test_rerun_of_current_revenue_upserts(spark, folder):
    first = {(r.entity_id, r.period): r for r in jobs.current_revenue(spark, folder).collect()}
    newer = sheet_row("X", 2019, 1, [1] * 10, loaded_at=dt.datetime(2023, 1, 1))
    older = sheet_row("Y", 2019, 1, [2] * 10, loaded_at=dt.datetime(2020, 1, 1))
    sheet(spark, [newer, older]).write.mode("append").parquet(f"{folder}/revenue_sheet.parquet")
    second = {(r.entity_id, r.period): r for r in jobs.current_revenue(spark, folder).collect()}
    month = dt.date(2019, 1, 1)
    assert second[1, month].total == 1 and second[1, month].n_versions == 2
    assert second[2, month].total == first[2, month].total == 237 and second[2, month].n_versions == 2
    assert {k: v for k, v in second.items() if k[1] != month} == {k: v for k, v in first.items() if k[1] != month}


def test_current_revenue_follows_the_registry_and_writes_only_new_loads(spark, folder):
    before = jobs.current_revenue(spark, folder)
    files = set(before.inputFiles())
    registered = entities(spark)
    gone = registered.agg(F.max("entity_id")).first()[0]
    renamed = registered.filter(F.col("entity_id") != gone).withColumn("state", F.lit("Another"))
    renamed.write.mode("overwrite").parquet(f"{folder}/tax_entities.parquet")
    after = jobs.current_revenue(spark, folder)
    assert [f for f in files if "current" in f]
    assert {f for f in after.inputFiles() if "current" in f} == {f for f in files if "current" in f}
    assert {r.state for r in after.collect()} == {"Another"}
    assert gone not in {r.entity_id for r in after.collect()}


def test_revision_steps(spark):
    rows = [(1, 1, "100"), (1, 2, "105"), (1, 3, "111"), (1, 4, None), (1, 5, None), (1, 6, "0"), (1, 7, "1"), (2, 1, "5")]
    versions = spark.createDataFrame(
        [(e, dt.date(2020, 1, 1), dt.datetime(2020, 2, d), t and Decimal(t)) for e, d, t in rows],
        "entity_id bigint, period date, loaded_at timestamp, total decimal(22,2)",
    )
    found = {r.loaded_at.day: r.relative_change for r in revision_steps(version_steps(versions), Decimal("0.05")).collect()}
    # A change of exactly 5% is no alert; a total that appears or disappears is one.
    assert found == {3: pytest.approx(6 / 105), 4: None, 6: None, 7: None}


def test_newest_of_workbooks_and_sheet_wins_whole(spark):
    def parsed(file_id, line_no, day, entity, mo, icms):
        return (file_id, line_no, dt.date(2020, 5, day), entity, 2020, mo, *[Decimal(icms) if c == "icms" else None for c in MEASURES])

    money = ", ".join(f"{c} decimal(22,2)" for c in MEASURES)
    files = spark.createDataFrame(
        [parsed(1, 1, 1, 1, 1, 10), parsed(1, 2, 1, 1, 1, 11), parsed(2, 1, 1, 1, 1, 12), parsed(2, 2, 1, 1, 1, 13),
         parsed(3, 1, 3, 1, 2, 20), parsed(3, 2, 3, 2, 1, 30), parsed(3, 3, 3, 9, 1, 40), parsed(3, 4, 3, 1, 13, 50)],
        f"file_id bigint, line_no int, snapshot date, entity_id bigint, yr int, mo int, {money}",
    )
    current = spark.createDataFrame(
        [(1, dt.date(2020, 2, 1), *[Decimal(7)] * 10, dt.datetime(2020, 5, 2)),
         (2, dt.date(2020, 1, 1), *[Decimal(8)] * 10, dt.datetime(2020, 5, 3))],
        f"entity_id bigint, period date, {money}, loaded_at timestamp",
    )
    got = {(r.entity_id, r.period.month): (r.icms, r.total, r.file_id, r.state) for r in load_workbooks(files, current, entities(spark)).collect()}
    assert got == {(1, 1): (12, None, 2, "X"), (1, 2): (20, None, 3, "X"), (2, 1): (8, 8, None, "Y")}


def test_restated_figures_lists_changes_between_editions(spark, folder):
    late = sheet_row("Y", 2019, 4, [10, 20, 40, 10, 20, 200, 5, 2, 1, 208], loaded_at=dt.datetime(2023, 1, 1))
    sheet(spark, [late]).write.mode("append").parquet(f"{folder}/revenue_sheet.parquet")
    before, after = dt.datetime(2022, 12, 1), dt.datetime(2023, 12, 1)
    assert jobs.restated_figures(spark, folder, before, before).count() == 0
    found = {(r.section, r.entity_id, str(r.period), r.series): (r.value_before, r.value_after)
             for r in jobs.restated_figures(spark, folder, before, after).collect()}
    assert found["nominal_revenue", 2, "2019-04-01", "icms"] == (100.0, 200.0)
    assert found["nominal_index", 2, "2019-04-01", "total"] == pytest.approx((108 / 237, 208 / 237))
    assert {k[1] for k in found} == {2} and ("nominal_revenue", 2, "2019-04-01", "ipva") not in found


def test_two_editions_from_one_read_of_the_sheet(spark, folder, monkeypatch):
    def stored(rows, path):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return materialize(rows, path)

    plans, materialize = [], bulletin.materialize
    monkeypatch.setattr(bulletin, "materialize", stored)
    found = jobs.restated_figures(spark, folder, dt.datetime(2022, 12, 1), dt.datetime(2023, 12, 1))
    assert len(re.findall(r"Relation ?\[[^\]]*loaded_at", " ".join(plans))) == 1
    assert not [f for f in found.inputFiles() if "revenue_sheet" in f]


def test_panel_of_an_earlier_time_equals_the_panel_built_then(spark):
    early, late = dt.datetime(2022, 1, 31), dt.datetime(2022, 3, 31)
    days = [dt.datetime(2022, m, 1) for m in (1, 2, 3, 4)]
    gaps = [None, *range(2, 11)]
    loads = [
        ("X", 1, range(10), days[0]), ("X", 1, gaps, days[1]), ("X", 1, range(5, 15), days[1]), ("X", 1, range(10), days[3]),
        ("X", 2, gaps, days[0]), ("X", 2, gaps, days[0]), ("X", 3, [None] * 10, days[2]), ("X", 4, range(10), days[3]),
        ("Y", 1, range(10), days[0]), ("Y", 1, [None] * 10, days[2]), ("Y", 13, range(10), days[0]),
    ]
    rows = sheet(spark, [sheet_row(state, 2018, mo, values, loaded_at=at) for state, mo, values, at in loads])
    swap = [("X", dt.date(2018, 1, 1))]
    both = clean_panel(rows, entities(spark), corrections=swap, as_of=late, also_as_of=early)
    for as_of, got in ((early, earlier_panel(both)), (late, both.select(PANEL_COLUMNS))):
        alone = clean_panel(rows, entities(spark), corrections=swap, as_of=as_of)
        assert_same_rows(rows_of_spark(got), rows_of_spark(alone), str(as_of))
    assert {(r.state, r.period.month) for r in both.filter("is_revised").collect()} == {("X", 1), ("Y", 1)}


def test_editions_may_be_compared_in_either_order(spark, folder):
    late = [sheet_row("Y", 2019, mo, [10] * 10, loaded_at=dt.datetime(2023, 1, 1)) for mo in (4, 12)]
    sheet(spark, late).write.mode("append").parquet(f"{folder}/revenue_sheet.parquet")
    editions = dt.datetime(2022, 12, 1), dt.datetime(2023, 12, 1)

    def amounts(before, after):
        found = jobs.restated_figures(spark, folder, before, after).filter("section = 'nominal_revenue' and series = 'icms'")
        return {str(r.period): (r.value_before, r.value_after) for r in found.collect()}

    assert amounts(*editions) == {"2019-04-01": (100.0, 10.0)}
    assert amounts(*editions[::-1]) == {"2019-04-01": (10.0, 100.0), "2019-12-01": (10.0, None)}


def test_state_bulletin_holds_the_rows_of_its_queries(spark, folder):
    got = jobs.state_bulletin(spark, folder, "X")
    nominal = jobs.nominal_revenue(spark, folder).filter("state = 'X'").select("entity_id", "period", "tax", "amount_millions")
    real = jobs.real_index(spark, folder).filter("entity_id = 1").select("entity_id", "quarter", "tax", "index_value")
    for name, expected in {"nominal_revenue": nominal, "real_index": real}.items():
        rows = got.filter(F.col("section") == name).drop("section")
        assert_same_rows(rows_of_spark(rows), rows_of_spark(expected), name)
    assert jobs.state_bulletin(spark, folder, "nowhere").count() == 0


def _months(spark, value, n, entity=1):
    rows = [(entity, dt.date(2010 + i // 12, i % 12 + 1, 1), value(i)) for i in range(n)]
    return spark.createDataFrame(rows, "entity_id bigint, period date, icms decimal(22,2)")


def test_forecast_continues_a_seasonal_series_and_ignores_its_test_months(spark):
    def flat(i):
        return Decimal(200 if i % 12 == 11 else 100)

    steady = revenue_forecast(_months(spark, flat, 60)).collect()
    assert len(steady) == 24 and sum(r.is_test for r in steady) == 12
    assert all(r.forecast == pytest.approx(200 if r.period.month == 12 else 100) for r in steady)
    changed = revenue_forecast(_months(spark, lambda i: flat(i) if i < 48 else Decimal(-5), 60)).collect()
    assert {r.period: r.forecast for r in changed if r.is_test} == {r.period: r.forecast for r in steady if r.is_test}
    short = revenue_forecast(_months(spark, flat, 30)).collect()
    assert all((r.forecast is None) == r.is_test for r in short)
    assert len(revenue_forecast(_months(spark, lambda i: None, 3)).collect()) == 24
