"""Published tables, report sections and the batch upsert."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from erario import jobs
from erario.plans import panel
from erario.session import name_key, published_folder
from erario.sinks.snapshots import publish, read_published
from erario.sinks.upsert import add_loads, read_current, unseen_loads
from erario.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of_spark


def test_republish_replaces_for_readers(spark, scratch):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, state string")
    second = spark.createDataFrame([(3, "c")], "k int, state string")
    publish(first, f"{scratch}/t", ["state"])
    publish(second, f"{scratch}/t", ["state"])
    assert [(r.k, r.state) for r in read_published(spark, f"{scratch}/t").collect()] == [(3, "c")]


def test_report_tables_read_back_equal_query_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    counts = {r.section: r.n_rows for r in jobs.write_report_tables(spark, folder).collect()}
    assert set(counts) == {"nominal_revenue", "annual_tax_shares", "sector_monthly", "nominal_index", "real_index"}
    assert counts["nominal_revenue"] == jobs.nominal_revenue(spark, folder).count()
    assert counts["real_index"] == jobs.real_index(spark, folder).count()


def test_reports_of_two_folders_stay_apart(spark, data_dir):
    folders = [f"{data_dir}/odd", f"{data_dir}/sf0.001"]
    for folder in folders:
        jobs.write_report_tables(spark, folder).collect()
    published = {p.name for p in Path(published_folder(spark, "report_tables")).iterdir()}
    assert published >= {name_key(folder) for folder in folders}


def test_published_section_round_trip(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    section = jobs.nominal_index(spark, folder)
    ents = read_table(spark, folder, "tax_entities").select("entity_id", "state")
    publish(section.join(ents, "entity_id"), f"{scratch}/nominal_index", ["state"])
    back = read_published(spark, f"{scratch}/nominal_index").select(*section.columns)
    assert dict(back.dtypes) == dict(section.dtypes)
    assert_same_rows(rows_of_spark(back), rows_of_spark(section), "round trip")


def test_rerun_with_new_loads_upserts(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    sheet = read_table(spark, folder, "revenue_sheet")
    ents = read_table(spark, folder, "tax_entities")
    cutoff = sheet.select(F.expr("percentile_approx(loaded_at, 0.5)").alias("t")).first().t
    older = sheet.filter(F.col("loaded_at") <= F.lit(cutoff))
    add_loads(f"{scratch}/t", panel.sheet_versions(older))
    # Everything again, older loads included: newer versions replace, older change nothing.
    add_loads(f"{scratch}/t", panel.sheet_versions(sheet))
    assert unseen_loads(spark, f"{scratch}/t", panel.sheet_versions(sheet)).count() == 0
    expected = panel.current_versions(sheet, ents)
    got = read_current(spark, f"{scratch}/t", ents)
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected.select(*got.columns)), "upsert")


def test_bulletin_publishes_every_section(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    counts = {r.section: r.n_rows for r in jobs.fiscal_bulletin(spark, folder).collect()}
    expected = {
        "nominal_revenue": jobs.nominal_revenue, "annual_tax_shares": jobs.annual_tax_shares,
        "sector_monthly": jobs.sector_monthly, "nominal_index": jobs.nominal_index, "real_index": jobs.real_index,
        "sector_quarterly": jobs.sector_quarterly, "sector_quarterly_shares": jobs.sector_quarterly_shares,
        "monthly_change": jobs.monthly_change, "nominal_index_pooled": jobs.nominal_index_pooled,
        "real_revenue": jobs.real_revenue, "latest_growth": jobs.latest_growth,
        "real_index_pooled": jobs.real_index_pooled, "annual_index": jobs.annual_index,
    }
    assert set(counts) == set(expected)
    for name, job in expected.items():
        assert counts[name] == job(spark, folder).count(), name
