"""Edge cases of the semantic rules, on small invented rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from erario.functions import format_amount_br, format_percent, month_from_label, month_from_parts
from erario.operators.columns import MissingColumnsError, drop_columns, rename_columns
from erario.operators.reshape import category_order, pivot_unique
from erario.plans import analyses, panel, quality
from erario.sources import prices as price_src
from erario.sources.revenue import revenue_rejects, scan_revenue
from tests import fixtures as fx

D = dt.date
BASE = [1, 1, 1, 1, 1, 10, 2, 2, 2, 20]  # five sectors, icms, ipva, itcd, other, total


def _rows(spark, specs):
    return fx.sheet(spark, [fx.sheet_row(*s) for s in specs])


def test_row_order_and_partitioning_do_not_matter(spark):
    sheet = fx.golden_sheet(spark)
    ents = fx.entities(spark)
    a = analyses.nominal_index(panel.clean_panel(sheet, ents, corrections=fx.SWAP_X), D(2018, 12, 1))
    shuffled = sheet.repartition(7, F.rand(11)).orderBy(F.rand(5))
    b = analyses.nominal_index(panel.clean_panel(shuffled, ents, corrections=fx.SWAP_X), D(2018, 12, 1))
    assert sorted(a.collect()) == sorted(b.collect())


def test_null_month_voids_year(spark):
    vals = list(BASE)
    null_ipva = vals[:6] + [None] + vals[7:]
    sheet = _rows(spark, [("X", 2019, 1, vals), ("X", 2019, 2, null_ipva)])
    clean = panel.clean_panel(sheet, fx.entities(spark), corrections=[])
    year = analyses.annual_revenue(clean).collect()[0]
    assert year.ipva is None and float(year.icms) == 20.0 and year.n_months == 2
    share = analyses.annual_tax_shares(clean, D(2014, 12, 1)).collect()[0]
    assert share.ipva is None and share.icms == pytest.approx(0.5)


def test_zero_denominators_give_null(spark):
    zero_total = BASE[:9] + [0]
    sheet = _rows(spark, [("X", 2019, 1, zero_total), ("X", 2019, 2, BASE)])
    clean = panel.clean_panel(sheet, fx.entities(spark), corrections=[])
    share = analyses.quarterly_tax_shares(clean).collect()[0]
    assert share.icms == pytest.approx(20 / 20)
    ch = {r.period: r.total for r in analyses.monthly_change(clean, D(2000, 1, 1)).collect()}
    assert ch[D(2019, 2, 1)] is None
    idx = {r.tax: r.index_value for r in analyses.nominal_index(clean, D(2018, 12, 1)).collect()}
    assert idx["total"] == pytest.approx(1.0)


def test_null_base_nulls_series(spark):
    first = BASE[:5] + [None] + BASE[6:]
    sheet = _rows(spark, [("X", 2019, 1, first), ("X", 2019, 4, BASE), ("X", 2019, 7, BASE)])
    clean = panel.clean_panel(sheet, fx.entities(spark), corrections=[])
    icms = [r.index_value for r in analyses.nominal_index(clean, D(2018, 12, 1)).filter("tax = 'icms'").collect()]
    assert icms == [None, None, None]


def test_month_labels(spark):
    df = spark.createDataFrame([("fev 2020",), ("dez 1999",), ("xyz 2020",), (" MAR/2010 ",), ("jan  2001",), (None,)],
                               "l string")
    got = [r.p for r in df.select(month_from_label("l").alias("p")).collect()]
    assert got == [D(2020, 2, 1), D(1999, 12, 1), None, D(2010, 3, 1), D(2001, 1, 1), None]


def test_bad_months_are_rejected_not_failed(spark):
    sheet = _rows(spark, [("X", 2019, 0, BASE), ("X", 2019, 13, BASE), ("X", 2019, 1, BASE), ("X", 2019, 3, BASE)])
    unknown = fx.sheet(spark, [fx.sheet_row("X", 2019, 5, BASE, entity_id=99)])
    both = sheet.unionByName(unknown)
    rejects = {(r.mo, r.reason) for r in revenue_rejects(both, fx.entities(spark)).collect()}
    assert rejects == {(0, "bad_month"), (13, "bad_month"), (5, "unknown_entity")}
    assert scan_revenue(both, fx.entities(spark)).count() == 2
    assert both.select(month_from_parts("yr", "mo").alias("p")).filter("p is null").count() == 2


def test_cutoff_is_exclusive(spark):
    sheet = _rows(spark, [("X", 2014, 12, BASE), ("X", 2015, 1, BASE)])
    clean = panel.clean_panel(sheet, fx.entities(spark), corrections=[])
    assert [r.yr for r in analyses.annual_tax_shares(clean, D(2014, 12, 1)).collect()] == [2015]


def test_latest_load_wins_and_versions_count(spark):
    early, late = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    revised = BASE[:9] + [99]
    rows = [fx.sheet_row("X", 2019, 1, BASE, loaded_at=early), fx.sheet_row("X", 2019, 1, BASE, loaded_at=early),
            fx.sheet_row("X", 2019, 1, revised, loaded_at=late)]
    for order in (rows, rows[::-1]):
        cur = panel.current_versions(fx.sheet(spark, order), fx.entities(spark)).collect()
        assert len(cur) == 1 and float(cur[0].total) == 99.0 and cur[0].n_versions == 2
    hist = panel.revision_history(fx.sheet(spark, rows), fx.entities(spark)).collect()[0]
    assert (float(hist.total_first), float(hist.total_last), float(hist.total_change)) == (20.0, 99.0, 79.0)


def test_swap_only_named_state_and_twice_restores(spark):
    march = BASE[:6] + [5, 7] + BASE[8:]
    sheet = _rows(spark, [("X", 2018, 3, march), ("Y", 2018, 3, march)])
    ents = fx.entities(spark)
    clean = {r.entity_id: (float(r.ipva), float(r.itcd)) for r in panel.clean_panel(sheet, ents, corrections=fx.SWAP_X).collect()}
    assert clean == {1: (7.0, 5.0), 2: (5.0, 7.0)}
    cur = panel.current_versions(sheet, ents)
    twice = panel.apply_swap(panel.apply_swap(cur, fx.SWAP_X), fx.SWAP_X)
    assert sorted(twice.collect()) == sorted(cur.collect())


def test_pivot_fails_on_duplicate_cell_and_nulls_missing(spark):
    df = spark.createDataFrame([(1, "icms", 5.0), (1, "ipva", 2.0)], "k int, tax string, v double")
    wide = pivot_unique(df, ["k"], "tax", "v", ["icms", "ipva", "itcd"]).collect()[0]
    assert (wide.icms, wide.ipva, wide.itcd) == (5.0, 2.0, None)
    dup = df.unionByName(spark.createDataFrame([(1, "icms", 6.0)], "k int, tax string, v double"))
    with pytest.raises(Exception, match="duplicate cell"):
        pivot_unique(dup, ["k"], "tax", "v", ["icms", "ipva"]).collect()


def test_unknown_columns_raise(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(MissingColumnsError):
        drop_columns(df, "b")
    with pytest.raises(MissingColumnsError):
        rename_columns(df, {"b": "c"})


def test_category_order_outside_levels_is_null(spark):
    df = spark.createDataFrame([("icms",), ("fees",)], "t string")
    assert [r.o for r in df.select(category_order("t", ["total", "icms"]).alias("o")).collect()] == [2, None]


def test_sort_ties_and_nulls(spark):
    vals = BASE[:6] + [10, None, 10, 10]  # icms = ipva = other = total = 10, itcd null
    clean = panel.clean_panel(_rows(spark, [("X", 2019, 1, vals)]), fx.entities(spark), corrections=[])
    order = [r.tax for r in analyses.sort_period_amount(analyses.nominal_revenue(clean)).orderBy("pos").collect()]
    assert order == ["total", "icms", "ipva", "other", "itcd"]


def test_negative_amounts_stack_below_zero(spark):
    vals = [-5, 3, 4, 1, 1] + BASE[5:]
    clean = panel.clean_panel(_rows(spark, [("X", 2021, 1, vals)]), fx.entities(spark), corrections=[])
    got = {r.sector: (float(r.stack_low), float(r.stack_high))
           for r in analyses.sector_monthly(clean, fx.lines(spark), D(2020, 12, 1)).collect()}
    assert got == {"PRIMÁRIO": (-5.0, 0.0), "SECUNDÁRIO": (0.0, 3.0), "TERCIÁRIO": (3.0, 7.0)}


def test_price_series_repeats_and_conflicts(spark):
    same = fx.prices(spark, [("2019-01-01", 10.0), ("2019-01-01", 10.0), ("2019-02-01", 11.0)])
    assert price_src.price_deflator(same, "IPC_AMPLO_M", 1999).count() == 2
    clash = fx.prices(spark, [("2019-01-01", 10.0), ("2019-01-01", 12.0)])
    with pytest.raises(Exception, match="conflicting index values"):
        price_src.price_deflator(clash, "IPC_AMPLO_M", 1999).collect()
    with pytest.raises(price_src.UnknownSeriesError):
        price_src.scan_price_series(same, ["NOT_A_SERIES"])


def test_rebased_deflator_ratio_does_not_depend_on_base(spark):
    p = fx.prices(spark)
    a = {r.period: r.deflator for r in price_src.rebased_deflator(p, "IPC_AMPLO_M", D(2019, 1, 1), D(2000, 1, 1)).collect()}
    b = {r.period: r.deflator for r in price_src.rebased_deflator(p, "IPC_AMPLO_M", D(2018, 2, 1), D(2000, 1, 1)).collect()}
    assert a[D(2019, 5, 1)] / a[D(2000, 1, 1)] == pytest.approx(b[D(2019, 5, 1)] / b[D(2000, 1, 1)])
    none = price_src.rebased_deflator(p, "IPC_AMPLO_M", D(2019, 7, 1), D(2000, 1, 1)).collect()
    assert all(r.deflator is None for r in none)


def test_text_formats(spark):
    df = spark.createDataFrame([(1234567.89, 0.2413, -0.5), (0.0, 0.00125, 2.5)], "a double, s double, n double")
    out = df.select(format_amount_br("a").alias("a"), format_percent("s").alias("s"),
                    format_amount_br("n").alias("n")).collect()
    assert [tuple(r) for r in out] == [("1.234.567,89", "24.13%", "-0,50"), ("0,00", "0.12%", "2,50")]


def test_state_names_match_without_case_accents_or_spaces(spark):
    # Spellings made up for the test.
    rows = [fx.sheet_row("X", 2019, 1, BASE), fx.sheet_row("X", 2019, 2, BASE)]
    sheet = fx.sheet(spark, rows).withColumn("state", F.when(F.col("mo") == 1, F.lit("  sao  tomé ")).otherwise("Nowhere"))
    ents = spark.createDataFrame([(1, "São Tomé", "ST", "E", "municipio", None)],
                                 "entity_id bigint, state string, uf string, name string, kind string, opened date")
    got = {r.state: (r.canonical, r.n_rows, r.n_mismatch) for r in quality.state_name_check(sheet, ents).collect()}
    assert got == {"  sao  tomé ": ("São Tomé", 1, 0), "Nowhere": (None, 1, 1)}


def _months_after(first: dt.date, n: int) -> dt.date:
    k = first.year * 12 + first.month - 1 + n
    return D(k // 12, k % 12 + 1, 1)


@pytest.mark.parametrize("step", [1, 2, 3, 5, 40])
def test_period_calendar_equals_brute_force(spark, step):
    # Made-up series: gaps of several lengths, a single-month entity, an entity with two distant months.
    present = {
        1: [D(2018, 1, 1), D(2018, 2, 1), D(2018, 6, 1), D(2018, 7, 1), D(2019, 3, 1), D(2019, 4, 1)],
        2: [D(2020, 5, 1)],
        3: [D(2017, 11, 1), D(2021, 2, 1)],
    }
    df = spark.createDataFrame(
        [(e, p) for e, ps in present.items() for p in ps], "entity_id bigint, period date"
    ).repartition(3)
    got = sorted(tuple(r) for r in analyses.calendar.period_calendar(df, ["entity_id"], step).collect())
    expected = []
    for e, ps in present.items():
        lo, hi = min(ps), max(ps)
        k = 0
        while _months_after(lo, k * step) <= hi:
            p = _months_after(lo, k * step)
            expected.append((e, p, p in ps))
            k += 1
    assert got == sorted(expected)


def test_column_selection_helpers(spark):
    from erario.operators.columns import select_except_positions, select_except_range

    df = spark.createDataFrame([(1, "X", 2, 3, 4, 5)], "entity_id bigint, state string, a int, b int, c int, d int")
    assert select_except_range(df, "c", "a").columns == ["entity_id", "state", "d"]
    # Positions count non-key columns: 1 is state, 4 is c.
    assert select_except_positions(df, ["entity_id"], [1, 4]).columns == ["entity_id", "a", "b", "d"]
    with pytest.raises(IndexError):
        select_except_positions(df, ["entity_id"], [6])
    with pytest.raises(MissingColumnsError):
        select_except_range(df, "a", "zz")


def test_map_and_aggregate_columns(spark):
    from erario.operators.columns import aggregate_columns, map_columns
    from erario.operators.reshape import unpivot_except

    df = spark.createDataFrame([(1, 2, None), (1, 4, 6), (2, 1, 1)], "k int, a int, b int")
    doubled = map_columns(df, ["a", "b"], lambda c: c * 2)
    assert sorted(tuple(r) for r in doubled.collect()) == [(1, 4, None), (1, 8, 12), (2, 2, 2)]
    sums = aggregate_columns(df, ["k"], ["a", "b"], F.sum)
    assert sorted(tuple(r) for r in sums.collect()) == [(1, 6, 6), (2, 1, 1)]
    long = unpivot_except(df, ["k"], "name", "value")
    # Nulls are kept: three rows times two columns.
    assert long.count() == 6 and long.filter(F.col("value").isNull()).count() == 1


def test_one_aggregation_keeps_the_two_step_latest_rows(spark, data_dir):
    # The odd tables hold repeated rows and differing rows that share a load time.
    from erario.operators.versions import latest_rows, latest_versions, load_versions
    from erario.schema import KEY, MEASURES
    from erario.sources.tables import read_table
    from tests.compare import assert_same_rows, rows_of_spark

    rows = panel.sheet_rows(read_table(spark, f"{data_dir}/odd", "revenue_sheet"))
    one = latest_rows(rows, KEY, MEASURES)
    two = latest_versions(load_versions(rows, KEY, MEASURES), KEY, MEASURES).select(*one.columns)
    assert_same_rows(rows_of_spark(one), rows_of_spark(two), "latest rows")


def test_revision_alerts_thresholds(spark):
    # Made-up loads: each entity-month is loaded twice, totals (first, last) as listed.
    early, late = dt.datetime(2020, 1, 10), dt.datetime(2020, 6, 10)
    cases = {1: (100, 115), 2: (100, 105), 3: (0, 5), 4: (100, None), 5: (None, None), 6: (100, 89)}
    rows = []
    for mo, (first, last) in cases.items():
        rows.append(fx.sheet_row("X", 2019, mo, [1] * 9 + [first], loaded_at=early))
        rows.append(fx.sheet_row("X", 2019, mo, [1] * 9 + [last], loaded_at=late))
    alerts = panel.revision_alerts(fx.sheet(spark, rows), fx.entities(spark), 0.10)
    got = {r.period.month: r.relative_change for r in alerts.collect()}
    assert set(got) == {1, 3, 4, 6}
    assert got[1] == pytest.approx(0.15) and got[6] == pytest.approx(-0.11)
    assert got[3] is None and got[4] is None
