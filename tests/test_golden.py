"""A hand-sized case checked against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from erario.plans import analyses, panel, real
from erario.sources import prices as price_src
from tests import fixtures as fx

D = dt.date


@pytest.fixture(scope="module")
def golden(spark):
    clean = panel.clean_panel(fx.golden_sheet(spark), fx.entities(spark), corrections=fx.SWAP_X)
    deflator = price_src.price_deflator(fx.prices(spark), "IPC_AMPLO_M", 1999)
    return clean, deflator


def _one(df, **where):
    cond = F.lit(True)
    for k, v in where.items():
        cond = cond & (F.col(k) == F.lit(v))
    rows = df.filter(cond).collect()
    assert len(rows) == 1, rows
    return rows[0]


def approx(x):
    return pytest.approx(x, abs=5e-7)


def test_clean_panel(golden):
    clean, _ = golden
    assert clean.count() == 10
    r = _one(clean, entity_id=1, period=D(2018, 3, 1))
    assert (float(r.ipva), float(r.itcd)) == (20.0, 4.0)


def test_deflator(golden):
    _, deflator = golden
    got = {r.period: r.deflator for r in deflator.collect()}
    assert got[D(2000, 1, 1)] == 1.0 and got[D(2019, 1, 1)] == 2.0 and got[D(2019, 5, 1)] == 2.5
    assert D(1999, 12, 1) not in got


def test_annual_tax_shares(golden):
    clean, _ = golden
    shares = analyses.annual_tax_shares(clean, D(2014, 12, 1))
    r = _one(shares, entity_id=1, yr=2018)
    assert (r.icms, r.ipva, r.itcd, r.other) == (approx(0.8), approx(0.08), approx(0.016), approx(0.02))
    r = _one(shares, entity_id=1, yr=2019)
    assert (r.icms, r.ipva, r.itcd, r.other) == (approx(0.8), approx(0.1), approx(0.02), approx(0.04))


def test_sector_quarterly_and_shares(spark, golden):
    clean, _ = golden
    sq = analyses.sector_quarterly(clean, fx.lines(spark), D(2018, 12, 1))
    got = {r.sector: r.amount * 1e6 for r in sq.filter("entity_id = 1 and quarter = date'2019-01-01'").collect()}
    assert got == {"PRIMÁRIO": approx(25), "SECUNDÁRIO": approx(40), "TERCIÁRIO": approx(75),
                   "ENERGIA ELÉTRICA": approx(20), "PETRÓLEO, COMBUSTÍVEIS E LUBRIFICANTES": approx(40)}
    r = _one(analyses.sector_quarterly_shares(clean, D(2018, 12, 1)), entity_id=1, yr="2019", qtr="T1")
    # 0.125 and 0.375 are exact ties: they go to the even digit.
    assert (r.sec_primary, r.sec_secondary, r.sec_tertiary, r.sec_electricity, r.sec_fuels) == (
        0.12, 0.2, 0.38, 0.1, 0.2)


def test_monthly_change(golden):
    clean, _ = golden
    ch = analyses.monthly_change(clean, D(2017, 11, 1))
    r = _one(ch, entity_id=1, period=D(2018, 2, 1))
    assert (r.total, r.icms, r.ipva, r.itcd) == (None, None, None, None)
    r = _one(ch, entity_id=1, period=D(2019, 2, 1))
    assert (r.total, r.icms, r.ipva, r.itcd) == (approx(0.191667), approx(0.1), approx(1.2), approx(-1))
    r = _one(ch, entity_id=1, period=D(2019, 4, 1))
    assert (r.total, r.icms, r.ipva, r.itcd) == (approx(0.342657), approx(0.363636), approx(0.363636), None)


def _index_row(df, **key):
    return {r.tax: r.index_value for r in df.filter(" and ".join(f"{k} = {v!r}" if isinstance(v, str) else f"{k} = date'{v}'" if isinstance(v, D) else f"{k} = {v}" for k, v in key.items())).collect()}


def test_nominal_indices(golden):
    clean, _ = golden
    idx = _index_row(analyses.nominal_index(clean, D(2018, 12, 1)), entity_id=1, quarter=D(2019, 4, 1))
    assert idx == {"total": approx(1.870722), "icms": approx(1.904762), "ipva": approx(1.71875), "itcd": approx(4)}
    pooled = _index_row(analyses.nominal_index_pooled(clean, D(2018, 12, 1)), quarter=D(2019, 4, 1))
    assert pooled == {"total": approx(1.2), "icms": approx(1.25), "ipva": approx(1.5), "itcd": approx(2.5)}


def test_real_revenue_and_index(golden):
    clean, deflator = golden
    rr = real.real_revenue(analyses.nominal_revenue(clean), deflator).filter("entity_id = 1 and tax = 'icms'")
    got = {r.period: r.real_amount for r in rr.collect()}
    assert got[D(2019, 1, 1)] == approx(50) and got[D(2019, 4, 1)] == approx(62.5) and got[D(2019, 7, 1)] is None
    ri = real.real_index(clean, deflator, D(2018, 12, 1))
    q2 = _index_row(ri, entity_id=1, quarter=D(2019, 4, 1))
    assert q2 == {"total": approx(1.6), "icms": approx(1.625), "ipva": approx(1.5), "itcd": approx(3.25)}
    q3 = _index_row(ri, entity_id=1, quarter=D(2019, 7, 1))
    assert q3 == {"total": None, "icms": None, "ipva": None, "itcd": None}


def test_rescaled_deflator_leaves_real_index_unchanged(spark, golden):
    clean, deflator = golden
    scaled = deflator.withColumn("deflator", F.col("deflator") * 7.5)
    a = {(r.quarter, r.tax): r.index_value for r in real.real_index(clean, deflator, D(2018, 12, 1)).collect()}
    b = {(r.quarter, r.tax): r.index_value for r in real.real_index(clean, scaled, D(2018, 12, 1)).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or a[k] == approx(b[k])


def test_constant_deflator_makes_real_index_nominal(spark, golden):
    clean, _ = golden
    months = clean.select("period").distinct().withColumn("deflator", F.lit(1.0))
    a = {(r.entity_id, r.quarter, r.tax): r.index_value for r in real.real_index(clean, months, D(2018, 12, 1)).collect()}
    b = {(r.entity_id, r.quarter, r.tax): r.index_value
         for r in analyses.nominal_index(clean, D(2018, 12, 1)).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or a[k] == approx(b[k])


def test_real_index_pooled(golden):
    # Q1 2019 in January-2000 prices: X 120/2 + 143/2.2, Y 237/2 = 243.5; Q2: X 192/2.4 + 300/2.5, Y 108/2.4 = 245.
    # July 2019 has no deflator, so Q3 is void.
    clean, deflator = golden
    idx = real.real_index_pooled(clean, deflator, D(2018, 12, 1))
    assert idx.columns == ["quarter", "tax", "tax_order", "index_value", "n_null"]
    assert _one(idx, quarter=D(2019, 1, 1), tax="total").index_value == approx(1.0)
    assert _one(idx, quarter=D(2019, 4, 1), tax="total").index_value == approx(245 / 243.5)
    assert _one(idx, quarter=D(2019, 4, 1), tax="icms").index_value == approx((62.5 + 100 + 100 / 2.4) / 195)
    q3 = _one(idx, quarter=D(2019, 7, 1), tax="total")
    assert q3.index_value is None and q3.n_null == 1


def test_annual_index(spark):
    # X: 2015 has six months, 2016 and 2017 are full (total 10 and 15 a month), 2018 has one month.
    # Y: no full year.  Amounts are made up.
    rows = [fx.sheet_row("X", 2015, m, [1] * 9 + [10]) for m in range(7, 13)]
    rows += [fx.sheet_row("X", 2016, m, [1] * 9 + [10]) for m in range(1, 13)]
    rows += [fx.sheet_row("X", 2017, m, [1] * 9 + [15]) for m in range(1, 13)]
    rows += [fx.sheet_row("X", 2018, 1, [1] * 9 + [20])]
    rows += [fx.sheet_row("Y", 2017, m, [1] * 9 + [5]) for m in range(1, 12)]
    clean = panel.clean_panel(fx.sheet(spark, rows), fx.entities(spark), corrections=[])
    idx = analyses.annual_index(clean, D(2014, 12, 1))
    assert idx.columns == ["entity_id", "yr", "tax", "tax_order", "index_value", "base_year", "n_months"]
    total = {r.yr: (r.index_value, r.base_year, r.n_months) for r in idx.filter("entity_id = 1 AND tax = 'total'").collect()}
    assert total == {2015: (None, 2016, 6), 2016: (1.0, 2016, 12), 2017: (1.5, 2016, 12), 2018: (None, 2016, 1)}
    assert _one(idx, entity_id=1, yr=2017, tax="icms").index_value == approx(1.0)
    y = idx.filter("entity_id = 2").collect()
    assert len(y) == 4 and all(r.index_value is None and r.base_year is None for r in y)
