"""Hand-worked values of the pooled sector stack, the share bars and the growth at constant prices."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from erario.functions.periods import month_from_label
from erario.plans import analyses, real
from tests import fixtures as fx


def test_pooled_sectors_skip_missing_values_and_stack_by_sign(spark):
    month = dt.date(2021, 1, 1)
    money = ", ".join(f"{c} decimal(22,2)" for c in ("sec_primary", "sec_secondary", "sec_tertiary", "icms"))
    rows = [(month, Decimal(5), Decimal(-3), None, Decimal(9)), (month, None, Decimal(1), None, Decimal(1)), (dt.date(2020, 1, 1), *[Decimal(7)] * 4)]
    panel = spark.createDataFrame(rows, f"period date, {money}")
    out = analyses.sector_monthly_pooled(panel, fx.lines(spark), dt.date(2020, 12, 1)).collect()
    assert {r.sector: tuple(r)[2:] for r in out} == {
        "PRIMÁRIO": (5, 1, 10, 0, 5),
        "SECUNDÁRIO": (-2, 0, 10, -2, 0),
        "TERCIÁRIO": (None, 2, 10, None, None),
    }


def test_share_bars(spark):
    columns = ["sec_primary", "sec_secondary", "sec_tertiary", "sec_electricity", "sec_fuels"]
    shares = spark.createDataFrame([(1, "2019", "T1", 0.35, -0.0, None, 1.2, -0.55)], "entity_id bigint, yr string, qtr string, " + ", ".join(f"{c} double" for c in columns))
    out = {r.sector_order: (r.label, r.bar_fixed) for r in analyses.sector_share_bars(shares, fx.lines(spark)).collect()}
    assert out == {1: ("35.00%", 0.35), 2: ("0.00%", 0.0), 3: (None, None), 4: ("120.00%", 1.2), 5: ("-55.00%", -0.55)}


def test_latest_priced_quarter_decides_real_growth(spark):
    first, second, third = (dt.date(2019, m, 1) for m in (1, 4, 7))
    rows = [(1, first, "icms", 1.0), (1, second, "icms", 1.25), (1, third, "icms", None), (1, first, "ipva", None), (2, first, "icms", 0.5)]
    index = spark.createDataFrame(rows, "entity_id bigint, quarter date, tax string, index_value double")
    out = sorted(tuple(r) for r in real.latest_real_growth(index).collect())
    assert out == [(1, "icms", second, 0.25, "25.00%"), (2, "icms", first, -0.5, "-50.00%")]


def test_labels_with_a_line_end_are_no_months(spark):
    labels = spark.createDataFrame([("dez 1999",), ("dez 1999\n",), ("DEZ/1999",)], "label string")
    month = dt.date(1999, 12, 1)
    assert [r[0] for r in labels.select(month_from_label("label")).collect()] == [month, None, month]
