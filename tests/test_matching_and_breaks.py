"""Name matching, breaks in series, provisional prices, outliers and concentration against brute-force versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import statistics
from decimal import Decimal

import numpy as np
import pytest

from erario.plans import breaks, concentration, outliers, real, registry_match
from erario.schema import TAX_COLUMNS

ENTITY = "entity_id bigint, uf string, name string, _name string"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_names_match_as_if_all_were_compared(spark):
    draw = random.Random(2)
    names = ["".join(draw.choices("AB C", k=draw.randint(0, 7))).strip() for _ in range(120)]
    names = [" ".join(n.split()) for n in names]
    known = [(i, draw.choice("XY"), n) for i, n in enumerate(names)]
    asked = [(1000 + i, draw.choice("XYZ"), " ".join("".join(draw.choices("AB C", k=draw.randint(0, 8))).split())) for i in range(150)]
    entities = spark.createDataFrame([(i, g, f" {n.lower()}  ", None) for i, g, n in known], ENTITY)
    entries = spark.createDataFrame(asked + [(1, None, "A"), (2, "X", None), (1000, *asked[0][1:])], "entry_id bigint, uf string, entry_name string")
    expected = [(1, None, "A", None, None, 0), (2, "X", None, None, None, 0)]
    for key, group, name in [*asked, asked[0]]:
        near = [(edits(name, n), i) for i, g, n in known if g == group]
        least = min((d for d, _ in near), default=9)
        ids = [i for d, i in near if d == least] if least <= 2 else []
        expected.append((key, group, name, ids[0] if len(ids) == 1 else None, least if ids else None, len(ids)))
    found = registry_match.match_entity_names(entries, entities)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_accents_case_and_spaces_do_not_matter(spark):
    entities = spark.createDataFrame([(1, "CA", "São  João d'Água", None), (2, "CA", "Vêpa", None), (3, "CA", "Vepá", None)], ENTITY)
    entries = spark.createDataFrame([(7, "CA", "SAO JOAO DAGU"), (8, "CA", "vêpa"), (9, "CA", "JOAO")], "entry_id bigint, uf string, entry_name string")
    found = {r.entry_id: (r.matched_id, r.distance, r.n_nearest) for r in registry_match.match_entity_names(entries, entities).collect()}
    assert found == {7: (1, 2, 1), 8: (None, 0, 2), 9: (None, None, 0)}
    assert registry_match.match_entity_names(entries.limit(0), entities).count() == 0


def cost(t, y, cuts, penalty):
    """Squared residuals of separate lines plus the price of the cuts."""
    bounds = [0, *cuts, len(y)]
    noise = np.mean(np.diff(y) ** 2) / 2
    lines = [np.polyfit(t[i:j] - t[i], y[i:j], 1, full=True)[1] for i, j in zip(bounds, bounds[1:])]
    return sum(float(r[0]) if len(r) else 0.0 for r in lines) + penalty * math.log(len(y)) * noise * len(cuts)


@pytest.mark.parametrize("seed", range(12))
def test_cuts_are_the_best_of_all(seed):
    rng = np.random.default_rng(seed)
    t = np.cumsum(rng.integers(1, 3, 15)).astype(float)
    y = rng.normal(size=15) * 0.1 + np.repeat(rng.normal(size=3), 5)
    every = [c for k in range(5) for c in itertools.combinations(range(3, 13), k) if all(b - a >= 3 for a, b in zip((0, *c), (*c, 15)))]
    best = min(every, key=lambda c: cost(t, y, c, 0.3))
    assert breaks.best_cuts(t, y, least=3, penalty=0.3) == best


def months(count, start=2005):
    return [dt.date(start + i // 12, i % 12 + 1, 1) for i in range(count)]


def test_planted_shifts_are_found_and_steady_series_have_none(spark):
    draw = random.Random(4)
    rows = []
    for i, m in enumerate(months(96)):
        noise = math.exp(draw.gauss(0, 0.02))
        rows += [(1, m, round(1e6 * noise * (2 if i >= 40 else 1), 2)), (2, m, round(1e6 * noise * 1.01**i, 2)), (3, m, 5.0 if i else None)]
    rows += [(4, months(1)[0], 3.0), (5, months(1)[0], -3.0)]
    panel = spark.createDataFrame([(e, m, None if v is None else Decimal(str(v))) for e, m, v in rows], "entity_id bigint, period date, icms decimal(22,2)")
    found = {(r.entity_id, r.first_period): r for r in breaks.series_breaks(panel.repartition(5)).collect()}
    every = months(96)
    assert set(found) == {(1, every[0]), (1, every[40]), (2, every[0]), (3, every[1]), (4, every[0])}
    assert found[1, every[40]].shift == pytest.approx(math.log(2), abs=0.03)
    assert found[2, every[0]].monthly_growth == pytest.approx(math.log(1.01), abs=1e-3)
    assert (found[3, every[1]].n_values, found[3, every[1]].monthly_growth, found[4, every[0]].monthly_growth) == (95, 0.0, None)


def test_months_without_a_price_take_the_latest_earlier_one(spark):
    every = months(6)
    deflator = spark.createDataFrame([(every[1], 2.0), (every[2], None), (every[3], 4.0)], "period date, deflator double")
    nominal = spark.createDataFrame([(1, m, "icms", 2, Decimal(8)) for m in every], "entity_id bigint, period date, tax string, tax_order int, amount decimal(22,2)")
    out = real.provisional_real_revenue(nominal, deflator, nominal).orderBy("period").collect()
    assert [(r.price_period, r.is_provisional, r.real_amount) for r in out] == [
        (None, None, None), (every[1], False, 4.0), (every[1], True, 4.0), (every[3], False, 2.0), (every[3], True, 2.0), (every[3], True, 2.0)
    ]


def test_outliers_equal_a_plain_search(spark):
    draw = random.Random(9)
    kept = [m for m in months(90) if draw.random() > 0.1]
    rows = [(e, m, [None if draw.random() < 0.1 else Decimal(round(100 * math.exp(draw.gauss(0, 0.1)) * draw.choice([1] * 15 + [3, -1]), 2)).quantize(Decimal("0.01")) for _ in TAX_COLUMNS]) for e in (1, 2) for m in kept]
    panel = spark.createDataFrame([(e, m, *v) for e, m, v in rows], "entity_id bigint, period date, " + ", ".join(f"{c} decimal(22,2)" for c in TAX_COLUMNS))
    expected = {}
    for e, (i, tax) in itertools.product((1, 2), enumerate(TAX_COLUMNS)):
        amount = {m.year * 12 + m.month: v[i] for own, m, v in rows if own == e}
        growth = {t: math.log(float(a) / float(b)) for t, a in amount.items() if (b := amount.get(t - 12)) and a and a > 0 and b > 0}
        for t, g in growth.items():
            frame = [growth[s] for s in range(t - 24, t) if s in growth]
            if len(frame) >= 12:
                typical = statistics.median(frame)
                spread = statistics.median(abs(x - typical) for x in frame)
                if abs(g - typical) > 5 * spread + 1e-9:
                    expected[e, t, tax] = (g, typical, spread)
    found = {(r.entity_id, r.period.year * 12 + r.period.month, r.tax): (r.growth, r.typical, r.spread) for r in outliers.outlier_months(panel).collect()}
    assert len(expected) > 5 and set(found) == set(expected)
    assert all(found[k] == pytest.approx(expected[k]) for k in found)


def test_concentration_equals_sorting_in_python(spark):
    draw = random.Random(6)
    groups = {("A", 2020): [5] * 7, ("A", 2021): [draw.randint(-50, 10**6) for _ in range(60)], ("B", 2020): [0, 0], ("B", 2021): [7], ("C", 2020): [-9, 3], ("C", 2021): [100, 1, 1, 1, 97, 97]}
    rows, expected = [], {}
    for (state, yr), totals in groups.items():
        rows += [(state, yr, Decimal(total)) for total in totals]
        n, whole, down = len(totals), sum(totals), sorted(totals, reverse=True)
        gini = sum(abs(a - b) for a in totals for b in totals) / (2 * n * whole) if whole > 0 else None
        half = next(k for k in range(1, n + 1) if 2 * sum(down[:k]) >= whole) if whole > 0 else None
        expected[state, yr] = (n, whole, statistics.median(totals), gini, half)
    annual = spark.createDataFrame([*rows, ("A", 2021, None)], "state string, yr int, total decimal(32,2)")
    found = concentration.revenue_concentration(annual).collect()
    assert {(r.state, r.yr) for r in found} == set(expected)
    for r in found:
        assert tuple(r)[2:] == pytest.approx(expected[r.state, r.yr])
