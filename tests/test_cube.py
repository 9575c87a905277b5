"""Every level of the revenue cube against sums in Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from itertools import product

from erario.plans.cube import revenue_cube


def test_each_level_equals_its_own_sums(spark):
    """Entities and amounts are made up for the test; one entity has no kind, one month no total."""
    kinds = {1: "municipio", 2: "consorcio", 3: None}
    states = {1: "X", 2: "X", 3: "Y"}
    rows = [(e, states[e], dt.date(y, m, 1), Decimal(e * m), None if (e, m) == (1, 4) else Decimal(y - 2000 + e))
            for e, y, m in product(kinds, (2019, 2020), (1, 2, 4, 12))]
    panel = spark.createDataFrame(rows, "entity_id bigint, state string, period date, icms decimal(22,2), total decimal(22,2)")
    entities = spark.createDataFrame(list(kinds.items()), "entity_id bigint, kind string")

    expected = defaultdict(lambda: [0, 0, 0, 0])
    for e, state, period, icms, total in rows:
        places = {"state and kind": (state, kinds[e]), "state": (state, None), "kind": (None, kinds[e]), "all": (None, None)}
        spans = {"quarter": (period.year, (period.month + 2) // 3), "year": (period.year, None), "all": (None, None)}
        for place, span in product(places, spans):
            sums = expected[place, span, *places[place], *spans[span]]
            for i, v in enumerate((icms, total or 0, 1, int(total is None))):
                sums[i] += v
    found = revenue_cube(panel, entities).collect()
    assert len(found) == len(expected)
    # Where no month has a total, neither has the sum.
    expected = {k: [icms, None if months == missing else total, months, missing] for k, (icms, total, months, missing) in expected.items()}
    assert {tuple(r[:6]): list(r[6:]) for r in found} == expected
