"""Small invented inputs, built in the tests (all names and amounts are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from erario.schema import MEASURES, SHEET_DDL

SWAP_X = [("X", dt.date(2018, 3, 1))]

# state, yr, mo, five sectors, icms, ipva, itcd, other, total
GOLDEN_ROWS = [
    ("X", 1999, 12, 1, 1, 1, 1, 1, 5, 1, 1, 1, 8),
    ("X", 2018, 2, 5, 20, 40, 10, 20, 100, 10, 2, 3, 120),
    ("X", 2018, 3, 5, 20, 40, 10, 20, 100, 4, 20, 3, 130),
    ("X", 2018, 12, 10, 40, 80, 20, 40, 200, 10, 2, 4, 250),
    ("X", 2019, 1, 10, 20, 40, 10, 20, 100, 10, 2, 8, 120),
    ("X", 2019, 2, 15, 20, 35, 10, 20, 110, 22, 0, 8, 143),
    ("X", 2019, 4, 10, 30, 60, 20, 30, 150, 30, 3, 7, 192),
    ("X", 2019, 5, 10, 40, 100, 30, 70, 250, 25, 5, 10, 300),
    ("X", 2019, 7, 10, 20, 40, 10, 20, 190, 13, 10, 7, 245),
    ("Y", 2019, 1, 10, 20, 40, 10, 20, 190, 8, 2, 5, 237),
    ("Y", 2019, 4, 10, 20, 40, 10, 20, 100, 5, 2, 1, 108),
]

# One consumer price series; July 2019 deliberately missing.
GOLDEN_PRICES = [
    ("1999-12-01", 40.0), ("2000-01-01", 50.0), ("2018-02-01", 80.0), ("2018-03-01", 80.0),
    ("2018-12-01", 100.0), ("2019-01-01", 100.0), ("2019-02-01", 110.0), ("2019-04-01", 120.0),
    ("2019-05-01", 125.0),
]

ENTITY_OF = {"X": 1, "Y": 2}
LOADED = dt.datetime(2022, 4, 6, 10, 0, 0)


def sheet_row(state, yr, mo, values, entity_id=None, loaded_at=LOADED, co_periodo="", obs=None):
    money = [None if v is None else Decimal(v).quantize(Decimal("0.01")) for v in values]
    return ("00", co_periodo, state, entity_id or ENTITY_OF[state], yr, mo, *money, loaded_at, "made_up.xls", obs)


def sheet(spark, rows):
    return spark.createDataFrame(rows, SHEET_DDL)


def golden_sheet(spark):
    return sheet(spark, [sheet_row(r[0], r[1], r[2], r[3:]) for r in GOLDEN_ROWS])


def entities(spark, states=("X", "Y")):
    return spark.createDataFrame(
        [(ENTITY_OF[s], s, s, f"Entity {s}", "municipio", None) for s in states],
        "entity_id bigint, state string, uf string, name string, kind string, opened date",
    )


def prices(spark, rows=GOLDEN_PRICES, code="IPC_AMPLO_M"):
    return spark.createDataFrame(
        [(code, dt.date.fromisoformat(d), v) for d, v in rows], "code string, obs_date date, index_value double"
    )


def lines(spark):
    headers = [
        ("sec_primary", "1.1 - PRIMÁRIO", "sector", 1), ("sec_secondary", "1.2 - SECUNDÁRIO", "sector", 2),
        ("sec_tertiary", "1.3 - TERCIÁRIO", "sector", 3), ("sec_electricity", "2.1 - ENERGIA ELÉTRICA", "sector", 4),
        ("sec_fuels", "2.2 - PETRÓLEO, COMBUSTÍVEIS E LUBRIFICANTES", "sector", 5),
        ("total", "TOTAL GERAL DA RECEITA TRIBUTÁRIA", "tax", 1), ("icms", "TOTAL DA ARRECADAÇÃO DO ICMS", "tax", 2),
        ("ipva", "IPVA", "tax", 3), ("itcd", "ITCD", "tax", 4), ("other", "OUTROS", "tax", 5),
    ]
    return spark.createDataFrame(headers, "column_name string, source_header string, line_group string, display_order int")


assert len(MEASURES) == 10
