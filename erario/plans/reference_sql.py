"""Reference SQL (DuckDB dialect) stating what each analysis returns.

Tests run these over the same input tables, registered as views under their
table names, and compare the results with the Spark plans.  They are written
for clarity, not speed: the current version is picked with a ranking window
instead of the aggregate the Spark plan uses.
"""

from __future__ import annotations

from erario.schema import MEASURES, SECTOR_COLUMNS

_M = ", ".join(MEASURES)
_GREATEST = ", ".join(f"max({c}) AS {c}" for c in MEASURES)


def _strict(c: str, cast: str | None = None, alias: str | None = None) -> str:
    expr = f"CASE WHEN count({c}) = count(*) THEN sum({c}) END"
    if cast:
        expr = f"CAST({expr} AS {cast})"
    return f"{expr} AS {alias or c}"


def _ratio(a: str, b: str) -> str:
    return f"CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0)"


def _nulls(cols) -> str:
    return " + ".join(f"(count(*) - count({c}))" for c in cols)


# Versions and the current table: latest loaded_at per entity-month; where rows
# of one load differ, each column takes its greatest non-null value.
CURRENT_CTE = f"""
sheet_rows AS (
  SELECT entity_id, CASE WHEN mo BETWEEN 1 AND 12 THEN make_date(yr, mo, 1) END AS period,
         loaded_at, {_GREATEST}
  FROM revenue_sheet WHERE mo BETWEEN 1 AND 12
  GROUP BY 1, 2, 3
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY entity_id, period ORDER BY loaded_at DESC) AS rn
  FROM sheet_rows
),
n_versions AS (
  SELECT entity_id, period, CAST(count(DISTINCT loaded_at) AS INTEGER) AS n_versions
  FROM sheet_rows GROUP BY entity_id, period
),
current_rows AS (
  SELECT r.entity_id, e.state, r.period, {", ".join("r." + c for c in MEASURES)}, r.loaded_at, v.n_versions
  FROM ranked r JOIN tax_entities e ON e.entity_id = r.entity_id
  JOIN n_versions v ON v.entity_id = r.entity_id AND v.period = r.period
  WHERE r.rn = 1
)"""

_SWAP = "state = 'Campos Áureos' AND period = DATE '2018-03-01'"
PANEL_CTE = (
    CURRENT_CTE
    + f""",
panel AS (
  SELECT entity_id, state, period, {", ".join(SECTOR_COLUMNS)}, icms,
         CASE WHEN {_SWAP} THEN itcd ELSE ipva END AS ipva,
         CASE WHEN {_SWAP} THEN ipva ELSE itcd END AS itcd,
         other, total
  FROM current_rows WHERE period > DATE '1999-12-01'
)"""
)

# Deflator: consumer price index from 2000 on, relative to its first month.
DEFLATOR_CTE = """
price_months AS (
  SELECT CAST(date_trunc('month', obs_date) AS DATE) AS period, max(index_value) AS index_value
  FROM price_index WHERE code = 'IPC_AMPLO_M' AND year(obs_date) > 1999
  GROUP BY 1
),
deflator AS (
  SELECT period, index_value,
         index_value / NULLIF(first_value(index_value) OVER (ORDER BY period
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS deflator
  FROM price_months
)"""

_TAXES = [("total", 1), ("icms", 2), ("ipva", 3), ("itcd", 4), ("other", 5)]
_INDEX = [("total", 1), ("icms", 2), ("ipva", 3), ("itcd", 4)]
_COMPONENTS = [("icms", 1), ("ipva", 2), ("itcd", 3), ("other", 4)]


def _values(pairs) -> str:
    return "(VALUES " + ", ".join(f"('{n}', {o})" for n, o in pairs) + ") AS t(tax, tax_order)"


def _pick(name_col: str, cols) -> str:
    return "CASE " + " ".join(f"WHEN {name_col} = '{c}' THEN {c}" for c in cols) + " END"


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


SCAN_REVENUE_SQL = f"""
SELECT s.entity_id, e.state, make_date(s.yr, s.mo, 1) AS period, {", ".join("s." + c for c in MEASURES)}, s.loaded_at
FROM revenue_sheet s JOIN tax_entities e ON e.entity_id = s.entity_id
WHERE s.mo BETWEEN 1 AND 12
"""

REVENUE_REJECTS_SQL = """
SELECT s.*, CASE WHEN s.mo IS NULL OR s.mo NOT BETWEEN 1 AND 12 THEN 'bad_month' ELSE 'unknown_entity' END AS reason
FROM revenue_sheet s
WHERE s.mo IS NULL OR s.mo NOT BETWEEN 1 AND 12
   OR s.entity_id NOT IN (SELECT entity_id FROM tax_entities WHERE entity_id IS NOT NULL)
"""

CURRENT_REVENUE_SQL = _with(CURRENT_CTE) + " SELECT * FROM current_rows"

CLEAN_PANEL_SQL = _with(PANEL_CTE) + " SELECT * FROM panel"

REVENUE_AS_OF_SQL = (
    _with(CURRENT_CTE.replace("WHERE mo BETWEEN 1 AND 12", "WHERE mo BETWEEN 1 AND 12 AND loaded_at <= TIMESTAMP '2020-01-01 00:00:00'"))
    + " SELECT entity_id, state, period, icms, ipva, itcd, other, total, loaded_at FROM current_rows"
)

REVISION_HISTORY_SQL = """
WITH one AS (
  SELECT entity_id, make_date(yr, mo, 1) AS period, loaded_at, max(total) AS total
  FROM revenue_sheet
  WHERE mo BETWEEN 1 AND 12 AND entity_id IN (SELECT entity_id FROM tax_entities)
  GROUP BY 1, 2, 3
)
SELECT entity_id, period, CAST(count(*) AS INTEGER) AS n_versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       CAST(first(total ORDER BY loaded_at) AS DECIMAL(22,2)) AS total_first,
       CAST(first(total ORDER BY loaded_at DESC) AS DECIMAL(22,2)) AS total_last,
       CAST(first(total ORDER BY loaded_at DESC) - first(total ORDER BY loaded_at) AS DECIMAL(23,2)) AS total_change
FROM one GROUP BY entity_id, period HAVING count(*) >= 2
"""

_RELATIVE_REVISION = "CAST(total_change AS DOUBLE) / NULLIF(abs(CAST(total_first AS DOUBLE)), 0)"
REVISION_ALERTS_SQL = (
    "WITH h AS (" + REVISION_HISTORY_SQL + ")"
    + f" SELECT *, {_RELATIVE_REVISION} AS relative_change FROM h"
    + f" WHERE coalesce(abs({_RELATIVE_REVISION}) > 0.05, total_last IS DISTINCT FROM total_first)"
)

LATE_LOADS_SQL = """
WITH v AS (
  SELECT entity_id, make_date(yr, mo, 1) AS period, loaded_at,
         CAST(datediff('day', make_date(yr, mo, 1) + INTERVAL 1 MONTH, CAST(loaded_at AS DATE)) AS INTEGER) AS days_late,
         max(total) AS total
  FROM revenue_sheet WHERE mo BETWEEN 1 AND 12
  GROUP BY 1, 2, 3, 4
)
SELECT entity_id, period, loaded_at, days_late, total FROM v WHERE days_late > 90
"""

SWAP_CORRECTION_SQL = (
    _with(CURRENT_CTE)
    + """
SELECT entity_id, period, ipva AS ipva_before, itcd AS itcd_before, itcd AS ipva_after, ipva AS itcd_after
FROM current_rows WHERE state = 'Campos Áureos' AND period = DATE '2018-03-01'
"""
)

SWAP_SUSPECTS_SQL = (
    _with(CURRENT_CTE)
    + f"""
SELECT state, period, count(*) FILTER (ipva IS NOT NULL AND itcd IS NOT NULL) AS n_compared,
       count(*) FILTER (itcd > ipva) AS n_exceeding, {_SWAP} AS is_listed
FROM current_rows WHERE period > DATE '1999-12-01' GROUP BY state, period
HAVING count(*) FILTER (itcd > ipva) > 0.5 * count(*) FILTER (ipva IS NOT NULL AND itcd IS NOT NULL)
"""
)

ANNUAL_REVENUE_SQL = (
    _with(PANEL_CTE)
    + f"""
SELECT entity_id, state, CAST(year(period) AS INTEGER) AS yr,
       {", ".join(_strict(c, "DECIMAL(38,2)") for c in MEASURES)}, count(*) AS n_months
FROM panel GROUP BY entity_id, state, year(period)
"""
)

QUARTERLY_REVENUE_SQL = (
    _with(PANEL_CTE)
    + f"""
SELECT entity_id, CAST(date_trunc('quarter', period) AS DATE) AS quarter,
       {", ".join(_strict(c, "DECIMAL(38,2)") for c in MEASURES)}, count(*) AS n_months
FROM panel GROUP BY 1, 2
"""
)

STATE_MONTHLY_REVENUE_SQL = (
    _with(PANEL_CTE)
    + f"""
SELECT state, period, {", ".join(_strict(c, "DECIMAL(38,2)") for c in MEASURES)},
       count(*) AS n_entities, CAST({_nulls(MEASURES)} AS BIGINT) AS n_null
FROM panel GROUP BY state, period
"""
)

ANNUAL_REVENUE_BY_KIND_SQL = (
    _with(PANEL_CTE)
    + f"""
SELECT p.state, e.kind, CAST(year(p.period) AS INTEGER) AS yr,
       {_strict("p.total", "DECIMAL(38,2)", "total")}, {_strict("p.icms", "DECIMAL(38,2)", "icms")},
       count(DISTINCT p.entity_id) AS n_entities, count(*) AS n_months
FROM panel p JOIN tax_entities e ON e.entity_id = p.entity_id
GROUP BY p.state, e.kind, year(p.period)
"""
)


REVENUE_CUBE_SQL = (
    _with(PANEL_CTE)
    + """, months AS (
  SELECT p.state, e.kind, CAST(year(p.period) AS INTEGER) AS yr, CAST(quarter(p.period) AS INTEGER) AS quarter, p.icms, p.total
  FROM panel p JOIN tax_entities e ON e.entity_id = p.entity_id
)
SELECT CASE WHEN grouping(state) + grouping(kind) = 0 THEN 'state and kind' WHEN grouping(state) = 0 THEN 'state'
            WHEN grouping(kind) = 0 THEN 'kind' ELSE 'all' END AS place,
       CASE WHEN grouping(quarter) = 0 THEN 'quarter' WHEN grouping(yr) = 0 THEN 'year' ELSE 'all' END AS span,
       state, kind, yr, quarter, CAST(sum(icms) AS DECIMAL(38,2)) AS icms, CAST(sum(total) AS DECIMAL(38,2)) AS total,
       count(*) AS n_months, count(*) - count(total) AS n_missing
FROM months GROUP BY CUBE (state, kind), ROLLUP (yr, quarter)
"""
)


def _change(source: str, order: str, cols, tail: str = "") -> str:
    lags = ", ".join(
        f"CAST({c} - lag({c}) OVER w AS DOUBLE) / NULLIF(CAST(lag({c}) OVER w AS DOUBLE), 0) AS {c}" for c in cols
    )
    return f"SELECT entity_id, {order}, {lags}{tail} FROM {source} WINDOW w AS (PARTITION BY entity_id ORDER BY {order})"


_YEARLY = (
    ", yearly AS (SELECT entity_id, CAST(year(period) AS INTEGER) AS yr, "
    + ", ".join(_strict(c) for c in ["total", "icms", "ipva", "itcd"])
    + ", count(*) AS n_months FROM panel GROUP BY 1, 2)"
)
ANNUAL_CHANGE_SQL = _with(PANEL_CTE) + _YEARLY + " " + _change("yearly", "yr", ["total", "icms", "ipva", "itcd"], ", n_months")

_QUARTERLY = (
    ", quarterly AS (SELECT entity_id, CAST(date_trunc('quarter', period) AS DATE) AS quarter, "
    + ", ".join(_strict(c) for c in ["total", "icms", "ipva", "itcd"])
    + " FROM panel GROUP BY 1, 2)"
)
QUARTERLY_CHANGE_SQL = _with(PANEL_CTE) + _QUARTERLY + " " + _change("quarterly", "quarter", ["total", "icms", "ipva", "itcd"])

MONTHLY_CHANGE_SQL = (
    _with(PANEL_CTE)
    + ", recent AS (SELECT * FROM panel WHERE period > DATE '2017-11-01') "
    + _change("recent", "period", ["total", "icms", "ipva", "itcd"]).replace(
        "SELECT entity_id, period,", "SELECT entity_id, state, period,"
    )
)


def _shares(group_exprs: str, group_names: str, where: str = "") -> str:
    sums = ", ".join(_strict(c) for c in ["icms", "ipva", "itcd", "other", "total"])
    shares = ", ".join(f"{_ratio(c, 'total')} AS {c}" for c in ["icms", "ipva", "itcd", "other"])
    return (
        _with(PANEL_CTE)
        + f", sums AS (SELECT {group_exprs}, {sums}, count(*) AS n_months FROM panel {where} GROUP BY {group_names})"
        + f" SELECT {group_names}, {shares}, n_months FROM sums"
    )


ANNUAL_TAX_SHARES_SQL = _shares(
    "entity_id, state, CAST(year(period) AS INTEGER) AS yr", "entity_id, state, yr", "WHERE period > DATE '2014-12-01'"
)
QUARTERLY_TAX_SHARES_SQL = _shares(
    "entity_id, CAST(date_trunc('quarter', period) AS DATE) AS quarter", "entity_id, quarter"
)

ANNUAL_TAX_SHARES_BY_STATE_SQL = (
    _with(PANEL_CTE)
    + ", sums AS (SELECT state, CAST(year(period) AS INTEGER) AS yr, "
    + ", ".join(_strict(c) for c in ["icms", "ipva", "itcd", "other", "total"])
    + f", CAST({_nulls(['icms', 'ipva', 'itcd', 'other', 'total'])} AS BIGINT) AS n_null"
    + " FROM panel WHERE period > DATE '2014-12-01' GROUP BY 1, 2) SELECT state, yr, "
    + ", ".join(f"{_ratio(c, 'total')} AS {c}" for c in ["icms", "ipva", "itcd", "other"])
    + ", n_null FROM sums"
)

ENTITY_SHARE_OF_STATE_SQL = (
    _with(PANEL_CTE)
    + f""", sm AS (
  SELECT state, period, {_strict("icms", "DECIMAL(38,2)", "state_icms")}, {_strict("total", "DECIMAL(38,2)", "state_total")}
  FROM panel GROUP BY state, period)
SELECT p.entity_id, p.state, p.period, sm.state_icms, sm.state_total,
       {_ratio("p.icms", "sm.state_icms")} AS icms_share, {_ratio("p.total", "sm.state_total")} AS total_share
FROM panel p JOIN sm ON sm.state = p.state AND sm.period = p.period
"""
)

_SECTOR_LABELS = """sector_labels AS (
  SELECT column_name, substr(source_header, 7) AS sector, display_order AS sector_order
  FROM revenue_lines WHERE line_group = 'sector')"""


def _sector_long(source: str, ids: str, value_fmt: str, extra: str = "") -> str:
    pick = "CASE " + " ".join(f"WHEN l.column_name = '{c}' THEN {value_fmt.format(c=c)}" for c in SECTOR_COLUMNS) + " END"
    return f"SELECT {ids}, l.sector, l.sector_order, {pick} AS amount{extra} FROM {source} s CROSS JOIN sector_labels l"


SECTOR_QUARTERLY_SQL = (
    _with(PANEL_CTE, _SECTOR_LABELS)
    + ", q AS (SELECT entity_id, CAST(date_trunc('quarter', period) AS DATE) AS quarter, "
    + ", ".join(_strict(c) for c in SECTOR_COLUMNS)
    + " FROM panel WHERE period > DATE '2018-12-01' GROUP BY 1, 2) "
    + _sector_long("q", "s.entity_id, s.quarter", "CAST(s.{c} AS DOUBLE) / 1e6")
)

SECTOR_QUARTERLY_POOLED_SQL = (
    _with(PANEL_CTE, _SECTOR_LABELS)
    + ", q AS (SELECT state, CAST(date_trunc('quarter', period) AS DATE) AS quarter, "
    + ", ".join(_strict(c) for c in SECTOR_COLUMNS)
    + ", "
    + ", ".join(f"CAST(count(*) - count({c}) AS BIGINT) AS n_{c}" for c in SECTOR_COLUMNS)
    + " FROM panel WHERE period > DATE '2018-12-01' GROUP BY 1, 2) "
    + _sector_long(
        "q",
        "s.state, s.quarter",
        "CAST(s.{c} AS DOUBLE) / 1e6",
        ", CASE " + " ".join(f"WHEN l.column_name = '{c}' THEN s.n_{c}" for c in SECTOR_COLUMNS) + " END AS n_null",
    )
)

_FIVE = " + ".join(SECTOR_COLUMNS)
SECTOR_QUARTERLY_SHARES_SQL = (
    _with(PANEL_CTE)
    + ", q AS (SELECT entity_id, CAST(date_trunc('quarter', period) AS DATE) AS quarter, "
    + ", ".join(_strict(c) for c in SECTOR_COLUMNS)
    + " FROM panel WHERE period > DATE '2018-12-01' GROUP BY 1, 2) SELECT entity_id, "
    + "CAST(year(quarter) AS VARCHAR) AS yr, 'T' || CAST(quarter(quarter) AS VARCHAR) AS qtr, "
    + ", ".join(f"round_even({_ratio(c, '(' + _FIVE + ')')} * 100, 0) / 100 AS {c}" for c in SECTOR_COLUMNS)
    + " FROM q"
)


def _stack(cols, name_col: str) -> tuple[str, str]:
    lows, highs = [], []
    up, down = "CAST(0 AS DECIMAL(38,2))", "CAST(0 AS DECIMAL(38,2))"
    for c in cols:
        lows.append(f"WHEN {name_col} = '{c}' THEN CASE WHEN {c} >= 0 THEN {up} WHEN {c} < 0 THEN {down} + {c} END")
        highs.append(f"WHEN {name_col} = '{c}' THEN CASE WHEN {c} >= 0 THEN {up} + {c} WHEN {c} < 0 THEN {down} END")
        up = f"({up} + CASE WHEN {c} > 0 THEN {c} ELSE 0 END)"
        down = f"({down} + CASE WHEN {c} < 0 THEN {c} ELSE 0 END)"
    return (
        "CAST(CASE " + " ".join(lows) + " END AS DECIMAL(38,2))",
        "CAST(CASE " + " ".join(highs) + " END AS DECIMAL(38,2))",
    )


_SM_LOW, _SM_HIGH = _stack(SECTOR_COLUMNS[:3], "l.column_name")
SECTOR_MONTHLY_SQL = (
    _with(PANEL_CTE, _SECTOR_LABELS)
    + f"""
SELECT p.entity_id, p.period, l.sector,
       CASE {" ".join(f"WHEN l.column_name = '{c}' THEN p.{c}" for c in SECTOR_COLUMNS[:3])} END AS amount,
       p.icms, {_SM_LOW} AS stack_low, {_SM_HIGH} AS stack_high
FROM panel p CROSS JOIN sector_labels l
WHERE p.period > DATE '2020-12-01' AND l.column_name IN ('sec_primary', 'sec_secondary', 'sec_tertiary')
"""
)

SECTOR_MONTHLY_SHARES_SQL = (
    _with(PANEL_CTE)
    + f"""
SELECT p.entity_id, p.period, l.column_name AS sector, l.display_order AS sector_order,
       CASE {" ".join(f"WHEN l.column_name = '{c}' THEN p.{c}" for c in SECTOR_COLUMNS)} END AS amount,
       CAST({_FIVE} AS DECIMAL(38,2)) AS group_total,
       {_ratio("CASE " + " ".join(f"WHEN l.column_name = '{c}' THEN p.{c}" for c in SECTOR_COLUMNS) + " END", "(" + _FIVE + ")")} AS share
FROM panel p CROSS JOIN revenue_lines l WHERE l.line_group = 'sector'
"""
)

_TS_LOW, _TS_HIGH = _stack(["icms", "ipva", "itcd", "other"], "t.tax")
TAX_STACK_OFFSETS_SQL = (
    _with(PANEL_CTE)
    + f"""
SELECT p.entity_id, p.period, t.tax, t.tax_order, {_pick("t.tax", ["icms", "ipva", "itcd", "other"])} AS amount,
       {_TS_LOW} AS stack_low, {_TS_HIGH} AS stack_high
FROM panel p CROSS JOIN {_values(_COMPONENTS)}
"""
)


def _index_sql(key: str, where: str, extra_sums: str = "", extra_out: str = "", source: str = "panel", values=None) -> str:
    values = values or (lambda c: c)
    sums = ", ".join(_strict(values(c), alias=c) for c in ["total", "icms", "ipva", "itcd"])
    keys = key + ", " if key else ""
    part = f"PARTITION BY {key} " if key else ""
    rebased = ", ".join(
        f"{_ratio(c, f'first_value({c}) OVER (' + part + 'ORDER BY quarter ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)')} AS {c}"
        for c in ["total", "icms", "ipva", "itcd"]
    )
    base = f"min(quarter) OVER ({part.strip()}) AS base_quarter" if key else "min(quarter) OVER () AS base_quarter"
    return (
        f", q AS (SELECT {keys}CAST(date_trunc('quarter', period) AS DATE) AS quarter, {sums}{extra_sums}"
        f" FROM {source} {where} GROUP BY {keys}2)".replace("GROUP BY entity_id, 2", "GROUP BY 1, 2").replace(
            "GROUP BY state, 2", "GROUP BY 1, 2"
        ).replace("GROUP BY 2", "GROUP BY 1")
        + f", r AS (SELECT {keys}quarter, {rebased}, {base}{extra_out} FROM q)"
    )


NOMINAL_INDEX_SQL = (
    _with(PANEL_CTE)
    + _index_sql("entity_id", "WHERE period > DATE '2018-12-01'", ", count(*) AS n_months", ", n_months")
    + f" SELECT r.entity_id, r.quarter, t.tax, t.tax_order, {_pick('t.tax', ['total', 'icms', 'ipva', 'itcd'])} AS index_value,"
    + f" r.base_quarter, r.n_months FROM r CROSS JOIN {_values(_INDEX)}"
)

NOMINAL_INDEX_BY_STATE_SQL = (
    _with(PANEL_CTE)
    + _index_sql("state", "WHERE period > DATE '2018-12-01'")
    + f" SELECT r.state, r.quarter, t.tax, t.tax_order, {_pick('t.tax', ['total', 'icms', 'ipva', 'itcd'])} AS index_value"
    + f" FROM r CROSS JOIN {_values(_INDEX)}"
)

NOMINAL_INDEX_POOLED_SQL = (
    _with(PANEL_CTE)
    + _index_sql(
        "",
        "WHERE period > DATE '2018-12-01'",
        ", " + ", ".join(f"CAST(count(*) - count({c}) AS BIGINT) AS n_{c}" for c in ["total", "icms", "ipva", "itcd"]),
        ", " + ", ".join(f"n_{c}" for c in ["total", "icms", "ipva", "itcd"]),
    )
    + f" SELECT r.quarter, t.tax, t.tax_order, {_pick('t.tax', ['total', 'icms', 'ipva', 'itcd'])} AS index_value, "
    + "CASE " + " ".join(f"WHEN t.tax = '{c}' THEN r.n_{c}" for c in ["total", "icms", "ipva", "itcd"]) + " END AS n_null"
    + f" FROM r CROSS JOIN {_values(_INDEX)}"
)

# Yearly index: full years (twelve months) are divided by the entity's first full year.
ANNUAL_INDEX_SQL = (
    _with(PANEL_CTE)
    + ", y AS (SELECT entity_id, CAST(year(period) AS INTEGER) AS yr, "
    + ", ".join(_strict(c) for c in ["total", "icms", "ipva", "itcd"])
    + ", count(*) AS n_months FROM panel WHERE period > DATE '2014-12-01' GROUP BY 1, 2)"
    + ", b AS (SELECT *, min(CASE WHEN n_months = 12 THEN yr END) OVER (PARTITION BY entity_id) AS base_year FROM y)"
    + ", r AS (SELECT entity_id, yr, base_year, n_months, "
    + ", ".join(
        f"CASE WHEN n_months = 12 THEN "
        f"{_ratio(c, f'max(CASE WHEN yr = base_year THEN {c} END) OVER (PARTITION BY entity_id)')} END AS {c}"
        for c in ["total", "icms", "ipva", "itcd"]
    )
    + " FROM b)"
    + f" SELECT r.entity_id, r.yr, t.tax, t.tax_order, {_pick('t.tax', ['total', 'icms', 'ipva', 'itcd'])} AS index_value,"
    + f" r.base_year, r.n_months FROM r CROSS JOIN {_values(_INDEX)}"
)

LATEST_GROWTH_SQL = (
    "WITH idx AS (" + NOMINAL_INDEX_SQL + ")"
    + """, last AS (SELECT *, max(quarter) OVER (PARTITION BY entity_id) AS lq FROM idx)
SELECT entity_id, quarter, tax, index_value - 1 AS growth,
       CASE WHEN index_value IS NOT NULL THEN format('{:.2f}', (index_value - 1) * 100) || '%' END AS label
FROM last WHERE quarter = lq
"""
)

NOMINAL_REVENUE_SQL = (
    _with(PANEL_CTE)
    + f"""
SELECT p.entity_id, p.state, p.period, t.tax, t.tax_order, t.tax = 'total' AS is_total,
       {_pick("t.tax", ["total", "icms", "ipva", "itcd", "other"])} AS amount,
       CAST({_pick("t.tax", ["total", "icms", "ipva", "itcd", "other"])} AS DOUBLE) / 1e6 AS amount_millions,
       p.period BETWEEN DATE '2020-01-01' AND DATE '2020-12-01' AS in_band
FROM panel p CROSS JOIN {_values(_TAXES)}
"""
)

REVENUE_LINES_LONG_SQL = (
    _with(PANEL_CTE)
    + f"""
SELECT p.entity_id, p.period, l.column_name AS line, l.source_header AS header, l.line_group, l.display_order,
       {_pick("l.column_name", MEASURES).replace("THEN ", "THEN p.")} AS amount, p.total
FROM panel p CROSS JOIN revenue_lines l
"""
)

PIVOT_TAX_WIDE_SQL = _with(PANEL_CTE) + " SELECT entity_id, period, total, icms, ipva, itcd, other FROM panel"

SORT_PERIOD_AMOUNT_SQL = (
    "WITH nominal AS (" + NOMINAL_REVENUE_SQL + ")"
    + """
SELECT entity_id, period, tax, amount,
       row_number() OVER (PARTITION BY entity_id ORDER BY period, amount DESC NULLS LAST, tax_order) AS pos
FROM nominal
"""
)

FORMAT_AMOUNTS_BR_SQL = (
    "WITH nominal AS (" + NOMINAL_REVENUE_SQL + ")"
    + """
SELECT entity_id, period, tax,
       translate(format('{:,.2f}', amount), ',.', '.,') AS amount_text,
       translate(format('{:,.2f}', round(amount * 0.000001, 2)), ',.', '.,') AS millions_text
FROM nominal
"""
)

_SHARES_LONG = (
    "WITH shares AS (" + ANNUAL_TAX_SHARES_SQL + "), long AS ("
    + "SELECT s.entity_id, s.yr, t.tax, "
    + _pick("t.tax", ["icms", "ipva", "itcd", "other"]).replace("THEN ", "THEN s.")
    + f" AS share FROM shares s CROSS JOIN {_values(_COMPONENTS)})"
)

FORMAT_PERCENT_LABELS_SQL = (
    _SHARES_LONG
    + " SELECT entity_id, yr, tax, share, CASE WHEN share IS NOT NULL THEN format('{:.2f}', share * 100) || '%' END AS label FROM long"
)

SHARE_TABLE_BARS_SQL = (
    _SHARES_LONG
    + f""" SELECT entity_id, yr, tax, share, share / 1.0 AS bar_fixed,
       {_ratio("share", "max(share) OVER (PARTITION BY entity_id, tax)")} AS bar_column FROM long"""
)

_MONTHS = "['jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set', 'out', 'nov', 'dez']"
PERIOD_LABELS_SQL = (
    _with(PANEL_CTE)
    + f""", periods AS (SELECT DISTINCT period, CAST(date_trunc('quarter', period) AS DATE) AS quarter FROM panel)
SELECT period, {_MONTHS}[month(period)] || CAST(year(period) AS VARCHAR) AS month_label, quarter,
       CAST(year(quarter) AS VARCHAR) || ' Q' || CAST(quarter(quarter) AS VARCHAR) AS quarter_label,
       CAST(year(quarter) AS VARCHAR) || 'Q' || CAST(quarter(quarter) AS VARCHAR) AS quarter_code,
       CAST(year(quarter) AS VARCHAR) AS yr, 'T' || CAST(quarter(quarter) AS VARCHAR) AS qtr
FROM periods
"""
)

TOTAL_RECONCILIATION_SQL = (
    _with(PANEL_CTE)
    + """, parts AS (SELECT entity_id, period, total, CAST(icms + ipva + itcd + other AS DECIMAL(25,2)) AS parts FROM panel)
SELECT entity_id, period, total, parts, CAST(total - parts AS DECIMAL(26,2)) AS gap,
       CASE WHEN total - parts IS NULL THEN 'missing' WHEN total - parts < 0 THEN 'short'
            WHEN total - parts = 0 THEN 'equal' ELSE 'over' END AS status
FROM parts
"""
)

SECTOR_RECONCILIATION_SQL = (
    _with(PANEL_CTE)
    + f""", s AS (SELECT *, CAST({_FIVE} AS DECIMAL(25,2)) AS sectors FROM panel)
SELECT entity_id, period, icms, sectors, CAST(icms - sectors AS DECIMAL(26,2)) AS unallocated,
       {_ratio("sectors", "icms")} AS allocated_share,
       {" OR ".join(f"coalesce({c} < 0, false)" for c in SECTOR_COLUMNS)} AS has_negative
FROM s
"""
)

PERIOD_EXTENT_SQL = (
    _with(PANEL_CTE)
    + " SELECT entity_id, state, min(period) AS first_period, max(period) AS last_period, count(*) AS n_months"
    + " FROM panel GROUP BY entity_id, state"
)

MISSING_MONTHS_SQL = (
    _with(PANEL_CTE)
    + """, span AS (SELECT entity_id, min(period) AS lo, max(period) AS hi FROM panel GROUP BY entity_id),
cal AS (SELECT entity_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS period FROM span)
SELECT c.entity_id, c.period,
       (SELECT max(p.period) FROM panel p WHERE p.entity_id = c.entity_id AND p.period < c.period) AS prev_period,
       (SELECT min(p.period) FROM panel p WHERE p.entity_id = c.entity_id AND p.period > c.period) AS next_period
FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM panel p WHERE p.entity_id = c.entity_id AND p.period = c.period)
"""
)

PERIOD_CALENDAR_SQL = (
    _with(PANEL_CTE)
    + """, span AS (SELECT entity_id, min(period) AS lo, max(period) AS hi FROM panel GROUP BY entity_id),
cal AS (SELECT entity_id, CAST(unnest(generate_series(lo, hi, INTERVAL 3 MONTH)) AS DATE) AS period FROM span)
SELECT c.entity_id, c.period,
       EXISTS (SELECT 1 FROM panel p WHERE p.entity_id = c.entity_id AND p.period = c.period) AS present
FROM cal c
"""
)

LATEST_PERIOD_ROWS_SQL = (
    _with(PANEL_CTE)
    + f""", ranked_panel AS (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY period DESC) AS k FROM panel)
SELECT entity_id, state, period, {_M} FROM ranked_panel WHERE k = 1
"""
)

MONTH_LABEL_CHECK_SQL = f"""
WITH d AS (SELECT DISTINCT co_periodo, yr, mo FROM revenue_sheet),
n AS (SELECT *, regexp_replace(replace(lower(trim(co_periodo)), '/', ' '), ' +', ' ', 'g') AS t FROM d),
p AS (
  SELECT co_periodo, yr, mo,
         CASE WHEN regexp_full_match(t, '[a-z]{{3}} [0-9]{{4}}') AND list_position({_MONTHS}, substr(t, 1, 3)) > 0
              THEN make_date(CAST(substr(t, 5, 4) AS INTEGER), list_position({_MONTHS}, substr(t, 1, 3)), 1) END AS label_period,
         CASE WHEN mo BETWEEN 1 AND 12 THEN make_date(yr, mo, 1) END AS part_period
  FROM n)
SELECT co_periodo, yr, mo, label_period, part_period, coalesce(label_period = part_period, false) AS agrees FROM p
"""

STATE_NAME_CHECK_SQL = """
WITH fold AS (
  SELECT DISTINCT state AS canonical, strip_accents(lower(regexp_replace(trim(state), ' +', ' ', 'g'))) AS k FROM tax_entities),
s AS (
  SELECT r.state, r.id_uf, e.state AS entity_state,
         (SELECT f.canonical FROM fold f WHERE f.k = strip_accents(lower(regexp_replace(trim(r.state), ' +', ' ', 'g')))) AS canonical
  FROM revenue_sheet r LEFT JOIN tax_entities e ON e.entity_id = r.entity_id)
SELECT state, id_uf, max(canonical) AS canonical, count(*) AS n_rows,
       count(*) FILTER (WHERE entity_state IS NULL OR canonical IS NULL OR entity_state <> canonical) AS n_mismatch
FROM s GROUP BY state, id_uf
"""

SCAN_PRICE_SERIES_SQL = """
SELECT code, CAST(date_trunc('month', obs_date) AS DATE) AS period, max(index_value) AS index_value
FROM price_index GROUP BY 1, 2
"""

PRICE_INDEX_CHECK_SQL = """
WITH m AS (
  SELECT code, CAST(date_trunc('month', obs_date) AS DATE) AS period, count(*) AS n_rows,
         count(DISTINCT index_value) AS n_values, count(*) > count(index_value) AS has_null
  FROM price_index GROUP BY 1, 2)
SELECT code, min(period) AS first_period, max(period) AS last_period, count(*) AS n_months,
       CAST(datediff('month', min(period), max(period)) + 1 - count(*) AS BIGINT) AS missing_months,
       count(*) FILTER (WHERE has_null) AS null_values,
       count(*) FILTER (WHERE n_rows > 1) AS repeated_months,
       count(*) FILTER (WHERE n_values > 1) AS conflicting_months
FROM m GROUP BY code
"""

PRICE_DEFLATOR_SQL = _with(DEFLATOR_CTE) + " SELECT period, index_value, deflator FROM deflator"

DEFLATOR_REBASED_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', obs_date) AS DATE) AS period, max(index_value) AS index_value
  FROM price_index WHERE code = 'IPC_AMPLO_M' AND obs_date >= DATE '2000-01-01' GROUP BY 1)
SELECT period, index_value / NULLIF((SELECT max(index_value) FROM m WHERE period = DATE '2019-01-01'), 0) AS deflator
FROM m
"""

REAL_REVENUE_SQL = (
    "WITH nominal AS (" + NOMINAL_REVENUE_SQL + ")," + DEFLATOR_CTE
    + f""" SELECT n.entity_id, n.period, n.tax, n.tax_order, n.amount, d.deflator,
       {_ratio("n.amount", "d.deflator")} AS real_amount
FROM nominal n LEFT JOIN deflator d ON d.period = n.period"""
)

_REAL_PANEL = f""", real_panel AS (
  SELECT p.entity_id, p.state, p.period, {", ".join(f"{_ratio('p.' + c, 'd.deflator')} AS {c}" for c in MEASURES)}
  FROM panel p LEFT JOIN deflator d ON d.period = p.period)"""

REAL_INDEX_SQL = (
    _with(PANEL_CTE, DEFLATOR_CTE)
    + _REAL_PANEL
    + _index_sql("entity_id", "WHERE period > DATE '2018-12-01'", source="real_panel")
    + f" SELECT r.entity_id, r.quarter, t.tax, t.tax_order, {_pick('t.tax', ['total', 'icms', 'ipva', 'itcd'])} AS index_value,"
    + f" r.base_quarter FROM r CROSS JOIN {_values(_INDEX)}"
)

REAL_INDEX_BY_STATE_SQL = (
    _with(PANEL_CTE, DEFLATOR_CTE)
    + _REAL_PANEL
    + _index_sql(
        "state", "WHERE period > DATE '2018-12-01'", ", count(DISTINCT entity_id) AS n_entities", ", n_entities",
        source="real_panel",
    )
    + f" SELECT r.state, r.quarter, t.tax, t.tax_order, {_pick('t.tax', ['total', 'icms', 'ipva', 'itcd'])} AS index_value,"
    + f" r.n_entities FROM r CROSS JOIN {_values(_INDEX)}"
)

REAL_INDEX_POOLED_SQL = (
    _with(PANEL_CTE, DEFLATOR_CTE)
    + _REAL_PANEL
    + _index_sql(
        "",
        "WHERE period > DATE '2018-12-01'",
        ", " + ", ".join(f"CAST(count(*) - count({c}) AS BIGINT) AS n_{c}" for c in ["total", "icms", "ipva", "itcd"]),
        ", " + ", ".join(f"n_{c}" for c in ["total", "icms", "ipva", "itcd"]),
        source="real_panel",
    )
    + f" SELECT r.quarter, t.tax, t.tax_order, {_pick('t.tax', ['total', 'icms', 'ipva', 'itcd'])} AS index_value, "
    + "CASE " + " ".join(f"WHEN t.tax = '{c}' THEN r.n_{c}" for c in ["total", "icms", "ipva", "itcd"]) + " END AS n_null"
    + f" FROM r CROSS JOIN {_values(_INDEX)}"
)

REAL_ANNUAL_REVENUE_SQL = (
    _with(PANEL_CTE, DEFLATOR_CTE)
    + _REAL_PANEL
    + " SELECT entity_id, CAST(year(period) AS INTEGER) AS yr, "
    + ", ".join(_strict(c) for c in ["total", "icms", "ipva", "itcd", "other"])
    + ", count(*) AS n_months FROM real_panel GROUP BY 1, 2"
)

REAL_SECTOR_QUARTERLY_SQL = (
    _with(PANEL_CTE, DEFLATOR_CTE, _SECTOR_LABELS)
    + _REAL_PANEL
    + ", q AS (SELECT entity_id, CAST(date_trunc('quarter', period) AS DATE) AS quarter, "
    + ", ".join(_strict(c) for c in SECTOR_COLUMNS)
    + " FROM real_panel WHERE period > DATE '2018-12-01' GROUP BY 1, 2) "
    + _sector_long("q", "s.entity_id, s.quarter", "s.{c} / 1e6")
)

REAL_MONTHLY_CHANGE_SQL = (
    _with(PANEL_CTE, DEFLATOR_CTE)
    + _REAL_PANEL
    + ", recent AS (SELECT * FROM real_panel WHERE period > DATE '2017-11-01') "
    + _change("recent", "period", ["total", "icms", "ipva", "itcd"])
)


_YEAR_GROWTH = (
    "SELECT p.entity_id, p.period, t.tax, " + _pick("t.tax", [n for n, _ in _TAXES]) + " AS amount FROM panel p, " + _values(_TAXES)
)

# Each month's growth is compared with those of the 24 calendar months before it.
OUTLIER_MONTHS_SQL = (
    _with(PANEL_CTE)
    + f""", amounts AS ({_YEAR_GROWTH}),
growths AS (
  SELECT a.*, CASE WHEN a.amount > 0 AND b.amount > 0 THEN ln(CAST(a.amount AS DOUBLE) / CAST(b.amount AS DOUBLE)) END AS growth
  FROM amounts a LEFT JOIN amounts b
    ON b.entity_id = a.entity_id AND b.tax = a.tax AND b.period = a.period - INTERVAL 12 MONTH
),
framed AS (
  SELECT a.entity_id, a.period, a.tax, a.amount, a.growth, f.growth AS usual,
         median(f.growth) OVER (PARTITION BY a.entity_id, a.period, a.tax) AS typical
  FROM growths a JOIN growths f
    ON f.entity_id = a.entity_id AND f.tax = a.tax AND f.growth IS NOT NULL
   AND f.period < a.period AND f.period >= a.period - INTERVAL 24 MONTH
  WHERE a.growth IS NOT NULL
)
SELECT entity_id, period, tax, any_value(amount) AS amount, any_value(growth) AS growth,
       any_value(typical) AS typical, median(abs(usual - typical)) AS spread
FROM framed GROUP BY entity_id, period, tax
HAVING count(*) >= 12 AND abs(any_value(growth) - any_value(typical)) > 5 * median(abs(usual - typical)) + 1e-9"""
)

# The latest price of the month itself or an earlier one.
PROVISIONAL_REAL_REVENUE_SQL = (
    _with(PANEL_CTE, DEFLATOR_CTE)
    + f""", amounts AS (
  SELECT p.entity_id, p.period, t.tax, CAST(t.tax_order AS INTEGER) AS tax_order, {_pick("t.tax", [n for n, _ in _TAXES])} AS amount
  FROM panel p, {_values(_TAXES)}
),
known AS (SELECT period AS price_period, deflator FROM deflator WHERE deflator IS NOT NULL)
SELECT a.entity_id, a.period, a.tax, a.tax_order, a.amount, k.price_period, k.price_period < a.period AS is_provisional,
       {_ratio("a.amount", "k.deflator")} AS real_amount
FROM amounts a ASOF LEFT JOIN known k ON a.period >= k.price_period"""
)


REVENUE_CONCENTRATION_SQL = (
    _with(PANEL_CTE)
    + f""", totals AS (
  SELECT state, CAST(year(period) AS INTEGER) AS yr, entity_id, {_strict("total")} FROM panel GROUP BY 1, 2, 3 HAVING count(total) = count(*)
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY state, yr ORDER BY total DESC, entity_id) AS k,
         sum(total) OVER (PARTITION BY state, yr ORDER BY total DESC, entity_id ROWS UNBOUNDED PRECEDING) AS upper,
         sum(total) OVER (PARTITION BY state, yr) AS whole
  FROM totals
),
apart AS (
  SELECT a.state, a.yr, sum(abs(CAST(a.total AS DOUBLE) - CAST(b.total AS DOUBLE))) AS gaps
  FROM totals a JOIN totals b ON a.state = b.state AND a.yr = b.yr GROUP BY 1, 2
)
SELECT r.state, r.yr, count(*) AS n_entities, CAST(any_value(whole) AS DECIMAL(38,2)) AS total, median(CAST(r.total AS DOUBLE)) AS median_total,
       CASE WHEN any_value(whole) > 0 THEN any_value(gaps) / (2 * count(*) * CAST(any_value(whole) AS DOUBLE)) END AS gini,
       CASE WHEN any_value(whole) > 0 THEN min(k) FILTER (WHERE 2 * upper >= whole) END AS n_half
FROM ordered r JOIN apart a ON a.state = r.state AND a.yr = r.yr GROUP BY r.state, r.yr"""
)


def reference_sql() -> dict[str, str]:
    """Reference SQL per analysis name."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }
