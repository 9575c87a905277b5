"""The bulletin's analyses over the cleaned panel.

Every function takes the panel (one row per entity and month; see
:mod:`erario.plans.panel`) and returns a DataFrame; no
function starts a Spark action.  Sums are strict (a null month voids its
group), ratios are taken in double after exact decimal sums, and tables stay
wide until the final unpivot so no reshape adds a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.numeric import null_count, ratio, round_half_even, strict_sum
from erario.functions.periods import (
    month_label,
    quarter_code,
    quarter_label,
    quarter_of,
    quarter_tag,
    year_text,
)
from erario.functions.text import format_amount_br, format_percent, strip_code_prefix
from erario.operators import calendar
from erario.operators.reshape import category_order, pivot_unique, unpivot_measures, unpivot_rows
from erario.operators.series import previous_change, rebase_to_first, stack_bounds
from erario.presets import BAND_END, BAND_START, BAR_MAX
from erario.schema import (
    COMPONENT_TAXES,
    INDEX_TAXES,
    MEASURES,
    MONEY_SUM,
    SECTOR_COLUMNS,
    TAX_COLUMNS,
)
from erario.sources.lines import known_lines

ENTITY = ["entity_id"]


def per_series(panel: DataFrame, by: list[str]) -> DataFrame:
    """The panel hash-partitioned by ``by`` when it names the entity.

    For an aggregate that a per-entity window follows: the coarser aggregate
    and the window then reuse one partitioning instead of shuffling twice.
    An entity holds one row per month, so its partition is bounded by the
    calendar.  Coarser series keys (a state) are left to the aggregate's own
    shuffle, which combines their many rows map-side first.
    """
    return panel.repartition(*ENTITY) if by == ENTITY else panel


def after(panel: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """Panel months strictly after ``cutoff``."""
    return panel if cutoff is None else panel.filter(F.col("period") > F.lit(cutoff))


def strict_sums(columns, cast: str | None = None) -> list[Column]:
    return [(strict_sum(c).cast(cast) if cast else strict_sum(c)).alias(c) for c in columns]


def months() -> Column:
    return F.count(F.lit(1)).alias("n_months")


def sector_labels(lines: DataFrame) -> DataFrame:
    """``_line -> sector, sector_order`` for the sector lines of the line list (at most five rows)."""
    return F.broadcast(
        known_lines(lines, SECTOR_COLUMNS).filter(F.col("line_group") == "sector").select(
            F.col("column_name").alias("_line"),
            strip_code_prefix("source_header").alias("sector"),
            F.col("display_order").alias("sector_order"),
        )
    )


# --- sums -------------------------------------------------------------------


def annual_revenue(panel: DataFrame) -> DataFrame:
    """Yearly strict sums of all ten lines per entity, with month counts."""
    return panel.groupBy("entity_id", "state", F.year("period").alias("yr")).agg(
        *strict_sums(MEASURES, MONEY_SUM.simpleString()), months()
    )


def quarterly_revenue(panel: DataFrame) -> DataFrame:
    """Quarterly strict sums of all ten lines per entity, with month counts."""
    return panel.groupBy("entity_id", quarter_of("period").alias("quarter")).agg(
        *strict_sums(MEASURES, MONEY_SUM.simpleString()), months()
    )


def state_monthly_revenue(panel: DataFrame) -> DataFrame:
    """Monthly strict sums per state over its entities, with entity and null counts."""
    return panel.groupBy("state", "period").agg(
        *strict_sums(MEASURES, MONEY_SUM.simpleString()),
        F.count(F.lit(1)).alias("n_entities"),
        null_count(*MEASURES).alias("n_null"),
    )


def annual_revenue_by_kind(panel: DataFrame, entities: DataFrame) -> DataFrame:
    """Yearly total and ICMS per state and entity kind."""
    kinds = entities.select("entity_id", "kind")
    return (
        panel.join(kinds, "entity_id", "inner")
        .groupBy("state", "kind", F.year("period").alias("yr"))
        .agg(
            *strict_sums(["total", "icms"], MONEY_SUM.simpleString()),
            F.count_distinct("entity_id").alias("n_entities"),
            months(),
        )
    )


# --- changes ----------------------------------------------------------------


def annual_change(panel: DataFrame) -> DataFrame:
    """Year-on-year relative change of total, ICMS, IPVA and ITCD per entity."""
    yearly = annual_revenue(per_series(panel, ENTITY))
    return previous_change(yearly, ENTITY, "yr", INDEX_TAXES).select(
        "entity_id", "yr", *INDEX_TAXES, "n_months"
    )


def quarterly_change(panel: DataFrame) -> DataFrame:
    """Quarter-on-quarter relative change of total, ICMS, IPVA and ITCD per entity."""
    quarterly = quarterly_revenue(per_series(panel, ENTITY))
    return previous_change(quarterly, ENTITY, "quarter", INDEX_TAXES).select("entity_id", "quarter", *INDEX_TAXES)


def monthly_change(panel: DataFrame, cutoff: dt.date) -> DataFrame:
    """Month-on-month relative change per entity after ``cutoff``."""
    rows = after(panel, cutoff)
    return previous_change(rows, ENTITY, "period", INDEX_TAXES).select(
        "entity_id", "state", "period", *[F.col(c).cast("double") for c in INDEX_TAXES]
    )


# --- shares -----------------------------------------------------------------


def _tax_shares(grouped) -> DataFrame:
    sums = grouped.agg(*strict_sums([*COMPONENT_TAXES, "total"]), months())
    return sums.withColumns({c: ratio(F.col(c), F.col("total")) for c in COMPONENT_TAXES}).drop("total")


def annual_tax_shares(panel: DataFrame, cutoff: dt.date) -> DataFrame:
    """Each tax's yearly sum over the yearly reported total, per entity."""
    grouped = after(panel, cutoff).groupBy("entity_id", "state", F.year("period").alias("yr"))
    return _tax_shares(grouped)


def quarterly_tax_shares(panel: DataFrame) -> DataFrame:
    """Each tax's quarterly sum over the quarterly reported total, per entity."""
    grouped = panel.groupBy("entity_id", quarter_of("period").alias("quarter"))
    return _tax_shares(grouped)


def annual_tax_shares_by_state(panel: DataFrame, cutoff: dt.date) -> DataFrame:
    """Yearly tax shares per state, pooling its entities."""
    summed = [*COMPONENT_TAXES, "total"]
    sums = (
        after(panel, cutoff)
        .groupBy("state", F.year("period").alias("yr"))
        .agg(*strict_sums(summed), null_count(*summed).alias("n_null"))
    )
    return sums.select(
        "state", "yr", *[ratio(F.col(c), F.col("total")).alias(c) for c in COMPONENT_TAXES], "n_null"
    )


def entity_share_of_state(panel: DataFrame) -> DataFrame:
    """Each entity's share of its state's monthly ICMS and total.

    The state-month sums are combined map-side and joined back, so a state
    holding many entities is never gathered in one task.  Both sides of the
    join need the same columns of the panel, so Spark reuses its shuffle.
    """
    rows = panel.select("entity_id", "state", "period", "icms", "total")
    money = MONEY_SUM.simpleString()
    # Strict: any null entity value voids the state-month sum.
    sums = rows.groupBy("state", "period").agg(
        strict_sum("icms").cast(money).alias("state_icms"), strict_sum("total").cast(money).alias("state_total")
    )
    return rows.join(sums, ["state", "period"], "inner").select(
        "entity_id",
        "state",
        "period",
        "state_icms",
        "state_total",
        ratio(F.col("icms"), F.col("state_icms")).alias("icms_share"),
        ratio(F.col("total"), F.col("state_total")).alias("total_share"),
    )


# --- sectors ----------------------------------------------------------------


def sector_quarterly(panel: DataFrame, lines: DataFrame, cutoff: dt.date) -> DataFrame:
    """Quarterly ICMS by sector per entity, in millions, labelled from the line list."""
    return sector_quarterly_lines(panel, lines, cutoff).drop("line")


def sector_quarterly_lines(panel: DataFrame, lines: DataFrame, cutoff: dt.date) -> DataFrame:
    """:func:`sector_quarterly` with the sector's column name as ``line``."""
    sums = after(panel, cutoff).groupBy("entity_id", quarter_of("period").alias("quarter")).agg(
        *[(strict_sum(c).cast("double") / 1e6).alias(c) for c in SECTOR_COLUMNS]
    )
    long = unpivot_measures(sums, ["entity_id", "quarter"], SECTOR_COLUMNS, "_line", "amount")
    return long.join(sector_labels(lines), "_line", "inner").select(
        "entity_id", "quarter", "sector", "sector_order", "amount", F.col("_line").alias("line")
    )


def sector_quarterly_pooled(panel: DataFrame, lines: DataFrame, cutoff: dt.date) -> DataFrame:
    """Quarterly ICMS by sector per state, pooling its entities, in millions."""
    sums = after(panel, cutoff).groupBy("state", quarter_of("period").alias("quarter")).agg(
        *[(strict_sum(c).cast("double") / 1e6).alias(c) for c in SECTOR_COLUMNS],
        *[null_count(c).alias(f"_n_{c}") for c in SECTOR_COLUMNS],
    )
    long = unpivot_rows(
        sums,
        ["state", "quarter"],
        [{"_line": F.lit(c), "amount": F.col(c), "n_null": F.col(f"_n_{c}")} for c in SECTOR_COLUMNS],
    )
    return long.join(sector_labels(lines), "_line", "inner").select(
        "state", "quarter", "sector", "sector_order", "amount", "n_null"
    )


def sector_quarterly_shares(panel: DataFrame, cutoff: dt.date) -> DataFrame:
    """Each sector's share of the five-sector quarterly ICMS, rounded half-even to two places."""
    return sector_shares_by_quarter(panel, cutoff).select(
        "entity_id", year_text("quarter").alias("yr"), quarter_tag("quarter").alias("qtr"), *SECTOR_COLUMNS
    )


def sector_shares_by_quarter(panel: DataFrame, cutoff: dt.date) -> DataFrame:
    """:func:`sector_quarterly_shares` with the quarter as a date."""
    sums = after(panel, cutoff).groupBy("entity_id", quarter_of("period").alias("quarter")).agg(
        *strict_sums(SECTOR_COLUMNS)
    )
    five = None
    for c in SECTOR_COLUMNS:
        five = F.col(c) if five is None else five + F.col(c)
    return sums.select(
        "entity_id",
        "quarter",
        *[round_half_even(ratio(F.col(c), five)).alias(c) for c in SECTOR_COLUMNS],
    )


def sector_monthly(panel: DataFrame, lines: DataFrame, cutoff: dt.date) -> DataFrame:
    """Primary, secondary and tertiary ICMS per entity-month with stacked-bar bounds."""
    return sector_monthly_lines(panel, lines, cutoff).drop("line")


def sector_monthly_lines(panel: DataFrame, lines: DataFrame, cutoff: dt.date) -> DataFrame:
    """:func:`sector_monthly` with the sector's column name as ``line``."""
    stacked = SECTOR_COLUMNS[:3]
    rows = after(panel, cutoff)
    bounds = stack_bounds([F.col(c) for c in stacked])
    long = unpivot_rows(
        rows,
        ["entity_id", "period", "icms"],
        [
            {"_line": F.lit(c), "amount": F.col(c), "stack_low": lo, "stack_high": hi}
            for c, (lo, hi) in zip(stacked, bounds)
        ],
    )
    return long.join(sector_labels(lines), "_line", "inner").select(
        "entity_id", "period", "sector", "amount", "icms", "stack_low", "stack_high", F.col("_line").alias("line")
    )


def sector_monthly_pooled(panel: DataFrame, lines: DataFrame, cutoff: dt.date) -> DataFrame:
    """Monthly primary, secondary and tertiary ICMS of all entities together, with stacked-bar bounds.

    Missing values add nothing and are counted; a sum without any value is null.
    """
    stacked, money = SECTOR_COLUMNS[:3], MONEY_SUM.simpleString()
    sums = after(panel, cutoff).groupBy("period").agg(
        *[F.sum(c).cast(money).alias(c) for c in [*stacked, "icms"]], *[null_count(c).alias(f"_n_{c}") for c in stacked]
    )
    bounds = stack_bounds([F.col(c) for c in stacked])
    long = unpivot_rows(
        sums,
        ["period", "icms"],
        [
            {"_line": F.lit(c), "amount": F.col(c), "n_null": F.col(f"_n_{c}"), "stack_low": lo.cast(money), "stack_high": hi.cast(money)}
            for c, (lo, hi) in zip(stacked, bounds)
        ],
    )
    return long.join(sector_labels(lines), "_line", "inner").select(
        "period", "sector", "amount", "n_null", "icms", "stack_low", "stack_high"
    )


def sector_share_bars(shares: DataFrame, lines: DataFrame) -> DataFrame:
    """Quarterly sector shares in long form, with percent labels and bars against a full share."""
    long = unpivot_measures(shares, ["entity_id", "yr", "qtr"], SECTOR_COLUMNS, "_line", "share")
    # Adding zero turns a negative zero into a plain one.
    share = F.col("share") + F.lit(0.0)
    return long.join(sector_labels(lines), "_line", "inner").select(
        "entity_id", "yr", "qtr", "sector", "sector_order", "share",
        format_percent(share).alias("label"), ratio(share, F.lit(1.0)).alias("bar_fixed"),
    )


def sector_monthly_shares(panel: DataFrame, lines: DataFrame) -> DataFrame:
    """Each sector's unrounded share of the month's five-sector ICMS, in long form."""
    five = None
    for c in SECTOR_COLUMNS:
        five = F.col(c) if five is None else five + F.col(c)
    wide = panel.withColumn("group_total", five.cast(MONEY_SUM.simpleString()))
    long = unpivot_rows(
        wide,
        ["entity_id", "period", "group_total"],
        [{"sector": F.lit(c), "amount": F.col(c)} for c in SECTOR_COLUMNS],
    )
    orders = F.broadcast(
        known_lines(lines, SECTOR_COLUMNS).filter(F.col("line_group") == "sector").select(
            F.col("column_name").alias("sector"), F.col("display_order").alias("sector_order")
        )
    )
    return long.join(orders, "sector", "inner").select(
        "entity_id", "period", "sector", "sector_order", "amount", "group_total",
        ratio(F.col("amount"), F.col("group_total")).alias("share"),
    )


def tax_stack_offsets(panel: DataFrame) -> DataFrame:
    """Stacked-bar bounds of ICMS, IPVA, ITCD and other per entity-month."""
    bounds = stack_bounds([F.col(c) for c in COMPONENT_TAXES])
    return unpivot_rows(
        panel,
        ["entity_id", "period"],
        [
            {"tax": F.lit(c), "tax_order": F.lit(i), "amount": F.col(c), "stack_low": lo, "stack_high": hi}
            for i, (c, (lo, hi)) in enumerate(zip(COMPONENT_TAXES, bounds), start=1)
        ],
    )


# --- indices ----------------------------------------------------------------


def _index_long(wide: DataFrame, ids: list[str], extra: list[str]) -> DataFrame:
    long = unpivot_measures(wide, [*ids, *extra], INDEX_TAXES, "tax", "index_value", order="tax_order")
    return long.select(*ids, "tax", "tax_order", "index_value", *extra)


def quarterly_index(panel: DataFrame, by: list[str], cutoff: dt.date | None) -> DataFrame:
    """Wide quarterly strict sums of the index taxes rebased to each series' first quarter."""
    sums = after(per_series(panel, by), cutoff).groupBy(*by, quarter_of("period").alias("quarter")).agg(
        *strict_sums(INDEX_TAXES), months()
    )
    return rebase_to_first(sums, by, "quarter", INDEX_TAXES, base_name="base_quarter")


def nominal_index(panel: DataFrame, cutoff: dt.date) -> DataFrame:
    """Quarterly nominal index per entity and tax, base the entity's first quarter."""
    wide = quarterly_index(panel, ENTITY, cutoff)
    return _index_long(wide, ["entity_id", "quarter"], ["base_quarter", "n_months"])


def nominal_index_by_state(panel: DataFrame, cutoff: dt.date) -> DataFrame:
    """Quarterly nominal index per state, pooling its entities."""
    wide = quarterly_index(panel, ["state"], cutoff)
    return _index_long(wide, ["state", "quarter"], [])


def nominal_index_pooled(panel: DataFrame, cutoff: dt.date) -> DataFrame:
    """Quarterly nominal index over all entities: sum per quarter first, then rebase.

    After the aggregate there is one row per quarter, so the unkeyed rebase
    window sees a calendar-sized input.
    """
    sums = after(panel, cutoff).groupBy(quarter_of("period").alias("quarter")).agg(
        *strict_sums(INDEX_TAXES), *[null_count(c).alias(f"_n_{c}") for c in INDEX_TAXES]
    )
    wide = rebase_to_first(sums, [], "quarter", INDEX_TAXES)
    return unpivot_rows(
        wide,
        ["quarter"],
        [
            {"tax": F.lit(c), "tax_order": F.lit(i), "index_value": F.col(c), "n_null": F.col(f"_n_{c}")}
            for i, c in enumerate(INDEX_TAXES, start=1)
        ],
    )


def annual_index(panel: DataFrame, cutoff: dt.date) -> DataFrame:
    """Yearly index per entity and tax relative to the entity's first full year after ``cutoff``.

    Years are strict sums of the index taxes over the months after the
    cutoff.  The base year is the entity's earliest year with all twelve
    months; only full years are indexed, so a partial year keeps its row with
    a null ``index_value`` and its ``n_months``.  An entity without a full
    year, or with a null or zero base, has a null index throughout.
    """
    yearly = after(per_series(panel, ENTITY), cutoff).groupBy("entity_id", F.year("period").alias("yr")).agg(
        *strict_sums(INDEX_TAXES), months()
    )
    w = Window.partitionBy(*ENTITY)
    full = F.col("n_months") == 12
    with_base = yearly.withColumn("base_year", F.min(F.when(full, F.col("yr"))).over(w))
    base = {c: F.max(F.when(F.col("yr") == F.col("base_year"), F.col(c))).over(w) for c in INDEX_TAXES}
    indexed = with_base.withColumns({c: F.when(full, ratio(F.col(c), base[c])) for c in INDEX_TAXES})
    long = unpivot_measures(
        indexed, ["entity_id", "yr", "base_year", "n_months"], INDEX_TAXES, "tax", "index_value", order="tax_order"
    )
    return long.select("entity_id", "yr", "tax", "tax_order", "index_value", "base_year", "n_months")


def latest_growth(panel: DataFrame, cutoff: dt.date) -> DataFrame:
    """Growth of each tax in the entity's latest quarter over its base, with a percent label.

    The latest quarter is picked while the index is wide, in the partitioning
    its base was found in.
    """
    wide = quarterly_index(panel, ENTITY, cutoff)
    last = F.max("quarter").over(Window.partitionBy("entity_id"))
    latest = wide.withColumn("_last", last).filter(F.col("quarter") == F.col("_last"))
    growth = F.col("index_value") - F.lit(1.0)
    return _index_long(latest, ["entity_id", "quarter"], []).select(
        "entity_id", "quarter", "tax", growth.alias("growth"), format_percent(growth).alias("label")
    )


# --- long tables and report text ---------------------------------------------


def nominal_revenue(panel: DataFrame) -> DataFrame:
    """Five rows per entity-month (total first), in reais and millions, with the band flag."""
    long = unpivot_measures(panel, ["entity_id", "state", "period"], TAX_COLUMNS, "tax", "amount", order="tax_order")
    return long.select(
        "entity_id",
        "state",
        "period",
        "tax",
        "tax_order",
        (F.col("tax") == F.lit("total")).alias("is_total"),
        "amount",
        (F.col("amount").cast("double") / 1e6).alias("amount_millions"),
        F.col("period").between(F.lit(BAND_START), F.lit(BAND_END)).alias("in_band"),
    )


def revenue_lines_long(panel: DataFrame, lines: DataFrame) -> DataFrame:
    """All ten lines per entity-month, labelled from the line list, carrying the total."""
    wide = panel.withColumn("_total", F.col("total"))
    long = unpivot_measures(wide, ["entity_id", "period", "_total"], MEASURES, "line", "amount")
    labels = F.broadcast(
        known_lines(lines, MEASURES).select(
            F.col("column_name").alias("line"),
            F.col("source_header").alias("header"),
            "line_group",
            "display_order",
        )
    )
    return long.join(labels, "line", "inner").select(
        "entity_id", "period", "line", "header", "line_group", "display_order", "amount",
        F.col("_total").alias("total"),
    )


def pivot_tax_wide(nominal: DataFrame) -> DataFrame:
    """Back to one column per tax; a duplicate cell fails the job."""
    return pivot_unique(nominal, ["entity_id", "period"], "tax", "amount", TAX_COLUMNS).select(
        "entity_id", "period", *TAX_COLUMNS
    )


def sort_period_amount(nominal: DataFrame) -> DataFrame:
    """Report order within each entity: period up, amount down (nulls last), tax order."""
    w = Window.partitionBy("entity_id").orderBy(
        F.col("period").asc(), F.col("amount").desc_nulls_last(), F.col("tax_order").asc()
    )
    return nominal.select("entity_id", "period", "tax", "amount", F.row_number().over(w).cast("bigint").alias("pos"))


def format_amounts_br(nominal: DataFrame) -> DataFrame:
    """Brazilian-style text of each amount, in reais and in millions (ties away from zero)."""
    millions = F.round(F.col("amount") / F.lit(1000000), 2)
    return nominal.select(
        "entity_id",
        "period",
        "tax",
        format_amount_br(F.col("amount")).alias("amount_text"),
        format_amount_br(millions).alias("millions_text"),
    )


def _shares_long(shares: DataFrame) -> DataFrame:
    return unpivot_measures(shares, ["entity_id", "yr"], COMPONENT_TAXES, "tax", "share")


def format_percent_labels(shares: DataFrame) -> DataFrame:
    """Percent labels of the annual tax shares, one row per entity, year and tax."""
    return _shares_long(shares).select("entity_id", "yr", "tax", "share", format_percent("share").alias("label"))


def share_table_bars(shares: DataFrame) -> DataFrame:
    """Share bars against the fixed maximum and against the column's maximum per entity."""
    long = _shares_long(shares)
    col_max = F.max("share").over(Window.partitionBy("entity_id", "tax"))
    return long.select(
        "entity_id",
        "yr",
        "tax",
        "share",
        ratio(F.col("share"), F.lit(BAR_MAX)).alias("bar_fixed"),
        ratio(F.col("share"), col_max).alias("bar_column"),
    )


def period_labels(panel: DataFrame) -> DataFrame:
    """Month and quarter labels for every period present in the panel."""
    periods = panel.select("period").distinct()
    q = quarter_of("period")
    return periods.select(
        "period",
        month_label("period").alias("month_label"),
        q.alias("quarter"),
        quarter_label(q).alias("quarter_label"),
        quarter_code(q).alias("quarter_code"),
        year_text(q).alias("yr"),
        quarter_tag(q).alias("qtr"),
    )


# --- checks over the panel ----------------------------------------------------


def total_reconciliation(panel: DataFrame) -> DataFrame:
    """Reported total against the sum of the four taxes, in exact decimals."""
    parts = (F.col("icms") + F.col("ipva") + F.col("itcd") + F.col("other")).cast("decimal(25,2)")
    gap = (F.col("total") - parts).cast("decimal(26,2)")
    status = (
        F.when(gap.isNull(), F.lit("missing"))
        .when(gap < 0, F.lit("short"))
        .when(gap == 0, F.lit("equal"))
        .otherwise(F.lit("over"))
    )
    return panel.select("entity_id", "period", "total", parts.alias("parts"), gap.alias("gap"), status.alias("status"))


def sector_reconciliation(panel: DataFrame) -> DataFrame:
    """The five sectors against the reported ICMS total."""
    five = None
    for c in SECTOR_COLUMNS:
        five = F.col(c) if five is None else five + F.col(c)
    sectors = five.cast("decimal(25,2)")
    negative = F.lit(False)
    for c in SECTOR_COLUMNS:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    return panel.select(
        "entity_id",
        "period",
        "icms",
        sectors.alias("sectors"),
        (F.col("icms") - sectors).cast("decimal(26,2)").alias("unallocated"),
        ratio(sectors, F.col("icms")).alias("allocated_share"),
        negative.alias("has_negative"),
    )


def period_extent(panel: DataFrame) -> DataFrame:
    """First and last month and month count per entity."""
    return calendar.period_extent(panel, ["entity_id", "state"])


def missing_months(panel: DataFrame) -> DataFrame:
    """Months missing inside each entity's reporting span."""
    return calendar.missing_months(panel, ENTITY)


def period_calendar(panel: DataFrame, step_months: int) -> DataFrame:
    """Evenly spaced periods across each entity's span, flagged when present."""
    return calendar.period_calendar(panel, ENTITY, step_months)


def latest_period_rows(panel: DataFrame) -> DataFrame:
    """Each entity's most recent panel row."""
    cols = ["state", *MEASURES]
    latest = panel.groupBy("entity_id").agg(F.max(F.struct("period", *cols)).alias("_r"))
    return latest.select("entity_id", "_r.state", "_r.period", *[F.col(f"_r.{c}").alias(c) for c in MEASURES])


def tax_order(c: Column | str) -> Column:
    """Report position of a tax name (total first)."""
    return category_order(c, TAX_COLUMNS)
