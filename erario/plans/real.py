"""Inflation-adjusted analyses.

Each month is divided by its own deflator *before* any sum, so a quarter or a
year is valued at constant prices month by month.  The deflator has one row
per month of one price series; its size is checked and it is broadcast, so
the panel keeps its partitioning through the join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.numeric import null_count, ratio, strict_sum
from erario.functions.periods import quarter_of
from erario.functions.text import format_percent
from erario.operators.reshape import unpivot_measures, unpivot_rows
from erario.operators.series import previous_change, rebase_to_first
from erario.plans.analyses import ENTITY, after, months, per_series, sector_labels
from erario.schema import INDEX_TAXES, SECTOR_COLUMNS, TAX_COLUMNS


def deflate(panel: DataFrame, deflator: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``columns`` by their value at base-month prices (double).

    A month without a deflator, or with a null or zero one, gives null.
    """
    joined = panel.join(deflator.select("period", "deflator"), "period", "left")
    return joined.withColumns({c: ratio(F.col(c), F.col("deflator")) for c in columns})


def real_revenue(nominal: DataFrame, deflator: DataFrame) -> DataFrame:
    """Each nominal row with its month's deflator and real amount."""
    joined = nominal.join(deflator.select("period", "deflator"), "period", "left")
    return joined.select(
        "entity_id", "period", "tax", "tax_order", "amount", "deflator",
        ratio(F.col("amount"), F.col("deflator")).alias("real_amount"),
    )


def provisional_deflator(deflator: DataFrame, months: DataFrame) -> DataFrame:
    """``(period, price_period, deflator)``: for each of ``months`` the latest price known by then.

    ``price_period`` is the month that the price is of.  Months before the first price have
    none.  Both inputs hold one row per calendar month at most, so the window that carries
    prices forward sees a calendar-sized table whatever the revenue's size.
    """
    priced = deflator.where("deflator is not null").select("period", F.struct("period", "deflator").alias("_price"))
    every = priced.unionByName(months.select("period").distinct(), allowMissingColumns=True)
    # One row per month: a struct is greater than a null.
    every = every.where("period is not null").groupBy("period").agg(F.max("_price").alias("_price"))
    latest = F.last("_price", ignorenulls=True).over(Window.partitionBy(F.lit(0)).orderBy("period"))
    return every.withColumn("_price", latest).select(
        "period", F.col("_price.period").alias("price_period"), F.col("_price.deflator").alias("deflator")
    )


def provisional_real_revenue(nominal: DataFrame, deflator: DataFrame, months: DataFrame) -> DataFrame:
    """Real revenue that doesn't wait for prices: months without one use the latest earlier price.

    ``is_provisional`` marks those months and ``price_period`` names the price's month; both
    are null before the first price.  ``months`` holds every month of ``nominal``.
    """
    joined = nominal.join(provisional_deflator(deflator, months), "period", "left")
    return joined.select(
        "entity_id", "period", "tax", "tax_order", "amount", "price_period",
        (F.col("price_period") < F.col("period")).alias("is_provisional"),
        ratio(F.col("amount"), F.col("deflator")).alias("real_amount"),
    )


def _real_quarterly_index(panel: DataFrame, deflator: DataFrame, by: list[str], cutoff: dt.date) -> DataFrame:
    real = deflate(after(per_series(panel, by), cutoff), deflator, INDEX_TAXES)
    aggs = [strict_sum(c).alias(c) for c in INDEX_TAXES]
    if by == ENTITY:
        aggs.append(months())
    else:
        aggs.append(F.count_distinct("entity_id").alias("n_entities"))
    sums = real.groupBy(*by, quarter_of("period").alias("quarter")).agg(*aggs)
    return rebase_to_first(sums, by, "quarter", INDEX_TAXES, base_name="base_quarter")


def real_index(panel: DataFrame, deflator: DataFrame, cutoff: dt.date) -> DataFrame:
    """Quarterly real index per entity and tax: deflate monthly, sum, rebase."""
    wide = _real_quarterly_index(panel, deflator, ENTITY, cutoff)
    long = unpivot_measures(wide, ["entity_id", "quarter", "base_quarter"], INDEX_TAXES, "tax", "index_value",
                            order="tax_order")
    return long.select("entity_id", "quarter", "tax", "tax_order", "index_value", "base_quarter")


def real_index_by_state(panel: DataFrame, deflator: DataFrame, cutoff: dt.date) -> DataFrame:
    """Quarterly real index per state, pooling its entities."""
    wide = _real_quarterly_index(panel, deflator, ["state"], cutoff)
    long = unpivot_measures(wide, ["state", "quarter", "n_entities"], INDEX_TAXES, "tax", "index_value",
                            order="tax_order")
    return long.select("state", "quarter", "tax", "tax_order", "index_value", "n_entities")


def real_index_pooled(panel: DataFrame, deflator: DataFrame, cutoff: dt.date) -> DataFrame:
    """Quarterly real index over all entities: deflate each entity-month, sum per quarter, rebase.

    The real counterpart of the pooled nominal index.  ``n_null`` counts
    entity-months whose real value is null (a null amount or a month without
    a deflator); one of them voids the quarter.  After the aggregate there is
    one row per quarter, so the unkeyed rebase window sees a calendar-sized
    input.
    """
    real = deflate(after(panel, cutoff), deflator, INDEX_TAXES)
    sums = real.groupBy(quarter_of("period").alias("quarter")).agg(
        *[strict_sum(c).alias(c) for c in INDEX_TAXES], *[null_count(c).alias(f"_n_{c}") for c in INDEX_TAXES]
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


def real_annual_revenue(panel: DataFrame, deflator: DataFrame) -> DataFrame:
    """Yearly sums of monthly real amounts per entity, all five taxes."""
    real = deflate(panel, deflator, TAX_COLUMNS)
    return real.groupBy("entity_id", F.year("period").alias("yr")).agg(
        *[strict_sum(c).alias(c) for c in TAX_COLUMNS], months()
    )


def real_sector_quarterly(panel: DataFrame, deflator: DataFrame, lines: DataFrame, cutoff: dt.date) -> DataFrame:
    """Quarterly real ICMS by sector per entity, in millions."""
    real = deflate(after(panel, cutoff), deflator, SECTOR_COLUMNS)
    sums = real.groupBy("entity_id", quarter_of("period").alias("quarter")).agg(
        *[(strict_sum(c) / 1e6).alias(c) for c in SECTOR_COLUMNS]
    )
    long = unpivot_measures(sums, ["entity_id", "quarter"], SECTOR_COLUMNS, "_line", "amount")
    return long.join(sector_labels(lines), "_line", "inner").select(
        "entity_id", "quarter", "sector", "sector_order", "amount"
    )


def real_monthly_change(panel: DataFrame, deflator: DataFrame, cutoff: dt.date) -> DataFrame:
    """Month-on-month change of real total, ICMS, IPVA and ITCD per entity."""
    real = deflate(after(panel, cutoff), deflator, INDEX_TAXES)
    return previous_change(real, ENTITY, "period", INDEX_TAXES).select("entity_id", "period", *INDEX_TAXES)


def latest_real_growth(index: DataFrame) -> DataFrame:
    """Growth of each tax in its latest quarter with an index value over its base, with a percent label."""
    last = index.filter(F.col("index_value").isNotNull()).groupBy("entity_id", "tax").agg(
        F.max("quarter").alias("quarter"), F.max_by("index_value", "quarter").alias("index_value")
    )
    growth = F.col("index_value") - F.lit(1.0)
    return last.select("entity_id", "tax", "quarter", growth.alias("growth"), format_percent(growth).alias("label"))
