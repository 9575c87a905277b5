"""Published figures in long form, one row per section, entity, period and series.

In this form the sections of one state's bulletin fit one table, and two
editions of the bulletin can be compared figure by figure.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario import presets
from erario.operators.reshape import unpivot_measures
from erario.plans import analyses, real
from erario.schema import COMPONENT_TAXES, SECTOR_COLUMNS

STATE_SECTIONS = [
    "nominal_revenue", "annual_tax_shares", "sector_quarterly", "sector_quarterly_shares", "nominal_index",
    "real_revenue", "real_index",
]
EDITION_SECTIONS = ["nominal_revenue", "annual_tax_shares", "sector_monthly", "nominal_index", "real_index"]
#: Sections that show each month's own amounts: a month with the same amounts has the same figures there.
MONTHLY_SECTIONS = ["nominal_revenue", "sector_monthly"]
FIGURE = ["section", "entity_id", "period", "series"]


def _long(rows: DataFrame, period: str | Column, series: str, value: str) -> DataFrame:
    period = F.col(period) if isinstance(period, str) else period
    return rows.select("entity_id", period.alias("period"), F.col(series).alias("series"), F.col(value).cast("double").alias("value"))


def section_figures(clean: DataFrame, deflator: DataFrame, lines: DataFrame, amount: str = "amount_millions") -> dict[str, DataFrame]:
    """Every section's figures; ``amount`` is the column shown for nominal revenue."""
    nominal = analyses.nominal_revenue(clean)
    shares = analyses.annual_tax_shares(clean, presets.SHARES_AFTER)
    sector_shares = analyses.sector_shares_by_quarter(clean, presets.SECTOR_QUARTERLY_AFTER)
    return {
        "nominal_revenue": _long(nominal, "period", "tax", amount),
        "annual_tax_shares": _long(
            unpivot_measures(shares, ["entity_id", "yr"], COMPONENT_TAXES, "tax", "share"),
            F.make_date("yr", F.lit(1), F.lit(1)), "tax", "share",
        ),
        "sector_quarterly": _long(
            analyses.sector_quarterly_lines(clean, lines, presets.SECTOR_QUARTERLY_AFTER), "quarter", "line", "amount"
        ),
        "sector_quarterly_shares": _long(
            unpivot_measures(sector_shares, ["entity_id", "quarter"], SECTOR_COLUMNS, "line", "share"), "quarter", "line", "share"
        ),
        "sector_monthly": _long(
            analyses.sector_monthly_lines(clean, lines, presets.SECTOR_MONTHLY_AFTER), "period", "line", "amount"
        ),
        "nominal_index": _long(analyses.nominal_index(clean, presets.INDEX_AFTER), "quarter", "tax", "index_value"),
        "real_revenue": _long(real.real_revenue(nominal, deflator), "period", "tax", "real_amount"),
        "real_index": _long(real.real_index(clean, deflator, presets.INDEX_AFTER), "quarter", "tax", "index_value"),
    }


def stacked(sections: dict[str, DataFrame]) -> DataFrame:
    """All sections in one table."""
    named = [rows.select(F.lit(name).alias("section"), *rows.columns) for name, rows in sections.items()]
    return reduce(DataFrame.unionByName, named)


def restated(before: DataFrame, after: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Figures of the edition ``before`` that the edition ``after`` states differently.

    They differ by more than ``tolerance`` of the larger absolute value, or
    one of them is null.  Figures new in ``after`` are not listed.
    """
    both = before.withColumnRenamed("value", "value_before").join(
        after.withColumnRenamed("value", "value_after"), FIGURE, "left"
    )
    a, b = F.col("value_before"), F.col("value_after")
    moved = F.abs(a - b) > F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))
    return both.filter(F.coalesce(moved, a.isNull() != b.isNull())).select(*FIGURE, "value_before", "value_after")
