"""Reported amounts whose yearly growth is unusual for their entity and tax."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.operators.reshape import unpivot_rows
from erario.schema import TAX_COLUMNS

#: Months before the judged one that show what is usual, and how many of them need a growth.
FRAME_MONTHS = 24
LEAST_GROWTHS = 12
#: Times the usual spread that a growth may be away from the usual one.
MOST_SPREADS = 5


def _with_value(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of ``value``, which is computed once however often ``result`` uses it."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def median_of(values: Column) -> Column:
    """Median of an array without nulls, the mean of the middle two for an even number; null if empty."""

    def middle(ordered: Column) -> Column:
        size = F.size(ordered)
        return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2

    return _with_value(F.array_sort(values), middle)


def _usual(growths: Column) -> Column:
    """``(typical, spread)``: the median, and the median distance from it."""

    def spread(typical: Column) -> Column:
        away = median_of(F.transform(growths, lambda g: F.abs(g - typical)))
        return F.struct(typical.alias("typical"), away.alias("spread"))

    return _with_value(median_of(growths), spread)


def outlier_months(panel: DataFrame) -> DataFrame:
    """Amounts whose growth over twelve months is far from the median of the 24 months before.

    ``growth`` is a logarithm, null unless both amounts are positive.  ``spread`` is the
    median distance from the ``typical`` growth.  Frames go by calendar months, so gaps don't
    stretch them, and look back only, so later months change nothing.  All taxes share one
    sort of each entity's months.
    """
    months = Window.partitionBy("entity_id").orderBy("_t")
    rows = panel.select("entity_id", "period", (F.year("period") * 12 + F.month("period")).alias("_t"), *TAX_COLUMNS)

    def growth(c: str) -> Column:
        before = F.max(c).over(months.rangeBetween(-12, -12))
        return F.when((F.col(c) > 0) & (before > 0), F.ln(F.col(c).cast("double") / before.cast("double")))

    rows = rows.withColumns({f"_g_{c}": growth(c) for c in TAX_COLUMNS})
    rows = rows.withColumns({f"_f_{c}": F.collect_list(f"_g_{c}").over(months.rangeBetween(-FRAME_MONTHS, -1)) for c in TAX_COLUMNS})
    taxes = [
        {
            "tax": F.lit(c), "amount": F.col(c), "growth": F.col(f"_g_{c}"),
            "_usual": F.when(F.col(f"_g_{c}").isNotNull() & (F.size(f"_f_{c}") >= LEAST_GROWTHS), _usual(F.col(f"_f_{c}"))),
        }
        for c in TAX_COLUMNS
    ]
    judged = unpivot_rows(rows, ["entity_id", "period"], taxes).select("entity_id", "period", "tax", "amount", "growth", "_usual.*")
    far = F.abs(F.col("growth") - F.col("typical")) > MOST_SPREADS * F.col("spread") + 1e-9
    return judged.where(far)
