"""Strict aggregates and null-safe arithmetic.

Revenue sums are *strict*: one missing month voids the group's sum, so a gap
in the data can never pass for a smaller amount.  Ratios give null instead of
failing on a zero or missing denominator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(c: Column | str) -> Column:
    """Sum of the group, or null if any row of the group is null."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def null_count(*cols: Column | str) -> Column:
    """Number of null values over the given columns in the group."""
    total = None
    for c in cols:
        term = F.count(F.lit(1)) - F.count(_col(c))
        total = term if total is None else total + term
    return total


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` in double; null when either is null or ``den`` is zero."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def relative_change(current: Column | str, previous: Column | str) -> Column:
    """``(current - previous) / previous`` in double, null-safe like ``ratio``.

    The difference is taken in the inputs' own type (exact for decimals).
    """
    current, previous = _col(current), _col(previous)
    return ratio(current - previous, previous)


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, exact ties going to the even digit."""
    scale = float(10**places)
    return F.rint(_col(c) * scale) / scale
