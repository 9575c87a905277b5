"""Month and quarter expressions.

Periods are ``DateType`` values on the first day of their month (or quarter),
so they sort, compare and join as plain dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.presets import MONTH_NAMES_PT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_from_parts(yr: Column | str, mo: Column | str) -> Column:
    """First day of month ``mo`` of year ``yr``; null when ``mo`` is outside 1-12 or ``yr`` outside 1-9999."""
    yr, mo = _col(yr), _col(mo)
    return F.when(mo.between(1, 12) & yr.between(1, 9999), F.make_date(yr, mo, F.lit(1)))


def month_from_label(label: Column | str) -> Column:
    """Parse a Portuguese period label such as ``dez 1999`` into its month.

    The label is trimmed and lower-cased, ``/`` reads as a space and runs of
    spaces count as one; what remains must be ``mmm yyyy`` with a known month
    abbreviation, otherwise the result is null.
    """
    text = F.regexp_replace(F.translate(F.lower(F.trim(_col(label))), "/", " "), " +", " ")
    pattern = r"^([a-z]{3}) ([0-9]{4})\z"
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES_PT]), F.regexp_extract(text, pattern, 1))
    year_no = F.regexp_extract(text, pattern, 2)
    return F.when(
        text.rlike(pattern) & (month_no > 0),
        F.make_date(year_no.cast("int"), month_no.cast("int"), F.lit(1)),
    )


def quarter_of(period: Column | str) -> Column:
    """First day of the calendar quarter (a date, unlike ``date_trunc``)."""
    return F.trunc(_col(period), "quarter")


def year_text(period: Column | str) -> Column:
    """Four-digit year as text, e.g. ``2020``."""
    return F.lpad(F.year(_col(period)).cast("string"), 4, "0")


def month_label(period: Column | str) -> Column:
    """Portuguese month abbreviation followed by the year, e.g. ``dez2020``."""
    p = _col(period)
    names = F.array(*[F.lit(m) for m in MONTH_NAMES_PT])
    return F.concat(F.element_at(names, F.month(p)), year_text(p))


def quarter_label(period: Column | str) -> Column:
    """``YYYY QN``, e.g. ``2020 Q4``."""
    p = _col(period)
    return F.concat(year_text(p), F.lit(" Q"), F.quarter(p).cast("string"))


def quarter_code(period: Column | str) -> Column:
    """``YYYYQN``, e.g. ``2020Q4``."""
    p = _col(period)
    return F.concat(year_text(p), F.lit("Q"), F.quarter(p).cast("string"))


def quarter_tag(period: Column | str) -> Column:
    """Portuguese quarter tag ``T1`` to ``T4``."""
    return F.concat(F.lit("T"), F.quarter(_col(period)).cast("string"))
