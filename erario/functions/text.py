"""Report text: Brazilian number formats, percent labels and label clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_amount_br(c: Column | str, places: int = 2) -> Column:
    """Brazilian style: ``.`` groups thousands, ``,`` marks decimals (``1.234.567,89``)."""
    return F.translate(F.format_number(_col(c), places), ",.", ".,")


def format_percent(fraction: Column | str, places: int = 2) -> Column:
    """A fraction as percent text with ``places`` decimals, e.g. ``24.13%``.

    ``.`` is the decimal mark and there is no grouping.  Rounding follows the
    exact binary value of the double, exact ties going to the even digit.
    """
    digits = F.regexp_replace(F.format_number(_col(fraction) * 100.0, places), ",", "")
    return F.concat(digits, F.lit("%"))


def strip_code_prefix(header: Column | str) -> Column:
    """Drop the six-character code of a line header: ``1.1 - PRIMÁRIO`` -> ``PRIMÁRIO``."""
    h = _col(header)
    return F.substr(h, F.lit(7))


def fold_name(c: Column | str) -> Column:
    """Name for matching: spaces trimmed and collapsed, compared without case or accents.

    The result carries the ``UNICODE_CI_AI`` collation, so equality and joins on
    it ignore case and diacritic marks in both composed and decomposed text.
    """
    squeezed = F.regexp_replace(F.trim(_col(c)), " +", " ")
    return F.collate(squeezed, "UNICODE_CI_AI")
