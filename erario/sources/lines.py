"""The revenue line list: one row per money column of the sheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def known_lines(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows of the line list naming one of the money columns ``names``.

    ``column_name`` is unique in the line list, so the result has at most
    ``len(names)`` rows whatever the table's size: a proven bound that makes
    broadcasting or collecting it safe.
    """
    return lines.filter(F.col("column_name").isin(list(names)))
