"""Comparing revenue parsed from raw workbooks with the loaded sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.periods import month_from_parts
from erario.schema import KEY


def workbook_sheet_diff(parsed: DataFrame, current: DataFrame) -> DataFrame:
    """Per entity-month on the workbook side: file and sheet ICMS and total, and their gaps.

    The workbook row comes from the latest snapshot, then the greatest file,
    then the first line; the sheet side is the current version.
    """
    rows = parsed.filter(F.col("mo").between(1, 12)).select(
        "entity_id",
        month_from_parts("yr", "mo").alias("period"),
        F.struct("snapshot", "file_id", (-F.col("line_no")).alias("_line")).alias("_rank"),
        F.struct("file_id", "icms", "total").alias("_row"),
    )
    picked = rows.groupBy(*KEY).agg(F.max_by("_row", "_rank").alias("_w"))
    sheet = current.select(*KEY, F.col("icms").alias("sheet_icms"), F.col("total").alias("sheet_total"))
    joined = picked.join(sheet, KEY, "left")
    return joined.select(
        *KEY,
        F.col("_w.file_id").alias("file_id"),
        F.col("_w.icms").alias("file_icms"),
        "sheet_icms",
        (F.col("_w.icms") - F.col("sheet_icms")).cast("decimal(23,2)").alias("icms_diff"),
        F.col("_w.total").alias("file_total"),
        "sheet_total",
        (F.col("_w.total") - F.col("sheet_total")).cast("decimal(23,2)").alias("total_diff"),
    )
