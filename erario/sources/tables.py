"""Locating the input tables of a revenue data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of a revenue data folder, each stored as ``<name>.parquet``.
REVENUE_SHEET = "revenue_sheet"
SHEET_FILES = "sheet_files"
TAX_ENTITIES = "tax_entities"
PRICE_INDEX = "price_index"
REVENUE_LINES = "revenue_lines"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` (a Parquet file or folder named ``<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))
