"""Plain Parquet tables that only grow.

A changed row is appended again with the time of writing; readers keep the newest (see
:func:`erario.operators.versions.latest_rows`).  No file is ever removed or replaced, and
a micro-batch that is written twice changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_rows(df: DataFrame, folder: str, *by: str) -> None:
    """Append ``df`` to the table in ``folder``, partitioned by the columns ``by``."""
    # Rows of a partition go to one task, or to several if they are many.
    rows = df.hint("rebalance", *map(F.col, by))
    rows.write.mode("append").partitionBy(*by).parquet(folder)


def read_rows(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The table in ``folder``, or one of ``schema`` without rows if no row was ever written there."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema).limit(0)
