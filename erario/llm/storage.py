"""Cutting lineage: intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from erario.session import work_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table under ``spark.checkpoint.dir`` and read it back.

    Later stages, and recomputation after a lost executor, start from this table.
    """
    folder = work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
