"""Published tables that a rerun replaces without deleting anything.

Each publication writes a complete new snapshot folder and then appends its
name to the table's manifest (``_snapshots``).  Readers take the newest
snapshot named in the manifest, so a rerun replaces the table for readers,
a failed write is never seen, and no earlier file is removed by the library
(retention of old snapshots is left to the storage's own policies).
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StructType

from erario.session import run_tag

MANIFEST = "_snapshots"


def publish(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the table's new snapshot; returns the snapshot's path."""
    spark = df.sparkSession
    tag = run_tag()
    path = f"{folder.rstrip('/')}/snapshot={tag}"
    if partition_by:
        df = df.hint("rebalance", *map(F.col, partition_by))
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    spark.createDataFrame([(tag, df.schema.json())], "snapshot string, schema string").write.mode("append").parquet(
        f"{folder.rstrip('/')}/{MANIFEST}"
    )
    return path


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """The newest snapshot of the table at ``folder`` (partition columns included), empty ones too."""
    manifest = spark.read.parquet(f"{folder.rstrip('/')}/{MANIFEST}")
    tag, schema = manifest.agg(F.max("snapshot"), F.max_by("schema", "snapshot")).first()
    return spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(f"{folder.rstrip('/')}/snapshot={tag}")
