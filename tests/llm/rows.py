"""Rows for corpus tests: invented words, and documents with columns whose names clash."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, id string, hash string, lang string, component long, hashes array<string>, found string"


def documents(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple]) -> DataFrame:
    """Documents with extra columns named like those the operators use inside."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "x", None, None, -1, None, "f") for i, t in pairs], SCHEMA)


def words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(count)]
