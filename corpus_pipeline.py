"""Prepare a text corpus for training, stage by stage.

Each stage takes the documents its predecessor kept.  All but the last return the
columns of ``documents``; the last returns the encoded documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from erario.llm import bpe, decontaminate, language, pseudonyms, simhash
from erario.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents written in one of the corpus's languages; the rest go."""
    return docs.where(language.accepted(docs["text"], language.fit(docs)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the evaluation benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pseudonymise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and secrets in their texts replaced by pseudonyms."""
    return pseudonyms.pseudonymised(docs, pseudonyms.session_key(spark))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to.

    The tokenizer file is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("pseudonyms", pseudonymise),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each stored before the next starts."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
