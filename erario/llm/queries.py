"""The operators applied to the corpus tables of one folder: ``(spark, folder) -> DataFrame``.

Every function reads its whole table and returns one row per input row unless it says
otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm import bpe, collocations, decontaminate, embeddings, html_text, language, licenses, pseudonyms, repeats, simhash, urls, whitening
from erario.llm import token_counts as counting


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _table(spark, folder, "documents")
    model = language.fit(docs.where(~held_out))
    return language.classify(docs, model).select(
        F.col("id").alias("doc_id"),
        (F.crc32(F.col("id").cast("string")) % 3 == 1).alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        "accepted",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item that it contains; clean documents have none."""
    found = decontaminate.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "edits", "length")


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every vector; the first of each group is kept."""
    found = embeddings.near_duplicates(_table(spark, folder, "embeddings"))
    kept = F.coalesce(F.col("id") == F.col("component"), F.lit(False)).alias("kept")
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), kept)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def personal_data_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal values pseudonymised, and the kinds found in it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymised(docs, pseudonyms.session_key(spark), found_col="kinds")


def bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document and digests of its token ids and their decoding.

    The tokenizer file is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    encoded = bpe.encode(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = html_text.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


#: Which pages the crawl takes and leaves by address alone.
URL_RULES = [
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
]


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take each web page, by rule or by its host's links."""
    return urls.judge_urls(_table(spark, folder, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that an earlier one already has, and a digest of the rest."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it outgrows a context of 1024 tokens.

    The tokenizer file is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    docs = _table(spark, folder, "documents")
    found = counting.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding, with the measured error of the whitening."""
    vectors = _table(spark, folder, "embeddings")
    model = whitening.fit(vectors)
    error = whitening.identity_error(vectors, model) if model else None
    return whitening.whiten(vectors, model).select(
        F.col("id").alias("vec_id"),
        "component",
        F.lit(model.rows if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        "explained",
        F.lit(error).cast("double").alias("identity_error"),
        "distance",
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 phrases whose words belong together most."""
    return collocations.collocations(_table(spark, folder, "documents"))
