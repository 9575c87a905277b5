import random

import corpus_pipeline
from pyspark.sql import functions as F
from tests.llm.test_language import sentences


def test_each_stage_takes_effect(spark, scratch):
    """All texts and personal data are made up for the test."""
    rows = [(i, t, lang) for i, (lang, t) in enumerate(sentences(1, 50))]
    passage = " ".join(f"item{random.Random(4).randrange(10**6)}{i}" for i in range(30))
    long = " ".join(t for lang, t in sentences(5, 20) if lang == "en")
    rows += [(900, long, "en"), (901, long, "en"), (902, f"{sentences(6, 1)[0][1]} {passage}", "en")]
    rows += [(903, f"{sentences(7, 1)[0][1]} write to ana.b7@mail.example.com", "en"), (904, None, None), (905, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").select("*", F.lit("web").alias("source"), F.length("text").alias("n_chars"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert 900 in out and not {901, 902, 904, 905} & set(out)
    assert "example" in out[903]["decoded"] and "ana" not in out[903]["decoded"].split()
    assert all(r["ids"] for r in out.values())


def test_stages_keep_the_columns_and_take_empty_tables(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns
    assert corpus_pipeline.run(spark, scratch).count() == 0
