import random

from pyspark.sql import functions as F

from erario.llm import language
from tests.llm.rows import documents

LANGUAGES = {
    "en": "the house was quiet and nobody knew where they had gone that morning with all their things",
    "pt": "a casa estava em silêncio e ninguém sabia onde eles tinham ido naquela manhã com suas coisas",
    "de": "das haus war still und niemand wusste wohin sie an diesem morgen mit ihren sachen gegangen waren",
    "fi": "talo oli hiljainen eikä kukaan tiennyt minne he olivat menneet sinä aamuna tavaroineen",
}


def sentences(seed, count):
    """Made-up sentences of each language's words in random order."""
    draw = random.Random(seed)
    return [(lang, " ".join(draw.choices(text.split(), k=draw.randint(4, 30)))) for lang, text in LANGUAGES.items() for _ in range(count)]


def learned(spark):
    rows = [(t, lang) for lang, t in sentences(1, 40)] + [(None, "en"), ("", "en"), ("12 34", "de"), ("no label", None)]
    return language.fit(spark.createDataFrame(rows, "text string, lang string"))


def test_held_out_sentences_and_odd_texts(spark):
    held_out = dict(enumerate(sentences(2, 25)))
    texts = {i: t.upper() if i % 5 == 0 else t for i, (_, t) in held_out.items()}
    texts |= {900: None, 901: "", 902: "12, 34!", 903: "这是一个中文句子，用来测试", 904: "the house was quiet " * 20_000}
    model = learned(spark)
    rows = {r["id"]: r for r in language.classify(documents(spark, texts), model).collect()}
    kept = documents(spark, texts).where(language.accepted(F.col("text"), model)).select("doc_id").collect()
    assert {r["doc_id"] for r in kept} == {i for i, r in rows.items() if r["accepted"]}
    assert sum(rows[i]["lang"] == lang for i, (lang, _) in held_out.items()) >= 0.97 * len(held_out)
    assert all(rows[i]["accepted"] for i in held_out)
    assert [(rows[i]["lang"], rows[i]["score"], rows[i]["accepted"]) for i in (900, 901, 902)] == [("und", 0.0, False)] * 3
    assert not rows[903]["accepted"]
    assert rows[904]["lang"] == "en" and rows[904]["accepted"]


def test_nothing_learned_or_asked(spark):
    nothing = language.fit(spark.createDataFrame([], "text string, lang string"))
    assert language.classify(documents(spark, {1: "some words"}), nothing).select("lang", "score").first() == ("und", 0.0)
    assert language.classify(documents(spark, {}), nothing).count() == 0


def test_fit_does_not_depend_on_partitioning(spark):
    rows = spark.createDataFrame([(t, lang) for lang, t in sentences(1, 40)], "text string, lang string")
    one, other = language.fit(rows.coalesce(1)), language.fit(rows.repartition(7, F.col("text")))
    assert one.languages == other.languages and (one.centroids == other.centroids).all()
