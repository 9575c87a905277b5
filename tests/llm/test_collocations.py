import random
import re
from collections import Counter, defaultdict

import pytest

from erario.llm import collocations, queries

SCHEMA = "doc_id long, text string, lang string, phrase string, n long, next string"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, "x", -1, None) for i, (text, lang) in enumerate(rows)], SCHEMA)


def by_hand(rows, least, top):
    """The same phrases, counted and scored one by one."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = re.findall(rb"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for length in (1, 2, 3):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(length)]))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        taken = {part for p, a in candidates.items() if len(p) == 3 for part in (p[:2], p[1:]) if 2 * a >= candidates[part]}
        scored = []
        for p, a in candidates.items():
            if p not in taken:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, b" ".join(p), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def invented(seed, texts):
    """Texts of few words with odd spacing, signs and letters, made up for the test."""
    draw = random.Random(seed)
    words = ["a", "b", "B", "É", "é", "日本", "new", "York", "of", "the", "x-y", "'s", " ", "1"]
    between = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", "!?"]
    return [("".join(draw.choice(words) + draw.choice(between) for _ in range(draw.randrange(60))), draw.choice(["en", "de", None])) for _ in range(texts)]


@pytest.mark.parametrize(("least", "top"), [(2, 5000), (10, 20)])
def test_equals_counting_by_hand(spark, least, top):
    rows = invented(least, 300) + [(None, "en"), ("", None), (" . ", "fr"), ("once only", "es"), ("New York " * 3000, "en")] + [("one and the same text", "pt")] * 12
    found = collocations.collocations(documents(spark, rows).repartition(5), least=least, top=top)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, least, top)


def test_phrases_are_right_without_the_help_of_the_table(spark, monkeypatch):
    """A table so small that all hashes share its bits lets every phrase through; the result stays."""
    monkeypatch.setattr(collocations, "_TABLE_BITS", 7)
    rows = invented(1, 60)
    found = collocations.collocations(documents(spark, rows), least=5)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 5, 2000)


def test_query_and_empty_table(spark, scratch):
    documents(spark, []).write.parquet(f"{scratch}/documents.parquet")
    found = queries.phrase_collocations(spark, scratch)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert found.count() == 0
