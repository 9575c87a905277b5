import os
import random
import unicodedata

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from erario.llm import bpe
from tests.llm.rows import documents


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def reference(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encoded(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return ids, tokenizer.decode(ids, skip_special_tokens=False)

    return encoded


ODD = ["", "  ", "it's they'll WE'RE I'm", "a<|endoftext|>b <|startoftext|>X", "ΑΣ ΟΔΟΣ İstanbul ŉ ǅ", "é ﬁ ½ ² ①", "a\x1cb\x1d c\x85d e f\u200bg"]
ODD += ["😀😀 👩‍👩‍👧 한국어 日本語", "a" * 60 + " bbbbabababab", "!!!???...,,,", "'s's'tx'", "\ufeffx \x00y \x0b z", "a_b-c__d", "𝒳 ẞ STRAẞE", "ー゛ｶﾞ"]


def test_words_equal_merging_pair_by_pair(tokenizer_file, reference):
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = bpe.WordBpe(file.read())
    draw = random.Random(3)
    texts = ODD + ["".join(draw.choices("etaoinshr", k=draw.randint(1, 25))) for _ in range(5000)]
    texts += ["".join(chr(draw.choice([draw.randrange(32, 127), draw.randrange(97, 105), draw.randrange(0x20, 0x3000)])) for _ in range(30)) for _ in range(2000)]
    # Characters that Python's tables don't know have no defined case or class.
    texts = ["".join(c for c in t if unicodedata.category(c) != "Cn") for t in texts]
    wrong = [t for t in texts if encoder.encode(t) != reference(t)]
    assert wrong == []


def test_documents(spark, tokenizer_file, reference):
    texts = dict(enumerate([None, *ODD, "the quick brown fox " * 20_000]))
    rows = bpe.encode(documents(spark, texts), tokenizer_file).collect()
    assert {r["id"]: (r["ids"], r["decoded"]) for r in rows} == {i: reference(t) for i, t in texts.items()}
    assert bpe.encode(documents(spark, {}), tokenizer_file).count() == 0


def test_idle_workers_hold_no_words(spark, tokenizer_file):
    """Python workers outlive a job; what they still held counted against the memory of later ones."""
    bpe.encode(documents(spark, {i: f"first second{i} third{i}" for i in range(500)}), tokenizer_file).collect()
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()

    def held(batches):
        for _ in batches:
            pass
        encoder = bpe._loaded(content)
        yield pa.RecordBatch.from_pydict({"n": [len(encoder.words) + len(encoder.older)]})

    assert {r.n for r in spark.range(0, 64, 1, 8).mapInArrow(held, "n long").collect()} == {0}
