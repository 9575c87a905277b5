import os
import random

import pytest
from tokenizers import Tokenizer

from erario.llm import queries, token_counts
from tests.llm.rows import documents

ODD = ["", " ", "it's they'll WE'RE I'm", "a<|endoftext|>b <|endoftext|>", "\u0001 \x1c \x85\n\n\tx  y", "é ﬁ ½ ² ①", "😀😀 👩‍👩‍👧 한국어 日本語"]
ODD += ["a" * 31, "b" * 32, "ab" * 17, "\U00011f10\U0001e030 ჽ", "!!!???...,,,", "﻿x \x00y"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_counts_equal_encoding(tokenizer_file, expected):
    with open(tokenizer_file, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read()).prepare()
    draw = random.Random(5)
    texts = ODD + [" ".join("".join(draw.choices("etaoinshr", k=draw.randint(1, 45))) for _ in range(20)) for _ in range(300)]
    ranges = [(32, 127), (97, 123), (9, 14), (0x20, 0x3000), (0x3000, 0xD800), (0xE000, 0x33000)]
    texts += ["".join(chr(draw.randrange(*draw.choice(ranges))) for _ in range(30)) for _ in range(5000)]
    assert counter.count(texts) == expected(texts)
    # Every string that is looked up as one token is one.
    whole = list(counter.whole)
    assert expected([w for w in whole if not w.isspace()]) == [1] * sum(not w.isspace() for w in whole)


def test_documents(spark, tokenizer_file, expected):
    texts = [None, *ODD, "the quick brown fox " * 20_000, "x" * 200_000, "the same", "the same"]
    rows = [*enumerate(texts), (None, "no id"), (3, "an id again")]
    found = token_counts.count_tokens(documents(spark, rows), tokenizer_file).collect()
    counts = expected([t or "" for _, t in rows])
    assert sorted(map(tuple, found), key=str) == sorted(((i, len((t or "").encode()), n) for (i, t), n in zip(rows, counts)), key=str)
    assert token_counts.count_tokens(documents(spark, {}), tokenizer_file).count() == 0


def test_limit_is_exceeded_from_1025_tokens_on(spark, scratch):
    documents(spark, {1: "the" + " the" * 1023, 2: "the" + " the" * 1024}).write.parquet(f"{scratch}/documents.parquet")
    found = queries.token_counts(spark, scratch).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in found} == {1: (4095, 1024, False), 2: (4099, 1025, True)}
