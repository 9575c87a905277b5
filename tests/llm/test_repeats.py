import re

from erario.llm import repeats
from tests.llm.rows import documents, words


def expected(texts, window=50):
    first, split = {}, {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    for i in sorted(split):
        for s in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][s : s + window]), i)
    out = {}
    for i, own in split.items():
        covered = set()
        for s in range(len(own) - window + 1):
            if first[tuple(own[s : s + window])] < i:
                covered |= set(range(s, s + window))
        out[i] = (" ".join(w for k, w in enumerate(own) if k not in covered), len(own), len(covered))
    return out


def test_equals_comparing_all_windows(spark):
    passage, loop = words(1, 80), ["again", "and"] * 60
    texts = {
        1: " ".join(words(2, 100) + passage + words(3, 30)),
        2: "\n".join(words(4, 20) + passage[:50] + words(5, 20)),
        3: "  ".join(words(6, 20) + passage[10:59] + words(7, 20)),
        4: " ".join(passage + passage),
        5: None,
        6: "",
        7: " ".join(loop),
        8: " ".join(words(8, 10) + loop[1:]),
        9: " ".join(words(2, 100) + passage + words(3, 30)),
        10: " ".join(words(9, 49)),
        11: " ".join(words(9, 49)),
        12: "é\u00a0ü " * 70,
        13: " ".join(words(10, 70_000) + passage),
        14: "é\u00a0ü\t" * 51,
    }
    rows = repeats.remove_repeats(documents(spark, texts)).collect()
    assert {r["id"]: (r["text"], r["n_words"], r["n_removed"]) for r in rows} == expected(texts)


def test_rows_without_id_and_shared_ids_keep_their_words(spark):
    text = " ".join(words(1, 60))
    rows = repeats.remove_repeats(documents(spark, [(None, text), (3, text), (3, text), (4, text)])).collect()
    assert sorted((r["id"] or 0, r["n_removed"]) for r in rows) == [(0, 0), (3, 0), (3, 0), (4, 60)]


def test_copy_and_own_text_under_one_id(spark):
    copy, own = " ".join(words(1, 60)), " ".join(words(2, 70))
    rows = repeats.remove_repeats(documents(spark, [(1, copy), (2, copy), (2, own), (3, own)])).collect()
    assert sorted((r["id"], r["n_words"], r["n_removed"]) for r in rows) == [(1, 60, 0), (2, 60, 60), (2, 70, 0), (3, 70, 70)]


def test_no_rows(spark):
    assert repeats.remove_repeats(documents(spark, {})).count() == 0
