import re

from erario.llm import licenses
from tests.llm.rows import documents, words


def expected(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places, labels = [], set()
    for phrase, label in licenses.PHRASES.items():
        own = phrase.split()
        hits = [i for i in range(len(found)) if found[i : i + len(own)] == own]
        places += hits
        labels |= {label} if hits else set()
    return len(found), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_phrases_equal_a_word_by_word_search(spark):
    texts = {
        1: None,
        2: "",
        3: "CC BY cc by cc-by, CC\nBY",
        4: "GNU General Public License gnu gnu general public license",
        5: "mit-license é mit license apache apache license",
        6: "Mit\u00a0license MITlicense mit  (license)",
        7: "cc",
        8: " ".join(words(1, 60_000)) + " under the Apache License",
    }
    rows = {r["id"]: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    got = {i: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for i, r in rows.items()}
    assert got == {i: expected(t) for i, t in texts.items()}
    assert all(0 <= r["score"] <= 1 and set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(",")) for r in rows.values())


def test_changed_notices_are_found(spark):
    notice = "permission is hereby granted, free of charge, to any person who is obtaining a copy of this software"
    far = "permission was never granted to copy this; a person obtaining software is free to leave"
    got = {r["id"]: (r["labels"], r["n_base"]) for r in licenses.scan_licenses(documents(spark, {1: notice, 2: far})).collect()}
    assert got == {1: ("mit", 0), 2: ("", 0)}


def test_scattered_words_of_a_notice_are_no_notice(spark):
    names = "Eclipse, Common, IBM, Lucent, Sun, Nokia, Sybase".split(", ")
    others = "subject to the terms of the " + ", ".join(f"{n} Public License" for n in names)
    swapped = "of the mozilla public license subject to the terms of"
    mozilla = f"{others}. Subject to the terms of the Mozilla Public License"
    texts = {1: others, 2: swapped, 3: mozilla}
    got = {r["id"]: (r["labels"], r["score"]) for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert got == {1: ("", 0.0), 2: ("", 0.0), 3: ("mpl", 1.0)}


def test_no_rows(spark):
    assert licenses.scan_licenses(documents(spark, {})).count() == 0
