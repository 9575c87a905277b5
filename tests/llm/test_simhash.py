import random
import re

import xxhash

from erario.llm import simhash
from erario.llm.components import connected_components
from tests.llm.rows import documents, words


def fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    own = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not own:
        return 0
    shingles = [" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(fingerprints):
    group = {i: i for i in fingerprints}
    changed = True
    while changed:
        changed = False
        for i, a in fingerprints.items():
            for j, b in fingerprints.items():
                if group[j] < group[i] and (a ^ b).bit_count() <= 2:
                    group[i], changed = group[j], True
    return group


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_fingerprints_and_groups_equal_full_comparison(spark):
    base = words(1, 900)
    texts = {i: " ".join(base[:k] + ["changed"] + base[k:]) for i, k in enumerate(range(0, 900, 100), 1)}
    texts |= {20: None, 21: "", 22: " \n", 23: "One", 24: "one", 25: "É one", 26: " ".join(words(2, 50_000)), 27: "a b c a b c a b c"}
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    prints = {i: fingerprint(t) for i, t in texts.items()}
    assert {r["id"]: r["fp"] for r in rows} == {i: signed(f) for i, f in prints.items()}
    assert {r["id"]: r["component"] for r in rows} == groups(prints)


def test_links_of_crowded_and_chained_fingerprints(spark):
    draw, prints = random.Random(5), []
    for _ in range(12):
        x = draw.getrandbits(64)
        for _ in range(draw.randint(1, 25)):
            prints.append(x)
            for _ in range(draw.randint(0, 3)):
                x ^= 1 << draw.randrange(64)
    prints = dict(enumerate(dict.fromkeys(prints)))
    table = spark.createDataFrame([(i, signed(x)) for i, x in prints.items()], "id long, fp long")
    found = {r["node"]: r["component"] for r in connected_components(simhash.near_links(table), "a", "b").collect()}
    assert {i: found.get(i, i) for i in prints} == groups(prints)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(words(1, 80))
    docs = documents(spark, [(5, text), (2, text), (9, "other words entirely"), (None, text)])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 2, 9]
    assert simhash.drop_near_duplicates(documents(spark, {})).count() == 0
