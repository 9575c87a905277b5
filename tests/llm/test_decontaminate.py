import random

import pytest

from erario.llm import decontaminate
from tests.llm.rows import documents, words


def edit_distance_within(probe, text):
    """Fewest edits between ``probe`` and any stretch of ``text``, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(probe, 1):
        before, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (a != b)))
    return min(row)


def edited(text, edits, seed):
    draw, out = random.Random(seed), list(text)
    for _ in range(edits):
        at = draw.randrange(len(out))
        kind = draw.randrange(3)
        out[at : at + (kind != 2)] = [] if kind == 0 else ["q"]
    return "".join(out)


@pytest.fixture
def benchmark(spark):
    items = [(1, " ".join(words(1, 40))), (2, " ".join(words(2, 12))), (3, "Too short to tell"), (4, None), (5, ""), (None, " ".join(words(3, 40)))]
    return spark.createDataFrame(items, "item_id long, text string")


def test_exact_and_edited_passages_are_found(spark, benchmark):
    one, two = " ".join(words(1, 40)), " ".join(words(2, 12))
    around = " ".join(words(7, 200))
    texts = {
        1: f"{around} {one} {around}",
        2: f"{around}\n{one.upper().replace(' ', ', ')}!",
        3: edited(one, 6, 1),
        4: two,
        5: around,
        6: None,
        7: "",
        8: "Too short to tell",
        9: f"{one} {two}",
        10: " ".join(words(8, 60_000)) + one,
        11: " ".join(words(3, 40)),
    }
    found = sorted((r["id"], r["item"]) for r in decontaminate.contaminated(documents(spark, texts), benchmark).collect())
    assert found == [(1, 1), (2, 1), (3, 1), (4, 2), (9, 1), (9, 2), (10, 1)]


def test_passages_with_all_deletions_allowed_are_found(spark):
    draw = random.Random(5)
    item = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=decontaminate.PROBE_CHARS))
    budget = decontaminate.edit_budget(len(item))
    texts = {}
    for i in range(80):
        gone = {(k + 1) * len(item) // (budget + 1) + i // 4 % 5 - 2 for k in range(budget)}
        texts[i] = "0" * (20 + i % 4) + "".join(c for k, c in enumerate(item) if k not in gone) + "0" * 20
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r["id"]: r["edits"] for r in decontaminate.contaminated(documents(spark, texts), items).collect()}
    assert found == {i: budget for i in texts}


def test_alignment_equals_edit_distance():
    draw = random.Random(3)
    probe = "".join(draw.choices("abcde", k=40))
    for edits in range(6):
        region = "xx" + edited(probe, edits, edits) + "yyyyyy"
        got = decontaminate.aligned_distances([probe.encode()], [region.encode()], 10)[0]
        assert got == edit_distance_within(probe, region)


def test_clean_documents_keep_all_columns(spark, benchmark):
    docs = documents(spark, [(1, " ".join(words(1, 40))), (2, "clean"), (3, None), (None, "x")])
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 2, 3]
    assert decontaminate.drop_contaminated(docs, benchmark.where("false")).count() == 4
    assert decontaminate.contaminated(documents(spark, {}), benchmark).count() == 0


def test_a_task_needs_one_python_worker(spark, benchmark):
    """Python workers outlive their task, and each keeps the memory of whatever it runs later."""
    found = decontaminate.contaminated(documents(spark, {1: "some text"}), benchmark)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "MapInPandas" not in plan
