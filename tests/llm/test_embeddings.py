import numpy as np
import pytest

from erario.llm import embeddings


def brute_force(vectors, least=0.95):
    n = len(vectors)
    units = [None] * n
    for i, v in enumerate(vectors):
        if v is not None and len(v) and all(c is not None and np.isfinite(c) for c in v) and any(v):
            scaled = np.array(v) / max(map(abs, v))
            units[i] = scaled / np.linalg.norm(scaled)
    links = [[j for j in range(n) if j != i and units[i] is not None and units[j] is not None and units[i] @ units[j] >= least] for i in range(n)]
    component = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            least_id = min([component[i], *(component[j] for j in links[i])])
            changed |= least_id != component[i]
            component[i] = least_id
    return {i: (len(links[i]), component[i]) for i in range(n)}


def found(spark, vectors):
    rows = spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, digest string, first int")
    return {r["id"]: (r["n_links"], r["component"]) for r in embeddings.near_duplicates(rows).collect()}


@pytest.mark.parametrize("block_rows", [2048, 120])
def test_equals_full_comparison(spark, monkeypatch, block_rows):
    """Crowds, chains, copies and odd vectors; small blocks make groups of one crowd meet in pairs."""
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", block_rows)
    draw = np.random.default_rng(1)
    vectors = [list(map(float, v)) for v in draw.normal(size=(120, 16))]
    crowd = draw.normal(size=16)
    vectors += [list(map(float, crowd + 0.05 * draw.normal(size=16))) for _ in range(150)]
    vectors += [[float(np.cos(a)), float(np.sin(a)), *[0.0] * 14] for a in np.arange(0, 1.5, 0.2)]
    vectors += [vectors[0]] * 30 + [[2 * c for c in vectors[1]]]
    vectors += [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1e300] * 16, [1e-300] * 16]
    order = draw.permutation(len(vectors))
    vectors = [vectors[i] for i in order]
    assert found(spark, vectors) == brute_force(vectors)


def test_links_between_many_clusters_are_found(spark, monkeypatch):
    """Pairs close to the limit often have different nearest centres."""
    monkeypatch.setattr(embeddings, "CLUSTER_ROWS", 40)
    monkeypatch.setattr(embeddings, "OVERLAP", 1)
    draw = np.random.default_rng(3)
    x, away = draw.normal(size=(2, 1000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    away -= (away * x).sum(axis=1, keepdims=True) * x
    pairs = 0.951 * x + np.sqrt(1 - 0.951**2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    got = found(spark, [list(map(float, v)) for v in np.concatenate([x, pairs])])
    assert sum(n for n, _ in got.values()) >= 0.98 * 2000


def test_no_rows_and_no_usable_rows(spark):
    assert found(spark, []) == {}
    assert found(spark, [None, [0.0]]) == {0: (0, 0), 1: (0, 1)}


def test_rows_without_id_link_with_nothing(spark):
    rows = spark.createDataFrame([(None, [1.0, 0.0]), (4, [1.0, 0.0]), (4, [1.0, 0.0])], "vec_id long, embedding array<float>")
    got = sorted((r["id"] or 0, r["n_links"], r["component"]) for r in embeddings.near_duplicates(rows).collect())
    assert got == [(0, 0, None), (4, 1, 4), (4, 1, 4)]


def test_graph_search_recall():
    """The search alone, without its audit, finds nine links of ten at least."""
    draw = np.random.default_rng(2)
    x = draw.normal(size=(1500, 32))
    x[750:] = x[:750] + 0.1 * draw.normal(size=(750, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    row, _ = embeddings.FlatGraph(x).within(np.arange(1500), 0.95, steps=32)
    assert len(row) >= 0.9 * (x @ x.T >= 0.95).sum()
