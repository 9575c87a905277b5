"""Near-duplicate vectors by cosine, found in robust-pruned flat graphs.

Vectors join the clusters of their nearest centres, several each, so close vectors meet in
one.  How many each must join is measured by comparing a sample with all vectors.  Large clusters are compared in pairs of blocks, which keeps every group small however
many vectors crowd in one place.  Within a group, graphs are built on overlapping shards and
their adjacency lists united.  A greedy search from the shards' medoids walks to each
vector's neighbourhood and then expands over everything in range.  The search is audited
against full comparison of every twentieth vector and widened where it misses links, and
every link is verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.components import connected_components
from erario.llm.storage import stored

LEAST_COSINE = 0.95
#: Vectors per cluster aimed at, and the greatest number of centres (fitted on twice as many vectors).
CLUSTER_ROWS = 1000
MOST_CENTRES = 1 << 16
#: Clusters that each vector joins at least; more if links between clusters would be lost.
OVERLAP = 3
#: Vectors compared with all others to measure that, and the share of their links that must lie within clusters.
AUDITED = 2048
LEAST_RECALL = 0.99
#: Rows of a block; a group is one block or two.
BLOCK_ROWS = 2048
_BATCH = 256


def _units(vectors: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length one, and which of them are valid."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.fill_null(vectors.flatten(), float("nan")).to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), dims))
    row = np.repeat(np.arange(len(vectors)), lengths)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    with np.errstate(all="ignore"):
        out /= np.abs(out).max(axis=1, keepdims=True, initial=0)
        out /= np.linalg.norm(out, axis=1, keepdims=True)
    return out + 0.0, np.isfinite(out).all(axis=1) & (lengths > 0)


def unit_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` per row: unit vectors as bytes, null for vectors without a direction."""
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    dims = rows.agg(F.max(F.size("vector"))).first()[0] or 0

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1024):
                part = batch.slice(first, 1024)
                units, valid = _units(part.column(1), max(dims, 1))
                data = [u.tobytes() if ok else None for u, ok in zip(units, valid)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(data, pa.binary())], ["id", "vector"])

    return rows.mapInArrow(of, "id long, vector binary")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _spread_centres(sample: np.ndarray, most: int) -> np.ndarray:
    """Rows of ``sample`` that lie apart, so that a crowd of close vectors gets one centre."""
    centres = np.zeros((min(most, len(sample)), sample.shape[1]), np.float32)
    n = 0
    for row in sample.astype(np.float32):
        if n < len(centres) and (n == 0 or (centres[:n] @ row).max() < 0.6):
            centres[n] = row
            n += 1
    return centres[:n]


def _nearest(vectors: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest centres of each vector, nearest first."""
    out = []
    for part in np.split(vectors, range(_BATCH, len(vectors), _BATCH)):
        cosines = part.astype(np.float32) @ centres.T
        near = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
        out.append(np.take_along_axis(near, np.argsort(-np.take_along_axis(cosines, near, 1), axis=1), 1))
    return np.concatenate(out)


def _meeting(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many of its nearest clusters each of two vectors must join for them to meet; one more than given if they don't."""
    depth = a.shape[1]
    out = np.full(len(a), depth + 1)
    for i in range(depth):
        for j in range(depth):
            np.minimum(out, max(i, j) + 1, out=out, where=a[:, i] == b[:, j])
    return out


def _overlap(classes: DataFrame, centres: np.ndarray, least: float) -> int:
    """How many clusters each vector must join so that linked vectors meet in one.

    Real links may be rare, so every vector of the sample is also compared with a made-up
    one at a cosine of ``least``.
    """
    if len(centres) <= OVERLAP:
        return len(centres)
    sample = classes.select("digest", "vector").orderBy(F.desc("digest")).limit(AUDITED).toPandas()["vector"]
    queries = _matrix(pa.array(sample))
    away = np.random.default_rng(0).normal(size=queries.shape)
    away -= (away * queries).sum(axis=1, keepdims=True) * queries
    made_up = least * queries + np.sqrt(1 - least**2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    depth = OVERLAP
    while True:
        depth = min(2 * depth, len(centres))
        own = _nearest(queries, centres, depth)
        apart = _meeting(own, _nearest(made_up, centres, depth))

        def links(batches: Iterator[pa.RecordBatch], own: np.ndarray = own, depth: int = depth) -> Iterator[pa.RecordBatch]:
            compared = queries.astype(np.float32).T
            for batch in batches:
                for first in range(0, len(batch), _BATCH):
                    x = _matrix(batch.column(0).slice(first, _BATCH))
                    row, query = np.nonzero(x.astype(np.float32) @ compared >= least)
                    if len(row):
                        keys = query * (depth + 2) + _meeting(_nearest(x, centres, depth)[row], own[query])
                        keys, n = np.unique(keys, return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array(keys // (depth + 2)), pa.array(keys % (depth + 2)), pa.array(n)], ["query", "joined", "n"])

        found = classes.select("vector").mapInArrow(links, "query long, joined long, n long")
        found = found.groupBy("query", "joined").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros((len(queries), depth + 2))
        counts[found["query"], found["joined"]] = found["n"]
        # Every vector of the sample has met itself, too.
        counts[:, 1] -= 1
        counts = counts[counts.sum(axis=1) > 0]
        # Each vector counts the same, so crowds don't hide what others lose.
        recall = (counts.cumsum(axis=1) / counts.sum(axis=1, keepdims=True)).mean(axis=0) if len(counts) else np.ones(depth + 2)
        for joined in range(OVERLAP, depth + 1):
            if min(recall[joined], (apart <= joined).mean()) >= LEAST_RECALL or joined == len(centres):
                return joined


def _pruned(sims: np.ndarray, candidates: np.ndarray, degree: int, alpha: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edges from each row to its candidates, nearest first, without those that an earlier one leads to."""
    own = np.take_along_axis(sims, candidates, 1)
    alive = candidates != np.arange(len(sims))[:, None]
    for _ in range(degree):
        rows = np.flatnonzero(alive.any(axis=1))
        if not len(rows):
            return
        nearest = candidates[rows, np.where(alive[rows], own[rows], -2).argmax(axis=1)]
        yield rows, nearest
        reached = alpha * (1 - sims[nearest[:, None], candidates[rows]]) <= 1 - own[rows]
        alive[rows] &= ~reached & (candidates[rows] != nearest[:, None])


class FlatGraph:
    """A search graph over unit vectors: united adjacency lists of overlapping shards."""

    def __init__(self, vectors: np.ndarray, shard: int = 512, near: int = 24, far: int = 16, degree: int = 24, alpha: float = 1.4):
        self.x = vectors.astype(np.float32)
        n = len(self.x)
        draw = np.random.default_rng(n)
        centres = self.x[draw.choice(n, max(1, n // shard), replace=False)]
        joined = np.argsort(-(self.x @ centres.T), axis=1)[:, :2]
        medoids, edges = [], [np.zeros(0, np.int64)]
        for own in range(len(centres)):
            members = np.flatnonzero((joined == own).any(axis=1))
            if not len(members):
                continue
            sims = self.x[members] @ self.x[members].T
            middle = int(sims.sum(axis=1).argmax())
            medoids.append(members[middle])
            nearest = np.argpartition(-sims, min(near, len(members) - 1), axis=1)[:, : near + 1]
            others = draw.integers(0, len(members), (len(members), far))
            candidates = np.concatenate([nearest, others, np.full((len(members), 1), middle)], axis=1)
            for a, b in _pruned(sims, candidates, degree, alpha):
                edges += [members[a] * n + members[b], members[b] * n + members[a]]
        united = np.unique(np.concatenate(edges))
        self.medoids = np.unique(medoids)
        self.next = united % n
        self.begin = np.searchsorted(united // n, np.arange(n + 1))

    def _expand(self, sims: np.ndarray, queries: np.ndarray, row: np.ndarray, node: np.ndarray) -> None:
        """Compare each query with the neighbours of the given nodes that it hasn't met."""
        many = self.begin[node + 1] - self.begin[node]
        places = np.repeat(self.begin[node] - np.cumsum(many) + many, many) + np.arange(many.sum())
        row, met = np.repeat(row, many), self.next[places]
        fresh = sims[row, met] == -2
        keys = np.unique(row[fresh] * len(self.x) + met[fresh])
        for part in np.split(keys, range(1 << 16, len(keys), 1 << 16)):
            row, met = part // len(self.x), part % len(self.x)
            sims[row, met] = np.einsum("ij,ij->i", self.x[queries[row]], self.x[met])

    def within(self, queries: np.ndarray, least: float, steps: int) -> tuple[np.ndarray, np.ndarray]:
        """``(place in queries, node)`` of the nodes found at a cosine of ``least`` or more."""
        sims = np.full((len(queries), len(self.x)), -2, np.float32)
        expanded = np.zeros(sims.shape, bool)
        sims[:, self.medoids] = self.x[queries] @ self.x[self.medoids].T
        seeking = np.arange(len(queries))
        for _ in range(steps):
            seeking = seeking[sims[seeking].max(axis=1) < least]
            if not len(seeking):
                break
            best = np.where(expanded[seeking], -3, sims[seeking]).argmax(axis=1)
            expanded[seeking, best] = True
            self._expand(sims, queries, seeking, best)
        while True:
            row, node = np.nonzero((sims >= least) & ~expanded)
            if not len(row):
                return np.nonzero(sims >= least)
            for a in range(0, len(row), 1 << 14):
                self._expand(sims, queries, row[a : a + (1 << 14)], node[a : a + (1 << 14)])
            expanded[row, node] = True

    def audited_steps(self, least: float, recall: float = 0.99, steps: int = 32) -> int:
        """Steps with which the search finds the links of every twentieth vector."""
        sample = np.arange(0, len(self.x), 20)
        true = sum(int((self.x[part] @ self.x.T >= least).sum()) for part in np.split(sample, range(_BATCH, len(sample), _BATCH)))
        while steps < len(self.x):
            if len(self.within(sample, least, steps)[0]) >= recall * true:
                break
            steps *= 2
        return steps


def _linked(group: pa.Table, least: float) -> pa.Table:
    """Links of each vector within one group, and the smallest id it is connected to there."""
    group = group.combine_chunks().sort_by([("first", "ascending"), ("digest", "ascending")])
    x = _matrix(group["vector"])
    copies, block = group["copies"].to_numpy(), group["block"].to_numpy()
    cluster, low, high = (group[c][0].as_py() for c in ("cluster", "low", "high"))
    clusters = np.array(group["clusters"].to_pylist())
    graph = FlatGraph(x)
    steps = graph.audited_steps(least - 1e-5)
    links, label = np.zeros(len(x), np.int64), np.arange(len(x))
    for start in range(0, len(x), _BATCH):
        queries = np.arange(start, min(start + _BATCH, len(x)))
        row, node = graph.within(queries, least - 1e-5, steps)
        own = queries[row]
        good = (own != node) & ((low == high) | (block[own] != block[node]))
        own, node = own[good], node[good]
        for part in np.split(np.arange(len(own)), range(1 << 16, len(own), 1 << 16)):
            a, b = own[part], node[part]
            # Vectors that meet in several clusters link in the first of these.
            shared = np.where((clusters[a][:, :, None] == clusters[b][:, None, :]).any(axis=2), clusters[a], np.iinfo(np.int64).max)
            good = (shared.min(axis=1) == cluster) & (np.einsum("ij,ij->i", x[a], x[b]) >= least)
            a, b = a[good], b[good]
            np.add.at(links, a, copies[b])
            for one, near in zip(*(lambda u, at: (u, np.split(b, at[1:])))(*np.unique(a, return_index=True))):
                joined = np.unique(label[np.append(near, one)])
                if len(joined) > 1:
                    label[np.isin(label, joined)] = joined[0]
    found = np.flatnonzero(links)
    ids = group["first"].combine_chunks()
    return pa.table(
        {"digest": group["digest"].take(found), "first": ids.take(pa.array(found)), "n": links[found], "root": ids.take(pa.array(label[found]))}
    )


def near_duplicates(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = LEAST_COSINE
) -> DataFrame:
    """``(id, n_links, component)`` per row: other rows at a cosine of ``least`` or more, smallest id reachable.

    Vectors that are null, empty or zero, or hold null or non-finite components, link with
    nothing, and neither do rows without an id.  A shorter vector counts as ending in zeros.
    Repeated rows count each; rows that share an id are one node of a component.
    """
    units = stored(unit_vectors(rows, id_col, vector_col).withColumn("digest", F.md5("vector")), "unit_vectors")
    usable = units.where("id is not null and vector is not null")
    classes = stored(
        usable.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")), "vector_classes"
    )
    most = min(MOST_CENTRES, classes.count() // CLUSTER_ROWS + 1)
    sample = classes.select("digest", "vector").orderBy("digest").limit(2 * most).toPandas()["vector"]
    if sample.empty:
        return units.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    centres = _spread_centres(_matrix(pa.array(sample)), most)
    overlap = _overlap(classes, centres, least)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), _BATCH):
                part = batch.slice(first, _BATCH)
                nearest = _nearest(_matrix(part.column("vector")), centres, overlap)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(nearest), pa.list_(pa.int64()))], [*part.schema.names, "clusters"])

    members = classes.mapInArrow(assigned, "digest string, first long, copies long, vector binary, clusters array<long>")
    members = stored(members, "vector_clusters").withColumn("cluster", F.explode("clusters"))
    # One row per centre.
    sizes = members.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    paired = (
        members.join(F.broadcast(sizes), "cluster")
        .withColumn("block", F.pmod(F.xxhash64("digest"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("other", "blocks")
    )
    found = paired.groupBy("cluster", "low", "high").applyInArrow(
        lambda group: _linked(group, least), "digest string, first long, n long, root long"
    )
    found = stored(found, "vector_links")
    counts = found.groupBy("digest").agg(F.sum("n").alias("n"))
    components = connected_components(found, "first", "root")
    labelled = classes.join(counts, "digest", "left").join(components, F.col("first") == F.col("node"), "left").select(
        "digest",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component"),
    )
    joined = units.select("id", "digest").join(stored(labelled, "vector_components"), "digest", "left")
    known = F.col("id").isNotNull()
    return joined.select(
        "id",
        F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(known, F.coalesce("component", "id")).alias("component"),
    )
