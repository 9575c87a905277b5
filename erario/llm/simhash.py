"""Near-duplicate texts by 64-bit SimHash fingerprints.

A fingerprint's sixteen 4-bit segments are mapped to their bit counts.  Two fingerprints
that differ in d bits have count vectors at most d apart in Manhattan distance, so links
are searched on the grid of count vectors: every fingerprint enters its own cell and the
cells one step away, and only fingerprints that meet another one there go on.  The exact
check uses that two fingerprints differ in at most two bits just when some 64-bit value
lies within one bit of both.  At most 65 fingerprints share such a value, so no cell, not
even one holding a third of the corpus, is ever expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.arrowtext import slices
from erario.llm.components import connected_components
from erario.llm.storage import stored

SEED = 42


_LOW_BITS = np.uint64(0x0101010101010101)


def _majorities(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts[i]`` hashes, the bits set in over half of them.

    Eight counters share a 64-bit integer, so runs are first added up in parts of 255.
    """
    parts = -(-counts // 255)
    begin = np.repeat(np.cumsum(counts) - counts, parts)
    first = np.cumsum(parts) - parts
    begin += 255 * (np.arange(len(begin)) - np.repeat(first, parts))
    fps = np.zeros((len(counts), 8), np.uint8)
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _LOW_BITS, begin)
        sums = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        fps |= (2 * sums > counts[:, None]).astype(np.uint8) << np.uint8(shift)
    return fps.view("<u8")[:, 0]


def text_fingerprints(texts: list[bytes], shingle: int = 3) -> np.ndarray:
    """SimHash of each text: bit i is set if over half of its shingle hashes have it set.

    Words are runs without ASCII white space, A-Z lower-cased; a text with fewer than
    ``shingle`` words is one shingle, and an empty one has fingerprint zero.
    """
    digest = xxhash.xxh64_intdigest
    hashes: list[int] = []
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = text.lower().split()
        if words:
            joined = b" ".join(words)
            spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
            counts[i] = max(1, len(words) - shingle + 1)
            starts = [0, *(spaces[: counts[i] - 1] + 1).tolist()]
            ends = [*spaces[shingle - 1 :].tolist(), len(joined)]
            hashes += [digest(joined[a:b], SEED) for a, b in zip(starts, ends)]
    fps = np.zeros(len(texts), np.uint64)
    if hashes:
        fps[counts > 0] = _majorities(np.array(hashes, np.uint64), counts[counts > 0])
    return fps


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, fp)`` per row of ``docs``; ``fp`` holds the 64 bits as a signed long."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in slices(batch.column(1)):
                whole, ends = data.tobytes(), offsets.tolist()
                fps = text_fingerprints([whole[a:b] for a, b in zip(ends, ends[1:])], shingle)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(fps)), pa.array(fps.view(np.int64))], ["id", "fp"]
                )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(of, "id long, fp long")


#: Bit counts of the sixteen 4-bit segments of ``fp``, one in each hexadecimal digit.
_COUNTS = " + ".join(f"(shiftrightunsigned(fp, {i}) & 1229782938247303441L)" for i in range(4))

#: A cell and the cells one step away: one set bit more or less in one segment.
_REACHED = """concat(array(home), flatten(transform(sequence(0, 60, 4), i -> concat(
    if((shiftrightunsigned(home, i) & 15L) < 4L, array(home + shiftleft(1L, i)), cast(array() as array<bigint>)),
    if((shiftrightunsigned(home, i) & 15L) > 0L, array(home - shiftleft(1L, i)), cast(array() as array<bigint>))))))"""

#: The values within one bit of ``fp`` whose segment counts are those of ``cell``.
_AROUND = """if(cell = home, array(fp), transform(
    filter(transform(sequence(0, 3), j -> shiftleft(1L, 4 * (length(hex(abs(cell - home))) - 1) + j)),
           bit -> ((fp & bit) = 0L) = (cell > home)),
    bit -> fp ^ bit))"""


def near_links(fps: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between the ids of distinct fingerprints at most two bits apart.

    ``fps`` has one row ``(id, fp)`` per distinct ``fp``.  All fingerprints around a common
    value are linked to the one with the smallest id, which connects the same components
    as linking every pair.
    """
    entered = fps.withColumn("home", F.expr(_COUNTS)).withColumn("cell", F.explode(F.expr(_REACHED)))
    shared = entered.groupBy("cell").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low != high")
    met = entered.join(stored(shared.select("cell"), "simhash_cells"), "cell")
    around = met.select("id", F.explode(F.expr(_AROUND)).alias("value"))
    groups = around.groupBy("value").agg(F.collect_set("id").alias("ids")).where("size(ids) > 1")
    return groups.select(F.explode("ids").alias("a"), F.array_min("ids").alias("b")).where("a != b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, fp, component)`` per row of ``docs``.

    Rows link if their fingerprints differ in at most two bits; ``component`` is the
    smallest id reachable over links, the row's own included.  Null and empty texts share
    fingerprint zero and link like any others.  A row without an id keeps a null
    component, repeated ids each keep their row.
    """
    fps = stored(fingerprints(docs, id_col, text_col, shingle), "simhash")
    classes = fps.where("id is not null").groupBy("fp").agg(F.min("id").alias("first"))
    classes = stored(classes, "simhash_classes")
    found = connected_components(near_links(classes.select(F.col("first").alias("id"), "fp")), "a", "b")
    labelled = classes.join(found, F.col("first") == F.col("node"), "left").select(
        F.col("fp").alias("class_fp"), F.coalesce("component", "first").alias("component")
    )
    joined = fps.join(stored(labelled, "simhash_components"), F.col("fp") == F.col("class_fp"), "left")
    return joined.select("id", "fp", F.when(F.col("id").isNotNull(), F.col("component")).alias("component"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with one document, the one of smallest ``doc_id``, of each near-duplicate group.

    All columns stay as they are.  Documents without a ``doc_id`` are kept.
    """
    # Stored first, so that Spark knows how many they are before it chooses how to join.
    copies = stored(near_duplicates(docs, shingle=shingle).where("id != component").select("id").distinct(), "simhash_copies")
    return docs.join(copies, docs["doc_id"] == copies["id"], "left_anti")
