"""Removing passages that an earlier document already has, by level-wise doubling.

Comparing every window of 50 words of every document would shuffle as many rows as there
are words.  So half-length windows come first: of the 26 windows of 25 words inside a
window of 50, the one with the smallest hash stands for it.  Equal passages choose equal
representatives, of which a text has one for every dozen words or so.  Only windows whose
representative also stands in another document are extended to twice the length and
compared whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.arrowtext import NOT_SPACE, Words, slices
from erario.llm.storage import stored

WINDOW = 50


def _sliding(values: np.ndarray, width: int, best: Callable) -> np.ndarray:
    """``best`` of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    return best(values[: len(values) - width + span], values[width - span :]) if span < width else values


class _Windows:
    """Hashes of all windows of one piece of texts and of their half-length representatives."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray, window: int):
        self.words = Words(offsets, data, NOT_SPACE)
        hashes = self.words.hashes()
        self.starts, whole = self.words.runs(hashes, window)
        self.whole = whole.view(np.int64)
        at, half = self.words.runs(hashes, window // 2)
        spread = np.full(len(hashes) + window, np.iinfo(np.uint64).max, np.uint64)
        spread[at] = half
        least = _sliding(spread, window - window // 2 + 1, np.minimum)
        self.least = least[self.starts].view(np.int64)
        #: Windows of row r are those from begin[r] to begin[r + 1].
        self.begin = np.searchsorted(self.starts, self.words.begin)


def _lists(column: pa.Array, first: int, rows: int) -> Iterator[tuple[int, np.ndarray]]:
    """The non-empty lists of a piece's rows as arrays, with their row in the piece."""
    part = column.slice(first, rows)
    lengths = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) if rows else np.zeros(0)
    for row in np.flatnonzero(lengths):
        yield int(row), part[int(row)].values.to_numpy()


def _pairs(ids: pa.Array, first: int, rows: list[int], hashes: list[np.ndarray]) -> pa.RecordBatch:
    own = pa.array(np.repeat(np.array(rows, np.int64), [len(h) for h in hashes]) + first)
    return pa.RecordBatch.from_arrays([ids.take(own), pa.array(np.concatenate([*hashes, np.zeros(0, np.int64)]))], ["id", "hash"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``(id, text, n_words, n_removed)`` per row of ``docs``, without repeated passages.

    A passage of ``window`` consecutive words goes if the same words also stand together
    in a document with a smaller id.  All texts are judged as given.  Words are runs
    without ASCII white space; those kept are joined by one space.  Null texts have no
    words.  Rows without an id keep all theirs and take none from others, and rows that
    share an id don't take from each other.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    # Of exact copies only the first is compared; the others lose all their windows at once.
    # An id that also has a text of its own is compared in full.
    digest = F.struct(F.xxhash64("text").alias("a"), F.crc32("text").alias("b"), F.length("text").alias("c"))
    digests = stored(rows.where("id is not null and text is not null").select("id", digest.alias("digest")), "text_digests")
    firsts = stored(digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last"), "text_copies")
    copied = F.bool_and(F.coalesce(F.col("id") > F.col("first"), F.lit(False)))
    copies = stored(digests.join(firsts, "digest", "left").groupBy("id").agg(copied.alias("copied")).where("copied").select("id"), "text_copies")

    def representatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in slices(batch.column(1)):
                found = _Windows(offsets, data, window)
                used = [r for r in range(len(offsets) - 1) if found.begin[r] < found.begin[r + 1]]
                yield _pairs(batch.column(0), first, used, [np.unique(found.least[found.begin[r] : found.begin[r + 1]]) for r in used])

    halves = stored(rows.where("id is not null").mapInArrow(representatives, "id long, hash long").join(copies, "id", "left_anti"), "half_windows")
    shared = halves.groupBy("hash").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("hash")
    candidates = halves.join(stored(shared, "half_windows"), "hash").groupBy("id").agg(F.collect_set("hash").alias("hashes"))

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in slices(batch.column(1)):
                found, used, hashes = _Windows(offsets, data, window), [], []
                for row, known in _lists(batch.column(2), first, len(offsets) - 1):
                    own = slice(found.begin[row], found.begin[row + 1])
                    used.append(row)
                    hashes.append(np.unique(found.whole[own][np.isin(found.least[own], known)]))
                yield _pairs(batch.column(0), first, used, hashes)

    # Both joins with the texts are in one plan, which shuffles the texts once.
    wholes = rows.join(stored(candidates, "half_windows").hint("shuffle_hash"), "id", "left")
    wholes = wholes.select("id", "text", "hashes").mapInArrow(extended, "id long, hash long")
    earliest = wholes.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    repeated = wholes.join(earliest, "hash").where("id > first").select("id", "hash", F.lit(False).alias("copy"))
    found = repeated.unionAll(copies.select("id", F.lit(None).cast("long"), F.lit(True)))
    found = found.groupBy("id").agg(F.collect_set("hash").alias("hashes"), F.max("copy").alias("copy"))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copy = batch.column(3).fill_null(False).to_numpy(zero_copy_only=False)
            for first, offsets, data in slices(batch.column(1)):
                rows_here = len(offsets) - 1
                piece, ends = data.tobytes(), offsets.tolist()
                texts = [piece[a:b].split() for a, b in zip(ends, ends[1:])]
                n_words = np.array([len(t) for t in texts], np.int64)
                marked = dict(_lists(batch.column(2), first, rows_here))
                windows = _Windows(offsets, data, window) if marked else None
                for row in range(rows_here):
                    if copy[first + row] and n_words[row] >= window:
                        texts[row] = []
                    elif row in marked:
                        own = slice(windows.begin[row], windows.begin[row + 1])
                        at = windows.starts[own][np.isin(windows.whole[own], marked[row])] - windows.words.begin[row]
                        change = np.zeros(n_words[row] + 1, np.int64)
                        np.add.at(change, at, 1)
                        np.add.at(change, at + window, -1)
                        texts[row] = [w for w, covered in zip(texts[row], np.cumsum(change).tolist()) if not covered]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, rows_here),
                        pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string()),
                        pa.array(n_words),
                        pa.array(n_words - np.array([len(t) for t in texts], np.int64)),
                    ],
                    ["id", "text", "n_words", "n_removed"],
                )

    marked = rows.join(found.hint("shuffle_hash"), "id", "left").select("id", "text", "hashes", "copy")
    return marked.mapInArrow(kept, "id long, text string, n_words long, n_removed long")
