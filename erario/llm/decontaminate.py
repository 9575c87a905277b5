"""Documents that contain passages of an evaluation benchmark, edited ones included.

Texts are compared by their letters and digits alone, case folded, so line breaks,
punctuation and shouting don't hide a passage.  Each benchmark item is cut into
overlapping probes.  By the q-gram lemma a probe of m characters that occurs with at most
e edits shares at least m - q + 1 - q * e of its q-grams with the document, all on
neighbouring diagonals.  Shared q-grams are counted in overlapping diagonal bands, only
regions that reach this number are kept, and a banded alignment decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.arrowtext import ALPHANUMERIC, LOWER, slices
from erario.llm.storage import stored

Q = 8
STEP = 4
PROBE_CHARS = 80
EDIT_RATE = 0.08
#: Shorter items are common phrases rather than passages and match nothing.
LEAST_CHARS = 40
#: Benchmark characters compared at once; a larger benchmark is taken in several passes.
BLOCK_CHARS = 16_000_000
#: Candidate regions aligned at once.
REGIONS = 4096
_TABLE_BITS = 22


_FOLD = np.where(ALPHANUMERIC[LOWER], LOWER, 0).astype(np.uint8)


def folded(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 text in lower case (ASCII and Latin-1) without all but letters and digits; a mask of what is kept."""
    low = _FOLD[data]
    kept = low != 0
    out = low[kept]
    accented = np.flatnonzero(out[:-1] == 0xC3) + 1
    accented = accented[(out[accented] >= 0x80) & (out[accented] <= 0x9E) & (out[accented] != 0x97)]
    out[accented] += 0x20
    return out, kept


def _slot(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Place in the lookup table of the q-gram made of two runs of four bytes."""
    return (low * np.uint32(2654435761) + high * np.uint32(2246822519)) >> np.uint32(32 - _TABLE_BITS)


def edit_budget(length: int) -> int:
    return int(length * EDIT_RATE)


@dataclass(frozen=True)
class Probes:
    """Benchmark probes with an index of their q-grams."""

    items: np.ndarray
    texts: list[bytes]
    grams: np.ndarray
    probe: np.ndarray
    offset: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int, str]]) -> Probes:
        ids, texts = [], []
        for item, text in items:
            body = folded(np.frombuffer(text.encode(), np.uint8))[0].tobytes()
            if len(body) < LEAST_CHARS:
                continue
            last = max(0, len(body) - PROBE_CHARS)
            for start in [*range(0, last, PROBE_CHARS // 2), last]:
                ids.append(item)
                texts.append(body[start : start + PROBE_CHARS])
        found = [np.lib.stride_tricks.sliding_window_view(np.frombuffer(t, np.uint8), Q) for t in texts]
        grams = np.concatenate([*found, np.zeros((0, Q), np.uint8)]).copy().view("<u8")[:, 0]
        probe = np.repeat(np.arange(len(found)), [len(g) for g in found])
        offset = np.concatenate([*(np.arange(len(g)) for g in found), np.zeros(0, int)]).astype(np.int64)
        order = np.argsort(grams, kind="stable")
        table = np.zeros(1 << _TABLE_BITS, bool)
        halves = grams.view("<u4").reshape(-1, 2)
        table[_slot(halves[:, 0], halves[:, 1])] = True
        return cls(np.array(ids, np.int64), texts, grams[order], probe[order], offset[order], table)

    def regions(self, text: np.ndarray, begin: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(row, probe, diagonal)`` of bands sharing enough q-grams; row r is ``text[begin[r]:begin[r + 1]]``.

        Looks at the text's q-grams in steps of ``STEP`` bytes.  An edit spoils at most
        ``Q / STEP`` of these, which lowers the lemma's bound in proportion, and if all
        edits are deletions, the passage is shorter by as many characters.
        """
        fours = text[: len(text) // STEP * STEP].view("<u4")
        grams = np.flatnonzero(self.table[_slot(fours[:-1], fours[1:])])
        at = grams * STEP
        row = np.searchsorted(begin, at, side="right") - 1
        whole = at + Q <= begin[row + 1]
        at, row = at[whole], row[whole]
        grams = fours[grams[whole]] | (fours[grams[whole] + 1].astype(np.uint64) << np.uint64(32))
        low = np.searchsorted(self.grams, grams, side="left")
        many = np.searchsorted(self.grams, grams, side="right") - low
        hit, row = np.repeat(at, many), np.repeat(row, many)
        entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(len(hit))
        probe, diagonal = self.probe[entry], hit - self.offset[entry]
        lengths = np.array([len(t) for t in self.texts], np.int64)
        budget = (lengths * EDIT_RATE).astype(np.int64)
        needed = np.maximum(1, (lengths - budget - Q + 1) // STEP - Q // STEP * budget)
        half = budget[probe] + 1
        band = (diagonal + (1 << 32)) // half
        # Bands two halves wide, one half apart: any run of half diagonals lies within one.
        keys = np.stack([np.tile(row, 2), np.tile(probe, 2), np.concatenate([band, band - 1])], axis=1)
        if len(keys):
            order = np.lexsort(keys.T)
            keys = keys[order]
            first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            count = np.diff(np.append(first, len(keys)))
            for r, p, b in keys[first[count >= needed[keys[first, 1]]]].tolist():
                yield r, p, b * (int(budget[p]) + 1) - (1 << 32)


def aligned_distances(probes: list[bytes], regions: list[bytes], slack: int) -> np.ndarray:
    """Fewest edits that turn each probe into some stretch of its region.

    The probes have one length.  Only diagonals 0 to ``slack`` of a region are aligned.
    """
    size, width = len(probes[0]), np.arange(slack + 1)
    a = np.frombuffer(b"".join(probes), np.uint8).reshape(-1, size)
    padded = b"".join(r[: size + slack].ljust(size + slack, b"\0") for r in regions)
    b = np.frombuffer(padded, np.uint8).reshape(-1, size + slack)
    row = np.zeros((len(a), slack + 1), np.int32)
    for i in range(size):
        step = row + (b[:, i : i + slack + 1] != a[:, i : i + 1])
        step[:, :-1] = np.minimum(step[:, :-1], row[:, 1:] + 1)
        row = np.minimum.accumulate(step - width, axis=1) + width
    return row.min(axis=1)


def _verified(rows: DataFrame, probes: Probes) -> DataFrame:
    """``(id, item, edits, length)`` of every probe found in ``rows``.

    Candidate regions are aligned where they are found, so a task needs one Python worker only.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in slices(batch.column(1)):
                text, kept = folded(data)
                begin = np.concatenate([[0], np.cumsum(kept)])[offsets]
                for some in batched(probes.regions(text, begin), REGIONS):
                    for length, row, probe, edits in _aligned(some, probes, text, begin):
                        found = np.flatnonzero(edits <= edit_budget(length))
                        ids = batch.column(0).take(pa.array(first + row[found]))
                        columns = [probes.items[probe[found]], edits[found].astype(np.int64), np.full(len(found), length)]
                        yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["id", "item", "edits", "length"])

    return rows.mapInArrow(of, "id long, item long, edits long, length long")


def _aligned(
    regions: tuple[tuple[int, int, int], ...], probes: Probes, text: np.ndarray, begin: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Probe length, rows, probes and their fewest edits, for the regions of each length of probe."""
    rows, chosen, diagonals = np.array(regions, np.int64).T
    lengths = np.array([len(probes.texts[p]) for p in chosen])
    for length in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == length)
        slack = 2 * (edit_budget(length) + 1)
        # One budget of room on either side of the band.
        starts = np.maximum(diagonals[own] - slack // 2, begin[rows[own]])
        ends = np.minimum(diagonals[own] + length + 2 * slack, begin[rows[own] + 1])
        around = [text[a:b].tobytes() for a, b in zip(starts, ends)]
        yield length, rows[own], chosen[own], aligned_distances([probes.texts[p] for p in chosen[own]], around, 2 * slack)


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``(id, item, edits, length)``: every document and benchmark item it contains.

    A document contains an item if a probe of it (80 letters and digits, or the whole of
    a shorter item) occurs with edits in at most 8% of them;
    ``edits`` and ``length`` are those of its best probe.  Null and empty texts, items under 40 letters and digits
    and rows without an id match nothing.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where(
        "item is not null and text is not null"
    )
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_CHARS) + 1
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        matches = _verified(rows, Probes.of([(r["item"], r["text"]) for r in part]))
        found = matches if found is None else found.unionAll(matches)
    best = found.groupBy("id", "item").agg(F.min(F.struct(F.col("edits") / F.col("length"), "edits", "length")).alias("best"))
    return best.select("id", "item", "best.edits", "best.length")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; columns stay as they are."""
    # Stored first, so that Spark knows how many they are before it chooses how to join.
    leaks = stored(contaminated(docs, benchmark).select("id").distinct(), "benchmark_leaks")
    return docs.join(leaks, docs["doc_id"] == leaks["id"], "left_anti")
