"""Phrases of two and three words that belong together, by language.

The counts are held in stripes: each prefix of one or two words has an associative counter
of the words that follow it.  Tasks fill stripes of their own texts, Spark merges them
entry by entry, and the merged stripes give everything a score needs: an entry is a
phrase's count, a stripe's total its prefix's count, and its largest entry tells whether a
longer phrase takes the prefix up.

Most phrases of a corpus are too rare to be candidates.  A first pass over the texts finds
out which can't be: it counts 64-bit hashes, packed by ranges, and keeps one bit per hash
that may be frequent.  The table of bits has a fixed size; hashes that share a bit only let
rare phrases through, whose exact counts then drop them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.llm.arrowtext import LOWER, Words, byte_set, mix, slices
from erario.llm.storage import stored

UNDETERMINED = "und"
_BREAK = byte_set((0x0A, 0x0D))
_BREAK[list(b".,;:!?")] = True
_INSIDE = ~(_BREAK | byte_set((0x20, 0x20), (0x09, 0x09)))
_NEXT = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 1 << 20
#: Hashes that a task collects before it passes them on, and entries of its stripes that it merges at once.
_HASHES = 1 << 21
_ENTRIES = 1 << 19
#: The table of possibly frequent hashes has two to this power bits: 16 MB.
_TABLE_BITS = 27


class _Phrases:
    """Hashes of the words, pairs and triples that start at each word of a slice of texts.

    ``pair`` and ``triple`` tell where a second and a third word follow in the same piece.
    """

    def __init__(self, offsets: np.ndarray, data: np.ndarray, languages: list[str]):
        self.text = LOWER[data]
        self.words = Words(offsets, self.text, _INSIDE)
        codes = {lang: xxhash.xxh64_intdigest(lang) for lang in set(languages)}
        salt = np.array([codes[lang] for lang in languages], np.uint64)
        self.one = mix(self.words.hashes() ^ salt[self.words.row])
        piece = np.cumsum(_BREAK[self.text])[self.words.first] if len(self.one) else np.zeros(0, np.int64)
        self.pair = np.zeros(len(self.one), bool)
        self.pair[:-1] = (piece[1:] == piece[:-1]) & (self.words.row[1:] == self.words.row[:-1])
        self.triple = self.pair & np.append(self.pair[1:], False)
        self.two = mix(self.one * _NEXT + np.roll(self.one, -1))
        self.three = mix(self.two * _NEXT + np.roll(self.one, -2))


def _pack(values: np.ndarray) -> bytes:
    """Rising 32-bit numbers as differences, byte by byte, so that shuffles compress the high bytes away."""
    return np.diff(values, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()
    return np.cumsum(steps, dtype=np.uint32)


def _packed(hashes: list[np.ndarray], least: int, bits: int) -> pa.RecordBatch:
    """Rows ``(bucket, values)``: the hashes' next 32 bits by their first ``bits``.

    A hash is frequent as soon as it has ``least`` copies, so no more of them are passed on.
    """
    found = np.sort(np.concatenate(hashes))
    kept = np.ones(len(found), bool)
    kept[least:] = found[least:] != found[:-least]
    found = found[kept]
    values = (found >> np.uint64(32 - bits)).astype(np.uint32)
    ends = np.searchsorted(found >> np.uint64(64 - bits), np.arange(1 << bits), side="right")
    starts = np.append(0, ends[:-1])
    buckets = np.flatnonzero(ends > starts)
    blobs = [_pack(values[a:b]) for a, b in zip(starts[buckets].tolist(), ends[buckets].tolist())]
    return pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(blobs, pa.binary())], ["bucket", "hashes"])


def _bucket_bits(texts: DataFrame) -> int:
    """Two to this power is the number of buckets of hashes: a few for each shuffle partition, so that one fits in a task."""
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max(4, partitions.bit_length() + 1), _TABLE_BITS - 3)


def _frequent_table(texts: DataFrame, least: int) -> np.ndarray:
    """Bits of all hashes that phrases with ``least`` occurrences or more can have."""
    bits = _bucket_bits(texts)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            languages = batch.column(1).to_pylist()
            for first, offsets, data in slices(batch.column(0), _SLICE_BYTES):
                found = _Phrases(offsets, data, languages[first : first + len(offsets) - 1])
                waiting += [found.one, found.two[found.pair], found.three[found.triple]]
                if sum(map(len, waiting)) >= _HASHES:
                    yield _packed(waiting, least, bits)
                    waiting = []
        if waiting:
            yield _packed(waiting, least, bits)

    def marked(bucket: pa.Table) -> pa.Table:
        values = np.sort(np.concatenate([_unpack(packed) for packed in bucket.column("hashes").to_pylist()]))
        starts = values[: max(0, len(values) - least + 1)]
        values = starts[values[least - 1 :] == starts]
        table = np.zeros(1 << (_TABLE_BITS - bits), bool)
        table[values >> np.uint32(32 + bits - _TABLE_BITS)] = True
        return pa.table({"bucket": bucket.column("bucket")[:1], "bits": pa.array([np.packbits(table).tobytes()], pa.binary())})

    packed = texts.mapInArrow(hashed, "bucket long, hashes binary")
    table = np.zeros((1 << bits, 1 << (_TABLE_BITS - bits - 3)), np.uint8)
    for row in packed.groupBy("bucket").applyInArrow(marked, "bucket long, bits binary").toLocalIterator():
        table[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


_ENTRY = ["hash", "lang", "length", "prefix", "next"]


def _summed(parts: list[pa.Table], entry: list[str] = _ENTRY) -> pa.Table:
    """Stripes merged entry by entry."""
    merged = pa.concat_tables(parts).group_by(entry, use_threads=False).aggregate([("n", "sum")])
    return merged.rename_columns([*entry, "n"])


def _written(entries: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, entries.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(entries)
    return sink.getvalue().to_pybytes()


def _entries(found: _Phrases, languages: list[str], frequent: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.Table]:
    """The stripes of one slice of texts: possibly frequent words and triples, and all words' number."""
    words, row = found.words, found.words.row
    letters = found.text[_INSIDE[found.text]]
    ends = np.append(0, np.cumsum(words.last - words.first)).astype(np.int32)
    spelt = pa.StringArray.from_buffers(len(row), pa.py_buffer(ends), pa.py_buffer(letters))
    spoken = pa.array(languages, pa.string())
    none = pa.nulls(len(languages), pa.string())
    yield _table(np.zeros(len(languages), np.uint64), spoken, 0, none, none, words.counts)

    pairs = found.pair & frequent(found.two)
    for kind, hashes, chosen in (
        (1, found.two, pairs),
        (0, found.one, frequent(found.one) & ~pairs),
        (2, found.three, found.triple & frequent(found.three)),
    ):
        at = np.flatnonzero(chosen)
        keys, where, counts = np.unique(hashes[at], return_index=True, return_counts=True)
        at = at[where]
        prefix, following = spelt.take(pa.array(at)), pa.nulls(len(at), pa.string())
        if kind == 2:
            prefix = pc.binary_join_element_wise(prefix, spelt.take(pa.array(at + 1)), " ")
        if kind:
            following = spelt.take(pa.array(at + kind))
        yield _table(keys, spoken.take(pa.array(row[at])), max(kind, 1), prefix, following, counts)


def _table(hashes: np.ndarray, lang: pa.Array, length: int, prefix: pa.Array, following: pa.Array, n: np.ndarray) -> pa.Table:
    lengths = pa.array(np.full(len(hashes), length, np.int32))
    return pa.table([pa.array(hashes.view(np.int64)), lang, lengths, prefix, following, pa.array(n.astype(np.int64))], [*_ENTRY, "n"])


def _stripes(texts: DataFrame, least: int) -> DataFrame:
    """Merged stripes ``(lang, length, prefix, next, n)``, one row per entry.

    Stripes of length 1 hold every occurrence of a possibly frequent word, with a null next
    word where the pair is rare or the piece ends.  Those of length 2 hold the frequent
    triples.  Length 0 has the number of all words.

    Entries are dealt out by their hash, so the stripe of a very common prefix is spread over
    all tasks.  A bucket of a task's entries travels as one compressed row.
    """
    shared = texts.sparkSession.sparkContext.broadcast(_frequent_table(texts, least))
    bits = _bucket_bits(texts)

    def dealt(parts: list[pa.Table]) -> pa.RecordBatch:
        entries = _summed(parts)
        bucket = entries.column("hash").to_numpy().view(np.uint64) >> np.uint64(64 - bits)
        order = np.argsort(bucket, kind="stable")
        buckets, starts = np.unique(bucket[order], return_index=True)
        entries = entries.drop_columns("hash").take(pa.array(order)).combine_chunks()
        parts = [_written(entries.slice(a, b - a)) for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(order)])]
        return pa.RecordBatch.from_arrays([pa.array(buckets.astype(np.int64)), pa.array(parts, pa.binary())], ["bucket", "entries"])

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value

        def frequent(hashes: np.ndarray) -> np.ndarray:
            at = hashes >> np.uint64(64 - _TABLE_BITS)
            return (table[at >> np.uint64(3)] << (at & np.uint64(7)).astype(np.uint8)) & 0x80 > 0

        merged, waiting = [], []
        for batch in batches:
            languages = batch.column(1).to_pylist()
            for first, offsets, data in slices(batch.column(0), _SLICE_BYTES):
                own = languages[first : first + len(offsets) - 1]
                waiting += _entries(_Phrases(offsets, data, own), own, frequent)
                if sum(map(len, waiting)) >= _ENTRIES:
                    merged, waiting = [_summed(merged + waiting)], []
                    if len(merged[0]) >= 2 * _ENTRIES:
                        yield dealt(merged)
                        merged = []
        if merged or waiting:
            yield dealt(merged + waiting)

    def merged(bucket: pa.Table) -> pa.Table:
        entries = _summed([pa.ipc.open_stream(part).read_all() for part in bucket.column("entries").to_pylist()], _ENTRY[1:])
        rare = pc.less(entries.column("n"), least)
        entries = entries.filter(pc.or_(pc.invert(rare), pc.less(entries.column("length"), 2)))
        # The rare pairs of a word only matter for its total.
        rare = pc.less(entries.column("n"), least)
        following = pc.if_else(rare, pa.scalar(None, pa.string()), entries.column("next"))
        return _summed([entries.set_column(3, "next", following)], _ENTRY[1:])

    parts = texts.mapInArrow(filled, "bucket long, entries binary")
    return parts.groupBy("bucket").applyInArrow(merged, "lang string, length int, prefix string, next string, n long")


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    least: int = 10,
    subsumed_percent: int = 50,
    top: int = 2000,
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases by score.

    Words are runs without blanks and tabs within pieces between line ends and ``.,;:!?``,
    A-Z lower-cased.  A phrase of two or three words needs ``a`` >= ``least`` occurrences.
    Cut in two parts with ``l`` and ``r`` occurrences it scores a million times a*a / (l*r),
    rounded down; the lowest cut counts, the leftmost in a tie.  A phrase is dropped if a
    longer one that holds it has ``subsumed_percent`` of its occurrences or more.  Ranks go
    by score, occurrences and phrase.

    Repeated rows count each time.  A null language is ``und``; null and empty texts have no
    words, and a language without a candidate has no rows.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(UNDETERMINED))
    stripes = stored(_stripes(docs.select(F.col(text_col).alias("text"), lang.alias("lang")), least), "collocations")

    one, two = stripes.where("length = 1"), stripes.where("length = 2").where(F.col("n") >= least)
    words = one.groupBy("lang", F.col("prefix").alias("part")).agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    pairs = one.where("next is not null").where(F.col("n") >= least)
    pairs = pairs.select("lang", F.concat_ws(" ", "prefix", "next").alias("phrase"), "prefix", "next", F.col("n").alias("a"))
    ending = F.concat_ws(" ", F.substring_index("prefix", " ", -1), F.col("next"))
    triples = two.select("lang", F.concat_ws(" ", "prefix", "next").alias("phrase"), "prefix", "next", ending.alias("ending"), F.col("n").alias("a"))

    longer = triples.select("lang", F.explode(F.array("prefix", "ending")).alias("phrase"), F.col("a").alias("longest"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longest").alias("longest"))
    free = F.coalesce(100 * F.col("longest") < subsumed_percent * F.col("a"), F.lit(True))
    kept = pairs.join(longer, ["lang", "phrase"], "left").where(free)

    def cut(df: DataFrame, k: int, left, right) -> DataFrame:
        return df.select("lang", "phrase", "a", F.lit(k).alias("k"), left.alias("left"), right.alias("right"))

    cuts = cut(kept, 1, F.col("prefix"), F.col("next"))
    cuts = cuts.unionAll(cut(triples, 1, F.substring_index("prefix", " ", 1), F.col("ending")))
    cuts = cuts.unionAll(cut(triples, 2, F.col("prefix"), F.col("next")))
    parts = words.unionAll(pairs.select("lang", "phrase", "a"))
    cuts = cuts.join(parts.select("lang", F.col("part").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("part").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    score = F.expr("(1000000BD * cast(a as decimal(15)) * cast(a as decimal(15))) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), F.asc("phrase"))
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = stripes.where("length = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
