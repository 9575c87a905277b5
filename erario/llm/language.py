"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed byte trigrams of its lower-cased letters, weighted by
TF-IDF and scaled to length one.  Each language has a few centroids, found by spherical
k-means, so that registers of one language (prose, lists, shouting) don't blur into one
mean.  A text gets the language of the nearest centroid by cosine; one that is nearly at right
angles to all of them, as foreign scripts and random letters are, is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.arrowtext import LOWER, byte_set, slices

BITS = 12
UNDETERMINED = "und"
#: Texts with a smaller cosine to every centroid are rejected.  Texts of a few words in a
#: learned language reach 0.04 at least, those in other scripts mostly stay below 0.03.
LEAST_COSINE = 0.03
#: Rows of features held at once: 512 rows of 4096 doubles are 16 MB.
_ROWS = 512

_LETTER = byte_set((0x61, 0x7A), (0x80, 0xFF))
#: Everything but letters becomes a blank.
_FOLD = np.where(_LETTER[LOWER], LOWER, 0x20).astype(np.uint8)


def trigram_counts(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """One row of ``2**BITS`` trigram counts per text, each text padded with blanks."""
    rows = len(offsets) - 1
    padded = np.full(len(data) + 2 * rows, 0x20, np.uint8)
    at = np.arange(len(data)) + np.repeat(2 * np.arange(rows) + 1, np.diff(offsets))
    padded[at] = _FOLD[data]
    wide = padded.astype(np.uint32)
    grams = (wide[:-2] | (wide[1:-1] << np.uint32(8)) | (wide[2:] << np.uint32(16))) if len(wide) > 2 else wide[:0]
    start = offsets + 2 * np.arange(rows + 1)
    row = np.repeat(np.arange(rows), np.diff(start))[: len(grams)]
    # Runs of blanks say nothing, and a trigram reaching into the next text isn't one.
    whole = (grams != 0x202020) & (np.arange(len(grams)) < start[row + 1] - 2)
    bins = (grams * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    keys = (row.astype(np.int64) << BITS) + bins
    return np.bincount(keys[whole], minlength=rows << BITS).reshape(rows, 1 << BITS)


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    out = np.sqrt(counts, dtype=np.float32) * idf
    norms = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, norms, out=np.zeros_like(out), where=norms > 0)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one per row), the language of each, and trigram weights."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest centroid and its cosine, per row of counts."""
        cosines = _weighted(counts, self.idf) @ self.centroids.T
        return cosines.argmax(axis=1), np.clip(cosines.max(axis=1), 0, 1)


def _spherical_kmeans(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """``k`` unit centroids or fewer; starts from rows far from each other."""
    centres = [rows[0]]
    nearest = rows @ rows[0]
    while len(centres) < min(k, len(rows)):
        centres.append(rows[nearest.argmin()])
        nearest = np.maximum(nearest, rows @ centres[-1])
    centres = np.stack(centres)
    for _ in range(rounds):
        own = (rows @ centres.T).argmax(axis=1)
        sums = np.stack([rows[own == j].sum(axis=0) for j in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1)
        centres = sums[norms > 0] / norms[norms > 0, None]
    return centres


def fit(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    per_language: int = 400,
    centroids: int = 4,
) -> LanguageModel:
    """Learn from the rows of ``labelled`` with a text and a language.

    Trigram weights come from all of them.  Centroids are fitted on a sample of about
    ``per_language`` texts of each language, chosen by a hash of the text, so the result
    depends neither on row order nor on partitioning.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("lang"))
    rows = rows.where("text is not null and lang is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for first, offsets, data in slices(batch.column(0), max_rows=_ROWS):
                present = trigram_counts(offsets, data) > 0
                part = langs[first : first + len(present)]
                for lang in set(part):
                    own = present[part == lang]
                    total = totals.setdefault(lang, np.zeros((1 << BITS) + 1, np.int64))
                    total[:-1] += own.sum(axis=0)
                    total[-1] += len(own)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used)), pa.array(used), pa.array(total[used])], ["lang", "bin", "n"]
            )

    counted = rows.mapInArrow(frequencies, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    counted = counted.toPandas()
    sizes = counted[counted["bin"] == 1 << BITS].set_index("lang")["n"].sort_index()
    if sizes.empty:
        return LanguageModel([], np.zeros((0, 1 << BITS), np.float32), np.ones(1 << BITS, np.float32))
    df = counted[counted["bin"] < 1 << BITS].groupby("bin")["n"].sum()
    idf = np.full(1 << BITS, np.log(1 + sizes.sum()), np.float32)
    idf[df.index.to_numpy()] = np.log((1 + sizes.sum()) / (1 + df.to_numpy())) + 0.1

    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.where(draw < share[F.col("lang")])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in slices(batch.column(0), max_rows=_ROWS):
                vectors = _weighted(trigram_counts(offsets, data), idf).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(first, len(vectors)), pa.array([v.tobytes() for v in vectors], pa.binary())],
                    ["lang", "vector"],
                )

    drawn = sample.mapInArrow(features, "lang string, vector binary").toPandas().sort_values(["lang", "vector"])
    languages, centres = [], []
    for lang, own in drawn.groupby("lang"):
        vectors = np.stack([np.frombuffer(v, np.float16) for v in own["vector"]]).astype(np.float32)
        vectors = vectors[np.linalg.norm(vectors, axis=1) > 0]
        if len(vectors):
            found = _spherical_kmeans(vectors, centroids)
            languages += [str(lang)] * len(found)
            centres.append(found)
    if not centres:
        return LanguageModel([], np.zeros((0, 1 << BITS), np.float32), idf)
    return LanguageModel(languages, np.concatenate(centres).astype(np.float32), idf)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def classify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang, score, accepted)`` per row of ``docs``.

    ``lang`` is the language of the nearest centroid and ``score`` the cosine to it.  A
    null text, one without a letter, and any text if nothing was learned get ``und`` and
    score 0.  ``accepted`` is false for these and for texts too far from every centroid.
    """
    languages = pa.array([*model.languages, UNDETERMINED])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, best, score, accepted in _judged(batch.column(1), batch.column(2), model):
                ids = batch.column(0).slice(first, len(best))
                yield pa.RecordBatch.from_arrays(
                    [ids, languages.take(pa.array(best)), pa.array(score), pa.array(accepted)], ["id", "lang", "score", "accepted"]
                )

    text = F.col(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), has_letter(text).alias("known"))
    return rows.mapInArrow(of, "id long, lang string, score double, accepted boolean")


def _judged(texts: pa.Array, known: pa.Array, model: LanguageModel) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, index of the nearest centroid's language, cosine and acceptance of a few texts at a time."""
    for first, offsets, data in slices(texts, max_rows=_ROWS):
        rows = len(offsets) - 1
        judged = known.slice(first, rows).to_numpy(zero_copy_only=False)
        if model.languages:
            best, score = model.nearest(trigram_counts(offsets, data))
        else:
            best, score, judged = np.zeros(rows, int), np.zeros(rows), np.zeros(rows, bool)
        best, score = np.where(judged, best, len(model.languages)), np.where(judged, score, 0.0).astype(np.float64)
        yield first, best, score, judged & (score >= LEAST_COSINE)


def accepted(text: Column, model: LanguageModel) -> Column:
    """Whether a text is in a language that ``model`` knows, as ``accepted`` of :func:`classify`; never null."""

    @F.arrow_udf("boolean")
    def of(texts: pa.Array, known: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, bool), *[accepted for *_, accepted in _judged(texts, known, model)]]))

    return of(text, has_letter(text))
