"""License notices in texts, quoted exactly or with small changes, by diagonal voting.

Every pair of neighbouring words of every text is hashed and joined with the word pairs of
the license templates.  A match votes for the diagonal "text position minus template
position".  A phrase that stands in the text unchanged gets all its votes on one diagonal;
inserted or missing words shift the rest to a neighbouring one, so neighbouring diagonals
are merged to spans.  A span in which enough different word pairs of a notice occur is
accepted only if they also stand there in the notice's order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.llm.arrowtext import ALPHANUMERIC, LOWER, Words, slices

#: Phrases counted wherever their words stand consecutively, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Longer notices, up to 64 words, found with small changes too.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under the apache license version 2 0": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "this work is licensed under a creative commons attribution": "cc-by",
    "subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: A notice counts if this share of its word pairs is found in order,
LEAST_SHARE = 0.8
#: with neighbouring matches shifted by no more words than this.
SHIFT = 3


def _word_pairs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    for first, offsets, data in slices(texts):
        words = Words(offsets, LOWER[data], ALPHANUMERIC)
        at, pairs = words.runs(words.hashes(), 2)
        row = words.row[at]
        yield first, words.counts, row, at - words.begin[row], pairs.view(np.int64)


def _in_order(diagonals: np.ndarray, places: np.ndarray) -> int:
    """Most word pairs of a notice that follow each other in text and notice alike.

    ``places`` holds one bit per word pair found on each diagonal.  Neighbouring pairs are
    shifted by ``SHIFT`` words at most.
    """
    count = int(np.ptp(diagonals)) + 1
    own = slice(SHIFT, SHIFT + count)
    hits = np.zeros(count, np.int64)
    hits[diagonals - diagonals.min()] = places
    size = max(int(places.max()).bit_length(), 64 * int(places.min() < 0))
    # Row p: the longest chain that ends on each diagonal before place p.
    longest = np.zeros((size + 1, count + 2 * SHIFT), np.uint8)
    for place in range(size):
        before = np.zeros(count, np.uint8)
        for shift in range(-SHIFT, SHIFT + 1):
            # The pair before stands earlier in the notice and in the text.
            row = longest[max(0, min(place, place - shift))]
            np.maximum(before, row[SHIFT + shift : SHIFT + shift + count], out=before)
        longest[place + 1, own] = np.maximum(longest[place, own], np.where(hits >> place & 1, before + 1, 0))
    return int(longest[-1].max())


def _pairs_in_order(diagonals: pd.Series, places: pd.Series) -> pd.Series:
    return pd.Series([None if d is None else _in_order(d, p) for d, p in zip(diagonals, places)], dtype="Int32")


def template_pairs(spark: SparkSession) -> DataFrame:
    """``(hash, template, place)`` for every word pair of the templates: a few hundred rows."""
    texts = [*PHRASES, *NOTICES]
    rows = [
        (int(h), int(r), int(p))
        for _, _, row, place, pairs in _word_pairs(pa.array(texts))
        for r, p, h in zip(row, place, pairs)
    ]
    return spark.createDataFrame(rows, "hash long, template int, place int")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per id: words, phrase places, labels and the best share of a license found.

    ``(id, n_words, n_base, first_word, last_word, base_labels, labels, score)``.  Words are
    runs of letters, digits and non-ASCII characters, A-Z lower-cased.  ``n_base`` counts
    the places of all phrases, ``first_word`` and ``last_word`` are their smallest and
    largest word positions, null without any.  Null and empty texts have no words.
    Rows that share an id are taken as one document, repeated rows of it counting once.
    """
    spark = docs.sparkSession

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, counts, row, place, hashes in _word_pairs(batch.column(1)):
                # Hash 0 marks the row with the text's number of words.
                own = ids.slice(first, len(counts))
                yield pa.RecordBatch.from_arrays(
                    [own, pa.array(counts.astype(np.int32)), pa.array(np.zeros(len(counts), np.int64))], ["id", "at", "hash"]
                )
                yield pa.RecordBatch.from_arrays(
                    [own.take(pa.array(row)), pa.array(place.astype(np.int32)), pa.array(hashes)], ["id", "at", "hash"]
                )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    templates = template_pairs(spark).unionAll(spark.createDataFrame([(0, -1, 0)], "hash long, template int, place int"))
    hits = rows.mapInArrow(pairs, "id long, at int, hash long").join(F.broadcast(templates), "hash")

    votes = hits.groupBy("id", "template", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.expr("bit_or(shiftleft(1L, place))").alias("places")
    )
    texts = [*PHRASES, *NOTICES]
    labels = [*PHRASES.values(), *NOTICES.values()]
    needed = F.array(*[F.lit(len(re.findall(r"\w+", t)) - 1) for t in texts])
    label = F.array(*map(F.lit, labels))
    order = Window.partitionBy("id", "template").orderBy("diagonal")
    notice = F.col("template") >= len(PHRASES)
    # A run of diagonals, each at most SHIFT from the one before, is one span of a notice.
    starts = F.when(notice & (F.col("diagonal") - F.lag("diagonal").over(order) <= SHIFT), 0).otherwise(1)
    spans = (
        votes.withColumn("starts", starts)
        .withColumn("span", F.sum("starts").over(order))
        .groupBy("id", "template", "span")
        .agg(
            F.bit_count(F.bit_or("places")).alias("votes"),
            F.min("diagonal").alias("diagonal"),
            F.collect_list("diagonal").alias("diagonals"),
            F.collect_list("places").alias("places"),
        )
        .withColumn("share", F.col("votes") / F.get(needed, F.col("template")))
    )
    candidate = notice & (F.col("share") >= LEAST_SHARE)
    aligned = F.pandas_udf(_pairs_in_order, "int")(F.when(candidate, F.col("diagonals")), F.when(candidate, F.col("places")))
    spans = spans.withColumn("aligned", aligned).withColumn(
        "share", F.when(candidate, F.col("aligned") / F.get(needed, F.col("template"))).otherwise(F.col("share"))
    )
    base = F.col("template").between(0, len(PHRASES) - 1) & (F.col("share") == 1)
    found = base | (notice & (F.col("share") >= LEAST_SHARE))
    name = F.get(label, F.col("template"))
    joined = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, name))), ",")
    return spans.groupBy("id").agg(
        F.max(F.when(F.col("template") == -1, F.col("diagonal"))).cast("long").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("diagonal"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("diagonal"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score"),
    )
