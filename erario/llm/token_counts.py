"""Token counts of whole texts without encoding most of them.

A byte-level tokenizer splits a text into pieces and merges each piece's bytes pair by
pair.  Most pieces of real text end up as one token.  Which strings do is proven once, by
merging every string of the vocabulary: those left in one piece are counted by a look-up,
and only the other pieces are merged, many at a time.

Reads JSON tokenizer files whose pre-tokenizer is the byte-level one with its own pattern.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from erario.llm.bpe import byte_letters

#: How byte-level pre-tokenizers split a text: contractions, letters, digits, other signs, white space.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A Python worker keeps the counts of about this many merged pieces.
_CACHE_PIECES = 400_000
#: Pieces are merged side by side in tables this many bytes wide, longer ones one by one.
_WIDTHS = (8, 16, 32)
_TABLE_ROWS = 1 << 14
_NO_MERGE = np.iinfo(np.int32).max


class TokenCounter:
    """Counts tokens as the tokenizer file with the JSON text ``content`` makes them."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        ids: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        letters = byte_letters()
        self.specials = [t["content"] for t in spec["added_tokens"]]
        self.byte_tokens = np.array([ids[letters[b]] for b in range(256)], np.int32)
        #: The token that the merge of each rank makes, and the merges' ranks by their two tokens.
        self.made = np.array([ids[a + b] for a, b in merges], np.int32)
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        self.order = np.argsort(pairs, kind="stable").astype(np.int32)
        self.pairs = pairs[self.order]
        self.ranks = dict(zip(pairs.tolist(), range(len(pairs))))
        values = {letter: b for b, letter in letters.items()}
        strings = []
        for token in ids:
            try:
                strings.append(bytes([values[c] for c in token]).decode())
            except (KeyError, UnicodeDecodeError):  # a special token, or a part of a character
                continue
        self.whole = {text: 1 for text, count in self.merge(strings).items() if count == 1}

    def prepare(self) -> TokenCounter:
        """Set up what doesn't travel between processes: patterns and the counts known so far."""
        self.known = dict(self.whole)
        self.pieces = regex.compile(_PIECES)
        self.special = regex.compile("|".join(map(regex.escape, self.specials))) if self.specials else None
        # Letters and digits newer than the tokenizer's own Unicode table.
        recent = "".join(c for c in map(chr, range(0x110000)) if unicodedata.category(c) == "Cn")
        self.recent = frozenset(regex.findall(r"[\p{L}\p{N}]", recent))
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return self

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each two tokens; a negative token merges with nothing."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (right >= 0), self.order[at], _NO_MERGE)

    def _merge_table(self, tokens: np.ndarray) -> np.ndarray:
        """Tokens left in each row of a table of bytes' tokens, filled up with -1."""
        left = (tokens >= 0).sum(axis=1)
        rows = np.arange(len(tokens))
        ranks = self._rank(tokens[:, :-1], tokens[:, 1:])
        column = np.arange(tokens.shape[1] - 1)
        while len(rows):
            # The lowest rank is due first, the leftmost among equals.
            at = ranks.argmin(axis=1)
            due = ranks[np.arange(len(rows)), at]
            going = due < _NO_MERGE
            rows, tokens, ranks, at, due = rows[going], tokens[going], ranks[going], at[going], due[going]
            if not len(rows):
                break
            left[rows] -= 1
            every = np.arange(len(rows))
            # Close the gap that the right one of the merged tokens leaves.
            moved = column + (column > at[:, None])
            last = np.full((len(rows), 1), -1, np.int32)
            tokens = np.hstack([np.take_along_axis(tokens, moved, 1), last])
            ranks = np.take_along_axis(np.hstack([ranks, np.full((len(rows), 1), _NO_MERGE, np.int32)]), moved, 1)
            tokens[every, at] = self.made[due]
            ranks[every, at] = self._rank(tokens[every, at], tokens[every, at + 1])
            inner = at > 0
            every, before = every[inner], at[inner] - 1
            ranks[every, before] = self._rank(tokens[every, before], tokens[every, before + 1])
        return left

    def _merge_long(self, piece: bytes) -> int:
        """Tokens left of one piece of any length, with the merges due in a heap."""
        tokens = self.byte_tokens[np.frombuffer(piece, np.uint8)].tolist()
        size = left = len(tokens)
        rank_of, made = self.ranks.get, self.made
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        ranks = [rank_of(a << 32 | b) for a, b in zip(tokens, tokens[1:])]
        due = [rank * size + i for i, rank in enumerate(ranks) if rank is not None]
        heapify(due)
        while due:
            rank, i = divmod(heappop(due), size)
            j = after[i]
            # Earlier merges may have taken either token away.
            if tokens[i] < 0 or j == size or rank_of(tokens[i] << 32 | tokens[j]) != rank:
                continue
            tokens[i], tokens[j], after[i] = int(made[rank]), -1, after[j]
            left -= 1
            if (k := after[i]) < size:
                before[k] = i
                if (rank := rank_of(tokens[i] << 32 | tokens[k])) is not None:
                    heappush(due, rank * size + i)
            if (k := before[i]) >= 0 and (rank := rank_of(tokens[k] << 32 | tokens[i])) is not None:
                heappush(due, rank * size + k)
        return left

    def merge(self, pieces: Iterable[str]) -> dict[str, int]:
        """Tokens that each piece's bytes merge into."""
        pieces = list(pieces)
        raw = [piece.encode() for piece in pieces]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        counts = np.zeros(len(raw), np.int64)
        starts, whole = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(raw) + bytes(_WIDTHS[-1]), np.uint8)
        shorter = 0
        for width in _WIDTHS:
            own = np.flatnonzero((sizes > shorter) & (sizes <= width))
            for part in np.split(own, range(_TABLE_ROWS, len(own), _TABLE_ROWS)):
                column = np.arange(width)
                tokens = self.byte_tokens[whole[starts[part, None] + column]]
                counts[part] = self._merge_table(np.where(column < sizes[part, None], tokens, np.int32(-1)))
            shorter = width
        for i in np.flatnonzero(sizes > shorter):
            counts[i] = self._merge_long(raw[i])
        return dict(zip(pieces, counts.tolist()))

    def split(self, text: str) -> list[str]:
        """Pieces of a text whose bytes are merged with each other only."""
        if not (text.isascii() or self.recent.isdisjoint(text)):
            return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]
        return self.pieces.findall(text)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each whole text; a special token written out in it counts as one."""
        split, specials = [], []
        for text in texts:
            parts = self.special.split(text) if self.special else [text]
            specials.append(len(parts) - 1)
            split.append(self.split(text) if len(parts) == 1 else [piece for part in parts for piece in self.split(part)])
        if len(self.known) > len(self.whole) + _CACHE_PIECES:
            self.known = dict(self.whole)
        self.known.update(self.merge(set().union(*split).difference(self.known)))
        return [n + sum(map(self.known.__getitem__, pieces)) for n, pieces in zip(specials, split)]


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens)`` per row of ``docs``: length in UTF-8 and tokens of the whole text.

    No tokens are added around a text.  Null and empty texts have none.  Rows without an id
    and rows with the same id each keep their row.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(TokenCounter(file.read()))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared.value.prepare()
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                counts = pa.array(counter.count(part.column(2).to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), counts], ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(of, "id long, n_bytes long, n_tokens long")
