"""Exact byte-pair encoding by dynamic programming over prefixes.

Merging pairs one by one rescans a word after every merge.  Here every prefix of a word
gets its one possible last token instead: among the vocabulary's tokens that end there
(found by an Aho-Corasick automaton) it is the one that byte-pair encoding would leave
standing next to the last token of the prefix before it.  Following these tokens back
from the end of the word gives the ids.

Reads tokenizer files of the word-end kind: text is lower-cased, split by the file's
pattern, and white space is dropped.  Letter case and character classes follow Python's
Unicode tables, so characters that these don't know yet may be split differently.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import normalizers

_END = "\n"
#: Separators that Python strips as white space and the tokenizer's pattern doesn't.
_CONTROL = "\x1c\x1d\x1e\x1f"
#: Tokenizers order combining marks by an older Unicode table than Python does.
_MARK = regex.compile(r"\p{M}")
_COMPOSED = normalizers.NFC()
#: A task keeps up to about twice this many encoded words, none longer than the second number.
_CACHE_WORDS = 250_000
_CACHE_CHARS = 64


def byte_letters() -> dict[int, str]:
    """The printable stand-ins for bytes: themselves where printable, else from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def _composed(text: str) -> str:
    """``text`` in Unicode's composed form, which Latin-1 text always has."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return _COMPOSED.normalize_str(text) if _MARK.search(text) else unicodedata.normalize("NFC", text)
    return text


class WordBpe:
    """Encoder and decoder for the JSON text of one tokenizer file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        self.pattern = regex.compile(split["pattern"]["Regex"])
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = specials
        self.special = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")") if specials else None
        self.ids: dict[str, int] = model["vocab"]
        self.names = {i: t for t, i in (self.ids | specials).items()}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        #: Rank of each merge by its two tokens, and the merge that makes each token.
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.made: dict[int, tuple[int, int, int]] = {}
        for (a, b), (left, right) in zip(merges, self.ranks):
            self.made.setdefault(self.ids[a + b], (self.ranks[left, right], left, right))
        self.letters = byte_letters()
        #: Ids of words met before, and of words that are one token by themselves.
        self.words: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.single: dict[str, int] = {}
        #: Tokens by their text, each with its length, its id and which tokens it can stand behind.
        self.automaton = ahocorasick.Automaton()
        whole = self._reachable()
        for token, i in self.ids.items():
            body = token.removesuffix(self.suffix)
            if body and i in whole:
                ended = token != self.suffix and token.endswith(self.suffix)
                self.automaton.add_word(body + _END if ended else body, (len(body), i, {}))
                if ended:
                    self.single[body] = i
        self.automaton.make_automaton()

    def _reachable(self) -> set[int]:
        """Tokens that encoding their own text gives: single letters, and those whose last merge is reached."""
        whole = {i for t, i in self.ids.items() if i not in self.made and len(t.removesuffix(self.suffix)) == 1}
        for token, (rank, left, right) in sorted(self.made.items(), key=lambda x: x[1][0]):
            if left in whole and right in whole and self._stay_apart(left, right, rank):
                whole.add(token)
        return whole

    def _stay_apart(self, left: int, right: int, merge: int = -1) -> bool:
        """Whether encoding the two tokens' text together leaves them as they are, but for ``merge``."""
        # Undo both tokens' merges, latest first.  At no moment may the pieces that touch
        # have a merge that was due before the one undone last.
        due = len(self.ranks)
        while True:
            if merge != self.ranks.get((left, right), due) < due:
                return False
            a, b = self.made.get(left), self.made.get(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and a[0] > b[0]:
                due, left = a[0], a[2]
            else:
                # Of equal merges the one further left comes first.
                due, right = b[0] + 1, b[1]

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one piece of the split pattern."""
        text = word if word.isascii() and word.isprintable() else "".join([self.letters[b] for b in word.encode()])
        if text in self.single:
            return [self.single[text]]
        size = len(text)
        last, back = [-1] * (size + 1), [0] * (size + 1)
        for at, (length, token, fitting) in self.automaton.iter(text + _END):
            # A token without the word end can't hold the last letter; one with it ends there.
            end = at + 1 if at < size - 1 else at
            if last[end] >= 0 or at == size - 1:
                continue
            start = end - length
            if start:
                before = last[start]
                fits = fitting.get(before)
                if fits is None:
                    fits = fitting[before] = before >= 0 and self._stay_apart(before, token)
                if not fits:
                    continue
            last[end], back[end] = token, start
        ids = []
        while size:
            ids.append(last[size])
            size = back[size]
        return ids[::-1]

    def _encode_chunks(self, chunks: list[str]) -> list[int]:
        """Ids of pieces between white space, each different one encoded once."""
        if len(self.words) >= _CACHE_WORDS:
            self.older, self.words = self.words, {}
        words, older = self.words, self.older
        new = set(chunks).difference(words)
        new_long = [chunk for chunk in new if len(chunk) > _CACHE_CHARS]
        for chunk in new:
            found = older.get(chunk)
            if found is None:
                parts = self.pattern.findall(chunk)
                for word in parts:
                    if word not in words:
                        words[word] = older.get(word) or tuple(self.encode_word(word))
                found = words[parts[0]] if len(parts) == 1 else tuple(chain.from_iterable(map(words.__getitem__, parts)))
            words[chunk] = found
        ids = list(chain.from_iterable(map(words.__getitem__, chunks)))
        for chunk in new_long:
            for word in (chunk, *self.pattern.findall(chunk)):
                words.pop(word, None)
        return ids

    def encode(self, text: str) -> tuple[list[int], str]:
        """Ids of a whole text and the text they decode to."""
        ids: list[int] = []
        for part in self.special.split(text) if self.special and "<" in text else (text,):
            if part in self.specials:
                ids.append(self.specials[part])
                continue
            part = _composed(part)
            part = part.replace("Σ", "σ").lower()
            ids += self._encode_chunks(part.split() if not any(c in part for c in _CONTROL) else regex.split(r"\s+", part))
        return ids, self.decode(ids)

    def forget_words(self) -> None:
        """Free the memory of the words met so far."""
        self.words, self.older = {}, {}

    def decode(self, ids: list[int]) -> str:
        """The tokens' names joined by blanks, as for any file that names no decoder."""
        return " ".join(map(self.names.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def _loaded(content: str) -> WordBpe:
    return WordBpe(content)


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids, decoded)`` per row of ``docs``: token ids of the whole text and their decoding.

    Special tokens written out in a text count as such, none are added.  Null and empty
    texts have no ids and decode to an empty text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(content.value)
        try:
            for batch in batches:
                for first in range(0, len(batch), 256):
                    texts = batch.column(1).slice(first, 256).to_pylist()
                    ids, decoded = zip(*[bpe.encode(t or "") for t in texts])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, 256), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                        ["id", "ids", "decoded"],
                    )
        finally:
            # The worker lives on and may serve other jobs next.
            bpe.forget_words()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(of, "id long, ids array<int>, decoded string")
