"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into words by the tokenizer's pattern.  Within a word, the symbols form a
doubly linked list and the possible merges wait in a priority queue by rank; entries whose
symbols have changed meanwhile are stale and skipped.  Token ids travel as little-endian
unsigned 32-bit integers in one binary value per text.
"""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How a text falls into words: contractions, then letters, digits and other signs each
# with one leading space, then white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Encoded words remembered by one Python worker, in characters.
CACHE_CHARS = 2_500_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, take the
    code points from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encoder and decoder for a tokenizer definition in JSON with byte-level BPE."""

    def __init__(self, definition: str):
        self.definition = definition
        spec = json.loads(definition)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        self.pieces = {i: bytes(letters[c] for c in t) for t, i in vocab.items()
                       if all(c in letters for c in t)}
        ids = {piece: i for i, piece in self.pieces.items()}
        self.alphabet = [ids.get(bytes([b])) for b in range(256)]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges.setdefault((vocab[left], vocab[right]), (rank, vocab[left + right]))
        # Special tokens are found in the text before it is cut into words.
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.pieces |= {i: t.encode() for t, i in self.special.items()}
        self._special_at = regex.compile(
            "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self._words = regex.compile(WORDS)
        self._known: dict[str, bytes] = {}
        self._known_chars = 0

    def __reduce__(self):
        return ByteBpe, (self.definition,)

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word: the lowest-ranked neighbours join first, leftmost on ties."""
        ids = [self.alphabet[b] for b in word]
        after = [*range(1, len(ids)), -1]
        before = list(range(-1, len(ids) - 1))
        merges = self.merges
        queue = [(merges[pair][0], at, pair) for at, pair in enumerate(zip(ids, ids[1:]))
                 if pair in merges]
        heapq.heapify(queue)
        while queue:
            _, at, pair = heapq.heappop(queue)
            right = after[at]
            if right < 0 or (ids[at], ids[right]) != pair:
                continue  # stale: one of the two symbols has been merged since
            ids[at], ids[right] = merges[pair][1], -1
            after[at] = after[right]
            if after[at] >= 0:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] >= 0:
                    pair = ids[left], ids[after[left]]
                    if pair in merges:
                        heapq.heappush(queue, (merges[pair][0], left, pair))
        return [i for i in ids if i >= 0]

    def _encode_word(self, word: str) -> bytes:
        found = array("I", self.merge(word.encode("utf-8", "replace"))).tobytes()
        if self._known_chars > CACHE_CHARS:
            self._known.clear()
            self._known_chars = 0
        self._known[word] = found
        self._known_chars += len(word)
        return found

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text; a missing text has none."""
        if not text:
            return b""
        out, at = [], 0
        known, new = self._known, self._encode_word
        for mark in [*self._special_at.finditer(text), None]:
            part = text[at:mark.start() if mark else len(text)]
            out += [known.get(w) or new(w) for w in self._words.findall(part)]
            if mark:
                out.append(array("I", [self.special[mark[0]]]).tobytes())
                at = mark.end()
        return b"".join(out)

    def decode(self, ids: bytes | None) -> str | None:
        """The text behind token ids; bytes that are no UTF-8 become replacement signs."""
        if ids is None:
            return None
        pieces = b"".join(map(self.pieces.__getitem__, memoryview(ids).cast("I")))
        return pieces.decode("utf-8", "replace")


def load_bpe(spark: SparkSession, path: str) -> ByteBpe:
    """Read a tokenizer definition from any path that Spark can read."""
    return ByteBpe(spark.read.text(path, wholetext=True).first()[0])


def encode_text(bpe: ByteBpe, text: Column | str) -> Column:
    """Token ids of each text, as binary; NULL and empty texts give no ids, not NULL."""
    shared = SparkSession.active().sparkContext.broadcast(bpe)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.encode(t) for t in texts], dtype=object)

    return encode(text)


def decode_ids(bpe: ByteBpe, ids: Column | str) -> Column:
    """The text behind each binary value of token ids; NULL stays NULL."""
    shared = SparkSession.active().sparkContext.broadcast(bpe)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in batches:
            yield pd.Series([shared.value.decode(v) for v in values], dtype=object)

    return decode(ids)


def round_trip(bpe: ByteBpe, text: Column | str) -> Column:
    """A struct of each text's token ids, ``ids``, and the text ``decoded`` from them.

    Both steps run in one Python worker, so the vocabulary is held once.
    """
    shared = SparkSession.active().sparkContext.broadcast(bpe)

    @F.pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = shared.value
        for texts in batches:
            ids = [coder.encode(t) for t in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [coder.decode(i) for i in ids]},
                               dtype=object)

    return both(text)
