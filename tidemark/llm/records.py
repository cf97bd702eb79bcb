"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A record is a header (data length and record id in 8 bytes each, bytes per token id in one,
then a masked checksum of these), the ids and a masked checksum of the ids; all numbers are
little-endian and ids take two bytes where they all fit.  Spark's
text writer puts the records into files, so they reach any storage Spark can write to and
only complete attempts are kept; its line feed after each record closes the frame.
"""

from __future__ import annotations

import os
import string
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.bpe import byte_letters

FILE_BYTES = 16 << 20
HEADER, CHECK = struct.Struct("<QqB"), struct.Struct("<I")
DATA_AT = HEADER.size + CHECK.size
NO_ID = -(1 << 63)  # stands for a missing record id
_MASK_DELTA = 0xA282EAD8
# Word pieces and their ids remembered by one Python worker.
CACHE_BYTES = 16 << 20
# Words with any other character are left whole: only ASCII signs and Latin letters are cut and
# lower-cased here.  The dotted capital I and the signs for times and division are no such letters.
UNUSUAL = "[^!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]"
LOWER_LETTERS = "^[a-z\u00df-\u00f6\u00f8-\u012f\u0131-\u024f]+$"
# Kinds of bytes: letters, digits and other signs.  Words are cut between bytes that share no bit,
# so never beside an apostrophe, which may begin a contraction.
KINDS = np.full(256, 4, np.uint8)
KINDS[[*string.ascii_letters.encode(), *range(0x80, 0x100)]] = 1
KINDS[[*string.digits.encode()]] = 2
KINDS[ord("'")] = 7
INDEX = "file string, offset long, record_id long, length long, n_ids long, ids_crc32 long, before long"


def mask(checksum: int) -> int:
    """Rotate and shift a CRC, so that data which itself holds checksums stays well checked."""
    return ((checksum >> 15 | checksum << 17) + _MASK_DELTA) & 0xFFFFFFFF


def frame(record_id: int, ids: bytes) -> bytes:
    """One record of token ids, given as little-endian unsigned 32-bit integers."""
    values = np.frombuffer(ids, "<u4")
    width = 2 if len(values) == 0 or values.max() < 1 << 16 else 4
    data = values.astype(f"<u{width}").tobytes()
    head = HEADER.pack(len(data), record_id, width)
    return b"".join((head, CHECK.pack(mask(zlib.crc32(head))), data,
                     CHECK.pack(mask(zlib.crc32(data)))))


def unframe(content: bytes, at: int = 0) -> Iterator[tuple[int, int, int, bytes]]:
    """``(offset, length, record_id, ids)`` of each record from ``at``; damage raises."""
    view = memoryview(content)
    while at < len(view):
        length, record_id, width = HEADER.unpack_from(view, at)
        start = at + DATA_AT
        if (CHECK.unpack_from(view, start - CHECK.size)[0]
                != mask(zlib.crc32(view[at:at + HEADER.size]))):
            raise ValueError(f"damaged record header at byte {at}")
        data = view[start:start + length]
        if CHECK.unpack_from(view, start + length)[0] != mask(zlib.crc32(data)):
            raise ValueError(f"damaged record data at byte {start}")
        end = start + length + CHECK.size + 1
        yield at, end - at, record_id, np.frombuffer(data, f"<u{width}").astype("<u4").tobytes()
        at = end


def write_records(rows: DataFrame, record_id: str, ids: str, path: str) -> None:
    """Write the token ids of each row as one record, in the order of the rows.

    ``path`` must not exist.  NULL ids are written as an empty record.
    """

    @F.pandas_udf("binary")
    def framed(names: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series([frame(n, v or b"") for n, v in zip(names, values)], dtype=object)

    known = F.coalesce(F.col(record_id), F.lit(NO_ID))
    rows.select(framed(known, ids).cast("string")).write.text(path)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .select(F.col("path").alias("file"), "content"))


def index_records(spark: SparkSession, path: str) -> DataFrame:
    """Where each record of the files under ``path`` lies, after checking every checksum.

    ``before`` counts the ids of all records that precede it in its file, and ``ids_crc32``
    is the checksum of its ids as unsigned 32-bit integers.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for file, content in zip(files["file"], files["content"]):
                found = pd.DataFrame(
                    [(offset, record_id, length, len(ids) // 4, zlib.crc32(ids))
                     for offset, length, record_id, ids in unframe(content)],
                    columns=["offset", "record_id", "length", "n_ids", "ids_crc32"])
                yield found.assign(file=file, before=found["n_ids"].cumsum() - found["n_ids"])

    return _files(spark, path).mapInPandas(scan, INDEX).withColumn(
        "record_id", F.nullif("record_id", F.lit(NO_ID)))


def read_records(spark: SparkSession, path: str, index: DataFrame) -> DataFrame:
    """``(record_id, ids)`` of the records listed in ``index``, in any order."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for content, offsets in zip(files["content"], files["offsets"]):
                rows = [next(unframe(content, at))[2:] for at in offsets]
                yield pd.DataFrame(rows, columns=["record_id", "ids"])

    offsets = index.groupBy("file").agg(F.collect_list("offset").alias("offsets"))
    return (_files(spark, path).join(offsets, "file").select("content", "offsets")
            .mapInPandas(fetch, "record_id long, ids binary")
            .withColumn("record_id", F.nullif("record_id", F.lit(NO_ID))))


def ids_before(index: DataFrame) -> DataFrame:
    """``index`` with ``start``: the number of ids in all records before each one.

    Files follow each other by the number in their name, which is padded only up to a point.
    Only one row per file is summed in order.
    """
    number = F.regexp_extract("file", r"/part-(\d+)[^/]*$", 1).cast("long").alias("number")
    totals = index.groupBy("file", number).agg(F.sum("n_ids").alias("file_ids"))
    earlier = Window.orderBy("number", "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file", F.coalesce(F.sum("file_ids").over(earlier), F.lit(0))
                           .alias("file_start"))
    return (index.join(F.broadcast(starts), "file")
            .withColumn("start", F.col("file_start") + F.col("before")).drop("file_start"))


def in_order(rows: DataFrame, record_id: str, text: str, file_bytes: int = FILE_BYTES
             ) -> DataFrame:
    """``rows`` sorted by id over partitions of about ``file_bytes`` of text each."""
    size = rows.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return rows.repartitionByRange(size // file_bytes + 1, record_id).sortWithinPartitions(
        record_id, text)


def _bounds(values: pa.Array) -> np.ndarray:
    """Where each value of a string, binary or list array begins, and where the last one ends."""
    return np.frombuffer(values.buffers()[1], "<i4")[values.offset:values.offset + len(values) + 1]


def _joined(values: pa.BinaryArray, at: pa.Array, bounds: np.ndarray) -> pa.BinaryArray:
    """The ``values`` at the positions ``at``, those between two ``bounds`` joined into one."""
    taken = values.take(at)
    if not len(taken):
        return pa.array([b""] * (len(bounds) - 1), pa.binary())
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer(_bounds(taken)[bounds]), taken.buffers()[2]])


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str):
    """The library's tokenizer, loaded once for all queries that a Python worker serves."""
    from tokenizers import Tokenizer

    # Spark runs a worker for each core, so the library must not start threads of its own.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


class WordTokenizer:
    """Whole-text encoding with a byte-level tokenizer that ignores case and drops white space.

    As white space then never joins two tokens, every different word of a batch is encoded once.
    Many words differ only in case and punctuation, so they are cut where the tokenizer cuts them
    too, and the ids of these pieces are remembered.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self._tokenizer = None
        self._pieces, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def __reduce__(self):
        return WordTokenizer, (self.definition,)

    def _load(self) -> None:
        self._tokenizer = _load_tokenizer(self.definition)
        self._model = self._tokenizer.model
        self._letters = {byte: letter for letter, byte in byte_letters().items()}
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]

    def _whole_ids(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
                     ).tobytes()

    def _piece_ids(self, piece: str, letters_only: bool) -> bytes:
        """Ids of one piece; lower-case letters are ready for the tokenizer's model as they are."""
        if not letters_only:
            return self._whole_ids(piece)
        if not piece.isascii():
            piece = "".join(map(self._letters.__getitem__, piece.encode()))
        return array("I", [token.id for token in self._model.tokenize(piece)]).tobytes()

    def _encode_pieces(self, pieces: pa.StringArray) -> pa.BinaryArray:
        at = pc.index_in(pieces, value_set=self._pieces)
        new = pieces.filter(at.is_null())
        ids = pa.array(map(self._piece_ids, new.to_pylist(),
                           pc.match_substring_regex(new, LOWER_LETTERS).to_pylist()), pa.binary())
        found = at.fill_null(0).to_numpy().copy()
        found[at.is_null().to_numpy(zero_copy_only=False)] = len(self._pieces) + np.arange(len(new))
        self._pieces = pa.concat_arrays([self._pieces, new])
        self._ids = pa.concat_arrays([self._ids, ids])
        result = self._ids.take(pa.array(found))
        if self._pieces.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._pieces, self._ids = pieces, result
        return result

    def _encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        unusual = pc.match_substring_regex(words, UNUSUAL)
        words = pc.if_else(unusual, words, pc.utf8_lower(words))
        bounds, data = _bounds(words), words.buffers()[2]
        kinds = KINDS[np.frombuffer(data or b"", np.uint8)[:bounds[-1]]]
        cut = np.ones(len(kinds) + 1, bool)
        cut[1:-1] = kinds[1:] & kinds[:-1] == 0
        cut[:-1] &= ~np.repeat(unusual.to_numpy(zero_copy_only=False), np.diff(bounds))
        cut[bounds] = True
        cuts = np.flatnonzero(cut).astype("<i4")
        pieces = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), data)
        coded = pieces.dictionary_encode()
        return _joined(self._encode_pieces(coded.dictionary), coded.indices,
                       np.searchsorted(cuts, bounds))

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Little-endian unsigned 32-bit ids of whole texts; a missing text has none."""
        if self._tokenizer is None:
            self._load()
        texts = texts.fill_null("")
        # The tokenizer looks for special tokens before anything else.
        special = pa.array(np.zeros(len(texts), bool))
        for token in self._special:
            special = pc.or_(special, pc.match_substring(texts, token))
        words = pc.ascii_split_whitespace(pc.if_else(special, "", texts))
        coded = words.flatten().dictionary_encode()
        ids = _joined(self._encode_words(coded.dictionary), coded.indices, _bounds(words))
        del words, coded
        # Workers of all cores share an executor's memory, so none keeps what it has freed.
        pa.default_memory_pool().release_unused()
        whole = [self._whole_ids(t) for t in texts.filter(special).to_pylist()]
        return pc.replace_with_mask(ids, special, pa.array(whole, pa.binary())) if whole else ids


def _shared_tokenizer(definition: str):
    return SparkSession.active().sparkContext.broadcast(WordTokenizer(definition))


def encode_words(definition: str, text: Column | str, end_id: int | None = None) -> Column:
    """Token ids of each text as binary, with ``end_id`` appended where one is given."""
    shared = _shared_tokenizer(definition)
    end = b"" if end_id is None else CHECK.pack(end_id)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pc.binary_join_element_wise(shared.value.encode(texts), end, b"")

    return encode(text)


def write_texts(rows: DataFrame, record_id: str, text: str, definition: str, end_id: int, path: str
                ) -> None:
    """Encode the texts of ``rows`` and write them as records in the order of the rows.

    Ids are encoded and framed in one function, so that each task needs one Python worker.
    """
    shared, end = _shared_tokenizer(definition), CHECK.pack(end_id)

    @F.arrow_udf("binary")
    def framed(names: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array([frame(n, ids + end) for n, ids in zip(
            names.to_pylist(), shared.value.encode(texts).to_pylist())], pa.binary())

    known = F.coalesce(F.col(record_id), F.lit(NO_ID))
    rows.select(framed(known, text).cast("string")).write.text(path)
