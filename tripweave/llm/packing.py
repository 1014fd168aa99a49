"""Packing tokenised documents into training sequences of equal size and similar cost.

A sequence costs its documents' tokens times a constant (the linear layers)
plus the squares of their lengths (attention within each document). Documents
are packed window by window: a window is a run of documents with about a
million tokens, so any corpus packs in bounded memory and without a shuffle,
and documents that lie together train together. Within a window the number of
sequences is the smallest that holds all tokens; documents go, most expensive
first, to the cheapest sequence with room for them. What fits nowhere whole is
cut over the remaining gaps, so each window pads at most one sequence's worth
of tokens.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Tokens of a packing window.
WINDOW_TOKENS = 1 << 20
#: Bytes of text that are tokenised at once.
SLICE_CHARS = 16 << 20
#: Tokens whose attention costs as much as their linear layers.
BALANCE_TOKENS = 8192

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType()),
    T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType())])


class WordTokenizer:
    """Token ids of whole texts, encoding each distinct word once.

    For byte-level vocabularies that lower the case, split at white space and
    drop it, and split letters from punctuation: a text's ids are then those of
    its words in order, with closing marks as words of their own. Words of
    letters or of marks go straight to the merge table; all others take the
    tokenizer's full path. The cache of words starts anew when it is full.
    """

    _CLOSING = r"(\p{L})([!-&(-/:;=?@\[-`{-~]+)(\s)"
    _MARKS = frozenset("!#$%&()*+,-./:;=?@[]^_{}~")

    def __init__(self, path: str, cached_words: int = 250_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._merges = self._tokenizer.model
        self._most = cached_words
        self._clear()

    def _clear(self) -> None:
        self._place: dict[str, int] = {}
        self._ids = array("I")
        self._ends = array("q", [0])

    def _word_ids(self, word: str) -> list[int]:
        if word.isascii():
            if word.isalpha() or self._MARKS.issuperset(word):
                return [t.id for t in self._merges.tokenize(word)]
        elif word.isalpha() and word == word.lower() and unicodedata.is_normalized("NFC", word):
            return [t.id for t in self._merges.tokenize(self._bytes.pre_tokenize_str(word)[0][0])]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _places(self, words: list[str]) -> np.ndarray:
        if len(self._place) > self._most:
            self._clear()
        found = list(map(self._place.get, words))
        for at, place in enumerate(found):
            if place is None:
                found[at] = self._place[words[at]] = len(self._ends) - 1
                self._ids.extend(self._word_ids(words[at]))
                self._ends.append(len(self._ids))
        return np.array(found, np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each text."""
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(
            pc.ascii_lower(texts.fill_null("")), pattern=self._CLOSING, replacement=r"\1 \2\3"))
        distinct = words.flatten().dictionary_encode()
        places = self._places(distinct.dictionary.to_pylist())
        ids, ends = np.array(self._ids, np.uint32), np.array(self._ends)
        starts = ends[places]
        sizes = ends[places + 1] - starts
        which = distinct.indices.to_numpy()
        lengths = sizes[which]
        to = np.concatenate([[0], np.cumsum(lengths)])
        flat = ids[np.arange(to[-1]) + np.repeat(starts[which] - to[:-1], lengths)]
        return flat, np.diff(to[words.offsets.to_numpy() - words.offsets[0].as_py()])


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``SLICE_CHARS`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // SLICE_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for first, last in zip(cuts, cuts[1:]):
        if last > first:
            yield batch.slice(first, last - first)


def place_pieces(lengths: np.ndarray, capacity: int, balance: int = BALANCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece of the documents.

    Uses the fewest sequences that hold all tokens. Full-size parts of long
    documents fill sequences alone; then documents go, most costly first, to the
    cheapest sequence with room, or are cut over the cheapest ones with any room.
    """
    total = int(lengths.sum())
    if not total:
        return []
    n = -(-total // capacity)
    pieces, sequence = [], 0
    rest = []
    for doc, length in enumerate(lengths.tolist()):
        full = length // capacity
        for k in range(full):
            pieces.append((doc, k * capacity, capacity, sequence, 0))
            sequence += 1
        if length % capacity:
            rest.append((length % capacity, doc, full * capacity))
    used = np.zeros(n, np.int64)
    cost = np.zeros(n)
    used[:sequence] = capacity
    rest.sort(key=lambda x: (-x[0], x[1]))
    for length, doc, start in rest:
        while length:
            room = capacity - used
            fits = room >= length
            at = int(np.argmin(np.where(fits if fits.any() else room > 0, cost, np.inf)))
            part = min(length, int(room[at]))
            pieces.append((doc, start, part, at, int(used[at])))
            used[at] += part
            cost[at] += part * (balance + part)
            start, length = start + part, length - part
    return pieces


def packed(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    A document is its text's token ids and then ``end_id``; a NULL text counts
    as empty, so it is that id alone. ``start`` counts the document's ids before
    the piece, ``offset`` its place in ``sequence_id``; ``ids_crc32`` is the
    checksum of the piece's ids as little-endian 32-bit numbers. Repeated rows
    are packed as often as they occur; rows with a NULL id keep it.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = _tokenizer(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 40
        held, tokens = [], 0

        def flush() -> pa.RecordBatch:
            nonlocal sequence, held, tokens
            rows = [(held[doc][0], start, length, zlib.crc32(held[doc][1][start:start + length]),
                     len(held[doc][1]), sequence + at, offset)
                    for doc, start, length, at, offset in
                    place_pieces(np.array([len(ids) for _, ids in held]), capacity)]
            sequence += -(-tokens // capacity)
            held, tokens = [], 0
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                              names=PIECES.names)

        for batch in batches:
            for part in _slices(batch):
                ids, lengths = encode(part.column(1))
                for doc, own in zip(part.column(0).to_pylist(), np.split(ids, np.cumsum(lengths)[:-1]), strict=True):
                    held.append((doc, np.append(own, end_id).astype("<u4")))
                    tokens += len(held[-1][1])
                    if tokens >= WINDOW_TOKENS:
                        yield flush()
        if held:
            yield flush()

    return (docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"),
                        F.col(f"`{text_col}`").cast("string").alias("text"))
            .mapInArrow(pack, PIECES))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder packed into sequences of 4096 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
