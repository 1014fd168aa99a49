"""Removal of word sequences that an earlier document has too, found as windows of 50 words.

A count-min sketch keeps most windows out of the exact search. Every window is
represented by an anchor, the half-width sequence inside it with the smallest
hash. Neighbouring windows mostly share their anchor, so there are about 13 times
fewer anchors than windows, and a window never occurs in more documents than its
anchor. Each task counts the anchors of its documents in a sketch; the merged
sketch can only overestimate, so every repeated window passes it.

A second pass hashes the windows that pass and finds the first document of each.
Of equal windows that one task reads, all but the earliest are known to be later
copies; only the earliest is compared with those of other tasks. A passage that
a large part of the corpus shares therefore sends one row per task, not one per copy.

The sketch has a fixed size, 64 MB, and goes to every executor. A corpus with
more anchors than it has cells (some 20 GB of compressed text) fills it, so that more
windows take part in the exact search: this costs time, never results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripweave.llm.tables import free_name, saved
from tripweave.llm.words import mix

WIDTH = 50
#: The sketch: rows of cells that count to two, each row with a hash of its own, written in slices.
ROWS = 2
CELL_BITS = 28
SLICE_BITS = 20
#: Anchors and windows that a task holds at once.
HELD_ANCHORS = 4_000_000
HELD_WINDOWS = 1_000_000

_SLICES = 1 << (CELL_BITS - SLICE_BITS)
_BASE = 0x9E3779B97F4A7C15
_SEEDS = mix(np.arange(1, ROWS + 2, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of an odd number and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.array([1] + [base] * ((1 << bits) - 1), np.uint64))
                 for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words, from running sums, whatever the width."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    up, down = _powers(max(16, len(words).bit_length()))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:len(words)], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * down[:n])


def anchors(words: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` words, the smallest hash of a half-width run inside it."""
    least, span = run_hashes(words, width // 2), 1
    runs = width - width // 2 + 1
    if len(words) < width:
        return least[:0]
    while span < runs:
        step = min(span, runs - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least


def _word_hashes(text: pa.Scalar) -> np.ndarray:
    words = text.as_buffer().to_pybytes().split() if text.is_valid else []
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _cells(hashes: np.ndarray, row: int) -> np.ndarray:
    return (mix(hashes ^ _SEEDS[row]) >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _bits(cells: np.ndarray) -> bytes:
    """A compressed bitmap of one slice with the bits of sorted ``cells`` set."""
    bitmap = np.zeros(1 << (SLICE_BITS - 3), np.uint8)
    if len(cells):
        place = (cells & ((1 << SLICE_BITS) - 1)) >> 3
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        bitmap[place[starts]] = np.bitwise_or.reduceat((1 << (cells & 7)).astype(np.uint8), starts)
    return pa.compress(bitmap.tobytes(), codec="zstd", asbytes=True)


def _bitmap(data: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 1 << (SLICE_BITS - 3), codec="zstd", asbytes=True), np.uint8)


def _sketch(found: np.ndarray) -> pa.RecordBatch:
    """The slices of a sketch of ``found``: cells that were met once or more, and twice or more."""
    slices, once, twice = [], [], []
    for row in range(ROWS):
        cells = np.sort(_cells(found, row))
        again = cells[1:][cells[1:] == cells[:-1]]
        edges = np.arange(_SLICES + 1) << SLICE_BITS
        for at, (a, b, c, d) in enumerate(zip(*(side for held in (cells, again) for ends in [np.searchsorted(held, edges)]
                                                for side in (ends[:-1], ends[1:])), strict=True)):
            if b > a:
                slices.append(row * _SLICES + at)
                once.append(_bits(cells[a:b]))
                twice.append(_bits(again[c:d]))
    return pa.RecordBatch.from_arrays([pa.array(slices, pa.int32()), pa.array(once, pa.binary()), pa.array(twice, pa.binary())],
                                      names=["slice", "once", "twice"])


def _sketches(width: int):
    """Partial sketches of the anchors of (id, text, key) rows, each document counting an anchor once."""
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for text in batch.column(1):
                held.append(np.unique(anchors(_word_hashes(text), width)))
                n += len(held[-1])
                if n >= HELD_ANCHORS:
                    yield _sketch(np.concatenate(held))
                    held, n = [], 0
        if n:
            yield _sketch(np.concatenate(held))
    return sketches


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of partial sketches added up; only the cells met twice or more are returned."""
    held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for at, *maps in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            once, twice = map(_bitmap, maps)
            if at in held:
                before, twice_before = held[at]
                twice = twice | twice_before | (once & before)
                once = once | before
            held[at] = once, twice
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(held), pa.int32()),
         pa.array([pa.compress(twice.tobytes(), codec="zstd", asbytes=True) for _, twice in held.values()], pa.binary())],
        names=["slice", "twice"])


def _estimated_repeats(texts: DataFrame, width: int) -> np.ndarray:
    """The merged sketch as bitmaps, a row per slice."""
    slices = saved(texts.mapInArrow(_sketches(width), "slice int, once binary, twice binary").repartition("slice")
                   .mapInArrow(_merged, "slice int, twice binary"), "window-sketch")
    sketch = np.zeros((ROWS * _SLICES, 1 << (SLICE_BITS - 3)), np.uint8)
    for row in slices.toLocalIterator():
        sketch[row["slice"]] = _bitmap(row["twice"])
    return sketch


def _candidates(width: int, sketch):
    """Windows of (id, text, key) rows that the sketch lets pass.

    The earliest of equal windows has its hash and its place; later ones in the same task
    have no hash. A span is first place * 2**32 + last place.
    """
    def passed(words: np.ndarray) -> np.ndarray:
        found = anchors(words, width)
        hit, bits = np.ones(len(found), bool), sketch.value.reshape(-1)
        for row in range(ROWS):
            cells = _cells(found, row)
            hit &= (bits[(cells + (row << CELL_BITS)) >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
        return np.flatnonzero(hit)

    def settled(held: list[tuple]) -> pa.RecordBatch:
        h1, h2, doc, key, at = map(np.concatenate, zip(*held, strict=True))
        order = np.lexsort((doc, h2, h1))
        h1, h2, doc, key, at = (x[order] for x in (h1, h2, doc, key, at))
        new = np.ones(len(h1), bool)
        new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        later = doc > doc[new][np.cumsum(new) - 1]
        mine = ~later
        # Later copies stand in runs, which become one row each.
        order = np.lexsort((at[later], key[later], doc[later]))
        d, k, a = (x[later][order] for x in (doc, key, at))
        start = np.ones(len(d), bool)
        start[1:] = (d[1:] != d[:-1]) | (k[1:] != k[:-1]) | (a[1:] > a[:-1] + 1)
        end = np.append(start[1:], True)[:len(d)]
        spans = np.concatenate([at[mine] << 32 | at[mine], a[start] << 32 | a[end]])
        none = np.arange(len(spans)) >= mine.sum()
        padded = [pa.array(np.append(h[mine].view(np.int64), np.zeros(none.sum(), np.int64)), mask=none) for h in (h1, h2)]
        return pa.RecordBatch.from_arrays(
            [*padded, pa.array(np.append(doc[mine], d[start])), pa.array(np.append(key[mine], k[start])), pa.array(spans)],
            names=["h1", "h2", "doc_id", "key", "span"])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for doc, text, key in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                words = _word_hashes(text)
                at = passed(words)
                if len(at):
                    held.append((run_hashes(words, width)[at], run_hashes(mix(words ^ _SEEDS[-1]), width)[at],
                                 np.full(len(at), doc), np.full(len(at), key), at))
                    n += len(at)
                if n >= HELD_WINDOWS:
                    yield settled(held)
                    held, n = [], 0
        if n:
            yield settled(held)
    return candidates


def _later_copies(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``doc_id``, ``key`` (hash of the text) and ``spans`` of windows that a smaller id has too."""
    text = F.col(f"`{text_col}`").cast("string")
    texts = (docs.filter(F.col(f"`{id_col}`").isNotNull())
             .select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("key")))
    sketch = docs.sparkSession.sparkContext.broadcast(_estimated_repeats(texts, width))
    found = saved(texts.mapInArrow(_candidates(width, sketch), "h1 long, h2 long, doc_id long, key long, span long"),
                  "repeated-windows")
    sketch.unpersist()
    first = F.min("doc_id").over(Window.partitionBy("h1", "h2"))
    across = found.filter("h1 is not null").withColumn("first", first).filter("doc_id > first")
    return (across.select("doc_id", "key", "span").unionByName(found.filter("h1 is null").select("doc_id", "key", "span"))
            .groupBy("doc_id", "key").agg(F.collect_list("span").alias("spans")))


def _rest(width: int):
    kind = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()),
                         T.StructField("n_removed", T.LongType())])

    @F.arrow_udf(kind)
    def rest(texts: pa.Array, spans: pa.Array) -> pa.Array:
        """Words outside the spans' windows, joined by spaces, with the numbers of all words and of removed ones."""
        left, n_words, n_removed = [], [], []
        for text, found in zip(texts, spans, strict=True):
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            n_words.append(len(words))
            if found.is_valid:
                runs = found.values.to_numpy()
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, runs >> 32, 1)
                np.add.at(depth, (runs & 0xFFFFFFFF) + width, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]
            n_removed.append(n_words[-1] - len(words))
            left.append(b" ".join(words) if text.is_valid else None)
        return pa.StructArray.from_arrays([pa.array(left, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()),
                                           pa.array(n_removed, pa.int64())], ["text", "n_words", "n_removed"])
    return rest


def without_shared_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH,
                           words_col: str | None = None, removed_col: str | None = None) -> DataFrame:
    """``docs`` without the words of windows that also start in a document with a smaller id.

    Every text becomes its words (runs without ASCII white space) joined by one
    space. ``words_col`` and ``removed_col`` name extra columns for the numbers of words
    before and of words removed. Windows are judged on the given texts, so a passage stays
    in its first document. Texts that are NULL stay NULL; those with fewer words than a
    window lose none. Rows with a NULL id keep their words and take none from others.
    Rows that share an id don't take words from each other. All rows are returned.
    """
    spans, owner, key, rest = (free_name(docs, name) for name in ("spans", "copy_in", "copy_key", "rest"))
    marks = _later_copies(docs, id_col, text_col, width).select(
        F.col("doc_id").alias(owner), F.col("key").alias(key), F.col("spans").alias(spans))
    text = F.col(f"`{text_col}`").cast("string")
    joined = (docs.join(marks, (F.col(f"`{id_col}`").cast("long") == F.col(owner)) & (F.xxhash64(text) == F.col(key)), "left")
              .withColumn(rest, _rest(width)(text, F.col(spans))))
    extra = {words_col: "n_words", removed_col: "n_removed"}
    return joined.select(
        *(F.col(rest)["text"].alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns),
        *(F.col(rest)[field].alias(name) for name, field in extra.items() if name))


def shared_window_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document of a folder loses to earlier ones, and a checksum of those left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_shared_windows(docs, words_col="n_words", removed_col="n_removed").select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
