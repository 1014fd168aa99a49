"""Passages that repeat across a corpus, found as windows of lines and of clauses.

A text's parts are its lines, cut after punctuation. Two kinds of windows are
hashed: three non-blank lines in a row, and from every part on, the shortest run
of three parts or more that has at least ``LEAST_CHARS`` characters. The second
kind finds passages inside long lines, wherever they begin and end; its length
keeps phrases that many texts share by chance.

A window that occurs more than once anywhere keeps its first occurrence (by
document id, then position); each later one marks its parts, overlapping marks
merge, and marked parts are removed. A part goes only if the same passage stands
earlier, so the first copy of any passage always survives whole or in an earlier
copy of its parts.

Texts are hashed once, and only hashes and positions are shuffled to find repeats.
Of equal windows that one task reads, all but the earliest are known to be later
copies. These need no comparison and travel as merged runs; only the earliest is
compared with those of other tasks, so a passage shared by a large part of the
corpus sends one row per task, not one per copy.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripweave.llm.tables import free_name
from tripweave.llm.words import WORD_PATTERN

WINDOW = 3
#: Characters of a window of clauses at least: about a dozen words.
LEAST_CHARS = 80
#: Words that a document keeps at least when parts of it go.
LEAST_WORDS = 50
#: Windows that are settled at once.
BATCH_WINDOWS = 100_000

#: Clauses end before the space after a mark; marks of scripts without spaces end them by themselves.
_CLAUSE_END = re.compile(r"(?<=[.!?;:,])(?=[ \t])|(?<=[。！？；：，、])(?=.)")
#: 96 bits of hash, as a large corpus has enough windows for 64 to collide.
_HASH = np.dtype([("h1", "<i8"), ("h2", "<i4"), ("rest", "<i4")])


def _windows(text: str) -> tuple[list[int], list[str]]:
    """The span and the passage of every window; a span is first part * 2**32 + last part."""
    parts, places, heads, at = [], [], [], 0
    for line in text.split("\n"):
        head = len(parts)
        for part in _CLAUSE_END.split(line):
            if filled := part.strip(" "):
                parts.append(filled)
                places.append(at)
            at += 1
        if len(parts) > head:
            heads.append(head)
    joined, n = "\n".join([*parts, ""]), len(parts)
    starts = list(accumulate((len(part) + 1 for part in parts), initial=0))
    found = set(zip(heads, [*heads, n][WINDOW:]))
    end = WINDOW
    for first in range(n - WINDOW + 1):
        least = starts[first] + LEAST_CHARS
        end = max(end, first + WINDOW)
        while end < n and starts[end] <= least:
            end += 1
        if starts[end] <= least:
            break
        found.add((first, end))
    runs = sorted(found)
    return [places[a] << 32 | places[b - 1] for a, b in runs], [joined[starts[a]:starts[b]] for a, b in runs]


def _settled(h1: np.ndarray, h2: np.ndarray, docs: np.ndarray, keys: np.ndarray, spans: np.ndarray,
             again: np.ndarray) -> pa.RecordBatch:
    """The earliest of equal windows, and the parts that all others cover, as runs without ``h2``."""
    order = np.lexsort((docs, h2, h1))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(h1[order]) != 0) | (np.diff(h2[order]) != 0)
    later = again.copy()
    later[order] |= docs[order] > docs[order][new][np.cumsum(new) - 1]
    runs = np.flatnonzero(later)
    runs = runs[np.lexsort((spans[runs], keys[runs], docs[runs]))]
    doc, key, first, last = docs[runs], keys[runs], spans[runs] >> 32, spans[runs] & 0xFFFFFFFF
    text = np.zeros(len(runs), np.int64)
    text[1:] = np.cumsum((np.diff(doc) != 0) | (np.diff(key) != 0))
    reach = np.maximum.accumulate(text << 32 | last)
    start = np.ones(len(runs), bool)
    start[1:] = (text[1:] << 32 | first[1:]) > reach[:-1]
    end = np.append(start[1:], True)[:len(runs)]
    known, mine = start.sum(), ~later
    doc, key, run = doc[start], key[start], first[start] << 32 | (reach[end] & 0xFFFFFFFF)
    spread = (doc + 1) * -0x61C8864680B583EB  # deals runs to tasks by document
    return pa.RecordBatch.from_arrays(
        [pa.array(np.append(h1[mine], spread)),
         pa.array(np.append(h2[mine], np.zeros(known, np.int32)), mask=np.arange(mine.sum() + known) >= mine.sum()),
         pa.array(np.append(docs[mine], doc)), pa.array(np.append(keys[mine], key)), pa.array(np.append(spans[mine], run))],
        names=["h1", "h2", "doc_id", "key", "span"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of (id, text, key) rows, as ``_settled`` leaves them."""
    docs, keys, spans, again, digests = array("q"), array("i"), array("q"), array("b"), []

    def flush() -> pa.RecordBatch:
        hashes = np.frombuffer(b"".join(digests), _HASH)
        found = _settled(hashes["h1"].copy(), hashes["h2"].copy(), np.array(docs), np.array(keys), np.array(spans),
                         np.array(again, bool))
        for held in (docs, keys, spans, again, digests):
            del held[:]
        return found

    for batch in batches:
        for doc, text, key in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
            own, passages = _windows(text.as_py() or "")
            hashes, seen = [xxhash.xxh3_128_digest(passage) for passage in passages], set()
            docs.extend([doc] * len(own))
            keys.extend([key] * len(own))
            spans.extend(own)
            digests.extend(hashes)
            if len(set(hashes)) == len(hashes):
                again.extend(bytes(len(hashes)))
            else:
                for digest in hashes:
                    again.append(digest in seen)
                    seen.add(digest)
            if len(docs) >= BATCH_WINDOWS:
                yield flush()
    if docs:
        yield flush()


def _without(text: str, spans: list[int]) -> tuple[str, list[int]]:
    """The text without the parts of the spans, and the positions of these parts.

    A line goes with its last filled part; blank lines stay.
    """
    covered = {at for span in spans for at in range(span >> 32, (span & 0xFFFFFFFF) + 1)}
    lines, gone, at = [], [], 0
    for line in text.split("\n"):
        rest, before = [], len(gone)
        for part in _CLAUSE_END.split(line):
            if at in covered and part.strip(" "):
                gone.append(at)
            else:
                rest.append(part)
            at += 1
        left = line if len(gone) == before else "".join(rest).strip(" ")
        if left or len(gone) == before:
            lines.append(left)
    return "\n".join(lines), gone


_REST = T.StructType([T.StructField("text", T.StringType()), T.StructField("removed", T.ArrayType(T.IntegerType()))])


@F.arrow_udf(_REST)
def _rest(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What ``_without`` gives for each text; NULL where either is NULL."""
    rows = []
    for text, found in zip(texts, spans, strict=True):
        both = text.is_valid and found.is_valid
        rows.append(dict(zip(("text", "removed"), _without(text.as_py(), found.as_py()), strict=True)) if both else None)
    return pa.array(rows, pa.struct([("text", pa.string()), ("removed", pa.list_(pa.int32()))]))


def _later_copies(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``key`` (hash of the text) and the ``spans`` of its parts that stand earlier in the corpus too."""
    text = F.col(f"`{text_col}`").cast("string")
    found = (docs.filter(F.col(f"`{id_col}`").isNotNull())
             .select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), text.alias("text"), F.hash(text).alias("key"))
             .mapInArrow(_hashed, "h1 long, h2 int, doc_id long, key int, span long"))
    first = F.min("doc_id").over(Window.partitionBy("h1", "h2"))
    return (found.withColumn("first", first).filter("h2 is null or doc_id > first")
            .groupBy("doc_id", "key").agg(F.collect_list("span").alias("spans")))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``removed``: the positions (from 0) of parts in later copies of a passage.

    A line without punctuation inside is one part, a blank line too. Only
    documents with such parts are returned. Texts that are NULL, empty or shorter
    than a window have none. Rows with a NULL id are left alone. Rows that repeat
    an id and text count as one document; different texts under one id lose nothing to each other.
    """
    removed = free_name(docs, "removed")
    return (without_repeats(docs, id_col, text_col, removed).filter(F.col(removed).isNotNull())
            .select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(removed).alias("removed")).distinct())


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    removed_col: str | None = None) -> DataFrame:
    """``docs`` without the parts of later copies; rows and columns stay the same.

    A document made of repeats alone keeps an empty text, for a later filter to
    judge. ``removed_col`` names an extra column for the removed positions.
    """
    spans, owner, key, rest = (free_name(docs, name) for name in ("spans", "repeats_of", "repeats_key", "rest"))
    marks = _later_copies(docs, id_col, text_col).select(
        F.col("doc_id").alias(owner), F.col("key").alias(key), F.col("spans").alias(spans))
    text = F.col(f"`{text_col}`").cast("string")
    joined = (docs.join(marks, (F.col(f"`{id_col}`").cast("long") == F.col(owner)) & (F.hash(text) == F.col(key)), "left")
              .withColumn(rest, _rest(F.when(F.col(spans).isNotNull(), text), F.col(spans))))
    return joined.select(
        *(F.coalesce(F.col(rest)["text"], text).alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns),
        *([F.col(rest)["removed"].alias(removed_col)] if removed_col else []))


def own_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without repeats, less the documents that lost so much that fewer than ``least_words`` words are left.

    Short documents that lose nothing stay.
    """
    removed = free_name(docs, "removed")
    left = without_repeats(docs, id_col, text_col, removed)
    whole = F.coalesce(F.size(removed), F.lit(0)) == 0
    return left.filter(whole | (F.regexp_count(f"`{text_col}`", F.lit(WORD_PATTERN)) >= least_words)).drop(removed)


def passage_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder with the positions of its repeated parts and the text left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs, removed_col="removed").select(
        "doc_id", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"), "removed",
        F.col("text").alias("clean_text"))
