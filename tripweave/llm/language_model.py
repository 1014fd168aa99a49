"""How likely each document is under an n-gram model of all other documents.

Scores follow stupid backoff: a word gets the share of its context's
occurrences that it follows, or, where that pair of words occurs in no other
document, a discount times the word's own share of all words. A document's own
words are taken out of every count, so no text vouches for itself.

The corpus is cut into slices of a few megabytes by a hash of the document id.
Each slice counts its distinct n-grams and sends them, sorted and packed, to the
tables that hold the counts, which are partitioned by n-gram hash. Every table
part adds up the counts it received and answers each slice with the totals in
the order asked. However common an n-gram is, a slice sends it once, so no part
grows with a hot n-gram's occurrences. Slices then score their documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm.words import WORD_PATTERN, window_hashes, word_hashes

DISCOUNT = 0.4
#: Bytes of text per slice, and n-grams per part of the count tables, on average.
SLICE_BYTES = 8 << 20
PART_GRAMS = 2_000_000


class _Slice:
    """The n-grams of a slice: their distinct hashes, counts, and place in the texts."""

    def __init__(self, texts: pd.Series):
        words = [word_hashes(text) for text in texts]
        self.sizes = np.array([len(w) for w in words], np.int64)
        pairs = [window_hashes(w, 2) for w in words]
        # The lowest bit tells words from pairs, so one table holds both.
        grams = np.concatenate([*(w & ~np.uint64(1) for w in words), *(p | np.uint64(1) for p in pairs),
                                np.empty(0, np.uint64)])
        self.grams, where, self.counts = np.unique(grams, return_inverse=True, return_counts=True)
        total = int(self.sizes.sum())
        self.words = np.split(where[:total], np.cumsum(self.sizes)[:-1])
        self.pairs = np.split(where[total:], np.cumsum(np.maximum(self.sizes - 1, 0))[:-1])

    def spans(self, parts: int) -> list[tuple[int, int, int]]:
        """(part, start, end) of the sorted n-grams in each part of the tables that holds any of them."""
        part = (self.grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        held, starts = np.unique(part, return_index=True)
        return list(zip(held.tolist(), starts.tolist(), [*starts[1:].tolist(), len(part)]))


def _ask(parts: int):
    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        held = _Slice(rows["text"])
        asked = [(int(rows["slice"].iloc[0]), part, held.grams[a:b].tobytes(), held.counts[a:b].astype("<i4").tobytes())
                 for part, a, b in held.spans(parts)]
        return pd.DataFrame(asked, columns=["slice", "part", "grams", "counts"])
    return ask


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    grams = np.concatenate([np.frombuffer(g, np.uint64) for g in rows["grams"]])
    counts = np.concatenate([np.frombuffer(c, "<i4") for c in rows["counts"]])
    _, where = np.unique(grams, return_inverse=True)
    totals = np.bincount(where, counts).astype("<i8")[where]
    ends = np.cumsum([len(g) // 8 for g in rows["grams"]])
    return pd.DataFrame({"slice": rows["slice"], "part": rows["part"],
                         "totals": [t.tobytes() for t in np.split(totals, ends[:-1])]})


def _own(places: np.ndarray) -> np.ndarray:
    """How often the n-gram at each place occurs in this document."""
    _, where, counts = np.unique(places, return_inverse=True, return_counts=True)
    return counts[where]


def log_scores(words: np.ndarray, pairs: np.ndarray, n_words: int) -> np.ndarray:
    """The log score of each word of a text.

    ``words`` and ``pairs`` are the counts of its words and word pairs in all
    other documents, which have ``n_words`` words. A word that no other document
    has counts as a discounted single occurrence.
    """
    alone = np.where(words > 0, words, DISCOUNT) / max(n_words, 1)
    scores = np.log(np.minimum(alone, 1.0))
    followed = np.where(pairs > 0, pairs / np.maximum(words[:-1], 1), DISCOUNT * np.minimum(alone[1:], 1.0))
    scores[1:] = np.log(followed)
    return scores


def _score(n_words: int):
    def score(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        held = _Slice(texts["text"])
        totals = np.concatenate([np.empty(0, "<i8"), *(np.frombuffer(t, "<i8")
                                                       for t in answers.sort_values("part")["totals"])])
        result = []
        for doc, size, words, pairs in zip(texts["doc_id"], held.sizes, held.words, held.pairs, strict=True):
            found = log_scores(totals[words] - _own(words), totals[pairs] - _own(pairs), n_words - size) if size else []
            result.append((doc, size, float(np.sum(found)), float(np.exp(-np.mean(found))) if size else None))
        out = pd.DataFrame(result, columns=["doc_id", "n_words", "log_score", "perplexity"])
        return out.astype({"doc_id": "Int64"})
    return score


def scored(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` (sum over words) and ``perplexity`` of every document.

    Texts that are NULL or without words have score 0 and no perplexity. Repeated
    rows are separate documents that vouch for each other. Rows with a NULL id
    are scored too. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"),
                        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    size, n_words = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)),
                              F.coalesce(F.sum(F.regexp_count("text", F.lit(WORD_PATTERN))), F.lit(0))).first()
    slices = size // SLICE_BYTES + 1
    parts = 2 * n_words // PART_GRAMS + 1
    texts = texts.withColumn("slice", F.pmod(F.xxhash64("doc_id", "text"), F.lit(slices)))
    asked = texts.groupBy("slice").applyInPandas(_ask(parts), "slice long, part int, grams binary, counts binary")
    answers = asked.groupBy("part").applyInPandas(_answer, "slice long, part int, totals binary")
    return (texts.groupBy("slice").cogroup(answers.groupBy("slice"))
            .applyInPandas(_score(n_words), "doc_id long, n_words long, log_score double, perplexity double"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents of a folder under the model of the others."""
    return scored(spark.read.parquet(f"{folder}/documents.parquet"))
