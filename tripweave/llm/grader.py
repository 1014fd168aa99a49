"""Expected quality grade of documents, from ordinal regression on rated ones.

A cumulative-link model has one weight per hashed text feature, shared by all
grades, and ordered thresholds between grades. From a document's score it gives
the chance of each grade, so documents can be chosen by expected grade or by the
chance of reaching a grade.

Features are the presence of words, of word starts (which words of one stem
share), of word shapes (letters, digits and marks, runs shortened) and of many
immediate repeats, hashed into a fixed number of slots. The model is fitted on at
most ``max_rows`` rated documents, picked by a hash of their ids; every document
is then scored in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm.tables import saved

SLOT_BITS = 18
#: Share of words that repeat the one before, from which a text has the feature of repeats.
STUTTER = 0.2
#: Rated documents that the model is fitted on at most.
MAX_ROWS = 10_000

#: Lengths of the word starts that are features.
STARTS = (5, 7)
#: Standard errors from which a feature may get a weight; held-out ratings choose among them.
CUTS = (8.0, 6.5, 5.0, 4.0)

_SHAPES = bytes(65 if 65 <= c <= 90 else 97 if 97 <= c <= 122 or c > 127 else 48 if 48 <= c <= 57 else c
                for c in range(256))
_RUNS = re.compile(rb"(.)\1+")


def _slots(tokens: list[bytes], seed: int) -> np.ndarray:
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(t, seed) for t in tokens), np.uint64, len(tokens))
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def features(text: str | None) -> np.ndarray:
    """The distinct slots of a text's features; none without words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = _slots(data.lower().split(), 0)
    shapes = _slots(_RUNS.sub(rb"\1", data.translate(_SHAPES)).split(), 1)
    stutters = np.zeros(int((words[1:] == words[:-1]).mean() >= STUTTER if len(words) > 1 else 0), np.int32)
    starts = {word[:n] for word in set((text or "").lower().split()) for n in STARTS if len(word) >= n}
    starts = _slots([start.encode("utf-8", "surrogatepass") for start in starts], 2)
    return np.unique(np.concatenate([words, starts, shapes, stutters]))


@dataclass(frozen=True)
class GradeModel:
    """Weights of the slots and rising thresholds between the grades 0, 1, 2 and so on."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, slots: np.ndarray) -> np.ndarray:
        """The chance of reaching grade 1, 2 and so on."""
        return _sigmoid(self.weights[slots].sum() - self.thresholds)


def telling_slots(owner: np.ndarray, slots: np.ndarray, grades: np.ndarray, least: float) -> np.ndarray:
    """Which slots go with better or worse grades than chance explains, by ``least`` standard errors."""
    size = 1 << SLOT_BITS
    n = np.bincount(slots, minlength=size)
    off = np.bincount(slots, (grades - grades.mean())[owner], size)
    return np.abs(off) >= least * np.sqrt(np.maximum(n, 1)) * max(grades.std(), 1e-9)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def fit(rows: list[np.ndarray], grades: np.ndarray, n_grades: int, least: float,
        steps: int = 300, rate: float = 1.0, decay: float = 1e-5) -> GradeModel:
    """The model that makes the grades most likely, by gradient steps scaled per weight (Adam).

    Only telling slots get a weight, so that chance words of the sample have none.
    Thresholds are a first one and the logarithms of the gaps, so they stay in order.
    """
    owner, slots = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows)
    telling = telling_slots(owner, slots, grades, least)[slots]
    owner, (used, slots) = owner[telling], np.unique(slots[telling], return_inverse=True)
    size = len(used)
    free = np.zeros(size + n_grades - 1)
    free[size] = -1.0
    mean, square = np.zeros_like(free), np.zeros_like(free)
    for step in range(1, steps + 1):
        gaps = np.exp(free[size + 1:])
        edges = np.concatenate([[-np.inf], free[size] + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(owner, free[slots], len(rows))
        low, high = _sigmoid(edges[grades] - score), _sigmoid(edges[grades + 1] - score)
        chance = np.maximum(high - low, 1e-12)
        up, down = high * (1 - high) / chance, low * (1 - low) / chance
        gradient = np.zeros_like(free)
        gradient[:size] = np.bincount(slots, (up - down)[owner], size) / len(rows) + decay * free[:size]
        by_edge = (np.bincount(grades, -up, n_grades)[:-1] + np.bincount(grades, down, n_grades)[1:]) / len(rows)
        later = np.cumsum(by_edge[::-1])[::-1]
        gradient[size] = later[0]
        gradient[size + 1:] = later[1:] * gaps
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        free -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8) / np.sqrt(step)
    weights = np.zeros(1 << SLOT_BITS, np.float32)
    weights[used] = free[:size]
    return GradeModel(weights, edges[1:-1])


def best_fit(rows: list[np.ndarray], grades: np.ndarray, n_grades: int) -> GradeModel:
    """The fit with the cut under which a fifth of the ratings, held out, is most likely.

    How far a marker word stands out grows with the number of ratings, so no one
    cut suits all.
    """
    held = np.array([int(slots.sum(dtype=np.int64)) % 5 == 0 for slots in rows])
    if held.all() or not held.any():
        return fit(rows, grades, n_grades, CUTS[-1])
    known, unseen = np.flatnonzero(~held).tolist(), np.flatnonzero(held).tolist()

    def surprise(least: float) -> float:
        model = fit([rows[i] for i in known], grades[known], n_grades, least)
        tails = np.array([[1.0, *model.tails(rows[i]), 0.0] for i in unseen])
        at, grade = np.arange(len(unseen)), grades[unseen]
        return -np.log(np.maximum(tails[at, grade] - tails[at, grade + 1], 1e-6)).sum()

    return fit(rows, grades, n_grades, min(CUTS, key=surprise))


def fit_grades(docs: DataFrame, ratings: DataFrame, n_grades: int, max_rows: int = MAX_ROWS,
               id_col: str = "doc_id", text_col: str = "text") -> GradeModel:
    """Fit on the rated documents; ``ratings`` has the id and a ``grade`` from 0 to ``n_grades`` - 1.

    Ratings that are NULL, out of range or without a document are not used. With
    none at all the model gives every document an even chance.
    """
    key = F.col(f"`{id_col}`")
    chosen = (ratings.select(key.alias("rated"), F.col("grade").cast("int").alias("grade"))
              .filter(F.col("rated").isNotNull() & F.col("grade").between(0, n_grades - 1))
              .orderBy(F.xxhash64("rated"), "rated", "grade").limit(max_rows))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [features(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(slots, pa.list_(pa.int32()))],
                                             names=["grade", "slots"])

    sample = saved(docs.join(chosen, key == F.col("rated"))
                   .select("grade", F.col(f"`{text_col}`").cast("string").alias("text"))
                   .mapInArrow(extract, "grade int, slots array<int>"), "rated").toArrow()
    if not sample.num_rows:
        return GradeModel(np.zeros(1 << SLOT_BITS, np.float32), np.zeros(n_grades - 1))
    rows = [s.values.to_numpy() for s in sample["slots"]]
    return best_fit(rows, sample["grade"].to_numpy(), n_grades)


def graded(docs: DataFrame, model: GradeModel, min_grade: int, min_chance: float = 0.5,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``expected_grade``, ``tail_probability`` of ``min_grade`` or better, and ``kept``.

    A text without words has grade 0 for certain. Every row is returned, whatever
    its id.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()) for t in batch.column(1)]
            tails = np.array([model.tails(s) if len(s) else np.zeros(len(model.thresholds)) for s in found])
            tails = tails.reshape(-1, len(model.thresholds)).astype(float)
            chance = tails[:, min_grade - 1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tails.sum(axis=1)), pa.array(chance), pa.array(chance >= min_chance)],
                names=["doc_id", "expected_grade", "tail_probability", "kept"])

    return (docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string"))
            .mapInArrow(score, "doc_id long, expected_grade double, tail_probability double, kept boolean"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document of a folder: 2 for good and harmless, 1 for one fault, 0 for both."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    ratings = labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))
    return graded(docs, fit_grades(docs, ratings, n_grades=3), min_grade=2)
