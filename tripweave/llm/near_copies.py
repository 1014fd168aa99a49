"""Near-copies of documents: min-max hashing finds candidates, full shingle sets confirm them.

Each document becomes the set of its five-word shingles. Under every random
permutation of the hash space both the smallest and the largest member of the
set are kept, so 64 permutations give 128 signature values for the price of
64. Four values make a band; documents that agree on any of 32 bands are
candidates. At a similarity of 0.75 a pair is missed about five times in a
million, and every candidate group is then settled on the full sets.

What keeps it cheap on large corpora: equal sets are folded into one class
before any comparison, bands held by one class alone are dropped, and of bands
with the same members only one is examined. Within a band, a search walks from
set to set and stops once everything is reached, so copies are never expanded
into pairs. Bands with very many members are cut into blocks, and pairs of
blocks are searched in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm.components import connected_components
from tripweave.llm.tables import free_name, saved
from tripweave.llm.words import mix, shingles

PERMUTATIONS = 64
BAND_VALUES = 4
#: Shingles that one block of a band may hold on average (8 bytes each).
BLOCK_SHINGLES = 2_000_000
_CHUNK = 1 << 14

_FACTORS = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
_PLACES = np.array([1, 3, 5, 7], np.uint64)


def band_keys(members: np.ndarray) -> np.ndarray:
    """The band keys of a non-empty shingle set: minima in the first half, maxima in the second."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for at in range(0, len(members), _CHUNK):
        permuted = _FACTORS[:, None] * members[None, at:at + _CHUNK]
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    bands = np.concatenate([low, high]).reshape(-1, BAND_VALUES)
    return mix((mix(bands) * _PLACES).sum(axis=1) + np.arange(len(bands), dtype=np.uint64))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, keys = [], [], []
        for text in batch.column(1):
            members = shingles(text.as_py())
            sizes.append(len(members))
            digests.append(xxhash.xxh3_128_digest(members.tobytes()) if len(members) else None)
            keys.append(band_keys(members).view(np.int64) if len(members) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "digest", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle set of each text whose digest is the expected one."""
    for batch in batches:
        rows = [(doc.as_py(), spots, members.tobytes())
                for doc, text, digest, spots in zip(*batch.columns, strict=True)
                if xxhash.xxh3_128_digest((members := shingles(text.as_py())).tobytes()) == digest.as_py()]
        ids, spots, sets = zip(*rows, strict=True) if rows else ((), (), ())
        kind = batch.schema.field(3).type
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([s.as_py() for s in spots], kind), pa.array(sets, pa.binary())],
            names=["doc_id", "spots", "members"])


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the index of the first set it is linked with, directly or through others.

    Two sets are linked if 100 * |both| >= percent * |either|. One index of all
    members gives a set's overlap with every other at once; the walk ends as
    soon as no set is left unreached.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    group = np.full(len(sets), -1)
    for first in range(len(sets)):
        if group[first] >= 0:
            continue
        group[first] = first
        waiting = [first]
        while waiting and (group < 0).any():
            at = waiting.pop()
            low, high = (np.searchsorted(values, sets[at], side) for side in ("left", "right"))
            lengths = high - low
            ends = np.cumsum(lengths)
            hits = np.arange(ends[-1] if len(ends) else 0) + np.repeat(low - (ends - lengths), lengths)
            both = np.bincount(owner[hits], minlength=len(sets))
            near = np.flatnonzero((group < 0) & (100 * both >= percent * (sizes + sizes[at] - both)))
            group[near] = first
            waiting.extend(near.tolist())
    return group


def _links_of_block(percent: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        ids = rows["doc_id"].to_numpy()
        group = linked_groups([np.frombuffer(m, np.uint64) for m in rows["members"]], percent)
        joined = group != np.arange(len(ids))
        return pd.DataFrame({"a": ids[joined], "b": ids[group[joined]]})
    return links


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     percent: int = 75) -> DataFrame:
    """One row per document with its group of near-copies.

    Returns ``doc_id``, ``n_shingles`` (size of the document's shingle set),
    ``component_id`` (the smallest id it is linked with, directly or through
    others, itself included) and ``kept`` (whether it is that smallest one).
    Other columns of ``docs`` are not read, so their names cannot clash.

    * Fewer than five words: the whole sequence is the one shingle.
    * NULL, empty or blank texts: no shingles, linked with nothing, kept.
    * Documents with a NULL id: ``component_id`` is NULL unless an equal text
      has an id; kept if it is NULL.
    * Repeated rows: every row is returned, with the same group.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"),
                        F.col(f"`{text_col}`").cast("string").alias("text"))
    signed = saved(texts.mapInArrow(
        _sign, "doc_id long, n_shingles long, digest binary, bands array<long>"), "signatures")

    classes = (signed.filter("digest is not null").groupBy("digest")
               .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                    F.first("bands").alias("bands"))
               .filter("doc_id is not null"))
    held = classes.select("doc_id", "digest", "n_shingles", F.explode("bands").alias("band"))
    shared = (held.groupBy("band")
              .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("digest")).alias("who"),
                   F.min("doc_id").alias("least"), F.sum("n_shingles").alias("size"))
              .filter("n > 1")
              .groupBy("n", "who", "least").agg(F.min("band").alias("band"), F.max("size").alias("size"))
              .select("band", F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    spots = (held.drop("n_shingles").join(shared, "band")
             .withColumn("own", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int"))
             .groupBy("doc_id", "digest").agg(F.collect_list(F.struct("band", "blocks", "own")).alias("spots")))
    sets = (texts.join(spots, "doc_id").select("doc_id", "text", "digest", "spots")
            .mapInArrow(_sets, "doc_id long, spots array<struct<band:long,blocks:int,own:int>>, members binary"))
    links = (sets.select("doc_id", "members", F.explode("spots").alias("s"))
             .select("doc_id", "members", "s.*")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .filter("other <> own or blocks = 1")
             .groupBy("band", F.least("own", "other"), F.greatest("own", "other"))
             .applyInPandas(_links_of_block(percent), "a long, b long"))

    roots = connected_components(links)
    found = (classes.join(roots, F.col("doc_id") == F.col("node"), "left")
             .select("digest", F.coalesce("root", "doc_id").alias("component_id")))
    return (signed.select("doc_id", "n_shingles", "digest").join(found, "digest", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    (F.col("component_id").isNull() | F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("kept")))


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        percent: int = 75) -> DataFrame:
    """One document of each group of near-copies: the one with the smallest id; same columns as ``docs``.

    Of rows that repeat an id one stays. Rows with a NULL id all stay.
    """
    kept = (near_copy_groups(docs, id_col, text_col, percent).filter("kept and doc_id is not null")
            .select(F.col("doc_id").alias(free_name(docs, "kept_id"))).distinct())
    key = F.col(f"`{id_col}`")
    chosen = docs.join(kept, key == F.col(kept.columns[0]), "left_semi").dropDuplicates([id_col])
    return chosen.unionByName(docs.filter(key.isNull()))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copies among all documents of a folder."""
    return near_copy_groups(spark.read.parquet(f"{folder}/documents.parquet"))
