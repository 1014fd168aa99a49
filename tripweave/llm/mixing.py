"""Mixing sources to target weights with weights that change over the course of training.

Each source has a share of all words and a weight schedule that runs straight
from a first to a last value. Integrating the schedule gives the words demanded
of the source by any moment of training; inverting it gives each document, by
the words that stand before it in its source, its moment. A source with a share
above its size is read again from the start, and the document on which a
source's demand ends is cut there.

Words before a document are summed in two steps: over buckets of a hash of its
id, then inside its bucket. A source with a third of all documents is thereby
spread over thousands of groups. Everything is Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripweave.llm.tables import free_name
from tripweave.llm.words import WORD_PATTERN

#: Groups that the documents of one source are spread over.
BUCKETS = 4096
#: First and last value of the schedules, as multiples of the mean weight: sources with
#: a higher weight come later.
FADING, LEVEL, RISING = (1.5, 0.5), (1.0, 1.0), (0.5, 1.5)


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3 and so on again, by source name in code point order, NULL last.

    Sources of weight 1 fade out over training and those of weight 3 rise.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3
    ends = [F.element_at(F.array(*(F.lit(s[end]) for s in (FADING, LEVEL, RISING))), place + 1) for end in (0, 1)]
    return sources.withColumns({"weight": (place + 1).cast("double"), "first": ends[0], "last": ends[1]})


def with_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """``sources`` (source_size, weight) with the words each should give as ``target``.

    All sizes together are shared by weight. A target stops at ``max_repeats``
    times its source's size, and the excess is shared by weight among the rest,
    until none is above. That is one cut in the order of size per weight: every
    source before it is full, every one after it gets its weight's share of what
    is left. The table has one row per source, so one task can hold it.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    full = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    every = Window.partitionBy()
    return (sources.withColumn("rate", (F.sum("source_size").over(every) - full) / rest)
            .withColumn("rate", F.max(F.when(F.col("rate") * F.col("weight") <= limit, F.col("rate"))).over(every))
            .withColumn("target", F.least(limit, F.coalesce(F.col("rate") * F.col("weight"), limit)))
            .drop("rate"))


def _moment(share: Column, first: Column, last: Column) -> Column:
    """When a schedule from ``first`` to ``last`` has demanded ``share`` of its total (both in 0 to 1)."""
    return (first + last) * share / (first + F.sqrt(first * first + (last * last - first * first) * share))


def with_parts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               weigh: Callable[[DataFrame], DataFrame] = cyclic_weights,
               max_repeats: int = 3, carried: list[str] | None = None) -> tuple[DataFrame, str]:
    """``docs`` (or its ``carried`` columns) with a struct column of each document's part in the mix, and that column's name.

    Its fields are ``size`` (words), ``source_size``, ``target`` (words wanted of
    the source), ``taken`` (words the mix takes of the document, repeats counted)
    and ``reads``: for each reading its ``words`` and its ``moment`` in training,
    0 to 1. ``weigh`` gets one row per ``source`` with its ``source_size`` and adds
    a positive ``weight`` and the schedule's ``first`` and ``last`` values.

    Documents follow a hash of id and text, so reruns agree. Texts that are NULL
    or without words have size 0 and are never taken; a NULL source is a source
    of its own; every repeated row counts as a document.
    """
    name = free_name(docs, "mix")
    text, source = F.col(f"`{text_col}`").cast("string"), F.col(f"`{source_col}`").cast("string")
    order = F.xxhash64(F.col(f"`{id_col}`"), text)
    # The source's key is never NULL and sorts as the sources do.
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in carried or docs.columns)).alias("doc"), n_words(text).alias("size"),
        F.coalesce(F.concat(F.lit("s"), source), F.lit("t")).alias("key"), order.alias("place"),
        F.pmod(order, F.lit(BUCKETS)).alias("bucket"))
    buckets = rows.groupBy("key", "bucket").agg(F.sum("size").alias("words"))
    sources = buckets.groupBy("key").agg(F.sum("words").alias("source_size")).withColumn(
        "source", F.when(F.col("key") != "t", F.substring("key", 2, 1 << 30)))
    targets = with_targets(weigh(sources), max_repeats).select("key", "source_size", "target", "first", "last")
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (buckets.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
               .join(targets, "key").drop("words"))
    inside = Window.partitionBy("key", "bucket").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("own", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(offsets, ["key", "bucket"])
              .withColumn("start", F.col("before") + F.col("own"))
              .withColumn("wanted", F.round("target").cast("long")))

    def read(turn: Column) -> Column:
        start = F.col("start") + turn * F.col("source_size")
        return F.struct(F.greatest(F.least(F.col("wanted") - start, F.col("size")), F.lit(0)).alias("words"),
                        _moment(F.least(start / F.greatest("wanted", F.lit(1)), F.lit(1.0)),
                                F.col("first"), F.col("last")).alias("moment"))

    reads = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), read), lambda r: r["words"] > 0)
    placed = placed.withColumn("reads", reads)
    taken = F.aggregate("reads", F.lit(0).cast("long"), lambda total, r: total + r["words"])
    return placed.select("doc.*", F.struct("size", "source_size", "target", taken.alias("taken"),
                                           "reads").alias(name)), name


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", **options) -> DataFrame:
    """The documents in training order: repeated, left out or cut as the mix asks; same columns as ``docs``."""
    parts, mix = with_parts(docs, id_col, text_col, source_col, **options)
    read = free_name(parts, "read")
    rows = parts.withColumn(read, F.explode(F.col(mix)["reads"]))
    text, words = F.col(f"`{text_col}`").cast("string"), F.col(read)["words"]
    opening = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD_PATTERN}"), F.lit(0)),
                                   F.lit(1), words.cast("int")), "")
    return (rows.withColumn(text_col, F.when(words < F.col(mix)["size"], opening).otherwise(text))
            .repartitionByRange(F.col(read)["moment"], F.xxhash64(F.col(f"`{id_col}`")))
            .sortWithinPartitions(F.col(read)["moment"])
            .select(*(F.col(f"`{c}`") for c in docs.columns)))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The part of every document of a folder in the mix of its sources."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    parts, mix = with_parts(docs, carried=["doc_id"])
    return parts.select("doc_id", *(F.col(mix)[c].alias(c) for c in ("size", "source_size", "target", "taken", "reads")))
