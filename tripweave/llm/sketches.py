"""Document fingerprints that estimate how much of one text lies in another.

A text's sketch keeps the hash of every five-word shingle that falls below a
fixed fraction of the hash space, and its smallest hash in any case. As the
threshold is the same for all texts, sketches of parts merge into the sketch of
the whole, and a short text can be looked for in a very long one. Everything is
Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripweave.llm.tables import free_name, saved

WIDTH = 5
#: One hash in so many is kept.
SCALE = 8
_LEAST, _THRESHOLD = -(1 << 63), -(1 << 63) + (1 << 64) // SCALE


def with_sketch(frame: DataFrame, text_col: str, to: str) -> DataFrame:
    """``frame`` with column ``to``: the sorted hashes that stand for the text.

    Words are runs of non-space characters in lower case. A text with fewer than
    five words has its whole sequence as one shingle; NULL, empty and blank texts
    have an empty sketch.
    """
    words, codes = free_name(frame, f"{to}_words"), free_name(frame, f"{to}_codes")
    text = F.lower(F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")))
    hashed = F.transform(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), lambda word: F.xxhash64(word))
    runs = F.arrays_zip(*(F.slice(words, 1 + k, F.greatest(F.size(words) - (WIDTH - 1), F.lit(0))).alias(f"w{k}")
                          for k in range(WIDTH)))
    every = (F.when(F.size(words) >= WIDTH, F.transform(runs, lambda run: F.xxhash64(run)))
             .when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<long>")))
    return (frame.withColumn(words, hashed).withColumn(codes, every)
            .withColumn(to, F.filter(F.array_sort(F.array_distinct(codes)),
                                     lambda code, at: (code < _THRESHOLD) | (at == 0)))
            .drop(words, codes))


def merged(first: Column, second: Column) -> Column:
    """The sketch of two texts side by side, but for the few shingles across the seam."""
    every = F.array_sort(F.array_union(first, second))
    return F.filter(every, lambda code, at: (code < _THRESHOLD) | (at == 0))


def containment(first: Column, second: Column) -> Column:
    """The estimated share of the smaller text's shingles that the other has; 1 for two empty sketches."""
    smaller = F.least(F.size(first), F.size(second))
    return (F.when(smaller > 0, F.size(F.array_intersect(first, second)) / smaller)
            .otherwise((F.size(first) == F.size(second)).cast("double")))


def as_text(sketch: Column) -> Column:
    """A sketch as a string of 16 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(sketch, lambda code: F.lpad(F.hex(code), 16, "0")), ""))


def _followers(docs: DataFrame) -> DataFrame:
    """(doc_id, before_id, half): the document that each one follows by falling id, and half its length.

    Ids are cut into ranges; only the ends of ranges, one row each, are compared
    across them. The first document follows the last.
    """
    ranges = saved(docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n"))
                   .repartitionByRange(F.desc("doc_id")).withColumn("part", F.spark_partition_id()), "id-ranges")
    row = F.struct("doc_id", "n")
    by_part = Window.orderBy("part")
    ends = ranges.groupBy("part").agg(F.min(row).alias("end"))
    last = F.first("end").over(Window.orderBy(F.desc("part")))
    ends = ends.select("part", F.coalesce(F.lag("end").over(by_part), last).alias("earlier"))
    inside = Window.partitionBy("part").orderBy(F.desc("doc_id"), F.desc("n"))
    return (ranges.withColumn("before", F.lag(row).over(inside)).join(ends, "part")
            .withColumn("before", F.coalesce("before", "earlier"))
            .select("doc_id", F.col("before.doc_id").alias("before_id"),
                    F.floor(F.col("before.n") / 2).cast("int").alias("half")))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents before and after their second half is replaced.

    The new half is the opening of the next document by falling id, so the
    likeness to the edited text should be near one half and that to the next
    document near zero. Shows what the fingerprint notices. Ids are expected to
    be unique; rows that repeat one give one row, and rows without an id give none.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = with_sketch(docs, "text", "sketch")
    heads = (texts.join(_followers(docs), "doc_id")
             .select(F.col("before_id").alias("doc_id"), "half", F.expr("substring(text, 1, half)").alias("head"),
                     F.col("sketch").alias("next_sketch")))
    edited = (texts.join(heads, "doc_id")
              .withColumn("n_chars", F.length("text").cast("long"))
              .withColumn("edited", F.concat(F.expr("substring(text, 1, int(n_chars) - half)"), "head")))
    return (with_sketch(edited, "edited", "edited_sketch")
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                    as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
                    containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                    containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
            .dropDuplicates(["doc_id"]))
