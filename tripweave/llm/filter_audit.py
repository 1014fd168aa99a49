"""How document filters interact: what each removes, repeats or alone catches, in every order.

Filters that overlap look stronger or weaker depending on which runs first. The
audit marks for every document which filters it fails, counts the documents of
each combination of failures, and derives every order of the filters from these
counts: one pass over the texts answers all of them.

Four filters look at one document; the fifth fails copies, documents whose text
also stands under a smaller id. An existential self-join finds them: a document
stays in it if an equal hash, an equal text and a smaller id exist. Only documents
whose hash occurs more than once take part, and the copies that one task reads
become one row before they meet others, so a text with very many copies adds
little to the join.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm.tables import among, saved

#: The filter that fails copies; the others are the keys of ``text_failures``.
COPIES = "E"


def text_failures(text: Column) -> dict[str, Column]:
    """When a text that isn't NULL fails each filter: short, repetitive, shouting, or with markup signs."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def _copies(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and ``key`` of the rows whose text a smaller id has too."""
    keys = texts.groupBy("key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    repeated = among(texts, saved(keys.filter("least < most").select("key"), "repeated-texts"))
    first = repeated.groupBy("key", "text").agg(F.min("doc_id").alias("doc_id"))
    a, b = repeated.alias("a"), first.alias("b")
    return (a.join(b, F.expr("a.key = b.key and a.text = b.text and b.doc_id < a.doc_id"), "left_semi")
            .select("doc_id", "part", "key"))


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "lang") -> DataFrame:
    """``doc_id``, ``part``, ``failed`` (letters of the failed filters, sorted) and ``copies`` (rows like it).

    A NULL text counts as an empty one and a NULL part as ''. A row with a NULL
    id has no smaller id, so it is never a copy, nor makes others copies. Rows that
    repeat an id, text and part become one row with their number in ``copies``.
    Other columns are not read. An empty table gives an empty table.
    """
    texts = (docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"),
                         F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit("")).alias("part"),
                         F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
             .withColumn("key", F.xxhash64("text")))
    tests = text_failures(F.col("text"))
    own = texts.select("doc_id", "part", "key", F.lit(1).cast("long").alias("rows"),
                       F.array(*(F.when(test, name) for name, test in tests.items())).alias("failed"))
    copies = _copies(texts).select("doc_id", "part", "key", F.lit(0).cast("long").alias("rows"),
                                   F.array(F.lit(COPIES)).alias("failed"))
    return (own.unionByName(copies).groupBy("doc_id", "part", "key")
            .agg(F.sum("rows").alias("copies"),
                 *(F.max(F.array_contains("failed", name)).alias(name) for name in (*tests, COPIES)))
            .select("doc_id", "part", "copies",
                    F.concat(*(F.when(F.col(name), name).otherwise("") for name in (*tests, COPIES))).alias("failed")))


def filter_orders(failures: DataFrame, labels: DataFrame, names: str = "ABCDE") -> DataFrame:
    """One row per part, order of the filters and step, from the rows of ``failed_filters``.

    Documents of the part that are ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter, removed before) and ``unique_fails`` (failing
    no other filter); removed ones that ``labels`` rates as good or as toxic; and
    ``shapley``, what its filter removes summed over all orders: of documents
    that fail k filters, each of these comes first in one order out of k.
    A label that is given twice counts if either says so.
    """
    rated = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    groups = (failures.join(rated, "doc_id", "left").groupBy("part", "failed")
              .agg(F.sum("copies").alias("n"),
                   *(F.sum(F.col("copies") * F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic"))))
    steps = (groups.withColumn("filter_order", F.explode(F.lit(["".join(p) for p in permutations(names)])))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
             .withColumn("before", F.expr("substring(filter_order, 1, step - 1)"))
             .withColumn("fails", F.expr("contains(failed, substring(filter_order, step, 1))"))
             .withColumn("gone", F.expr("translate(before, failed, '') <> before")))

    def total(count: str, when: str) -> Column:
        return F.sum(F.expr(f"if({when}, {count}, 0L)"))

    return steps.groupBy("part", "filter_order", "step").agg(
        total("n", "not gone and not fails").alias("kept"),
        total("n", "not gone and fails").alias("removed"),
        total("n", "gone and fails").alias("redundant"),
        total("n", "fails and length(failed) = 1").alias("unique_fails"),
        total("good", "not gone and fails").alias("good_lost"),
        total("toxic", "not gone and fails").alias("toxic_lost"),
        total(f"n * {factorial(len(names))}L div length(failed)", "fails").alias("shapley"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every order of the five filters over all documents of a folder, by language."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return filter_orders(failed_filters(docs), spark.read.parquet(f"{folder}/labels.parquet"))
