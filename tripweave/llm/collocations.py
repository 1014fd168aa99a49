"""Collocations: phrases whose words stand together more often than their parts would suggest.

Phrases are mined as relations. The occurrences of all words are written once,
bucketed by text and sorted by place. Each length then follows from the one
before: occurrences of frequent phrases are merged with those that start one word
later, the longer phrases are counted, and only occurrences of the frequent ones
are kept for the next length. A phrase can't be more frequent than its parts, so
none is lost on the way.

An occurrence and the one that it is merged with are neighbours in the written
order, so one window pass over the files brings them together, without a shuffle or
a sort; a join of the relation with itself would sort it twice.

What crosses the network are counts per phrase and task, never occurrences, as
long as the frequent phrases are few enough to be sent to every executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripweave.llm.tables import among, saved
from tripweave.workspace import new_run_dir

#: Words that are handed on at once.
BATCH_WORDS = 100_000
_PLACE = ["doc", "at"]

#: Stands for the end of a piece, as no text in UTF-8 holds this byte.
_END = b"\xff"
_PIECES = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _END * 10)


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang``, ``phrase`` and place of every word of (doc, lang, text) rows.

    Places of words in one piece follow each other; between pieces at least one is left out.
    """
    held, n = [], 0

    def flush() -> pa.RecordBatch:
        docs, langs, tokens = zip(*held, strict=True)
        sizes = [len(t) for t in tokens]
        at = np.concatenate([np.arange(size, dtype=np.int32) for size in sizes])
        words = pa.array([word for of_doc in tokens for word in of_doc], pa.binary())
        columns = {"lang": pa.array(langs, pa.string()).take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                   "doc": pa.array(np.repeat(np.array(docs, np.int64), sizes)), "at": pa.array(at), "phrase": words}
        kept = pa.RecordBatch.from_pydict(columns).filter(pc.not_equal(words, _END))
        return kept.set_column(3, "phrase", kept.column(3).cast(pa.string()))

    for batch in batches:
        for doc, lang, text in zip(*batch.columns, strict=True):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            tokens = data.lower().translate(_PIECES).replace(_END, b" \xff ").split()
            held.append((doc.as_py(), lang.as_py(), tokens))
            n += len(tokens)
            if n >= BATCH_WORDS:
                yield flush()
                held, n = [], 0
    if n:
        yield flush()


def _words(docs: DataFrame, text_col: str, lang_col: str, buckets: int) -> DataFrame:
    """``lang``, ``phrase``, ``doc`` and ``at`` of every word, a bucket of texts in each partition."""
    return (docs.select(F.monotonically_increasing_id().alias("doc"),
                        F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"),
                        F.col(f"`{text_col}`").cast("string").alias("text"))
            .repartition(buckets, "doc").sortWithinPartitions("doc")
            .mapInArrow(_split, "lang string, doc long, at int, phrase string"))


def _id() -> Column:
    return F.xxhash64("lang", "phrase").alias("phrase_id")


def _of(held: DataFrame, ids: DataFrame) -> DataFrame:
    """The occurrences of phrases whose hash is in ``ids``; hashes that collide let in others, which are counted later."""
    return among(held.withColumn("phrase_id", _id()), saved(ids, "frequent-phrases")).drop("phrase_id")


def _longer(held: DataFrame) -> DataFrame:
    """Phrases that are one word longer, from occurrences that start at adjacent places."""
    text = Window.partitionBy("doc").orderBy("at")
    return (held.withColumns({"then": F.lead("at").over(text), "last": F.lead("phrase").over(text)})
            .filter("then = at + 1")
            .select(*_PLACE, "lang", F.concat_ws(" ", "phrase", F.substring_index("last", " ", -1)).alias("phrase")))


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """``lang``, ``words`` (their number), ``phrase`` and ``f``, its occurrences.

    Holds every word, and the longer phrases that occur ``least`` times or more.
    """
    spark, tables = docs.sparkSession, []
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_reads = spark.newSession()  # where a bucket written as one file is known to be sorted
    sorted_reads.conf.set("spark.sql.shuffle.partitions", buckets)
    sorted_reads.conf.set("spark.sql.legacy.bucketedTableScan.outputOrdering", "true")

    def written(held: DataFrame, name: str) -> DataFrame:
        tables.append(f"{spark.catalog.currentDatabase()}.{name}_{uuid.uuid4().hex}")
        (held.write.bucketBy(buckets, "doc").sortBy(*_PLACE).option("compression", "zstd")
         .option("path", new_run_dir(spark, name)).saveAsTable(tables[-1]))
        return sorted_reads.table(tables[-1])

    def counted(held: DataFrame, words: int) -> DataFrame:
        counts = held.groupBy("lang", "phrase").agg(F.count("*").alias("f"))
        return saved(counts if words == 1 else counts.filter(F.col("f") >= least), "phrase-counts").withColumn("words", F.lit(words))

    held = written(_words(docs, text_col, lang_col, buckets), "words")
    every = counted(held, 1)
    held = _of(held, every.filter(F.col("f") >= least).select(_id()).distinct())
    for words in range(2, longest + 1):
        held = _longer(held)
        if words < longest:
            ids = held.groupBy(_id()).agg(F.count("*").alias("f")).filter(F.col("f") >= least).select("phrase_id")
            held = written(_of(held, ids), "phrases")
        every = every.unionByName(counted(held, words))
    for table in tables:
        spark.sql(f"DROP TABLE {table}")
    return every


def _parts(phrases: DataFrame, least_words: int) -> DataFrame:
    """Every shorter phrase inside each phrase, from ``least_words`` words on, as ``inner``."""
    return (phrases.withColumn("w", F.split("phrase", " "))
            .withColumn("size", F.explode(F.sequence(F.lit(least_words), F.col("words") - 1)))
            .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
            .withColumn("inner", F.array_join(F.slice("w", F.col("start"), F.col("size")), " ")))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, swallowed: int = 50,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, strongest first.

    Words are runs of characters other than space and tab, with A-Z lower-cased;
    phrases don't cross ``.,;:!?`` or line ends. A phrase that occurs ``a`` times
    is cut in two where that explains it best: ``l`` and ``r`` are the occurrences
    of both parts, and ``score`` is the least floor(1,000,000 * a * a / (l * r)), at
    its first cut. A phrase is left out if a longer one around it has ``swallowed``
    percent of its occurrences or more. ``n`` counts the words of the language.

    NULL texts have no words; a NULL language is 'und'. Repeated rows count as
    often as they occur. An empty table gives an empty table.
    """
    counts = phrase_counts(docs, longest, least, text_col, lang_col)
    phrases = counts.filter("words > 1")
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r")}

    swallow = (_parts(phrases.filter("words > 2"), 2).groupBy("lang", F.col("inner").alias("phrase"))
               .agg(F.max("f").alias("around")))
    alone = (phrases.join(swallow, ["lang", "phrase"], "left")
             .filter(F.coalesce(100 * F.col("around") < swallowed * F.col("f"), F.lit(True))).drop("around"))
    cut = (alone.withColumn("w", F.split("phrase", " ")).withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
           .select("lang", "phrase", F.col("f").alias("a"), "cut",
                   F.array_join(F.slice("w", F.lit(1), F.col("cut")), " ").alias("first"),
                   F.array_join(F.slice("w", F.col("cut") + 1, F.col("words") - F.col("cut")), " ").alias("rest")))
    sides = [counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(c)) for part, c in (("first", "l"), ("rest", "r"))]
    scored = (cut.join(sides[0], ["lang", "first"]).join(sides[1], ["lang", "rest"])
              .withColumns(exact).withColumn("score", F.expr("cast(1000000 as decimal(7,0)) * a * a div (l * r)"))
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("best"))
              .select("lang", "phrase", *(F.col(f"best.{c}").cast("long").alias(c) for c in ("a", "l", "r", "score"))))
    return _ranked(scored, top).join(counts.filter("words = 1").groupBy("lang").agg(F.sum("f").alias("n")), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _ranked(scored: DataFrame, top: int) -> DataFrame:
    """The first ``top`` rows of each language; they are found in 64 groups before they meet in one."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for groups in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):
        ranks = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
        scored = scored.withColumn("rank", ranks.cast("long")).filter(F.col("rank") <= top)
    return scored


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of a folder's documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
