"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A change is a set of token counts with a sign: plus for documents that come, minus
for documents that go, and both for revised ones. Changes are summed per group
and committed as a batch; the totals are the sums over all batches. A batch that
is committed again, after a failure or by mistake, changes nothing, even with other counts.
"""

from __future__ import annotations

import base64
import os
import time
import uuid
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tripweave.llm.tables import saved
from tripweave.workspace import new_run_dir

GROUP = ["source", "lang", "tokenizer"]
_COMMITS = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"
#: White space that isn't a single space.
_LOOSE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def counted(docs: DataFrame, rank_file: str, version: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``tokens`` of each document; NULL texts have none."""
    @F.arrow_udf(LongType())
    def n_tokens(texts: pa.Array) -> pa.Array:
        encode = _encoding(rank_file).encode_ordinary
        return pa.array([len(encode(t.as_py() or "")) for t in texts], pa.int64())

    return docs.select("doc_id", F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"),
                       F.lit(version).alias("tokenizer"), n_tokens(F.col("text").cast("string")).alias("tokens"))


def changes(come: DataFrame | None = None, go: DataFrame | None = None) -> DataFrame:
    """The change that counts in ``come`` and ``go`` make to each group; revised documents are in both."""
    signed = [side.select(*GROUP, (F.col("tokens") * sign).alias("tokens"), F.lit(sign).cast("long").alias("documents"))
              for side, sign in ((come, 1), (go, -1)) if side is not None]
    every = signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])
    return every.groupBy(GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def _committed(spark: SparkSession, folder: str) -> DataFrame:
    """All rows committed to ``folder``; none if nothing was."""
    try:
        return spark.read.schema(_COMMITS).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _COMMITS)


def commit(change: DataFrame, folder: str, batch: str) -> None:
    """Add a batch's change to the totals in ``folder``, unless a batch with its id is there.

    A commit is one small file with a row per group and one that marks the batch, so it is
    there whole or not at all. If several attempts at a batch run at once, each may
    write its file; the attempt that began first counts.
    """
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    spark = change.sparkSession
    if _committed(spark, folder).filter(F.col("batch") == batch).isEmpty():
        mark = spark.range(1).select(*(F.lit(None).cast("string").alias(c) for c in GROUP),
                                     *(F.lit(0).cast("long").alias(c) for c in ("documents", "tokens")))
        (change.unionByName(mark).repartition(1).withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)})
         .write.mode("append").parquet(folder))


def totals(spark: SparkSession, folder: str, batches: list[str] | None = None) -> DataFrame:
    """Documents and tokens of every group over all committed batches, or over those named."""
    rows = _committed(spark, folder)
    if batches is not None:
        rows = rows.filter(F.col("batch").isin(batches))
    used = rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (rows.join(used, ["batch", "attempt"], "left_semi").groupBy(GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .filter("documents <> 0 or tokens <> 0"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of a folder's documents ``after`` each of three batches.

    ``load`` counts every document. ``revision`` replaces the counts of documents that
    change when runs of white space become one space. ``takedown`` takes out the
    documents that ``labels`` marks as toxic, by their counts at that time.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    loose = docs.filter(F.col("text").rlike(_LOOSE)).withColumn("text", F.regexp_replace("text", _LOOSE, " "))
    first = saved(counted(docs, ranks, "byte_bpe_50k"), "token-counts")
    revised = saved(counted(loose, ranks, "byte_bpe_50k"), "token-counts")
    toxic = spark.read.parquet(f"{folder}/labels.parquet").filter("toxic = 1")
    now = first.join(revised, "doc_id", "left_anti").unionByName(revised)

    rollup, done, found = new_run_dir(spark, "token-totals"), [], []
    for batch, change in (("load", changes(come=first)),
                          ("revision", changes(come=revised, go=first.join(revised, "doc_id", "left_semi"))),
                          ("takedown", changes(go=now.join(toxic, "doc_id", "left_semi")))):
        commit(change, rollup, batch)
        done.append(batch)
        found.append(totals(spark, rollup, list(done)).select(F.lit(batch).alias("after"), "*"))
    return reduce(DataFrame.unionByName, found)
