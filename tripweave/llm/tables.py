"""Small helpers shared by the corpus operators: written steps and column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.workspace import new_run_dir


def saved(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as Parquet to the session's shared folder and read back.

    Later steps start from the files: they never repeat the work, and a lost
    executor takes nothing with it.
    """
    spark = SparkSession.getActiveSession() or frame.sparkSession
    path = new_run_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def in_written_order(frame: DataFrame) -> DataFrame:
    """``frame``, as read from files, with its rows in the order in which Spark wrote them.

    A plain read takes the largest files first. Rows are dealt to partitions by
    range of their place, so partitions follow that order too.
    """
    place, file = free_name(frame, "place"), frame.metadataColumn("_metadata")
    part = F.regexp_extract(file["file_name"], r"^part-(\d+)", 1).try_cast("long")
    return (frame.withColumn(place, F.struct(part.alias("part"), file["file_name"].alias("file"),
                                             file["row_index"].alias("row")))
            .repartitionByRange(place).sortWithinPartitions(place).drop(place))


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``frame`` has it, whatever its case."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


#: Keys that are sent whole to every executor at most: about 100 MB there.
BROADCAST_KEYS = 4_000_000


def among(frame: DataFrame, keys: DataFrame, most: int = BROADCAST_KEYS) -> DataFrame:
    """The rows of ``frame`` whose value of the only column of ``keys``, a long, is in ``keys``.

    ``keys`` should be a written table, as it is counted first: up to ``most``
    keys are broadcast, which leaves ``frame`` where it is; more are joined by a shuffle.
    """
    few = keys.count() <= most
    return frame.join(F.broadcast(keys) if few else keys, keys.columns, "left_semi")
