"""Streaming jobs: continuous cleanup, live window counts, deduplication and a live tipping report.

Every job keeps its progress in a checkpoint folder.  File sinks commit each
micro-batch exactly once through their metadata log, and ``foreachBatch``
sinks write each batch under its batch id with overwrite, so a batch replayed
after a restart replaces its own output instead of adding to it.  Together
this makes a restart neither lose nor repeat rows.

Aggregations without a watermark keep their state for the whole stream (the
state is bounded by groups: zones times windows, or dropoff zones), emit
only the groups a batch changed (update mode), and are read back by taking
each group's latest emitted version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.functions.predicates import DayWindow
from tripweave.functions.time import utc_as_wall_clock, wall_clock_as_utc
from tripweave.operators.reports import DROPOFF_KEYS, tipped
from tripweave.plans.cleanup import prepare_trips
from tripweave.sources.zones import read_zone_lookup
from tripweave.streaming.sources import green_stream, yellow_stream


def prepared_stream(spark: SparkSession, yellow_path: str, green_path: str, zones_path: str,
                    window: DayWindow, max_files_per_trigger: int | None = None) -> DataFrame:
    """Prepared trips as a stream: both raw fleets streamed, the zone lookup read once as a static table."""
    return prepare_trips(yellow_stream(spark, yellow_path, max_files_per_trigger),
                         green_stream(spark, green_path, max_files_per_trigger),
                         read_zone_lookup(spark, zones_path), window)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_table(stream: DataFrame, output_path: str, checkpoint_path: str,
                    available_now: bool = True, name: str | None = None):
    """Append a stream to a Parquet table, exactly once per batch; returns the started query."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output_path)


def _batch_writer(output_path: str, finish: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = finish(batch) if finish else batch
        (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{output_path}/batch={batch_id}"))
    return write


def emit_updates(aggregated: DataFrame, output_path: str, checkpoint_path: str,
                 finish: Callable[[DataFrame], DataFrame] | None = None,
                 available_now: bool = True):
    """Write the groups each micro-batch changed under ``output_path/batch=<id>``."""
    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(_batch_writer(output_path, finish)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_versions(spark: SparkSession, output_path: str, keys: list[str]) -> DataFrame:
    """Each group's most recent emitted row (a partially aggregated ``max_by`` over batch ids)."""
    emitted = spark.read.parquet(f"{output_path}/batch=*")
    values = F.struct(*(c for c in emitted.columns if c not in keys and c != "batch_id"))
    return emitted.groupBy(*keys).agg(F.max_by(values, "batch_id").alias("_v")).select(*keys, "_v.*")


# --- the jobs ------------------------------------------------------------------------

def zone_demand_windows(prepared: DataFrame, minutes: int = 15) -> DataFrame:
    """Pickups per zone in tumbling windows aligned to the hour; no watermark, nothing dropped."""
    return (prepared.groupBy(F.window("pickup_datetime", f"{minutes} minutes").alias("w"), "PULocationID")
            .agg(F.count(F.lit(1)).alias("num_trips"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "PULocationID", "num_trips"))


def dedupe_stream(raw: DataFrame) -> DataFrame:
    """First copies of raw records: all columns form the key, so repeats are dropped however far apart."""
    return raw.dropDuplicates()


def tipping_state(prepared: DataFrame) -> DataFrame:
    """Running sums per dropoff zone from which the tipping report is derived."""
    return (prepared.groupBy(*DROPOFF_KEYS)
            .agg(F.sum("tip_amount").alias("tip_sum"),
                 F.count("tip_amount").alias("tip_count"),
                 F.count_if(tipped()).alias("total_tippers"),
                 F.count(F.lit(1)).alias("num_rows")))


def tipping_batch_report(updated: DataFrame, more_than: int = 10) -> DataFrame:
    """A micro-batch's updated zones with their current report values, ready to publish.

    ``reported`` tells whether the zone now has enough trips to appear in the
    report; the running sums stay alongside so later batches can be merged.
    """
    return updated.select(
        "*", F.when(F.col("tip_count") > 0, F.col("tip_sum") / F.col("tip_count")).alias("avg_tip"),
        (F.col("total_tippers") / F.col("num_rows")).alias("proportion_tipped"),
        (F.col("num_rows") > more_than).alias("reported"))


def tipping_report_from_state(state: DataFrame, more_than: int = 10) -> DataFrame:
    """The dropoff-zone tipping report from running sums."""
    return (state.where(F.col("num_rows") > more_than)
            .select(*DROPOFF_KEYS,
                    F.when(F.col("tip_count") > 0, F.col("tip_sum") / F.col("tip_count")).alias("avg_tip"),
                    "total_tippers", "num_rows",
                    (F.col("total_tippers") / F.col("num_rows")).alias("proportion_tipped")))


def hourly_counts_with_watermark(prepared: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Pickups per zone in hourly windows; records that arrive too late are dropped.

    The watermark trails the latest pickup seen by ``delay``.  A record whose
    window the watermark of the previous micro-batch has already closed is
    dropped (Spark reports it as ``numRowsDroppedByWatermark``).  Windows are
    emitted once the watermark passes their end (append mode) and their state
    is discarded, so state stays bounded; windows within ``delay`` of the last
    pickup stay open until more data arrives.
    """
    event = prepared.withColumn("_event", wall_clock_as_utc(F.col("pickup_datetime")))
    return (event.withWatermark("_event", delay)
            .groupBy(F.window("_event", "1 hour").alias("w"), "PULocationID")
            .agg(F.count(F.lit(1)).alias("num_trips"))
            .select(utc_as_wall_clock(F.col("w.start")).alias("window_start"),
                    utc_as_wall_clock(F.col("w.end")).alias("window_end"),
                    "PULocationID", "num_trips"))


# DuckDB statement of the final window counts, over a relation named ``prepared``.
ZONE_DEMAND_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, pickup_datetime) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, pickup_datetime) + INTERVAL 15 MINUTE AS window_end,
       PULocationID, count(*) AS num_trips
FROM prepared GROUP BY ALL
"""
