"""Streaming jobs fed monthly files in several batches, with a stop and restart in between."""

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripweave.operators import reports
from tripweave.plans import cleanup
from tripweave.sources.layout import TripTables
from tripweave.streaming import jobs
from tripweave.streaming.sources import yellow_stream


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def _split_by_month(source: str, folder: str, months: list[str], extra_copy: str | None = None) -> None:
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(source)
    labels = table.column("file_month").to_pylist()
    for month in months:
        part = table.filter(pa.array([m == month for m in labels]))
        pq.write_table(part, f"{folder}/{month}.parquet")
    if extra_copy:
        part = table.filter(pa.array([m == extra_copy for m in labels]))
        pq.write_table(part, f"{folder}/{extra_copy}-again.parquet")


MONTHS = [f"2022-{m:02d}" for m in range(1, 13)]


@pytest.fixture()
def feeds(data_root, scratch):
    base = f"{data_root}/sf0.001"
    y, g = f"{scratch}/yellow", f"{scratch}/green"
    _split_by_month(f"{base}/yellow_trips.parquet", y, MONTHS[:6])
    _split_by_month(f"{base}/green_trips.parquet", g, MONTHS[:6])

    def deliver_rest():
        _split_by_month(f"{base}/yellow_trips.parquet", y, MONTHS[6:])
        _split_by_month(f"{base}/green_trips.parquet", g, MONTHS[6:])

    return y, g, f"{base}/taxi_zones.parquet", deliver_rest


def test_stream_cleanup_survives_a_restart(spark, data_root, scratch, feeds):
    y, g, zones, deliver_rest = feeds
    out, ckpt = f"{scratch}/prepared", f"{scratch}/ckpt"

    def run():
        stream = jobs.prepared_stream(spark, y, g, zones, cleanup.default_window(), max_files_per_trigger=2)
        jobs.run_to_end(jobs.append_to_table(stream, out, ckpt))

    run()
    deliver_rest()
    run()
    run()
    batch = cleanup.prepared_trips(spark, TripTables.in_folder(f"{data_root}/sf0.001"))
    assert _multiset(spark.read.parquet(out)) == _multiset(batch)


def test_stream_dedupe_removes_repeats_across_batches(spark, data_root, scratch):
    folder = f"{scratch}/yellow"
    _split_by_month(f"{data_root}/sf0.001/yellow_trips.parquet", folder, MONTHS, extra_copy="2022-01")
    raw = yellow_stream(spark, folder, max_files_per_trigger=3)
    jobs.run_to_end(jobs.append_to_table(jobs.dedupe_stream(raw), f"{scratch}/out", f"{scratch}/ckpt"))
    got = spark.read.parquet(f"{scratch}/out")
    expected = spark.read.parquet(f"{data_root}/sf0.001/yellow_trips.parquet").distinct()
    assert _multiset(got) == _multiset(expected)


def test_stream_reports_match_batch_after_restart(spark, data_root, scratch, feeds):
    y, g, zones, deliver_rest = feeds
    window = cleanup.default_window()

    def run():
        prepared = jobs.prepared_stream(spark, y, g, zones, window, max_files_per_trigger=3)
        jobs.run_to_end(jobs.emit_updates(jobs.tipping_state(prepared), f"{scratch}/tips", f"{scratch}/ck1"))
        prepared = jobs.prepared_stream(spark, y, g, zones, window, max_files_per_trigger=3)
        jobs.run_to_end(jobs.emit_updates(jobs.zone_demand_windows(prepared), f"{scratch}/win",
                                          f"{scratch}/ck2"))

    run()
    deliver_rest()
    run()
    batch = cleanup.prepared_trips(spark, TripTables.in_folder(f"{data_root}/sf0.001")).cache()
    tips = jobs.tipping_report_from_state(jobs.latest_versions(spark, f"{scratch}/tips", reports.DROPOFF_KEYS))
    expected = reports.zone_tipping(batch)
    got = {tuple(r[:3]): r for r in tips.collect()}
    want = {tuple(r[:3]): r for r in expected.collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        assert got[key]["num_rows"] == row["num_rows"]
        assert got[key]["total_tippers"] == row["total_tippers"]
        assert got[key]["avg_tip"] == pytest.approx(row["avg_tip"], rel=1e-9)
    windows = jobs.latest_versions(spark, f"{scratch}/win", ["window_start", "PULocationID"])
    assert windows.agg(F.sum("num_trips")).first()[0] == batch.count()
    assert windows.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 15 MINUTES")).count() == 0


def test_watermarked_counts_never_exceed_the_truth(spark, data_root, scratch, feeds):
    y, g, zones, deliver_rest = feeds
    deliver_rest()
    prepared = jobs.prepared_stream(spark, y, g, zones, cleanup.default_window(), max_files_per_trigger=1)
    counts = jobs.hourly_counts_with_watermark(prepared)
    jobs.run_to_end(jobs.append_to_table(counts, f"{scratch}/hourly", f"{scratch}/ckpt"))
    got = spark.read.parquet(f"{scratch}/hourly")
    batch = cleanup.prepared_trips(spark, TripTables.in_folder(f"{data_root}/sf0.001"))
    full = (batch.groupBy(F.date_trunc("hour", "pickup_datetime").alias("window_start"), "PULocationID")
            .agg(F.count(F.lit(1)).alias("all_trips")))
    joined = got.join(full, ["window_start", "PULocationID"], "left")
    assert joined.where(F.col("all_trips").isNull() | (F.col("num_trips") > F.col("all_trips"))).count() == 0
    # Windows inside the last hour of data stay open: the watermark never passes them.
    assert got.agg(F.sum("num_trips")).first()[0] < batch.count()


def test_records_older_than_the_watermark_are_dropped(spark, scratch):
    import datetime as dt

    folder = f"{scratch}/feed"
    os.makedirs(folder)
    schema = pa.schema([("PULocationID", pa.int64()), ("pickup_datetime", pa.timestamp("us"))])

    def deliver(name, times):
        # Made-up pickups in zone 7.
        pq.write_table(pa.table({"PULocationID": [7] * len(times), "pickup_datetime": times}, schema=schema),
                       f"{folder}/{name}.parquet")

    deliver("a", [dt.datetime(2022, 5, 1, 10, 5), dt.datetime(2022, 5, 1, 12, 30)])
    deliver("b", [dt.datetime(2022, 5, 1, 15, 10), dt.datetime(2022, 5, 1, 15, 20)])
    deliver("c", [dt.datetime(2022, 5, 1, 18, 0)])
    deliver("d", [dt.datetime(2022, 5, 1, 10, 40), dt.datetime(2022, 5, 1, 18, 30)])
    stream = (spark.readStream.schema("PULocationID long, pickup_datetime timestamp_ntz")
              .option("maxFilesPerTrigger", 1).parquet(folder))
    query = jobs.append_to_table(jobs.hourly_counts_with_watermark(stream), f"{scratch}/out", f"{scratch}/ck")
    jobs.run_to_end(query)
    dropped = sum(op.get("numRowsDroppedByWatermark", 0)
                  for p in query.recentProgress for op in p.get("stateOperators", []))
    got = {r["window_start"].hour: r["num_trips"] for r in spark.read.parquet(f"{scratch}/out").collect()}
    # The 10:40 pickup arrives after the watermark reached 14:20: it is dropped, not added to 10:00.
    assert dropped == 1
    assert got[10] == 1 and got[12] == 1 and got[15] == 2


def test_stream_dedupe_remembers_records_across_a_restart(spark, data_root, scratch):
    folder = f"{scratch}/yellow"
    source = f"{data_root}/sf0.001/yellow_trips.parquet"
    _split_by_month(source, folder, MONTHS[:6])

    def run():
        raw = yellow_stream(spark, folder, max_files_per_trigger=2)
        jobs.run_to_end(jobs.append_to_table(jobs.dedupe_stream(raw), f"{scratch}/out", f"{scratch}/ckpt"))

    run()
    # After the restart January arrives a second time, next to the remaining months.
    _split_by_month(source, folder, MONTHS[6:], extra_copy="2022-01")
    run()
    got = spark.read.parquet(f"{scratch}/out")
    assert _multiset(got) == _multiset(spark.read.parquet(source).distinct())
