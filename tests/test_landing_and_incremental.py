"""Landed and incremental tables: partition layout, reloads, restarts and drifting file types."""

import contextlib
import io
import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripweave.functions.time import month_label
from tripweave.plans import cleanup, incremental
from tripweave.schemas import YELLOW_SCHEMA
from tripweave.sources import landing
from tripweave.sources.layout import TripTables
from tripweave.sources.trips import SchemaDriftError, read_trips, read_yellow_trips


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def _files(folder):
    found = {}
    for root, _, names in os.walk(folder):
        for name in names:
            if name.endswith(".parquet"):
                path = os.path.join(root, name)
                found[os.path.relpath(path, folder)] = os.stat(path).st_mtime_ns
    return found


@pytest.fixture(scope="module")
def tables(data_root):
    return TripTables.in_folder(f"{data_root}/sf0.001")


def _land(spark, tables, table):
    y, g, _ = cleanup.read_sources(spark, tables)
    landing.land_trips(landing.tag_for_landing(y, g), table)


@pytest.fixture(scope="module")
def landed(spark, tables):
    table = f"{tempfile.mkdtemp(prefix='tripweave-test-')}/landed"
    _land(spark, tables, table)
    return table


def test_landing_keeps_every_raw_row(spark, tables, scratch):
    table = f"{scratch}/landed"
    _land(spark, tables, table)
    landed = landing.read_landed(spark, table)
    y, g, _ = cleanup.read_sources(spark, tables)
    assert landed.count() == y.count() + g.count()
    assert landed.where(F.col("taxi_type") == "yellow").count() == y.count()
    months = {r[0] for r in landed.select(F.format_string("%04d-%02d", "year", "month")).distinct().collect()}
    assert months == {r[0] for r in y.select("file_month").union(g.select("file_month")).distinct().collect()}
    assert sorted(d for d in os.listdir(table) if not d.startswith(("_", "."))) == [
        "taxi_type=green", "taxi_type=yellow"]


def test_reloading_a_month_touches_only_its_partitions(spark, tables, scratch):
    table = f"{scratch}/landed"
    _land(spark, tables, table)
    before_rows = _multiset(landing.read_landed(spark, table))
    before = _files(table)
    y, g, _ = cleanup.read_sources(spark, tables)
    june = F.col("file_month") == "2022-06"
    landing.land_trips(landing.tag_for_landing(y.where(june), g.where(june)), table)
    after = _files(table)
    assert _multiset(landing.read_landed(spark, table)) == before_rows
    for path, mtime in before.items():
        if "month=6/" in path:
            assert path not in after
        else:
            assert after.get(path) == mtime
    assert any("month=6/" in p for p in after)


def test_reloading_a_month_removes_a_fleet_that_no_longer_delivers(spark, tables, scratch):
    table = f"{scratch}/landed"
    _land(spark, tables, table)
    before = _files(table)
    others = _multiset(landing.read_landed(spark, table).where("month <> 6 or taxi_type = 'yellow'"))
    y, g, _ = cleanup.read_sources(spark, tables)
    june = landing.tag_for_landing(y.where(F.col("file_month") == "2022-06"), g.limit(0))
    for _ in range(2):
        landing.land_trips(june, table, "2022-06")
        assert _multiset(landing.read_landed(spark, table)) == others
    after = _files(table)
    assert all(after.get(path) == mtime for path, mtime in before.items() if "month=6/" not in path)


def test_a_corrected_delivery_empties_pickup_months_it_no_longer_fills(spark, tables, scratch):
    table, raw = f"{scratch}/by_pickup", f"{scratch}/landed"
    _land(spark, tables, raw)
    incremental.merge_delivery(spark, raw, tables.zones, "2022-03", table)
    assert incremental.read_by_pickup_month(spark, table).where("pickup_month = '2022-02'").count() > 0
    # A made-up correction: the delivery without its late rows.
    y, g, _ = cleanup.read_sources(spark, tables)
    corrected = landing.tag_for_landing(
        y.where("file_month = '2022-03' and tpep_pickup_datetime >= '2022-03-01'"),
        g.where("file_month = '2022-03' and lpep_pickup_datetime >= '2022-03-01'"))
    landing.land_trips(corrected, raw, "2022-03")
    incremental.merge_delivery(spark, raw, tables.zones, "2022-03", table)
    merged = incremental.read_by_pickup_month(spark, table)
    assert merged.where("pickup_month < '2022-03'").count() == 0
    assert merged.count() == incremental.clean_month(spark, raw, tables.zones, "2022-03").count() > 0


def test_reading_and_cleaning_one_month_prune_partitions(spark, tables, landed):
    march = landing.read_landed_month(spark, landed, 2022, 3)
    cleaned = io.StringIO()
    with contextlib.redirect_stdout(cleaned):
        incremental.clean_month(spark, landed, tables.zones, "2022-03").explain("formatted")
    scans = [line for line in cleaned.getvalue().splitlines() if line.startswith("PartitionFilters")]
    assert len(scans) == 2 and all("= 2022)" in s and "= 3)" in s and "taxi_type" in s for s in scans)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        march.explain("formatted")
    pruning = [line for line in out.getvalue().splitlines() if line.startswith("PartitionFilters")]
    assert pruning and "(year#" in pruning[0] and "= 2022)" in pruning[0] and "= 3)" in pruning[0]
    y, g, _ = cleanup.read_sources(spark, tables)
    expected = (y.where(F.col("file_month") == "2022-03").count()
                + g.where(F.col("file_month") == "2022-03").count())
    assert march.count() == expected


def test_month_labels_are_validated():
    assert landing.parse_month("2022-03") == (2022, 3)
    for bad in ("2022-13", "22-03", "2022/03", "march"):
        with pytest.raises(ValueError):
            landing.parse_month(bad)


def test_incremental_run_restarts_where_it_stopped(spark, tables, landed, scratch):
    table = f"{scratch}/prepared"
    first = incremental.incremental_cleanup_by_month(spark, landed, tables.zones, table, months=["2022-01", "2022-02"])
    assert first == ["2022-01", "2022-02"]
    # A stop in the middle of March: some of its rows are written, the month is not recorded.
    partial = incremental.clean_month(spark, landed, tables.zones, "2022-03").limit(5)
    (partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("taxi_type", "file_month").parquet(table))
    rest = incremental.incremental_cleanup_by_month(spark, landed, tables.zones, table)
    assert rest[0] == "2022-03" and "2022-01" not in rest
    result = incremental.read_prepared_partitioned(spark, table)
    assert _multiset(result) == _multiset(cleanup.prepared_trips(spark, tables))
    ledger = spark.read.parquet(f"{table}_finished_months").collect()
    assert len(ledger) == len({r[0] for r in ledger})
    assert incremental.incremental_cleanup_by_month(spark, landed, tables.zones, table) == []


def test_late_rows_merge_into_their_pickup_month(spark, tables, landed, scratch):
    table = f"{scratch}/by_pickup"
    incremental.merge_late_trips_by_pickup_month(spark, landed, tables.zones, table)
    merged = incremental.read_by_pickup_month(spark, table)
    assert merged.where(F.col("pickup_month") != month_label(F.col("pickup_datetime"))).count() == 0
    late = merged.where(F.col("pickup_month") != F.col("file_month")).count()
    assert late > 0
    expected = _multiset(cleanup.prepared_trips(spark, tables))
    assert _multiset(incremental.read_prepared_partitioned(spark, table, ("pickup_month",))) == expected
    incremental.merge_delivery(spark, landed, tables.zones, "2022-02", table)
    assert _multiset(incremental.read_prepared_partitioned(spark, table, ("pickup_month",))) == expected


def test_file_groups_with_drifting_types_read_as_declared(spark, data_root, scratch):
    source = pq.read_table(f"{data_root}/sf0.001/yellow_trips.parquet")
    months = source.column("file_month").to_pylist()
    early = source.filter(pa.array([m <= "2022-06" for m in months]))
    late = source.filter(pa.array([m > "2022-06" for m in months]))
    narrow = early
    for name in ("VendorID", "PULocationID", "DOLocationID", "payment_type"):
        narrow = narrow.set_column(narrow.schema.get_field_index(name), name,
                                   narrow.column(name).cast(pa.int32()))
    narrow = narrow.set_column(narrow.schema.get_field_index("passenger_count"), "passenger_count",
                               narrow.column("passenger_count").cast(pa.int64()))
    os.makedirs(f"{scratch}/early")
    os.makedirs(f"{scratch}/late")
    pq.write_table(narrow, f"{scratch}/early/part.parquet")
    pq.write_table(late, f"{scratch}/late/part.parquet")
    both = read_trips(spark, [f"{scratch}/early", f"{scratch}/late"], YELLOW_SCHEMA)
    assert both.schema == YELLOW_SCHEMA
    assert _multiset(both) == _multiset(read_yellow_trips(spark, f"{data_root}/sf0.001/yellow_trips.parquet"))


def test_undeclarable_column_fails_before_reading(spark, data_root, scratch):
    # A made-up, deliberately broken file: its fare is stored as text.
    os.makedirs(f"{scratch}/bad")
    table = pq.read_table(f"{data_root}/sf0.001/yellow_trips.parquet")
    table = table.set_column(table.schema.get_field_index("fare_amount"), "fare_amount",
                             table.column("fare_amount").cast(pa.string()))
    pq.write_table(table, f"{scratch}/bad/part.parquet")
    with pytest.raises(SchemaDriftError, match="fare_amount"):
        read_trips(spark, [f"{scratch}/bad"], YELLOW_SCHEMA)


def test_the_cleanup_reads_drifting_files_and_refuses_a_missing_column(spark, data_root, tables, scratch):
    source = pq.read_table(f"{data_root}/sf0.001/yellow_trips.parquet")
    at = source.schema.get_field_index("passenger_count")
    whole = source.set_column(at, "passenger_count", source.column(at).cast(pa.int64()))
    half = source.num_rows // 2
    os.makedirs(f"{scratch}/yellow")
    pq.write_table(whole.slice(0, half), f"{scratch}/yellow/first.parquet")
    pq.write_table(source.slice(half), f"{scratch}/yellow/second.parquet")
    mixed = TripTables(f"{scratch}/yellow", tables.green, tables.zones)
    cleanup.trip_cleanup_job(spark, mixed, f"{scratch}/prepared")
    assert _multiset(spark.read.parquet(f"{scratch}/prepared")) == _multiset(cleanup.prepared_trips(spark, tables))
    pq.write_table(source.slice(0, 5).drop(["airport_fee"]), f"{scratch}/yellow/third.parquet")
    with pytest.raises(SchemaDriftError, match="airport_fee"):
        cleanup.trip_cleanup_job(spark, mixed, f"{scratch}/prepared")


def test_integers_beyond_a_double_are_refused(spark, scratch):
    # A made-up count that no double holds exactly.
    os.makedirs(f"{scratch}/large")
    pq.write_table(pa.table({"passenger_count": pa.array([1, None, 2**53 + 1], pa.int64())}), f"{scratch}/large/a.parquet")
    schema = T.StructType([YELLOW_SCHEMA["passenger_count"]])
    with pytest.raises(Exception, match="too large for a double"):
        read_trips(spark, f"{scratch}/large", schema).collect()


def test_cleanup_rerun_after_a_stop_leaves_one_complete_output(spark, tables, scratch):
    out = f"{scratch}/prepared"
    # Made up for the test: what a stopped run leaves behind, a stray part file and no commit marker.
    os.makedirs(out)
    cleanup.prepared_trips(spark, tables).limit(3).toPandas().to_parquet(f"{out}/part-stray.parquet")
    counts = cleanup.trip_cleanup_job(spark, tables, out)
    result = spark.read.parquet(out)
    assert result.count() == counts.prepared
    assert _multiset(result) == _multiset(cleanup.prepared_trips(spark, tables))
    assert not os.path.exists(f"{out}/part-stray.parquet")


def test_invariant_check_fails_on_a_broken_table(spark, tables):
    from tripweave.operators.audit import InvariantViolation, assert_invariants, prepared_trips_invariants

    good = cleanup.prepared_trips(spark, tables)
    _, _, zones = cleanup.read_sources(spark, tables)
    checks = prepared_trips_invariants(good, zones, cleanup.default_window())
    assert {r["check_name"]: r["violations"] for r in checks.collect()} == dict.fromkeys(
        [r["check_name"] for r in checks.collect()], 0)
    assert_invariants(checks)
    # One row damaged on purpose for the test: a negative fare and an unknown dropoff zone.
    broken = good.limit(1).withColumn("fare_amount", F.lit(-1.0)).withColumn("DOLocationID", F.lit(99999))
    bad = prepared_trips_invariants(good.unionByName(broken), zones, cleanup.default_window())
    counts = {r["check_name"]: r["violations"] for r in bad.collect()}
    assert counts["charge_negative_or_null"] == 1 and counts["dropoff_unmatched"] == 1
    with pytest.raises(InvariantViolation):
        assert_invariants(bad)
