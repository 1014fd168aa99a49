"""Readers: the zone lookup as CSV text and trip files spread over nested folders."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from tripweave.operators.enrich import zone_dimension
from tripweave.sources.trips import read_yellow_trips
from tripweave.sources.zones import read_zone_lookup


def test_csv_lookup_keeps_text_and_reads_empty_fields_as_null(spark, scratch):
    # A made-up lookup file in the hand-kept layout.
    path = f"{scratch}/taxi_zone_lookup.csv"
    with open(path, "w") as fh:
        fh.write('"LocationID","Borough","Zone","service_zone"\n')
        fh.write('1,"Northgate","Alpha","Core Zone"\n')
        fh.write('" 12 ","Riverside","Beta ","N/A"\n')
        fh.write('045,"Northgate",,"Outer Zone"\n')
        fh.write('x,"Lakeshore","Gamma",""\n')
    rows = {r["LocationID"]: r for r in read_zone_lookup(spark, path).collect()}
    assert set(rows) == {"1", " 12 ", "045", "x"}
    assert rows[" 12 "]["Zone"] == "Beta " and rows[" 12 "]["service_zone"] == "N/A"
    assert rows["045"]["Zone"] is None
    keys = sorted(r["zone_key"] for r in zone_dimension(read_zone_lookup(spark, path)).collect())
    assert keys == [1, 12, 45]


def test_trip_files_in_year_folders_are_read_recursively(spark, data_root, scratch):
    table = pq.read_table(f"{data_root}/sf0.001/yellow_trips.parquet")
    months = table.column("file_month").to_pylist()
    for month in ("2022-01", "2022-02"):
        folder = f"{scratch}/yellow/2022"
        os.makedirs(folder, exist_ok=True)
        pq.write_table(table.filter(pa.array([m == month for m in months])), f"{folder}/{month}.parquet")
    got = read_yellow_trips(spark, f"{scratch}/yellow", recursive=True)
    assert got.count() == sum(1 for m in months if m in ("2022-01", "2022-02"))
    assert got.schema == read_yellow_trips(spark, f"{data_root}/sf0.001/yellow_trips.parquet").schema


def test_other_files_in_a_trip_folder_are_ignored(spark, data_root, scratch):
    folder = f"{scratch}/yellow"
    os.makedirs(folder)
    table = pq.read_table(f"{data_root}/sf0.001/yellow_trips.parquet")
    pq.write_table(table, f"{folder}/2022.parquet")
    # A made-up note that sits beside the trip files.
    with open(f"{folder}/notes.txt", "w") as fh:
        fh.write("delivered by the fleet operator\n")
    assert read_yellow_trips(spark, folder).count() == table.num_rows


def test_command_line_runs_both_jobs(spark, data_root, scratch, capsys):
    import json

    from tripweave.__main__ import main

    base = f"{data_root}/sf0.001"
    assert main(["cleanup", "--yellow", f"{base}/yellow_trips.parquet", "--green", f"{base}/green_trips.parquet",
                 "--zones", f"{base}/taxi_zones.parquet", "--output", f"{scratch}/prepared"]) == 0
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert main(["analysis", "--prepared", f"{scratch}/prepared", "--reports", f"{scratch}/reports"]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"input_rows": counts["prepared"]}
    assert sorted(os.listdir(f"{scratch}/reports")) == ["fares", "input_rows", "routes", "tips"]


def test_run_folders_are_new_and_under_the_checkpoint_folder(spark):
    from tripweave.workspace import checkpoint_root, new_run_dir

    root = checkpoint_root(spark)
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second and first.startswith(root) and second.startswith(root)


def test_a_group_missing_a_declared_column_fails_before_reading(spark, data_root, scratch):
    import pytest

    from tripweave.schemas import YELLOW_SCHEMA
    from tripweave.sources.trips import SchemaDriftError, read_trips

    table = pq.read_table(f"{data_root}/sf0.001/yellow_trips.parquet").drop(["airport_fee"])
    os.makedirs(f"{scratch}/group")
    pq.write_table(table, f"{scratch}/group/part.parquet")
    with pytest.raises(SchemaDriftError, match="airport_fee missing"):
        read_trips(spark, [f"{scratch}/group"], YELLOW_SCHEMA)


def test_a_green_feed_without_its_fee_column_is_rejected(spark, data_root):
    import pytest

    from tripweave.operators.conform import GREEN, conform
    from tripweave.sources.trips import read_green_trips

    raw = read_green_trips(spark, f"{data_root}/sf0.001/green_trips.parquet").drop("ehail_fee")
    with pytest.raises(ValueError, match="ehail_fee"):
        conform(raw, GREEN)
