"""Laws that tie the queries together, and a property test of lookup-key parsing."""

import random

import pytest
from pyspark.sql import functions as F

from tripweave.functions.keys import zone_key
from tripweave.operators import audit, demand, reports, summaries
from tripweave.plans import cleanup
from tripweave.schemas import PREPARED_COLUMNS
from tripweave.sources.layout import TripTables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return TripTables.in_folder(f"{data_root}/{request.param}")


@pytest.mark.parametrize("report,column", [
    (reports.destination_fares, "num_trips"),
    (reports.route_popularity, "num_trips"),
    (summaries.borough_flow_matrix, "num_trips"),
    (demand.hourly_pickup_demand, "num_trips"),
    (reports.dropoff_zone_stats, "num_rows"),
])
def test_report_counts_add_up_to_the_prepared_rows(spark, tables, report, column):
    prepared = cleanup.prepared_trips(spark, tables)
    assert report(prepared).agg(F.sum(column)).first()[0] == prepared.count()


def test_every_raw_row_is_quarantined_once_or_kept(spark, tables):
    yellow, green, zones = cleanup.read_sources(spark, tables)
    labelled = audit.label_rejections(yellow, green, zones, cleanup.default_window())
    rejected = audit.rejected_trips(labelled).count()
    kept = labelled.where(F.col("reason").isNull()).count()
    assert rejected + kept == yellow.count() + green.count()
    both = cleanup.prepare_trips(yellow, green, zones, cleanup.default_window())
    assert both.select(*[c for c in both.columns if not c.startswith(("pickup_b", "pickup_z", "pickup_s",
                                                                      "dropoff_b", "dropoff_z", "dropoff_s"))]
                       ).distinct().count() <= kept


def test_an_empty_window_writes_an_empty_table(spark, tables, scratch):
    counts = cleanup.trip_cleanup_job(spark, tables, f"{scratch}/prepared", "2030-01-01", "2030-01-02")
    back = spark.read.parquet(f"{scratch}/prepared")
    assert counts.prepared == 0 and back.count() == 0
    assert back.columns == PREPARED_COLUMNS


def _python_key(text):
    if text is None:
        return None
    trimmed = text.strip(" ")
    body = trimmed[1:] if trimmed[:1] in "+-" else trimmed
    if not body or not all(ch in "0123456789" for ch in body):
        return None
    value = int(trimmed)
    return value if -(2 ** 63) <= value < 2 ** 63 else None


def test_key_parsing_matches_a_plain_reading(spark):
    rng = random.Random(7)
    alphabet = ["0", "1", "2", "9", " ", "+", "-", ".", "x", "\t", "e"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(2000)]
    texts += [None, "", " ", "045", " 12 ", "1.0", "9223372036854775807", "9223372036854775808", "-0"]
    df = spark.createDataFrame([(t,) for t in texts], "k string")
    got = [r[0] for r in df.select(zone_key(F.col("k"))).collect()]
    assert got == [_python_key(t) for t in texts]


def test_dedupe_before_the_joins_equals_dedupe_after(spark, tables):
    from collections import Counter

    yellow, green, zones = cleanup.read_sources(spark, tables)
    early = cleanup.distinct_prepared_trips(yellow, green, zones, cleanup.default_window())
    late = audit.dedupe_trips(cleanup.prepare_trips(yellow, green, zones, cleanup.default_window()))
    assert Counter(tuple(r) for r in early.collect()) == Counter(tuple(r) for r in late.collect())


def test_grouping_sets_match_the_separate_reports(spark, tables):
    from tests.compare import assert_same_rows, spark_rows

    prepared = cleanup.prepared_trips(spark, tables)
    groups = reports.report_groups(prepared)
    assert_same_rows(spark_rows(reports.route_popularity_from_groups(groups)),
                     spark_rows(reports.route_popularity(prepared)))
    assert_same_rows(spark_rows(reports.dropoff_stats_from_groups(groups)),
                     spark_rows(reports.dropoff_zone_stats(prepared)))
