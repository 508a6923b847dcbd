"""The stored table of current trips, fed with reports in any order."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest

from farelens.operators.reports import CONTENT_COLUMNS, REPORT_COLUMNS
from farelens.plans import reports
from farelens.streaming import trip_table
from tests.compare import assert_same_rows, spark_rows

SCHEMA = (
    "report_id long, trip_id long, sent_at timestamp_ntz, VendorID int, tpep_pickup_datetime timestamp_ntz, "
    "tpep_dropoff_datetime timestamp_ntz, passenger_count long, trip_distance double, RatecodeID long, "
    "PULocationID int, DOLocationID int, payment_type long, total_amount double"
)


def report(report_id: int, trip_id: int | None, sent: int, day: int, amount: float | None = 9.0) -> tuple:
    pickup = datetime(2024, 9, day, 12)
    return (
        report_id, trip_id, datetime(2024, 10, 1) + timedelta(seconds=sent), 1, pickup, pickup + timedelta(minutes=5),
        1, 2.0, 1, 10, 20, 1, amount,
    )


def files_of(base: str) -> dict[str, set[str]]:
    """Every pickup date with the files of its trips that the table has ever had."""
    found: dict[str, set[str]] = {}
    for folder, _, files in os.walk(f"{base}/trips"):
        if "pickup_date=" in folder:
            found.setdefault(folder.rsplit("=", 1)[1], set()).update(f"{folder}/{f}" for f in files)
    return found


@pytest.mark.parametrize("seed", range(3))
def test_order_grouping_and_repeats_make_no_difference(spark, scratch_dir, seed):
    draw = random.Random(seed)
    rows = [report(i, draw.choice([None, *range(12)]), draw.randrange(6), draw.randrange(1, 5), i / 4) for i in range(60)]
    whole = reports.current_records(spark.createDataFrame(rows, SCHEMA)).select(*REPORT_COLUMNS, *CONTENT_COLUMNS)
    sent = rows + draw.sample(rows, 15)
    draw.shuffle(sent)
    batch = 0
    while sent:
        some, sent = sent[: draw.randrange(1, 40)], sent[draw.randrange(1, 20) :]  # some are delivered twice
        for _ in range(draw.choice([1, 1, 2])):
            trip_table.merge_reports(spark.createDataFrame(some, SCHEMA), scratch_dir, batch)
        batch += 1
    trip_table.merge_reports(spark.createDataFrame(rows, SCHEMA), scratch_dir, batch)
    stored = trip_table.current_trips(spark, scratch_dir, whole.schema)
    assert stored.where("pickup_date != cast(tpep_pickup_datetime AS date)").isEmpty()
    assert_same_rows(spark_rows(stored.drop("pickup_date")), spark_rows(whole))


def test_only_changed_dates_are_written(spark, scratch_dir):
    def merge(batch: int, *rows: tuple) -> list[tuple]:
        trip_table.merge_reports(spark.createDataFrame(rows, SCHEMA), scratch_dir, batch)
        stored = trip_table.current_trips(spark, scratch_dir, spark.createDataFrame([], SCHEMA).schema)
        return sorted((r["report_id"], r["pickup_date"].day) for r in stored.collect())

    assert merge(0, report(1, 1, 0, 1), report(2, 2, 0, 2), report(3, 3, 0, 3)) == [(1, 1), (2, 2), (3, 3)]
    before = files_of(scratch_dir)
    assert merge(1, report(4, 2, 5, 3)) == [(1, 1), (3, 3), (4, 3)]  # the only trip of the second moves to the third
    after = files_of(scratch_dir)
    assert after["2024-09-01"] == before["2024-09-01"] and after["2024-09-03"] > before["2024-09-03"]
    assert merge(2, report(5, 2, 4, 1)) == [(1, 1), (3, 3), (4, 3)]  # sent earlier than what is stored
    assert files_of(scratch_dir) == after


def test_a_later_start_goes_on_with_new_files(spark, odd, scratch_dir):
    table, folder = spark.read.parquet(f"{odd}/trip_reports.parquet"), f"{scratch_dir}/reports"
    first = table["report_id"] % 3 == 0
    table.where(first).write.parquet(f"{folder}/trip_reports-1.parquet")
    reports.trip_corrections_merge(spark, folder, f"{scratch_dir}/table", max_files_per_trigger=1)
    table.where(~first).repartition(3).write.parquet(f"{folder}/trip_reports-2.parquet")
    merged = reports.trip_corrections_merge(spark, folder, f"{scratch_dir}/table", max_files_per_trigger=2)
    again = reports.trip_corrections_merge(spark, folder, f"{scratch_dir}/table")
    expected = spark_rows(reports.current_records(table).select(*REPORT_COLUMNS, *CONTENT_COLUMNS))
    assert_same_rows(spark_rows(merged.drop("pickup_date")), expected)
    assert_same_rows(spark_rows(again.drop("pickup_date")), expected)
