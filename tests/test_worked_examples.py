"""Jobs on a handful of made-up trips whose results can be worked out by hand."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.plans import  zone_hours
from farelens.plans.side_files import TRIPS_LAYOUT, WEATHER_LAYOUT, ZONES_LAYOUT

# Vendor, pickup, minutes, passengers, miles, pickup and drop-off zone, payment type, amount.
TRIPS = [
    (1, "2024-09-01 10:05", 30, 1, 10.0, 1, 2, 1, 20.0),  # Sunday
    (1, "2024-09-01 10:55", 10, 2, 2.0, 1, 2, 1, 10.0),
    (2, "2024-09-02 08:00", 1, 1, 2.0, 2, 1, 2, 30.0),  # Monday, a holiday, at 120 mph
    (2, "2024-09-03 08:00", 60, 1, 70.0, 9, 1, 2, 40.0),  # Tuesday, zone 9 is in no lookup
    (2, "2024-09-03 09:00", -5, 1, 1.0, 1, 1, 2, -8.0),  # a refund that ends before it starts
    (1, "2024-09-03 09:00", 0, 0, 0.0, 1, 1, None, -9.0),
]


@pytest.fixture(scope="module")
def folder(spark):
    folder = tempfile.mkdtemp(prefix="farelens-run-")
    rows = [
        (vendor, datetime.fromisoformat(at), minutes, people, miles, 1, start, end, payment, amount)
        for vendor, at, minutes, people, miles, start, end, payment, amount in TRIPS
    ]
    trips = spark.createDataFrame(
        rows,
        "VendorID int, tpep_pickup_datetime timestamp_ntz, minutes int, passenger_count bigint, trip_distance double,"
        "RatecodeID bigint, PULocationID int, DOLocationID int, payment_type bigint, total_amount double",
    ).withColumn("tpep_dropoff_datetime", F.expr("tpep_pickup_datetime + make_dt_interval(0, 0, minutes)"))
    layout = T.StructType.fromDDL(TRIPS_LAYOUT)
    known = [F.col(f.name) if f.name in trips.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in layout]
    tables = {
        "trips": trips.select(*known),
        "zones": spark.createDataFrame([(1, "Queens", "A", "x"), (2, None, "B", None), (3, "Bronx", "C", "x")], ZONES_LAYOUT),
        "weather": spark.createDataFrame(
            [(date(2024, 9, 1), "s", 80.0, 60.0, 5.0, " 0.5Ê"), (date(2024, 9, 2), "s", 80.0, 60.0, 5.0, "T")], WEATHER_LAYOUT
        ),
        "holidays": spark.createDataFrame(
            [(date(2024, 9, 2), "Labor Day"), (date(2024, 9, 2), "Another")], "holiday_date date, holiday_name string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


SUNDAY, MONDAY, TUESDAY = date(2024, 9, 1), date(2024, 9, 2), date(2024, 9, 3)


def test_history_looks_back_only(spark, folder):
    rows = zone_hours.zone_hour_history_features(spark, folder).where("PULocationID = '1'")
    found = {(r.transaction_date, r.transaction_hour): tuple(r)[3:] for r in rows.collect()}
    assert len(found) == 720
    assert found[SUNDAY, 10] == (2, 15.0, None, None, 0, None)
    assert found[SUNDAY, 11] == (0, None, None, None, 2, 15.0)
    assert found[MONDAY, 10] == (0, None, 2, None, 2, 15.0)
    assert found[MONDAY, 11] == (0, None, 0, None, 0, None)
    assert found[date(2024, 9, 8), 10] == (0, None, 0, 2, 0, None)
