"""Cab movement, unusual hours, forecasts and single fares on worked examples and held-out trips."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelens.plans import demand, movement, reports, zone_hours

START = datetime(2024, 9, 1)
REPORTED = """
    report_id long, trip_id long, VendorID int, PULocationID int, DOLocationID int,
    tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, total_amount double
"""


def stored_trips(spark, folder: str, trips: list[tuple[int, int, datetime, datetime]]) -> str:
    """Valid trips from the first zone to the second at these times."""
    rows = [(a, b, 1, 1.0, 1, pickup, dropoff, 1, 10.0) for pickup, dropoff, a, b in trips]
    names = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count long, trip_distance double, "
    names += "RatecodeID long, PULocationID int, DOLocationID int, payment_type long, total_amount double"
    spark.createDataFrame(rows, names).write.parquet(f"{folder}/trips.parquet")
    return folder


def test_flow_rank_equals_a_dense_solution(spark):
    random = np.random.default_rng(1)
    flows = [(int(a), int(b), int(n)) for a, b, n in random.integers(1, [14, 20, 50], (60, 3))]  # zones 14 to 19 only receive
    flows = list({(a, b): (a, b, n) for a, b, n in flows}.values())
    zones = sorted({z for a, b, _ in flows for z in (a, b)})
    share = np.zeros((len(zones),) * 2)
    for a, b, n in flows:
        share[zones.index(a), zones.index(b)] = n
    starting = share.sum(1, keepdims=True)
    share = np.where(starting > 0, share / np.maximum(starting, 1), 1 / len(zones))
    exact = np.linalg.solve(np.eye(len(zones)) - 0.85 * share.T, np.full(len(zones), 0.15 / len(zones)))
    table = spark.createDataFrame(flows, "source int, target int, trips long")
    ranks = {row["zone"]: row["rank"] for row in movement.flow_rank(table).collect()}
    assert [ranks[z] for z in zones] == pytest.approx(exact.tolist(), rel=1e-6)
    assert sum(ranks.values()) == pytest.approx(1) and min(ranks.values()) >= 0.15 / len(zones)
    assert movement.flow_rank(table.limit(0)).count() == 0
    with pytest.raises(RuntimeError, match="still change"):
        movement.flow_rank(table, precision=1e-300, most_steps=8)


def test_trips_past_midnight_and_over_the_ends_of_the_month(spark, scratch_dir):
    night = datetime(2024, 9, 10, 23, 59, 30)
    trips = [
        (1, 2, START - timedelta(minutes=2), START + timedelta(seconds=1)),
        (1, 2, night, night + timedelta(minutes=2)),
        (1, 2, night, night + timedelta(seconds=20)),
        (1, 2, datetime(2024, 9, 30, 23, 59), datetime(2024, 10, 1, 5)),
        (1, 2, night, night - timedelta(hours=1)),
    ]
    found = movement.trips_under_way(spark, stored_trips(spark, scratch_dir, trips))
    busy = {row["minute"] for row in found.where("trips_under_way = 1").collect()}
    assert busy == {START, datetime(2024, 9, 11), datetime(2024, 9, 11, 0, 1), datetime(2024, 9, 30, 23, 59)}
    assert found.count() == 43_200 and found.agg(F.sum("trips_under_way")).first()[0] == 4


def test_next_pickup_may_be_at_once_or_days_later(spark, scratch_dir):
    def at(hours: float) -> datetime:
        return START + timedelta(hours=hours)

    trips = [(1, 2, at(0), at(1)), (2, 3, at(1), at(2)), (4, 2, at(1.5), at(3.5)), (2, 2, at(75.5), at(76))]
    found = {tuple(row)[:2]: tuple(row)[2:] for row in movement.next_pickup_waits(spark, stored_trips(spark, scratch_dir, trips)).collect()}
    assert found == {("2", 1): (1, 0, 0.0), ("3", 2): (1, 1, None), ("2", 3): (1, 0, 72 * 60.0), ("2", 4): (1, 1, None)}


def test_a_surge_is_unusual_and_a_steady_zone_never(spark, scratch_dir):
    hours = [START + timedelta(hours=h) for h in range(720)]
    trips = [(zone, 9, hour, hour + timedelta(minutes=9)) for hour in hours for zone in (1, 2, 2)]
    trips += [(2, 9, hours[300] + timedelta(minutes=m), hours[301]) for m in range(30)]
    found = demand.unusual_zone_hours(spark, stored_trips(spark, scratch_dir, trips))
    unusual = found.where("unusual").collect()
    assert [tuple(row) for row in unusual] == [("2", hours[300].date(), 12, 32, 2.0, 0.0, True)]
    assert found.agg(F.sum("trip_count")).first()[0] == len(trips)


def rmse(table, prediction: str, actual: str) -> float:
    return table.agg(F.sqrt(F.avg((F.expr(prediction) - F.expr(actual)) ** 2))).first()[0]


def test_forecast_beats_last_week_and_the_zone_mean(spark, sf001):
    forecast = demand.zone_demand_forecast(spark, sf001).withColumn("day", F.dayofmonth("transaction_date"))
    counts = zone_hours.zone_hour_history_features(spark, sf001).withColumn("day", F.dayofmonth("transaction_date"))
    week = counts.where("day BETWEEN 15 AND 21").select("PULocationID", "transaction_hour", (F.col("day") % 7).alias("d"), F.col("trip_count").alias("week"))
    mean = counts.where("day < 22").groupBy("PULocationID").agg(F.avg("trip_count").alias("mean"))
    joined = forecast.withColumn("d", F.col("day") % 7).join(week, ["PULocationID", "transaction_hour", "d"]).join(mean, "PULocationID")
    assert joined.count() == forecast.count() > 0 and forecast.where("forecast IS NULL OR forecast < 0").isEmpty()
    assert rmse(joined, "forecast", "trip_count") < min(rmse(joined, c, "trip_count") for c in ("week", "mean"))


def test_forecast_ignores_what_comes_after(spark, scratch_dir):
    trips = [(1 + h % 3, 9, START + timedelta(hours=h), START + timedelta(hours=h, minutes=5)) for h in range(720)]
    later = [(zone, 9, pickup, dropoff) for zone, _, pickup, dropoff in trips if pickup.day > 21] * 5 + [(7, 9, START + timedelta(days=25), START + timedelta(days=26))]
    plain, busy = (stored_trips(spark, f"{scratch_dir}/{name}", t) for name, t in (("plain", trips), ("busy", trips + later)))
    keys = ["PULocationID", "transaction_date", "transaction_hour", "forecast"]
    one, other = (sorted(map(tuple, demand.zone_demand_forecast(spark, folder).select(keys).collect())) for folder in (plain, busy))
    assert one == other and len(one) == 3 * 216


def test_pairs_at_the_limits_are_found_once(spark):
    random = np.random.default_rng(4)
    rows = [
        (i, None, 1, 1, int(z), START + timedelta(seconds=int(a)), START + timedelta(minutes=9, seconds=int(b)), float(c) / 2)
        for i, (z, a, b, c) in enumerate(random.integers(0, [2, 400, 400, 9], (400, 4)).tolist())
    ]
    rows += [(400, 1, 1, 1, 1, START, None, 1.0), (401, 2, 1, 1, 1, START, START, float("nan")), (402, 2, None, 1, 1, START, START, 1.0)]
    expected = {
        (x[0], y[0]) for x in rows[:400] for y in rows[:400]
        if x[0] < y[0] and x[4] == y[4] and abs(x[7] - y[7]) <= 1
        and max(abs((x[k] - y[k]).total_seconds()) for k in (5, 6)) <= 60
    }
    found = [(r["report_id"], r["other_report_id"]) for r in reports.similar_pairs(spark.createDataFrame(rows, REPORTED)).collect()]
    assert len(found) == len(expected) > 100 and set(found) == expected


def test_pairs_with_missing_or_equal_report_ids(spark):
    ids = [1, 1, None, None, 2]
    rows = [(i, k, 1, 1, 1, START + timedelta(seconds=s), START, 1.0) for s in (10, 65) for k, i in enumerate(ids, s)]
    expected = set()
    for a, b in ((a, b) for a in rows for b in rows):
        if a[5].minute < b[5].minute or (a[5].minute == b[5].minute and None not in (a[0], b[0]) and a[0] < b[0]):
            swapped = None not in (a[0], b[0]) and a[0] > b[0]
            expected.add((*b[:2], *a[:2]) if swapped else (*a[:2], *b[:2]))
    found = [tuple(r) for r in reports.similar_pairs(spark.createDataFrame(rows, REPORTED)).collect()]
    assert len(found) == len(expected) == 29 and set(found) == expected


def test_pairs_are_sought_in_one_shuffle_of_the_trips(spark, capsys):
    rows = [(i, None, 1, 1, 1, START + timedelta(minutes=i), START + timedelta(minutes=i), 1.0) for i in range(1000)]
    pairs = reports.similar_pairs(spark.createDataFrame(rows, REPORTED))
    assert len(pairs.collect()) == 999
    pairs.explain()
    assert "ReusedExchange" in capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_schema_check_can_stop_the_run(spark, scratch_dir):
    from farelens.plans import loading
    from farelens.sources.schema_check import TripSchemaError

    spark.range(3).write.parquet(f"{scratch_dir}/trips.parquet")
    assert loading.trip_schema_check(spark, scratch_dir, stop=False).where("present").count() == 0
    for job in (loading.trip_schema_check, loading.trip_table_shape, loading.trip_row_ids, loading.trip_preview):
        with pytest.raises(TripSchemaError):
            job(spark, scratch_dir)


def test_next_pickups_are_not_sought_anew_for_every_drop_off(spark, scratch_dir, capsys):
    trips = stored_trips(spark, scratch_dir, [(1, 2, START, START + timedelta(hours=1))])
    movement.next_pickup_waits(spark, trips).explain()
    frames = capsys.readouterr().out.lower()
    assert "unboundedpreceding" in frames and "unboundedfollowing" not in frames
