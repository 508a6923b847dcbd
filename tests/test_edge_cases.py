"""Literal edge cases of the operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import types as T

from farelens.operators import aggregates, cleaning, enrichment, profiling

NAN = float("nan")

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("extra_tag", T.StringType()),
    ]
)


def trip(pickup, amount=20.0, passengers=1, distance=2.5, rate=1, zone=161, tag="x"):
    return (pickup, pickup + dt.timedelta(minutes=9), passengers, distance, rate, zone, 7, 1, amount, tag)


SEPT = dt.datetime(2024, 9, 10, 8, 30)


def test_open_range_keeps_only_strictly_inside(spark):
    df = spark.createDataFrame([(x,) for x in [-5.0, 0.0, 0.01, 349.99, 350.0, 1000.0, NAN, None]], "a double")
    kept = sorted(r.a for r in cleaning.filter_open_range(df, "a").collect())
    assert kept == [0.01, 349.99]


def test_null_counts_ignore_nan_and_drop_removes_both(spark):
    df = spark.createDataFrame([(1.0,), (NAN,), (None,)], "a double")
    assert profiling.null_counts(df).first()["a"] == 1
    assert cleaning.drop_incomplete(df).count() == 1


def test_clean_trips_drops_missing_rate_code_but_not_missing_extra_column(spark):
    rows = [trip(SEPT), trip(SEPT, rate=None), trip(SEPT, tag=None)]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    clean = cleaning.clean_trips(df)
    assert clean.count() == 2
    assert "extra_tag" not in clean.columns
    assert dict(clean.dtypes)["PULocationID"] == "string"
    assert clean.first()["PULocationID"] == "161"


def test_month_filter_is_half_open(spark):
    first = dt.datetime(2024, 9, 1, 0, 0, 0)
    last = dt.datetime(2024, 9, 30, 23, 59, 59, 999999)
    nxt = dt.datetime(2024, 10, 1, 0, 0, 0)
    before = dt.datetime(2024, 8, 31, 23, 59, 59, 999999)
    df = spark.createDataFrame([trip(t) for t in (first, last, nxt, before)], TRIP_SCHEMA)
    kept = sorted(r.tpep_pickup_datetime for r in cleaning.filter_month(df).collect())
    assert kept == [first, last]


def test_passenger_rule_drops_zero_and_null(spark):
    df = spark.createDataFrame([trip(SEPT, passengers=p) for p in (0, 1, 9, None)], TRIP_SCHEMA)
    assert sorted(r.passenger_count for r in cleaning.clean_trips(df).collect()) == [1, 9]


def test_nan_distance_makes_a_trip_incomplete(spark):
    df = spark.createDataFrame([trip(SEPT, distance=NAN), trip(SEPT)], TRIP_SCHEMA)
    assert cleaning.clean_trips(df).count() == 1


def test_histogram_closes_the_last_bin(spark):
    df = spark.createDataFrame([(float(x),) for x in (0, 1, 2, 3, 4)] + [(None,)], "v double")
    hist = profiling.numeric_histograms(df, ["v"], bins=4).orderBy("bin").collect()
    assert [r.n for r in hist] == [1, 1, 1, 2]
    assert [r.bin_lo for r in hist] == [0.0, 1.0, 2.0, 3.0]
    assert hist[-1].bin_hi == 4.0


def test_histogram_widens_a_constant_column(spark):
    df = spark.createDataFrame([(7.0,), (7.0,)], "v double")
    hist = profiling.numeric_histograms(df, ["v"], bins=4).orderBy("bin").collect()
    assert [r.n for r in hist] == [0, 0, 2, 0]
    assert hist[0].bin_lo == 6.5 and hist[-1].bin_hi == 7.5


def test_histogram_of_an_all_missing_column_is_empty(spark):
    df = spark.createDataFrame([(None,), (NAN,)], "v double")
    assert profiling.numeric_histograms(df, ["v"], bins=4).count() == 0


def test_join_of_aggregates_drops_null_key_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 5.0)], "k string, v double")
    means = aggregates.group_means(df, ["k"], ["v"])
    counts = aggregates.group_counts(df, ["k"])
    joined = aggregates.join_aggregates(means, counts, ["k"]).collect()
    assert [(r.k, r.mean_v, r.count_of_transactions) for r in joined] == [("a", 2.0, 2)]


def test_repeated_dimension_key_is_rejected(spark):
    zones = spark.createDataFrame([(1, "Queens", "A"), (1, "Bronx", "B")], "LocationID int, Borough string, Zone string")
    facts = spark.createDataFrame([(1,)], "PULocationID int")
    with pytest.raises(enrichment.DimensionKeyError):
        enrichment.join_zones(facts, zones)


def test_null_dimension_key_is_rejected(spark):
    weather = spark.createDataFrame(
        [(None, 0.0, "sunny"), (dt.date(2024, 9, 1), 0.0, "sunny")],
        "obs_date date, Precipitation float, Weather_Type string",
    )
    facts = spark.createDataFrame([(dt.date(2024, 9, 1),)], "transaction_date date")
    with pytest.raises(enrichment.DimensionKeyError):
        enrichment.join_weather(facts, weather)


def test_left_join_keeps_unmatched_zone(spark):
    zones = spark.createDataFrame([(1, "Queens"), (2, None), (3, "Unknown")], "LocationID int, Borough string")
    facts = spark.createDataFrame([(1,), (2,), (3,), (110,)], "PULocationID int")
    got = {r.PULocationID: r.Borough for r in enrichment.join_zones(facts, zones).collect()}
    assert got == {1: "Queens", 2: None, 3: "Unknown", 110: None}


def test_calendar_flags_literal_week(spark):
    # The first week of September 2024 plus a missing date; 2 September is a holiday.
    dates = [dt.date(2024, 9, d) for d in range(1, 8)] + [None]
    df = spark.createDataFrame([(d,) for d in dates], "transaction_date date")
    holidays = spark.createDataFrame(
        [(dt.date(2024, 9, 2), "Labor Day"), (dt.date(2024, 9, 2), "Other name")], "holiday_date date, holiday_name string"
    )
    got = {
        r.transaction_date: (r.transaction_week_day, r.weekend, r.is_holiday)
        for r in enrichment.calendar_flags(df, holidays).collect()
    }
    assert got == {
        dt.date(2024, 9, 1): (6, True, False),
        dt.date(2024, 9, 2): (0, False, True),
        dt.date(2024, 9, 3): (1, False, False),
        dt.date(2024, 9, 4): (2, False, False),
        dt.date(2024, 9, 5): (3, False, False),
        dt.date(2024, 9, 6): (4, False, False),
        dt.date(2024, 9, 7): (5, True, False),
        None: (None, False, False),
    }


def test_weather_cleaning_literal_cases(spark):
    # Made-up precipitation texts, with stray characters like those of a mis-decoded Latin-1 sheet.
    raw = [
        "0.00", "T", "NaN", "", None, "0.05", "-0.2", "Â 0.03", "0.1", "0.42Ê", " 1.25 ",
        " 0.07 ", "M", "\t0.3",
    ]
    rows = [(dt.date(2024, 9, 1) + dt.timedelta(days=i), "WX ", 1.0, 0.0, 1.0, p) for i, p in enumerate(raw)]
    weather = spark.createDataFrame(
        rows, "obs_date date, station string, max_temp double, min_temp double, avg_wind double, Precipitation string"
    )
    out = enrichment.clean_weather(weather).orderBy("obs_date").collect()
    got = [(None if r.Precipitation is None else round(r.Precipitation, 4), r.Weather_Type) for r in out]
    assert got[:12] == [
        (0.0, "sunny"), (0.0, "sunny"), (0.0, "sunny"), (0.0, "sunny"), (0.0, "sunny"),
        (0.05, "cloudy"), (-0.2, "cloudy"), (0.03, "cloudy"), (0.1, "rainy"), (0.42, "rainy"),
        (1.25, "rainy"), (0.07, "cloudy"),
    ]
    assert got[12] == (0.0, "sunny")
    assert all(r.station == "WX" for r in out)
    assert [f.name for f in enrichment.clean_weather(weather).schema.fields][-2:] == ["Precipitation", "Weather_Type"]
    assert dict(enrichment.clean_weather(weather).dtypes)["Precipitation"] == "float"


def test_weather_parse_failures_list_non_numbers(spark):
    # Made-up precipitation texts, including values that parse.
    rows = [(dt.date(2024, 9, i + 1), p) for i, p in enumerate(["0.5", "T", "NaN", None, " ", "-0.2", "0.1Ê"])]
    weather = spark.createDataFrame(rows, "obs_date date, Precipitation string")
    got = {r.raw_precipitation: r.cleaned_text for r in enrichment.weather_parse_failures(weather).collect()}
    assert got == {"T": "T", "NaN": "NaN", None: None, " ": ""}


def test_amount_classes_partition_every_value(spark):
    from farelens.functions.predicates import amount_classes

    values = [-1.0, 0.0, 0.5, 349.99, 350.0, 350.01, 1000.5, NAN, None]
    df = spark.createDataFrame([(v,) for v in values], "total_amount double")
    flags = df.select(*[c.cast("int").alias(n) for n, c in amount_classes("total_amount").items()]).collect()
    assert all(sum(r) == 1 for r in flags)


def test_outlier_classes(spark):
    from farelens.functions.predicates import outlier_class

    values = [-1.0, 0.0, 20.0, 350.0, 350.01, 1000.0, 1000.01, NAN, None]
    df = spark.createDataFrame([(v,) for v in values], "a double")
    got = [r.k for r in df.select(outlier_class("a").alias("k")).collect()]
    assert got == ["negative", "zero", None, "exactly_350", "above_350", "above_350", "above_1000", "missing", "missing"]


def test_position_profile_buckets_by_time(spark):
    base = dt.datetime(2024, 9, 1)
    rows = [(base + dt.timedelta(hours=h), float(h)) for h in (0, 1, 50, 99, 100)]
    df = spark.createDataFrame(rows, "t timestamp_ntz, v double")
    prof = {r.bucket: (r.trip_count, r.min_v, r.max_v) for r in profiling.position_profile(df, "v", "t").collect()}
    assert prof == {0: (1, 0.0, 0.0), 1: (1, 1.0, 1.0), 50: (1, 50.0, 50.0), 99: (2, 99.0, 100.0)}


def test_position_profile_single_instant_is_one_bucket(spark):
    t = dt.datetime(2024, 9, 1, 12)
    df = spark.createDataFrame([(t, 1.0), (t, 3.0)], "t timestamp_ntz, v double")
    rows = profiling.position_profile(df, "v", "t").collect()
    assert [(r.bucket, r.trip_count, r.mean_v) for r in rows] == [(0, 2, 2.0)]


def test_table_shape(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a")], "A int, b string")
    row = profiling.table_shape(df).first()
    assert (row.row_count, row.column_count, row.column_names) == (2, 2, ["A", "b"])


def test_duplicates_treat_null_and_nan_as_equal(spark):
    rows = [(1, None, NAN), (1, None, NAN), (1, None, 2.0), (2, "a", 1.0), (2, "a", 1.0), (2, "a", 1.0)]
    df = spark.createDataFrame(rows, "a int, b string, c double")
    got = sorted((r.a, r.copies) for r in profiling.duplicate_rows(df).collect())
    assert got == [(1, 2), (2, 3)]


def test_only_rows_with_a_repeated_hash_are_compared_in_full(spark, capsys):
    df = spark.createDataFrame([(1, None), (None, 1), (2, 2), (2, 2)], "a int, b int")  # the first two share a hash
    found = profiling.duplicate_rows(df)
    assert [tuple(row) for row in found.collect()] == [(2, 2, 2)]
    found.explain()
    assert "LeftSemi" in capsys.readouterr().out


def test_preview_orders_nulls_first_and_nan_last(spark):
    df = spark.createDataFrame([(NAN,), (1.0,), (None,), (-2.0,)], "a double")
    got = [r.a for r in profiling.preview(df, 3, order_by=["a"]).collect()]
    assert got[0] is None and got[1:] == [-2.0, 1.0]
    last = profiling.preview(df, 4, order_by=["a"]).collect()[-1].a
    assert math.isnan(last)


def test_cast_categorical_rejects_fractional_ids(spark):
    df = spark.createDataFrame([(1.0,)], "PULocationID double")
    with pytest.raises(TypeError):
        cleaning.cast_categorical(df, ["PULocationID"])


def test_empty_input_gives_empty_results(spark):
    df = spark.createDataFrame([], TRIP_SCHEMA)
    assert cleaning.clean_trips(df).count() == 0
    assert aggregates.zone_hour_stats(cleaning.valid_trips(df)).count() == 0
    assert profiling.position_profile(df, "total_amount", "tpep_pickup_datetime").count() == 0
    assert profiling.amount_audit(df).first()["trips_total"] == 0


def test_date_parts_are_wall_clock(spark):
    spark_tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.datetime(2024, 9, 30, 23, 30),)], "t timestamp_ntz")
        row = cleaning.add_date_parts(df, "t").first()
        assert (row.transaction_date, row.transaction_day, row.transaction_hour) == (dt.date(2024, 9, 30), 30, 23)
    finally:
        spark.conf.set("spark.sql.session.timeZone", spark_tz)


def test_value_counts_keep_null_group(spark):
    df = spark.createDataFrame([(1,), (None,), (None,)], "p long")
    got = {r.p: r["count"] for r in profiling.value_counts(df, "p").collect()}
    assert got == {1: 1, None: 2}


def test_select_by_type_skips_small_integers_and_decimals(spark):
    df = spark.createDataFrame([], "a int, b bigint, c float, d double, e smallint, f decimal(10,2), g string")
    assert cleaning.select_by_type(df, "numeric").columns == ["a", "b", "c", "d"]
    assert cleaning.select_by_type(df, "string").columns == ["g"]


def test_column_summary_excludes_nan_from_min_max_mean(spark):
    df = spark.createDataFrame([(1.0, 1), (NAN, None), (3.0, 5), (None, 2)], "x double, y int")
    got = {r.column_name: r for r in profiling.column_summary(df, ["x", "y"]).collect()}
    x, y = got["x"], got["y"]
    assert (x.null_count, x.nan_count, x.non_missing, x.min_value, x.max_value, x.mean_value) == (1, 1, 2, 1.0, 3.0, 2.0)
    assert (y.null_count, y.nan_count, y.non_missing, y.min_value, y.max_value) == (1, 0, 3, 1.0, 5.0)


def test_zone_hour_stats_means(spark):
    rows = [trip(SEPT, amount=10.0, distance=1.0), trip(SEPT, amount=20.0, distance=3.0), trip(SEPT, amount=400.0)]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    row = aggregates.zone_hour_stats(cleaning.valid_trips(df)).first()
    assert (row.PULocationID, row.mean_trip_distance, row.mean_total_amount, row.count_of_transactions) == (
        "161", 2.0, 15.0, 2,
    )
    assert (row.transaction_month, row.transaction_day, row.transaction_hour) == (9, 10, 8)


def test_single_calendar_steps(spark):
    from farelens.operators import calendar

    df = spark.createDataFrame([("2024-09-01",), ("2024-09-02",), (None,)], "transaction_date string")
    out = calendar.add_holiday(calendar.add_weekend(calendar.add_weekday(df)), ["2024-09-02"]).collect()
    assert [(r.transaction_week_day, r.weekend, r.is_holiday) for r in out] == [
        (6, True, False), (0, False, True), (None, False, False),
    ]


def test_weather_steps_in_order(spark):
    # Made-up raw texts, one with stray characters.
    df = spark.createDataFrame([("Â 0.05 ",), ("T",), ("NaN",), ("0.1",)], "Precipitation string")
    scrubbed = enrichment.scrub_strings(df)
    parsed = enrichment.coerce_numeric(scrubbed, "Precipitation", "float")
    filled = enrichment.fill_missing(parsed, {"Precipitation": 0.0})
    typed = enrichment.classify_weather(filled)
    got = [(round(r.Precipitation, 3), r.Weather_Type) for r in typed.collect()]
    assert got == [(0.05, "cloudy"), (0.0, "sunny"), (0.0, "sunny"), (0.1, "rainy")]
    assert [r.Precipitation for r in parsed.collect()][1] is None


def test_missing_profile_uses_in_range_rows_with_missing_values(spark):
    base = dt.datetime(2024, 9, 1)
    rows = [(base, None, 10.0), (base + dt.timedelta(hours=1), None, 500.0), (base + dt.timedelta(hours=2), 1, 20.0)]
    df = spark.createDataFrame(rows, "t timestamp_ntz, p long, total_amount double")
    got = [(r.bucket, r.trip_count, r.mean_total_amount) for r in profiling.missing_profile(df, "p", "total_amount", "t").collect()]
    assert got == [(0, 1, 10.0)]


def test_count_where_and_amount_audit(spark):
    values = [(-1.0, 1), (0.0, 0), (20.0, 2), (350.0, None), (400.0, 1), (1200.0, 1), (NAN, 1), (None, 3)]
    df = spark.createDataFrame(values, "total_amount double, passenger_count long")
    row = profiling.amount_audit(df).first()
    assert (row.trips_total, row.passengers_above_0) == (8, 6)
    assert (row.amount_missing, row.amount_below_0, row.amount_zero, row.amount_in_range) == (2, 1, 1, 1)
    assert (row.amount_350, row.amount_above_350, row.amount_above_1000) == (1, 2, 1)
    from pyspark.sql import functions as F

    counts = profiling.count_where(df, {"big": F.col("total_amount") > 300, "none": F.col("passenger_count").isNull()})
    assert counts.first().asDict() == {"big": 4, "none": 1}


def test_filters_and_projection(spark):
    df = spark.createDataFrame([(1, None), (2, 5.0), (3, 500.0)], "k int, total_amount double")
    assert [r.k for r in cleaning.filter_compare(df, "total_amount", ">", 350).collect()] == [3]
    assert [r.k for r in cleaning.filter_compare(df, "total_amount", "<=", 5).collect()] == [2]
    assert [r.k for r in cleaning.filter_missing(df, "total_amount").collect()] == [1]
    assert cleaning.select_columns(df, ["total_amount"]).columns == ["total_amount"]
    with pytest.raises(ValueError):
        cleaning.filter_compare(df, "k", "~", 1)


def test_add_date_is_wall_clock_date(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 9, 30, 23, 59, 59),)], "t timestamp_ntz")
    assert cleaning.add_date(df, "t").first().transaction_date == dt.date(2024, 9, 30)
