"""Laws that relate the jobs' results to each other and to the input."""

from __future__ import annotations

from pyspark.sql import functions as F

from farelens.operators import aggregates, cleaning, enrichment
from farelens.plans import audits, distributions, zone_hours
from farelens.sources.readers import read_trips, read_zones


def test_amount_classes_sum_to_rows(spark, odd):
    row = audits.trip_amount_audit(spark, odd).first()
    classes = ["amount_missing", "amount_below_0", "amount_zero", "amount_in_range", "amount_350", "amount_above_350"]
    assert sum(row[c] for c in classes) == row["trips_total"]
    assert row["amount_above_1000"] <= row["amount_above_350"]
    per_payment = audits.amount_class_by_payment(spark, odd).collect()
    assert all(sum(r[c] for c in classes) == r["trips_total"] for r in per_payment)


def test_histogram_counts_sum_to_non_missing_values(spark, odd):
    hist = distributions.trip_numeric_histograms(spark, odd)
    summary = {r.column_name: r.non_missing for r in audits.trip_column_summary(spark, odd).collect()}
    sums = {r.column_name: r.n for r in hist.groupBy("column_name").agg(F.sum("n").alias("n")).collect()}
    assert sums == {c: n for c, n in summary.items() if n > 0}
    per_col = {r.column_name: r.bins for r in hist.groupBy("column_name").agg(F.count("*").alias("bins")).collect()}
    assert set(per_col.values()) == {60}


def test_zone_hour_counts_sum_to_clean_rows_and_equal_joined_aggregates(spark, odd):
    trips = read_trips(spark, odd)
    clean = cleaning.clean_trips(trips)
    stats = zone_hours.zone_hour_stats(spark, odd)
    assert stats.agg(F.sum("count_of_transactions")).first()[0] == clean.count()
    keys = ["PULocationID", "transaction_date", "transaction_month", "transaction_day", "transaction_hour"]
    joined = aggregates.join_aggregates(
        aggregates.group_means(clean, keys, ["trip_distance", "total_amount"]),
        aggregates.group_counts(clean, keys),
        keys,
    )
    a = {tuple(r[k] for k in keys): r.count_of_transactions for r in joined.collect()}
    b = {tuple(r[k] for k in keys): r.count_of_transactions for r in stats.collect()}
    assert a == b


def test_cleaning_steps_never_rise(spark, odd):
    counts = [r.row_count for r in audits.cleaning_step_counts(spark, odd).orderBy("step_no").collect()]
    assert counts[:5] == sorted(counts[:5], reverse=True)
    assert counts[5] <= counts[4]
    assert counts[4] == zone_hours.clean_trips(spark, odd).count()
    assert counts[5] == zone_hours.zone_hour_stats(spark, odd).count()


def test_quarantine_valid_rows_equal_clean_trips(spark, odd, scratch_dir):
    routed = audits.trip_quarantine(spark, odd, output_dir=scratch_dir + "/q")
    assert routed.count() == read_trips(spark, odd).count()
    assert routed.where(F.col("reject_reason").isNull()).count() == zone_hours.clean_trips(spark, odd).count()
    reasons = {r.reject_reason for r in routed.select("reject_reason").distinct().collect()}
    assert reasons <= {None, *audits.REJECT_REASONS}


def test_left_joins_keep_row_count(spark, odd):
    stats = zone_hours.zone_hour_stats(spark, odd)
    with_borough = enrichment.join_zones(stats, read_zones(spark, odd))
    assert with_borough.count() == stats.count()


def test_borough_pickups_sum_to_trip_rows(spark, odd):
    total = zone_hours.borough_pickups(spark, odd).agg(F.sum("Pickup_Count")).first()[0]
    assert total == read_trips(spark, odd).count()


def test_row_ids_are_unique(spark, odd):
    from farelens.plans import loading

    ids = loading.trip_row_ids(spark, odd)
    assert ids.select("index").distinct().count() == ids.count() == read_trips(spark, odd).count()
    assert ids.where(F.col("index").isNull()).count() == 0


def test_duplicates_explain_dedup_difference(spark, odd):
    trips = read_trips(spark, odd)
    dup = audits.duplicate_trip_audit(spark, odd)
    removed = dup.agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    assert trips.count() - trips.distinct().count() == removed


def test_out_of_month_and_in_month_cover_all_rows(spark, odd):
    outside = audits.out_of_month_trips(spark, odd).agg(F.sum("trip_count")).first()[0]
    trips = read_trips(spark, odd)
    inside = cleaning.filter_month(trips).count()
    assert outside + inside == trips.count()


def test_weighted_borough_pickups_of_zone_hours_equal_valid_trip_counts(spark, odd):
    stats = zone_hours.zone_hour_stats(spark, odd)
    zones = read_zones(spark, odd)
    weighted = enrichment.pickups_by_borough(stats, zones, weight="count_of_transactions")
    valid = cleaning.valid_trips(read_trips(spark, odd))
    direct = enrichment.pickups_by_borough(valid, zones)
    assert weighted.collect() == direct.collect()
