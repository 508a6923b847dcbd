"""Trips stored by month give the same results, and stopped monthly runs resume."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from farelens.plans import audits, distributions, loading, streams, zone_hours
from farelens.sources.readers import read_trips
from tests.compare import assert_same_rows, assert_matches_sql, spark_rows


@pytest.fixture(scope="module")
def by_month(spark, odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("by_month"))
    loading.trip_partitioned_save(spark, odd, location=f"{folder}/trips.parquet")
    os.symlink(f"{odd}/zones.parquet", f"{folder}/zones.parquet")
    return folder


JOBS = [
    loading.trip_table_shape,
    loading.trip_table_load,
    loading.trip_partitioned_save,
    audits.amount_outlier_trips,
    audits.duplicate_trip_audit,
    audits.out_of_month_trips,
    audits.trip_column_summary,
    audits.trip_quarantine,
    distributions.trip_numeric_histograms,
    zone_hours.zone_hour_stats_monthly,
    streams.zone_hour_stats_stream,
    streams.trip_amount_audit_stream,
    streams.borough_pickups_stream,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_same_result_in_both_layouts(spark, odd, by_month, job):
    one, other = job(spark, odd), job(spark, by_month)
    assert one.columns == other.columns
    assert_same_rows(spark_rows(other), spark_rows(one))


def test_monthly_statistics_resume_after_a_stop(spark, odd, scratch_dir):
    path = f"{scratch_dir}/monthly"
    september = read_trips(spark, odd).where(F.month("tpep_pickup_datetime") == 9)
    zone_hours.write_zone_hour_stats_monthly(september, path)  # all that a stopped run has finished
    folders = [os.path.join(path, year, month) for year in os.listdir(path) if "=" in year for month in os.listdir(f"{path}/{year}")]
    finished = {folder: os.listdir(folder) for folder in folders}
    result = zone_hours.zone_hour_stats_monthly(spark, odd, output_dir=path, resume=True)
    assert_matches_sql(result, odd, zone_hours.ZONE_HOUR_STATS_MONTHLY_SQL)
    assert finished == {folder: os.listdir(folder) for folder in folders}
    assert result.select("transaction_year", "transaction_month").distinct().count() > len(finished)
