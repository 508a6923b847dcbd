"""Jobs that write: catalog table, partitioned copies, splits, schema checks."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from farelens.plans import loading, zone_hours
from farelens.sources import sinks
from farelens.sources.readers import TRIP_VIEW, read_trips
from farelens.sources.schema_check import TripSchemaError, require_trip_schema
from tests.compare import assert_same_rows, spark_rows


def test_table_load_registers_view_and_refuses_to_overwrite(spark, sf0001, scratch_dir):
    name = f"trips_{uuid.uuid4().hex[:8]}"
    saved = loading.trip_table_load(spark, sf0001, table_name=name, location=scratch_dir + "/t1")
    raw = read_trips(spark, sf0001)
    assert saved.columns == raw.columns
    assert saved.count() == raw.count()
    assert spark.sql(f"SELECT * FROM {TRIP_VIEW}").count() == raw.count()
    with pytest.raises(Exception, match="(?i)already exists"):
        loading.trip_table_load(spark, sf0001, table_name=name, location=scratch_dir + "/t2")
    assert spark.table(name).count() == raw.count()


def test_partitioned_save_is_idempotent(spark, odd, scratch_dir):
    path = os.path.join(scratch_dir, "by_month")
    once = spark_rows(loading.trip_partitioned_save(spark, odd, location=path))
    again = loading.trip_partitioned_save(spark, odd, location=path)
    assert_same_rows(spark_rows(again), once)
    assert again.count() == read_trips(spark, odd).count()
    years = {r.pickup_year for r in again.select("pickup_year").distinct().collect()}
    assert 2024 in years


def test_monthly_stats_rerun_keeps_each_month_once(spark, odd, scratch_dir):
    path = os.path.join(scratch_dir, "monthly")
    first = zone_hours.zone_hour_stats_monthly(spark, odd, output_dir=path)
    n = first.count()
    second = zone_hours.zone_hour_stats_monthly(spark, odd, output_dir=path)
    assert second.count() == n
    september = second.where((F.col("transaction_year") == 2024) & (F.col("transaction_month") == 9)).drop(
        "transaction_year"
    )
    assert_same_rows(spark_rows(september), spark_rows(zone_hours.zone_hour_stats(spark, odd)))


def test_schema_check_reports_and_stops(spark, sf0001):
    report = {r.column_name: r for r in loading.trip_schema_check(spark, sf0001).collect()}
    assert all(r.present and r.accepted for r in report.values())
    assert report["tpep_pickup_datetime"].data_type == "timestamp_ntz"
    assert report["passenger_count"].data_type == "bigint"

    raw = read_trips(spark, sf0001)
    broken = raw.drop("RatecodeID").withColumn("passenger_count", F.col("passenger_count").cast("double"))
    from farelens.sources.schema_check import trip_schema_report

    rows = {r.column_name: r for r in trip_schema_report(broken).collect()}
    assert rows["RatecodeID"].present is False and rows["RatecodeID"].data_type is None
    assert rows["passenger_count"].accepted is False
    with pytest.raises(TripSchemaError):
        require_trip_schema(broken)
    renamed = raw.withColumnRenamed("RatecodeID", "ratecodeid")
    with pytest.raises(TripSchemaError):
        require_trip_schema(renamed)


def test_table_shape_and_preview(spark, odd):
    shape = loading.trip_table_shape(spark, odd).first()
    raw = read_trips(spark, odd)
    assert shape.row_count == raw.count()
    assert shape.column_count == 19 and shape.column_names == raw.columns
    assert loading.trip_preview(spark, odd).count() == 20


def test_month_filter_prunes_a_month_partitioned_trip_table(spark, odd, scratch_dir):
    import contextlib
    import io

    folder = os.path.join(scratch_dir, "by_month_data")
    loading.trip_partitioned_save(spark, odd, location=os.path.join(folder, "trips.parquet"))
    stats = zone_hours.zone_hour_stats(spark, folder)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        stats.explain(mode="formatted")
    plan = buf.getvalue()
    assert "PartitionFilters: [isnotnull(pickup_year" in plan and "(pickup_month#" in plan
    assert_same_rows(spark_rows(stats), spark_rows(zone_hours.zone_hour_stats(spark, odd)))
    assert zone_hours.clean_trips(spark, folder).count() == zone_hours.clean_trips(spark, odd).count()
    from farelens.plans import audits

    assert_same_rows(
        spark_rows(audits.out_of_month_trips(spark, folder)), spark_rows(audits.out_of_month_trips(spark, odd))
    )


@pytest.mark.parametrize("write", [sinks.write_new, sinks.write_partitions])
def test_partitions_are_written_without_sorting_rows(spark, scratch_dir, monkeypatch, write):
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before = spark.conf.get(setting)
    for name in ("save", "parquet"):
        real = getattr(DataFrameWriter, name)

        def noted(self, path, real=real):
            seen.append(int(spark.conf.get(setting)))
            return real(self, path)

        monkeypatch.setattr(DataFrameWriter, name, noted)
    rows = spark.range(1000, numPartitions=1).withColumn("part", F.pmod("id", F.lit(150)))
    write(rows, f"{scratch_dir}/parts", partition_by=["part"])
    assert seen == [100] and spark.conf.get(setting) == before
    assert_same_rows(spark_rows(spark.read.parquet(f"{scratch_dir}/parts").select("id", F.col("part").cast("long"))), spark_rows(rows))
