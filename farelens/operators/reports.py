"""Reduce the reports about a trip to its current record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ("report_id", "trip_id", "sent_at")
CONTENT_COLUMNS = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "total_amount",
)


def current_records(reports: DataFrame) -> DataFrame:
    """The latest report of every trip, with the number of its reports and of
    the different contents among them.

    A report without a trip id is a trip of its own; of reports sent at the
    same time the one with the greatest id counts. Reports are first combined
    by trip and content, so that a meter that repeats one trip millions of
    times, or corrects it as often, is reduced in every task.
    """
    trip = ("trip_id", "lone_report")
    lone = reports.withColumn("lone_report", F.when(F.col("trip_id").isNull(), F.col("report_id")))
    report = F.struct("sent_at", *(c for c in (*REPORT_COLUMNS, *CONTENT_COLUMNS) if c != "sent_at"))
    versions = lone.groupBy(*trip, *CONTENT_COLUMNS).agg(F.max(report).alias("latest"), F.count("*").alias("reports"))
    trips = versions.groupBy(*trip).agg(
        F.max("latest").alias("latest"),
        F.sum("reports").alias("report_count"),
        F.count("*").alias("version_count"),
    )
    kept = [F.col("latest")[c].alias(c) for c in (*REPORT_COLUMNS, *CONTENT_COLUMNS)]
    return trips.select(*kept, "report_count", "version_count")
