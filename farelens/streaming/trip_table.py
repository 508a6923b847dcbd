"""A stored table of current trips that arriving reports keep up to date.

The table is divided by pickup date. Each batch of reports writes the dates it
changes anew, below a folder of its own, and then adds one small file to a log:
for each of these dates the folder that now holds it, or none if no trip is
left. The log decides what the table contains. So a reader never sees half a
batch, a batch that stopped halfway leaves nothing behind that counts, and one
that is delivered again finds itself in the log. Folders that a later one
replaced are no longer read and may be removed.

A report counts only if it is later than the stored record of its trip. Order,
grouping and repetition of the reports therefore make no difference.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farelens.columns import PICKUP
from farelens.operators.reports import current_records
from farelens.runtime import cut_lineage

_LOG = "batch bigint, pickup_date date, folder string"


def _log(spark: SparkSession, base: str) -> DataFrame:
    try:
        return spark.read.schema(_LOG).parquet(f"{base}/log")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LOG)


def _stored_dates(log: DataFrame) -> dict:
    """The folder of every date that has trips: one row for each date."""
    last = log.groupBy("pickup_date").agg(F.max_by("folder", "batch").alias("folder"))
    return {row["pickup_date"]: row["folder"] for row in last.collect() if row["folder"]}


def _read_dates(spark: SparkSession, base: str, folders: dict, schema: T.StructType) -> DataFrame:
    """The stored trips of some dates, read from their folders only."""
    full = T.StructType([*schema.fields, T.StructField("pickup_date", T.DateType())])
    if not folders:
        return spark.createDataFrame([], full)
    names = {day: day or "__HIVE_DEFAULT_PARTITION__" for day in folders}
    paths = [f"{base}/trips/folder={folder}/pickup_date={names[day]}" for day, folder in folders.items()]
    return spark.read.schema(full).option("basePath", f"{base}/trips").parquet(*paths).select(*full.names)


def current_trips(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """One row for each trip: its current report, with the columns of ``schema``, and ``pickup_date``."""
    return _read_dates(spark, base, _stored_dates(_log(spark, base)), schema)


def _trip() -> list[Column]:
    """What tells trips apart: the trip's id or, without one, the report's. Neither is ever null."""
    lone = F.col("trip_id").isNull()
    return [lone.alias("lone"), F.coalesce("trip_id", "report_id").alias("trip")]


def merge_reports(reports: DataFrame, base: str, batch: int) -> None:
    """Apply one batch of reports to the table below ``base``, once however often it is called."""
    spark, schema = reports.sparkSession, reports.schema
    log = _log(spark, base)
    if not log.where(F.col("batch") >= batch).isEmpty():
        return
    stored = _stored_dates(log)
    version = F.struct("sent_at", "report_id")

    latest = current_records(reports).select(*schema.names, F.to_date(PICKUP).alias("pickup_date"), *_trip(), version.alias("new"))
    latest = cut_lineage(latest)
    before = _read_dates(spark, base, stored, schema).select(*_trip(), version.alias("old"), F.col("pickup_date").alias("old_date"))
    changed = latest.join(before, ["lone", "trip"], "left").where(F.col("old").isNull() | (F.col("new") > F.col("old")))
    changed = cut_lineage(changed)

    moved = F.when(F.col("old").isNotNull(), F.array("pickup_date", "old_date")).otherwise(F.array("pickup_date"))
    dates = [row[0] for row in changed.select(F.explode(moved)).distinct().collect()]
    if not dates:
        return
    folder = f"{batch}-{uuid.uuid4().hex[:12]}"
    touched = _read_dates(spark, base, {day: stored[day] for day in dates if day in stored}, schema)
    others = touched.select("*", *_trip()).join(changed.select("lone", "trip"), ["lone", "trip"], "left_anti")
    rows = others.select(*touched.columns).union(changed.select(*touched.columns))
    rows.write.partitionBy("pickup_date").parquet(f"{base}/trips/folder={folder}")

    full = T.StructType([*schema.fields, T.StructField("pickup_date", T.DateType())])
    written = spark.read.schema(full).parquet(f"{base}/trips/folder={folder}").select("pickup_date").distinct().collect()
    left = {row["pickup_date"] for row in written}
    entries = [(batch, day, folder if day in left else None) for day in dates]
    spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("append").parquet(f"{base}/log")


def start_merging(reports: DataFrame, base: str) -> StreamingQuery:
    """Apply the reports of a stream that have arrived, then stop; the next start goes on from there."""
    return (
        reports.writeStream.option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(lambda batch, number: merge_reports(batch, base, number))
        .trigger(availableNow=True)
        .start()
    )
