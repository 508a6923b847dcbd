"""Trip reports: what the meter vendors send, reduced to one record per trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.columns import AMOUNT, DROPOFF, PICKUP
from farelens.functions.dates import epoch_micros
from farelens.operators.reports import CONTENT_COLUMNS, REPORT_COLUMNS, current_records
from farelens.runtime import run_dir
from farelens.sources.readers import read_table
from farelens.sources.sinks import write_new
from farelens.streaming import trip_table
from farelens.streaming.trip_streams import trip_file_stream

def current_trip_records(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the current record of every reported trip to a new folder and
    return it as read back."""
    path = output_dir or run_dir(spark, "current_trip_records")
    write_new(current_records(read_table(spark, data_dir, "trip_reports")), path)
    return spark.read.parquet(path)


def similar_pairs(records: DataFrame, seconds: int = 60, cents: int = 100) -> DataFrame:
    """Pairs of trips of one vendor and route whose times and amount hardly differ.

    Pickup, drop-off and amount may differ by ``seconds`` and ``cents`` at most.
    Times fall into bands five times as wide. A trip is filed under the band of each
    of its times, and under the next one as well if a near trip can be there, which
    few need. So near trips share a pair of bands, and they count in the first one.
    Both sides of the join are the same rows, which Spark then shuffles only once.
    """
    kinds = {f.name: f.dataType for f in records.schema}
    route = ["VendorID", "PULocationID", "DOLocationID"]
    micros = {c: epoch_micros(c, kinds[c]) for c in (PICKUP, DROPOFF)}
    filed = records.dropna(subset=[*route, PICKUP, DROPOFF, AMOUNT]).select(
        *route,
        "report_id",
        "trip_id",
        micros[PICKUP].alias("pickup"),
        micros[DROPOFF].alias("dropoff"),
        F.round(F.col(AMOUNT) * 100).alias("cents"),
    )
    width = seconds * 1_000_000

    def band(time: Column) -> Column:
        return F.floor(time / (5 * width))

    for time in ("pickup", "dropoff"):
        bands = F.sequence(band(F.col(time)), band(F.col(time) + width))
        filed = filed.withColumn(f"{time}_band", F.explode(bands))
    a, b = ({c: F.col(f"{side}.{c}") for c in filed.columns} for side in "ab")
    together = [a[c] == b[c] for c in (*route, "pickup_band", "dropoff_band")]
    ahead = F.floor(b["pickup"] / width) - F.floor(a["pickup"] / width)
    near = (
        ((ahead > 0) | ((ahead == 0) & (a["report_id"] < b["report_id"])))
        & (F.abs(a["pickup"] - b["pickup"]) <= width)
        & (F.abs(a["dropoff"] - b["dropoff"]) <= width)
        & (F.abs(a["cents"] - b["cents"]) <= cents)
        & (a["pickup_band"] == band(F.greatest(a["pickup"], b["pickup"])))
        & (a["dropoff_band"] == band(F.greatest(a["dropoff"], b["dropoff"])))
    )
    pairs = filed.alias("a").join(filed.alias("b"), together).where(near)
    swapped = a["report_id"] > b["report_id"]
    return pairs.select(
        *(F.when(swapped, b[c]).otherwise(a[c]).alias(c) for c in ("report_id", "trip_id")),
        *(F.when(swapped, a[c]).otherwise(b[c]).alias(f"other_{c}") for c in ("report_id", "trip_id")),
    )


def near_identical_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of trips reported as different that may be one ride booked twice."""
    return similar_pairs(current_records(read_table(spark, data_dir, "trip_reports")))


def trip_corrections_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, max_files_per_trigger: int | None = 1000
) -> DataFrame:
    """Apply trip reports to a stored table of current trips as their files arrive; return the table.

    Point ``output_dir`` at the same folder again to apply the files that have
    arrived since, or to go on after a stop. Pickup dates without changes keep
    their files.
    """
    base = output_dir or run_dir(spark, "trip_corrections_merge")
    files = f"{data_dir}/trip_reports*.parquet"
    arriving = trip_file_stream(spark, files, spark.read.parquet(files).schema, max_files_per_trigger)
    trip_table.start_merging(arriving, base).awaitTermination()
    return trip_table.current_trips(spark, base, arriving.schema)


CURRENT_TRIP_RECORDS_SQL = f"""
WITH r AS (SELECT *, coalesce('t' || trip_id, 'r' || report_id) AS trip FROM trip_reports),
n AS (SELECT trip, sum(reports) AS report_count, count(*) AS version_count
      FROM (SELECT trip, {', '.join(CONTENT_COLUMNS)}, count(*) AS reports FROM r GROUP BY ALL) v GROUP BY trip)
SELECT {', '.join((*REPORT_COLUMNS, *CONTENT_COLUMNS))},
       CAST(report_count AS BIGINT) AS report_count, version_count
FROM r JOIN n USING (trip)
QUALIFY row_number() OVER (PARTITION BY trip ORDER BY sent_at DESC NULLS LAST, report_id DESC NULLS LAST) = 1
"""
_KEPT_REPORTS_SQL = """
SELECT * FROM trip_reports
QUALIFY row_number() OVER (PARTITION BY coalesce('t' || trip_id, 'r' || report_id)
                           ORDER BY sent_at DESC NULLS LAST, report_id DESC NULLS LAST) = 1
"""
TRIP_CORRECTIONS_MERGE_SQL = f"SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM ({_KEPT_REPORTS_SQL}) t"
NEAR_IDENTICAL_TRIPS_SQL = f"""
WITH t AS (SELECT *, epoch_us(tpep_pickup_datetime) AS a, epoch_us(tpep_dropoff_datetime) AS b,
                  round(total_amount * 100) AS cents
           FROM ({_KEPT_REPORTS_SQL}) r WHERE NOT CAST(total_amount AS VARCHAR) IN ('nan', '-nan'))
SELECT x.report_id, x.trip_id, y.report_id AS other_report_id, y.trip_id AS other_trip_id
FROM t x JOIN t y USING (VendorID, PULocationID, DOLocationID)
WHERE x.report_id < y.report_id AND abs(x.a - y.a) <= 60000000 AND abs(x.b - y.b) <= 60000000
  AND abs(x.cents - y.cents) <= 100
"""
