"""Dimension tables and the joins that attach them.

Dimensions (zones, weather, holidays) are checked before use: a NULL or
repeated key would drop or multiply facts in a join. The same one-row check
counts the rows, and a dimension is broadcast only when that count is within
``MAX_BROADCAST_ROWS``; a larger one is joined by shuffle. Dimensions are
joined to aggregated facts wherever the result allows, so the join sees a few
thousand rows, not every trip.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.columns import RAIN_THRESHOLD, WEATHER_STRAY_CHARS
from farelens.functions.dates import weekday_index, weekend_flag
from farelens.functions.predicates import is_missing
from farelens.functions.text import scrub, try_number, weather_type

# Text columns of the weather sheet that carry stray characters.
WEATHER_TEXT_COLUMNS = ("station", "Precipitation")

# Largest dimension (in rows) that is shipped whole to every task.
MAX_BROADCAST_ROWS = 2_000_000


class DimensionKeyError(ValueError):
    """A dimension table has a NULL or repeated key."""


def key_text(c: Column) -> Column:
    """Key as text: decimal ids, ``yyyy-MM-dd`` dates."""
    return c.cast("string")


def key_problems(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """(table_name, key_value, occurrences) for every key that is NULL or
    occurs in more than one row."""
    return (
        df.groupBy(F.col(key).alias("_k"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("_k").isNull() | (F.col("occurrences") > 1))
        .select(
            F.lit(table_name).alias("table_name"),
            key_text(F.col("_k")).alias("key_value"),
            "occurrences",
        )
    )


def checked_dimension(
    df: DataFrame, key: str, table_name: str, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Validate that ``key`` is unique and never NULL, then mark ``df`` for
    broadcast when its row count is within ``max_broadcast_rows``.

    One small aggregation over the dimension answers both questions.
    """
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(key)).alias("keys"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
    ).first()
    if stats["null_keys"]:
        raise DimensionKeyError(f"{table_name}.{key} is NULL in {stats['null_keys']} rows")
    if stats["keys"] != stats["rows"]:
        raise DimensionKeyError(
            f"{table_name}.{key} repeats: {stats['rows']} rows but {stats['keys']} distinct keys"
        )
    return F.broadcast(df) if stats["rows"] <= max_broadcast_rows else df


def bounded_distinct(
    df: DataFrame, cols: Sequence[str], max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Distinct rows of ``cols``, broadcast when their number is within the
    bound (as for a holiday list where a date may appear twice)."""
    distinct = df.select(*cols).where(F.col(cols[0]).isNotNull()).distinct()
    n = distinct.count()
    return F.broadcast(distinct) if n <= max_broadcast_rows else distinct


def zone_dimension(zones: DataFrame) -> DataFrame:
    """Zone id as decimal text and its borough; other columns dropped.
    'Unknown' stays a label and NULL stays NULL."""
    if not dict(zones.dtypes)["LocationID"] in ("tinyint", "smallint", "int", "bigint"):
        raise TypeError("zones.LocationID must be an integer column")
    return zones.select(F.col("LocationID").cast("string").alias("LocationID"), "Borough")


def join_zones(
    df: DataFrame, zones: DataFrame, on: str = "PULocationID", zone_cols: Sequence[str] = ("Borough",)
) -> DataFrame:
    """Left join ``zone_cols`` of the zone whose LocationID equals ``on``.

    Works whether ``on`` holds the integer id or its text form; a trip in a
    zone missing from the lookup keeps NULLs. Raises on NULL or repeated
    zone ids.
    """
    dim = checked_dimension(zones.select("LocationID", *zone_cols), "LocationID", "zones")
    key_type = dict(df.dtypes)[on]
    dim = dim.select(F.col("LocationID").cast(key_type).alias("_zone_key"), *zone_cols)
    return df.join(dim, df[on] == dim["_zone_key"], "left").drop("_zone_key")


def scrub_strings(df: DataFrame, cols: Sequence[str] | None = None, chars: str = WEATHER_STRAY_CHARS) -> DataFrame:
    """Delete the stray characters and surrounding ASCII spaces from ``cols``
    (every string column by default), in place."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: scrub(c, chars) for c in cols})


def coerce_numeric(df: DataFrame, col: str, to: str = "float") -> DataFrame:
    """Parse ``col`` as a number in place; text that is not a number becomes
    NULL instead of failing the job under ANSI mode."""
    return df.withColumn(col, try_number(col, to))


def fill_missing(df: DataFrame, values: Mapping[str, float]) -> DataFrame:
    """Replace NULL, and NaN in floating-point columns, with a value per column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns(
        {c: F.when(is_missing(c, types[c]), F.lit(v).cast(types[c])).otherwise(F.col(c)) for c, v in values.items()}
    )


def classify_weather(
    df: DataFrame, col: str = "Precipitation", threshold: float = RAIN_THRESHOLD, name: str = "Weather_Type"
) -> DataFrame:
    """Add sunny (0), cloudy (below ``threshold``, negatives too) or rainy."""
    return df.withColumn(name, weather_type(col, threshold))


def clean_weather(weather: DataFrame, threshold: float = RAIN_THRESHOLD) -> DataFrame:
    """Scrub the sheet's text, read precipitation as a float and classify the day.

    In order: the sheet's text columns, station and Precipitation, lose each
    U+00CA, U+00C2, U+202F and U+00A0 and their surrounding ASCII spaces;
    Precipitation parses as a float ('NaN' to NaN, anything else that is not a
    number to NULL); NULL and NaN become 0; and ``Weather_Type`` is sunny (0),
    cloudy (below 0.1, negatives too) or rainy. All other columns are kept as
    they are.
    """
    scrubbed = scrub_strings(weather, [c for c in WEATHER_TEXT_COLUMNS if c in weather.columns])
    parsed = coerce_numeric(scrubbed, "Precipitation", "float")
    filled = fill_missing(parsed, {"Precipitation": 0.0})
    return classify_weather(filled, "Precipitation", threshold)


def weather_parse_failures(weather: DataFrame) -> DataFrame:
    """Days whose precipitation is NULL or whose scrubbed text is not a
    number (NaN, T, M, empty): obs_date, raw_precipitation, cleaned_text."""
    cleaned = scrub("Precipitation")
    parsed = try_number(cleaned, "double")
    return weather.where(F.col("Precipitation").isNull() | parsed.isNull() | F.isnan(parsed)).select(
        "obs_date",
        F.col("Precipitation").alias("raw_precipitation"),
        cleaned.alias("cleaned_text"),
    )


def join_weather(
    df: DataFrame, weather_clean: DataFrame, on: str = "transaction_date", cols: Sequence[str] = ("Precipitation", "Weather_Type")
) -> DataFrame:
    """Left join the cleaned weather of the day ``on``; a missing day gives
    NULLs. Raises on NULL or repeated observation dates."""
    dim = checked_dimension(weather_clean.select("obs_date", *cols), "obs_date", "weather")
    return df.join(dim, df[on] == dim["obs_date"], "left").drop("obs_date")


def calendar_flags(df: DataFrame, holidays: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """Add transaction_week_day (Monday 0 to Sunday 6), weekend and is_holiday.

    A date listed twice among the holidays still matches once, and no flag
    is ever NULL.
    """
    days = bounded_distinct(holidays.select(F.to_date("holiday_date").alias("_holiday")), ["_holiday"])
    flagged = df.join(days, df[date_col] == days["_holiday"], "left")
    return flagged.select(
        *[F.col(c) for c in df.columns],
        weekday_index(F.col(date_col)).alias("transaction_week_day"),
        weekend_flag(F.col(date_col)).alias("weekend"),
        F.col("_holiday").isNotNull().alias("is_holiday"),
    )


def pickups_by_borough(
    df: DataFrame, zones: DataFrame, on: str = "PULocationID", weight: str | None = None
) -> DataFrame:
    """Pickups per borough, largest first (ties by borough, NULL last).

    Counts rows, or sums ``weight`` when ``df`` is already aggregated (for
    example zone-hour rows weighted by their trip count). Rows are first
    reduced per zone, so the zone lookup meets one row per zone; unmatched
    zones and NULL boroughs count under NULL, apart from the label 'Unknown'.
    """
    measure = F.count(F.lit(1)) if weight is None else F.sum(F.col(weight))
    per_zone = df.groupBy(on).agg(measure.alias("_n"))
    named = join_zones(per_zone, zones, on=on)
    return (
        named.groupBy("Borough")
        .agg(F.sum("_n").cast("long").alias("Pickup_Count"))
        .orderBy(F.desc("Pickup_Count"), F.asc_nulls_last("Borough"))
    )
