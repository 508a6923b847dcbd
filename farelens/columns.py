"""Column names and constants shared by the trip jobs."""

from __future__ import annotations

# The nine trip columns the cleaning chain keeps; a NULL or NaN in any of them
# makes a trip incomplete.
CLEANING_COLUMNS = (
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

# Integer codes that the cleaning turns into text categories.
CATEGORICAL_ID_COLUMNS = ("RatecodeID", "PULocationID", "DOLocationID", "payment_type")

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
AMOUNT = "total_amount"
DISTANCE = "trip_distance"
PASSENGERS = "passenger_count"
PICKUP_ZONE = "PULocationID"
DROPOFF_ZONE = "DOLocationID"
PAYMENT = "payment_type"

# Partition columns of the trip table as stored by month.
PICKUP_YEAR = "pickup_year"
PICKUP_MONTH = "pickup_month"

# Accepted amount range; both bounds are exclusive.
AMOUNT_LOW = 0.0
AMOUNT_HIGH = 350.0
# Amounts above this are listed as a separate outlier class.
AMOUNT_EXTREME = 1000.0

# The trip file covers one calendar month.
DEFAULT_YEAR = 2024
DEFAULT_MONTH = 9

# Names of the zone-hour statistics and their key.
ZONE_HOUR_KEYS = ("PULocationID", "transaction_date", "transaction_hour")
ZONE_HOUR_COLUMNS = (
    "PULocationID",
    "transaction_date",
    "transaction_month",
    "transaction_day",
    "transaction_hour",
    "mean_trip_distance",
    "mean_total_amount",
    "count_of_transactions",
)

# Candidate categorical features of the fare model, in encoding order.
FARE_CATEGORICAL_CANDIDATES = (
    "PULocationID",
    "transaction_month",
    "transaction_day",
    "transaction_hour",
)
FARE_NUMERIC_FEATURES = ("mean_trip_distance",)
FARE_TARGET = "mean_total_amount"

# Stray characters left in the weather sheet by a Latin-1/UTF-8 mix-up:
# U+00CA (Ê), U+00C2 (Â), U+202F (narrow no-break space), U+00A0 (no-break space).
WEATHER_STRAY_CHARS = "\u00ca\u00c2\u202f\u00a0"
# Precipitation (inches) from which a day counts as rainy.
RAIN_THRESHOLD = 0.1

# Seed text and training share of the repeatable split.
SPLIT_SEED = 10
TRAIN_PERCENT = 80
