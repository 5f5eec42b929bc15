"""Declared shapes of every table: landing, lookups, rejects, staging, marts.

Schemas are fixed, never inferred. Landed values are text so that a malformed
value fails a rule rather than the load.
"""

from pyspark.sql import types as T

# The 17 record columns in landing order.
RECORD_COLUMNS = [
    "airline",
    "source_code",
    "source_name",
    "destination_code",
    "destination_name",
    "departure_datetime",
    "arrival_datetime",
    "duration_hrs",
    "stopovers",
    "aircraft_type",
    "travel_class",
    "booking_source",
    "base_fare_bdt",
    "tax_surcharge_bdt",
    "total_fare_bdt",
    "seasonality",
    "days_before_departure",
]

# Source CSV header names and the landing column each maps to, in source order.
HEADER_TO_COLUMN = {
    "Airline": "airline",
    "Source": "source_code",
    "Source Name": "source_name",
    "Destination": "destination_code",
    "Destination Name": "destination_name",
    "Departure Date & Time": "departure_datetime",
    "Arrival Date & Time": "arrival_datetime",
    "Duration (hrs)": "duration_hrs",
    "Stopovers": "stopovers",
    "Aircraft Type": "aircraft_type",
    "Class": "travel_class",
    "Booking Source": "booking_source",
    "Base Fare (BDT)": "base_fare_bdt",
    "Tax & Surcharge (BDT)": "tax_surcharge_bdt",
    "Total Fare (BDT)": "total_fare_bdt",
    "Seasonality": "seasonality",
    "Days Before Departure": "days_before_departure",
}

# Headers a file must carry; the others may be absent (their values land NULL).
REQUIRED_HEADERS = [
    "Airline",
    "Source",
    "Destination",
    "Base Fare (BDT)",
    "Tax & Surcharge (BDT)",
    "Total Fare (BDT)",
]

ROW_KEY = ["batch_id", "raw_row_num"]

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType(), False),
        T.StructField("raw_row_num", T.LongType(), False),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]
    + [T.StructField(c, T.StringType(), True) for c in RECORD_COLUMNS]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType(), False),
        T.StructField("raw_row_num", T.LongType(), False),
        T.StructField("reason_code", T.StringType(), False),
        T.StructField("reason_detail", T.StringType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

AIRPORT_SCHEMA = T.StructType(
    [
        T.StructField("airport_code", T.StringType(), False),
        T.StructField("airport_name", T.StringType(), True),
        T.StructField("is_origin", T.BooleanType(), True),
        T.StructField("is_destination", T.BooleanType(), True),
    ]
)

ALLOWED_VALUE_SCHEMA = T.StructType(
    [
        T.StructField("field_name", T.StringType(), False),
        T.StructField("allowed_value", T.StringType(), False),
        T.StructField("numeric_equivalent", T.ShortType(), True),
    ]
)

MONEY = T.DecimalType(12, 2)

# The 25 staging and fact columns, in contract order.
STAGING_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("raw_row_num", T.LongType()),
        T.StructField("airline", T.StringType()),
        T.StructField("source_code", T.StringType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("destination_code", T.StringType()),
        T.StructField("destination_name", T.StringType()),
        T.StructField("departure_at", T.TimestampNTZType()),
        T.StructField("arrival_at", T.TimestampNTZType()),
        T.StructField("duration_hrs", T.DecimalType(8, 4)),
        T.StructField("stopovers", T.StringType()),
        T.StructField("stopover_count", T.ShortType()),
        T.StructField("aircraft_type", T.StringType()),
        T.StructField("travel_class", T.StringType()),
        T.StructField("booking_source", T.StringType()),
        T.StructField("base_fare_bdt", MONEY),
        T.StructField("tax_surcharge_bdt", MONEY),
        T.StructField("total_fare_reported_bdt", MONEY),
        T.StructField("total_fare_computed_bdt", MONEY),
        T.StructField("fare_variance_bdt", MONEY),
        T.StructField("has_fare_discrepancy", T.BooleanType()),
        T.StructField("fare_variance_pct", T.DecimalType(7, 3)),
        T.StructField("seasonality", T.StringType()),
        T.StructField("is_peak_season", T.BooleanType()),
        T.StructField("days_before_departure", T.ShortType()),
    ]
)

STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]
FACT_COLUMNS = STAGING_COLUMNS
