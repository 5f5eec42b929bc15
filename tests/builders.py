"""Small hand-made inputs for tests.

All fare records, airports and extracts here are made up for the tests; any
resemblance to real carriers, airports or fares is accidental.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tarmac.schemas import LANDING_SCHEMA, RECORD_COLUMNS

# A clean record: every rule passes. Tests override single fields.
CLEAN = {
    "airline": "Test Air",
    "source_code": "AAA",
    "source_name": "Alpha Field, North",
    "destination_code": "BBB",
    "destination_name": "Bravo Field, South",
    "departure_datetime": "2025-05-01 08:00:00",
    "arrival_datetime": "2025-05-01 10:30:00",
    "duration_hrs": "2.5",
    "stopovers": "Direct",
    "aircraft_type": "Test Jet 100",
    "travel_class": "Economy",
    "booking_source": "Online Website",
    "base_fare_bdt": "1000",
    "tax_surcharge_bdt": "150",
    "total_fare_bdt": "1150",
    "seasonality": "Regular",
    "days_before_departure": "10",
}

AIRPORTS = [
    ("AAA", "Alpha Field, North", "1", "1"),
    (" bbb", "Bravo Field, South  ", "0", "1"),
    ("CCC", "Charlie Strip", "1", "1"),
]

ALLOWED = [
    ("travel_class", "Economy", ""),
    ("travel_class", "Business", ""),
    ("travel_class", "First Class", ""),
    ("stopovers", "Direct", "0"),
    ("stopovers", "1 Stop", "1"),
    ("stopovers", "2 Stops", "2"),
    ("seasonality", "Regular", ""),
    ("seasonality", "Eid", ""),
    ("seasonality", "Hajj", ""),
    ("seasonality", "Winter Holidays", ""),
]

STAMP = dt.datetime(2025, 4, 1, 12, 0, 0)


def landing(spark: SparkSession, rows: list[dict], batch_id: str = "b1") -> DataFrame:
    """Landing rows numbered 1..n in the given order, each a CLEAN record with overrides."""
    data = []
    for i, overrides in enumerate(rows, start=1):
        rec = {**CLEAN, **overrides}
        data.append(
            (overrides.get("_batch", batch_id), overrides.get("_row", i), STAMP, *[rec[c] for c in RECORD_COLUMNS])
        )
    return spark.createDataFrame(data, LANDING_SCHEMA)


def airports(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(AIRPORTS, "airport_code string, airport_name string, is_origin string, is_destination string")


def allowed_values(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ALLOWED, "field_name string, allowed_value string, numeric_equivalent string")


def extracts(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """Extract lines: file id -> its lines (line 1 is the header)."""
    data = [(b, i, line) for b, lines in files.items() for i, line in enumerate(lines, start=1)]
    return spark.createDataFrame(data, "batch_id string, line_no long, line string")


HEADER = ",".join(
    [
        "Airline", "Source", "Source Name", "Destination", "Destination Name", "Departure Date & Time",
        "Arrival Date & Time", "Duration (hrs)", "Stopovers", "Aircraft Type", "Class", "Booking Source",
        "Base Fare (BDT)", "Tax & Surcharge (BDT)", "Total Fare (BDT)", "Seasonality", "Days Before Departure",
    ]
)


def csv_line(rec: dict) -> str:
    """A CSV line for a record, quoting fields with commas or quotes."""
    out = []
    for c in RECORD_COLUMNS:
        v = rec[c]
        if "," in v or '"' in v:
            v = '"' + v.replace('"', '""') + '"'
        out.append(v)
    return ",".join(out)
