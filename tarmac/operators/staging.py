"""The staging build: clean records typed, normalised and reconciled.

Clean records are landed records that break none of the twelve rules. They are
found without joining the landing table to the reject table: the eleven
row-local rules are re-evaluated in the same scan (cheap, no shuffle) and only
the later copies of duplicated records, a small set, are anti-joined away.

Each typed column is a built-in expression on the raw text; money is parsed
to 10 decimal places and rounded half away from zero to cents exactly once,
with no binary floating point anywhere.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import settings
from tarmac.functions.exact import round_quotient
from tarmac.functions.text import (
    DECIMAL_10,
    WIDE_DECIMAL_10,
    ascii_trim,
    parse_decimal,
    parse_timestamp,
    whole_smallint,
)
from tarmac.operators.duplicates import later_copies
from tarmac.operators.rules import breaks_any_row_rule, prepare, with_lookup_flags
from tarmac.schemas import MONEY, RECORD_COLUMNS, ROW_KEY, STAGING_COLUMNS
from tarmac.sources.lookups import domain

# The ten descriptive text columns trimmed by staging; the two codes are also
# upper-cased.
TEXT_COLUMNS = [
    "airline",
    "source_code",
    "source_name",
    "destination_code",
    "destination_name",
    "stopovers",
    "aircraft_type",
    "travel_class",
    "booking_source",
    "seasonality",
]
CODE_COLUMNS = ["source_code", "destination_code"]


def clean_records(
    landing: DataFrame,
    airports: DataFrame,
    allowed_values: DataFrame,
    max_duration_hrs: float = settings.MAX_DURATION_HRS,
) -> DataFrame:
    """Landed records with no reject record: batch_id, raw_row_num and the 17 raw values.

    An earlier copy of a duplicated record stays when it breaks no rule itself.
    """
    checked = with_lookup_flags(prepare(landing), airports, allowed_values)
    passing = checked.where(~breaks_any_row_rule(max_duration_hrs))
    # Only which records are later copies matters here, not their numbers.
    repeats = later_copies(landing).select(*ROW_KEY)
    return passing.join(repeats, ROW_KEY, "left_anti").select(*ROW_KEY, *RECORD_COLUMNS)


def clean_from_rejects(records: DataFrame, rejects: DataFrame) -> DataFrame:
    """Records with no reject record, when the reject records are already at hand (for instance written)."""
    return records.join(rejects.select(*ROW_KEY).distinct(), ROW_KEY, "left_anti").select(*ROW_KEY, *RECORD_COLUMNS)


def normalized_text() -> dict[str, Column]:
    """The ten text columns trimmed of ASCII spaces, codes upper-cased."""
    out = {}
    for c in TEXT_COLUMNS:
        e = ascii_trim(c)
        out[c] = F.upper(e) if c in CODE_COLUMNS else e
    return out


def cast_measures() -> dict[str, Column]:
    """Departure and arrival as zoneless timestamps, duration to 4 places, lead days as smallint."""
    return {
        "departure_at": parse_timestamp("departure_datetime"),
        "arrival_at": parse_timestamp("arrival_datetime"),
        "duration_hrs": parse_decimal("duration_hrs", "decimal(8,4)"),
        "days_before_departure": whole_smallint("days_before_departure"),
    }


FARE_SOURCES = ["base_fare_bdt", "tax_surcharge_bdt", "total_fare_bdt"]


def with_parsed_fares(records: DataFrame) -> DataFrame:
    """Add each fare parsed to 10 decimal places, also at a wide type for comparisons."""
    return records.select(
        "*",
        *[parse_decimal(c, DECIMAL_10).alias(f"_fare_{c}") for c in FARE_SOURCES],
        *[parse_decimal(c, WIDE_DECIMAL_10).alias(f"_wide_{c}") for c in FARE_SOURCES],
    )


def _fare(c: str) -> Column:
    return F.col(f"_fare_{c}")


def _cents(c: str) -> Column:
    return _fare(c).try_cast(MONEY)


def round_money() -> dict[str, Column]:
    """Each fare to 10 places, then half away from zero to cents."""
    return {
        "base_fare_bdt": _cents("base_fare_bdt"),
        "tax_surcharge_bdt": _cents("tax_surcharge_bdt"),
        "total_fare_reported_bdt": _cents("total_fare_bdt"),
    }


def fare_reconciliation() -> dict[str, Column]:
    """Computed total from the rounded base and tax, and its variance to the rounded total."""
    computed = (_cents("base_fare_bdt") + _cents("tax_surcharge_bdt")).try_cast(MONEY)
    return {
        "total_fare_computed_bdt": computed,
        "fare_variance_bdt": (_cents("total_fare_bdt") - computed).try_cast(MONEY),
    }


def fare_discrepancy(tolerance: Decimal | str | float | Column = settings.FARE_TOLERANCE) -> dict[str, Column]:
    """Discrepancy flag and percent gap, on the unrounded (10-place) fares.

    `tolerance` may be a value or a column (a per-run tolerance).
    """
    b, x, t = _fare("base_fare_bdt"), _fare("tax_surcharge_bdt"), _fare("total_fare_bdt")
    s = b + x
    if isinstance(tolerance, Column):
        tol = tolerance.cast("decimal(38,10)")
    else:
        tol = F.lit(str(Decimal(str(tolerance)))).cast("decimal(38,10)")
    # Fares have 10 decimals, so scaling by 10^10 makes both sides whole numbers.
    ten10 = F.lit(10**10)
    # The flag and the sign hold for fares of any size; only the percent may not fit.
    wide_b, wide_x, wide_t = (F.col(f"_wide_{c}") for c in FARE_SOURCES)
    wide_s = wide_b + wide_x
    none = F.lit(0).cast("decimal(7,3)")
    # Most fares agree exactly, and only the others need the long division.
    gap = F.when(t == s, none).otherwise(round_quotient((t - s) * ten10 * F.lit(100), s * ten10, 7, 3))
    pct = F.when(wide_s > 0, gap).otherwise(none)
    return {"has_fare_discrepancy": F.abs(wide_t - wide_s) > tol, "fare_variance_pct": pct}


def peak_season(regular_label: str = settings.REGULAR_SEASON_LABEL) -> dict[str, Column]:
    """Trimmed season label and the peak flag: any label but the regular one is peak."""
    label = ascii_trim("seasonality")
    regular = F.coalesce(F.upper(label) == F.upper(F.lit(regular_label)), F.lit(False))
    return {"seasonality": label, "is_peak_season": ~regular}


def with_stopover_count(records: DataFrame, allowed_values: DataFrame) -> DataFrame:
    """Add `stopover_count`: the number of the stopover label, matched trimmed and ignoring case."""
    counts = domain(allowed_values, "stopovers").select(
        F.col("key").alias("_stop_key"), F.col("numeric_equivalent").alias("stopover_count")
    )
    return records.join(counts, F.upper(ascii_trim("stopovers")) == F.col("_stop_key"), "left").drop("_stop_key")


def stage(
    clean: DataFrame,
    allowed_values: DataFrame,
    tolerance: Decimal | str | float | Column = settings.FARE_TOLERANCE,
    regular_label: str = settings.REGULAR_SEASON_LABEL,
    keep: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """The 25 staging columns, in contract order, from clean raw records (plus `keep` columns)."""
    exprs = {
        "batch_id": F.col("batch_id"),
        "raw_row_num": F.col("raw_row_num"),
        "stopover_count": F.col("stopover_count"),
        **normalized_text(),
        **cast_measures(),
        **round_money(),
        **fare_reconciliation(),
        **fare_discrepancy(tolerance),
        **peak_season(regular_label),
    }
    typed = with_parsed_fares(with_stopover_count(clean, allowed_values))
    return typed.select(*[exprs[c].alias(c) for c in STAGING_COLUMNS], *keep)


def build_staging(
    landing: DataFrame,
    airports: DataFrame,
    allowed_values: DataFrame,
    tolerance: Decimal | str | float = settings.FARE_TOLERANCE,
    regular_label: str = settings.REGULAR_SEASON_LABEL,
    max_duration_hrs: float = settings.MAX_DURATION_HRS,
) -> DataFrame:
    """Typed, normalised, reconciled staging rows for every clean landed record."""
    clean = clean_records(landing, airports, allowed_values, max_duration_hrs)
    return stage(clean, allowed_values, tolerance, regular_label)
