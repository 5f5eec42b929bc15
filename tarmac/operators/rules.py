"""The twelve record rules and the quarantine that applies them.

A rule is a value: a reason code, a predicate that says when a record breaks
it, a human-readable detail that quotes the raw values, and a JSON payload of
the raw values it looked at. Rules are independent, so a record gets one reject
record per rule it breaks, and no rule looks at another's outcome.

Eleven rules look at one record at a time (plus two small lookups) and are
evaluated together in a single pass over the landing table. The duplicate rule
compares records with each other and is the only one that shuffles; see
`tarmac.operators.duplicates`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import settings
from tarmac.functions.text import (
    WIDE_DECIMAL_10,
    ascii_trim,
    is_blank,
    is_negative,
    is_numeric,
    json_payload,
    labelled,
    parse_decimal,
    parse_timestamp,
)
from tarmac.operators.duplicates import duplicate_occurrences
from tarmac.schemas import RECORD_COLUMNS, ROW_KEY
from tarmac.sources.lookups import airport_codes, domain

REJECT_COLUMNS = ["batch_id", "raw_row_num", "reason_code", "reason_detail", "payload"]

# Lookup-derived flags a rule may need; each is added by `with_lookup_flags`.
CLASS_OK = "_class_ok"
STOPOVERS_OK = "_stopovers_ok"
SEASON_OK = "_season_ok"
SOURCE_KNOWN = "_source_known"
DESTINATION_KNOWN = "_destination_known"
LOOKUP_FLAGS = (CLASS_OK, STOPOVERS_OK, SEASON_OK, SOURCE_KNOWN, DESTINATION_KNOWN)

CATEGORY_FIELDS = [
    # (domain field name, landing column, detail label, payload key, flag)
    ("travel_class", "travel_class", "class", "class", CLASS_OK),
    ("stopovers", "stopovers", "stopovers", "stopovers", STOPOVERS_OK),
    ("seasonality", "seasonality", "seasonality", "seasonality", SEASON_OK),
]

FARE_COLUMNS = [("base", "base_fare_bdt"), ("tax", "tax_surcharge_bdt"), ("total", "total_fare_bdt")]
NUMERIC_COLUMNS = ["base_fare_bdt", "tax_surcharge_bdt", "total_fare_bdt", "duration_hrs", "days_before_departure"]
TIME_COLUMNS = ["departure_datetime", "arrival_datetime"]


# Each raw value is parsed once, into helper columns, by `prepare`; the rules
# then only read those columns. This keeps expression trees small for the
# optimizer and lets every parse run once per record.
def blank(c: str) -> Column:
    return F.col(f"_blank_{c}")


def numeric(c: str) -> Column:
    return F.col(f"_num_{c}")


def below_zero(c: str) -> Column:
    return F.col(f"_neg_{c}")


def moment(c: str) -> Column:
    return F.col(f"_ts_{c}")


def prepare(records: DataFrame) -> DataFrame:
    """Add the parsed helper columns every rule reads (no lookups)."""
    return records.select(
        "*",
        *[is_blank(c).alias(f"_blank_{c}") for c in RECORD_COLUMNS],
        *[is_numeric(c).alias(f"_num_{c}") for c in NUMERIC_COLUMNS],
        *[is_negative(c).alias(f"_neg_{c}") for c in NUMERIC_COLUMNS],
        *[parse_timestamp(c).alias(f"_ts_{c}") for c in TIME_COLUMNS],
        F.upper(ascii_trim("source_code")).alias("_src"),
        F.upper(ascii_trim("destination_code")).alias("_dst"),
    )


@dataclass(frozen=True)
class RecordRule:
    """One record rule: when it fires and what the reject record says."""

    name: str
    code: str
    fires: Callable[[], Column]
    detail: Callable[[], Column]
    payload: Callable[[], Column]
    flags: tuple[str, ...] = ()


def missing_required_rule() -> RecordRule:
    return RecordRule(
        "rule_missing_required",
        "MISSING_REQUIRED",
        fires=lambda: F.greatest(*[blank(c) for c in RECORD_COLUMNS]),
        detail=lambda: F.concat_ws(",", *[F.when(blank(c), F.lit(c)) for c in RECORD_COLUMNS]),
        payload=lambda: json_payload(
            [("airline", "airline"), ("source", "source_code"), ("destination", "destination_code")]
            + FARE_COLUMNS
        ),
    )


def _all_fares_numeric() -> Column:
    return numeric("base_fare_bdt") & numeric("tax_surcharge_bdt") & numeric("total_fare_bdt")


def non_numeric_fare_rule() -> RecordRule:
    return RecordRule(
        "rule_non_numeric_fare",
        "NON_NUMERIC_FARE",
        fires=lambda: ~_all_fares_numeric(),
        detail=lambda: F.concat_ws(",", *[F.when(~numeric(c), F.lit(c)) for _, c in FARE_COLUMNS]),
        payload=lambda: json_payload(FARE_COLUMNS),
    )


def negative_fare_rule() -> RecordRule:
    return RecordRule(
        "rule_negative_fare",
        "NEGATIVE_FARE",
        fires=lambda: _all_fares_numeric()
        & (below_zero("base_fare_bdt") | below_zero("tax_surcharge_bdt") | below_zero("total_fare_bdt")),
        detail=lambda: F.concat(
            F.lit("base="), F.col("base_fare_bdt"),
            F.lit(" tax="), F.col("tax_surcharge_bdt"),
            F.lit(" total="), F.col("total_fare_bdt"),
        ),
        payload=lambda: json_payload(FARE_COLUMNS),
    )


def unparseable_date_rule() -> RecordRule:
    return RecordRule(
        "rule_unparseable_date",
        "UNPARSEABLE_DATE",
        fires=lambda: moment("departure_datetime").isNull() | moment("arrival_datetime").isNull(),
        detail=lambda: F.concat(
            F.lit("departure="), F.coalesce(F.col("departure_datetime"), F.lit("<null>")),
            F.lit(" arrival="), F.coalesce(F.col("arrival_datetime"), F.lit("<null>")),
        ),
        payload=lambda: json_payload([("departure", "departure_datetime"), ("arrival", "arrival_datetime")]),
    )


def arrival_before_departure_rule() -> RecordRule:
    return RecordRule(
        "rule_arrival_before_departure",
        "ARRIVAL_BEFORE_DEPARTURE",
        fires=lambda: F.coalesce(moment("arrival_datetime") <= moment("departure_datetime"), F.lit(False)),
        detail=lambda: F.concat(F.col("departure_datetime"), F.lit(" -> "), F.col("arrival_datetime")),
        payload=lambda: json_payload([("departure", "departure_datetime"), ("arrival", "arrival_datetime")]),
    )


def self_route_rule() -> RecordRule:
    return RecordRule(
        "rule_self_route",
        "SELF_ROUTE",
        fires=lambda: ~blank("source_code") & F.coalesce(F.col("_src") == F.col("_dst"), F.lit(False)),
        detail=lambda: F.concat(F.col("source_code"), F.lit(" -> "), F.col("destination_code")),
        payload=lambda: json_payload([("source", "source_code"), ("destination", "destination_code")]),
    )


def unknown_category_rule() -> RecordRule:
    return RecordRule(
        "rule_unknown_category",
        "UNKNOWN_CATEGORY",
        fires=lambda: ~(F.col(CLASS_OK) & F.col(STOPOVERS_OK) & F.col(SEASON_OK)),
        detail=lambda: F.concat_ws(
            ",", *[F.when(~F.col(flag), labelled(label, c)) for _, c, label, _, flag in CATEGORY_FIELDS]
        ),
        payload=lambda: json_payload([(key, c) for _, c, _, key, _ in CATEGORY_FIELDS]),
        flags=(CLASS_OK, STOPOVERS_OK, SEASON_OK),
    )


def negative_lead_time_rule() -> RecordRule:
    return RecordRule(
        "rule_negative_lead_time",
        "NEGATIVE_LEAD_TIME",
        fires=lambda: below_zero("days_before_departure"),
        detail=lambda: labelled("days_before_departure", "days_before_departure"),
        payload=lambda: json_payload([("days_before_departure", "days_before_departure")]),
    )


def unknown_airport_rule() -> RecordRule:
    return RecordRule(
        "rule_unknown_airport",
        "UNKNOWN_AIRPORT",
        fires=lambda: ~blank("source_code")
        & ~blank("destination_code")
        & ~(F.col(SOURCE_KNOWN) & F.col(DESTINATION_KNOWN)),
        detail=lambda: F.concat_ws(
            ",",
            F.when(~F.col(SOURCE_KNOWN), labelled("source", "source_code")),
            F.when(~F.col(DESTINATION_KNOWN), labelled("destination", "destination_code")),
        ),
        payload=lambda: json_payload([("source", "source_code"), ("destination", "destination_code")]),
        flags=(SOURCE_KNOWN, DESTINATION_KNOWN),
    )


def non_numeric_measure_rule() -> RecordRule:
    cols = ["duration_hrs", "days_before_departure"]
    return RecordRule(
        "rule_non_numeric_measure",
        "NON_NUMERIC_MEASURE",
        fires=lambda: ~(numeric(cols[0]) & numeric(cols[1])),
        detail=lambda: F.concat_ws(",", *[F.when(~numeric(c), labelled(c, c)) for c in cols]),
        payload=lambda: json_payload([(c, c) for c in cols]),
    )


def implausible_duration_rule(max_duration_hrs: float) -> RecordRule:
    bound = float(max_duration_hrs)

    def fires() -> Column:
        d = parse_decimal("duration_hrs", WIDE_DECIMAL_10)
        # A numeric text that does not fit the type is far outside the range.
        return numeric("duration_hrs") & F.coalesce((d <= 0) | (d > F.lit(str(bound)).cast(WIDE_DECIMAL_10)), F.lit(True))

    return RecordRule(
        "rule_implausible_duration",
        "IMPLAUSIBLE_DURATION",
        fires=fires,
        detail=lambda: F.concat(
            F.lit("duration_hrs="), F.col("duration_hrs"), F.lit(f" (expected > 0 and <= {bound!r})")
        ),
        payload=lambda: json_payload([("duration_hrs", "duration_hrs")]),
    )


def row_rules(max_duration_hrs: float = settings.MAX_DURATION_HRS) -> list[RecordRule]:
    """The eleven rules that judge a record on its own, in reporting order."""
    return [
        missing_required_rule(),
        non_numeric_fare_rule(),
        negative_fare_rule(),
        unparseable_date_rule(),
        arrival_before_departure_rule(),
        self_route_rule(),
        unknown_category_rule(),
        negative_lead_time_rule(),
        unknown_airport_rule(),
        non_numeric_measure_rule(),
        implausible_duration_rule(max_duration_hrs),
    ]


def with_lookup_flags(
    records: DataFrame,
    airports: DataFrame,
    allowed_values: DataFrame,
    flags: set[str] | None = None,
) -> DataFrame:
    """Add the lookup flags the rules need: category labels in domain, airport codes known.

    Each lookup is a distinct key set joined with a size-checked broadcast, so
    the landing side is never shuffled for it. `flags` limits which are added.
    """
    wanted = set(flags) if flags is not None else set(LOOKUP_FLAGS)
    out = records
    added = []
    for field, column, _, _, flag in CATEGORY_FIELDS:
        if flag in wanted:
            keys = domain(allowed_values, field).select(F.col("key").alias(flag + "_k"))
            out = out.join(keys, F.upper(ascii_trim(column)) == F.col(flag + "_k"), "left")
            added.append(flag)
    airport_flags = [(f, c) for f, c in ((SOURCE_KNOWN, "source_code"), (DESTINATION_KNOWN, "destination_code")) if f in wanted]
    if airport_flags:
        codes = airport_codes(airports)
        for flag, column in airport_flags:
            keys = codes.select(F.col("code").alias(flag + "_k"))
            out = out.join(keys, F.upper(ascii_trim(column)) == F.col(flag + "_k"), "left")
            added.append(flag)
    keys = {flag + "_k" for flag in added}
    return out.select(
        *[c for c in out.columns if c not in keys],
        *[F.col(flag + "_k").isNotNull().alias(flag) for flag in added],
    )


def apply_rule(
    landing: DataFrame,
    rule: RecordRule,
    airports: DataFrame | None = None,
    allowed_values: DataFrame | None = None,
) -> DataFrame:
    """Reject records of one row-local rule over every landed record."""
    records = prepare(landing)
    if rule.flags:
        records = with_lookup_flags(records, airports, allowed_values, set(rule.flags))
    return records.where(rule.fires()).select(
        *ROW_KEY,
        F.lit(rule.code).alias("reason_code"),
        rule.detail().alias("reason_detail"),
        rule.payload().alias("payload"),
    )


def duplicate_rejects(landing: DataFrame, bucket_rows: int = settings.NUMBERING_BUCKET_ROWS) -> DataFrame:
    """Reject records of the duplicate rule: every later copy of a record within its batch."""
    return duplicate_occurrences(landing, bucket_rows).select(
        *ROW_KEY,
        F.lit("DUPLICATE_ROW").alias("reason_code"),
        F.concat(F.lit("occurrence #"), F.col("occurrence").cast("string"), F.lit(" of an identical row")).alias(
            "reason_detail"
        ),
        F.lit(None).cast("string").alias("payload"),
    )


def row_rule_rejects(
    landing: DataFrame,
    airports: DataFrame,
    allowed_values: DataFrame,
    max_duration_hrs: float = settings.MAX_DURATION_HRS,
) -> DataFrame:
    """Reject records of the eleven row-local rules, in one pass over the landing table.

    Records that break no rule are filtered out before any reject record is
    built, so the per-record array exists only for the few bad records.
    """
    rules = row_rules(max_duration_hrs)
    flagged = with_lookup_flags(prepare(landing), airports, allowed_values).select(
        *ROW_KEY, *RECORD_COLUMNS, *[rule.fires().alias(f"_f{i}") for i, rule in enumerate(rules)],
        *[blank(c) for c in RECORD_COLUMNS], *[numeric(c) for c in NUMERIC_COLUMNS], *LOOKUP_FLAGS,
    )
    bad = flagged.where(F.greatest(*[F.col(f"_f{i}") for i in range(len(rules))]))
    records = F.array(
        *[
            F.when(
                F.col(f"_f{i}"),
                F.struct(
                    F.lit(rule.code).alias("reason_code"),
                    rule.detail().alias("reason_detail"),
                    rule.payload().alias("payload"),
                ),
            )
            for i, rule in enumerate(rules)
        ]
    )
    return (
        bad.select(*ROW_KEY, F.inline(records))
        .where(F.col("reason_code").isNotNull())
        .select(*REJECT_COLUMNS)
    )


def quarantine(
    landing: DataFrame,
    airports: DataFrame,
    allowed_values: DataFrame,
    max_duration_hrs: float = settings.MAX_DURATION_HRS,
    bucket_rows: int = settings.NUMBERING_BUCKET_ROWS,
) -> DataFrame:
    """All twelve rules over every landed batch: one reject record per record and rule broken.

    Records are marked, never removed. Duplicates are judged within a batch.
    """
    return row_rule_rejects(landing, airports, allowed_values, max_duration_hrs).unionByName(
        duplicate_rejects(landing, bucket_rows)
    )


def breaks_any_row_rule(max_duration_hrs: float = settings.MAX_DURATION_HRS) -> Column:
    """True when a prepared record (with lookup flags added) breaks any row-local rule."""
    return F.greatest(*[rule.fires() for rule in row_rules(max_duration_hrs)])
