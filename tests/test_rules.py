"""Rule boundaries on hand-made records."""

from __future__ import annotations

import json

import builders as B
from tarmac.operators import rules


def rejects(spark, rows):
    df = rules.quarantine(B.landing(spark, rows), B.airports(spark), B.allowed_values(spark))
    return {(r["raw_row_num"], r["reason_code"]): r for r in df.collect()}


def codes(found, row):
    return sorted(code for (n, code) in found if n == row)


def test_clean_record_breaks_nothing(spark):
    assert rejects(spark, [{}]) == {}


def test_number_formats(spark):
    # 1e3, .5, 5., 1,5 and a padded 5 are not plain numbers; +5 is.
    rows = [{"base_fare_bdt": v} for v in ["1e3", ".5", "5.", "1,5", " 5", "+5"]]
    found = rejects(spark, rows)
    for i in range(1, 6):
        assert codes(found, i) == ["NON_NUMERIC_FARE"], i
        assert found[(i, "NON_NUMERIC_FARE")]["reason_detail"] == "base_fare_bdt"
    assert codes(found, 6) == []


def test_negative_base_with_text_tax_is_only_non_numeric(spark):
    found = rejects(spark, [{"base_fare_bdt": "-5", "tax_surcharge_bdt": "n/a"}])
    assert codes(found, 1) == ["NON_NUMERIC_FARE"]


def test_negative_fare_detail_and_minus_zero(spark):
    found = rejects(spark, [{"tax_surcharge_bdt": "-0.50"}, {"base_fare_bdt": "-0.00"}])
    assert found[(1, "NEGATIVE_FARE")]["reason_detail"] == "base=1000 tax=-0.50 total=1150"
    assert json.loads(found[(1, "NEGATIVE_FARE")]["payload"]) == {"base": "1000", "tax": "-0.50", "total": "1150"}
    assert codes(found, 2) == []


def test_unparseable_dates(spark):
    rows = [
        {"departure_datetime": "2025-05-01T08:00:00"},
        {"departure_datetime": "2025-02-30 08:00:00"},
        {"departure_datetime": "2025-05-01 24:00:00"},
        {"arrival_datetime": None},
    ]
    found = rejects(spark, rows)
    for i in range(1, 4):
        assert "UNPARSEABLE_DATE" in codes(found, i), i
    assert found[(4, "UNPARSEABLE_DATE")]["reason_detail"] == "departure=2025-05-01 08:00:00 arrival=<null>"
    assert json.loads(found[(4, "UNPARSEABLE_DATE")]["payload"]) == {
        "departure": "2025-05-01 08:00:00",
        "arrival": None,
    }


def test_arrival_at_departure_fires(spark):
    found = rejects(spark, [{"arrival_datetime": "2025-05-01 08:00:00"}])
    assert codes(found, 1) == ["ARRIVAL_BEFORE_DEPARTURE"]
    assert found[(1, "ARRIVAL_BEFORE_DEPARTURE")]["reason_detail"] == "2025-05-01 08:00:00 -> 2025-05-01 08:00:00"


def test_self_route_ignores_case_and_padding(spark):
    found = rejects(spark, [{"destination_code": " aaa "}])
    assert codes(found, 1) == ["SELF_ROUTE"]


def test_category_case_is_ignored_and_blank_class_breaks_two_rules(spark):
    found = rejects(spark, [{"travel_class": "economy"}, {"travel_class": ""}, {"travel_class": "Steerage"}])
    assert codes(found, 1) == []
    assert codes(found, 2) == ["MISSING_REQUIRED", "UNKNOWN_CATEGORY"]
    assert found[(2, "UNKNOWN_CATEGORY")]["reason_detail"] == "class="
    assert found[(3, "UNKNOWN_CATEGORY")]["reason_detail"] == "class=Steerage"


def test_unknown_source_with_empty_destination_is_only_missing(spark):
    found = rejects(spark, [{"source_code": "ZZZ", "destination_code": ""}])
    assert codes(found, 1) == ["MISSING_REQUIRED"]
    assert found[(1, "MISSING_REQUIRED")]["reason_detail"] == "destination_code"


def test_known_codes_are_trimmed_and_upper_cased(spark):
    found = rejects(spark, [{"destination_code": "bbb"}, {"source_code": "ZZZ"}])
    assert codes(found, 1) == []
    assert found[(2, "UNKNOWN_AIRPORT")]["reason_detail"] == "source=ZZZ"


def test_duplicates_number_later_copies_only(spark):
    rows = [{}, {"aircraft_type": "Other"}, {}, {"airline": "Test Air "}, {}]
    found = rejects(spark, rows)
    assert found[(3, "DUPLICATE_ROW")]["reason_detail"] == "occurrence #2 of an identical row"
    assert found[(5, "DUPLICATE_ROW")]["reason_detail"] == "occurrence #3 of an identical row"
    assert found[(3, "DUPLICATE_ROW")]["payload"] is None
    assert codes(found, 1) == codes(found, 2) == codes(found, 4) == []


def test_null_and_empty_are_different_copies(spark):
    rows = [{"booking_source": None}, {"booking_source": ""}, {"booking_source": None}]
    found = rejects(spark, rows)
    assert found[(3, "DUPLICATE_ROW")]["reason_detail"] == "occurrence #2 of an identical row"
    assert (2, "DUPLICATE_ROW") not in found


def test_duplicates_stay_within_a_batch(spark):
    found = rejects(spark, [{"_batch": "b1", "_row": 1}, {"_batch": "b2", "_row": 1}])
    assert found == {}


def test_measures(spark):
    rows = [
        {"duration_hrs": "long"},
        {"duration_hrs": "48"},
        {"duration_hrs": "48.0001"},
        {"duration_hrs": "0"},
        {"days_before_departure": "-3"},
        {"duration_hrs": None, "days_before_departure": "x"},
        {"duration_hrs": "48.00000000004"},
    ]
    found = rejects(spark, rows)
    assert codes(found, 1) == ["NON_NUMERIC_MEASURE"]
    assert found[(1, "NON_NUMERIC_MEASURE")]["reason_detail"] == "duration_hrs=long"
    assert codes(found, 2) == []
    assert found[(3, "IMPLAUSIBLE_DURATION")]["reason_detail"] == "duration_hrs=48.0001 (expected > 0 and <= 48.0)"
    assert codes(found, 4) == ["IMPLAUSIBLE_DURATION"]
    assert found[(5, "NEGATIVE_LEAD_TIME")]["reason_detail"] == "days_before_departure=-3"
    assert found[(6, "NON_NUMERIC_MEASURE")]["reason_detail"] == "days_before_departure=x"
    assert codes(found, 7) == []


def test_blank_means_ascii_spaces_only(spark):
    # Three ASCII spaces are blank; a lone no-break space is a value.
    found = rejects(spark, [{"airline": "   "}, {"airline": "\u00a0"}])
    assert codes(found, 1) == ["MISSING_REQUIRED"]
    assert codes(found, 2) == []


def test_single_rule_matches_quarantine_share(spark):
    rows = [{"base_fare_bdt": "x"}, {}, {"travel_class": "Steerage"}]
    land = B.landing(spark, rows)
    one = rules.apply_rule(land, rules.non_numeric_fare_rule(), B.airports(spark), B.allowed_values(spark))
    assert [r["raw_row_num"] for r in one.collect()] == [1]


def test_numbers_are_judged_at_any_size(spark):
    from tarmac.operators import staging

    huge = "9" * 30
    rows = [
        {"base_fare_bdt": "-" + huge}, {"base_fare_bdt": "-0.00000000004"}, {"days_before_departure": "-" + huge}, {"duration_hrs": huge},
        {"duration_hrs": "-" + huge}, {"duration_hrs": "2.00004999999999", "days_before_departure": "10.00000000001"},
        {"base_fare_bdt": "12345678901", "tax_surcharge_bdt": "1", "total_fare_bdt": "5"},
    ]
    land = B.landing(spark, [{"_row": i, **r} for i, r in enumerate(rows)])
    found = {(r["raw_row_num"], r["reason_code"]) for r in rules.quarantine(land, B.airports(spark), B.allowed_values(spark)).collect()}
    assert found == {
        (0, "NEGATIVE_FARE"), (1, "NEGATIVE_FARE"), (2, "NEGATIVE_LEAD_TIME"), (3, "IMPLAUSIBLE_DURATION"), (4, "IMPLAUSIBLE_DURATION")
    }
    staged = {r["raw_row_num"]: r for r in staging.stage(land, B.allowed_values(spark)).collect()}
    assert str(staged[5]["duration_hrs"]) == "2.0000" and staged[5]["days_before_departure"] is None
    assert staged[6]["has_fare_discrepancy"] is True
