"""Fare levels, connections and lookup suggestions against brute force, on rows made up for the tests."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random
import statistics
from decimal import Decimal

import pytest

from tarmac.operators import connections, fare_levels, lookup_matching

FACT = (
    "batch_id string, raw_row_num long, airline string, source_code string, destination_code string, travel_class string, seasonality string, "
    "departure_at timestamp_ntz, arrival_at timestamp_ntz, total_fare_reported_bdt decimal(12,2), has_fare_discrepancy boolean, is_peak_season boolean"
)
Row = collections.namedtuple("Row", "batch row airline source destination travel_class season departure arrival fare flagged peak")


@pytest.fixture(scope="module")
def rows():
    """Flights between six airports on 30 days; some without a fare, some repeated, a third of them of one airline."""
    rng, made = random.Random(11), []
    for i in range(3_000):
        source, destination = rng.sample("ABCDEF", 2)
        departure = dt.datetime(2025, 4, 15) + dt.timedelta(days=rng.randrange(30), minutes=30 * rng.randrange(48))
        fare = None if rng.random() < 0.03 else Decimal(rng.randint(1_000, 9_000)) / 4 * rng.choice([1] * 60 + [10])
        airline = rng.choice(["Big Air", "One Air", "Two Air", "Two air"])
        made.append(Row("b", i, airline, source, destination, rng.choice(["Economy", "ECONOMY", "Business"]), rng.choice(["Regular", "Eid"]),
                        departure, departure + dt.timedelta(minutes=30 * rng.randint(1, 9)), fare, rng.random() < 0.1, rng.random() < 0.3))
    return made + made[:5]


@pytest.fixture(scope="module")
def fact(spark, rows):
    return spark.createDataFrame(rows, FACT).repartition(5)


def priced(rows):
    return [r for r in rows if r.fare is not None]


def test_quantiles_of_merged_sketches_keep_the_rank_error(fact, rows):
    groups = collections.defaultdict(list)
    for r in priced(rows):
        groups[r.airline, "all"].append(r.fare)
        groups[r.airline, r.departure.strftime("%Y-%m")].append(r.fare)
    got = fare_levels.fares_by_period(fare_levels.daily_fare_sketches(fact)).collect()
    assert {(r["airline"], r["period"]): r["bookings"] for r in got} == {k: len(v) for k, v in groups.items()}
    for r in got:
        fares = groups[r["airline"], r["period"]]
        for q, value in ((0.5, r["median_fare_bdt"]), (0.95, r["p95_fare_bdt"])):
            assert sum(f < value for f in fares) / len(fares) <= q + 0.01
            assert sum(f <= value for f in fares) / len(fares) >= q - 0.01


def test_every_level_of_the_cube_is_its_own_total(fact, rows):
    expected = collections.defaultdict(list)
    for r in rows:
        for chosen in itertools.product([True, False], repeat=4):
            airline, route, travel_class, season = chosen
            key = (r.airline if airline else "*", r.source if route else "*", r.destination if route else "*", r.travel_class if travel_class else "*", r.season if season else "*")
            expected[key].append(r)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in fare_levels.fare_cube(fact).collect()}
    assert got.keys() == expected.keys()
    for key, members in expected.items():
        fares = [r.fare for r in priced(members)]
        mean = (sum(fares) / len(fares)).quantize(Decimal("0.01"), "ROUND_HALF_UP") if fares else None
        assert got[key] == (len(members), sum(fares), mean, sum(r.flagged for r in members))
    assert fare_levels.fare_cube(fact.where("false")).collect() == []


def test_level_shifts_are_found_on_the_planted_day(spark):
    def series(source, levels):
        return [Row("b", i, "A", source, "Z", "economy", "Regular", dt.datetime(2025, 5, 1) + dt.timedelta(days=i), None, Decimal(f), False, False) for i, f in enumerate(levels)]

    rng = random.Random(3)
    noisy = [1000 + rng.randint(-20, 20) for _ in range(12)] + [1500 + rng.randint(-20, 20) for _ in range(9)]
    peak = [r._replace(fare=Decimal(9_999), peak=True) for r in series("N", noisy)[:5]]
    made = [*series("N", noisy), *peak, *series("C", [700] * 30), *series("S", [1] * 6 + [9] * 7), *series("T", [5, 1] * 7)]
    got = {r["source_code"]: r for r in fare_levels.fare_level_shifts(spark.createDataFrame(made, FACT)).collect()}
    assert got.keys() == {"N", "T"}
    before, after = noisy[:12], noisy[12:]
    squares = lambda values: sum((v - statistics.mean(values)) ** 2 for v in values)
    assert got["N"]["shift_date"] == dt.date(2025, 5, 13) and got["N"]["travel_class"] == "ECONOMY"
    assert got["N"]["level_before"] == pytest.approx(statistics.mean(before)) and got["N"]["level_after"] == pytest.approx(statistics.mean(after))
    assert got["N"]["explained_share"] == pytest.approx(1 - (squares(before) + squares(after)) / squares(noisy))


def test_outliers_are_far_from_the_exact_median(fact, rows):
    markets = collections.defaultdict(list)
    for r in priced(rows):
        markets[r.source, r.destination, r.travel_class.upper()].append(r)
    expected = []
    for members in markets.values():
        median = statistics.median(r.fare for r in members)
        expected += [(r.batch, r.row, r.fare, len(members), median) for r in members if len(members) >= 10 and (r.fare > 3 * median or 3 * r.fare < median)]
    got = [tuple(r) for r in fare_levels.fare_outliers(fact).collect()]
    assert sorted(got) == sorted(expected) and got


def test_connections_equal_all_pairs_of_flights(fact, rows):
    some = [r for r in priced(rows) if r.departure.day < 22]
    best, direct = {}, {}
    for r in some:
        key = (r.source, r.destination, r.departure.date())
        direct[key] = min(direct.get(key, r.fare), r.fare)
    leaving = collections.defaultdict(list)
    for r in some:
        leaving[r.source].append(r)
    for a in some:
        for b in leaving[a.destination]:
            if b.destination != a.source and dt.timedelta(hours=1) <= b.departure - a.arrival <= dt.timedelta(hours=6):
                key = (a.source, b.destination, a.departure.date())
                best[key] = min(best.get(key, (a.fare + b.fare, "~")), (a.fare + b.fare, a.destination))
    got = connections.connecting_flights(fact.where("day(departure_at) < 22")).collect()
    assert {tuple(r)[:3]: (r["connection_fare_bdt"], r["via_code"], r["direct_fare_bdt"]) for r in got} == {k: (*v, direct.get(k)) for k, v in best.items()}


def test_few_flights_of_a_busy_route_are_joined(spark):
    rng, noon = random.Random(3), dt.datetime(2025, 5, 1, 12)
    leg = lambda i, source, destination, departure: Row("b", i, "A", source, destination, "e", "r", departure, departure + dt.timedelta(hours=1), Decimal(rng.randint(1_000, 90_000)), False, False)
    first = [leg(i, "A", "B", noon + dt.timedelta(seconds=20 * i)) for i in range(500)]
    second = [leg(i, "B", "C", noon + dt.timedelta(hours=3, seconds=20 * i)) for i in range(500)]
    pairs = connections.possible_connections(spark.createDataFrame(first + second, FACT), 1, 6)
    assert 0 < pairs.count() < 1_000


def test_cheapest_paths_equal_all_paths(spark):
    rng = random.Random(8)
    prices = {pair: Decimal(rng.choice([0, 1, 2, 2, 3, 9])) for pair in itertools.permutations("ABCDEFG", 2) if rng.random() < 0.35}
    flights = [Row("b", i, "A", s, d, "e", "r", None, None, price + extra, False, False) for i, ((s, d), price) in enumerate(prices.items()) for extra in (0, 5)]
    expected = {}
    for stops in range(2, 5):
        for path in itertools.permutations("ABCDEFG", stops):
            if all(leg in prices for leg in itertools.pairwise(path)):
                found = (sum(prices[leg] for leg in itertools.pairwise(path)), stops - 2, list(path))
                key = (path[0], path[-1])
                expected[key] = min(expected.get(key, found), found)
    got = connections.cheapest_connections(spark.createDataFrame(flights, FACT)).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == expected


def test_suggestions_equal_a_search_through_all_known_values(spark):
    def distance(a, b):
        last = range(len(b) + 1)
        for i, x in enumerate(a, 1):
            row = [i]
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
            last = row
        return last[-1]

    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("ABÉ ") for _ in range(n)).strip(" ") or "A"
    codes, labels = {word(3) for _ in range(12)}, {word(7) for _ in range(12)}
    gaps = {("airport_code", word(rng.randint(1, 6))) for _ in range(80)} | {("stopovers", word(rng.randint(4, 10))) for _ in range(80)} | {("stopovers", "A" * 3_000), ("seasonality", "EID")}
    gaps = {(f, v) for f, v in gaps if v not in (codes if f == "airport_code" else labels)}
    airports = spark.createDataFrame([(f" {c.lower()} ", "n", "1", "1") for c in [*codes, *codes]] + [(None, "n", "1", "1"), (" ", "n", "1", "1")], "airport_code string, n string, o string, d string")
    allowed = spark.createDataFrame([("stopovers", v, "") for v in labels], "field_name string, allowed_value string, numeric_equivalent string")
    expected = {}
    for field, value in gaps:
        known = {"airport_code": codes, "stopovers": labels}.get(field, ())
        near = sorted((distance(value, k), k) for k in known if abs(len(k) - len(value)) < 3)
        near = [n for n in near if n[0] <= 2 and n[0] == near[0][0]]
        expected[field, value] = (near[0][1], near[0][0], len(near)) if near else (None, None, 0)
    got = lookup_matching.lookup_suggestions(spark.createDataFrame(sorted(gaps), "lookup_field string, missing_value string"), airports, allowed).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == expected
