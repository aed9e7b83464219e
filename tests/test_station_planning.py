"""Station aliases, bike balance, nearest stations, member habits and the audit run, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spokes.operators import balance
from spokes.operators.aliases import station_aliases
from spokes.operators.audit import vault_summary
from spokes.operators.balance import daily_bike_balance
from spokes.operators.nearby import fill_dockless_ends, nearest_stations
from spokes.operators.riders import membership_likelihood
from spokes.plans import audit_reports, trip_reports
from spokes.sources.exports import VERBATIM_CSV
from tests.conftest import data_dir

ENDS = "start_station_name string, start_station_id string, end_station_name string, end_station_id string"


def groups_by_hand(links: list[tuple]) -> dict[str, frozenset]:
    group = {n: {n} for n, _ in links if n is not None}
    for ids in {i for _, i in links if i is not None}:
        joined = set().union(*(group[n] for n, i in links if i == ids and n is not None))
        for n in joined:
            group[n] = joined
    return {n: frozenset(g) for n, g in group.items()}


def test_aliases_join_long_chains_and_hubs(spark):
    chain = [(f"c{i}", str(j)) for i in range(60) for j in (i, i + 1)]
    hub = [(f"h{i}", "hub.0") for i in range(80)] + [("other ", "hub")]
    odd = [("alone", None), (None, "5"), ("Café", "x"), ("cafe", "x.0.0"), ("", "x"), ("c0", "0.0")]
    links = chain + hub + odd
    random.Random(1).shuffle(links)
    rows = [(*a, *b) for a, b in zip(links[::2], links[1::2], strict=False)] * 2
    used = [(n, i[:-2] if i and i.endswith(".0") else i) for r in rows for n, i in (r[:2], r[2:])]
    expected, ends = groups_by_hand(used), Counter(n for n, _ in used)
    found = station_aliases(spark.createDataFrame(rows, ENDS)).collect()
    assert len(found) == len(expected)
    for r in found:
        group = expected[r.station_name]
        ids = sorted({i for n, i in used if n in group and i is not None})
        assert (r.group_name, r.group_size, r.group_ids, r.trip_ends) == (min(group), len(group), ", ".join(ids) if ids else None, ends[r.station_name])


def test_bikes_needed_equal_a_simulation(spark):
    pick, base = random.Random(2), dt.datetime(2024, 1, 1, 22)
    trips = []
    for _ in range(1500):  # most trips use one station, many share an instant, some pass midnight
        start = base + dt.timedelta(minutes=pick.randrange(300))
        trips.append((pick.choice(["hot", "hot", "hot", "b", None]), start, pick.choice(["hot", "b", "c", None]), start + dt.timedelta(minutes=pick.randrange(90)), pick.choice([1, 1, 1, 0])))
    frame = spark.createDataFrame(trips, "start_station_name string, started_at timestamp_ntz, end_station_name string, ended_at timestamp_ntz, trip_duration_seconds long")
    days = defaultdict(list)
    for a, start, b, end, seconds in trips:
        if seconds:
            days[a, start.date()].append((start, 1))
            days[b, end.date()].append((end, 0))
    expected = {}
    for (name, day), moves in days.items():
        stock = lowest = 0
        for _, leaves in sorted(moves):
            stock += 1 - 2 * leaves
            lowest = min(lowest, stock)
        leaving = sum(m for _, m in moves)
        if name is not None:
            expected[name, day] = (leaving, len(moves) - leaving, len(moves) - 2 * leaving, -lowest)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in daily_bike_balance(frame).collect()} == expected


def test_bike_balance_takes_more_tasks_for_more_trips(spark, monkeypatch):
    at = F.timestamp_seconds(F.col("id") * 600).cast("timestamp_ntz")
    trips = spark.range(1000).select(F.lit("a").alias("start_station_name"), at.alias("started_at"), F.lit("b").alias("end_station_name"),
                                     at.alias("ended_at"), F.lit(1).alias("trip_duration_seconds"))
    whole = daily_bike_balance(trips)
    monkeypatch.setattr(balance, "TRIPS_PER_TASK", 50)
    dealt = daily_bike_balance(trips)
    assert (whole.rdd.getNumPartitions(), dealt.rdd.getNumPartitions()) == (1, 21)
    assert sorted(whole.collect()) == sorted(dealt.collect())


def metres(a: tuple, b: tuple) -> float:
    (p, q), (r, s) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6_371_000 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def test_nearest_stations_equal_all_distances(spark):
    pick = random.Random(3)
    stations = [(f"s{i:03d}", 41.9 + pick.uniform(-.2, .2), -87.6 + pick.uniform(-.2, .2)) for i in range(150)]
    stations += [("fiji", -17.0, 179.99), ("pole", 89.9, 10.0), ("twin b", 10.0, 10.0), ("twin a", 10.0, 10.0)]
    places = [(round(41.9 + pick.uniform(-.3, .3), 2), round(-87.6 + pick.uniform(-.3, .3), 2)) for _ in range(120)]
    places += [(-17.0, -179.99), (89.9, -170.0), (0.0, 0.0), (10.0, 10.0), (-41.9, 92.4), (-90.0, 0.0), stations[0][1:]]
    places = sorted(set(places))
    found = nearest_stations(spark.createDataFrame(places, "lat double, lng double"), spark.createDataFrame(stations, "station string, lat double, lng double")).collect()
    assert len(found) == len(places)
    for r in found:
        away = {n: metres((r.lat, r.lng), (a, b)) for n, a, b in stations}
        least = min(away.values())
        assert r.distance_m == pytest.approx(least, abs=1e-3)
        assert r.nearest_station == min(n for n, m in away.items() if m <= least + 1e-3)


def test_only_dockless_ends_take_the_nearest_name(spark):
    fields = ENDS + ", start_lat double, start_lng double, end_lat double, end_lng double"
    trips = spark.createDataFrame([(None, None, "B", None, 1.0, 2.0, 1.0, 2.0), (None, "7", None, None, 1.0, 2.0, 3.0, None), (None, None, None, None, 1.0, 2.0, 1.0, 2.0)], fields)
    located = spark.createDataFrame([(1.0, 2.0, "Near")], "lat double, lng double, nearest_station string")
    filled = fill_dockless_ends(trips, located)
    assert filled.columns == trips.columns
    assert sorted(map(str, ((r[0], r[2]) for r in filled.collect()))) == sorted(map(str, [("Near", "B"), (None, None), ("Near", "Near")]))
    none = nearest_stations(located.select("lat", "lng"), spark.createDataFrame([], "station string, lat double, lng double")).collect()
    assert [(r.nearest_station, r.distance_m) for r in none] == [(None, None)]


def test_members_score_above_casual_riders(spark):
    scored = trip_reports.membership_likelihood(spark, data_dir("sf0.01")).toPandas()
    member, rank = scored.member_type == "member", scored.member_probability.rank()
    n, m = member.sum(), (~member).sum()
    assert (rank[member].sum() - n * (n + 1) / 2) / (n * m) >= 0.6
    assert abs(scored.member_probability.mean() - member.mean()) <= 0.1 and scored.member_probability.between(0, 1).all()


def test_scores_without_anything_to_learn_from(spark):
    trips = spark.createDataFrame(
        [("a", None, dt.datetime(2024, 1, d), "member", None, None, 60) for d in (1, 2)],
        "ride_id string, rideable_type string, started_at timestamp_ntz, member_type string, start_station_name string, end_station_name string, trip_duration_seconds long")
    assert [r.member_probability for r in membership_likelihood(trips, dt.datetime(2024, 1, 2)).collect()] == [1.0]
    assert [r.member_probability for r in membership_likelihood(trips, dt.datetime(2023, 1, 1)).collect()] == [0.5, 0.5]


def test_audit_figures_equal_the_written_files(spark, tmp_path):
    tables, out = data_dir("sf0.001"), str(tmp_path / "audit")
    rows = audit_reports.credential_audit_run(spark, tables, dt.datetime(2024, 5, 1), 30, out_dir=out).collect()
    expired = sum(r.expired_items for r in rows)
    report = spark.read.options(**VERBATIM_CSV, multiLine=True).csv(f"{out}/report")
    messages = spark.read.json(f"{out}/messages")
    assert expired == report.count() == messages.count() > 0
    ages = [int(r.itemAge) for r in report.collect()]
    assert ages == sorted(ages, reverse=True) and min(ages) >= 30


def test_audit_of_a_vault_that_may_not_be_managed(spark):
    vaults = spark.createDataFrame([("a", "A", True), ("b", "A", True), ("c", "C", False)], "id string, name string, can_manage boolean")
    items = spark.createDataFrame([("1", "a", "LOGIN", "2024-01-01T00:00:00Z", "u"), ("2", "a", "LOGIN", "never", "u"), ("3", "c", "LOGIN", "2024-01-01T00:00:00Z", "u")],
                                  "id string, vault_id string, category string, updated_at string, last_edited_by string").withColumn("title", F.lit("t"))
    users = spark.createDataFrame([("u", "SUSPENDED")], "id string, state string")
    found = vault_summary(items, vaults, users, dt.datetime(2024, 7, 1), 90, ["a", "b", "c"])
    assert sorted(tuple(r) for r in found.collect()) == [("a", "A", 2, 1, 182, 1, 0), ("b", "A", 0, 0, None, 0, 0)]
