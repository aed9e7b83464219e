"""Campaign sites, bikes in use, the ride forecast and logins to hand over, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from spokes.operators.audit import hand_over_logins
from spokes.operators.campaign import campaign_sites
from spokes.operators.forecast import network_forecast, station_ride_forecast
from spokes.operators.in_use import bikes_in_use
from spokes.plans import trip_reports
from tests.conftest import data_dir
from tests.test_station_planning import metres

TRIPS = "start_station_name string, started_at timestamp_ntz, ended_at timestamp_ntz, trip_duration_seconds long, member_type string, start_lat double, start_lng double"


def trip(start: dt.datetime, seconds: float, rider: str | None = "casual", lat: float | None = None, lng: float | None = None, name: str | None = "s") -> tuple:
    return name, start, start + dt.timedelta(seconds=seconds), int(seconds), rider, lat, lng


def test_bikes_in_use_equal_a_simulation(spark):
    pick, base = random.Random(1), dt.datetime(2024, 3, 30, 20)
    trips = [trip(base + dt.timedelta(minutes=pick.randrange(500)), 60 * pick.randrange(90), pick.choice(["member", "casual", "guest", None])) for _ in range(400)]
    trips += [trip(base, 3600), trip(base + dt.timedelta(hours=20), 3 * 86400, "member"), trip(base + dt.timedelta(hours=22, microseconds=250), 7200)]
    spent, starts, moves = defaultdict(Counter), Counter(), []
    for _, start, end, seconds, rider, *_ in trips:
        if seconds <= 0:
            continue
        starts[start.replace(minute=0, second=0, microsecond=0)] += 1
        moves += [(end, -1), (start, 1)]
        at = start
        while at < end:
            hour = at.replace(minute=0, second=0, microsecond=0)
            until = min(end, hour + dt.timedelta(hours=1))
            spent[hour][None] += (until - at) / dt.timedelta(hours=1)
            if rider in ("member", "casual"):
                spent[hour][rider] += (until - at) / dt.timedelta(hours=1)
            at = until
    peaks, out = Counter(), 0
    moves = sorted(moves + [(hour, 0) for hour in spent])  # returns come first, then a look at each full hour
    for at, change in moves:
        out += change
        hour = at.replace(minute=0, second=0, microsecond=0)
        peaks[hour] = max(peaks[hour], out)
    found = bikes_in_use(spark.createDataFrame(trips, TRIPS)).collect()
    assert len(found) == len(spent)
    for r in found:
        times = spent[r.hour_start]
        assert (r.trips_started, r.peak_bikes) == (starts[r.hour_start], peaks[r.hour_start])
        assert (r.mean_bikes, r.member_bikes, r.casual_bikes) == pytest.approx((times[None], times["member"], times["casual"]))


def test_campaign_sites_equal_choosing_by_hand(spark):
    pick = random.Random(2)
    stations = [(f"s{i:02d}", 41.9 + pick.uniform(-.01, .01), -87.6 + pick.uniform(-.01, .01)) for i in range(40)] + [("far", 0.0, 180.0)]
    starts = [(round(41.9 + pick.uniform(-.015, .015), 3), round(-87.6 + pick.uniform(-.015, .015), 3)) for _ in range(500)] + [(0.0, -179.999)] * 2 + [(50.0, 50.0)]
    trips = [trip(dt.datetime(2023, pick.randrange(1, 13), 5), 60, "casual", *at) for at in starts]
    other = [trip(dt.datetime(2023, 1, 1), 60, "member", *stations[0][1:]), trip(dt.datetime(2023, 1, 1), 60, "casual", None, 1.0), trip(dt.datetime(2023, 1, 1), 0, "casual", *stations[0][1:])]
    reach = {n: {i for i, at in enumerate(starts) if metres(at, (a, b)) <= 500} for n, a, b in stations}
    expected, done = [], set()
    while len(expected) < 60:
        name = min(reach, key=lambda n: (-len(reach[n] - done), n))
        new = reach[name] - done
        if not new:
            break
        done |= new
        months = Counter(trips[i][1].month for i in new)
        expected.append((len(expected) + 1, name, len(new), pytest.approx(len(done) / len(starts)), min(months, key=lambda m: (-months[m], m))))
    places = spark.createDataFrame(stations, "station string, lat double, lng double")
    found = campaign_sites(spark.createDataFrame(trips + other, TRIPS), places, sites=60).orderBy("site_rank").collect()
    assert [(r.site_rank, r.station_name, r.new_trips, r.reached_share, r.peak_month) for r in found] == expected
    assert campaign_sites(spark.createDataFrame([], TRIPS), places).count() == 0


def test_forecast_beats_repeating_last_year(spark):
    rows = trip_reports.station_ride_forecast(spark, data_dir("sf0.01")).toPandas()
    assert (rows.groupby("station_name").size() == 12).all() and (rows.expected_rides >= 0).all()
    assert ((rows.expected_rides - rows.rides) ** 2).sum() <= 0.8 * ((rows.rides_year_before - rows.rides) ** 2).sum()


def test_forecast_reads_nothing_later_and_lists_only_earlier_stations(spark):
    since = dt.datetime(2023, 3, 1)
    earlier = [trip(dt.datetime(2022, m, 3), 60, name="a") for m in range(1, 13)] + [trip(dt.datetime(2021, 5, 3), 60, name="b"), trip(since, 0, name="b")]
    later = [trip(since, 60, name="a"), trip(since, 60, name="new"), trip(dt.datetime(2024, 2, 29), 60, name="b")]
    before, after = ({(r.station_name, r.year_month): r for r in station_ride_forecast(spark.createDataFrame(t, TRIPS), since).collect()} for t in (earlier, earlier + later))
    assert set(before) == set(after) and len(after) == 24
    assert all(before[k].expected_rides == after[k].expected_rides for k in after)
    assert (after["a", "2023-03"].rides, after["a", "2023-03"].rides_year_before, after["b", "2024-02"].rides, before["b", "2024-02"].rides) == (1, 1, 1, 0)
    assert station_ride_forecast(spark.createDataFrame(later, TRIPS), since).count() == 0


def test_network_forecast_carries_growth_forward():
    totals = {m: 100 * 2 ** (m // 12) // (1 + m % 2) for m in range(24)}
    assert network_forecast(totals, 24) == pytest.approx([400, 200] * 6)
    assert network_forecast({5: 10}, 6) == [10.0] * 12
    assert network_forecast({}, 6) == [0.0] * 12


def test_logins_go_to_the_busiest_active_person_of_the_vault(spark):
    vaults = spark.createDataFrame([("v", "V", True), ("w", "W", True), ("x", "X", False)], "id string, name string, can_manage boolean")
    users = spark.createDataFrame([("bot", "ACTIVE", "SERVICE_ACCOUNT", "b@e.org"), ("u1", "ACTIVE", "MEMBER", "1@e.org"), ("u2", "ACTIVE", "GUEST", None), ("gone", "SUSPENDED", "MEMBER", "g@e.org")],
                                  "id string, state string, type string, email string")
    edits = [("v", "bot")] * 5 + [("v", "u2"), ("v", "u1"), ("v", "gone"), ("v", None), ("w", "gone"), ("w", "bot"), ("x", "gone")]
    items = spark.createDataFrame([(f"i{n:02d}", "T", v, v, "login", e, "2025-01-01T00:00:00Z" if n != 7 else "?") for n, (v, e) in enumerate(edits)],
                                  "id string, title string, vault_id string, vault_name string, category string, last_edited_by string, updated_at string")
    found = [tuple(r) for r in hand_over_logins(items, vaults, users, dt.datetime(2025, 1, 11)).collect()]
    asked, nobody = '{"itemTitle":"T","user_email":"1@e.org"}', '{"itemTitle":"T","user_email":null}'
    assert found == [("i08", "v", 10, None, "u1", 1, asked), ("i09", "w", 10, "SUSPENDED", None, None, nobody), ("i07", "v", None, "SUSPENDED", "u1", 1, asked)]
