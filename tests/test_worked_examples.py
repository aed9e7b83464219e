"""Hand-worked cases: small made-up inputs whose results were worked out by hand.

They catch a misreading that a job and its reference SQL could share.
"""

from __future__ import annotations

import datetime as dt

import pytest

from spokes.operators import audit, clean, daily, monthly, stations
from spokes.schemas import RAW_TRIPS, VAULT_ITEMS, VAULT_USERS, VAULTS

P = (41.9, -87.63)
G = "4190087630"


def _trip(ride, bike, start, seconds, rider, s_name, s_id, e_name, e_id, s_at=None, e_at=None):
    started = dt.datetime.fromisoformat(start)
    s_lat, s_lng = s_at or (None, None)
    e_lat, e_lng = e_at or (None, None)
    return (ride, bike, started, started + dt.timedelta(seconds=seconds), s_name, s_id, e_name, e_id,
            s_lat, s_lng, e_lat, e_lng, rider, "202401-tripdata.csv")


# Made-up trips covering the station repair rules.
TRIPS = [
    _trip("t1", "classic_bike", "2024-01-07 10:00:00", 600, "member", "Alpha", "9.0", "Beta", "20"),
    _trip("t2", "electric_bike", "2024-01-08 10:00:00", 301, "member", "Alpha", "10", "Alpha", "9"),
    _trip("t3", "classic_bike", "2024-01-07 11:00:00", 90000, "casual", None, "30.0", None, "40"),
    _trip("t4", "electric_bike", "2024-01-07 12:00:00", 0, "casual", None, None, None, None, P, P),
    _trip("t5", "classic_bike", "2024-02-05 09:00:00", -5, "casual", "Gamma", None, "Alpha", "10", P),
    _trip("t6", "classic_bike", "2024-02-05 10:00:00", 60, "member", None, "20", "Beta", "20"),
    _trip("t7", None, "2024-02-06 10:00:00", 120, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    return clean.clean_trips(spark.createDataFrame(TRIPS, RAW_TRIPS))


def test_cleaning_repairs_names_and_ids(cleaned):
    got = {r.ride_id: (r.start_station_name, r.start_station_id, r.end_station_name, r.end_station_id)
           for r in cleaned.collect()}
    assert got == {
        "t1": ("Alpha", "9", "Beta", "20"),
        "t2": ("Alpha", "10", "Alpha", "9"),
        "t3": ("30.0", "30", None, "40"),
        "t4": (G, G, G, G),
        "t5": ("Gamma", G, "Alpha", "10"),
        "t6": ("20", "20", "Beta", "20"),
        "t7": (None, None, None, None),
    }


def test_cleaning_durations_and_weekday(cleaned):
    got = {r.ride_id: (r.trip_duration_seconds, r.trip_duration.total_seconds(), r.start_day_of_week)
           for r in cleaned.collect()}
    assert got["t3"] == (90000, 90000.0, "Sunday")
    assert got["t5"] == (-5, -5.0, "Monday")
    assert got["t2"][2] == "Monday"


def test_stations_without_overrides(cleaned):
    rows = sorted(((r.station_name or "", r.combined_start_ids, r.combined_end_ids, r.validation)
                   for r in stations.build_stations(cleaned).collect()), key=repr)
    assert rows == sorted([
        ("", None, None, False),
        ("20", "20", "20", True),
        ("20", "20", "20", True),
        ("30.0", "30", "30", True),
        ("40", "40", "40", True),
        (G, G, G, True),
        ("Alpha", "10, 9", "10, 9", True),
        ("Gamma", G, G, True),
    ], key=repr)


def test_station_uuids_are_unique_and_repeatable(cleaned):
    first = [r.uuid for r in stations.build_stations(cleaned).collect()]
    again = [r.uuid for r in stations.build_stations(cleaned.repartition(3)).collect()]
    assert len(set(first)) == len(first) == 8
    assert sorted(first) == sorted(again)


def test_override_breaks_validation(spark, cleaned):
    overrides = spark.createDataFrame([("Alpha", "9", None)], "station_name string, start_ids string, end_ids string")
    alpha = [r for r in stations.build_stations(cleaned, overrides).collect() if r.station_name == "Alpha"][0]
    assert (alpha.combined_start_ids, alpha.combined_end_ids, alpha.validation) == ("9", "10, 9", False)


def test_attaching_uuids_keeps_every_trip(cleaned):
    enriched = stations.attach_station_uuids(cleaned, stations.build_stations(cleaned))
    rows = {r.ride_id: r for r in enriched.collect()}
    assert len(rows) == 7 and enriched.count() == 7
    assert {k for k, r in rows.items() if r.end_station_uuid is None} == {"t1", "t3", "t6", "t7"}
    assert rows["t7"].start_station_uuid is None


def test_daily_summary(cleaned):
    got = {(r.year_month, r.member_type): [tuple(e) for e in r.day_metrics]
           for r in daily.daily_summary(cleaned).collect()}
    assert got == {
        ("2024-01", "casual"): [(None, "Total", 2, "01:00:00", "12:30:00"), (True, "Sunday", 2, "01:00:00", "12:30:00")],
        ("2024-01", "member"): [(None, "Total", 2, "00:10:00", "00:07:31"), (True, "Sunday", 1, "00:10:00", "00:10:00"),
                                (True, "Monday", 1, "00:05:01", "00:05:01")],
        ("2024-02", None): [(None, "Total", 1, "00:02:00", "00:02:00")],
        ("2024-02", "casual"): [(None, "Total", 1, "23:59:55", "23:59:55"), (True, "Monday", 1, "23:59:55", "23:59:55")],
        ("2024-02", "member"): [(None, "Total", 1, "00:01:00", "00:01:00"), (True, "Monday", 1, "00:01:00", "00:01:00")],
    }


def test_monthly_member_stats(cleaned):
    enriched = stations.attach_station_uuids(cleaned, stations.build_stations(cleaned))
    got = {}
    for row in monthly.monthly_member_stats(enriched).collect():
        for u in row.member_usage:
            bikes = None if u.bike_usage is None else [tuple(b) for b in u.bike_usage]
            tops = None if u.top_stations is None else [(t.station_name, t.total_rides) for t in u.top_stations]
            got[(row.year_month, u.member_type)] = (u.total_rides, u.max_duration, u.avg_duration, bikes, tops)
    assert got == {
        ("2024-01", "member"): (2, "00:10:00", "00:07:31", [("classic_bike", 1), ("electric_bike", 1)], [("Alpha", 2)]),
        ("2024-01", "casual"): (1, "01:00:00", "01:00:00", [("classic_bike", 1)], [("30.0", 1)]),
        ("2024-02", "member"): (1, "00:01:00", "00:01:00", [("classic_bike", 1)], [("20", 1)]),
        ("2024-02", "casual"): (0, None, None, None, None),
    }


def _item(item_id, updated_at, editor):
    return (item_id, f"Login {item_id}", 1, ("v1", "Ops"), "LOGIN", editor, "2020-01-01T00:00:00Z", updated_at,
            None, None, None)


# Made-up vault metadata; no real account or secret is involved.
ITEMS = [
    _item("i1", "2024-03-03T00:00:00Z", "u1"),
    _item("i2", "2024-03-03T00:00:01Z", "u1"),
    _item("i3", "2024-03-02T23:00:00-06:00", "u1"),
    _item("i4", "2024-06-01T01:00:00Z", "u1"),
    _item("i5", "2023-06-01T00:00:00Z", "u2"),
]
USERS = [("u1", "Ann", "ann@example.com", "MEMBER", "ACTIVE", "2020-01-01T00:00:00Z"),
         ("u2", "Bob", "bob@example.com", "MEMBER", "SUSPENDED", "2020-01-01T00:00:00Z")]
VAULT_ROWS = [("v1", "Ops", "USER_CREATED", True, "2020-01-01T00:00:00Z")]
AS_OF = dt.datetime(2024, 6, 1)


def test_item_ages_and_report(spark):
    items = spark.createDataFrame(ITEMS, VAULT_ITEMS)
    vaults = spark.createDataFrame(VAULT_ROWS, VAULTS)
    ages = {r.item_id: r.age_days for r in audit.login_item_ages(items, vaults, AS_OF).collect()}
    assert ages == {"i1": 90, "i2": 89, "i3": 90, "i4": -1, "i5": 366}
    report = audit.expiry_report(items, vaults, AS_OF, 90, ["v1"])
    assert [r.itemID for r in report.collect()] == ["i5", "i1", "i3"]
    assert audit.expired_count(report).first().expired_items == 3


def test_unmanaged_vault_is_not_audited(spark):
    items = spark.createDataFrame(ITEMS, VAULT_ITEMS)
    vaults = spark.createDataFrame([("v1", "Ops", "USER_CREATED", False, "2020-01-01T00:00:00Z")], VAULTS)
    assert audit.expiry_report(items, vaults, AS_OF, 90, ["v1"]).count() == 0


def test_outbox_keeps_inactive_editor_with_null_email(spark):
    items = spark.createDataFrame(ITEMS, VAULT_ITEMS)
    vaults = spark.createDataFrame(VAULT_ROWS, VAULTS)
    users = spark.createDataFrame(USERS, VAULT_USERS)
    out = {r.item_id: r.message for r in audit.notification_outbox(items, vaults, users, AS_OF).collect()}
    assert out["i5"] == '{"itemTitle":"Login i5","user_email":null}'
    assert out["i1"] == '{"itemTitle":"Login i1","user_email":"ann@example.com"}'
    assert set(out) == {"i1", "i3", "i5"}


def test_unparsable_update_time_never_expires(spark):
    items = spark.createDataFrame([_item("bad", "last tuesday", "u1"), _item("odd", "2024-02-30T00:00:00Z", "u1")],
                                  VAULT_ITEMS)
    vaults = spark.createDataFrame(VAULT_ROWS, VAULTS)
    ages = {r.item_id: r.age_days for r in audit.login_item_ages(items, vaults, AS_OF).collect()}
    assert ages == {"bad": None, "odd": None}
    assert audit.expiry_report(items, vaults, AS_OF, 0, ["v1"]).count() == 0
