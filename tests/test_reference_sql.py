"""Every job compared with its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from spokes.plans import audit_reports, exports, trip_reports, trip_tables
from spokes.plans import reference_sql as sql
from tests.conftest import assert_same_rows, duck_rows, spark_rows

CASES = {
    "clean_trips": (trip_tables.cleaned_trips, sql.CLEAN_TRIPS),
    "stations": (trip_tables.stations, sql.STATIONS),
    "enriched_trips": (trip_tables.enriched_trips, sql.ENRICHED_TRIPS),
    "daily_summary": (trip_reports.daily_summary, sql.DAILY_SUMMARY),
    "daily_summary_flat": (trip_reports.daily_summary_flat, sql.DAILY_SUMMARY_FLAT),
    "daily_summary_json_export": (exports.daily_summary_json_export, sql.DAILY_SUMMARY),
    "busiest_weekdays": (trip_reports.busiest_weekdays, sql.BUSIEST_WEEKDAYS),
    "station_id_lists": (trip_reports.station_id_lists, sql.STATION_ID_LISTS),
    "station_validation_counts": (trip_reports.station_validation_counts, sql.STATION_VALIDATION_COUNTS),
    "unvalidated_stations": (trip_reports.unvalidated_stations, sql.UNVALIDATED_STATIONS),
    "monthly_member_stats": (trip_reports.monthly_member_stats, sql.MONTHLY_MEMBER_STATS),
    "monthly_usage_brief": (trip_reports.monthly_usage_brief, sql.MONTHLY_USAGE_BRIEF),
    "station_month_rides": (trip_reports.station_month_rides, sql.STATION_MONTH_RIDES),
    "monthly_bike_usage": (trip_reports.monthly_bike_usage, sql.MONTHLY_BIKE_USAGE),
    "flatten_member_usage": (trip_reports.flatten_member_usage, sql.FLATTEN_MEMBER_USAGE),
    "usage_units": (trip_reports.usage_units, sql.USAGE_UNITS),
    "monthly_rides_pivot": (trip_reports.monthly_rides_pivot, sql.MONTHLY_RIDES_PIVOT),
    "monthly_duration_pivot": (trip_reports.monthly_duration_pivot, sql.MONTHLY_DURATION_PIVOT),
    "trip_sample": (trip_reports.chart_sample, sql.TRIP_SAMPLE),
    "sample_export": (exports.sample_export, sql.TRIP_SAMPLE),
    "member_share": (trip_reports.member_share, sql.MEMBER_SHARE),
    "member_share_all_trips": (trip_reports.member_share_all_trips, sql.MEMBER_SHARE_ALL_TRIPS),
    "bike_type_crosstab": (trip_reports.bike_type_crosstab, sql.BIKE_TYPE_CROSSTAB),
    "bike_type_crosstab_all_trips": (trip_reports.bike_type_crosstab_all_trips, sql.BIKE_TYPE_CROSSTAB_ALL_TRIPS),
    "station_crosstab": (trip_reports.station_crosstab, sql.STATION_CROSSTAB),
    "top_start_stations": (trip_reports.top_start_stations, sql.TOP_START_STATIONS),
    "top_start_stations_all_trips": (trip_reports.top_start_stations_all_trips, sql.TOP_START_STATIONS_ALL_TRIPS),
    "rider_counts": (trip_reports.rider_counts, sql.RIDER_COUNTS),
    "mean_duration_by_member": (trip_reports.mean_duration_by_member, sql.MEAN_DURATION_BY_MEMBER),
    "mean_duration_by_member_all_trips": (trip_reports.mean_duration_by_member_all_trips,
                                          sql.MEAN_DURATION_BY_MEMBER_ALL_TRIPS),
    "late_trip_counts": (trip_reports.late_trip_counts, sql.LATE_TRIP_COUNTS),
    "repeated_ride_ids": (trip_reports.repeated_ride_ids, sql.REPEATED_RIDE_IDS),
    "duration_histogram": (trip_reports.duration_histogram, sql.DURATION_HISTOGRAM),
    "duration_box_stats": (trip_reports.duration_box_stats, sql.DURATION_BOX_STATS),
    "duration_box_stats_by_bike": (trip_reports.duration_box_stats_by_bike, sql.DURATION_BOX_STATS_BY_BIKE),
    "duration_density": (trip_reports.duration_density, sql.DURATION_DENSITY),
    "trip_overview": (trip_reports.trip_overview, sql.TRIP_OVERVIEW),
    "managed_vault_list": (audit_reports.managed_vault_list, sql.MANAGED_VAULT_LIST),
    "login_item_ages": (audit_reports.login_item_ages, sql.LOGIN_ITEM_AGES),
    "expiry_report": (audit_reports.expiry_report, sql.EXPIRY_REPORT),
    "expiry_report_all_vaults": (audit_reports.expiry_report_all_vaults, sql.EXPIRY_REPORT_ALL_VAULTS),
    "expired_count": (audit_reports.expired_count, sql.EXPIRED_COUNT),
    "expiry_notifications": (audit_reports.expiry_notifications, sql.EXPIRY_NOTIFICATIONS),
    "delivery_log": (audit_reports.delivery_log, sql.DELIVERY_LOG),
    "resend_failed_notifications": (audit_reports.resend_failed_notifications, sql.RESEND_FAILED_NOTIFICATIONS),
    "station_flows": (trip_reports.station_flows, sql.STATION_FLOWS),
    "station_aliases": (trip_reports.station_aliases, sql.STATION_ALIASES),
    "daily_bike_balance": (trip_reports.daily_bike_balance, sql.DAILY_BIKE_BALANCE),
    "credential_audit_run": (audit_reports.credential_audit_run, sql.CREDENTIAL_AUDIT_RUN),
    "hand_over_logins": (audit_reports.hand_over_logins, sql.HAND_OVER_LOGINS),
    "bikes_in_use": (trip_reports.bikes_in_use, sql.BIKES_IN_USE),
}

#: Sums of many doubles, added in a different order by each engine.
LOOSE = {"duration_density": 7}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(name, spark, duck, sf_dir):
    job, query = CASES[name]
    digits = LOOSE.get(name, 9)
    assert_same_rows(spark_rows(job(spark, sf_dir), digits), duck_rows(duck, query, digits))


def test_approximate_quartiles_hold_their_rank_bound(spark, duck, sf_dir):
    got = {r["member_type"]: r for r in trip_reports.duration_box_stats_approx(spark, sf_dir).collect()}
    exact = duck_rows(duck, sql.DURATION_BOX_STATS_APPROX_EXACT_PARTS)
    assert {r["member_type"] for r in exact} == set(got)
    for row in exact:
        mine = got[row["member_type"]]
        assert mine["n"] == row["n"]
        assert mine["min_minutes"] == pytest.approx(row["min_minutes"])
        assert mine["max_minutes"] == pytest.approx(row["max_minutes"])
        values = [v for (v,) in duck.execute(
            "SELECT trip_duration_seconds / 60 FROM (" + sql.CLEAN_TRIPS + ") "
            "WHERE trip_duration_seconds > 0 AND member_type = ? ORDER BY 1", [row["member_type"]]).fetchall()]
        n = len(values)
        for p, q in ((0.25, mine["q1"]), (0.5, mine["median"]), (0.75, mine["q3"])):
            exact_rank = max(1, -(-int(p * n * 1_000_000) // 1_000_000))
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks, f"{q} is not a value of the group"
            assert min(abs(r - exact_rank) for r in ranks) <= 0.001 * n + 1
