"""Every job over a folder of tables, by name, for runners and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from spokes.plans import audit_reports, exports, trip_reports, trip_store, trip_tables

#: A job takes the session, the folder of tables and its own parameters by name, most of which have defaults.
Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    "clean_trips": trip_tables.write_cleaned_trips,
    "build_stations": trip_tables.write_stations,
    "enrich_trips": trip_tables.write_enriched_trips,
    "build_trip_tables": trip_tables.build_trip_tables,
    "refresh_trip_reports": trip_store.refresh_trip_reports,
    "daily_summary": trip_reports.daily_summary,
    "daily_summary_flat": trip_reports.daily_summary_flat,
    "daily_summary_json_export": exports.daily_summary_json_export,
    "busiest_weekdays": trip_reports.busiest_weekdays,
    "station_id_lists": trip_reports.station_id_lists,
    "station_validation_counts": trip_reports.station_validation_counts,
    "unvalidated_stations": trip_reports.unvalidated_stations,
    "monthly_member_stats": trip_reports.monthly_member_stats,
    "monthly_usage_brief": trip_reports.monthly_usage_brief,
    "station_month_rides": trip_reports.station_month_rides,
    "monthly_bike_usage": trip_reports.monthly_bike_usage,
    "flatten_member_usage": trip_reports.flatten_member_usage,
    "usage_units": trip_reports.usage_units,
    "monthly_rides_pivot": trip_reports.monthly_rides_pivot,
    "monthly_duration_pivot": trip_reports.monthly_duration_pivot,
    "trip_sample": trip_reports.chart_sample,
    "member_share": trip_reports.member_share,
    "member_share_all_trips": trip_reports.member_share_all_trips,
    "bike_type_crosstab": trip_reports.bike_type_crosstab,
    "bike_type_crosstab_all_trips": trip_reports.bike_type_crosstab_all_trips,
    "station_crosstab": trip_reports.station_crosstab,
    "top_start_stations": trip_reports.top_start_stations,
    "top_start_stations_all_trips": trip_reports.top_start_stations_all_trips,
    "rider_counts": trip_reports.rider_counts,
    "mean_duration_by_member": trip_reports.mean_duration_by_member,
    "mean_duration_by_member_all_trips": trip_reports.mean_duration_by_member_all_trips,
    "late_trip_counts": trip_reports.late_trip_counts,
    "repeated_ride_ids": trip_reports.repeated_ride_ids,
    "station_flows": trip_reports.station_flows,
    "station_aliases": trip_reports.station_aliases,
    "daily_bike_balance": trip_reports.daily_bike_balance,
    "locate_dockless_trips": trip_reports.locate_dockless_trips,
    "membership_likelihood": trip_reports.membership_likelihood,
    "bikes_in_use": trip_reports.bikes_in_use,
    "campaign_sites": trip_reports.campaign_sites,
    "station_ride_forecast": trip_reports.station_ride_forecast,
    "duration_histogram": trip_reports.duration_histogram,
    "duration_box_stats": trip_reports.duration_box_stats,
    "duration_box_stats_by_bike": trip_reports.duration_box_stats_by_bike,
    "duration_box_stats_approx": trip_reports.duration_box_stats_approx,
    "duration_density": trip_reports.duration_density,
    "describe_trips": trip_reports.describe_trips,
    "trip_overview": trip_reports.trip_overview,
    "monthly_stats_export": exports.monthly_stats_export,
    "sample_export": exports.sample_export,
    "chart_tables_refresh": exports.chart_tables_refresh,
    "managed_vault_list": audit_reports.managed_vault_list,
    "login_item_ages": audit_reports.login_item_ages,
    "expiry_report": audit_reports.expiry_report,
    "expiry_report_all_vaults": audit_reports.expiry_report_all_vaults,
    "expired_count": audit_reports.expired_count,
    "expiry_notifications": audit_reports.expiry_notifications,
    "delivery_log": audit_reports.delivery_log,
    "resend_failed_notifications": audit_reports.resend_failed_notifications,
    "hand_over_logins": audit_reports.hand_over_logins,
    "credential_audit_run": audit_reports.credential_audit_run,
}
