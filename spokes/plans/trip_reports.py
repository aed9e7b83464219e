"""Trip report jobs: each takes the session and the tables folder and returns a DataFrame.

The reports over the chart sample draw a repeatable 1% sample (seed 42).
The sample itself (and its profile) is the indexed 12-column table over
enriched trips; tables that only count or measure sampled trips read the
same rows straight from the cleaned trips, skipping the station lookup and
the global sort behind the index. The ``*_all_trips`` variants run over
every cleaned trip.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.operators import aliases, balance, campaign, charts, daily, distributions, flows, forecast, in_use, monthly, nearby, quality, riders, stations
from spokes.operators.sample import sample_rows, trip_sample
from spokes.plans.trip_tables import cleaned_trips, enriched_trips, raw_trips
from spokes.plans.trip_tables import stations as station_table
from spokes.session import checkpointed, work_dir
from spokes.sources.tables import write_table

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42
#: Trips from then on are scored by what earlier ones show.
CAMPAIGN_START = dt.datetime(2023, 3, 1)


def chart_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The indexed 12-column chart sample."""
    return trip_sample(enriched_trips(spark, tables_dir), SAMPLE_FRACTION, SAMPLE_SEED)


def sampled_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of the chart sample without index or station uuids, for tables that only count or measure them."""
    return sample_rows(cleaned_trips(spark, tables_dir), SAMPLE_FRACTION, SAMPLE_SEED)


# Weekday report

def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daily_summary(cleaned_trips(spark, tables_dir))


def daily_summary_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daily_summary_rows(cleaned_trips(spark, tables_dir)).select(
        "year_month", "member_type", "day_number", "start_day_of_week", "is_max_rides",
        "day_count", "max_duration", "avg_duration")


def busiest_weekdays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.busiest_weekdays(cleaned_trips(spark, tables_dir))


# Stations

def station_id_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_id_report(cleaned_trips(spark, tables_dir))


def station_validation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_validation_counts(station_table(spark, tables_dir))


def unvalidated_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.unvalidated_stations(station_table(spark, tables_dir))


# Monthly reports

def monthly_member_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = cleaned_trips(spark, tables_dir)
    return monthly.monthly_member_stats_from_stations(cleaned, station_table(spark, tables_dir))


def monthly_usage_brief(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_usage_brief(cleaned_trips(spark, tables_dir))


def station_month_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = cleaned_trips(spark, tables_dir)
    return monthly.station_ride_counts_from_stations(cleaned, station_table(spark, tables_dir))


def monthly_bike_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.bike_ride_counts(cleaned_trips(spark, tables_dir))


def flatten_member_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The flattened rows drop the bike and station arrays, so the brief (one
    # scan, no station dimension) gives the same rows as the full statistics.
    return charts.flatten_member_usage(monthly_usage_brief(spark, tables_dir))


def usage_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.usage_units(flatten_member_usage(spark, tables_dir))


def monthly_rides_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.monthly_rides_pivot(usage_units(spark, tables_dir))


def monthly_duration_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.monthly_duration_pivot(usage_units(spark, tables_dir))


# Shares and crosstabs

def member_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.member_share(sampled_trips(spark, tables_dir))


def member_share_all_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.member_share(cleaned_trips(spark, tables_dir))


def bike_type_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.bike_type_crosstab(sampled_trips(spark, tables_dir))


def bike_type_crosstab_all_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.bike_type_crosstab(cleaned_trips(spark, tables_dir))


def station_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.station_crosstab(sampled_trips(spark, tables_dir)).orderBy(
        F.col("Total").desc(), "start_station_name")


def top_start_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.top_start_stations(sampled_trips(spark, tables_dir))


def top_start_stations_all_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.top_start_stations(cleaned_trips(spark, tables_dir))


def rider_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.rider_counts(sampled_trips(spark, tables_dir))


def mean_duration_by_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.mean_duration_by_member(sampled_trips(spark, tables_dir))


def mean_duration_by_member_all_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.duration_by_member(cleaned_trips(spark, tables_dir))


# Data quality of the delivered files

def late_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_trip_counts(raw_trips(spark, tables_dir))


def repeated_ride_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_ride_ids(raw_trips(spark, tables_dir))


# Distributions

def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.duration_histogram(sampled_trips(spark, tables_dir))


def duration_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.duration_box_stats(sampled_trips(spark, tables_dir), "member_type")


def duration_box_stats_by_bike(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.duration_box_stats(sampled_trips(spark, tables_dir), "rideable_type")


def duration_box_stats_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.duration_box_stats_approx(cleaned_trips(spark, tables_dir), "member_type")


def duration_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.duration_density(sampled_trips(spark, tables_dir))


def describe_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.describe_trips(chart_sample(spark, tables_dir))


def trip_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.trip_overview(sampled_trips(spark, tables_dir))


def station_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips between each pair of stations, with the flow back."""
    return flows.station_flows(cleaned_trips(spark, tables_dir))


def station_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The names each station has had, grouped by the ids they share."""
    return aliases.station_aliases(raw_trips(spark, tables_dir))


def daily_bike_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes leaving, arriving and needed at midnight, per station and day."""
    return balance.daily_bike_balance(cleaned_trips(spark, tables_dir))


def locate_dockless_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the trips with the nearest station's name where a bike was away from a dock; returns the places."""
    trips = raw_trips(spark, tables_dir)
    located = checkpointed(nearby.nearest_stations(nearby.dockless_places(trips), nearby.known_stations(trips)))
    write_table(nearby.fill_dockless_ends(trips, located), out_dir or work_dir(spark, "located_trips"))
    return located


def membership_likelihood(spark: SparkSession, tables_dir: str, since: dt.datetime = CAMPAIGN_START) -> DataFrame:
    """How likely each later trip is a member's; casual trips that score high are worth a campaign."""
    return riders.membership_likelihood(cleaned_trips(spark, tables_dir), since)


def bikes_in_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bikes are out at once in each hour."""
    return in_use.bikes_in_use(cleaned_trips(spark, tables_dir))


def campaign_sites(spark: SparkSession, tables_dir: str, sites: int = 10, reach_m: float = 500.0) -> DataFrame:
    """The stations where advertisements reach the most casual trips together."""
    known = nearby.known_stations(raw_trips(spark, tables_dir))
    return campaign.campaign_sites(cleaned_trips(spark, tables_dir), known, sites, reach_m)


def station_ride_forecast(spark: SparkSession, tables_dir: str, since: dt.datetime = CAMPAIGN_START) -> DataFrame:
    """Trips expected at each station in the twelve months from ``since`` on, beside those that then started."""
    return forecast.station_ride_forecast(cleaned_trips(spark, tables_dir), since)
