"""Analytics jobs over the rental tables: versions, quality, fleet, renters,
calendar series, estimates and demand models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentscope.operators import (
    accounting,
    customers,
    demand,
    enrich,
    estimates,
    fleet,
    landing,
    network,
    periods,
    quality,
    retention,
    timeseries,
    versions,
)
from rentscope.operators import kpis
from rentscope.sources import tables


def _tx(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.rentals(spark, base_dir)


# ------------------------------------------------------------ versions and quality


def current_rentals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per rental: exact repeats and superseded versions removed."""
    return versions.current_rentals(_tx(spark, base_dir))


def exact_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rental rows identical in every column that occur more than once, with copies."""
    return versions.exact_duplicate_rows(_tx(spark, base_dir))


def latest_user_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current version of each user profile."""
    return versions.latest_user_profile(tables.users(spark, base_dir))


def vehicle_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clean row per vehicle with a normalized vehicle type."""
    return versions.vehicle_catalog(tables.vehicles(spark, base_dir))


def orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rental rows and keys whose user, vehicle or location is not listed."""
    return quality.orphan_references(
        _tx(spark, base_dir),
        tables.users(spark, base_dir),
        tables.vehicles(spark, base_dir),
        tables.locations(spark, base_dir),
    )


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL count of every rental column."""
    return quality.null_profile(_tx(spark, base_dir))


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the five inputs and of the four KPI tables."""
    tx = _tx(spark, base_dir)
    named = {
        "rental_transactions": tx,
        "rental_landing": tables.landing(spark, base_dir),
        "users": tables.users(spark, base_dir),
        "vehicles": tables.vehicles(spark, base_dir),
        "locations": tables.locations(spark, base_dir),
        "location_kpis": kpis.location_kpis(tx),
        "daily_kpis": kpis.daily_kpis(tx),
        "user_metrics": kpis.user_metrics(tx),
        "user_day_kpis": kpis.user_day_kpis(tx),
    }
    return quality.table_row_counts(named)


def validate_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed text columns against the rental schema, with non-converting counts."""
    return landing.validate_schema(spark.read.parquet(tables.table_path(base_dir, "rental_landing")))


def validate_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landed line classified by the state of its start and end times."""
    return landing.timestamp_status(tables.landing(spark, base_dir))


def quarantine_landing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed lines rejected by ingest, with the first failing column."""
    return landing.quarantine_landing_rows(tables.landing(spark, base_dir))


def upsert_landing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated rentals with the valid landed rows merged in, one row per rental (no writes)."""
    batch = landing.ingest_landing_batch(tables.landing(spark, base_dir))
    return landing.upsert_rentals(_tx(spark, base_dir), batch)


# ------------------------------------------------------------ calendar series


def revenue_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per location and month with location subtotals and a grand total."""
    return timeseries.revenue_rollup(_tx(spark, base_dir))


def monthly_revenue_by_type_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue with one column per vehicle type."""
    return timeseries.monthly_revenue_by_type_pivot(_tx(spark, base_dir), tables.vehicles(spark, base_dir))


def rolling_7day_location_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location and day, revenue over that day and the six before."""
    return timeseries.rolling_7day_location_revenue(_tx(spark, base_dir))


def location_revenue_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each location's share of total revenue and its revenue rank."""
    return timeseries.location_revenue_share(_tx(spark, base_dir))


def weekday_hour_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pickups per weekday and hour of day, network-wide."""
    return timeseries.weekday_hour_demand(_tx(spark, base_dir))


def hourly_pickups_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pickups per location in one-hour tumbling windows."""
    return timeseries.hourly_pickups_by_location(_tx(spark, base_dir))


def duration_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rentals per duration band."""
    return timeseries.duration_histogram(_tx(spark, base_dir))


def late_arrivals_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per band of delay between return and export."""
    return timeseries.late_arrivals_profile(_tx(spark, base_dir))


def open_rentals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rentals not yet returned, with hours open so far."""
    return timeseries.open_rentals(_tx(spark, base_dir))


# ------------------------------------------------------------ fleet and network


def vehicle_utilization_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each day each vehicle was out on rent."""
    return fleet.vehicle_utilization_daily(_tx(spark, base_dir))


def overlapping_vehicle_rentals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of rentals of one vehicle whose intervals overlap."""
    return fleet.overlapping_vehicle_rentals(_tx(spark, base_dir))


def concurrent_rentals_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, the largest number of rentals open at one moment."""
    return fleet.concurrent_rentals_peak(_tx(spark, base_dir))


def idle_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed vehicles with no rental start in the last 30 days of data."""
    return fleet.idle_vehicles(_tx(spark, base_dir), tables.vehicles(spark, base_dir))


def top_vehicles_by_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten vehicles with the most rented hours."""
    return fleet.top_vehicles_by_hours(_tx(spark, base_dir))


def price_per_hour_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per rented hour for each vehicle type."""
    return fleet.price_per_hour_by_type(_tx(spark, base_dir), tables.vehicles(spark, base_dir))


def one_way_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips between each pickup and each different drop-off location."""
    return fleet.one_way_flows(_tx(spark, base_dir))


def location_net_flow_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location and day: departures, arrivals and net change."""
    return fleet.location_net_flow_daily(_tx(spark, base_dir))


def location_flow_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of locations in the one-way trip network."""
    return network.location_flow_rank(_tx(spark, base_dir))


def location_stock_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location and day, net vehicles gained that day and since the first day."""
    return fleet.location_stock_change(_tx(spark, base_dir))


def vehicle_idle_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Idle hours between a vehicle's consecutive rentals."""
    return fleet.vehicle_idle_gaps(_tx(spark, base_dir))


def landing_resent_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed lines sent more than once, with their first file."""
    return landing.resent_lines(tables.landing(spark, base_dir))


# ------------------------------------------------------------ renters


def user_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: rentals, spend, first and last rental and active span."""
    return customers.user_lifetime_value(_tx(spark, base_dir))


def user_rank_in_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three spenders at each pickup location."""
    return customers.user_rank_in_location(_tx(spark, base_dir))


def user_rental_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time between each rental and the same user's previous one."""
    return customers.user_rental_gaps(_tx(spark, base_dir))


def user_trip_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's rentals grouped into trips separated by 48 idle hours."""
    return customers.user_trip_sessions(_tx(spark, base_dir))


def monthly_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users by month of first rental and how many rent in each later month."""
    return customers.monthly_cohort_retention(_tx(spark, base_dir))


def inactive_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active user accounts with no rental at all."""
    return customers.inactive_users(tables.users(spark, base_dir), _tx(spark, base_dir))


def user_vehicle_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rentals of each user in each vehicle type, with shares."""
    return customers.user_vehicle_type_mix(_tx(spark, base_dir), tables.vehicles(spark, base_dir))


# ------------------------------------------------------------ estimates and models


def amount_quantiles_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median and 90th percentile of amounts per location."""
    return estimates.amount_quantiles_by_location(_tx(spark, base_dir))


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of amounts per location."""
    return estimates.approx_amount_quantiles(_tx(spark, base_dir))


def approx_distinct_users_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct renters per start day."""
    return estimates.approx_distinct_users_by_day(_tx(spark, base_dir))


def approx_top_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users holding the most rental rows."""
    return estimates.approx_top_users(_tx(spark, base_dir))


def sampled_revenue_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue estimated from a 1% sample of rental rows."""
    return estimates.sampled_revenue_estimate(_tx(spark, base_dir))


def amount_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rentals more than three deviations from their location's mean amount."""
    return estimates.amount_outliers(_tx(spark, base_dir))


def amount_duration_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vehicle type, a least-squares line of amount on rental hours."""
    return estimates.amount_duration_fit(_tx(spark, base_dir), tables.vehicles(spark, base_dir))


def location_demand_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Locations clustered by position and demand profile."""
    return demand.location_demand_clusters(_tx(spark, base_dir), tables.locations(spark, base_dir))


def daily_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-week daily pickups per location."""
    return demand.daily_demand_forecast(_tx(spark, base_dir), tables.locations(spark, base_dir))


def ingest_landing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid landed lines converted to the rental schema (no writes)."""
    return landing.ingest_landing_batch(tables.landing(spark, base_dir))


def user_churn_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance that each renter stays away for 60 days, beside what then happened."""
    return demand.user_churn_scores(_tx(spark, base_dir))


# ------------------------------------------------------------ prices, profiles, restatements


def amount_vs_daily_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charged amounts against the vehicle's list price for the rented days."""
    return enrich.amount_vs_daily_rate(_tx(spark, base_dir), tables.vehicles(spark, base_dir))


def enriched_rental_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rentals with vehicle, branches and the renter's profile at pick-up (no writes)."""
    return enrich.enriched_rentals(
        _tx(spark, base_dir),
        tables.users(spark, base_dir),
        tables.vehicles(spark, base_dir),
        tables.locations(spark, base_dir),
    )


def location_fleet_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles standing at each location at the end of each UTC day."""
    return fleet.location_fleet_stock(
        _tx(spark, base_dir), tables.fleet_snapshot(spark, base_dir), tables.locations(spark, base_dir)
    )


def revenue_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each month's revenue changed as later exports arrived."""
    return timeseries.revenue_restatement(_tx(spark, base_dir))


# ------------------------------------------------------------ accounting and retention


def accrued_revenue_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by the day it was earned, per pickup location, with the part still to be earned."""
    return accounting.accrued_revenue_daily(_tx(spark, base_dir))


def landing_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of the lines of each landed file, and what that did to revenue."""
    return accounting.landing_file_audit(tables.landing(spark, base_dir), _tx(spark, base_dir))


def renter_return_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of renters still away after so many days since their last trip."""
    return retention.renter_return_curve(_tx(spark, base_dir))


def frequent_branch_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sequences of pickup locations that at least 5% of all renters follow."""
    return retention.frequent_branch_sequences(_tx(spark, base_dir))


def location_revenue_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods of steady daily revenue per pickup location."""
    return periods.location_revenue_periods(_tx(spark, base_dir))
