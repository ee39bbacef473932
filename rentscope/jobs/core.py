"""The batch KPI jobs: location, daily, user and user-day tables, their
top-5 reports, and the measures they are assembled from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentscope.functions import time as time_functions
from rentscope.operators import kpis, rankings
from rentscope.sources import tables


def location_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pickup location: revenue, transactions, amount stats, distinct vehicles, hours."""
    return kpis.location_kpis(tables.rentals(spark, base_dir))


def daily_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC start day: transactions and revenue, with the global amount extremes."""
    return kpis.daily_kpis(tables.rentals(spark, base_dir))


def user_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: total spend and mean rental duration in seconds."""
    return kpis.user_metrics(tables.rentals(spark, base_dir))


def user_day_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and start day: day count, whole-day revenue and all-time user figures."""
    return kpis.user_day_kpis(tables.rentals(spark, base_dir))


def top_revenue_days(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k start days with the highest revenue."""
    return rankings.top_revenue_days(tables.rentals(spark, base_dir), k)


def top_users_by_spend(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k users (NULL user included) who spent the most."""
    return rankings.top_users_by_spend(tables.rentals(spark, base_dir), k)


def top_locations_by_max_transaction(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k pickup locations with the largest single transaction."""
    return rankings.top_locations_by_max_transaction(tables.rentals(spark, base_dir), k)


def preview(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """First n rental rows by rental_id, ingested_at, total_amount (NULLs last)."""
    return rankings.preview(tables.rentals(spark, base_dir), n)


def kpi_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct days and users covered by the user-day KPI table."""
    return kpis.kpi_coverage(kpis.user_day_kpis(tables.rentals(spark, base_dir)))


def avg_transaction_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean amount over all rental rows."""
    return kpis.avg_transaction_value(tables.rentals(spark, base_dir))


def duration_by_vehicle_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and mean rental hours per normalized vehicle type."""
    return kpis.duration_by_vehicle_type(tables.rentals(spark, base_dir), tables.vehicles(spark, base_dir))


def user_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions and revenue per user."""
    return kpis.user_engagement(tables.rentals(spark, base_dir))


def rental_hours_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total rental hours per user."""
    return kpis.rental_hours_by_user(tables.rentals(spark, base_dir))


def location_day_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions and revenue per pickup location and start day."""
    return kpis.location_day_kpis(tables.rentals(spark, base_dir))


def vehicle_type_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rentals, revenue, mean amount and distinct vehicles per vehicle type."""
    return kpis.vehicle_type_kpis(tables.rentals(spark, base_dir), tables.vehicles(spark, base_dir))


def cumulative_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue with running total and day-over-day change."""
    return kpis.cumulative_daily_revenue(tables.rentals(spark, base_dir))


# Measures the KPI tables are assembled from, exposed on their own.


def revenue_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per pickup location (NULL location included)."""
    return kpis.revenue_by_location(tables.rentals(spark, base_dir))


def transactions_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-NULL rental ids per pickup location."""
    return kpis.transactions_by_location(tables.rentals(spark, base_dir))


def amount_stats_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, largest and smallest amount per pickup location."""
    return kpis.amount_stats_by_location(tables.rentals(spark, base_dir))


def unique_vehicles_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct vehicles per pickup location."""
    return kpis.unique_vehicles_by_location(tables.rentals(spark, base_dir))


def duration_revenue_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and whole-second rental hours per pickup location."""
    return kpis.duration_revenue_by_location(tables.rentals(spark, base_dir))


def transactions_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-NULL rental ids per UTC start day (NULL day included)."""
    return kpis.transactions_by_day(tables.rentals(spark, base_dir))


def revenue_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per UTC start day (NULL day included)."""
    return kpis.revenue_by_day(tables.rentals(spark, base_dir))


def global_amount_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest and smallest amount over the whole rental table."""
    return kpis.global_amount_extremes(tables.rentals(spark, base_dir))


def transactions_by_user_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-NULL rental ids per user and UTC start day."""
    return kpis.transactions_by_user_day(tables.rentals(spark, base_dir))


def amount_stats_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest, smallest and mean amount per user."""
    return kpis.amount_stats_by_user(tables.rentals(spark, base_dir))


def max_revenue_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily table collapsed to one revenue per day."""
    return kpis.max_revenue_by_day(kpis.daily_kpis(tables.rentals(spark, base_dir)))


def join_daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily table built by joining per-metric aggregates (cross-check form)."""
    return kpis.join_daily_metrics(tables.rentals(spark, base_dir))


def location_kpis_named(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location KPIs with branch name, city and region."""
    return kpis.location_kpis_named(tables.rentals(spark, base_dir), tables.locations(spark, base_dir))


# Row-level building blocks, each over the whole rental table.


def parquet_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rental table read from Parquet with its declared schema."""
    return tables.rentals(spark, base_dir)


def normalize_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rental rows with start and end cast to timestamps (unparseable values become NULL)."""
    return time_functions.normalize_timestamps(tables.rentals(spark, base_dir))


def with_rental_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rental rows with their UTC start day as yyyy-MM-dd."""
    return kpis.with_rental_date(tables.rentals(spark, base_dir))


def with_duration_seconds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rental rows with end minus start in whole seconds."""
    return kpis.with_duration_seconds(tables.rentals(spark, base_dir))


def with_duration_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rental rows with the whole-second duration in hours."""
    return kpis.with_duration_hours(tables.rentals(spark, base_dir))
