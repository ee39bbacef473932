"""Top-k reports and ranks.

Global top-k is `orderBy(...).limit(k)`, which Spark plans as
TakeOrderedAndProject: each partition keeps its own k best rows and only
those reach the final merge. Per-group top-k uses `row_number() <= k`, which
Spark plans with a partial WindowGroupLimit before the shuffle, so a group
with very many members sends at most k rows per map partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.operators.kpis import daily_kpis, location_kpis, max_revenue_by_day, user_metrics


def top_k(df: DataFrame, metric: str, key: str | list[str], k: int) -> DataFrame:
    """The k rows with the largest `metric` (NULL last), ties by key ascending (NULL last)."""
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.desc_nulls_last(metric)] + [F.asc_nulls_last(c) for c in keys]
    return df.orderBy(*order).limit(k)


def top_revenue_days(rentals: DataFrame, k: int = 5) -> DataFrame:
    """The k start days with the highest revenue, from the daily KPI rows."""
    per_day = max_revenue_by_day(daily_kpis(rentals))
    return top_k(per_day, "total_revenue", "rental_date", k)


def top_users_by_spend(rentals: DataFrame, k: int = 5) -> DataFrame:
    """The k user_metrics rows (NULL user included) with the largest spend."""
    return top_k(user_metrics(rentals), "total_spent", "user_id", k)


def top_locations_by_max_transaction(rentals: DataFrame, k: int = 5) -> DataFrame:
    """The k location_kpis rows with the largest single transaction."""
    return top_k(location_kpis(rentals), "max_transaction", "pickup_location", k)


def preview(df: DataFrame, n: int = 10, order: list[str] | None = None) -> DataFrame:
    """First n rows in a fixed order (ascending, NULLs last on each column)."""
    order = order or ["rental_id", "ingested_at", "total_amount"]
    return df.orderBy(*[F.asc_nulls_last(c) for c in order]).limit(n)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k (no gaps, no shared ranks) within each group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)

