"""Renter analytics over current rentals: lifetime value, gaps, trips,
cohorts, ranks and type mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.text import normalize_label
from rentscope.functions.time import MICROS_PER_HOUR, month_text, utc_date, utc_month_number
from rentscope.operators import sequences
from rentscope.operators.rankings import top_k_per_group
from rentscope.operators.versions import current_rentals, latest_user_profile, vehicle_types

TRIP_GAP_HOURS = 48


def user_lifetime_value(rentals: DataFrame) -> DataFrame:
    """Per user: rentals, spend, first and last start and the days between them."""
    cur = current_rentals(rentals, ["user_id", "rental_start_time", "total_amount"]).where(F.col("user_id").isNotNull())
    agg = cur.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.sum("total_amount").alias("total_spent"),
        F.min("rental_start_time").alias("first_rental"),
        F.max("rental_start_time").alias("last_rental"),
    )
    return agg.withColumn("active_days", F.datediff(utc_date("last_rental"), utc_date("first_rental")).cast("int"))


def user_rank_in_location(rentals: DataFrame, k: int = 3) -> DataFrame:
    """The k biggest spenders at each pickup location (ties by user_id)."""
    cur = current_rentals(rentals, ["user_id", "pickup_location", "total_amount"]).where(
        F.col("pickup_location").isNotNull() & F.col("user_id").isNotNull() & F.col("total_amount").isNotNull()
    )
    spent = cur.groupBy("pickup_location", "user_id").agg(F.sum("total_amount").alias("spent"))
    ranked = top_k_per_group(spent, ["pickup_location"], [F.desc("spent"), F.asc("user_id")], k, "spend_rank")
    return ranked.select("pickup_location", F.col("spend_rank").cast("int"), "user_id", "spent")


def user_rental_gaps(rentals: DataFrame) -> DataFrame:
    """For each rental, the same user's previous rental and the hours since its start."""
    cur = current_rentals(rentals, ["user_id", "rental_start_time"]).where(
        F.col("user_id").isNotNull() & F.col("rental_start_time").isNotNull()
    )
    with_prev = sequences.previous_row(
        cur, "user_id", ["rental_start_time", "rental_id"], ["rental_id", "rental_start_time"]
    )
    gap = (F.unix_micros("rental_start_time") - F.unix_micros("previous_rental_start_time")) / F.lit(float(MICROS_PER_HOUR))
    return with_prev.select(
        "rental_id",
        "user_id",
        F.col("previous_rental_id"),
        gap.alias("gap_hours"),
    )


def user_trip_sessions(rentals: DataFrame, gap_hours: int = TRIP_GAP_HOURS) -> DataFrame:
    """Group each user's rentals into trips.

    Rentals are ordered by start, then rental_id; a rental opens a new trip
    when it starts `gap_hours` or more after the latest return among the
    user's earlier rentals.
    """
    cur = current_rentals(rentals, ["user_id", "rental_start_time", "rental_end_time", "total_amount"]).where(
        F.col("user_id").isNotNull()
        & F.col("rental_start_time").isNotNull()
        & F.col("rental_end_time").isNotNull()
        & (F.col("rental_end_time") >= F.col("rental_start_time"))
    )
    order = ["rental_start_time", "rental_id"]
    with_max = sequences.running_max_before(cur, "user_id", order, "rental_end_time", "latest_end_before")
    opens = F.col("latest_end_before").isNull() | (
        F.unix_micros("rental_start_time") - F.unix_micros("latest_end_before") >= gap_hours * MICROS_PER_HOUR
    )
    numbered = sequences.running_count(with_max, "user_id", order, opens, "trip_number")
    return numbered.groupBy("user_id", "trip_number").agg(
        F.min("rental_start_time").alias("trip_start"),
        F.max("rental_end_time").alias("trip_end"),
        F.count(F.lit(1)).alias("rentals"),
        F.sum("total_amount").alias("total_spent"),
    ).drop("trip_number")


def monthly_cohort_retention(rentals: DataFrame) -> DataFrame:
    """Per first-rental month: how many of its users rent in each later month."""
    cur = current_rentals(rentals, ["user_id", "rental_start_time"]).where(
        F.col("user_id").isNotNull() & F.col("rental_start_time").isNotNull()
    )
    user_months = cur.groupBy("user_id", utc_month_number("rental_start_time").alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_user = Window.partitionBy("user_id")
    with_cohort = user_months.withColumn("cohort", F.min("month").over(per_user))
    counts = with_cohort.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_after")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    per_cohort = Window.partitionBy("cohort")
    size = F.max(F.when(F.col("months_after") == 0, F.col("active_users"))).over(per_cohort)
    return counts.select(
        month_text("cohort").alias("cohort_month"),
        F.col("months_after").cast("int"),
        "active_users",
        size.alias("cohort_size"),
    )


def inactive_users(users: DataFrame, rentals: DataFrame) -> DataFrame:
    """Users whose latest profile is active and who appear in no rental row."""
    latest = latest_user_profile(users).where(F.col("is_active"))
    renters = rentals.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    idle = latest.join(renters, "user_id", "left_anti")
    return idle.select("user_id", normalize_label("email").alias("email"), "created_at")


def user_vehicle_type_mix(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Rentals per (user, normalized vehicle type) and their share of the user's rentals."""
    cur = current_rentals(rentals, ["user_id", "vehicle_id"]).where(F.col("user_id").isNotNull())
    per_vehicle = cur.groupBy("user_id", "vehicle_id").agg(F.count(F.lit(1)).alias("n"))
    typed = per_vehicle.join(vehicle_types(vehicles), "vehicle_id", "left")
    mix = typed.groupBy("user_id", "vehicle_type").agg(F.sum("n").cast("long").alias("rentals"))
    total = F.sum("rentals").over(Window.partitionBy("user_id"))
    return mix.select("user_id", "vehicle_type", "rentals", (F.col("rentals") / total).alias("share"))

