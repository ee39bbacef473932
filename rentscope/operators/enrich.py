"""Rentals with what the other tables say about their vehicle, branches and renter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.functions.time import MICROS_PER_DAY
from rentscope.operators.sequences import previous_row
from rentscope.operators.versions import current_rentals, latest_by_key, vehicle_catalog

START, END, AMOUNT = "rental_start_time", "rental_end_time", "total_amount"
ENRICHED_COLUMNS = [
    "rental_id", "user_id", "vehicle_id", START, END, "pickup_location", "dropoff_location", AMOUNT,
    "vehicle_type", "daily_rate", "pickup_city", "pickup_region", "dropoff_city", "dropoff_region",
    "user_is_active", "license_expiry",
]


def _attach(rentals: DataFrame, details: DataFrame, key: str, in_force=None) -> DataFrame:
    """Left join of rentals with `details` on `key`, at most one match each.

    Rentals without the key match nothing; a second join column spreads them by
    rental, so they do not gather in one task.
    """
    spread = F.when(F.col(key).isNull(), F.col("rental_id")).otherwise(F.lit(0))
    left = rentals.withColumn("__spread", spread).alias("l")
    right = details.where(F.col(key).isNotNull()).withColumn("__spread", F.lit(0).cast("long")).alias("r")
    match = (F.col(f"l.{key}") == F.col(f"r.{key}")) & (F.col("l.__spread") == F.col("r.__spread"))
    if in_force is not None:
        match = match & in_force
    added = [F.col(f"r.{c}") for c in details.columns if c != key]
    return left.join(right, match, "left").select(*[F.col(f"l.{c}") for c in rentals.columns], *added)


def amount_vs_daily_rate(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Each current rental's amount against the vehicle's daily rate for the started days."""
    cur = current_rentals(rentals, ["vehicle_id", START, END, AMOUNT])
    priced = _attach(cur, latest_by_key(vehicles, ["vehicle_id"], [], ["vehicle_id", "daily_rate"]), "vehicle_id")
    micros = F.unix_micros(END) - F.unix_micros(START)
    days = F.when(micros > 0, F.ceil(micros / F.lit(MICROS_PER_DAY))).cast("long")
    difference = F.col("difference")
    return (
        priced.withColumn("rented_days", days)
        .withColumn("expected_amount", F.col("rented_days") * F.col("daily_rate"))
        .withColumn("difference", F.round(F.col(AMOUNT) - F.col("expected_amount"), 2))
        .select(
            "rental_id",
            "vehicle_id",
            AMOUNT,
            "rented_days",
            "expected_amount",
            "difference",
            F.when(difference < 0, "under").when(difference > 0, "over").when(difference == 0, "equal").alias("charge_flag"),
        )
    )


def profile_periods(users: DataFrame) -> DataFrame:
    """Status and licence of each profile version, with the period it was in force."""
    dated = users.where(F.col("user_id").isNotNull() & F.col("updated_at").isNotNull())
    columns = ["user_id", "updated_at", "is_active", "driver_license_expiry"]
    versions = latest_by_key(dated, ["user_id", "updated_at"], [], columns)
    chained = previous_row(versions, "user_id", ["updated_at"], ["updated_at"], prefix="next_", descending=True)
    return chained.select(
        "user_id",
        F.col("updated_at").alias("valid_from"),
        F.col("next_updated_at").alias("valid_to"),
        F.col("is_active").alias("user_is_active"),
        F.col("driver_license_expiry").alias("license_expiry"),
    )


def enriched_rentals(rentals: DataFrame, users: DataFrame, vehicles: DataFrame, locations: DataFrame) -> DataFrame:
    """Every current rental with its vehicle, both branches and the renter's
    profile as it was at pick-up. Unknown or missing keys leave NULLs."""
    out = current_rentals(rentals, ENRICHED_COLUMNS[:8])
    out = _attach(out, vehicle_catalog(vehicles).select("vehicle_id", "vehicle_type", "daily_rate"), "vehicle_id")
    branches = latest_by_key(locations, ["location_id"], [], ["location_id", "city", "region"])
    for end in ("pickup", "dropoff"):
        named = branches.toDF(f"{end}_location", f"{end}_city", f"{end}_region")
        out = _attach(out, named, f"{end}_location")
    at_pickup = (F.col(f"l.{START}") >= F.col("r.valid_from")) & (
        F.col("r.valid_to").isNull() | (F.col(f"l.{START}") < F.col("r.valid_to"))
    )
    return _attach(out, profile_periods(users), "user_id", at_pickup).select(*ENRICHED_COLUMNS)
