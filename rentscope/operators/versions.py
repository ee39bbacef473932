"""Version and duplicate handling: current rentals, profiles, catalogs.

Picking "the latest version per key" is written as a grouped `max` over a
struct whose leading fields are the ordering keys. Unlike a window with
`row_number`, the aggregate runs partially on the map side, so a key with
very many versions or copies is folded down before the shuffle and never has
to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.functions.text import normalize_label
from rentscope.operators.sequences import previous_row
from rentscope.sources.schemas import RENTAL_COLUMNS

# Ordering of rental versions: latest export first, then the larger amount,
# then the later return; NULL sorts lowest in each.
VERSION_ORDER = ["ingested_at", "total_amount", "rental_end_time"]

_VERSION = "__version"


def latest_by_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row that is greatest on `order` (NULL lowest).

    `columns` limits the carried columns (pruning); by default every column of
    `df` is kept, in its original order.
    """
    columns = list(df.columns) if columns is None else list(columns)
    carried = [c for c in columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + carried]).alias(_VERSION)
    picked = df.groupBy(*keys).agg(F.max(packed).alias(_VERSION))
    out_cols = [c for c in columns if c in keys] + [F.col(f"{_VERSION}.{c}").alias(c) for c in columns if c not in keys]
    return picked.select(*out_cols).select(*columns)


def current_rentals(rentals: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One current row per non-NULL rental_id.

    The current row has the latest `ingested_at`; among equals the larger
    `total_amount`, then the later `rental_end_time` (NULL lowest). Remaining
    ties are identical rows. Pass `columns` to carry only what a caller needs.
    """
    columns = list(RENTAL_COLUMNS) if columns is None else list(columns)
    if "rental_id" not in columns:
        columns = ["rental_id"] + columns
    return latest_by_key(rentals.where(F.col("rental_id").isNotNull()), ["rental_id"], VERSION_ORDER, columns)


def exact_duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows that occur more than once, with their number of copies.

    Grouping treats NULL as equal to NULL, which is what "identical" means here.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def latest_user_profile(users: DataFrame) -> DataFrame:
    """The version with the greatest `updated_at` for each user_id."""
    return latest_by_key(users, ["user_id"], ["updated_at"])


def user_history_scd2(users: DataFrame) -> DataFrame:
    """Type-2 history of user profiles with [valid_from, valid_to) intervals.

    Exact repeats count once. Each user's versions form a chain in
    `updated_at` order; `valid_to` is the next version's `updated_at`.
    """
    versions = latest_by_key(
        users.where(F.col("user_id").isNotNull() & F.col("updated_at").isNotNull()),
        ["user_id", "updated_at"],
        [],
        ["user_id", "updated_at", "email", "phone_number", "address", "is_active"],
    )
    # The next version of the same user, found per (user, day) with a day-level
    # carry, so a user with very many versions is not one window partition.
    chained = previous_row(versions, "user_id", ["updated_at"], ["updated_at"], prefix="next_", descending=True)
    valid_to = F.col("next_updated_at")
    return chained.select(
        "user_id",
        F.col("updated_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        normalize_label("email").alias("email"),
        "phone_number",
        "address",
        "is_active",
    )


def vehicle_catalog(vehicles: DataFrame) -> DataFrame:
    """One row per vehicle_id with the vehicle type trimmed and lower-cased."""
    one_per_vehicle = latest_by_key(vehicles, ["vehicle_id"], [])
    return one_per_vehicle.withColumn("vehicle_type", normalize_label("vehicle_type"))


def vehicle_types(vehicles: DataFrame) -> DataFrame:
    """(vehicle_id, vehicle_type) with one row per non-NULL vehicle id."""
    return (
        vehicles.where(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(F.max(normalize_label("vehicle_type")).alias("vehicle_type"))
    )
