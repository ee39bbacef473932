"""Data-quality reports over the curated tables.

Each report is a single aggregate (or a join of pre-aggregated keys), so it
scans its input once and shuffles only per-key summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: its NULL count and the table's row count."""
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
    )
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"), F.col("__rows").alias("row_count"))
        for c in df.columns
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# Reference columns of a rental row and the dimension key each must exist in.
REFERENCES = [
    ("user_id", "users", "user_id"),
    ("vehicle_id", "vehicles", "vehicle_id"),
    ("pickup_location", "locations", "location_id"),
    ("dropoff_location", "locations", "location_id"),
]


def orphan_references(rentals: DataFrame, users: DataFrame, vehicles: DataFrame, locations: DataFrame) -> DataFrame:
    """Per reference column: rental rows and distinct values missing from the dimension.

    One scan of the rentals unpivots the four references to (column, key)
    pairs and folds them to one row per distinct pair before the anti join
    with the tagged dimension keys, so a hot key moves as a single row.
    """
    dims = {"users": users, "vehicles": vehicles, "locations": locations}
    stacked = ", ".join(f"'{col}', {col}" for col, _, _ in REFERENCES)
    refs = (
        rentals.selectExpr(f"stack({len(REFERENCES)}, {stacked}) AS (column_name, key)")
        .where(F.col("key").isNotNull())
        .groupBy("column_name", "key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = None
    for col, dim, dim_key in REFERENCES:
        keys = dims[dim].select(F.lit(col).alias("column_name"), F.col(dim_key).alias("key")).where(F.col("key").isNotNull())
        known = keys if known is None else known.unionByName(keys)
    missing = refs.join(known.distinct(), ["column_name", "key"], "left_anti")
    per_column = missing.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_keys")
    )
    names = rentals.sparkSession.createDataFrame([(col,) for col, _, _ in REFERENCES], "column_name string")
    return names.join(per_column, "column_name", "left").select(
        "column_name",
        F.coalesce("orphan_rows", F.lit(0)).cast("long").alias("orphan_rows"),
        F.coalesce("orphan_keys", F.lit(0)).cast("long").alias("orphan_keys"),
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count (repeats included)."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
