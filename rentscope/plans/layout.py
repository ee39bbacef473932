"""Store the current rentals for the lookups and joins that need them most.

Two copies of the table serve two needs. One is laid out along a curve that follows
branches and days alike, so a lookup by either reads few files: Parquet keeps each
file's smallest and largest values. The other is split by renter into sorted buckets,
which Spark joins by renter without moving them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.time import day_text, utc_day_number

#: Each of the two coordinates is cut into 2 to the power of this many steps.
BITS = 8


def _steps(values: DataFrame, *columns: str) -> list[list]:
    """For each column, values that cut the rows of `values` into equal parts."""
    parts = 1 << BITS
    return [steps or [] for steps in values.agg(*(F.percentile_approx(c, [i / parts for i in range(1, parts)], 10 * parts) for c in columns)).first()]


def _step(column: str, steps: list) -> Column:
    """How many of the `steps` lie below the column's value."""
    if not steps:
        return F.lit(0)
    return F.coalesce(F.size(F.filter(F.array(*map(F.lit, steps)), lambda s: s < F.col(column))), F.lit(0))


def write_by_place_and_day(rentals: DataFrame, path: str, files: int) -> None:
    """Write `rentals` to about `files` files, each of which covers few branches and days."""
    rows = rentals.withColumn("__day", utc_day_number("rental_start_time"))
    places, days = _steps(rows, "pickup_location", "__day")
    rows = rows.withColumns({"__x": _step("pickup_location", places), "__y": _step("__day", days)})
    # The bits of both steps take turns, so neighbours on the curve are near in both.
    bit = lambda c, i: F.shiftright(c, i).bitwiseAND(F.lit(1))
    curve = reduce(Column.__add__, [bit(c, i) * (1 << 2 * i + turn) for turn, c in enumerate(("__x", "__y")) for i in range(BITS)])
    keys = [F.col("__curve"), F.col("pickup_location"), F.col("__day"), F.col("rental_id")]
    ordered = rows.withColumn("__curve", curve).repartitionByRange(files, *keys).sortWithinPartitions(*keys)
    ordered.drop("__curve", "__day", "__x", "__y").write.parquet(path)


def save_by_renter(rentals: DataFrame, path: str, name: str, buckets: int) -> DataFrame:
    """Register `rentals` as table `name`, stored at `path` in sorted buckets by renter.

    Rows are brought together by bucket first, so that each bucket has one file, or a
    few if it is large, and not one from every task.
    """
    rentals.hint("rebalance", buckets, "user_id").write.bucketBy(buckets, "user_id").sortBy("user_id").option("path", path).mode("overwrite").saveAsTable(name)
    return rentals.sparkSession.table(name)


def file_ranges(spark: SparkSession, path: str) -> DataFrame:
    """What each stored file covers: its rentals, branches and days."""
    rows = spark.read.parquet(path).select("pickup_location", utc_day_number("rental_start_time").alias("day"), F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file"))
    sums = rows.groupBy("file").agg(
        F.count(F.lit(1)).alias("rentals"), F.min("pickup_location").alias("first_location"), F.max("pickup_location").alias("last_location"), F.min("day").alias("a"), F.max("day").alias("b")
    )
    return sums.select("file", "rentals", "first_location", "last_location", day_text("a").alias("first_day"), day_text("b").alias("last_day"))
