"""Distribution statistics, sketches, samples and fits over rental amounts."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.time import day_text, exact_duration_hours, month_text, utc_day_number, utc_month_number
from rentscope.operators.versions import current_rentals, vehicle_types

START, END, AMOUNT = "rental_start_time", "rental_end_time", "total_amount"


def amount_quantiles_by_location(rentals: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of amounts per location (linear interpolation).

    Amounts are counted per value, then per whole currency unit. The unit totals
    tell in which unit each wanted rank lies, and only the values of those units
    are put in order, so no task holds all amounts of a busy location.
    """
    values = (
        rentals.where(F.col("pickup_location").isNotNull() & F.col(AMOUNT).isNotNull())
        .groupBy("pickup_location", AMOUNT)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("unit", F.rint(AMOUNT))
    )
    per_location = Window.partitionBy("pickup_location")
    units = (
        values.groupBy("pickup_location", "unit")
        .agg(F.sum("n").alias("unit_n"))
        .withColumn("n_amounts", F.sum("unit_n").over(per_location))
        .withColumn("before", F.sum("unit_n").over(per_location.orderBy("unit")) - F.col("unit_n"))
    )

    def position(share: float):
        return F.lit(share) * (F.col("n_amounts") - F.lit(1))

    def holds(rank, before: str, n: str):
        return (rank >= F.col(before)) & (rank < F.col(before) + F.col(n))

    ranks = [edge(position(share)) for share in (0.5, 0.9) for edge in (F.floor, F.ceil)]
    wanted = units.where(reduce(or_, [holds(r, "before", "unit_n") for r in ranks]))
    in_unit = Window.partitionBy("pickup_location", "unit").orderBy(AMOUNT)
    placed = values.join(wanted, ["pickup_location", "unit"]).withColumn(
        "first_rank", F.col("before") + F.sum("n").over(in_unit) - F.col("n")
    )
    at_rank = placed.groupBy("pickup_location", "n_amounts").agg(
        *[F.max(F.when(holds(r, "first_rank", "n"), F.col(AMOUNT))).alias(f"v{i}") for i, r in enumerate(ranks)]
    )

    def between(low: str, high: str, share: float):
        part = position(share) - F.floor(position(share))
        return F.col(low) * (F.lit(1.0) - part) + F.col(high) * part

    return at_rank.select(
        "pickup_location",
        "n_amounts",
        between("v0", "v1", 0.5).alias("median_amount"),
        between("v2", "v3", 0.9).alias("p90_amount"),
    )


def approx_amount_quantiles(rentals: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile per location from a fixed-size sketch.

    With accuracy a, each estimate is an observed amount whose rank is within
    n / a of the exact rank.
    """
    base = rentals.where(F.col("pickup_location").isNotNull() & F.col(AMOUNT).isNotNull())
    agg = base.groupBy("pickup_location").agg(
        F.count(AMOUNT).alias("n_amounts"),
        F.percentile_approx(AMOUNT, [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "pickup_location", "n_amounts", F.col("q")[0].alias("median_estimate"), F.col("q")[1].alias("p90_estimate")
    )


def approx_distinct_users_by_day(rentals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct renters per UTC start day."""
    base = rentals.where(F.col(START).isNotNull())
    return (
        base.groupBy(utc_day_number(START).alias("day"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("distinct_users_estimate"))
        .select(day_text("day").alias("rental_date"), "distinct_users_estimate")
    )


def approx_top_users(rentals: DataFrame, k: int = 10, min_share: float = 0.0025) -> DataFrame:
    """Heavy renters: at most k users holding at least `min_share` of the user rows.

    Row counts per user are exact (a partially aggregated group-by, which is
    as cheap as a sketch and never misses a heavy hitter); the share cut is
    taken against N, the rows with a user.
    """
    with_user = rentals.where(F.col("user_id").isNotNull())
    n = with_user.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    counts = with_user.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    heavy = counts.where(F.col("rows") >= n * F.lit(min_share))
    return heavy.orderBy(F.desc("rows"), F.asc("user_id")).limit(k).select(
        "user_id", F.col("rows").cast("double").alias("estimated_rows")
    )


def sampled_revenue_estimate(rentals: DataFrame, fraction: float = 0.01, seed: int = 20250101) -> DataFrame:
    """Monthly revenue estimated from a Bernoulli sample of rental rows.

    The estimate is the Horvitz-Thompson total (sample sum / fraction) with
    its standard error sqrt((1 - f) * sum(x^2)) / f and a 95% interval.
    """
    sample = rentals.where(F.col(START).isNotNull()).sample(withReplacement=False, fraction=fraction, seed=seed)
    f = float(fraction)
    agg = sample.groupBy(utc_month_number(START).alias("month")).agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.coalesce(F.sum(AMOUNT), F.lit(0.0)) / F.lit(f)).alias("estimated_revenue"),
        (F.sqrt(F.lit(1.0 - f) * F.coalesce(F.sum(F.col(AMOUNT) * F.col(AMOUNT)), F.lit(0.0))) / F.lit(f)).alias(
            "standard_error"
        ),
    )
    return agg.select(
        month_text("month").alias("rental_month"),
        "sampled_rows",
        "estimated_revenue",
        "standard_error",
        (F.col("estimated_revenue") - F.lit(1.96) * F.col("standard_error")).alias("lower_95"),
        (F.col("estimated_revenue") + F.lit(1.96) * F.col("standard_error")).alias("upper_95"),
    )


def amount_outliers(rentals: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Current rentals more than `threshold` population deviations from their location's mean."""
    cur = current_rentals(rentals, ["pickup_location", AMOUNT]).where(
        F.col("pickup_location").isNotNull() & F.col(AMOUNT).isNotNull()
    )
    stats = cur.groupBy("pickup_location").agg(F.avg(AMOUNT).alias("mean"), F.stddev_pop(AMOUNT).alias("sd"))
    scored = cur.join(stats.where(F.col("sd") > 0), "pickup_location", "inner").withColumn(
        "z_score", (F.col(AMOUNT) - F.col("mean")) / F.col("sd")
    )
    return scored.where(F.abs("z_score") > F.lit(threshold)).select("rental_id", "pickup_location", AMOUNT, "z_score")


def amount_duration_fit(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per vehicle type, least-squares line amount = intercept + slope * hours.

    Rentals are folded to one row of sums per vehicle before the vehicle types are
    joined, so neither a busy vehicle nor rentals without one gather in a task.
    """
    cur = current_rentals(rentals, ["vehicle_id", START, END, AMOUNT]).where(
        F.col(AMOUNT).isNotNull() & F.col(START).isNotNull() & F.col(END).isNotNull() & (F.col(END) > F.col(START))
    )
    x, y = F.col("hours"), F.col(AMOUNT)
    sums = {"n": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    per_vehicle = (
        cur.withColumn("hours", exact_duration_hours(START, END))
        .groupBy("vehicle_id")
        .agg(*[F.sum(v).alias(k) for k, v in sums.items()], F.min(x).alias("low"), F.max(x).alias("high"))
    )
    fit = (
        per_vehicle.join(vehicle_types(vehicles), "vehicle_id", "left")
        .groupBy("vehicle_type")
        .agg(*[F.sum(k).alias(k) for k in sums], F.min("low").alias("low"), F.max("high").alias("high"))
        .where(F.col("low") < F.col("high"))
        .withColumn("sxx", F.col("xx") - F.col("x") * F.col("x") / F.col("n"))
        .withColumn("sxy", F.col("xy") - F.col("x") * F.col("y") / F.col("n"))
        .withColumn("syy", F.col("yy") - F.col("y") * F.col("y") / F.col("n"))
        .withColumn("slope", F.try_divide("sxy", "sxx"))
    )
    # Amounts that are all equal lie on the line exactly.
    r2 = F.when(F.col("syy") > 0, F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy"))).otherwise(1.0)
    return fit.select(
        "vehicle_type",
        ((F.col("y") - F.col("slope") * F.col("x")) / F.col("n")).alias("intercept"),
        "slope",
        r2.alias("r2"),
        F.col("n").alias("n_rows"),
    )
