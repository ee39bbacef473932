"""Revenue and demand over calendar keys: roll-ups, pivots, rolling and
hourly series, bands of durations and arrival delays, open rentals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.time import (
    MICROS_PER_HOUR,
    day_text,
    exact_duration_hours,
    truncate_to_utc_hour,
    utc_day_number,
    utc_hour_of_day,
    utc_iso_weekday,
    month_text,
    utc_month_number,
)
from rentscope.operators.versions import VERSION_ORDER, current_rentals, latest_by_key, vehicle_types

START, END, AMOUNT = "rental_start_time", "rental_end_time", "total_amount"

# Vehicle types that get their own pivot column, in column order.
PIVOT_TYPES = ["economy", "compact", "sedan", "suv", "van", "luxury", "electric"]

# Duration bands in hours: (label, lower bound included); the upper bound is
# the next band's lower bound.
DURATION_BANDS = [("0-1", 0), ("1-4", 1), ("4-12", 4), ("12-24", 12), ("24-72", 24), ("72-168", 72), ("168+", 168)]

# Delay bands of an export after the return, in hours.
DELAY_BANDS = [("0-6h", 0), ("6h-1d", 6), ("1d-3d", 24), ("3d-14d", 72), ("14d+", 336)]


def _band(value: Column, bands: list[tuple[str, float]], below: str, missing: str | None = None) -> Column:
    expr = F.when(value < F.lit(bands[0][1]), F.lit(below))
    if missing is not None:
        expr = F.when(value.isNull(), F.lit(missing)).when(value < F.lit(bands[0][1]), F.lit(below))
    for (label, _), (_, upper) in zip(bands, bands[1:]):
        expr = expr.when(value < F.lit(upper), F.lit(label))
    return expr.otherwise(F.lit(bands[-1][0]))


def revenue_rollup(rentals: DataFrame) -> DataFrame:
    """Revenue and transactions per (location, UTC month), per location, and overall."""
    base = rentals.where(F.col(START).isNotNull()).withColumn("month", utc_month_number(START))
    agg = base.rollup("pickup_location", "month").agg(
        (F.grouping("pickup_location") + F.grouping("month")).cast("int").alias("grouping_level"),
        F.sum(AMOUNT).alias("total_revenue"),
        F.count("rental_id").alias("total_transactions"),
    )
    return agg.select(
        "pickup_location", month_text("month").alias("rental_month"), "grouping_level", "total_revenue", "total_transactions"
    )


def monthly_revenue_by_type_pivot(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Monthly revenue with one column per vehicle type and `other` for the rest.

    Amounts are first summed per (month, vehicle) so the join to the fleet
    moves one row per vehicle and month.
    """
    per_vehicle = (
        rentals.where(F.col(START).isNotNull())
        .groupBy(utc_month_number(START).alias("month"), "vehicle_id")
        .agg(F.sum(AMOUNT).alias("revenue"))
    )
    typed = per_vehicle.join(vehicle_types(vehicles), "vehicle_id", "left")
    bucket = F.when(F.col("vehicle_type").isin(PIVOT_TYPES), F.col("vehicle_type")).otherwise(F.lit("other"))
    pivoted = typed.withColumn("bucket", bucket).groupBy("month").pivot("bucket", PIVOT_TYPES + ["other"]).agg(
        F.sum("revenue")
    )
    return pivoted.select(
        month_text("month").alias("rental_month"),
        *[F.coalesce(F.col(t), F.lit(0.0)).alias(t) for t in PIVOT_TYPES + ["other"]],
    )


def rolling_7day_location_revenue(rentals: DataFrame, days: int = 7) -> DataFrame:
    """Per location and day with rows, revenue over that day and the days before it.

    The window is per location over day rows (at most one per calendar day),
    with a calendar range frame so missing days add nothing.
    """
    daily = (
        rentals.where(F.col("pickup_location").isNotNull() & F.col(START).isNotNull())
        .groupBy("pickup_location", utc_day_number(START).alias("day"))
        .agg(F.sum(AMOUNT).alias("revenue"))
    )
    frame = Window.partitionBy("pickup_location").orderBy("day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "pickup_location",
        F.date_from_unix_date("day").cast("string").alias("rental_date"),
        F.sum("revenue").over(frame).alias("revenue_7d"),
    )


def location_revenue_share(rentals: DataFrame) -> DataFrame:
    """Each location's revenue, its share of all revenue, and its rank.

    The total includes rows with no location; the rank window runs over one
    row per location.
    """
    total = rentals.agg(F.sum(AMOUNT).alias("t")).select("t").scalar()
    per_loc = (
        rentals.where(F.col("pickup_location").isNotNull())
        .groupBy("pickup_location")
        .agg(F.coalesce(F.sum(AMOUNT), F.lit(0.0)).alias("revenue"))
    )
    return per_loc.select(
        "pickup_location",
        "revenue",
        F.try_divide(F.col("revenue"), total).alias("share"),
        F.rank().over(Window.orderBy(F.desc("revenue"))).cast("int").alias("revenue_rank"),
    )


def weekday_hour_demand(rentals: DataFrame) -> DataFrame:
    """Current rentals per (ISO weekday, UTC hour of pick-up) with the mean amount."""
    cur = current_rentals(rentals, [START, AMOUNT]).where(F.col(START).isNotNull())
    return cur.groupBy(utc_iso_weekday(START).alias("weekday"), utc_hour_of_day(START).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("pickups"), F.avg(AMOUNT).alias("avg_amount")
    )


def hourly_pickups_by_location(rentals: DataFrame) -> DataFrame:
    """Pickups and revenue per location in one-hour tumbling windows (UTC)."""
    cur = current_rentals(rentals, ["pickup_location", START, AMOUNT]).where(
        F.col("pickup_location").isNotNull() & F.col(START).isNotNull()
    )
    return cur.groupBy("pickup_location", truncate_to_utc_hour(START).alias("window_start")).agg(
        F.count(F.lit(1)).alias("pickups"), F.sum(AMOUNT).alias("revenue")
    )


def duration_histogram(rentals: DataFrame) -> DataFrame:
    """Current rentals per duration band (hours; unknown and negative apart)."""
    cur = current_rentals(rentals, [START, END])
    band = _band(exact_duration_hours(START, END), DURATION_BANDS, "negative", "unknown")
    return cur.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("rentals"))


def late_arrivals_profile(rentals: DataFrame) -> DataFrame:
    """Rows per band of delay between the return and the export, with shares."""
    closed = rentals.where(F.col(END).isNotNull())
    delay_h = (F.unix_micros("ingested_at") - F.unix_micros(END)) / F.lit(float(MICROS_PER_HOUR))
    counts = closed.groupBy(_band(delay_h, DELAY_BANDS, "before_end").alias("band")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    # At most six band rows: the global window is tiny.
    return counts.withColumn("share", F.col("row_count") / F.sum("row_count").over(Window.partitionBy()))


def open_rentals(rentals: DataFrame) -> DataFrame:
    """Current rentals with no return yet, with hours open up to the latest export."""
    latest = rentals.agg(F.max("ingested_at").alias("t")).select("t").scalar()
    cur = current_rentals(rentals, ["user_id", "vehicle_id", "pickup_location", START, END]).where(F.col(END).isNull())
    hours = (F.unix_micros(latest) - F.unix_micros(START)) / F.lit(float(MICROS_PER_HOUR))
    return cur.select("rental_id", "user_id", "vehicle_id", "pickup_location", START, hours.alias("open_hours"))


def revenue_restatement(rentals: DataFrame) -> DataFrame:
    """Each start month's rentals and revenue as they stood after every export month.

    The last version a rental got in one export month holds until the month of its
    next one. Versions are summed by start month and by the months between which
    they hold; only those few sums are then repeated for every month in between.
    """
    exported = rentals.withColumn("as_of", utc_month_number("ingested_at"))
    versions = latest_by_key(
        exported.where(F.col("rental_id").isNotNull()), ["rental_id", "as_of"], VERSION_ORDER, ["rental_id", "as_of", START, AMOUNT]
    )
    replaced = F.lead("as_of").over(Window.partitionBy("rental_id").orderBy("as_of"))
    held = (
        versions.withColumn("replaced", replaced)
        .where(F.col(START).isNotNull())
        .groupBy(utc_month_number(START).alias("start"), "as_of", "replaced")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(AMOUNT).alias("revenue"))
    )
    months = exported.select("as_of").distinct()
    last = exported.agg(F.max("as_of").alias("m")).select("m").scalar()
    until = held.withColumn("last", F.coalesce(F.col("replaced") - F.lit(1), last))
    standing = until.select("start", "n", "revenue", F.explode(F.sequence("as_of", "last")).alias("as_of"))
    reported = standing.join(months, "as_of").groupBy("start", "as_of").agg(
        F.sum("n").alias("rentals"), F.sum("revenue").alias("revenue")
    )
    revenue = F.coalesce("revenue", F.lit(0.0))
    # NULL on a start month's first row, which has no earlier figure.
    change = revenue - F.lag(revenue).over(Window.partitionBy("start").orderBy("as_of"))
    return reported.select(
        month_text("start").alias("start_month"),
        month_text("as_of").alias("as_of_month"),
        "rentals",
        "revenue",
        F.round(change, 2).alias("revenue_change"),
    )


def daily_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Transactions and revenue per UTC start day in two states of the rentals."""
    states = {"before": before, "after": after}
    sides = [df.select(START, AMOUNT, F.lit(name).alias("state")) for name, df in states.items()]
    rows = sides[0].unionByName(sides[1]).where(F.col(START).isNotNull())
    daily = rows.groupBy(utc_day_number(START).alias("day")).agg(
        *[F.count_if(F.col("state") == name).alias(f"transactions_{name}") for name in states],
        *[F.sum(F.when(F.col("state") == name, F.col(AMOUNT))).alias(f"revenue_{name}") for name in states],
    )
    return daily.select(day_text("day").alias("rental_date"), *daily.columns[1:])
