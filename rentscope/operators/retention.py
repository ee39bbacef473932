"""Who keeps renting: active renters, returns after a trip, and habitual routes."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.time import MICROS_PER_DAY, day_text, utc_day_number
from rentscope.operators.customers import user_trip_sessions
from rentscope.operators.versions import current_rentals

#: Base-2 logarithm of a sketch's registers; the usual error is then 0.8%.
SKETCH_SIZE = 14


def daily_renter_summaries(rentals: DataFrame) -> DataFrame:
    """One small sketch of the distinct renters per UTC start day, to be stored."""
    days = rentals.where("rental_start_time IS NOT NULL").groupBy(utc_day_number("rental_start_time").alias("day"))
    return days.agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("renters"))


def active_renters_trailing(summaries: DataFrame, windows: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Distinct renters over the last days, for every day, from the daily sketches alone."""
    days = summaries.select(F.col("day").alias("as_of"))
    spread = summaries.select("renters", "day", F.explode(F.sequence("day", F.col("day") + max(windows) - 1)).alias("as_of")).join(days, "as_of")
    sized = spread.withColumn("window_days", F.explode(F.array(*map(F.lit, windows)))).where("as_of - day < window_days")
    counts = sized.groupBy("as_of", "window_days").agg(F.hll_sketch_estimate(F.hll_union_agg("renters")).cast("double").alias("active_renters"))
    return counts.select(day_text("as_of").alias("as_of_date"), "window_days", "active_renters")


def renter_return_curve(rentals: DataFrame) -> DataFrame:
    """Share of renters still away after so many days, by the product-limit estimate.

    A user's last trip counts as long as it was watched, up to the latest start of any
    rental in a trip.
    """
    trips = user_trip_sessions(rentals)
    starts = current_rentals(rentals, ["user_id", "rental_start_time", "rental_end_time"]).where("user_id IS NOT NULL AND rental_end_time >= rental_start_time")
    latest = F.lit(starts.agg(F.max(F.unix_micros("rental_start_time"))).first()[0]).cast("long")
    following = F.lead("trip_start").over(Window.partitionBy("user_id").orderBy("trip_start"))
    waits = trips.select(F.unix_micros(following).alias("back"), F.unix_micros("trip_end").alias("left"))
    days = F.floor((F.coalesce("back", latest) - F.col("left")) / MICROS_PER_DAY)
    by_day = waits.where(F.col("back").isNotNull() | (F.col("left") <= latest)).groupBy(days.alias("days_away")).agg(F.count(F.lit(1)).alias("trips"), F.count("back").alias("returned"))
    # One row for each number of days.
    at_risk = by_day.withColumn("at_risk", F.sum("trips").over(Window.orderBy(F.desc("days_away"))))
    away = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days_away"))
    return at_risk.where("returned > 0").select("days_away", "at_risk", "returned", away.alias("share_still_away"))


def frequent_branch_sequences(rentals: DataFrame, least_share: float = 0.05) -> DataFrame:
    """Sequences of two or more pickup locations that `least_share` of all renters
    follow, other pickups between them allowed."""
    cur = current_rentals(rentals, ["user_id", "rental_start_time", "pickup_location"]).where("user_id IS NOT NULL AND rental_start_time IS NOT NULL AND pickup_location IS NOT NULL")
    pickups = F.sort_array(F.collect_list(F.struct("rental_start_time", "rental_id", "pickup_location")))
    renters = cur.groupBy("user_id").agg(F.transform(pickups, lambda p: F.array(p["pickup_location"])).alias("sequence")).select("sequence").persist()
    total = renters.count()
    # Slightly below the share, for rounding; the exact share decides below.
    mined = PrefixSpan(minSupport=least_share * (1 - 1e-9), maxPatternLength=1_000_000).findFrequentSequentialPatterns(renters)
    found = mined.where((F.size("sequence") >= 2) & (F.col("freq") >= least_share * total * (1 - 1e-12)))
    return found.select(F.flatten("sequence").alias("branches"), F.col("freq").alias("renters"), (F.col("freq") / total).alias("share"))
