"""Revenue by the time it was earned, and what landed files did to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.functions.time import MICROS_PER_DAY, day_text
from rentscope.operators.landing import ingest_landing_batch
from rentscope.operators.versions import VERSION_ORDER, current_rentals


def accrued_revenue_daily(rentals: DataFrame) -> DataFrame:
    """Each rental's amount spread evenly over the time it was driven.

    Per pickup location and UTC day: how many rentals earn that day, what they earn,
    and what they earn later. Rentals without a valid end earn all at their start.
    """
    cur = current_rentals(rentals, ["pickup_location", "rental_start_time", "rental_end_time", "total_amount"]).where("rental_start_time IS NOT NULL AND total_amount IS NOT NULL")
    start = F.unix_micros("rental_start_time")
    times = cur.select("pickup_location", "total_amount", start.alias("start"), F.greatest(F.unix_micros("rental_end_time"), start).alias("end"))
    day = lambda t: F.floor(t / MICROS_PER_DAY)
    # An end at midnight lies in the day before.
    days = F.explode(F.sequence(day(F.col("start")), day(F.greatest(F.col("end") - 1, F.col("start"))))).alias("day")
    spread = times.select("*", days).withColumn("next", (F.col("day") + 1) * MICROS_PER_DAY)
    length = F.col("end") - F.col("start")
    part = lambda micros: F.col("total_amount") * micros / length
    driven = F.least("end", "next") - F.greatest(F.col("start"), F.col("day") * MICROS_PER_DAY)
    earned = F.when(length > 0, part(driven)).otherwise(F.col("total_amount"))
    later = F.when(F.col("end") > F.col("next"), part(F.col("end") - F.col("next"))).otherwise(0.0)
    sums = spread.groupBy("pickup_location", "day").agg(F.count(F.lit(1)).alias("rentals"), F.sum(earned).alias("earned_revenue"), F.sum(later).alias("unearned_revenue"))
    return sums.select("pickup_location", day_text(F.col("day").cast("int")).alias("revenue_date"), "rentals", "earned_revenue", "unearned_revenue")


def landing_file_audit(landing: DataFrame, rentals: DataFrame) -> DataFrame:
    """Per landed file, how many lines were rejected, added a rental, replaced an older
    version or were outdated, and what that changed in revenue.

    Of equally new versions a curated row wins, then the smaller file name and line.
    """
    version = F.struct(*VERSION_ORDER)
    valid = ingest_landing_batch(landing).select("source_file", "line_number", "rental_id", "total_amount", version.alias("version"))
    amount = F.max_by("total_amount", version).alias("old_amount")
    stored = rentals.join(valid.select("rental_id").distinct(), "rental_id", "left_semi").groupBy("rental_id").agg(F.max(version).alias("stored"), amount)
    best = valid.groupBy("rental_id").agg(F.max("version").alias("version"))
    line = F.struct("source_file", "line_number")
    first = valid.join(best, ["rental_id", "version"]).groupBy("rental_id").agg(F.min(line).alias("first"))
    judged = valid.join(first, "rental_id").join(stored, "rental_id", "left").withColumn("won", (line == F.col("first")) & (F.col("stored").isNull() | (F.col("version") > F.col("stored"))))
    count = lambda condition, name: F.count_if(condition).alias(name)
    change = F.when(F.col("won"), F.coalesce("total_amount", F.lit(0.0)) - F.coalesce("old_amount", F.lit(0.0)))
    fates = judged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("valid"), count(F.col("won") & F.col("stored").isNull(), "added"), count(F.col("won") & F.col("stored").isNotNull(), "replaced"),
        count(~F.col("won"), "outdated"), F.round(F.sum(change), 2).alias("revenue_change"),
    )
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    files = landing.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines")).join(fates, "source_file", "left")
    rejected = (F.col("lines") - F.coalesce("valid", F.lit(0))).alias("rejected")
    return files.select("source_file", "lines", rejected, zero("added"), zero("replaced"), zero("outdated"), F.coalesce("revenue_change", F.lit(0.0)).alias("revenue_change"))
