"""Fleet and network analytics over current rentals: utilization, double
bookings, concurrency, idle vehicles, vehicle hours, prices, trip flows.

Interval questions (what covers which instant) are answered without pairing
all rentals of a vehicle: each rental is split into the UTC days it covers,
and all ordered work is keyed by (vehicle, day) or (day, hour), whose size is
bounded by what fits in a day rather than by how busy a vehicle or branch is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    exact_duration_hours,
    utc_day_number,
)
from rentscope.operators.sequences import previous_row
from rentscope.operators.versions import current_rentals, latest_by_key, vehicle_types

START, END = "rental_start_time", "rental_end_time"


def _positive_intervals(cur: DataFrame) -> DataFrame:
    return cur.where(F.col(START).isNotNull() & F.col(END).isNotNull() & (F.col(END) > F.col(START)))


def day_segments(intervals: DataFrame) -> DataFrame:
    """Split [start, end) intervals into their parts within each UTC day.

    Adds `day` (days since epoch) and `seg_start_us` / `seg_end_us` (epoch
    microseconds, half-open). A rental spanning n days yields n rows.
    """
    s, e = F.unix_micros(START), F.unix_micros(END)
    first = utc_day_number(START)
    last = F.floor((e - F.lit(1)) / F.lit(MICROS_PER_DAY)).cast("int")
    exploded = intervals.withColumn("day", F.explode(F.sequence(first, last)))
    day0 = F.col("day").cast("long") * F.lit(MICROS_PER_DAY)
    return exploded.withColumns(
        {
            "seg_start_us": F.greatest(s, day0),
            "seg_end_us": F.least(e, day0 + F.lit(MICROS_PER_DAY)),
        }
    )


def _day_text(day_col: str = "day"):
    return F.date_from_unix_date(F.col(day_col)).cast("string")


def vehicle_utilization_daily(rentals: DataFrame) -> DataFrame:
    """Share of each UTC day each vehicle was out, overlapping bookings counted once.

    Within (vehicle, day), segments are ordered by start; each adds only the
    part that reaches beyond the latest end seen so far, which sums to the
    length of the union.
    """
    cur = _positive_intervals(
        current_rentals(rentals, ["vehicle_id", START, END]).where(F.col("vehicle_id").isNotNull())
    )
    segs = day_segments(cur)
    w = Window.partitionBy("vehicle_id", "day").orderBy("seg_start_us", "seg_end_us").rowsBetween(
        Window.unboundedPreceding, -1
    )
    covered_to = F.max("seg_end_us").over(w)
    from_ = F.greatest(F.col("seg_start_us"), F.coalesce(covered_to, F.col("seg_start_us")))
    added = F.greatest(F.col("seg_end_us") - from_, F.lit(0))
    per_day = segs.withColumn("__added", added).groupBy("vehicle_id", "day").agg(
        (F.sum("__added") / F.lit(1e6)).alias("rented_seconds")
    )
    return per_day.where(F.col("rented_seconds") > 0).select(
        "vehicle_id",
        _day_text().alias("usage_date"),
        "rented_seconds",
        (F.col("rented_seconds") / F.lit(86400.0)).alias("utilization"),
    )


def overlapping_vehicle_rentals(rentals: DataFrame) -> DataFrame:
    """Pairs of current rentals of one vehicle whose [start, end) intervals overlap.

    A range self-join bucketed by day: both sides are split into the days
    they cover and joined on (vehicle, day); a pair is kept only in the day
    where its overlap begins, so each pair is reported once and no vehicle's
    rentals are ever paired wholesale.
    """
    cur = _positive_intervals(
        current_rentals(rentals, ["vehicle_id", START, END]).where(F.col("vehicle_id").isNotNull())
    )
    segs = day_segments(cur).select(
        "vehicle_id", "day", "rental_id", F.unix_micros(START).alias("s"), F.unix_micros(END).alias("e")
    )
    a, b = segs.alias("a"), segs.alias("b")
    cond = (
        (F.col("a.vehicle_id") == F.col("b.vehicle_id"))
        & (F.col("a.day") == F.col("b.day"))
        & (F.col("a.rental_id") < F.col("b.rental_id"))
        & (F.col("a.s") < F.col("b.e"))
        & (F.col("b.s") < F.col("a.e"))
    )
    overlap_start = F.greatest(F.col("a.s"), F.col("b.s"))
    overlap_end = F.least(F.col("a.e"), F.col("b.e"))
    pairs = a.join(b, cond, "inner").where(
        F.col("a.day") == F.floor(overlap_start / F.lit(MICROS_PER_DAY)).cast("int")
    )
    return pairs.select(
        F.col("a.vehicle_id").alias("vehicle_id"),
        F.col("a.rental_id").alias("rental_id_a"),
        F.col("b.rental_id").alias("rental_id_b"),
        ((overlap_end - overlap_start) / F.lit(1e6)).alias("overlap_seconds"),
    )


def concurrent_rentals_peak(rentals: DataFrame) -> DataFrame:
    """Per UTC day, the largest number of rentals open at one instant.

    Each rental's part of a day contributes +1 at its start and -1 at its end
    (ends at midnight fall outside the day). Deltas are summed per instant,
    counts before each hour come from a per-day window over at most 24 rows,
    and the running count inside an hour is a window over that hour only.
    """
    cur = _positive_intervals(current_rentals(rentals, [START, END]))
    segs = day_segments(cur)
    day_end = (F.col("day").cast("long") + F.lit(1)) * F.lit(MICROS_PER_DAY)
    # One pass emits both events of a segment; an end at midnight belongs to the next day.
    events = segs.select(
        "day",
        F.explode(
            F.array(
                F.struct(F.col("seg_start_us").alias("t"), F.lit(1).alias("delta")),
                F.struct(F.col("seg_end_us").alias("t"), F.when(F.col("seg_end_us") < day_end, F.lit(-1)).alias("delta")),
            )
        ).alias("e"),
    ).select("day", "e.t", "e.delta").where(F.col("delta").isNotNull())
    per_instant = events.groupBy("day", "t").agg(F.sum("delta").alias("delta"))
    per_instant = per_instant.withColumn(
        "hour", F.floor((F.col("t") - F.col("day").cast("long") * F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")
    )
    per_hour = per_instant.groupBy("day", "hour").agg(F.sum("delta").alias("hour_delta"))
    before = per_hour.select(
        "day",
        "hour",
        F.coalesce(
            F.sum("hour_delta").over(
                Window.partitionBy("day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("open_before"),
    )
    running = per_instant.join(before, ["day", "hour"], "inner").withColumn(
        "open_now",
        F.col("open_before")
        + F.sum("delta").over(
            Window.partitionBy("day", "hour").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    return running.groupBy("day").agg(F.max("open_now").cast("long").alias("peak_open")).select(
        _day_text().alias("rental_date"), "peak_open"
    )


def idle_vehicles(rentals: DataFrame, vehicles: DataFrame, window_days: int = 30) -> DataFrame:
    """Listed vehicles with no rental starting in the last `window_days` of data.

    T is the latest start in the table; the window is [T - window_days, T].
    Rentals are folded to one row per vehicle before the join.
    """
    latest = rentals.agg(F.max(START).alias("t")).select("t").scalar()
    cutoff = F.timestamp_micros(F.unix_micros(latest) - F.lit(window_days * MICROS_PER_DAY))
    in_window = (F.col(START) >= cutoff) & (F.col(START) <= latest)
    per_vehicle = rentals.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(
        F.count_if(in_window).alias("recent"),
        F.max(F.when(F.col(START) < cutoff, F.col(START))).alias("last_rental_start"),
    )
    listed = vehicles.where(F.col("vehicle_id").isNotNull()).select("vehicle_id").distinct()
    joined = listed.join(per_vehicle, "vehicle_id", "left")
    return joined.where(F.coalesce(F.col("recent"), F.lit(0)) == 0).select("vehicle_id", "last_rental_start")


def vehicle_hours(rentals: DataFrame) -> DataFrame:
    """Per vehicle: summed rented hours and rentals (current versions, end not before start)."""
    cur = current_rentals(rentals, ["vehicle_id", START, END]).where(
        F.col("vehicle_id").isNotNull()
        & F.col(START).isNotNull()
        & F.col(END).isNotNull()
        & (F.col(END) >= F.col(START))
    )
    return cur.groupBy("vehicle_id").agg(
        F.sum(exact_duration_hours(START, END)).alias("total_hours"),
        F.count(F.lit(1)).alias("rentals"),
    )


def top_vehicles_by_hours(rentals: DataFrame, k: int = 10) -> DataFrame:
    """The k vehicles with the most rented hours, ties by vehicle_id."""
    return vehicle_hours(rentals).orderBy(F.desc("total_hours"), F.asc("vehicle_id")).limit(k)


def price_per_hour_by_type(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Revenue per rented hour for each normalized vehicle type."""
    cur = _positive_intervals(
        current_rentals(rentals, ["vehicle_id", START, END, "total_amount"]).where(F.col("total_amount").isNotNull())
    )
    per_vehicle = cur.groupBy("vehicle_id").agg(
        F.sum("total_amount").alias("revenue"),
        F.sum(F.unix_micros(END) - F.unix_micros(START)).alias("micros"),
    )
    typed = per_vehicle.join(vehicle_types(vehicles), "vehicle_id", "left")
    agg = typed.groupBy("vehicle_type").agg(
        F.sum("revenue").alias("revenue"),
        (F.sum("micros") / F.lit(float(MICROS_PER_HOUR))).alias("hours"),
    )
    return agg.withColumn("revenue_per_hour", F.try_divide(F.col("revenue"), F.col("hours")))


def one_way_flows(rentals: DataFrame) -> DataFrame:
    """Trips and revenue per (pickup, different drop-off) location pair."""
    cur = current_rentals(rentals, ["pickup_location", "dropoff_location", "total_amount"]).where(
        F.col("pickup_location").isNotNull()
        & F.col("dropoff_location").isNotNull()
        & (F.col("pickup_location") != F.col("dropoff_location"))
    )
    return cur.groupBy("pickup_location", "dropoff_location").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_revenue")
    )


def location_net_flow_daily(rentals: DataFrame) -> DataFrame:
    """Per location and UTC day: departures, arrivals and their difference."""
    cur = current_rentals(rentals, ["pickup_location", "dropoff_location", START, END])
    dep = cur.where(F.col("pickup_location").isNotNull() & F.col(START).isNotNull()).select(
        F.col("pickup_location").alias("location_id"),
        utc_day_number(START).alias("day"),
        F.lit(1).alias("departures"),
        F.lit(0).alias("arrivals"),
    )
    arr = cur.where(F.col("dropoff_location").isNotNull() & F.col(END).isNotNull()).select(
        F.col("dropoff_location").alias("location_id"),
        utc_day_number(END).alias("day"),
        F.lit(0).alias("departures"),
        F.lit(1).alias("arrivals"),
    )
    agg = dep.unionByName(arr).groupBy("location_id", "day").agg(
        F.sum("departures").cast("long").alias("departures"), F.sum("arrivals").cast("long").alias("arrivals")
    )
    return agg.select(
        "location_id",
        _day_text().alias("flow_date"),
        "departures",
        "arrivals",
        (F.col("arrivals") - F.col("departures")).alias("net_change"),
    )


def location_stock_change(rentals: DataFrame) -> DataFrame:
    """Per location and UTC day: net vehicles gained that day and in total so far.

    A running sum over the location's day rows (at most one per calendar day)
    of arrivals minus departures; the starting stock is not in the data, so
    the figure is the change since the first day with movements.
    """
    daily = location_net_flow_daily(rentals)
    to_date = Window.partitionBy("location_id").orderBy("flow_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "location_id",
        "flow_date",
        "net_change",
        F.sum("net_change").over(to_date).cast("long").alias("stock_change_to_date"),
    )


def vehicle_idle_gaps(rentals: DataFrame) -> DataFrame:
    """For each current rental of a vehicle, the idle hours since the vehicle's
    previous rental (by start, then rental_id) was returned.

    Negative values mean the previous rental was still out (a double booking).
    The previous rental is found per (vehicle, UTC day) with a day-level carry.
    """
    cur = current_rentals(rentals, ["vehicle_id", START, END]).where(
        F.col("vehicle_id").isNotNull() & F.col(START).isNotNull() & F.col(END).isNotNull()
    )
    with_prev = previous_row(cur, "vehicle_id", [START, "rental_id"], ["rental_id", END])
    idle = (F.unix_micros(START) - F.unix_micros(f"previous_{END}")) / F.lit(float(MICROS_PER_HOUR))
    return with_prev.select(
        "vehicle_id", "rental_id", F.col("previous_rental_id"), idle.alias("idle_hours")
    )


def location_fleet_stock(rentals: DataFrame, counts: DataFrame, locations: DataFrame) -> DataFrame:
    """Vehicles standing at each location at the midnight that ends each UTC day.

    A vehicle's last event of a day (a fleet count or the start of a rental) holds
    until the day of its next event. It then stands at one place from the day the
    vehicle is back, which adds one there on the first day and takes it off after
    the last; a running sum over a location's days gives the stock.
    """
    cur = current_rentals(rentals, ["vehicle_id", START, END, "dropoff_location"]).where(
        F.col("vehicle_id").isNotNull() & F.col(START).isNotNull()
    )
    counted = counts.where(F.col("vehicle_id").isNotNull() & F.col("counted_at").isNotNull())
    first = counted.agg(F.min(utc_day_number("counted_at")).alias("d")).select("d").scalar()
    last = cur.agg(F.max(utc_day_number(START)).alias("d")).select("d").scalar()
    events = counted.select(
        "vehicle_id",
        F.col("counted_at").alias("at"),
        F.lit(None).cast("long").alias("rental_id"),
        "location_id",
        F.col("counted_at").alias("back_at"),
    ).unionByName(
        cur.select(
            "vehicle_id",
            F.col(START).alias("at"),
            "rental_id",
            F.col("dropoff_location").alias("location_id"),
            F.col(END).alias("back_at"),
        )
    )
    last_of_day = latest_by_key(
        events.withColumn("day", utc_day_number("at")), ["vehicle_id", "day"], ["at", "rental_id"],
        ["vehicle_id", "day", "location_id", "back_at"],
    )
    next_day = F.lead("day").over(Window.partitionBy("vehicle_id").orderBy("day"))
    stays = (
        last_of_day.withColumn("until", F.coalesce(next_day, last + F.lit(1)))
        .where(F.col("location_id").isNotNull() & F.col("back_at").isNotNull())
        .withColumn("since", F.greatest(F.col("day"), utc_day_number("back_at"), first))
        .where(F.col("since") < F.col("until"))
    )
    steps = stays.select(
        "location_id",
        F.explode(
            F.array(
                F.struct(F.col("since").alias("day"), F.lit(1).alias("step")),
                F.struct(F.col("until").alias("day"), F.lit(-1).alias("step")),
            )
        ).alias("s"),
    )
    change = steps.groupBy("location_id", "s.day").agg(F.sum("s.step").alias("step"))
    days = F.when(first <= last, F.sequence(first, last))
    listed = locations.where(F.col("location_id").isNotNull()).select("location_id").distinct()
    grid = listed.select("location_id", F.explode(days).alias("day"))
    so_far = Window.partitionBy("location_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(change, ["location_id", "day"], "left").select(
        "location_id",
        _day_text().alias("stock_date"),
        F.coalesce(F.sum("step").over(so_far), F.lit(0)).cast("long").alias("vehicles_standing"),
    )
