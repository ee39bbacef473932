"""Cut a branch's daily revenue into periods of steady level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.functions.time import day_text, utc_day_number
from rentscope.operators.versions import current_rentals

#: Days that a period has at least.
LEAST_DAYS = 28


def best_cuts(values: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """Where the periods of `values` begin, at the smallest total cost.

    The cost is each value's squared distance from its period's mean, plus 3 V ln(n)
    for each cut, V being the variance of all n values. At equal cost the fewest
    periods win.
    """
    n = len(values)
    x = values - values.mean()
    variance = float((x**2).mean())
    if n < 2 * least or variance <= 1e-18 * float((values**2).mean()):
        return [0]
    x = x / variance**0.5
    total, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x**2))
    cost, cuts, last = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0], cuts[0] = -3 * np.log(n), -1
    for end in range(least, n + 1):
        begin = np.arange(0, end - least + 1)
        spread = squares[end] - squares[begin] - (total[end] - total[begin]) ** 2 / (end - begin)
        whole = cost[begin] + 3 * np.log(n) + spread
        near = np.flatnonzero(whole <= whole.min() + 1e-9 * n)
        best = near[np.argmin(cuts[near])]
        cost[end], cuts[end], last[end] = whole[best], cuts[best] + 1, best
    found = [n]
    while found[-1]:
        found.append(int(last[found[-1]]))
    return found[:0:-1]


def location_revenue_periods(rentals: DataFrame) -> DataFrame:
    """Periods of steady daily revenue per pickup location. A location has one value per
    day, from the first to the last start day of all rentals."""
    cur = current_rentals(rentals, ["pickup_location", "rental_start_time", "total_amount"]).where("rental_start_time IS NOT NULL AND pickup_location IS NOT NULL")
    daily = cur.groupBy(F.col("pickup_location").alias("location_id"), utc_day_number("rental_start_time").alias("day")).agg(F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue"))
    first, last = daily.agg(F.min("day"), F.max("day")).first()

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.zeros(last - first + 1)
        values[rows["day"] - first] = rows["revenue"]
        begins = best_cuts(values)
        parts = np.split(values, begins[1:])
        return pd.DataFrame({"location_id": rows["location_id"].iloc[0], "day": [first + b for b in begins], "days": map(len, parts), "mean_daily_revenue": [p.mean() for p in parts]})

    found = daily.groupBy("location_id").applyInPandas(cut, "location_id bigint, day int, days bigint, mean_daily_revenue double")
    return found.select("location_id", day_text("day").alias("period_start"), "days", "mean_daily_revenue")
