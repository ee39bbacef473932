"""Queries without an exact answer, checked against brute-force computations."""

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentscope.jobs import analytics
from rentscope.jobs.sql import reference_sql
from rentscope.operators import estimates
from tests.compare import duck


def test_approx_distinct_users_within_five_percent(spark, medium_dir):
    got = {r[0]: r[1] for r in analytics.approx_distinct_users_by_day(spark, medium_dir).collect()}
    exact = duck(
        medium_dir,
        "SELECT strftime(rental_start_time AT TIME ZONE 'UTC', '%Y-%m-%d') d, count(DISTINCT user_id) n "
        "FROM rental_transactions WHERE rental_start_time IS NOT NULL GROUP BY 1",
    )
    assert set(got) == set(exact.d)
    for d, n in zip(exact.d, exact.n):
        assert abs(got[d] - n) <= 0.05 * n, (d, got[d], n)


def test_approx_quantiles_rank_rule(spark, medium_dir):
    got = analytics.approx_amount_quantiles(spark, medium_dir).toPandas()
    amounts = duck(
        medium_dir,
        "SELECT pickup_location, total_amount FROM rental_transactions "
        "WHERE pickup_location IS NOT NULL AND total_amount IS NOT NULL",
    )
    groups = {k: np.sort(v.total_amount.to_numpy()) for k, v in amounts.groupby("pickup_location")}
    assert set(got.pickup_location) == set(groups)
    for row in got.itertuples():
        xs = groups[row.pickup_location]
        n = len(xs)
        assert row.n_amounts == n
        for p, est in ((0.5, row.median_estimate), (0.9, row.p90_estimate)):
            lo = np.searchsorted(xs, est, side="left") + 1
            hi = np.searchsorted(xs, est, side="right")
            assert hi >= lo, "estimate must be an observed amount"
            target = p * n
            assert lo - 0.01 * n <= target + 1 and hi + 0.01 * n >= target - 1, (row.pickup_location, p)


def test_approx_top_users_rules(spark, medium_dir):
    got = {r[0]: r[1] for r in analytics.approx_top_users(spark, medium_dir).collect()}
    exact = duck(
        medium_dir,
        "SELECT user_id, count(*) c FROM rental_transactions WHERE user_id IS NOT NULL GROUP BY 1",
    )
    n = exact.c.sum()
    counts = dict(zip(exact.user_id, exact.c))
    assert len(got) <= 10
    heavy = [u for u, c in counts.items() if c > 0.005 * n]
    if len(heavy) <= 10:
        assert set(heavy) <= set(got)
    else:
        # More heavy renters than the report holds: it keeps the largest ones.
        assert len(got) == 10
        assert min(counts[u] for u in got) >= sorted(counts.values())[-10]
    for u, est in got.items():
        assert counts[u] >= 0.0025 * n
        assert abs(est - counts[u]) <= 0.001 * n


def test_sampled_revenue_estimate_covers_truth(spark, data_root):
    base = str(data_root / "sf0.1")
    got = analytics.sampled_revenue_estimate(spark, base).toPandas().set_index("rental_month")
    truth = duck(
        base,
        "SELECT strftime(rental_start_time AT TIME ZONE 'UTC', '%Y-%m') m, sum(total_amount) s "
        "FROM rental_transactions WHERE rental_start_time IS NOT NULL GROUP BY 1",
    ).set_index("m")
    inside = sum(
        1
        for m in got.index
        if got.loc[m, "lower_95"] - 3 * got.loc[m, "standard_error"] <= truth.loc[m, "s"] <= got.loc[m, "upper_95"] + 3 * got.loc[m, "standard_error"]
    )
    assert inside >= 0.8 * len(got)
    total_rel = abs(got.estimated_revenue.sum() - truth.s.sum()) / truth.s.sum()
    assert total_rel < 0.15


def _pagerank_bruteforce(edges, damping=0.85):
    nodes = sorted(set(edges.pickup_location) | set(edges.dropoff_location))
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for r in edges.itertuples():
        m[idx[r.dropoff_location], idx[r.pickup_location]] += r.trips
        out[idx[r.pickup_location]] += r.trips
    sink = out == 0
    m[:, ~sink] /= out[~sink]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = (1 - damping) / n + damping * (m @ r + r[sink].sum() / n)
        if np.abs(nxt - r).sum() < 1e-15:
            r = nxt
            break
        r = nxt
    return dict(zip(nodes, r))


def test_demand_clusters_cover_every_location(spark, medium_dir):
    got = analytics.location_demand_clusters(spark, medium_dir).toPandas()
    locations = duck(medium_dir, "SELECT count(*) n FROM locations").n[0]
    assert len(got) == locations
    assert got.cluster.between(0, 5).all()
    assert got.cluster.nunique() > 1


def test_daily_demand_forecast_is_fading_seasonal_mean(spark, medium_dir):
    got = analytics.daily_demand_forecast(spark, medium_dir).toPandas()
    cur = duck(medium_dir, reference_sql("current_rentals"))
    cur = cur[cur.pickup_location.notna() & cur.rental_start_time.notna()]
    days = (cur.rental_start_time.astype("int64") // 86_400_000_000).astype(int)
    if cur.rental_start_time.dt.tz is not None:
        days = (cur.rental_start_time.dt.tz_convert("UTC").dt.tz_localize(None).astype("int64") // 86_400_000_000).astype(int)
    last = days.max()
    weighted = cur.assign(dow=days % 7, weight=0.75 ** ((last - days) // 7))
    weeks = (last - days.min()) // 7 + 1
    means = weighted.groupby(["pickup_location", "dow"]).weight.sum() / sum(0.75**k for k in range(weeks))
    n_locations = duck(medium_dir, "SELECT count(*) n FROM locations").n[0]
    assert len(got) == 7 * n_locations
    for row in got.sample(200, random_state=1).itertuples():
        day = (np.datetime64(row.forecast_date) - np.datetime64("1970-01-01")).astype(int)
        assert last < day <= last + 7
        assert row.forecast_pickups == pytest.approx(means.get((row.location_id, day % 7), 0.0))


def test_quantiles_and_fit_of_one_or_equal_amounts(spark):
    start = datetime.datetime(2025, 3, 1)
    rows = [
        (i, 1, location, amount, start, start + datetime.timedelta(hours=i), start)
        for i, (location, amount) in enumerate([(1, 5.0), (2, 7.25), (2, 7.25), (2, 7.75), (None, 1.0), (3, None)], 1)
    ]
    columns = "rental_id long, vehicle_id long, pickup_location long, total_amount double, "
    columns += "rental_start_time timestamp, rental_end_time timestamp, ingested_at timestamp"
    rentals = spark.createDataFrame(rows, columns)
    found = sorted(tuple(r) for r in estimates.amount_quantiles_by_location(rentals).collect())
    assert found == [(1, 1, 5.0, 5.0), (2, 3, 7.25, pytest.approx(7.65))]
    vehicles = spark.createDataFrame([(1, "van")], "vehicle_id long, vehicle_type string")
    flat = rentals.withColumn("total_amount", F.lit(9.0))
    (fit,) = estimates.amount_duration_fit(flat, vehicles).collect()
    assert (fit.vehicle_type, fit.slope, fit.r2, fit.n_rows) == ("van", pytest.approx(0), 1.0, 6)
