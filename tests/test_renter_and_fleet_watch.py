"""Alerts, return watch, retention, accounts and stored layouts against brute force.

All rentals, accounts and lines here are made up for the tests.
"""

import datetime as dt
import itertools
import random
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentscope.functions.time import normalize_timestamps
from rentscope.jobs import analytics, pipelines
from rentscope.operators import identity, periods, retention
from rentscope.plans import layout
from rentscope.sources.schemas import RENTAL_TRANSACTIONS
from rentscope.sources.tables import landing, rentals
from rentscope.streaming import alerts, jobs
from tests.compare import duck

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def hours(n):
    return None if n is None else T0 + dt.timedelta(hours=n)


def made_up_versions(rng, n):
    """Versions of few rentals of few vehicles, some open, moved to another vehicle or without a start."""
    rows = []
    for at in range(n):
        start = rng.choice([None, *range(40)]) if rng.random() < 0.9 else 5
        end = None if start is None or rng.random() < 0.4 else start + rng.randint(-1, 9)
        rows.append((rng.randint(1, 12), 1, rng.choice([None, 7, 8]) if rng.random() < 0.5 else 7, hours(start), hours(end), 1, 1, 1.0, hours(100 + at // 2)))
    return rows


def conflicts(current):
    """Pairs in conflict among rows (rental, vehicle, start, end)."""
    found = {}
    for vehicle in {v for _, v, _, _ in current}:
        own = sorted((s, r, e) for r, v, s, e in current if v == vehicle and v is not None and s is not None and (e is None or e > s))
        for (i, a), (j, b) in itertools.combinations(enumerate(own), 2):
            if (a[2] is None and j == i + 1) or (a[2] is not None and a[2] > b[0]):
                found[min(a[1], b[1]), max(a[1], b[1])] = vehicle
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_double_booking_alerts_over_several_batches(spark, scratch, seed):
    rows = made_up_versions(random.Random(seed), 90)
    current, expected = {}, {}
    for at, now in itertools.groupby(rows, key=lambda r: r[8]):
        # Of one moment the later return wins, as amounts are equal; a NULL return is the lowest.
        for r in sorted(now, key=lambda r: (r[4] is not None, r[4] or T0, r[2] or 0, r[3] is not None, r[3] or T0)):
            current[r[0]] = (r[0], r[2], r[3], r[4])
        for pair, vehicle in conflicts(current.values()).items():
            expected.setdefault(pair, (vehicle, at))
    last = conflicts(current.values())
    for i in range(0, 90, 30):
        spark.createDataFrame(rows[i : i + 30], RENTAL_TRANSACTIONS).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        alerts.run_double_booking_alerts(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    found = {(r[0], r[1]): (r[2], r[3].astimezone(dt.timezone.utc), r[4]) for r in alerts.read_double_booking_alerts(spark, f"{scratch}/out").collect()}
    assert found == {pair: (*first, pair in last) for pair, first in expected.items()}


def test_alerts_for_a_vehicle_with_a_very_long_history(spark, scratch):
    n = 30_000
    # Each rental ends as the next begins, but for the first, which reaches into the second.
    rows = [(i, 1, 7, hours(i), hours(i + 1 + (i == 0) / 2), 1, 1, 1.0, hours(i + 2)) for i in range(n)]
    spark.createDataFrame(rows, RENTAL_TRANSACTIONS).coalesce(1).write.parquet(f"{scratch}/in")
    began = time.monotonic()
    alerts.run_double_booking_alerts(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
    found = alerts.read_double_booking_alerts(spark, f"{scratch}/out").collect()
    assert [(r[0], r[1], r[2], r[4]) for r in found] == [(0, 1, 7, True)]
    assert time.monotonic() - began < 60


def test_alerts_hold_every_overlap(spark, odd_dir):
    pairs = {(r[0], r[1]) for r in pipelines.stream_double_booking_alerts(spark, odd_dir).where("in_conflict").select("rental_id_a", "rental_id_b").collect()}
    overlaps = {(r[0], r[1]) for r in analytics.overlapping_vehicle_rentals(spark, odd_dir).select("rental_id_a", "rental_id_b").collect()}
    assert overlaps and overlaps <= pairs


def test_return_watch_equals_batch_and_a_second_run_changes_nothing(spark, odd_dir):
    found = sorted(map(tuple, pipelines.stream_return_watch(spark, odd_dir).collect()), key=str)
    assert found == sorted(map(tuple, pipelines.stream_return_watch(spark, odd_dir).collect()), key=str)
    from rentscope.operators.landing import ingest_landing_batch

    columns = ["rental_id", "ingested_at", "rental_end_time"]
    reports, expected = defaultdict(list), []
    for r in rentals(spark, odd_dir).select(columns).union(ingest_landing_batch(landing(spark, odd_dir)).select(columns)).where("rental_id IS NOT NULL").collect():
        reports[r[0]].append((r[1], r[2]))
    latest = max(t.agg(F.max("ingested_at")).first()[0] for t in (rentals(spark, odd_dir), landing(spark, odd_dir)))
    for rental, rows in reports.items():
        opened = min((at for at, end in rows if end is None), default=None)
        if opened is not None:
            last = opened + dt.timedelta(days=60)
            back = sorted((at, -end.timestamp(), end) for at, end in rows if end is not None and opened < at <= last)
            expected.append((rental, opened, back[0][0], back[0][2], "returned") if back else (rental, opened, None, None, "overdue" if latest > last else "waiting"))
    assert found == sorted(expected, key=str)


def test_active_renters_stay_within_five_percent(spark, medium_dir):
    exact = duck(medium_dir, """
        WITH r AS (SELECT DISTINCT user_id, CAST(rental_start_time AS DATE) AS day FROM rental_transactions WHERE rental_start_time IS NOT NULL)
        SELECT strftime(d.day, '%Y-%m-%d') AS as_of, w, count(DISTINCT user_id) AS n FROM (SELECT DISTINCT day FROM r) d, (SELECT unnest([7, 30, 90]) AS w), r
        WHERE r.day <= d.day AND r.day > d.day - CAST(w AS INTEGER) GROUP BY ALL""")
    expected = {(a, w): n for a, w, n in exact.itertuples(index=False)}
    found = {(r[0], r[1]): r[2] for r in pipelines.active_renters_trailing(spark, medium_dir).collect()}
    assert found.keys() == expected.keys() and all(abs(found[k] - n) <= 0.05 * n for k, n in expected.items())


def test_every_landed_line_has_one_fate(spark, medium_dir):
    audit = analytics.landing_file_audit(spark, medium_dir).toPandas()
    assert (audit[["rejected", "added", "replaced", "outdated"]].sum(axis=1) == audit["lines"]).all()
    assert audit["lines"].sum() == landing(spark, medium_dir).count()
    total = lambda df: df.agg(F.sum("total_amount")).first()[0]
    before = total(analytics.current_rentals(spark, medium_dir))
    merged = analytics.upsert_landing_rows(spark, medium_dir)
    assert audit["revenue_change"].sum() == pytest.approx(total(merged) - before, abs=0.01 * len(audit))
    assert audit["added"].sum() == merged.count() - analytics.current_rentals(spark, medium_dir).count()


def test_branch_sequences_are_all_those_followed(spark):
    rng = random.Random(3)
    users = {u: [rng.choice([1, 1, 2, 3, 4]) for _ in range(rng.randint(1, 6))] for u in range(30)}
    rows = [(100 * u + i, u, 1, hours(i), hours(i + 1), place, 1, 1.0, hours(99)) for u, places in users.items() for i, place in enumerate(places)]
    held = defaultdict(set)
    for u, places in users.items():
        for n in range(2, len(places) + 1):
            for s in itertools.combinations(places, n):
                held[s].add(u)
    found = {tuple(r[0]): r[1] for r in retention.frequent_branch_sequences(spark.createDataFrame(rows, RENTAL_TRANSACTIONS), 0.1).collect()}
    assert found == {s: len(u) for s, u in held.items() if len(u) >= 3}


def test_revenue_periods_have_the_smallest_cost():
    rng = np.random.default_rng(4)

    def cost(x, begins):
        parts = np.split(x, begins[1:])
        return sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * x.var() * np.log(len(x)) * (len(parts) - 1)

    for _ in range(30):
        x = np.concatenate([rng.normal(rng.integers(0, 9), 1, rng.integers(3, 9)) for _ in range(3)])
        cuts = [[0, *c] for k in range(4) for c in itertools.combinations(range(1, len(x)), k) if min(np.diff([0, *c, len(x)])) >= 3]
        found = periods.best_cuts(x, 3)
        assert found in cuts and cost(x, found) == pytest.approx(min(cost(x, c) for c in cuts))
        assert periods.best_cuts(2 * x, 3) == found
    assert periods.best_cuts(np.full(200, 0.1)) == [0]
    assert periods.best_cuts(np.repeat([10.0, 30.0], 100) + rng.normal(0, 1, 200)) == [0, 100]


def test_accounts_are_linked_through_one_another(spark):
    rows = [
        ("1", "Ann", "Lee", "a@x.org", None, "L1"), ("2", "Zoe", "Other", None, "12", " l1 "), ("3", "Zoe", "Othr", None, "(1) 2", None),
        ("4", "Zoe", "Oth", None, "1-2", None), ("5", "ANN ", " leE", "A@x.org ", None, None), ("6", None, None, "", "", " "), ("7", None, None, None, "none", None),
        ("8", "Kim", "Ng", "a@x.org", None, None),
    ]
    docs = spark.createDataFrame(rows, "account_id string, first_name string, last_name string, email string, phone_number string, driver_license_number string")
    found = {r[0]: (r[1], r[2]) for r in identity.linked_accounts(docs).collect()}
    assert found == {**dict.fromkeys("12345", ("1", 5)), "6": ("6", 1), "7": ("7", 1), "8": ("8", 1)}
    chain = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}") for i in range(60)], "a string, b string")
    assert {r["root"] for r in identity.smallest_linked(chain).collect()} == {"000"}


def test_stored_layout_reads_few_files_and_joins_without_moving(spark, medium_dir, scratch):
    current = analytics.current_rentals(spark, medium_dir)
    layout.write_by_place_and_day(current, f"{scratch}/curve", 64)
    files = layout.file_ranges(spark, f"{scratch}/curve").toPandas()
    assert files["rentals"].sum() == current.count()
    place, day = current.where("pickup_location IS NOT NULL").first()["pickup_location"], "2025-06-15"
    assert ((files["first_location"] <= place) & (files["last_location"] >= place)).mean() < 0.4
    assert ((files["first_day"] <= day) & (files["last_day"] >= day)).mean() < 0.4
    stored = layout.save_by_renter(current, f"{scratch}/renter", "rentals_by_renter_test", 8)
    plan = stored.hint("merge").join(stored.groupBy("user_id").count(), "user_id")._jdf.queryExecution().executedPlan().toString()
    spark.sql("DROP TABLE rentals_by_renter_test")
    assert "Exchange" not in plan


def test_buckets_by_renter_are_few_files(spark, medium_dir, scratch):
    current = analytics.current_rentals(spark, medium_dir).repartition(16)
    stored = layout.save_by_renter(current, f"{scratch}/renter", "rentals_in_few_files_test", 8)
    files, rows = len(stored.inputFiles()), stored.count()
    spark.sql("DROP TABLE rentals_in_few_files_test")
    assert files <= 16 and rows == current.count()


def test_pickups_exactly_48_hours_apart_are_two_sessions(spark):
    rows = [(i, 1, 1, hours(h), None, 1, None, None, hours(200)) for i, h in enumerate((0, 47, 95))]
    found = sorted(map(tuple, jobs.user_sessions(spark.createDataFrame(rows, RENTAL_TRANSACTIONS)).select(F.unix_seconds("session_start"), F.unix_seconds("session_end"), "pickups").collect()))
    second = lambda h: int(hours(h).timestamp())
    assert found == [(second(0), second(95), 2), (second(95), second(143), 1)]


def test_text_times_are_utc_in_any_session(spark):
    texts = ["2025-01-02 03:04:05", "2025-01-02T03:04:05Z", "2025-01-02 04:04:05+01:00", " 2025-01-02 03:04:05.5 ", "2025-01-02", "not a time", "", None]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = normalize_timestamps(spark.createDataFrame([(t, t) for t in texts], "rental_start_time string, rental_end_time string"))
        found = [r[0] for r in rows.select(F.unix_millis("rental_start_time")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    at = 1735787045000
    assert found == [at, at, at, at + 500, 1735776000000, None, None, None]
