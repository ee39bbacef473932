"""Interval analytics against brute force on generated rentals (all made up):
union of rented time per vehicle and day, double-booked pairs, and the
per-day peak of open rentals."""

import datetime as dt
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentscope.operators import fleet
from rentscope.sources.schemas import RENTAL_TRANSACTIONS

BASE = dt.datetime(2025, 6, 1)
DAY = dt.timedelta(days=1)

interval = st.tuples(st.integers(0, 3), st.integers(0, 4 * 24 * 60), st.integers(1, 3 * 24 * 60))


def build(spark, items):
    rows = []
    for i, (vehicle, start_min, length_min) in enumerate(items, start=1):
        s = BASE + dt.timedelta(minutes=start_min)
        rows.append((i, 1, vehicle, s, s + dt.timedelta(minutes=length_min), 1, 2, 10.0, BASE + dt.timedelta(days=30)))
    return spark.createDataFrame(rows, RENTAL_TRANSACTIONS)


def day_pieces(s, e):
    d = dt.datetime(s.year, s.month, s.day)
    while d < e:
        yield d, max(s, d), min(e, d + DAY)
        d += DAY


@settings(max_examples=6, deadline=None)
@given(st.lists(interval, min_size=1, max_size=25))
def test_intervals_match_brute_force(spark, items):
    df = build(spark, items)
    spans = [(i, v, BASE + dt.timedelta(minutes=a), BASE + dt.timedelta(minutes=a + n)) for i, (v, a, n) in enumerate(items, start=1)]

    # Union of rented time per (vehicle, day).
    expected = {}
    for v in {sv for _, sv, _, _ in spans}:
        for day in {d for _, sv, s, e in spans if sv == v for d, _, _ in day_pieces(s, e)}:
            pieces = sorted((a, b) for _, sv, s, e in spans if sv == v for d, a, b in day_pieces(s, e) if d == day)
            total, end = 0.0, None
            for a, b in pieces:
                if end is None or a > end:
                    total += (b - a).total_seconds()
                    end = b
                elif b > end:
                    total += (b - end).total_seconds()
                    end = b
            expected[(v, day.strftime("%Y-%m-%d"))] = total
    got = {(r.vehicle_id, r.usage_date): r.rented_seconds for r in fleet.vehicle_utilization_daily(df).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v)

    # Double-booked pairs.
    pairs = {
        (a[0], b[0]): (min(a[3], b[3]) - max(a[2], b[2])).total_seconds()
        for a, b in combinations(spans, 2)
        if a[1] == b[1] and a[2] < b[3] and b[2] < a[3]
    }
    got_pairs = {(r.rental_id_a, r.rental_id_b): r.overlap_seconds for r in fleet.overlapping_vehicle_rentals(df).collect()}
    assert got_pairs == pytest.approx(pairs)

    # Peak of open rentals per day, checked at every start inside the day.
    peaks = {}
    for _, _, s, e in spans:
        for day, a, _ in day_pieces(s, e):
            open_now = sum(1 for _, _, s2, e2 in spans if s2 <= a < e2)
            key = day.strftime("%Y-%m-%d")
            peaks[key] = max(peaks.get(key, 0), open_now)
    got_peaks = {r.rental_date: r.peak_open for r in fleet.concurrent_rentals_peak(df).collect()}
    assert got_peaks == peaks
