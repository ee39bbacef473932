"""KPI tables on seven hand-made rentals whose expected outputs are worked out by hand.

The rows are made up for this test: a rental crossing midnight, one with no
end and no amount, one with no id and a negative duration, one with no
location and no vehicle, and one with no user and no start.
"""

import datetime as dt

import pytest

from rentscope.operators import rankings
from rentscope.sources.schemas import RENTAL_TRANSACTIONS


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


ROWS = [
    (1, 11, 101, "2024-01-01 08:00:00", "2024-01-01 10:00:00", 1, 2, 100.0),
    (2, 11, 101, "2024-01-01 23:00:00", "2024-01-02 02:30:00", 1, 1, 50.0),
    (3, 12, 102, "2024-01-02 09:00:00", "2024-01-02 10:00:00", 2, 2, 200.0),
    (4, 12, 103, "2024-01-02 12:00:00", None, 1, None, None),
    (None, 13, 102, "2024-01-03 10:00:00", "2024-01-03 09:00:00", 2, 2, 30.0),
    (6, 13, None, "2024-01-03 12:00:00", "2024-01-03 13:00:00", None, 3, 20.0),
    (7, None, 109, None, "2024-01-04 00:00:00", 2, 2, 500.0),
]


@pytest.fixture(scope="module")
def rentals(spark):
    data = [
        (r[0], r[1], r[2], ts(r[3]), ts(r[4]), r[5], r[6], r[7], dt.datetime(2024, 2, 1)) for r in ROWS
    ]
    return spark.createDataFrame(data, RENTAL_TRANSACTIONS)


def rows(df, key):
    return sorted([tuple(r) for r in df.collect()], key=lambda t: tuple((x is None, x) for x in key(t)))


def test_top_k_orders_and_ties(rentals):
    assert [r[0] for r in rankings.top_revenue_days(rentals).collect()] == ["2024-01-02", "2024-01-01", "2024-01-03"]
    assert [r[0] for r in rankings.top_users_by_spend(rentals).collect()] == [None, 12, 11, 13]
    assert [r[0] for r in rankings.top_locations_by_max_transaction(rentals).collect()] == [2, 1, None]


def test_top_k_is_planned_as_take_ordered(rentals):
    plan = rankings.top_users_by_spend(rentals)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
