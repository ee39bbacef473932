"""Bucketed per-key sequence helpers agree with plain per-key windows.

The rows are made up: one very busy key spread over many days next to
ordinary keys, with ties on the timestamp and NULL values.
"""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from rentscope.operators import sequences


def make_rows(spark):
    rng = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    rows = []
    rid = 0
    for key, n in [(1, 3000), (2, 40), (3, 5), (4, 1)]:
        for _ in range(n):
            rid += 1
            start = base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 90, 7))
            end = start + dt.timedelta(hours=rng.choice([1, 5, 30, 70])) if rng.random() > 0.05 else None
            rows.append((key, rid, start, end))
    return spark.createDataFrame(rows, "k bigint, rid bigint, s timestamp, e timestamp")


def as_set(df, cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_previous_row_matches_lag(spark):
    df = make_rows(spark)
    got = sequences.previous_row(df, "k", ["s", "rid"], ["rid", "s"])
    w = Window.partitionBy("k").orderBy("s", "rid")
    expected = df.select(
        "k", "rid", F.lag("rid").over(w).alias("previous_rid"), F.lag("s").over(w).alias("previous_s")
    )
    assert as_set(got, ["k", "rid", "previous_rid", "previous_s"]) == as_set(
        expected, ["k", "rid", "previous_rid", "previous_s"]
    )


def test_running_max_and_count_match_windows(spark):
    df = make_rows(spark).where(F.col("e").isNotNull())
    order = ["s", "rid"]
    with_max = sequences.running_max_before(df, "k", order, "e", "max_before")
    flag = F.col("max_before").isNull() | (F.col("s") >= F.col("max_before"))
    got = sequences.running_count(with_max, "k", order, flag, "n")

    before = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    plain = df.withColumn("max_before", F.max("e").over(before))
    plain = plain.withColumn("n", F.sum(F.when(flag, 1).otherwise(0)).over(upto))
    cols = ["k", "rid", "max_before", "n"]
    assert as_set(got, cols) == as_set(plain, cols)


def test_next_row_matches_lead(spark):
    df = make_rows(spark)
    got = sequences.previous_row(df, "k", ["s", "rid"], ["rid"], prefix="next_", descending=True)
    w = Window.partitionBy("k").orderBy("s", "rid")
    expected = df.select("k", "rid", F.lead("rid").over(w).alias("next_rid"))
    assert as_set(got, ["k", "rid", "next_rid"]) == as_set(expected, ["k", "rid", "next_rid"])
