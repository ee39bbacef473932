"""Cleaning and conversion rules for landed text, on made-up field values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rentscope.functions.text import clean_text, parse_amount_text, parse_bigint_text, parse_timestamp_text
from rentscope.operators import landing
from rentscope.sources.schemas import RENTAL_LANDING


def one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("x")).first()["x"]


@pytest.mark.parametrize("raw", [None, "", "   ", "NULL", "null", " N/A ", "-"])
def test_null_markers(spark, raw):
    assert one(spark, clean_text, raw) is None


@pytest.mark.parametrize(
    "raw,expected",
    [("42", 42), (" 0042 ", 42), ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None),
     ("12a", None), ("-5", None), ("1.0", None), ("#####", None)],
)
def test_ids(spark, raw, expected):
    assert one(spark, lambda c: parse_bigint_text(clean_text(c)), raw) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [("12.5", 12.5), ("-84.82", -84.82), ("1.5478E+02", 154.78), ("7", 7.0), ("$39.14", None), ("55,58", None),
     ("NaN", None), ("twelve", None), ("1e999", None), (" 3.25 ", 3.25)],
)
def test_amounts(spark, raw, expected):
    got = one(spark, lambda c: parse_amount_text(clean_text(c)), raw)
    assert got == (pytest.approx(expected) if expected is not None else None)


UTC = dt.timezone.utc


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("2025-12-01 10:20:30", dt.datetime(2025, 12, 1, 10, 20, 30, tzinfo=UTC)),
        ("2025-12-01T10:20:30Z", dt.datetime(2025, 12, 1, 10, 20, 30, tzinfo=UTC)),
        ("2025-12-01 10:20:30.108", dt.datetime(2025, 12, 1, 10, 20, 30, 108000, tzinfo=UTC)),
        ("2025-12-01T10:20:30+01:00", dt.datetime(2025, 12, 1, 9, 20, 30, tzinfo=UTC)),
        ("2025-12-01T10:20:30-02:30", dt.datetime(2025, 12, 1, 12, 50, 30, tzinfo=UTC)),
        ("  2025-12-01 10:20:30 ", dt.datetime(2025, 12, 1, 10, 20, 30, tzinfo=UTC)),
        ("12/01/2025 10:20", None),
        ("2025-02-30 10:00:00", None),
        ("2025-12-01 24:00:00", None),
        ("2025-12-01 10:60:00", None),
        ("not-a-time", None),
        ("2025-12-01 10:20:30.1234567", None),
    ],
)
def test_timestamps(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "v string")
    got = df.select(F.unix_micros(parse_timestamp_text(clean_text(F.col("v")))).alias("us")).first()["us"]
    if expected is None:
        assert got is None
    else:
        assert got == int(expected.timestamp() * 1_000_000)


def landed(spark, rows):
    base = dt.datetime(2025, 12, 2)
    data = [("f1", i + 2, base, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, RENTAL_LANDING)


def test_ingest_and_quarantine_partition_the_lines(spark):
    # Made-up landed lines: a good one, a repeated header, a bad amount, a missing start.
    rows = [
        ("1", "2", "3", "2025-12-01 10:00:00", "2025-12-01 12:00:00", "4", "5", "10.50"),
        ("rental_id", "user_id", "vehicle_id", "rental_start_time", "rental_end_time", "pickup_location", "dropoff_location", "total_amount"),
        ("6", "7", "8", "2025-12-01 10:00:00", "", "4", "", "$12"),
        ("9", "7", "8", "N/A", "2025-12-01 12:00:00", "4", "5", "1"),
    ]
    df = landed(spark, rows)
    good = landing.ingest_landing_batch(df).collect()
    bad = sorted(tuple(r) for r in landing.quarantine_landing_rows(df).collect())
    assert [r["rental_id"] for r in good] == [1]
    assert bad == [
        ("f1", 3, "rental_id", "rental_id"),
        ("f1", 4, "total_amount", "$12"),
        ("f1", 5, "rental_start_time", "N/A"),
    ]
    statuses = sorted(tuple(r) for r in landing.timestamp_status(df).collect())
    assert [s[2] for s in statuses] == ["ok", "unparseable", "missing", "missing"]


def test_end_before_start_honours_offsets(spark):
    rows = [("1", "2", "3", "2025-12-01T10:00:00+02:00", "2025-12-01 08:30:00", "4", "5", "1")]
    assert landing.timestamp_status(landed(spark, rows)).first()["timestamp_status"] == "ok"
    rows = [("1", "2", "3", "2025-12-01T10:00:00-02:00", "2025-12-01 08:30:00", "4", "5", "1")]
    assert landing.timestamp_status(landed(spark, rows)).first()["timestamp_status"] == "end_before_start"


def test_upsert_never_replaces_a_later_version(spark):
    from rentscope.sources.schemas import RENTAL_TRANSACTIONS

    later = dt.datetime(2025, 12, 5)
    curated = spark.createDataFrame(
        [(1, 1, 1, dt.datetime(2025, 12, 1), dt.datetime(2025, 12, 2), 1, 1, 99.0, later)], RENTAL_TRANSACTIONS
    )
    rows = [("1", "1", "1", "2025-12-01 00:00:00", "2025-12-02 00:00:00", "1", "1", "10")]
    batch = landing.ingest_landing_batch(landed(spark, rows))
    merged = landing.upsert_rentals(curated, batch)
    assert merged.first()["total_amount"] == 99.0
    twice = landing.upsert_rentals(merged, batch)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, merged.collect()))
