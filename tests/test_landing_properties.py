"""Property tests: Spark's landed-field conversion agrees with a plain-Python
statement of the same rules on generated field text (all values made up)."""

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentscope.functions.text import clean_text, parse_amount_text, parse_bigint_text, parse_timestamp_text

MARKERS = {"", "NULL", "null", "N/A", "-"}
WS = " \t\r\n\f\v"


def py_clean(v):
    if v is None:
        return None
    t = v.strip(WS)
    return None if t in MARKERS else t


def py_id(v):
    c = py_clean(v)
    if c is None or not re.fullmatch(r"[0-9]+", c):
        return None
    n = int(c)
    return n if n <= 2**63 - 1 else None


def py_amount(v):
    c = py_clean(v)
    if c is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", c):
        return None
    x = float(c)
    return x if math.isfinite(x) else None


TS = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-5][0-9])(\.[0-9]{1,6})?(Z|[+-](0[0-9]|1[0-8]):[0-5][0-9])?"
)


def py_timestamp_micros(v):
    c = py_clean(v)
    m = TS.fullmatch(c) if c is not None else None
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = (m.group(7) or ".")[1:]
    micros = int(frac.ljust(6, "0")) if frac else 0
    zone = m.group(8)
    if zone in (None, "Z"):
        tz = dt.timezone.utc
    else:
        sign = 1 if zone[0] == "+" else -1
        tz = dt.timezone(sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6])))
    try:
        stamp = dt.datetime(y, mo, d, h, mi, s, micros, tzinfo=tz)
    except ValueError:
        return None
    return (stamp - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


pad = st.sampled_from(["", " ", "  ", "\t"])
digits = st.text(alphabet="0123456789", min_size=1, max_size=22)
junk = st.text(alphabet="0123456789abcxyzNULAn/-.,$eE+: T", max_size=12)
ids = st.one_of(digits, junk, st.sampled_from(sorted(MARKERS)), st.none())
amounts = st.one_of(
    st.builds(lambda a, b, e: f"{a}.{b}{e}", digits, digits, st.sampled_from(["", "e5", "E-2", "e+400", "e"])),
    st.builds(lambda s, a: f"{s}{a}", st.sampled_from(["", "-", "+", "$"]), digits),
    st.sampled_from(["NaN", "inf", "1,5", ".5", "5.", "1e999"]),
    junk,
    st.none(),
)
timestamps = st.one_of(
    st.builds(
        lambda y, mo, d, h, mi, s, frac, sep, zone: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}",
        st.integers(1970, 2100),
        st.integers(0, 13),
        st.integers(0, 32),
        st.integers(0, 25),
        st.integers(0, 61),
        st.integers(0, 61),
        st.sampled_from(["", ".1", ".123456", ".1234567", "."]),
        st.sampled_from([" ", "T", "t", "  "]),
        st.sampled_from(["", "Z", "+01:00", "-02:30", "+18:00", "+19:00", "+1:00", "z"]),
    ),
    junk,
    st.none(),
)


def padded(strategy):
    return st.builds(lambda a, v, b: None if v is None else f"{a}{v}{b}", pad, strategy, pad)


def run(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v")).alias("x")).collect()]


@settings(max_examples=8, deadline=None)
@given(st.lists(padded(ids), min_size=40, max_size=40))
def test_ids(spark, values):
    assert run(spark, values, lambda c: parse_bigint_text(clean_text(c))) == [py_id(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(st.lists(padded(amounts), min_size=40, max_size=40))
def test_amounts(spark, values):
    assert run(spark, values, lambda c: parse_amount_text(clean_text(c))) == [py_amount(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(st.lists(padded(timestamps), min_size=40, max_size=40))
def test_timestamps(spark, values):
    got = run(spark, values, lambda c: F.unix_micros(parse_timestamp_text(clean_text(c))))
    assert got == [py_timestamp_micros(v) for v in values]
