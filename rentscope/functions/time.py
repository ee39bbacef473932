"""Calendar and duration expressions that do not depend on the session time zone.

Spark renders `date_format(ts, ...)` in the session time zone. The KPIs are
defined on UTC calendar days, so every calendar key here is computed with
integer arithmetic on epoch microseconds: the result is the same whatever
`spark.sql.session.timeZone` the caller runs with, and the expressions stay
inside whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day_number(ts: str | Column) -> Column:
    """Days since 1970-01-01 of the UTC calendar date of `ts` (int)."""
    micros = F.unix_micros(_col(ts))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, as DateType."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_date_str(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp as text yyyy-MM-dd."""
    return utc_date(ts).cast("string")


def utc_month_number(ts: str | Column) -> Column:
    """Months since 1970-01 of the UTC calendar month of `ts` (int)."""
    d = utc_date(ts)
    return ((F.year(d) - F.lit(1970)) * F.lit(12) + F.month(d) - F.lit(1)).cast("int")


def day_text(day_number: str | Column) -> Column:
    """yyyy-MM-dd text of a day given as days since the epoch."""
    return F.date_from_unix_date(_col(day_number)).cast("string")


def month_text(month_number: str | Column) -> Column:
    """yyyy-MM text of a month given as months since 1970-01."""
    m = _col(month_number)
    text = F.format_string("%04d-%02d", (F.floor(m / F.lit(12)) + F.lit(1970)).cast("int"), (F.pmod(m, F.lit(12)) + F.lit(1)).cast("int"))
    return F.when(m.isNotNull(), text)


def utc_hour_of_day(ts: str | Column) -> Column:
    """Hour 0-23 of a timestamp on the UTC clock."""
    micros = F.unix_micros(_col(ts))
    return F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_iso_weekday(ts: str | Column) -> Column:
    """ISO weekday of the UTC date: 1 Monday to 7 Sunday."""
    # dayofweek() is 1 Sunday .. 7 Saturday on a DateType, which has no zone.
    return (F.pmod(F.dayofweek(utc_date(ts)) + F.lit(5), F.lit(7)) + F.lit(1)).cast("int")


def truncate_to_utc_hour(ts: str | Column) -> Column:
    """Timestamp cut down to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def whole_seconds(ts: str | Column) -> Column:
    """Epoch seconds of a timestamp, cut down to the whole second (long)."""
    return F.unix_seconds(_col(ts))


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """End minus start in seconds, each endpoint first cut to whole seconds.

    NULL when either time is NULL; negative when the end precedes the start.
    """
    return whole_seconds(end) - whole_seconds(start)


def exact_duration_hours(start: str | Column, end: str | Column) -> Column:
    """End minus start in hours at microsecond precision (double)."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_HOUR))


def text_timestamp(text: str | Column) -> Column:
    """The timestamp that a text names; without a zone it is meant as UTC, whatever the
    session's zone. NULL for anything else."""
    c = F.trim(_col(text))
    zoned = F.when(c.rlike(":[0-9.]+ *([+-][0-9:]+|[A-Za-z].*)$"), c).otherwise(F.concat(c, F.lit("Z")))
    midnight = F.timestamp_micros(F.unix_date(c.try_cast("date")) * F.lit(MICROS_PER_DAY))
    return F.when(c.contains(":"), zoned.try_cast("timestamp")).otherwise(midnight)


def normalize_timestamps(df, columns=("rental_start_time", "rental_end_time")):
    """Cast the given columns to TimestampType; unparseable values become NULL.

    Already-typed timestamp columns pass through unchanged, so the call is
    free on curated Parquet input and protective on text input, which is read
    as UTC where it names no zone.
    """
    kinds = dict(df.dtypes)
    return df.withColumns({c: text_timestamp(c) if kinds[c] == "string" else F.col(c).try_cast("timestamp") for c in columns})
