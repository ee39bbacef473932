"""Cleaning and conversion of landed text fields, as built-in Column expressions.

The rules (one definition used by batch ingest, quarantine, schema and
timestamp validation, and streaming ingest):

* trim white space; an empty field or a NULL marker means NULL;
* ids are digits only (leading zeros allowed) and must fit a bigint;
* times are a real calendar date ``yyyy-MM-dd``, a space or ``T``,
  ``HH:mm:ss``, an optional fraction of up to 6 digits, and an optional
  ``Z`` or ``+hh:mm`` / ``-hh:mm`` offset; no offset means UTC;
* amounts are an optional sign, digits with an optional decimal point and an
  optional exponent; currency signs, decimal commas, NaN and words fail.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that mean "no value" once trimmed.
NULL_MARKERS = ["", "NULL", "null", "N/A", "-"]

# White space removed from both ends of a landed field.
WHITESPACE = " \t\r\n\f\u000b"

ID_PATTERN = r"^[0-9]+$"
AMOUNT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-5][0-9])"
    r"(\.[0-9]{1,6})?(Z|[+-](0[0-9]|1[0-8]):[0-5][0-9])?$"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Trimmed text, or NULL for NULL, empty and NULL-marker fields."""
    trimmed = F.btrim(_col(c), F.lit(WHITESPACE))
    return F.when(trimmed.isin(NULL_MARKERS), F.lit(None).cast("string")).otherwise(trimmed)


def parse_bigint_text(cleaned: str | Column) -> Column:
    """bigint of a cleaned id field; NULL when it is NULL or does not convert."""
    c = _col(cleaned)
    return F.when(c.rlike(ID_PATTERN), c.try_cast("bigint"))


def parse_amount_text(cleaned: str | Column) -> Column:
    """double of a cleaned amount field; NULL when NULL, malformed or not finite."""
    c = _col(cleaned)
    value = c.try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(c.rlike(AMOUNT_PATTERN) & finite, value)


def parse_timestamp_text(cleaned: str | Column) -> Column:
    """Timestamp of a cleaned time field; NULL when NULL or not an accepted form.

    Offsets are honoured, so the result is the instant the text names. Once
    the text matches the accepted form, the date and clock parts sit at fixed
    positions and are read with substrings; only the optional fraction and
    offset need a (short) regular expression.
    """
    c = _col(cleaned)

    def number(pos: int, length: int) -> Column:
        return F.substring(c, pos, length).try_cast("int")

    tail = F.substring(c, 20, 64)
    fraction = F.regexp_extract(tail, r"^(\.[0-9]{1,6})", 1)
    zone = F.regexp_extract(tail, r"(Z|[+-][0-9]{2}:[0-9]{2})$", 1)
    seconds = F.concat(F.substring(c, 18, 2), fraction).try_cast("decimal(8,6)")
    zone_id = F.when((zone == "") | (zone == "Z"), F.lit("UTC")).otherwise(zone)
    built = F.try_make_timestamp(number(1, 4), number(6, 2), number(9, 2), number(12, 2), number(15, 2), seconds, zone_id)
    return F.when(c.rlike(TIMESTAMP_PATTERN), built)


def normalize_label(c: str | Column) -> Column:
    """Trim and lower-case a categorical label; NULL stays NULL."""
    return F.lower(F.btrim(_col(c), F.lit(WHITESPACE)))
