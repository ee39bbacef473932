"""Conversion of landed CSV lines into curated rental rows.

A landed line keeps every field as text. `parse_landing` adds, for each
field, its cleaned text and its converted value; validity and the first
failing column are then plain Column predicates, so ingest, quarantine and
the validation reports share one definition and run as narrow projections
(no shuffle) over the landed lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.text import clean_text, parse_amount_text, parse_bigint_text, parse_timestamp_text
from rentscope.operators.versions import current_rentals
from rentscope.sources.schemas import LANDING_FIELDS, RENTAL_COLUMNS

ID_FIELDS = ["rental_id", "user_id", "vehicle_id", "pickup_location", "dropoff_location"]
TIME_FIELDS = ["rental_start_time", "rental_end_time"]
AMOUNT_FIELDS = ["total_amount"]
REQUIRED_FIELDS = ["rental_id", "rental_start_time"]

# Target type of each landed field in the curated rental schema.
TARGET_TYPES = {
    **{f: "bigint" for f in ID_FIELDS},
    **{f: "timestamp" for f in TIME_FIELDS},
    **{f: "double" for f in AMOUNT_FIELDS},
}

def _clean(field: str) -> str:
    return f"__clean_{field}"


def _value(field: str) -> str:
    return f"__value_{field}"


def converter(field: str):
    kind = TARGET_TYPES[field]
    if kind == "bigint":
        return parse_bigint_text
    if kind == "timestamp":
        return parse_timestamp_text
    return parse_amount_text


def parse_landing(landing: DataFrame) -> DataFrame:
    """Add cleaned text and converted value columns for every landed field."""
    cleaned = landing.withColumns({_clean(f): clean_text(f) for f in LANDING_FIELDS})
    return cleaned.withColumns({_value(f): converter(f)(F.col(_clean(f))) for f in LANDING_FIELDS})


def field_fails(field: str) -> Column:
    """True when a parsed field is required but NULL, or present but unconvertible."""
    present = F.col(_clean(field)).isNotNull()
    converted = F.col(_value(field)).isNotNull()
    bad = present & ~converted
    if field in REQUIRED_FIELDS:
        bad = bad | ~present
    return bad


def is_valid_line() -> Column:
    valid = F.lit(True)
    for field in LANDING_FIELDS:
        valid = valid & ~field_fails(field)
    return valid


def first_bad_column() -> Column:
    """Name of the first failing field in landed-field order (NULL when valid)."""
    return F.coalesce(*[F.when(field_fails(f), F.lit(f)) for f in LANDING_FIELDS])


def ingest_landing_batch(landing: DataFrame) -> DataFrame:
    """Valid landed lines converted to the rental schema, plus file columns.

    Repeated lines are kept; each line appears once per landing.
    """
    parsed = parse_landing(landing)
    return parsed.where(is_valid_line()).select(
        *[F.col(_value(f)).alias(f) for f in RENTAL_COLUMNS if f != "ingested_at"],
        "ingested_at",
        "source_file",
        "line_number",
    )


def quarantine_landing_rows(landing: DataFrame) -> DataFrame:
    """Rejected landed lines with the first failing column and its raw text."""
    parsed = parse_landing(landing).withColumn("bad_column", first_bad_column())
    raw = F.coalesce(*[F.when(F.col("bad_column") == f, F.col(f)) for f in LANDING_FIELDS])
    return parsed.where(F.col("bad_column").isNotNull()).select(
        "source_file", "line_number", "bad_column", raw.alias("raw_value")
    )


def upsert_rentals(curated: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Merge converted landed rows into curated rentals: one current row per rental.

    Candidates are the curated rows plus the batch rows; the version ordering
    of `current_rentals` decides, so a row never replaces a version exported
    later, and applying the same batch twice changes nothing.
    """
    candidates = curated.select(*RENTAL_COLUMNS).unionByName(batch_rows.select(*RENTAL_COLUMNS))
    return current_rentals(candidates)


def timestamp_status(landing: DataFrame) -> DataFrame:
    """Classify each landed line by its start and end times.

    missing: either time NULL after cleaning; unparseable: either fails the
    accepted forms; end_before_start: end instant earlier than start (offsets
    honoured); otherwise ok.
    """
    start_clean, end_clean = clean_text("rental_start_time"), clean_text("rental_end_time")
    start, end = parse_timestamp_text(start_clean), parse_timestamp_text(end_clean)
    status = (
        F.when(start_clean.isNull() | end_clean.isNull(), F.lit("missing"))
        .when(start.isNull() | end.isNull(), F.lit("unparseable"))
        .when(end < start, F.lit("end_before_start"))
        .otherwise(F.lit("ok"))
    )
    return landing.select("source_file", "line_number", status.alias("timestamp_status"))


def validate_schema(landing: DataFrame) -> DataFrame:
    """Per expected rental column: its landed type and its non-converting values.

    All counts come from one aggregate over the landed lines.
    """
    actual = {f.name: f.dataType.simpleString() for f in landing.schema.fields}
    present = [f for f in LANDING_FIELDS if f in actual]
    landing = landing.withColumns({f: F.col(f).cast("string") for f in present})

    def bad_value(field: str):
        cleaned = clean_text(field)
        return cleaned.isNotNull() & converter(field)(cleaned).isNull()

    counts = landing.agg(F.count(F.lit(1)).alias("__lines"), *[F.count_if(bad_value(f)).alias(f) for f in present])
    rows = []
    for f in LANDING_FIELDS:
        bad = F.col(f"counts.{f}") if f in actual else F.lit(None).cast("bigint")
        rows.append(
            F.struct(
                F.lit(f).alias("column_name"),
                F.lit(TARGET_TYPES[f]).alias("expected_type"),
                F.lit(actual.get(f)).cast("string").alias("actual_type"),
                bad.cast("bigint").alias("nonconforming_rows"),
            )
        )
    base = counts.select(F.struct("__lines", *present).alias("counts"))
    return base.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def resent_lines(landing: DataFrame) -> DataFrame:
    """Landed lines whose exact text arrived more than once, with the first
    file that carried them and how many times they were sent again.

    Lines are compared on their eight landed fields as text; the grouping
    folds copies on the map side, so a line sent many times is one row early.
    """
    first = F.min_by(F.struct("source_file", "line_number"), F.struct("ingested_at", "source_file", "line_number"))
    grouped = landing.groupBy(*LANDING_FIELDS).agg(
        first.alias("first"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"),
    )
    return grouped.where(F.col("copies") > 1).select(
        F.col("rental_id").alias("rental_id_text"),
        F.col("first.source_file").alias("first_source_file"),
        F.col("first.line_number").alias("first_line_number"),
        (F.col("copies") - 1).alias("times_resent"),
        "files",
    )
