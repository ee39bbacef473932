"""Readers for the rental inputs.

Every input is read with its declared schema (no inference pass), and the
reader is chosen by an explicit format; unknown formats are rejected before
any I/O happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from rentscope.sources.schemas import INPUT_SCHEMAS

SUPPORTED_FORMATS = ("parquet", "csv")

# Tables with free text, whose quoted fields may hold line ends.
FREE_TEXT = {"users", "locations"}

# The four inputs of the daily batch, in load order.
BATCH_INPUTS = ("locations", "rental_transactions", "users", "vehicles")


def check_format(fmt: str) -> str:
    """Return the format if it is supported, else raise ValueError."""
    if fmt not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {SUPPORTED_FORMATS}")
    return fmt


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table `name` under `base_dir` for the given format."""
    return f"{base_dir.rstrip('/')}/{name}.{check_format(fmt)}"


def read_path(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", header: bool = True, multiline: bool = False
) -> DataFrame:
    """Read one dataset with a declared schema.

    CSV columns bind by the names in the header line, whatever their order; a file
    whose header differs from the first file's fails the read instead of mixing
    columns up. Times are read as UTC, and a value that cannot be read is NULL.
    Without a header, columns bind by position. With `multiline`, quoted fields may
    span lines, which makes each CSV file one read task.
    """
    if check_format(fmt) == "parquet":
        return spark.read.schema(schema).parquet(path)
    reader = spark.read.option("header", header).option("multiLine", multiline).option("mode", "PERMISSIVE").option("timeZone", "UTC")
    if not header:
        return reader.schema(schema).csv(path)
    declared = {f.name: f.dataType for f in schema}
    names = reader.csv(path).columns
    if missing := [name for name in declared if name not in names]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    found = StructType([StructField(name, declared.get(name, StringType())) for name in names])
    return reader.schema(found).option("enforceSchema", False).csv(path).select(*declared)


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a known input table (see `schemas.INPUT_SCHEMAS`) from `base_dir`."""
    if name not in INPUT_SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    return read_path(spark, table_path(base_dir, name, fmt), INPUT_SCHEMAS[name], fmt, multiline=name in FREE_TEXT)


def rentals(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, base_dir, "rental_transactions", fmt)


def landing(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, base_dir, "rental_landing", fmt)


def users(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, base_dir, "users", fmt)


def vehicles(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, base_dir, "vehicles", fmt)


def locations(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, base_dir, "locations", fmt)


def fleet_snapshot(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, base_dir, "fleet_snapshot", fmt)


def load_datasets(spark: SparkSession, base_dir: str, fmt: str = "parquet", names=BATCH_INPUTS) -> dict[str, DataFrame]:
    """Load the batch inputs; any missing or unreadable input aborts the load.

    Spark resolves file paths when a DataFrame is created, so a missing input
    raises here, before any job runs. `check_readable` also reads the files.
    """
    check_format(fmt)
    return {name: read_table(spark, base_dir, name, fmt) for name in names}


def check_readable(inputs: dict[str, DataFrame]) -> None:
    """Raise unless every input can be read, also those no table is computed from."""
    for df in inputs.values():
        df.count()


def stream_source(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str | None]:
    """Where a stream finds the files of a table: its own folder, or for a table
    stored as one file the folder around it and that file's name."""
    path = table_path(base_dir, name)
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (path, None) if fs.getFileStatus(hpath).isDirectory() else (base_dir, f"{name}.parquet")
