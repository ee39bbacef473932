"""Writers and catalog registration for published tables.

All writes replace their target (no appended copies on a rerun). A
partitioned write switches to dynamic partition overwrite for that write
only, so just the partitions present in the new result are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentscope.sources.tables import check_format, read_path


def _is_table_entry(name: str) -> bool:
    # Files and folders Spark itself writes into a table folder: data parts,
    # markers and logs (leading "_" or "."), and partition folders (key=value).
    return name.startswith(("part-", "_", ".")) or "=" in name


def ensure_replaceable(spark: SparkSession, path: str) -> None:
    """Refuse to replace a folder that holds anything but a Spark-written table."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return
    if fs.isFile(hpath):
        raise ValueError(f"refusing to replace {path}: it is a file, not a table folder")
    foreign = [st.getPath().getName() for st in fs.listStatus(hpath) if not _is_table_entry(st.getPath().getName())]
    if foreign:
        raise ValueError(f"refusing to replace {path}: it holds files not written as a table ({foreign[:3]})")


def spread_by_partition(df: DataFrame, columns: list[str]) -> DataFrame:
    """Route each partition value to one writer task, spreading values over as
    many tasks as the cluster runs at once (a fixed count, so adaptive
    execution does not fold a small table into a single writer)."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *columns)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    header: bool = True,
    partition_by: list[str] | None = None,
    one_file_per_partition: bool = False,
) -> None:
    """Write `df` to `path`, replacing it (or, when partitioned, its touched partitions).

    `one_file_per_partition` routes each partition value to a single writer
    task; use it only for small tables (a few rows per value), since a large
    partition would then be written by one task.
    """
    check_format(fmt)
    ensure_replaceable(df.sparkSession, path)
    if partition_by and one_file_per_partition:
        df = spread_by_partition(df, partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    else:
        writer.option("header", header).csv(path)


def read_back(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", header: bool = True) -> DataFrame:
    """Read a table written by `write_table` with its declared schema."""
    return read_path(spark, path, schema, fmt, header)


def register_tables(spark: SparkSession, tables: dict[str, str], schemas: dict[str, StructType] | None = None) -> None:
    """Make written Parquet tables queryable by name in Spark SQL.

    Registration is a session-scoped view over the files, so it creates no
    metastore state and is repeatable. Known schemas skip reading footers.
    """
    schemas = schemas or {}
    for name, path in tables.items():
        reader = spark.read.schema(schemas[name]) if name in schemas else spark.read
        reader.parquet(path).createOrReplaceTempView(name)
