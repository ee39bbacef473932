"""Table maintenance on plain Parquet folders: staged replacement and merges.

A merge is computed from the current table and the new rows, materialized in
a staging folder, and only then copied over the target. A run that stops
while copying leaves a complete staging copy behind, and the next run
finishes the copy before doing anything else, so the target always ends up
as one whole version, never as a mix or an appended duplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rentscope.operators.versions import latest_by_key
from rentscope.session import cut_lineage
from rentscope.sources.sinks import ensure_replaceable

SUCCESS = "_SUCCESS"
#: Partition column of tables that are merged by ranges of their key.
KEY_RANGE = "key_range"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when `path` holds a table whose last write committed."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The committed table at `path`, or an empty DataFrame with `schema`."""
    if is_complete(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _staging(path: str) -> str:
    return f"{path.rstrip('/')}.staging"


def finish_pending_replace(spark: SparkSession, path: str, schema: StructType) -> None:
    """Complete a replacement interrupted after its staging copy was committed."""
    staging = _staging(path)
    if is_complete(spark, staging) and not is_complete(spark, path):
        ensure_replaceable(spark, path)
        spark.read.schema(schema).parquet(staging).write.mode("overwrite").parquet(path)


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Replace the table at `path` with `df`, staging it first.

    `df` may read the table it replaces: it is fully written to the staging
    folder before the target is touched.
    """
    staging = _staging(path)
    ensure_replaceable(spark, staging)
    ensure_replaceable(spark, path)
    df.write.mode("overwrite").parquet(staging)
    spark.read.schema(df.schema).parquet(staging).write.mode("overwrite").parquet(path)


def _copying(spark: SparkSession, path: str, now: bool | None = None) -> bool:
    """Whether a staged copy into `path` is under way; `now` sets it.

    A file beside the table says so while it has content. A stop while it is being
    rewritten leaves it empty, which is right both before and after a copy.
    """
    fs, note = _fs(spark, f"{path.rstrip('/')}.copying")
    if now is not None:
        out = fs.create(note, True)
        if now:
            out.writeByte(1)
        out.close()
        return now
    return bool(fs.exists(note)) and fs.getFileStatus(note).getLen() > 0


def finish_partitions(spark: SparkSession, path: str, schema: StructType, by: str) -> None:
    """Copy the staged partitions into `path` if that has begun and not ended."""
    if _copying(spark, path):
        ensure_replaceable(spark, path)
        staged = spark.read.schema(schema).parquet(_staging(path))
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)
        _copying(spark, path, False)


def replace_partitions(spark: SparkSession, df: DataFrame, path: str, by: str) -> None:
    """Replace the partitions of `path` that `df` holds; others stay as they are.

    `df` may read the table. After a stop, `finish_partitions` completes the copy from
    the staging folder, so call it before the table is read for the next change.
    """
    ensure_replaceable(spark, _staging(path))
    df.write.mode("overwrite").parquet(_staging(path))
    _copying(spark, path, True)
    finish_partitions(spark, path, df.schema, by)


def merge_latest(spark: SparkSession, path: str, updates: DataFrame, key: str, order: list[str], keys_per_range: int = 1_000_000) -> DataFrame:
    """Merge `updates` into the table at `path`: per `key`, keep the greatest row on `order`.

    The key is a whole number, and the table is partitioned by ranges of it. Only
    ranges in which some row changes are written anew, the others keep their files, so
    re-applying the same updates writes nothing. A run that was stopped is completed by
    the next. Rows without a key are left out. Returns the merged table as read back.
    """
    columns = updates.columns
    schema = StructType([*updates.schema.fields, StructField(KEY_RANGE, LongType())])
    finish_partitions(spark, path, schema, KEY_RANGE)
    in_range = lambda df: df.withColumn(KEY_RANGE, F.floor(F.col(key) / keys_per_range).cast("long"))
    updates = updates.where(F.col(key).isNotNull())
    if not path_exists(spark, path):
        merged = in_range(latest_by_key(updates, [key], order))
    else:
        current = spark.read.schema(schema).parquet(path)
        both = current.select(*columns, F.lit(1).alias("held")).unionByName(updates.select(*columns, F.lit(0).alias("held")))
        # A stored row stays where an update only equals it.
        changes = cut_lineage(in_range(latest_by_key(both, [key], [*order, "held"]).where("held = 0").select(*columns)))
        if changes.isEmpty():
            return current.select(*columns)
        touched = current.join(changes.select(KEY_RANGE).distinct(), KEY_RANGE, "left_semi")
        merged = latest_by_key(touched.unionByName(changes), [key], order)
    replace_partitions(spark, merged.select(*columns, KEY_RANGE).hint("rebalance", KEY_RANGE), path, KEY_RANGE)
    return spark.read.schema(schema).parquet(path).select(*columns)


def merge_by_keys(spark: SparkSession, path: str, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert `updates` into the table at `path` by `keys`: matching rows are replaced."""
    schema = updates.schema
    finish_pending_replace(spark, path, schema)
    current = read_or_empty(spark, path, schema)
    kept = current.join(updates.select(*keys).distinct(), keys, "left_anti")
    merged = kept.unionByName(updates)
    replace_table(spark, merged, path)
    return spark.read.schema(schema).parquet(path)


def write_user_history(spark: SparkSession, history: DataFrame, path: str) -> DataFrame:
    """Merge a user history (see `versions.user_history_scd2`) into the table at
    `path` by (user_id, valid_from): changed intervals are replaced, new ones
    added, so rerunning with the same profiles changes nothing."""
    return merge_by_keys(spark, path, history, ["user_id", "valid_from"])
