"""Ordered per-key computations that stay balanced when one key is huge.

A window `partitionBy(key).orderBy(ts)` puts every row of a key in one task:
fine for ordinary renters, fatal for a corporate account holding a large
share of all rentals. These helpers split each key's sequence into time
buckets (UTC days by default). The ordered work runs per (key, bucket);
what a bucket needs from the buckets before it (the last row, a running
maximum, a running count) comes from a one-row-per-bucket summary, whose
per-key window holds at most one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.time import utc_day_number

BUCKET = "__bucket"


def with_day_bucket(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn(BUCKET, utc_day_number(ts))


def previous_row(
    df: DataFrame,
    key: str,
    order: list[str],
    carry: list[str],
    prefix: str = "previous_",
    descending: bool = False,
) -> DataFrame:
    """Add `prefix + c` for each carried column: its value on the key's previous row.

    Rows are ordered by `order` (first column a timestamp used for bucketing,
    the rest tie-breakers), ascending, or descending with `descending` (which
    yields each row's *next* row in ascending order). The first row of a key
    in that order gets NULLs.
    """
    ts = order[0]
    rows = with_day_bucket(df, ts)
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], *[F.col(c).alias(c) for c in carry])
    sort = [F.desc(c) for c in order] if descending else [F.asc(c) for c in order]
    in_bucket = Window.partitionBy(key, BUCKET).orderBy(*sort)
    rows = rows.withColumn("__prev", F.lag(packed).over(in_bucket))

    edge = F.min(packed) if descending else F.max(packed)
    last = rows.groupBy(key, BUCKET).agg(edge.alias("__last"))
    across = Window.partitionBy(key).orderBy(F.desc(BUCKET) if descending else F.asc(BUCKET))
    carried_in = last.select(key, BUCKET, F.lag("__last").over(across).alias("__carry"))

    joined = rows.join(carried_in, [key, BUCKET], "inner")
    prev = F.coalesce(F.col("__prev"), F.col("__carry"))
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[prev.getField(c).alias(prefix + c) for c in carry],
    )


def running_max_before(df: DataFrame, key: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add `out`: the maximum of `value` over the key's earlier rows (NULL for the first)."""
    ts = order[0]
    rows = with_day_bucket(df, ts)
    in_bucket = Window.partitionBy(key, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("__max_in", F.max(value).over(in_bucket))

    per_bucket = rows.groupBy(key, BUCKET).agg(F.max(value).alias("__bucket_max"))
    across = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(key, BUCKET, F.max("__bucket_max").over(across).alias("__max_before"))

    joined = rows.join(carried, [key, BUCKET], "inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        BUCKET,
        F.greatest(F.col("__max_in"), F.col("__max_before")).alias(out),
    )


def running_count(df: DataFrame, key: str, order: list[str], flag: Column, out: str) -> DataFrame:
    """Add `out`: how many of the key's rows up to and including this one have `flag` true.

    `df` must carry the bucket column produced by the helpers above.
    """
    rows = df.withColumn("__flag", F.when(flag, 1).otherwise(0))
    in_bucket = Window.partitionBy(key, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("__count_in", F.sum("__flag").over(in_bucket))

    per_bucket = rows.groupBy(key, BUCKET).agg(F.sum("__flag").alias("__bucket_flags"))
    across = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(key, BUCKET, F.coalesce(F.sum("__bucket_flags").over(across), F.lit(0)).alias("__before"))

    joined = rows.join(carried, [key, BUCKET], "inner")
    keep = [c for c in df.columns]
    return joined.select(*keep, (F.col("__before") + F.col("__count_in")).alias(out))
