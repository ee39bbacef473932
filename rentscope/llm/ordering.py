"""Number the rows of a table in an order, without one task that sees them all."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rentscope.session import cut_lineage


def numbered(rows: DataFrame, order: list[str], place: str) -> DataFrame:
    """`rows` with column `place`: how many rows stand before each in `order`.

    Ranges of the order are numbered where they lie; only one count per range meets
    in one place. Rows that are equal in `order` stand in any order, in as many
    ranges as they need.
    """
    added = ["_range", "_at"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            own = [pa.array(np.full(batch.num_rows, part, np.int64)), pa.array(np.arange(before, before + batch.num_rows))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *own], [*batch.schema.names, *added])
            before += batch.num_rows

    schema = StructType([*rows.schema.fields, *(StructField(c, LongType()) for c in added)])
    keys = [*map(F.col, order), F.col("_tie")]
    ranged = rows.withColumn("_tie", F.rand(1)).repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie")
    fixed = cut_lineage(ranged.mapInArrow(run, schema))
    before = F.coalesce(F.sum("size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = fixed.groupBy("_range").agg(F.count(F.lit(1)).alias("size")).select("_range", before.alias("_before"))
    # One row for each partition.
    return fixed.join(F.broadcast(ranges), "_range").withColumn(place, F.col("_at") + F.col("_before")).drop("_before", *added)
