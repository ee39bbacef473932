"""Blocks of vectors: many rows packed into one, so that searches work on
matrices while Spark moves and joins ordinary rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "part int, slot int, width int, ids binary, vectors binary"


def usable(table: DataFrame, id_column: str, vector_column: str, allow_zero: bool = True) -> DataFrame:
    """`id` and `vector` (array of double) of the rows that can take part in a search.

    Rows with a NULL id or vector, an empty vector, or one holding NULL or
    non-finite components are left out, and all-zero ones unless `allow_zero`.
    """
    rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = rows.where("id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0").where(F.coalesce(finite, F.lit(False)))
    return kept if allow_zero else kept.where(F.exists("vector", lambda x: x != 0))


def matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def blocks(
    rows: DataFrame,
    slots: int | np.ndarray,
    convert: Callable[[np.ndarray], np.ndarray] = lambda x: x,
    parts: Callable | None = None,
    most: int = 16384,
) -> DataFrame:
    """Pack `rows` (`id`, `vector`) into blocks of up to `most` vectors of one length.

    `parts`, if given, tells for a matrix the parts of each row (a column each, -1 for
    none), and a block holds rows of one part. Rows are packed where they lie; blocks are
    dealt out over `slots`, a number for all parts or one for each, so a part with very
    many rows still spreads over tasks. A task holds `8 * most` rows at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], list] = {}
        counts: Counter[tuple[int, int]] = Counter()
        at = TaskContext.get().partitionId()

        def block(key) -> pa.RecordBatch:
            nonlocal at
            ids, vectors = zip(*held.pop(key))
            del counts[key]
            at += 1
            row = [key[1], at % (slots if isinstance(slots, int) else int(slots[key[1]])), key[0], np.concatenate(ids).tobytes(), np.concatenate(vectors).tobytes()]
            types = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], ["part", "slot", "width", "ids", "vectors"])

        for batch in batches:
            widths = batch.column("vector").value_lengths().to_numpy()
            for width in np.unique(widths):
                own = batch.filter(pa.array(widths == width))
                values = matrix(own.column("vector"))
                part = parts(values) if parts else np.zeros((len(values), 1), np.int32)
                ids, values = own.column("id").to_numpy(), convert(values)
                order = np.argsort(part, axis=None, kind="stable")
                names, first = np.unique(part.ravel()[order], return_index=True)
                for p, rows in zip(names, np.split(order // part.shape[1], first[1:])):
                    if p < 0:
                        continue
                    key = (int(width), int(p))
                    held.setdefault(key, []).append((ids[rows], values[rows]))
                    counts[key] += len(rows)
                    if counts[key] >= most:
                        yield block(key)
                while counts.total() > 8 * most:
                    yield block(max(counts, key=counts.get))
        for key in list(held):
            yield block(key)

    return rows.mapInArrow(run, BLOCK)


def strongest(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The `k` highest scores of each query among arrays of query ids, found ids and scores."""
    query, other, score = found
    order = np.lexsort((other, -score, query))
    sought = query[order]
    order = order[np.arange(len(order)) - np.searchsorted(sought, sought) < k]
    return [x[order] for x in found]


def search_blocks(pairs: DataFrame, search: Callable, kind: str, k: int | None = None, most: int = 1 << 20) -> DataFrame:
    """Apply `search(query ids, queries, ids, vectors)` to every pair of blocks.

    `pairs` holds blocks of candidates beside blocks of queries (`query_ids`,
    `queries`). The function returns arrays of query ids, found ids and scores. With
    `k`, a task passes on only the best `k` of each query over the blocks that it
    searched; it holds `most` finds at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = np.int64 if kind == "long" else np.float64
        held: list[tuple[np.ndarray, ...]] = []
        emit = lambda found: pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])
        for batch in batches:
            for i in range(batch.num_rows):
                width = batch.column("width")[i].as_py()
                view = lambda c, t: np.frombuffer(batch.column(c)[i].as_buffer(), t)
                found = search(
                    view("query_ids", np.int64), view("queries", dtype).reshape(-1, width), view("ids", np.int64), view("vectors", dtype).reshape(-1, width)
                )
                if k is None:
                    yield emit(found)
                    continue
                held.append(found)
                if sum(len(x[0]) for x in held) > most:
                    held = [strongest([np.concatenate(x) for x in zip(*held)], k)]
                    if len(held[0][0]) > most // 2:
                        yield emit(held.pop())
        if held:
            yield emit(strongest([np.concatenate(x) for x in zip(*held)], k))

    columns = pairs.select("width", "query_ids", "queries", "ids", "vectors")
    return columns.mapInArrow(run, f"query_id long, vec_id long, score {kind}")


def best(found: DataFrame, k: int) -> DataFrame:
    """The `k` highest scores of each query over all blocks, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def on_slots(slots: int) -> Column:
    """Every slot, for a side that all slots need."""
    return F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot")
