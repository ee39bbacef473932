"""Pack tokenized documents into training sequences, similar documents together.

Every document gets a position in a few dimensions: its tokens are hashed into
signed buckets, and a fixed random matrix projects the buckets. The Hilbert curve
through that space turns positions into single keys that keep neighbours close.
Documents are range-sorted by key, laid end to end along the curve and cut at
every full sequence, so each sequence holds neighbours and only the very last
one is not full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.llm.encode import encode
from rentscope.llm.text import doc_texts, ranges, slices
from rentscope.session import cut_lineage, work_dir

BUCKETS, DIMENSIONS, BITS = 1024, 4, 12


def _directions(n_tokens: int) -> np.ndarray:
    """The projection of each token id: its bucket's random direction, with its sign."""
    ids = np.arange(n_tokens, dtype=np.uint64)
    mixed = (ids + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    matrix = np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS)).astype(np.float32)
    return matrix[mixed % np.uint64(BUCKETS)] * np.where(mixed >> np.uint64(63), 1, -1)[:, None].astype(np.float32)


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place along the Hilbert curve of each row of grid coordinates.

    Coordinates are turned into the transposed form of the key from the highest
    bit down (Skilling 2004), then their bits are interleaved.
    """
    x = cells.astype(np.int64).T.copy()
    q = 1 << (bits - 1)
    while q > 1:
        low = q - 1
        for i in range(len(x)):
            hit = (x[i] & q) != 0
            swap = np.where(hit, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(hit, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    fold = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        fold ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= fold
    key = np.zeros_like(fold)
    for b in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> b & 1
    return key


def curve_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The Hilbert key of each document, from all its ids."""
    table = _directions(int(ids.max()) + 1)
    sums = np.add.reduceat(table[ids], offsets[:-1], axis=0)  # a document has its end id at least
    lengths = np.diff(offsets)[:, None]
    unit = sums / np.sqrt((sums**2).sum(axis=1, keepdims=True) + lengths)
    return hilbert_key(np.clip((unit + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64))


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """`row`, `doc_id`, `curve`, `doc_tokens` and `ids` (16 or 32 bits each) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for part in slices(batches):
            ids, offsets = encode(part.column("text"), tokenizer, end_id)
            width = 2 if ids.max() < 1 << 16 else 4
            raw = ids.astype(f"<u{width}").tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(row, row + part.num_rows)),
                    part.column("doc_id"),
                    pa.array(curve_keys(ids, offsets)),
                    pa.array(np.diff(offsets)),
                    pa.array([raw[a * width : b * width] for a, b in zip(offsets[:-1], offsets[1:])], pa.binary()),
                ],
                ["row", "doc_id", "curve", "doc_tokens", "ids"],
            )
            row += part.num_rows

    return doc_texts(docs).mapInArrow(run, "row long, doc_id long, curve long, doc_tokens long, ids binary")


def places(sizes: DataFrame, order: list[str], size: str) -> DataFrame:
    """`row` and `place`: the sum of `size` over all rows before it in `order`.

    Ranges of the order are summed where they lie; only one sum per range meets
    in one place.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            ends = total + np.cumsum(batch.column("size").to_numpy())
            total = int(ends[-1]) if len(ends) else total
            own = pa.array(np.full(batch.num_rows, part, np.int32))
            yield pa.RecordBatch.from_arrays([own, batch.column("row"), pa.array(ends)], ["part", "row", "upto"])

    ranged = sizes.repartitionByRange(*order).sortWithinPartitions(*order).select("row", F.col(size).alias("size"))
    summed = cut_lineage(ranged.mapInArrow(run, "part int, row long, upto long"))
    before = F.coalesce(F.sum("all").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = summed.groupBy("part").agg(F.max("upto").alias("all")).select("part", before.alias("before"))
    return summed.join(parts, "part").select("row", (F.col("upto") + F.col("before")).alias("upto"))


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096, digest=None) -> DataFrame:
    """Pack all documents into sequences of `length` tokens.

    One row per piece of a document: `doc_id`, `start` (its document's ids before
    it), `length`, `doc_tokens`, `sequence_id`, `offset` (in the sequence) and the
    piece's `ids` as little-endian 32-bit integers; with `digest`, a function of
    those bytes that returns an integer, column `digest` instead. Each id lies in
    exactly one piece, the pieces of a sequence leave no gap, and all sequences but
    the last are full.

    NULL texts count as empty and give their end id alone. Repeated rows are packed
    each; NULL `doc_id`s are kept. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = f"{work_dir(spark, 'packing', fresh=True)}/tokens"
    table = tokenized(docs, tokenizer, end_id)
    table.write.option("compression", "zstd").parquet(path)
    table = spark.read.schema(table.schema).parquet(path)
    placed = places(table.select("row", "curve", "doc_tokens"), ["curve", "row"], "doc_tokens")
    kind = "digest" if digest else "ids"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("doc_tokens").to_numpy()
            begin = batch.column("upto").to_numpy() - n
            pieces = (begin + n - 1) // length - begin // length + 1
            doc = np.repeat(np.arange(batch.num_rows), pieces)
            sequence = ranges(begin // length, pieces)
            start = np.maximum(sequence * length, begin[doc])
            end = np.minimum((sequence + 1) * length, (begin + n)[doc])
            ids = batch.column("ids")
            raw = []
            for i, a, b in zip(doc.tolist(), (start - begin[doc]).tolist(), (end - begin[doc]).tolist()):
                own = ids[i].as_buffer()
                raw.append(np.frombuffer(own, f"<u{len(own) // int(n[i])}")[a:b].astype("<u4").tobytes())
            last = pa.array([digest(x) for x in raw], pa.int64()) if digest else pa.array(raw, pa.binary())
            arrays = [start - begin[doc], end - start, n[doc], sequence, start - sequence * length]
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", kind]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(doc)), *map(pa.array, arrays), last], names)

    rows = table.join(placed, "row").select("doc_id", "doc_tokens", "upto", "ids")
    return rows.mapInArrow(run, f"doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, {kind} {'long' if digest else 'binary'}")
