"""Token ids of a corpus on disk, with document boundaries in Elias-Fano form.

The table is a folder of Parquet files whose rows are blocks of documents in
ascending `doc_id` order. A block holds its documents' ids one after another as
little-endian integers of two or four bytes (`ids`), and two rising sequences:
where each document ends (`end_*`) and the `doc_id`s (`doc_*`). Elias-Fano
stores the low bits of each value in full and the rest in a bitmap with one set
bit per value, about two bits a value plus the low ones. Any boundary is found
by selecting a set bit; no table of 64-bit offsets exists on disk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm.encode import encode
from rentscope.llm.text import doc_texts, slices

#: Set bits between two entries of the directory that selection starts from.
SELECT_STEP = 64


@dataclass
class EliasFano:
    """A non-decreasing sequence of integers from `base` up."""

    base: int
    count: int
    low_bits: int
    low: bytes
    high: bytes

    @staticmethod
    def of(values: np.ndarray) -> EliasFano:
        if not len(values):
            return EliasFano(0, 0, 0, b"", b"")
        base = int(values[0])
        rest = (values.astype(np.int64).view(np.uint64) - np.uint64(base % (1 << 64))).astype(np.uint64)
        low_bits = max(0, int(rest[-1]) // len(rest)).bit_length() - 1
        low_bits = max(low_bits, 0)
        lows = (rest[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        places = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(rest))
        high = np.zeros(int(places[-1]) + 1, np.uint8)
        high[places] = 1
        pack = lambda bits: np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return EliasFano(base, len(rest), low_bits, pack(lows), pack(high))

    def directory(self) -> np.ndarray:
        """Places of every `SELECT_STEP`-th set bit, built when a block is opened."""
        return np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[::SELECT_STEP].astype(np.uint32)

    def select(self, i: int, directory: np.ndarray) -> int:
        """Value `i`: walk the bitmap from the nearest entry of the directory."""
        at = int(directory[i // SELECT_STEP])
        left = i % SELECT_STEP
        byte = at // 8
        word = self.high[byte] >> (at % 8) << (at % 8)
        while word.bit_count() <= left:
            left -= word.bit_count()
            byte += 1
            word = self.high[byte]
        for _ in range(left):
            word &= word - 1
        place = byte * 8 + (word & -word).bit_length() - 1
        first = i * self.low_bits
        window = int.from_bytes(self.low[first // 8 : (first + self.low_bits) // 8 + 1], "little")
        return self.base + ((place - i) << self.low_bits | window >> first % 8 & (1 << self.low_bits) - 1)

    def all(self) -> np.ndarray:
        """Every value, in one pass over the bitmap."""
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        high = (places - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_bits)
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little", count=self.count * self.low_bits)
        low = bits.reshape(self.count, self.low_bits).astype(np.uint64) @ (np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64))
        return (high + low + np.uint64(self.base % (1 << 64))).view(np.int64)


SEQUENCE = "{0}_base long, {0}_low_bits int, {0}_low binary, {0}_high binary"
#: `part` and `first` place a block: parts follow one another, `first` is the number of
#: ids before the block within its part, `size` that of its own. `unnamed` documents without doc_id come first.
BLOCKS = f"part int, first long, size long, documents int, unnamed int, width int, ids binary, {SEQUENCE.format('end')}, {SEQUENCE.format('doc')}"


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode every document, append `end_id` to each, and write the table to `path`.

    A NULL text counts as empty. Documents with a NULL `doc_id` stand first;
    repeated rows stand side by side. Writing to an existing folder fails.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, part_number = 0, TaskContext.get().partitionId()
        for part in slices(batches):
            ids, offsets = encode(part.column("text"), tokenizer, end_id)
            width = 2 if ids.max() < 1 << 16 else 4
            names = part.column("doc_id")
            ends, named = EliasFano.of(offsets[1:]), EliasFano.of(names.drop_null().to_numpy(zero_copy_only=False))
            row = [part_number, first, len(ids), len(names), names.null_count, width, ids.astype(f"<u{width}").tobytes()]
            row += [x for s in (ends, named) for x in (s.base, s.low_bits, s.low, s.high)]
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, arrow)], schema=arrow)
            first += len(ids)

    kind = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    arrow = pa.schema([(name, kind[t]) for name, t in (c.split() for c in BLOCKS.split(", "))])
    ordered = doc_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCKS).write.option("compression", "zstd").parquet(path)


@dataclass
class Block:
    """One block of a token table, opened for reading."""

    ids: np.ndarray
    ends: EliasFano
    doc_ids: EliasFano
    unnamed: int

    @staticmethod
    def of(row: dict) -> Block:
        n = row["documents"]
        sequence = lambda k, n: EliasFano(row[f"{k}_base"], n, row[f"{k}_low_bits"], row[f"{k}_low"], row[f"{k}_high"])
        ids = np.frombuffer(row["ids"], f"<u{row['width']}")
        return Block(ids, sequence("end", n), sequence("doc", n - row["unnamed"]), row["unnamed"])

    def document(self, i: int, directory: np.ndarray) -> np.ndarray:
        """Ids of the i-th document, found by selection alone."""
        start = self.ends.select(i - 1, directory) if i else 0
        return self.ids[start : self.ends.select(i, directory)]


def read_documents(spark: SparkSession, path: str, digest=None) -> DataFrame:
    """Documents of a token table: `doc_id`, `start` (ids of all documents before
    it), `n_tokens`, and `ids` as little-endian 32-bit integers.

    With `digest`, a function of those bytes that returns an integer, its result
    stands in column `digest` instead of `ids`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block.of(row)
                ends = block.ends.all()
                starts = np.concatenate([[0], ends[:-1]])
                raw = block.ids.astype("<u4")
                texts = (raw[a:b].tobytes() for a, b in zip(starts, ends))
                names = pa.concat_arrays([pa.nulls(block.unnamed, pa.int64()), pa.array(block.doc_ids.all() if block.doc_ids.count else [], pa.int64())])
                last = pa.array([digest(x) for x in texts], pa.int64()) if digest else pa.array(list(texts), pa.binary())
                part = pa.array(np.full(len(ends), row["part"], np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part, names, pa.array(starts + row["first"]), pa.array(ends - starts), last], ["part", "doc_id", "start", "n_tokens", kind]
                )

    kind = "digest" if digest else "ids"
    blocks = spark.read.schema(BLOCKS).parquet(path)
    documents = blocks.mapInArrow(run, f"part int, doc_id long, start long, n_tokens long, {kind} {'long' if digest else 'binary'}")
    # One row per part, as many as tasks wrote the table; the window runs over these.
    sizes = blocks.groupBy("part").agg(F.sum("size").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return documents.join(sizes.select("part", before.alias("before")), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", kind)
