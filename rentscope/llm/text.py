"""Array views of text columns, shared by the text operators.

Arrow hands a task its strings as one byte buffer with offsets. The helpers
here find word boundaries on that buffer with array operations, so the only
Python-level work is per distinct word, never per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text a task works on at a time; bounds the size of its arrays.
SLICE_BYTES = 6 << 20

#: Space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def doc_texts(docs: DataFrame, *more: Column) -> DataFrame:
    """`doc_id`, `text` and what else is named, a NULL text read as an empty one."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *more)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in runs of about `limit` bytes of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all strings in a row, and where each string begins
    (one more entry than strings, the last being the end)."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A copy with A-Z in lower case; other bytes of UTF-8 stay as they are."""
    out = data.copy()
    out[(out >= 65) & (out <= 90)] += 32
    return out


@dataclass
class Words:
    """Words (runs without white space) of several texts in one buffer."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  #: index of each text's first word, then the number of words

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Locate the words of every text in `data`; texts begin at `offsets`."""
    inside = ~IS_SPACE[data]
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64))
    new_text = np.zeros(len(data) + 1, bool)
    new_text[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | new_text[1:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | new_text[1:-1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given slices of `data` as one Arrow array of byte strings."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[ranges(starts, lengths)])]
    )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start+1, ... for each of several ranges, one after another."""
    total = int(lengths.sum())
    if not total:
        return np.empty(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, lengths)


def distinct(parts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct values, and for every element the index of its value."""
    coded = parts.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)
