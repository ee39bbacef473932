"""Fingerprint documents by the telling words they hold, in whatever order (I-Match).

Words that many documents hold say little, and the rarest are often misspelt; only
words within a band of document frequencies form the lexicon. A document's distinct
lexicon words, in order, make one hash. As a single changed word changes that hash,
random parts of the lexicon are hashed as well: parts of a quarter down to a thousandth
of it, several of each size. Two documents agree on the more parts, the more telling
words they share, and the small parts still tell when whole passages differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from rentscope.llm.text import cut, distinct, doc_texts, lower_ascii, raw_bytes, slices, words

#: Parts of the lexicon: each size is a quarter of the one before.
SIZES, PARTS = 5, 24
#: Bytes of a fingerprint: the hash of all lexicon words, then 16 bits for each part.
BYTES = 8 + 2 * SIZES * PARTS
#: Bytes of text fingerprinted at a time, and different words that a task counts before it reports them.
BATCH_BYTES, LOCAL_WORDS = 2 << 20, 1_000_000
#: Parts of one size that must hold words of either text to compare the two by them.
LEAST_PARTS = 8


def _mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    x = (x ^ np.uint64(salt * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(29)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the different words of all texts, and each text's distinct words: the
    text and the place of the word's hash."""
    data, offsets = raw_bytes(texts)
    found = words(lower_ascii(data), offsets)
    kinds, code = distinct(cut(found.data, found.starts, found.ends))
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in kinds.to_pylist()), np.uint64, len(kinds))
    text = np.repeat(np.arange(len(texts)), found.counts())
    pairs = np.unique(text * max(len(kinds), 1) + code)
    return hashes, pairs // max(len(kinds), 1), pairs % max(len(kinds), 1)


def distinct_places(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The places below `size` that occur in `at`, after `at` in terms of these."""
    used = np.zeros(size, bool)
    used[at] = True
    return (np.cumsum(used) - 1)[at], np.flatnonzero(used)


def learn_lexicon(docs: DataFrame, rarest: float = 5e-4, commonest: float = 0.02) -> np.ndarray:
    """Hashes, in order, of the words that between `rarest` and `commonest` of all documents hold.

    They are at most as many as a document has different words on average, divided by
    `rarest`, whatever the size of the table. NULL texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(kinds.view(np.int64)), pa.array(counts)], ["term", "docs"])
        for part in slices(batches, limit=BATCH_BYTES):
            hashes, _, word = _terms(part.column("text"))
            both = np.concatenate([kinds, hashes])
            held = np.concatenate([counts, np.bincount(word, minlength=len(hashes))])
            kinds, code = np.unique(both, return_inverse=True)
            counts = np.bincount(code, held, len(kinds)).astype(np.int64)
            if len(kinds) > LOCAL_WORDS:
                yield rows()
                kinds, counts = kinds[:0], counts[:0]
        yield rows()

    total = docs.count()
    terms = doc_texts(docs).mapInArrow(run, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    band = terms.where(F.col("docs").between(rarest * total, commonest * total)).select("term").toPandas()
    return np.sort(band["term"].to_numpy(np.int64).view(np.uint64))


def fingerprint_texts(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """A row of `BYTES` bytes for each text.

    A text without lexicon words is fingerprinted by all its words; one without words
    has zeros only. The same set of words always gives the same fingerprint.
    """
    hashes, text, word = _terms(texts)
    n = len(texts)
    at = np.minimum(np.searchsorted(lexicon, hashes), max(len(lexicon) - 1, 0))
    telling = (lexicon[at] == hashes)[word] if len(lexicon) else np.zeros(len(word), bool)
    some = np.bincount(text[telling], minlength=n) > 0
    used = telling | ~some[text]
    text, (word, kinds) = text[used], distinct_places(word[used], len(hashes))
    hashes = hashes[kinds]

    def hashed(text: np.ndarray, values: np.ndarray, bits: int) -> np.ndarray:
        """One value for each text's words; 0 for none. Equal sets have equal sums,
        which stay exact up to two million words."""
        total = np.bincount(text, values, n).astype(np.uint64)
        return np.where(total > 0, np.maximum(_mixed(total) >> np.uint64(64 - bits), 1), 0)

    out = np.zeros((n, BYTES), np.uint8)
    parts = np.zeros((n, SIZES, PARTS), ">u2")
    for j in range(PARTS):
        draw = _mixed(hashes, j + 1)
        of, own, value = text, word, (draw >> np.uint64(32)).astype(float) + 1
        if not j:
            out[:, :8] = hashed(of, value[own], 64).astype(">u8").view(np.uint8).reshape(n, 8)
        for size in range(SIZES):
            inside = (draw >> np.uint64(2 * size) & np.uint64(3) == 0)[own]
            of, own = of[inside], own[inside]
            parts[:, size, j] = hashed(of, value[own], 16)
    out[:, 8:] = parts.reshape(n, -1).view(np.uint8)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From 0 to 1, how much the texts of two fingerprints have in common, row by row.

    That is the share of equal hashes among parts of one size, for the size that shows
    the most; parts without words of either text do not count. Texts with the same
    telling words are alike entirely, as are two texts without words.
    """
    same = (a[:, :8] == b[:, :8]).all(axis=1)
    a, b = (np.ascontiguousarray(x[:, 8:]).view(">u2").reshape(len(x), SIZES, PARTS) for x in (a, b))
    held = ((a > 0) | (b > 0)).sum(axis=2)
    equal = ((a == b) & (a > 0)).sum(axis=2)
    share = np.where(held >= LEAST_PARTS, equal / np.maximum(held, 1), 0).max(axis=1)
    return np.where(same, 1.0, np.minimum(share, 1.0))


def as_rows(fingerprints: pa.Array) -> np.ndarray:
    """A binary column of fingerprints as an array with a row for each."""
    return np.frombuffer(b"".join(fingerprints.to_pylist()), np.uint8).reshape(-1, BYTES)


def fingerprint_columns(rows: DataFrame, texts: dict[str, str], lexicon: np.ndarray) -> DataFrame:
    """`rows` with a binary fingerprint for each text column named in `texts`
    (fingerprint column: text column). NULL texts count as empty. Rows stay in their order."""
    sent = rows.sparkSession.sparkContext.broadcast(lexicon)
    schema = StructType([*(f for f in rows.schema if f.name not in texts), *(StructField(c, BinaryType()) for c in texts)])
    others = [c for c in rows.columns if c not in texts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, next(iter(texts.values())), BATCH_BYTES):
            own = [fingerprint_texts(part.column(c).fill_null(""), sent.value) for c in texts.values()]
            prints = [pa.array([row.tobytes() for row in x], pa.binary()) for x in own]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), *prints], [*others, *texts])

    return rows.mapInArrow(run, schema)


def fingerprint_documents(docs: DataFrame, lexicon: np.ndarray | None = None) -> DataFrame:
    """`doc_id` and `fingerprint` of every document, by its own lexicon unless one is given.

    Repeated rows are fingerprinted each, other columns are ignored.
    """
    lexicon = learn_lexicon(docs) if lexicon is None else lexicon
    return fingerprint_columns(doc_texts(docs), {"fingerprint": "text"}, lexicon).select("doc_id", "fingerprint")
