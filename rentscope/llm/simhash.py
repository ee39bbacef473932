"""Near-duplicate documents by SimHash fingerprints.

A document's words form shingles; every bit of its 64-bit fingerprint is the
majority vote of the shingles' hashes. Documents whose fingerprints differ in
few bits are linked, and linked documents form a component.

Pairs within `radius` bits are found with covering masks: bit i of a mask is
the parity of `code(i) & v`, for each v of `radius + 1` bits but zero. Whatever
`radius` bits differ, some v has even parity with all their codes, so its mask
hides them and the pair falls into one bucket of that mask's table. Nothing
within the radius can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.components import connected_components
from rentscope.llm.text import doc_texts, lower_ascii, ranges, raw_bytes, slices, words
from rentscope.session import cut_lineage

#: Members of one bucket that a single comparison step takes from either side.
BLOCK = 1024


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one hides any `radius` of the 64 bits."""
    codes = [1 + i % (2 ** (radius + 1) - 1) for i in range(64)]
    return [sum((c & v).bit_count() % 2 << i for i, c in enumerate(codes)) for v in range(1, 2 ** (radius + 1))]


def fingerprint_texts(texts: pa.Array, shingle_words: int, seed: int) -> np.ndarray:
    """The fingerprint of each text; zero for a text without words."""
    data, offsets = raw_bytes(texts)
    found = words(lower_ascii(data), offsets)
    # Words of a text, joined by one space each, stand in a single buffer.
    lengths = found.ends - found.starts + 1
    joined = found.data[ranges(found.starts, np.maximum(lengths - 1, 0))]
    buffer = np.full(int(lengths.sum()), 32, np.uint8)
    starts = np.cumsum(lengths) - lengths
    buffer[ranges(starts, lengths - 1)] = joined
    ends = starts + lengths - 1
    counts = found.counts()
    per_text = np.where(counts >= shingle_words, counts - shingle_words + 1, np.minimum(counts, 1))
    first = ranges(found.first[:-1], per_text)
    last = np.minimum(first + shingle_words, np.repeat(found.first[1:], per_text)) - 1
    raw, digest = buffer.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[a:b], seed) for a, b in zip(starts[first].tolist(), ends[last].tolist())), np.uint64, len(first))
    out = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(per_text)
    if len(some):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes = np.add.reduceat(bits, (np.cumsum(per_text) - per_text)[some], axis=0, dtype=np.uint32)
        out[some] = np.packbits(2 * votes > per_text[some, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """`doc_id`, `version` (a hash that tells texts of one id apart) and the 64-bit
    `fingerprint` (as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=2 << 20):
            prints = fingerprint_texts(part.column("text"), shingle_words, seed)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("version"), pa.array(prints.view(np.int64))], ["doc_id", "version", "fingerprint"])

    return doc_texts(docs, F.xxhash64("text").alias("version")).mapInArrow(run, "doc_id long, version long, fingerprint long")


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits; as signed numbers they would be counted in the absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _tree(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join everything within `radius` of one another, one fewer than
    the members of each group: a breadth-first walk over the members."""
    left = prints
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = distance(left, at) <= radius
            for other in left[near]:
                yield int(at), int(other)
            queue.extend(left[near])
            left = left[~near]


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links `a`, `b` between distinct fingerprints that connect exactly those
    that a chain of steps of at most `radius` bits connects.

    A bucket of more than `BLOCK` members is cut into blocks and every two
    blocks are compared in a step of their own, so no task holds a whole bucket.
    """
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in covering_masks(radius)])
    keyed = prints.select("fingerprint", F.posexplode(masks).alias("table", "mask")).select(
        "fingerprint", "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key")
    )
    sizes = keyed.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    cells = (
        keyed.join(sizes, ["table", "key"])
        .select("table", "key", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("table", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fingerprint")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = batch if held is None else pa.concat_batches([held, batch])
            held = yield from compare(held, False)
        if held is not None:
            yield from compare(held, True)

    def compare(held: pa.RecordBatch, last: bool):
        """Compare within each complete cell; the cell at the end may go on."""
        if not held.num_rows:
            return held
        cols = [held.column(c).to_numpy() for c in ("table", "key", "i", "j")]
        bounds = np.flatnonzero(np.any([c[1:] != c[:-1] for c in cols], axis=0)) + 1
        bounds = np.concatenate([[0], bounds, [held.num_rows] if last else []]).astype(np.int64)
        values = held.column("fingerprint").to_numpy()
        found = []
        pairs = bounds[:-1][np.diff(bounds) == 2]
        near = distance(values[pairs], values[pairs + 1]) <= radius
        found += zip(values[pairs][near].tolist(), values[pairs + 1][near].tolist())
        for at in np.flatnonzero(np.diff(bounds) > 2):
            found += _tree(values[bounds[at] : bounds[at + 1]], radius)
        a, b = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
        return held.slice(bounds[-1])

    order = ["table", "key", "i", "j"]
    return cells.repartition(*order).sortWithinPartitions(*order).mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, seed: int = 42) -> DataFrame:
    """`doc_id`, `version`, `fingerprint`, `root` and `component_id` of every document.

    `root` is a fingerprint that names the component, and `component_id` is the smallest `doc_id` that links of at most `radius`
    differing bits reach. NULL and empty texts have fingerprint zero and link
    like any other; repeated rows are returned each; a NULL `doc_id` belongs to
    a component but never names it unless it has no other member. Other columns
    are ignored. An empty table gives an empty result.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words, seed))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_links(distinct.select("fingerprint"), radius))
    rooted = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "root", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "version", "fingerprint", "root", "component_id")


def keep_one_each(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each component the one with the
    smallest `doc_id` stays, once, with all its columns.

    A NULL `doc_id` counts as the largest. Different texts under one `doc_id` are
    documents of their own.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")
    first = near_duplicates(docs, shingle_words, radius).groupBy("root").agg(F.min(order).alias("first"))
    kept = first.select(F.col("first.doc_id").alias("kept_id"), F.col("first.version").alias("kept_version"))
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs["text"]) == kept["kept_version"])
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])
