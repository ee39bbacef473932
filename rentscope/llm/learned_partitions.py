"""Approximate nearest neighbours through learned partitions.

The nearest neighbours within a bounded sample form a graph. The graph is cut
into parts of nearly equal size with few neighbours apart, and a small neural
network learns to tell a vector's part. It deals every row into a part, and
each query to its most probable parts, whose rows are then compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.vectors import best, blocks, matrix, on_slots, search_blocks, strongest, usable


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """For each row the `k` others with the largest inner product."""
    out = []
    for at in range(0, len(x), 512):
        near = x[at : at + 512] @ x.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        out.append(np.argpartition(near, -k, axis=1)[:, -k:])
    return np.concatenate(out)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 30, slack: float = 1.1) -> np.ndarray:
    """Cut the graph into `parts` (a power of two) parts of at most `slack` times the mean size.

    Halving along the direction of greatest spread gives the first parts. Then
    rows move to the part that holds most of their neighbours, those that gain
    most first, while it has room.
    """
    groups = [np.arange(len(x))]
    while len(groups) < parts:
        halves = []
        for own in groups:
            centred = x[own] - x[own].mean(axis=0)
            along = np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1])
            halves += [own[along[: len(own) // 2]], own[along[len(own) // 2 :]]]
        groups = halves
    part = np.zeros(len(x), np.int64)
    for p, own in enumerate(groups):
        part[own] = p
    most = int(slack * len(x) / parts) + 1
    links = np.concatenate([np.stack([np.repeat(np.arange(len(x)), graph.shape[1]), graph.ravel()]), np.stack([graph.ravel(), np.repeat(np.arange(len(x)), graph.shape[1])])], axis=1)
    for _ in range(rounds):
        near = np.zeros((len(x), parts), np.int32)
        np.add.at(near, (links[0], part[links[1]]), 1)
        gain = near - near[np.arange(len(x)), part][:, None]
        to = gain.argmax(axis=1)
        gain = gain[np.arange(len(x)), to]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if sizes[to[i]] < most:
                sizes[to[i]] += 1
                sizes[part[i]] -= 1
                part[i], moved = to[i], moved + 1
        if moved < len(x) // 1000 + 1:
            break
    return part


@dataclass
class Router:
    """A network of one hidden layer that gives each part's probability."""

    weights: list[np.ndarray]
    covered: float = 0.0  # probability that the parts visited for a query reach together

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.maximum(x.astype(np.float32) @ a + b, 0) @ c + d

    def part(self, x: np.ndarray) -> np.ndarray:
        """The most probable part of each row."""
        return self.logits(x).argmax(axis=1).astype(np.int32)

    def ranked(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All parts of each row, most probable first, and the probability of those before each."""
        share = self.logits(x)
        share = np.exp(share - share.max(axis=1, keepdims=True), dtype=np.float64)
        order = np.argsort(-share, axis=1, kind="stable").astype(np.int32)
        share = np.take_along_axis(share / share.sum(axis=1, keepdims=True), order, axis=1)
        return order, share.cumsum(axis=1) - share

    def visits(self, x: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
        """The parts to search for each row, -1 in place of the others. Parts of `sizes`
        rows are added until they hold more than `k`."""
        order, before = self.ranked(x)
        rows = sizes[order].cumsum(axis=1) - sizes[order]
        return np.where((before < self.covered) | (rows <= k), order, -1)

    @staticmethod
    def fit(x: np.ndarray, target: np.ndarray, parts: int, hidden: int = 128, epochs: int = 25, rate: float = 3e-3) -> Router:
        """Adam on the cross-entropy with `target`, each row's share of neighbours by part."""
        rng, x = np.random.default_rng(5), x.astype(np.float32)
        spread = max(float(np.sqrt((x**2).sum(axis=1).mean())), 1e-30)
        shapes = [(x.shape[1], hidden), (hidden,), (hidden, parts), (parts,)]
        w = [rng.standard_normal(s).astype(np.float32) * (2 / s[0]) ** 0.5 if len(s) > 1 else np.zeros(s, np.float32) for s in shapes]
        x = x / spread * x.shape[1] ** 0.5
        mean, square, step = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w], 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), 256):
                rows = order[at : at + 256]
                inner = np.maximum(x[rows] @ w[0] + w[1], 0)
                out = inner @ w[2] + w[3]
                out = np.exp(out - out.max(axis=1, keepdims=True))
                error = (out / out.sum(axis=1, keepdims=True) - target[rows]) / len(rows)
                back = error @ w[2].T * (inner > 0)
                step += 1
                for p, g, m, v in zip(w, [x[rows].T @ back, back.sum(0), inner.T @ error, error.sum(0)], mean, square):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        w[0] = w[0] / spread * x.shape[1] ** 0.5
        return Router(w)


def fit_router(sample: np.ndarray, parts: int, k: int, recall: float) -> Router:
    """Learn the parts of `sample` and how much probability the parts visited for a
    query must cover so that this share of its `k` nearest is found. A fifth of the
    sample is kept from the network to measure that."""
    sample = sample.astype(np.float32)
    while parts > 1 and len(sample) < 20 * parts:
        parts //= 2
    near = min(k, len(sample) - 1)
    if parts == 1 or near < 1:
        width = sample.shape[1] if len(sample) else 1
        return Router([np.zeros((width, 1), np.float32), np.zeros(1, np.float32), np.zeros((1, 1), np.float32), np.zeros(1, np.float32)])
    graph = neighbour_graph(sample, near)
    part = balanced_parts(sample, graph, parts)
    target = np.zeros((len(sample), parts), np.float32)
    np.add.at(target, (np.repeat(np.arange(len(sample)), near), part[graph].ravel()), 0.5 / near)
    target[np.arange(len(sample)), part] += 0.5
    held = np.arange(len(sample)) % 5 == 0
    router = Router.fit(sample[~held], target[~held], parts)
    order, before = router.ranked(sample[held])
    before = np.take_along_axis(before, np.argsort(order, axis=1), axis=1)
    needed = np.take_along_axis(before, router.part(sample)[graph[held]], axis=1)
    router.covered = float(np.nextafter(np.quantile(needed, recall, method="higher"), 2))
    return router


def search_exactly(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """The `k` largest inner products of each query within one block.

    A matrix product finds who can be among them; their scores are then summed
    in the same order for every pair, so equal vectors get equal scores.
    """
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    least = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(rough), -np.inf)
    margin = 1e-12 * np.sqrt((queries**2).sum(axis=1)) * np.sqrt((vectors**2).sum(axis=1).max(initial=0))
    q, v = np.nonzero((rough >= (least - margin)[:, None]) & (rough > -np.inf))
    score = np.array([], np.float64)
    if len(q):
        score = np.concatenate([np.einsum("ij,ij->i", queries[q[a : a + 65536]], vectors[v[a : a + 65536]]) for a in range(0, len(q), 65536)])
    return strongest([query_ids[q], ids[v], score], k)


def part_sizes(rows: DataFrame, router: Router, parts: int) -> np.ndarray:
    """How many of `rows` fall into each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(parts, np.int64)
        for batch in batches:
            if batch.num_rows:
                sizes += np.bincount(router.part(matrix(batch.column("vector"))), minlength=parts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts, dtype=np.int32)), pa.array(sizes)], ["part", "size"])

    sizes = np.zeros(parts, np.int64)
    for r in rows.select("vector").mapInArrow(run, "part int, size long").groupBy("part").agg(F.sum("size").alias("size")).collect():
        sizes[r["part"]] = r["size"]
    return sizes


def nearest(
    table: DataFrame, queries: DataFrame, id_column: str, vector_column: str, k: int, recall: float = 0.97, sample_rows: int = 32768
) -> DataFrame:
    """For each row of `queries` about the `k` rows of `table` with the largest inner product.

    The number of parts grows with the square root of the table, up to one for 32 of
    `sample_rows`. They are learned from 32 rows a part, those whose hashes are lowest;
    every row is indexed. Queries visit as many parts as held-out rows of the sample need
    for `recall`, and more if those hold fewer than `k` rows. Returns `query_id`, `rank`
    from 1, `vec_id` and `score`, the exact product; equal scores go to the smaller id,
    and no row is found for itself. Rows with NULL, zero or non-finite vectors take no
    part. The parts are those of the commonest vector length; vectors of any other length
    are compared with all of their length.
    """
    spark = table.sparkSession
    rows, asked = usable(table, id_column, vector_column, False), usable(queries, id_column, vector_column, False)
    widths = rows.groupBy(F.size("vector").alias("width")).count()
    common = widths.agg(F.max(F.struct("count", "width")).alias("most"), F.sum("count").alias("rows")).first()
    count, width = common["most"] or (0, 1)
    parts = 2 ** max(round(math.log2(max(count, 1) ** 0.5 / 4)), 0)
    parts = min(parts, 2 ** int(math.log2(max(sample_rows // 32, 1))))

    own = rows.where(F.size("vector") == width)
    hashed = F.xxhash64("id", "vector")
    # Twice the expected share, so that few rows are sorted and enough are left.
    lowest = own.where(hashed <= min(int(-(2**63) + 2**64 * min(64 * parts / max(count, 1), 1)), 2**63 - 1))
    taken = [r["vector"] for r in lowest.orderBy(hashed, "id").limit(32 * parts).collect()]
    router = fit_router(np.array(taken, np.float32).reshape(-1, width), parts, k, recall)
    parts = len(router.weights[-1])
    sizes = part_sizes(own, router, parts)
    slots = 1 + sizes // min(max(16384, 2 * count // parts), 262144)

    candidates = blocks(own, slots, parts=lambda x: router.part(x)[:, None])
    sought = blocks(asked.where(F.size("vector") == width), 1, parts=lambda x: router.visits(x, sizes, k), most=1024)
    slot = F.explode(F.sequence(F.lit(0), F.element_at(F.lit(slots.tolist()), F.col("part") + 1).cast("int") - 1)).alias("slot")
    pairs = _beside(candidates, sought, slot)
    if count < (common["rows"] or 0):
        even = spark.sparkContext.defaultParallelism
        others = [x.where(F.size("vector") != width) for x in (rows, asked)]
        pairs = pairs.unionByName(_beside(blocks(others[0], even), blocks(others[1], 1, most=1024), on_slots(even)))
    return best(search_blocks(pairs, lambda a, b, c, d: search_exactly(a, b, c, d, k), "double", k), k)


def _beside(candidates: DataFrame, sought: DataFrame, slot: Column) -> DataFrame:
    """Blocks of candidates beside the blocks of queries that seek in their part."""
    sought = sought.select("width", "part", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), slot)
    return candidates.join(sought, ["width", "part", "slot"])
