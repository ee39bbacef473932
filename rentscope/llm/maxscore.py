"""Exact top-k search by inner product with MaxScore.

Each dimension is a term: its posting list names the vectors that agree with the
query in sign there, which are the only ones it can lift. A bound per term says
by how much. Terms whose bounds together stay below the k-th best score so far
are not essential: a vector found in none of the other lists cannot win. The
others' lists are traversed, and the remaining terms are probed, strongest
first, for as long as a vector can still compete. Blocks of vectors are searched
independently and their best are merged.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from rentscope.llm.vectors import best, blocks, on_slots, search_blocks, usable


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """The k best of one block for each query, as arrays of query, id and score."""
    order = np.argsort(ids, kind="stable")
    ids, terms = ids[order], np.ascontiguousarray(vectors[order].T)
    lists = (terms > 0, terms < 0)
    highest, lowest = terms.max(axis=1), terms.min(axis=1)
    out = []
    for query_id, query in zip(query_ids, queries):
        bounds = np.maximum(np.maximum(query * highest, query * lowest), 0)
        rising = np.argsort(bounds, kind="stable")
        upto = np.cumsum(bounds[rising])
        # The vectors strongest in the strongest term set the first threshold.
        lead = terms[rising[-1]] * np.sign(query[rising[-1]])
        seed = np.argpartition(lead, -min(4 * k, len(ids)))[-min(4 * k, len(ids)) :]
        seed = seed[ids[seed] != query_id]
        threshold = np.sort(query @ terms[:, seed])[-k] if len(seed) >= k else np.iinfo(np.int64).min
        spare = int(np.searchsorted(upto, threshold)) if threshold > 0 else 0
        essential = rising[spare:]
        reached = np.zeros(len(ids), bool) if spare else np.ones(len(ids), bool)
        if spare:
            for term in essential[::-1]:
                if query[term]:
                    reached |= lists[0 if query[term] > 0 else 1][term]
        at = np.flatnonzero(reached & (ids != query_id))
        score = np.zeros(len(at), np.int64)
        for term in essential[::-1]:
            score += query[term] * terms[term, at]
        for i in range(spare - 1, -1, -1):
            alive = score + upto[i] >= threshold
            if not alive.all():
                at, score = at[alive], score[alive]
            score += query[rising[i]] * terms[rising[i], at]
        top = np.lexsort((ids[at], -score))[:k]
        out.append((np.full(len(top), query_id), ids[at[top]], score[top]))
    return [np.concatenate(x) for x in zip(*out)]


def top_k(table: DataFrame, queries: DataFrame, id_column: str, vector_column: str, k: int, scale: int = 1024) -> DataFrame:
    """For each row of `queries` the `k` rows of `table` with the highest score.

    The score is the inner product of the vectors' components in units of
    `1/scale`, rounded down. A query is no candidate for itself; equal scores go
    to the smaller id. Returns `query_id`, `rank` from 1, `vec_id` and `score`.
    Rows that `usable` leaves out take no part; vectors of different lengths are
    never compared; a row that occurs twice is found twice.
    """
    slots = table.sparkSession.sparkContext.defaultParallelism
    whole = lambda x: np.floor(scale * x).astype(np.int64)
    candidates = blocks(usable(table, id_column, vector_column), slots, whole)
    asked = blocks(usable(queries, id_column, vector_column), 1, whole, most=1024).selectExpr("width", "ids AS query_ids", "vectors AS queries")
    pairs = candidates.join(asked.select("*", on_slots(slots)), ["slot", "width"])
    return best(search_blocks(pairs, lambda a, b, c, d: search_block(a, b, c, d, k), "long"), k)
