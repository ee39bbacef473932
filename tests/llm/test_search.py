"""Vector searches against brute force."""

import numpy as np
import pytest

from rentscope.llm import learned_partitions, maxscore

ODD = [(9001, None), (9002, []), (9003, [1.0, None, 0.0]), (9004, [float("nan")] * 8), (None, [1.0] * 8), (9005, [0.0] * 8), (9006, [2.0, 1.0])]


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 8))
    x = (centres[rng.integers(0, 12, 3000)] + 0.3 * rng.standard_normal((3000, 8))).astype(np.float32)
    x[100:160] = x[100]  # one vector many times
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    return x.astype(float), spark.createDataFrame(rows + ODD, "vec_id long, embedding array<float>").repartition(5).cache()


def by_query(rows):
    out = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


def test_maxscore_finds_exactly_the_best(vectors):
    x, table = vectors
    found = by_query(maxscore.top_k(table, table.where("vec_id % 50 = 0"), "vec_id", "embedding", 10).collect())
    whole = np.floor(1024 * np.vstack([x, np.zeros((1, 8))])).astype(int)
    ids = np.array([*range(3000), 9005])  # an all-zero vector is a vector like any other here
    for query in range(0, 3000, 50):
        score = whole @ whole[query]
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:10]
        assert found[query] == [(ids[i], score[i]) for i in order]


def test_learned_partitions_find_nine_of_ten(vectors):
    x, table = vectors
    found = by_query(learned_partitions.nearest(table, table.where("vec_id % 20 = 0"), "vec_id", "embedding", 20).collect())
    assert set(found) == set(range(0, 3000, 20))
    hits = 0
    for query, rows in found.items():
        score = x @ x[query]
        score[query] = -np.inf
        hits += sum(s >= np.sort(score)[-20] - 1e-9 for _, s in rows)
        assert len(rows) == 20 and rows == sorted(rows, key=lambda r: (-r[1], r[0]))
        assert np.allclose([s for _, s in rows], score[[i for i, _ in rows]], rtol=1e-12)
    assert hits >= 0.9 * 20 * len(found)


def test_learned_partitions_search_each_vector_length_whole(spark, vectors):
    rng = np.random.default_rng(2)
    short = rng.standard_normal((90, 3))
    rows = [(5000 + i, [float(v) for v in row]) for i, row in enumerate(short)]
    table = vectors[1].select("vec_id", "embedding").unionByName(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = by_query(learned_partitions.nearest(table, table.where("vec_id % 20 = 0"), "vec_id", "embedding", 20).collect())
    assert set(found) == {*range(0, 3000, 20), *range(5000, 5090, 20)}
    for query in range(5000, 5090, 20):
        score = short @ short[query - 5000]
        assert [i for i, _ in found[query]] == [5000 + i for i in np.argsort(-score) if 5000 + i != query][:20]


def test_queries_visit_parts_until_these_hold_enough_rows():
    rng = np.random.default_rng(3)
    x = rng.standard_normal((2000, 4)).astype(np.float32)
    router = learned_partitions.fit_router(x, 16, 5, 0.5)
    sizes = np.full(16, 3)
    visited = router.visits(x, sizes, 20)
    assert ((visited >= 0).sum(axis=1) >= 7).all()
    assert all(len(set(v[v >= 0])) == (v >= 0).sum() for v in visited)


def test_the_share_of_rows_compared_falls_as_a_table_grows():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((200, 16))
    shares = []
    for parts in (8, 32, 128):
        x = (centres[rng.integers(0, 200, 32 * parts)] + 0.4 * rng.standard_normal((32 * parts, 16))).astype(np.float32)
        router = learned_partitions.fit_router(x, parts, 10, 0.95)
        sizes = np.bincount(router.part(x), minlength=parts)
        visited = router.visits(x, sizes, 10)
        shares.append(np.where(visited >= 0, sizes[visited], 0).sum(axis=1).mean() / len(x))
    assert shares[0] > shares[1] > shares[2]


def test_searches_of_few_and_no_vectors(spark, vectors):
    few = vectors[1].where("vec_id < 3")
    for search in (maxscore.top_k, learned_partitions.nearest):
        assert search(few, few, "vec_id", "embedding", 10).count() == 6
        assert search(few.where("vec_id < 0"), few.where("vec_id < 0"), "vec_id", "embedding", 10).count() == 0
