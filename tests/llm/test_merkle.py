"""Merkle proofs against trees built by hand."""

import hashlib

import pytest
from pyspark.sql import functions as F

from rentscope.llm import merkle

SCHEMA = "doc_id long, source string, text string, leaf string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def climb(level, i):
    """The root above `level`, and the siblings of node `i` on each level."""
    beside = []
    while len(level) > 1:
        first = i // 3 * 3
        beside.append((level[first:i], level[i + 1 : first + 3]))
        level = [digest(*level[j : j + 3]) for j in range(0, len(level), 3)]
        i //= 3
    return level[0], beside


def expected(rows, changed):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources]
    tops = [climb([leaf(r) for r in tree], 0)[0] for tree in trees]
    out = []
    for k, tree in enumerate(trees):
        root, above = climb(tops, k)
        for i, r in enumerate(tree):
            beside = climb([leaf(x) for x in tree], i)[1] + above
            folded = leaf((r[0], r[1], changed(r[2])))
            for a, b in beside:
                folded = digest(*a, folded, *b)
            out.append((r[0], leaf(r), tops[k], root, digest(*(x for a, b in beside for x in a + b)), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("span", [1, 2, 6])
def test_proofs_equal_those_by_hand(spark, monkeypatch, span):
    monkeypatch.setattr(merkle, "SPAN", span)
    rows = [(i, "é" if i % 3 else None, None if i % 7 == 0 else f"text\n{i} ü", "x") for i in range(40)]
    rows += [(50 + i, f"s{i}", "a", "x") for i in range(11)] + [(None, "é", "", "x"), (3, "z", "same", "x"), (3, "z", "same", "x")]
    found = merkle.prove(spark.createDataFrame(rows, SCHEMA).repartition(5), "doc_id", "source", ["doc_id", "source", "text"], {"text": F.replace("text", F.lit("\n"), F.lit(""))})
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, lambda t: t and t.replace("\n", ""))


def test_lone_rows_and_empty_tables(spark):
    one = [(1, None, None, "x")]
    found = merkle.prove(spark.createDataFrame(one, SCHEMA), "doc_id", "source", ["doc_id", "source", "text"])
    assert list(map(tuple, found.collect())) == expected(one, lambda t: t)
    assert merkle.prove(spark.createDataFrame([], SCHEMA), "doc_id", "source", ["doc_id", "source", "text"]).count() == 0
