"""Runs of words against brute force."""

import random

import numpy as np

from rentscope.llm import periodic_runs


def longest_lyndon(s):
    lyndon = lambda w: all(w < w[i:] for i in range(1, len(w)))
    return [max(k for k in range(1, len(s) - i + 1) if lyndon(s[i : i + k])) for i in range(len(s))]


def all_runs(s, least):
    found = []
    for q in range(1, len(s) // 2 + 1):
        a = 0
        while a < len(s) - q:
            b = a
            while b < len(s) - q and s[b] == s[b + q]:
                b += 1
            smaller = any(all(s[i] == s[i + r] for i in range(a, b + q - r)) for r in range(1, q))
            if b + q - a >= max(least, 2 * q) and not smaller:
                found.append((a, b + q - a, q))
            a = b + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_lyndon_words_by_grouping():
    rng = random.Random(5)
    for _ in range(400):
        s = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randint(1, 24))]
        assert periodic_runs.lyndon_lengths(np.array(s)).tolist() == longest_lyndon(s)


def periodic(rng):
    s = []
    for _ in range(rng.randint(0, 4)):
        word = [rng.randrange(rng.choice([2, 3, 30])) for _ in range(rng.randint(1, 9))]
        s += (word * rng.randint(1, 7))[: rng.randint(1, 40)]
    return s


def test_runs_of_many_texts_at_once():
    rng = random.Random(6)
    for least in (2, 5, 12):
        texts = [t for t in (periodic(rng) for _ in range(150)) if t]
        bounds = np.append(0, np.cumsum([len(t) for t in texts]))
        found = periodic_runs.runs(np.concatenate(texts), bounds, least).tolist()
        assert found == [[a + at, n, q] for t, at in zip(texts, bounds.tolist()) for a, n, q in all_runs(t, least)]


def test_runs_and_kept_words_of_documents(spark, odd_docs, no_docs):
    rng = random.Random(7)
    texts = {i: [f"w{x}" for x in periodic(rng)] for i in range(200)}
    docs = spark.createDataFrame([(i, " \n".join(t) + rng.choice(["", "\t"])) for i, t in texts.items()], "doc_id long, text string")
    for r in periodic_runs.find_runs(docs).collect():
        words = texts[r["doc_id"]]
        expected = all_runs(words, 12)
        assert [tuple(x) for x in r["runs"]] == expected and r["n_words"] == len(words)
        dropped = {i for a, n, q in expected for i in range(a + q, a + n)}
        assert r["text"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
    odd = {r["doc_id"]: r for r in periodic_runs.find_runs(odd_docs).collect()}
    assert odd[4]["text"] == odd[5]["text"] == odd[8]["text"] == "" and not odd[4]["runs"]
    assert odd[1]["runs"][0]["period"] == 12 and not odd[7]["runs"]
    assert periodic_runs.find_runs(odd_docs).count() == 10
    assert periodic_runs.find_runs(no_docs).count() == 0
