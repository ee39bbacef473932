"""Lexicon fingerprints: the band of words, and what makes two texts alike."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash

from rentscope.llm import lexicon_match


def texts_of(rng, n, words=300):
    return [" ".join(f"w{int(rng.paretovariate(0.3))}" for _ in range(words)) for _ in range(n)]


def alike(a, b, lexicon):
    prints = lexicon_match.fingerprint_texts(pa.array([a, b]), lexicon)
    return lexicon_match.likeness(prints[:1], prints[1:])[0]


def test_lexicon_is_the_band_of_document_counts(spark):
    texts = texts_of(random.Random(1), 400, 60)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    held = Counter(w for t in texts for w in set(t.split()))
    expected = sorted(xxhash.xxh3_64_intdigest(w) for w, n in held.items() if 4 <= n <= 40)
    assert lexicon_match.learn_lexicon(docs, 0.01, 0.1).tolist() == expected


def test_likeness_follows_shared_words():
    rng = random.Random(2)
    texts = texts_of(rng, 60)
    lexicon = np.array(sorted({xxhash.xxh3_64_intdigest(w) for t in texts for w in t.split() if len(w) > 3}), np.uint64)
    halves, others = [], []
    for a, b in zip(texts, texts[1:]):
        words = a.split()
        near, half = " ".join(words[:-3]), " ".join(words[:150] + b.split()[:150])
        assert alike(a, " ".join(rng.sample(words, len(words))).upper(), lexicon) == 1
        assert alike(a, near, lexicon) > 0.6
        halves.append(alike(a, half, lexicon))
        others.append(alike(a, b, lexicon))
    assert 0.5 > np.mean(halves) > 0.2 and np.mean(others) < 0.05


def test_odd_rows_have_fingerprints(spark, odd_docs, no_docs):
    rows = lexicon_match.fingerprint_documents(odd_docs).collect()
    found = {r["doc_id"]: r["fingerprint"] for r in rows}
    assert len(rows) == 10 and all(len(x) == lexicon_match.BYTES for x in found.values())
    assert found[1] == found[2] != found[3]
    assert found[4] == found[5] == found[8] == bytes(lexicon_match.BYTES)
    assert found[None] != found[7]
    assert lexicon_match.fingerprint_documents(no_docs).count() == 0
