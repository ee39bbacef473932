"""Judge text quality by how well it compresses with known good and bad text.

Two zstandard dictionaries are built, one from text labelled good and one from
text labelled bad. A text that resembles the bad one gets shorter with the bad
dictionary than with the good one. That difference, relative to the compressed
size, and how far the text compresses at all become a probability through a
logistic curve fitted on other labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.text import doc_texts, raw_bytes, slices

#: Bytes compressed at a time. Beyond a few thousand, a text is its own best dictionary.
PIECE = 2048
#: Bytes of text that are filtered at a time.
PASSED_BYTES = 1 << 20
#: Bytes of each dictionary.
DICTIONARY = 112 * 1024


@dataclass
class QualityModel:
    """Two dictionaries and the curve from compressed sizes to a probability."""

    good: bytes = b""
    bad: bytes = b""
    weights: tuple[float, ...] = ()
    centre: tuple[float, ...] = ()
    scale: tuple[float, ...] = ()
    share: float = 0.5  #: of good documents; the score where there is nothing to compress

    def features(self, texts: pa.Array) -> np.ndarray:
        """For each text: difference of the compressed sizes relative to their sum,
        logarithm of the compressed share, and logarithm of the length."""
        data, offsets = raw_bytes(texts)
        raw = data.tobytes()
        sizes = np.zeros((len(texts), 2))
        for j, dictionary in enumerate((self.good, self.bad)):
            frame = zstandard.ZstdCompressionParameters.from_level(
                3, source_size=PIECE, dict_size=len(dictionary), format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_dict_id=0
            )
            known = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_AUTO)
            known.precompute_compress(compression_params=frame)
            compress = zstandard.ZstdCompressor(dict_data=known, compression_params=frame).compress
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                sizes[i, j] = sum(len(compress(raw[at : min(at + PIECE, b)])) for at in range(a, b, PIECE))
        length = np.maximum(np.diff(offsets), 1)
        total = np.maximum(sizes.sum(axis=1), 1)
        return np.stack([(sizes[:, 1] - sizes[:, 0]) / total, np.log(total / 2 / length), np.log(length)], axis=1)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is good."""
        if not self.weights:
            return np.full(len(texts), self.share)
        out = 1 / (1 + np.exp(-np.clip(expand((self.features(texts) - self.centre) / self.scale) @ self.weights, -30, 30)))
        empty = np.diff(raw_bytes(texts)[1]) == 0
        return np.where(empty, self.share, out)


def expand(x: np.ndarray) -> np.ndarray:
    """The features, their squares and products, and a constant."""
    i, j = np.triu_indices(x.shape[1])
    return np.concatenate([np.ones((len(x), 1)), x, x[:, i] * x[:, j]], axis=1)


def fit_curve(x: np.ndarray, good: np.ndarray, penalty: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty * np.eye(len(w)), x.T @ (good - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, pieces: int = 4000, documents: int = 8000) -> QualityModel:
    """Learn from `labels` (`doc_id`, `quality`: 1 good, 0 bad) and the texts they name.

    The sample is bounded: `pieces` pieces of `PIECE` characters of either label
    for the dictionaries, from one half of the documents, and `documents`
    documents of either label for the curve, from the other half. Those whose
    hashes are lowest are taken, so the sample does not depend on row order. Rows
    with other or NULL labels are ignored. With one label missing, every score is
    the same: the share of good documents, or 0.5 without any.
    """
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    lowest = lambda df, n, *key: df.orderBy(F.xxhash64(*key), *key).limit(n)
    either = lambda take: take(0).unionByName(take(1))
    named = either(lambda q: lowest(known.where((half == 0) & (F.col("quality") == q)), pieces, "doc_id"))
    texts = doc_texts(docs).join(F.broadcast(named), "doc_id")  # 2 * pieces rows at most
    place = F.explode(F.sequence(F.lit(0), ((F.length("text") - 1) / PIECE).cast("int"))).alias("place")
    cut = texts.select("doc_id", "quality", "text", place).select("doc_id", "quality", "place", F.substring("text", F.col("place") * PIECE + 1, F.lit(PIECE)).alias("piece"))
    sample = either(lambda q: lowest(cut.where(F.col("quality") == q), pieces, "doc_id", "place")).select("quality", "piece").collect()
    counts = {r["quality"]: r["n"] for r in known.groupBy("quality").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = counts.get(1, 0) / sum(counts.values()) if counts else 0.5
    by_label = [[r["piece"].encode() for r in sample if r["quality"] == q and r["piece"]] for q in (1, 0)]
    if not all(by_label):
        return QualityModel(share=share)
    model = QualityModel(_dictionary(by_label[0]), _dictionary(by_label[1]), share=share)
    named = either(lambda q: lowest(known.where((half == 1) & (F.col("quality") == q)), documents, "doc_id"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            x = model.features(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("quality").cast(pa.int32()), *map(pa.array, x.T)], ["quality", "a", "b", "c"])

    chosen = doc_texts(docs).where("text <> ''").join(F.broadcast(named), "doc_id").select("text", "quality")
    rows = np.array(chosen.mapInArrow(measure, "quality int, a double, b double, c double").collect(), float).reshape(-1, 4)
    if len(set(rows[:, 0])) < 2:
        return QualityModel(share=share)
    x, good = rows[:, 1:], rows[:, 0]
    model.centre, model.scale = tuple(x.mean(axis=0)), tuple(np.maximum(x.std(axis=0), 1e-9))
    model.weights = tuple(fit_curve(expand((x - model.centre) / model.scale), good))
    return model


def _dictionary(pieces: list[bytes]) -> bytes:
    """A dictionary of the pieces; of few or short ones, simply their bytes."""
    try:
        return zstandard.train_dictionary(min(DICTIONARY, sum(map(len, pieces)) // 4), pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[:DICTIONARY]


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """`doc_id` and `score`, the probability that the document is good.

    Whole texts are compressed, piece by piece. NULL and empty texts get the share
    of good documents; repeated rows are scored each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.score(part.column("text")))], ["doc_id", "score"])

    return doc_texts(docs).mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The documents that score `least` or more, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=PASSED_BYTES):
            yield part.filter(pa.array(model.score(part.column("text").fill_null("")) >= least))

    return docs.mapInArrow(run, docs.schema)
