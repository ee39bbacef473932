"""Score texts with a probabilistic suffix tree over words.

A state of the tree is a context of any number of preceding words. It is kept if it
occurs often enough to judge and tells the words that follow it better than its own
suffix does. The probability of a word comes from the longest kept suffix of what
precedes it, smoothed with that of the next shorter one, down to the word's own share
of the corpus.

The tree grows one word at a time and is never gathered anywhere. Texts are cut into
slices of a few MB, one row each. At every level a slice asks about its distinct
pairs of context and next word, with their counts in the slice. The pairs are dealt by
context to tasks that sum the counts of all slices, test the contexts, and answer each
slice. A slice then asks only about positions whose context was kept and whose longer
context occurs often enough, so each level is smaller than the one before; the last
is reached when no slice has anything left to ask.

Words and contexts are told apart by numbers given out where they are counted; only the
words themselves are first recognised by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.text import cut, distinct, lower_ascii, ranges, raw_bytes, slices, words
from rentscope.session import work_dir

#: Stands for the end of a text among the hashes of words.
END = 1
#: Training occurrences from which a context can be a state.
LEAST_COUNT = 100
#: Bits by which a state must shorten all that follows it in training.
LEAST_GAIN = 20.0
#: Contexts with so many training occurrences are always states: any difference from
#: their suffix shows by then. Their pairs can so be dealt to several tasks.
SURE_COUNT = 1_000_000
#: Pairs that one counting step handles on average.
BUCKET_PAIRS = 1_000_000

#: One row a slice: its texts, and its open positions as codes into tables of words and contexts.
SLICE = (
    "slice long, doc_ids array<long>, learn array<boolean>, lengths array<long>, known array<long>, base array<double>, score array<double>, "
    "open long, tokens long, word_ids binary, word_counts binary, words binary, context_ids binary, totals binary, contexts binary, places binary, chances binary"
)
ASKED = "bucket long, slice long, contexts binary, sizes binary, words binary, counts binary, bits binary"
ANSWER = "bucket long, slice long, kinds long, counts binary, kept binary, ids binary"


def pack(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes as the largest needs, bytes of equal weight together, compressed."""
    small = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    return bytes([small.itemsize]) + zstandard.compress(small.view(np.uint8).reshape(-1, small.itemsize).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    """The packed numbers, as signed 64-bit ones (hashes wrap around)."""
    size = data[0]
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(f"<u{size}").ravel().astype(np.int64)


@dataclass
class Open:
    """Positions whose next longer context is to be looked up, with that context."""

    places: np.ndarray
    words: np.ndarray
    contexts: np.ndarray
    chances: np.ndarray  #: probability of the word by the shorter context
    word_ids: np.ndarray
    context_ids: np.ndarray
    totals: np.ndarray  #: training occurrences of each context


@dataclass
class Pairs:
    """Distinct pairs of context and word in a slice, in the order of their buckets."""

    first: np.ndarray  #: an open position of each pair
    code: np.ndarray  #: the pair of each open position
    buckets: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """Well spread 63-bit numbers."""
    out = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    out = (out ^ out >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return (out >> np.uint64(1)).astype(np.int64)


def find_pairs(at: Open, buckets: int) -> Pairs:
    """Pairs of one context share a bucket, unless it is sure to be a state."""
    _, first, code = np.unique(at.contexts << 32 | at.words, return_index=True, return_inverse=True)
    contexts, word = at.contexts[first], at.word_ids[at.words[first]]
    parts = word % (1 + at.totals[contexts] // SURE_COUNT)
    bucket = mixed(at.context_ids[contexts] + (parts << 40)) % buckets
    order = np.argsort(bucket, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return Pairs(first[order], place[code], bucket[order])


def runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values begins, and how long it is."""
    begins = np.flatnonzero(np.diff(sorted_values, prepend=sorted_values[:1] - 1))
    return begins, np.diff(np.append(begins, len(sorted_values)))


def rows_of(form: str, rows: list[dict]) -> pa.RecordBatch:
    """A batch in the given form; columns not named are NULL."""
    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_()), "array<double>": pa.list_(pa.float64())}
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in form.split(", "))]))


def each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """All rows of one bucket at a time, from rows sorted by bucket."""
    held: list[dict] = []
    for row in each_row(batches):
        if held and held[0]["bucket"] != row["bucket"]:
            yield held
            held = []
        held.append(row)
    if held:
        yield held


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices with the hashes of their distinct words, frequent ones first."""
    number = TaskContext.get().partitionId() << 32
    for part in slices(batches):
        data, offsets = raw_bytes(part.column("text"))
        found, n = words(lower_ascii(data), offsets), part.num_rows
        counts = found.counts()
        kinds, code = distinct(cut(found.data, found.starts, found.ends))
        hashes = np.array([END, *(max(xxhash.xxh3_64_intdigest(w), 2) for w in kinds.to_pylist())], np.uint64)
        all_of = np.zeros(len(code) + n, np.int64)
        all_of[ranges(found.first[:-1] + np.arange(n), counts)] = code + 1
        order = np.argsort(-np.bincount(all_of, minlength=len(hashes)), kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        learn = part.column("learn").to_numpy(zero_copy_only=False)
        uses = np.bincount(place[all_of], np.repeat(learn, counts + 1), len(order)).astype(np.int64)
        yield rows_of(SLICE, [{
            "slice": number, "doc_ids": part.column("doc_id").to_pylist(), "learn": learn.tolist(), "lengths": (counts + 1).tolist(),
            "open": len(order), "tokens": int(uses.sum()), "word_ids": pack(hashes[order]), "word_counts": pack(uses), "words": pack(place[all_of]),
        }])
        number += 1


def _ask_words(buckets: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            hashes, counts = unpack(row["word_ids"]), unpack(row["word_counts"])
            bucket = mixed(hashes) % buckets
            order = np.argsort(bucket, kind="stable")
            begins, sizes = runs(bucket[order])
            yield rows_of(ASKED, [{"bucket": int(bucket[o[0]]), "slice": row["slice"], "words": pack(hashes[o].view(np.uint64)), "counts": pack(counts[o])} for o in np.split(order, begins[1:]) if len(o)])

    return run


def _count_words(buckets: int) -> Callable:
    """Number the words of each bucket, frequent ones first, and count them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in by_bucket(batches):
            asked = [unpack(r["words"]) for r in bucket]
            kinds, code = np.unique(np.concatenate(asked), return_inverse=True)
            counts = np.bincount(code, np.concatenate([unpack(r["counts"]) for r in bucket]), len(kinds)).astype(np.int64)
            ids = np.empty(len(kinds), np.int64)
            ids[np.argsort(-counts, kind="stable")] = np.arange(len(kinds)) * buckets + bucket[0]["bucket"] + 1
            for i, (row, own) in enumerate(zip(bucket, np.split(code, np.cumsum([len(a) for a in asked])[:-1]))):
                yield rows_of(ANSWER, [{"bucket": row["bucket"], "slice": row["slice"], "kinds": 0 if i else int((counts > 0).sum()), "counts": pack(counts[own]), "ids": pack(ids[own])}])

    return run


@dataclass
class Model:
    """What every task needs to know of the corpus, and the strength of smoothing."""

    tokens: int
    kinds: int
    strength: float

    def base(self, count: np.ndarray) -> np.ndarray:
        """A word's own share of the corpus, with half a count added to each word."""
        return (count + 0.5) / (self.tokens + 0.5 * (self.kinds + 1))

    def positions(self, row: dict) -> Open:
        """The open positions of a slice. After the first level they follow from its words."""
        ids, codes = unpack(row["word_ids"]), unpack(row["words"])
        if row["places"] is not None:
            chances = unpack(row["chances"]).astype(np.uint32).view(np.float32).astype(np.float64)
            return Open(np.cumsum(unpack(row["places"])), codes, unpack(row["contexts"]), chances, ids, unpack(row["context_ids"]), unpack(row["totals"]))
        counts = unpack(row["word_counts"])
        begins = np.zeros(len(codes), bool)
        begins[np.cumsum(row["lengths"]) - row["lengths"]] = True
        places = np.flatnonzero(~begins[1:] & (counts[codes[:-1]] >= LEAST_COUNT)) + 1
        return Open(places, codes[places], codes[places - 1], self.base(counts[codes[places]]), ids, ids, counts)

    def number_words(self, batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
        """Replace hashes by numbers and score what has no context to look up."""
        for row in each_row(batches):
            order = np.argsort(mixed(unpack(row["word_ids"])) % buckets, kind="stable")
            answers = sorted(row.pop("answers"), key=lambda a: a["bucket"])
            ids, counts = np.empty((2, len(order)), np.int64)
            ids[order] = np.concatenate([unpack(a["ids"]) for a in answers])
            counts[order] = np.concatenate([unpack(a["counts"]) for a in answers])
            own = counts[unpack(row["words"])]
            begins = np.cumsum(row["lengths"]) - row["lengths"]
            base = np.log10(self.base(own))
            row |= {"word_ids": pack(ids), "word_counts": pack(counts), "known": np.add.reduceat((own > 0).astype(np.int64), begins).tolist(), "base": np.add.reduceat(base, begins).tolist()}
            at = self.positions(row)
            base[at.places] = 0
            yield rows_of(SLICE, [row | {"score": np.add.reduceat(base, begins).tolist(), "open": len(at.places)}])

    def ask(self, batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
        """Pairs of context and next word with their counts in training texts, and the bits
        that the shorter context needs for the word (in 1024ths)."""
        for row in each_row(batches):
            at = self.positions(row)
            pairs = find_pairs(at, buckets)
            learn = np.array(row["learn"])[np.searchsorted(np.cumsum(row["lengths"]), at.places, side="right")]
            counts = np.bincount(pairs.code, learn, len(pairs.first)).astype(np.int64)
            contexts, word = at.context_ids[at.contexts[pairs.first]], at.word_ids[at.words[pairs.first]]
            bits = np.minimum(np.rint(-1024 * np.log2(at.chances[pairs.first])), 65535).astype(np.int64)
            begins, sizes = runs(pairs.buckets)
            for a, size in zip(begins, sizes):
                own = slice(a, a + size)
                firsts, lengths = runs(contexts[own])
                yield rows_of(ASKED, [{
                    "bucket": int(pairs.buckets[a]), "slice": row["slice"], "contexts": pack(contexts[own][firsts]), "sizes": pack(lengths),
                    "words": pack(word[own]), "counts": pack(counts[own]), "bits": pack(bits[own]),
                }])

    def count(self, batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
        """Sum the counts of each pair, test the contexts, and number pairs that may be contexts."""
        for bucket in by_bucket(batches):
            joined = lambda name: np.concatenate([unpack(r[name]) for r in bucket])
            asked = [unpack(r["words"]) for r in bucket]
            context, word = np.repeat(joined("contexts"), joined("sizes")), np.concatenate(asked)
            order = np.lexsort((word, context))
            context, word = context[order], word[order]
            new = np.append(True, (context[1:] != context[:-1]) | (word[1:] != word[:-1]))
            begins = np.flatnonzero(new)
            counts = np.add.reduceat(joined("counts")[order], begins)
            kept = self.gains(context[begins], counts, joined("bits")[order][begins]) > LEAST_GAIN
            ids = np.zeros(len(begins), np.int64)
            often = np.flatnonzero(counts >= LEAST_COUNT)
            ids[often] = np.arange(len(often)) * buckets + bucket[0]["bucket"] + 1
            code = np.empty(len(order), np.int64)
            code[order] = np.cumsum(new) - 1
            for row, own in zip(bucket, np.split(code, np.cumsum([len(a) for a in asked])[:-1])):
                yield rows_of(ANSWER, [{"bucket": row["bucket"], "slice": row["slice"], "counts": pack(counts[own]), "kept": pack(kept[own]), "ids": pack(ids[own])}])

    def gains(self, context: np.ndarray, counts: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """For each pair, the bits its context saves over its suffix on all that follows it in
        training, each occurrence told by the others."""
        begins, sizes = runs(context)
        total = np.repeat(np.add.reduceat(counts, begins), sizes)
        shorter = self.strength * np.exp2(-bits / 1024)
        saved = np.where(counts > 0, counts * np.log2((np.maximum(counts - 1, 0) + shorter) / (np.maximum(total - 1, 0) + self.strength) * self.strength / shorter), 0)
        return np.repeat(np.add.reduceat(saved, begins), sizes)

    def extend(self, batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
        """Apply the answers, score positions that have their longest state, and keep the others open."""
        for row in each_row(batches):
            answers = sorted(row.pop("answers") or [], key=lambda a: a["bucket"])
            if not answers:
                yield rows_of(SLICE, [row])
                continue
            at = self.positions(row)
            pair = find_pairs(at, buckets).code
            counts, kept, ids = (np.concatenate([unpack(a[c]) for a in answers])[pair] for c in ("counts", "kept", "ids"))
            total = at.totals[at.contexts]
            kept = (kept > 0) | (total >= SURE_COUNT)
            chances = np.where(kept, (counts + self.strength * at.chances) / (total + self.strength), at.chances)
            # The longer context is what was counted one position before, if that was open too.
            still = np.flatnonzero(kept[1:] & (ids[:-1] > 0) & (np.diff(at.places) == 1)) + 1
            logs = np.log10(chances)
            logs[still] = 0
            text = np.searchsorted(np.cumsum(row["lengths"]), at.places, side="right")
            row["score"] = (np.array(row["score"]) + np.bincount(text, logs, len(row["lengths"]))).tolist()
            word_ids, word = np.unique(at.words[still], return_inverse=True)
            context_ids, first, context = np.unique(ids[still - 1], return_index=True, return_inverse=True)
            yield rows_of(SLICE, [row | {
                "open": len(still), "word_ids": pack(at.word_ids[word_ids]), "word_counts": None, "words": pack(word),
                "context_ids": pack(context_ids), "totals": pack(counts[still - 1][first]), "contexts": pack(context),
                "places": pack(np.diff(at.places[still], prepend=0)), "chances": pack(chances[still].astype(np.float32).view(np.uint32)),
            }])


def _in_buckets(asked: DataFrame, count: Callable) -> DataFrame:
    return asked.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(count, ANSWER)


def _answered(state: DataFrame, answers: DataFrame) -> DataFrame:
    """Slices with the answers to what they asked."""
    own = answers.groupBy("slice").agg(F.collect_list(F.struct("bucket", "counts", "kept", "ids")).alias("answers"))
    return state.join(own, "slice", "left")


def score_documents(docs: DataFrame, learn_from: Column, strength: float = 500.0, bucket_pairs: int = BUCKET_PAIRS) -> DataFrame:
    """Learn from the documents where `learn_from` holds, and score all.

    Returns `doc_id`, `learn`, `n_tokens` (words and the end), `n_known` (of them,
    seen in training), `train_tokens`, `base_score` (log10 probability by single
    words) and `score` (by the tree). NULL texts count as empty and consist of
    their end; a NULL `learn_from` counts as false; repeated rows are scored
    each and count each in training. Without any training text all words are
    equally likely.

    `strength` is how many observations the next shorter context is worth;
    `bucket_pairs` sets how much one counting step holds, not the result.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "suffix_tree", fresh=True)

    def written(rows: DataFrame, name: str, form: str) -> DataFrame:
        rows.write.option("compression", "none").parquet(f"{folder}/{name}")
        return spark.read.schema(form).parquet(f"{folder}/{name}")

    def remove(name: str) -> None:
        """Remove a table written above that nothing reads any more."""
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learn"))
    state = written(texts.mapInArrow(_encode, SLICE), "slices", SLICE)
    asked, tokens = (n or 0 for n in state.agg(F.sum("open"), F.sum("tokens")).first())
    buckets = 16 + asked // bucket_pairs
    answers = _in_buckets(state.select("slice", "word_ids", "word_counts").mapInArrow(_ask_words(buckets), ASKED), _count_words(buckets))
    answers = written(answers, "words", ANSWER)
    model = Model(tokens, answers.agg(F.sum("kinds")).first()[0] or 0, strength)
    level = 0
    state = written(_answered(state, answers).mapInArrow(lambda b, n=buckets: model.number_words(b, n), SLICE), f"level-{level}", SLICE)
    remove("slices")
    remove("words")
    while left := state.agg(F.sum("open")).first()[0]:
        buckets, level = 16 + left // bucket_pairs, level + 1
        asked = state.where("open > 0").drop("doc_ids", "known", "base", "score").mapInArrow(lambda b, n=buckets: model.ask(b, n), ASKED)
        answers = _in_buckets(asked, lambda b, n=buckets: model.count(b, n))
        state = written(_answered(state, answers).mapInArrow(lambda b, n=buckets: model.extend(b, n), SLICE), f"level-{level}", SLICE)
        remove(f"level-{level - 1}")
    texts = state.select(F.inline(F.arrays_zip("doc_ids", "learn", "lengths", "known", "base", "score")))
    return texts.toDF("doc_id", "learn", "n_tokens", "n_known", "base_score", "score").withColumn("train_tokens", F.lit(tokens).cast("long"))
