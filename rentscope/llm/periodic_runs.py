"""Find stretches of text that repeat themselves: all runs of words, exactly.

A run is a stretch of words that keeps a period, at least twice, and that no
neighbouring word extends. Every run begins anew at each of its Lyndon roots: words
that are smaller than all their own suffixes, either in the order of the symbols or in
the reverse order. So it is enough to know the longest Lyndon word at each place under
both orders, and to extend each as far as its period holds.

The Lyndon words come from the first phase of a suffix sorter: places are grouped by
what they begin with, and groups are taken from the highest down. All places of a
group then know their longest Lyndon word; it is appended to that of the next place
to the left in a lower group, which moves up within its group.

Only places near a repeated passage of their own text can lie in a run; the others are
set aside before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rentscope.llm.text import cut, distinct, doc_texts, ranges, raw_bytes, slices, words

#: Words that a run has at least.
LEAST_WORDS = 12

RUNS = "doc_id long, text string, n_words long, runs array<struct<start:long,length:long,period:long>>"


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each place, by grouping alone."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    slot = np.empty(n, np.int64)
    slot[order] = np.arange(n)
    starts = np.flatnonzero(np.diff(symbols[order], prepend=symbols[order[0]] - 1)) if n else np.empty(0, np.int64)
    sizes = np.zeros(n, np.int64)
    sizes[starts] = np.diff(starts, append=n)
    # A group is named by where it starts in `at`; its size and word length stand there.
    group = starts[np.searchsorted(starts, slot, side="right") - 1].tolist() if n else []
    at, slot, size, length = order.tolist(), slot.tolist(), sizes.tolist(), [1] * n
    before, found = [-1] * n, [0] * n

    def rise(j: int, own: int) -> int:
        """Move place `j` behind all others of its group, and let go of it."""
        size[own] -= 1
        last, here = own + size[own], slot[j]
        other = at[last]
        at[here], slot[other] = other, here
        at[last], slot[j] = j, last
        return last

    end = n
    while end:
        start = group[at[end - 1]]
        word = length[start]
        if end - start == 1:
            i = at[start]
            found[i] = word
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            if j >= 0:
                own = group[j]
                longer = length[own] + word
                new = rise(j, own)
                group[j], size[new], length[new] = new, 1, longer
        else:
            times: dict[int, int] = {}
            for i in sorted(at[start:end]):
                found[i] = word
                j = i - 1
                while j >= 0 and group[j] >= start:
                    j = before[j]
                before[i] = j
                if j >= 0:
                    times[j] = times.get(j, 0) + 1
            layers: dict[tuple[int, int], list[int]] = {}
            for j, k in times.items():
                layers.setdefault((group[j], k), []).append(j)
            for own, k in sorted(layers, reverse=True):  # the more copies follow, the higher
                longer = length[own] + k * word
                for j in layers[own, k]:
                    new = rise(j, own)
                for j in layers[own, k]:
                    group[j] = new
                size[new], length[new] = len(layers[own, k]), longer
        end = start
    return np.array(found, np.int64)


class CommonExtensions:
    """How far two places agree, to the right or to the left, from ranks of all
    stretches of 1, 2, 4, ... symbols."""

    def __init__(self, symbols: np.ndarray, longest: int):
        self.ranks = [np.unique(symbols, return_inverse=True)[1]]
        while 2 << len(self.ranks) <= 2 * longest and len(self.ranks[-1]) > 1 << len(self.ranks) - 1:
            last, half = self.ranks[-1], 1 << len(self.ranks) - 1
            self.ranks.append(np.unique(last[:-half] * len(symbols) + last[half:], return_inverse=True)[1])

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Symbols from `a` and `b` (greater) on that agree."""
        total = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            ranks = self.ranks[k]
            inside = b + total < len(ranks)
            same = inside & (ranks[np.where(inside, a + total, 0)] == ranks[np.where(inside, b + total, 0)])
            total += same * (1 << k)
        return total

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Symbols before `a` (smaller) and `b` that agree."""
        total = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            ranks, at = self.ranks[k], a - total - (1 << k)
            inside = at >= 0
            same = inside & (ranks[np.where(inside, at, 0)] == ranks[np.where(inside, at + b - a, 0)])
            total += same * (1 << k)
        return total


def runs(symbols: np.ndarray, bounds: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """`start`, `length` and `period` of every run of `least` symbols or more within
    the stretches that begin at `bounds` (the last of which is the end), in order."""
    lengths = np.diff(bounds)
    # A symbol below all others, different each time, ends every stretch.
    shift = np.repeat(np.arange(len(lengths)), lengths)
    marked = np.empty(len(symbols) + len(lengths), np.int64)
    places = np.arange(len(symbols)) + shift
    marked[places] = symbols + len(lengths)
    marked[bounds[1:] + np.arange(len(lengths))] = np.arange(len(lengths))
    reverse = np.where(marked < len(lengths), marked, marked.max(initial=0) + len(lengths) - marked)
    roots = np.concatenate([np.stack([places, lyndon_lengths(order)[places]], axis=1) for order in (marked, reverse)])
    a, period = roots[roots[:, 0] + roots[:, 1] < len(marked)].T
    extend = CommonExtensions(marked, int(lengths.max(initial=1)))
    right = extend.right(a, a + period)
    left = extend.left(a, a + period)
    length = left + period + right
    real = (length >= 2 * period) & (length >= least)
    start = (a - left)[real]
    found = np.unique(np.stack([start, period[real], length[real]], axis=1), axis=0)
    stretch = np.searchsorted(bounds[1:] + np.arange(len(lengths)), found[:, 0], side="right")
    return np.stack([found[:, 0] - stretch, found[:, 2], found[:, 1]], axis=1)


def repetitive(symbols: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs can be: starts and ends of the stretches made of passages that occur
    twice in their text. Texts begin at `first`. Half of the shortest run occurs twice
    in every run and covers all of it, step by step."""
    width, n = (least + 1) // 2, len(symbols)
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    key = np.zeros(max(n - width + 1, 0), np.uint64)
    for i in range(width):
        key = (key ^ symbols[i : i + len(key)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    whole = text[: len(key)] == text[width - 1 :] if len(key) else np.empty(0, bool)
    at = np.flatnonzero(whole)
    key = (key[at] ^ text[at]) * np.uint64(0xBF58476D1CE4E5B9)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = at[order[np.append(same, False) | np.append(False, same)]] if len(at) else at
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, twice, 1)
    np.add.at(depth, twice + width, -1)
    inside = np.cumsum(depth[:-1]) > 0
    begins = np.zeros(n + 1, bool)
    begins[first] = True
    starts = inside & (begins[:-1] | ~np.append(False, inside[:-1]))
    ends = inside & (begins[1:] | ~np.append(inside[1:], False))
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def find_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """All runs of `least` words or more in every text, and the text without repeats.

    Returns `doc_id`, `n_words`, `runs` (`start`, `length`, `period` in words, by start
    and period) and `text`: of each run only the first period is kept, and words are
    joined by single spaces. Words are what white space separates. NULL and empty texts
    have no words; repeated rows are treated each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = raw_bytes(part.column("text"))
            found = words(data, offsets)
            codes = distinct(cut(data, found.starts, found.ends))[1].astype(np.int64)
            starts, ends = repetitive(codes, found.first, least)
            lengths = ends - starts
            own = runs(codes[ranges(starts, lengths)], np.append(0, np.cumsum(lengths)), least) if len(starts) else np.empty((0, 3), np.int64)
            stretch = np.searchsorted(np.cumsum(lengths), own[:, 0], side="right")
            own[:, 0] += (starts - np.cumsum(lengths) + lengths)[stretch] if len(own) else 0
            text_of = np.searchsorted(found.first, own[:, 0], side="right") - 1
            own[:, 0] -= found.first[text_of]
            bounds = np.searchsorted(text_of, np.arange(part.num_rows + 1))
            raw, texts = data.tobytes(), []
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                kept = raw[a:b].split()
                if bounds[i] < bounds[i + 1]:
                    dropped = np.zeros(len(kept) + 1, np.int64)
                    start, length, period = own[bounds[i] : bounds[i + 1]].T
                    np.add.at(dropped, start + period, 1)
                    np.add.at(dropped, start + length, -1)
                    kept = [kept[j] for j in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]
                texts.append(b" ".join(kept))
            fields = pa.StructArray.from_arrays([pa.array(c) for c in own.T], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(found.counts()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), fields)],
                ["doc_id", "text", "n_words", "runs"],
            )

    return doc_texts(docs).mapInArrow(run, RUNS)
