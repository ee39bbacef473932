"""Byte-level BPE encoding and decoding without a regular-expression engine.

Texts are split before pairs merge: into contractions (`'s 't 're 've 'm 'll
'd`), runs of letters, of digits and of other visible characters, each with one
space before it if there is one, and into what white space remains. The split
is a small automaton over character classes. One character maps each state to
the next, and such maps compose associatively, so the state at every position
comes from a blocked prefix scan over arrays instead of a loop over characters.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rentscope.llm.encode import KnownWords
from rentscope.llm.text import distinct, doc_texts, ranges, raw_bytes, slices

#: Unicode's White_Space characters.
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Classes of characters. A space or other white-space character counts as the last of
# its run only where a visible character follows; CUT1 and CUT2 are apostrophes that may
# begin a contraction of one or two letters. FIRST is added at the start of a text.
LETTER, DIGIT, OTHER, SPACE, LAST_SPACE, LAST_WHITE, CUT1, CUT2, FIRST = range(9)

# States: what the piece so far consists of. A new piece begins after DONE, JOINED is a
# space waiting for its run, and ONE and TWO are letters still due to a contraction.
DONE, LETTERS, DIGITS, OTHERS, JOINED, WHITE, ONE, TWO = range(8)


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The state after one character, and whether a piece begins with it."""
    if kind >= FIRST:
        return _step(DONE, kind - FIRST)[0], True
    if state in (ONE, TWO):
        return (DONE if state == ONE else ONE), False
    if kind in (CUT1, CUT2):
        if state not in (OTHERS, JOINED):
            return (ONE if kind == CUT1 else TWO), True
        kind = OTHER
    if kind in (LETTER, DIGIT, OTHER):
        run = {LETTER: LETTERS, DIGIT: DIGITS, OTHER: OTHERS}[kind]
        return run, state not in (run, JOINED)
    if kind == SPACE:
        return WHITE, state != WHITE
    return (JOINED if kind == LAST_SPACE else DONE), True


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All maps of states that characters can compose, as tables: the map that two
    maps make one after the other, the state that each map leads to from each
    state, and whether a piece begins, by state and class. Map 0 changes nothing;
    map 1 + k is that of class k."""
    maps = [tuple(range(8))] + [tuple(_step(s, k)[0] for s in range(8)) for k in range(2 * FIRST)]
    number = {}
    for i, m in enumerate(maps):
        number.setdefault(m, i)
    pairs = {}
    at = 0
    while at < len(maps):
        for other in range(at + 1):
            for a, b in ((at, other), (other, at)):
                both = tuple(maps[b][s] for s in maps[a])
                if both not in number:
                    number[both] = len(maps)
                    maps.append(both)
                pairs[a, b] = number[both]
        at += 1
    compose = np.zeros((len(maps), len(maps)), np.uint16)
    for (a, b), c in pairs.items():
        compose[a, b] = c
    begins = np.array([[_step(s, k)[1] for k in range(2 * FIRST)] for s in range(8)])
    return compose, np.array(maps, np.uint8), begins


def _states(steps: np.ndarray, rows: int = 256) -> np.ndarray:
    """The state after each position, from a scan over blocks side by side."""
    compose, maps, _ = _automaton()
    width = -(-len(steps) // rows)
    blocks = np.zeros(width * rows, np.uint16)
    blocks[: len(steps)] = steps
    # Row j holds the j-th position of every block.
    upto = np.ascontiguousarray(blocks.reshape(width, rows).T)
    for j in range(1, rows):
        upto[j] = compose[upto[j - 1], upto[j]]
    if width > 1:
        before = np.concatenate([[DONE], _states(upto[-1])[:-1]]).astype(np.uint8)
    else:
        before = np.array([DONE], np.uint8)
    return maps[upto, before[None, :]].T.ravel()[: len(steps)]


@lru_cache(maxsize=1)
def _class_of() -> np.ndarray:
    out = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    kinds = [unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1)]
    letters = np.array(kinds)
    out[letters == "L"], out[letters == "N"] = LETTER, DIGIT
    out[WHITE_SPACE] = SPACE
    return out


def split_pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which pieces begin, for texts in one UTF-8 buffer."""
    if not len(data):
        return np.empty(0, np.int64)
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[starts].astype(np.int32)
    size = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
    code = np.where(size == 1, lead, lead & (0xFF >> (size + 1)))
    for k in (1, 2, 3):
        more = size > k
        code[more] = code[more] << 6 | data[starts[more] + k] & 0x3F
    kind = _class_of()[code]
    first = np.zeros(len(starts) + 1, bool)
    first[np.searchsorted(starts, offsets)] = True
    white = kind == SPACE
    following = np.append(~white[1:], False) & ~first[1:]
    kind[white & following] = LAST_WHITE
    kind[white & following & (code == 32)] = LAST_SPACE
    # Contractions: an apostrophe and the letters after it in the same text.
    mark = np.flatnonzero((code == 39) & ~first[1:])
    after = code[mark + 1]
    kind[mark[np.isin(after, [ord(c) for c in "stmd"])]] = CUT1
    two = mark[mark + 2 < len(code)]
    two = two[~first[two + 2]]
    pair = code[two + 1] * 256 + np.minimum(code[two + 2], 255)
    kind[two[np.isin(pair, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])]] = CUT2
    kind[first[:-1]] += FIRST
    state = _states(kind.astype(np.uint16) + 1)
    begins = _automaton()[2][np.concatenate([[DONE], state[:-1]]), kind]
    return starts[begins]


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: neighbours whose joined bytes rank lowest merge first,
    the leftmost of equals before the others."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    ends = list(range(1, n + 1))  # of the part that begins at each position
    previous = list(range(-1, n - 1))
    waiting = []
    for i in range(n - 1):
        if (rank := ranks.get(piece[i : i + 2])) is not None:
            waiting.append((rank, i, i + 2))
    heapq.heapify(waiting)
    while waiting:
        rank, i, end = heapq.heappop(waiting)
        middle = ends[i]
        if middle < 0 or middle >= end or ends[middle] != end:
            continue  # one of the two has merged otherwise
        ends[i], ends[middle] = end, -1
        if end < n:
            previous[end] = i
            if (rank := ranks.get(piece[i : ends[end]])) is not None:
                heapq.heappush(waiting, (rank, i, ends[end]))
        if (left := previous[i]) >= 0 and (rank := ranks.get(piece[left:end])) is not None:
            heapq.heappush(waiting, (rank, left, end))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i : ends[i]]])
        i = ends[i]
    return out


class Vocabulary:
    """Ranks from a file of base64 tokens, with the bytes of every id in one buffer."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.known = KnownWords(lambda new: [merge_pairs(piece, self.ranks) for piece in new])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin (with the end)."""
        data, offsets = raw_bytes(texts)
        begins = split_pieces(data, offsets)
        if not len(begins):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        bounds = pa.py_buffer(np.append(begins, len(data)).astype(np.int64))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, bounds, pa.py_buffer(np.ascontiguousarray(data))])
        kinds, code = distinct(pieces)
        table, at, lengths = self.known.look_up(kinds.to_pylist())
        ids = table[ranges(at[code], lengths[code])]
        upto = np.concatenate([[0], np.cumsum(lengths[code])])
        return ids, upto[np.searchsorted(begins, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all ids in a row, and where each text's bytes begin (with the end)."""
        upto = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        return self.bytes[ranges(self.starts[ids], self.lengths[ids])], upto[offsets]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """`doc_id` and `ids` (array of int) of every document, by the ranks in `path`.

    A NULL text counts as empty and has no ids; repeated rows and NULL ids of
    documents are kept as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            ids, offsets = vocabulary(path).encode(part.column("text"))
            arrays = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), arrays], ["doc_id", "ids"])

    return doc_texts(docs).mapInArrow(run, "doc_id long, ids array<int>")


def round_trip_digests(docs: DataFrame, path: str) -> DataFrame:
    """Encode every document, decode it again and return checksums of both.

    Returns `doc_id`, `n_tokens`, `ids_sha256` (of the ids as little-endian
    32-bit integers) and `decoded_sha256` (of the decoded bytes).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda x: hashlib.sha256(x).hexdigest()
        for part in slices(batches):
            known = vocabulary(path)
            ids, offsets = known.encode(part.column("text"))
            decoded, ends = known.decode(ids, offsets)
            raw = ids.astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(np.diff(offsets)),
                    pa.array([sha(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.string()),
                    pa.array([sha(decoded[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return doc_texts(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
