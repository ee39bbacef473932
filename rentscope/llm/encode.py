"""Encode columns of text with a vocabulary file of the tokenizers library.

Byte-pair vocabularies split a text into pieces before they merge anything, so
no token reaches from one word into the next. Each distinct word is therefore
encoded once by a task, and a text's ids are gathered from its words' ids. The
result equals encoding each text whole.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import accumulate, chain, compress, islice

import numpy as np
import pyarrow as pa

from rentscope.llm.text import distinct, ranges, raw_bytes


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, by default the one `TOKENIZER_DIR` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(path)
    loaded.encode_special_tokens = True  # their names in a text are ordinary text
    return loaded


class KnownWords:
    """Ids of the words met so far in this process, at most `most` of them.

    Workers serve many batches and the same words keep coming; when the table
    is full it keeps those known words that the batch at hand holds too, which
    are mostly the frequent ones. That costs time but changes no result.
    """

    def __init__(self, encode_all, most: int = 600_000):
        self.encode_all, self.most = encode_all, most
        self.clear()

    def clear(self) -> None:
        self.at: dict = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def add(self, words: list, ids: list) -> None:
        self.at.update(zip(words, range(len(self.at), len(self.at) + len(words))))
        self.ids.extend(chain.from_iterable(ids))
        self.ends.extend(islice(accumulate(map(len, ids), initial=self.ends[-1]), 1, None))

    def look_up(self, kinds: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The table of ids, and where in it each word's ids begin and how many they are."""
        new = [w for w in kinds if w not in self.at]
        if len(self.at) + len(new) > self.most:
            kept = [w for w in kinds if w in self.at]
            ids = [self.ids[self.ends[i] : self.ends[i + 1]] for i in map(self.at.__getitem__, kept)]
            self.clear()
            self.add(kept, ids)
        self.add(new, self.encode_all(new))
        place = np.fromiter(map(self.at.__getitem__, kinds), np.int64, len(kinds))
        ends = np.array(self.ends)
        return np.array(self.ids, np.uint32), ends[place], ends[place + 1] - ends[place]


def _byte_characters() -> np.ndarray:
    """The character by which byte-level vocabularies write each byte: itself if it
    is a visible Latin-1 character, else U+0100 and following, in byte order."""
    shown = np.arange(256, dtype="<u4")
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]
    shown[hidden] = 256 + np.arange(len(hidden))
    return shown


#: Latin letters only, perhaps after one space: surely a single piece for the split
#: rules, already in composed form, and the same when written in lower case letter by
#: letter or at once. U+0130 is left out, as it becomes two characters.
_PLAIN = re.compile(" ?[A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f]+").fullmatch


@lru_cache(maxsize=4)
def _known(path: str) -> KnownWords:
    """Plain words go straight to the merge model, which skips the costly search
    for pieces; all others take the whole way through the tokenizer."""
    loaded, shown = _tokenizer(path), _byte_characters()
    drops_space = loaded.normalizer is not None
    shown[10] = 10  # parts the words, none of which holds a line end

    def encode_all(new: list[str]) -> list[list[int]]:
        plain = [bool(_PLAIN(word)) for word in new]
        text = "\n".join(compress(new, plain))
        if drops_space:
            text = text.replace(" ", "").lower()
        pieces = iter(shown[np.frombuffer(text.encode(), np.uint8)].tobytes().decode("utf-32-le").split("\n"))
        others = iter(loaded.encode_batch_fast([word for word, p in zip(new, plain) if not p], add_special_tokens=False))
        merge = loaded.model.tokenize
        return [[t.id for t in merge(next(pieces))] if p else next(others).ids for p in plain]

    return KnownWords(encode_all)


def _begins(data: np.ndarray) -> np.ndarray:
    """Places where a piece surely begins, whatever stands around them.

    These are a space or line end after a visible character, punctuation after a
    letter, and a visible character after a single line end. Of the characters of
    several bytes only the Latin letters of two bytes are considered, without U+0130,
    which in lower case ends in a combining sign.
    """
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    letter[1:] |= ((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7) & (data[1:] >= 128)) | ((data[:-1] == 0xC4) & (data[1:] != 0xB0)) | (data[:-1] == 0xC5)
    visible = ((data > 32) & (data < 127)) | letter
    out = np.zeros(len(data), bool)
    out[1:] = visible[:-1] & ((data[1:] == 32) | (data[1:] == 10))
    out[1:] |= letter[:-1] & (data[1:] > 32) & (data[1:] < 127) & ~letter[1:] & ~((data[1:] >= 48) & (data[1:] <= 57))
    out[2:] |= (data[1:-1] == 10) & visible[:-2] & (data[2:] > 32) & (data[2:] < 127)
    return out


def _word_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Cut the texts where pieces surely begin; the first chunk of each text."""
    begins = np.append(_begins(data), False)
    begins[offsets] = True
    bounds = np.flatnonzero(begins)
    chunks = pa.Array.from_buffers(
        pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    )
    return chunks, np.searchsorted(bounds, offsets)


def encode(texts: pa.Array, path: str, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and where each text's ids begin (with the end).

    `end_id`, if given, follows every text's own ids.
    """
    data, offsets = raw_bytes(texts)
    own = np.zeros(len(texts), np.int64)
    ids = np.empty(0, np.uint32)
    if len(data):
        chunks, first = _word_chunks(data, offsets)
        kinds, code = distinct(chunks)
        table, begins, lengths = _known(path).look_up(kinds.to_numpy(zero_copy_only=False).tolist())
        ids = table[ranges(begins[code], lengths[code])]
        upto = np.concatenate([[0], np.cumsum(lengths[code])])
        own = np.diff(upto[first])
    if end_id is not None:
        ids = np.insert(ids, np.cumsum(own), end_id)
        own = own + 1
    return ids, np.concatenate([[0], np.cumsum(own)])
