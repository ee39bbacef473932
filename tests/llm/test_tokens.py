"""Encoding, token files and packing against the libraries that define the ids."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from rentscope.llm import byte_bpe, packing, token_files
from rentscope.llm.encode import KnownWords, encode, tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def odd_texts(n=3000):
    rng = random.Random(4)
    signs = "a'strevlmdZ  \n\t19.,é÷ß!　\xa0日😀́İſ"
    return ["", " ", "<|endoftext|>", *("".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(n))]


def whole(path, texts):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_by_words_equals_encoding_whole_texts(name):
    texts, path = odd_texts(), tokenizer_file(name)
    ids, offsets = encode(pa.array(texts), path)
    assert [ids[a:b].tolist() for a, b in itertools.pairwise(offsets)] == whole(path, texts)


def test_a_full_word_table_keeps_words_in_use():
    asked = []
    known = KnownWords(lambda new: asked.extend(new) or [[ord(c) for c in w] for w in new], most=5)
    for kinds in (["a", "bc", "d"], ["bc", "e", "f", "a", "gh"], ["gh", "bc"]):
        ids, begins, lengths = known.look_up(kinds)
        assert ["".join(map(chr, ids[b : b + n])) for b, n in zip(begins, lengths)] == kinds
    assert asked == ["a", "bc", "d", "e", "f", "gh"]


def test_byte_bpe_equals_the_regex_tokenizer_and_decodes():
    known = byte_bpe.vocabulary(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=known.ranks, special_tokens={})
    texts = [*odd_texts(), "ab" * 5000, "'" * 999]
    ids, offsets = known.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in itertools.pairwise(offsets)] == [own.encode_ordinary(t) for t in texts]
    data, ends = known.decode(ids, offsets)
    assert [data[a:b].tobytes().decode() for a, b in itertools.pairwise(ends)] == texts


def test_byte_bpe_of_odd_rows(odd_docs, no_docs):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    rows = byte_bpe.encode_documents(odd_docs, path).collect()
    assert len(rows) == 10
    assert {r["doc_id"]: r["ids"] for r in rows}[4] == []
    assert byte_bpe.round_trip_digests(no_docs, path).count() == 0


@pytest.mark.parametrize("n,span,base", [(1, 0, 0), (5, 0, -3), (1000, 100, 0), (1000, 10**9, -(10**6)), (300, 2**50, 2**61)])
def test_elias_fano_selects_every_value(n, span, base):
    values = np.sort(np.random.default_rng(n).integers(0, span + 1, n)) + base
    coded = token_files.EliasFano.of(values)
    directory = coded.directory()
    assert coded.all().tolist() == values.tolist()
    assert [coded.select(i, directory) for i in range(n)] == values.tolist()


def test_token_files_hold_all_documents_in_order(spark, odd_docs, no_docs, scratch):
    path = tokenizer_file("byte_bpe_50k.json")
    token_files.write_tokens(odd_docs, path, 2, f"{scratch}/some")
    rows = token_files.read_documents(spark, f"{scratch}/some").orderBy("start").collect()
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 4, 5, 6, 6, 7, 8]
    at = 0
    for row, ids in zip(rows, whole(path, [texts[r["doc_id"]] for r in rows])):
        assert np.frombuffer(row["ids"], "<u4").tolist() == [*ids, 2]
        assert (row["start"], row["n_tokens"]) == (at, len(ids) + 1)
        at += len(ids) + 1
    token_files.write_tokens(no_docs, path, 2, f"{scratch}/none")
    assert token_files.read_documents(spark, f"{scratch}/none").count() == 0


def test_one_document_is_found_by_selection(spark, odd_docs, scratch):
    token_files.write_tokens(odd_docs, tokenizer_file("byte_bpe_50k.json"), 2, f"{scratch}/some")
    whole_rows = {r["start"]: r["ids"] for r in token_files.read_documents(spark, f"{scratch}/some").collect()}
    first = token_files.Block.of(spark.read.parquet(f"{scratch}/some").orderBy("part", "first").first().asDict())
    directory = first.ends.directory()
    assert first.document(0, directory).astype("<u4").tobytes() == bytes(whole_rows[0])


def test_packing_cuts_every_id_into_one_full_sequence(odd_docs, no_docs):
    path = tokenizer_file("word_bpe_49k.json")
    pieces = sorted(packing.pack(odd_docs, path, 2, length=64).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    filled = [sum(r["length"] for r in g) for _, g in itertools.groupby(pieces, lambda r: r["sequence_id"])]
    assert set(filled[:-1]) == {64} and 0 < filled[-1] <= 64
    assert all(len(r["ids"]) == 4 * r["length"] for r in pieces)
    texts = [r["text"] or "" for r in odd_docs.where("doc_id = 1 OR doc_id = 7").orderBy("doc_id").collect()]
    for doc_id, ids in zip((1, 7), whole(path, texts)):
        own = sorted((r for r in pieces if r["doc_id"] == doc_id), key=lambda r: r["start"])
        assert np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist() == [*ids, 2]
    assert packing.pack(no_docs, path, 2).count() == 0
    digests = packing.pack(odd_docs, path, 2, length=64, digest=zlib.crc32).collect()
    assert sorted(r["digest"] for r in digests) == sorted(zlib.crc32(r["ids"]) for r in pieces)


def test_hilbert_neighbours_differ_by_one_step():
    grid = np.array(list(itertools.product(range(8), repeat=3)))
    path = grid[np.argsort(packing.hilbert_key(grid, bits=3))]
    assert sorted(packing.hilbert_key(grid, bits=3)) == list(range(512))
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
