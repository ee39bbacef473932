"""Near-duplicates, recurring lines and components against brute force."""

import itertools
import random

from pyspark.sql import functions as F

from rentscope.llm import line_templates, simhash
from rentscope.llm.components import connected_components


def roots(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_masks_hide_any_three_bits():
    masks = simhash.covering_masks(3)
    for bits in itertools.combinations(range(64), 3):
        assert any(not m & sum(1 << b for b in bits) for m in masks)


def test_links_connect_exactly_what_chains_of_near_fingerprints_do(spark, monkeypatch):
    rng = random.Random(2)
    values = {0, (1 << 64) - 1}
    for _ in range(60):
        at = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            values.add(at)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                at ^= 1 << bit
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    near = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    expected = roots(near, signed)
    monkeypatch.setattr(simhash, "BLOCK", 2)  # buckets are cut into blocks
    found = connected_components(simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3)).collect()
    groups = {r["node"]: r["root"] for r in found}
    assert roots(groups.items(), signed) == expected


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(odd_docs).collect()}
    assert groups[1] == groups[2] == 1
    assert groups[4] == groups[5] == groups[8] == 4
    assert groups[6] == 6
    assert simhash.near_duplicates(no_docs).count() == 0
    kept = [r["doc_id"] for r in simhash.keep_one_each(odd_docs).collect()]
    assert kept.count(6) == 1 and None in kept and 2 not in kept and 5 not in kept


def test_components_of_a_long_path_and_of_nothing(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(edges).collect()
    assert len(found) == 301 and len({r["root"] for r in found}) == 1
    assert connected_components(edges.where("a < 0")).count() == 0


def test_recurring_lines_stay_in_the_first_document(spark):
    rows = [
        (1, "Posted on 2024-01-05 by the desk of the local editor\nfirst own line", "x"),
        (2, "Posted on 2025-11-30 by the desk of the local editor\nsecond own line", "x"),
        (3, "Posted on 2024-01-05 by the desk of the foreign editor\n\nsame same\nsame same", "x"),
        (4, None, "x"),
        (5, "", "x"),
        (None, "first own line", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string")
    found = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert found[1]["text"] == rows[0][1]
    assert found[2]["text"] == "second own line"
    assert found[3]["text"] == "\nsame same\nsame same"
    assert found[4]["text"] is None and found[5]["text"] == "" and found[None]["text"] == "first own line"


def test_lines_recur_with_other_fields_anywhere_but_not_by_numbers_alone(spark):
    """All names and orders here are made up for the test."""
    recurring = [
        ("Page views today: 1234", "Page views today: 99"),
        ("Order #1 shipped on 2024-01-05 to John Smith", "Order #22 shipped on 2023-11-30 to Mary Jones"),
        ("Written for you by Ann in the town of Rome with care", "Written for you by Bob in the town of Oslo with care"),
        ("Home", "Home"),
    ]
    distinct = [("1999", "2001"), ("Chapter 1", "Chapter 2"), ("We like cats", "We like dogs"), ("7", "7"), ("He went to the store", "He went to the bank")]
    docs = spark.createDataFrame([(i, "\n".join(pair[i] for pair in recurring + distinct)) for i in (0, 1)], "doc_id long, text string")
    found = {r["doc_id"]: r["text"].split("\n") for r in line_templates.drop_recurring_lines(docs).collect()}
    assert found == {0: [a for a, _ in recurring + distinct], 1: [b for _, b in distinct]}


def test_a_common_name_does_not_split_a_template(spark):
    """All names here are made up for the test."""
    names = ["John Smith", "Mary Jones", "John Brown", "John Smith", "Zoe Brown"]
    docs = spark.createDataFrame([(i, f"Order #{i} shipped on 2024-01-0{i} to {name}") for i, name in enumerate(names)], "doc_id long, text string")
    assert {r["doc_id"]: r["lines_dropped"] for r in line_templates.drop_recurring_lines(docs).collect()} == {0: 0, 1: 1, 2: 1, 3: 1, 4: 1}


def test_texts_under_one_id_or_none_are_documents_of_their_own(spark):
    first, second = (" ".join(f"{w}{i}" for i in range(40)) for w in ("river", "stone"))
    rows = [(1, f"{first}\nshared line"), (5, f"shared line\n{first}"), (5, f"{second}\nshared line"), (None, second), (None, "alone"), (None, "alone")]
    docs = spark.createDataFrame([(*r, 7, 8) for r in rows], "doc_id long, text string, id int, version int")
    found = line_templates.drop_recurring_lines(docs)
    assert found.columns == [*docs.columns, "lines_dropped"]
    assert sorted(r["text"] for r in found.where("doc_id = 5").collect()) == ["", second]
    copies = spark.createDataFrame([(5, first), (5, second), (5, second), (6, first), (None, second), (None, "alone"), (None, "alone")], "doc_id long, text string")
    kept = [tuple(r) for r in simhash.keep_one_each(copies).collect()]
    assert sorted(kept, key=str) == sorted([(5, first), (5, second), (None, "alone")], key=str)


def test_line_dedup_of_odd_rows(odd_docs, no_docs):
    found = line_templates.drop_recurring_lines(odd_docs)
    assert found.count() == 10
    assert line_templates.drop_recurring_lines(no_docs).count() == 0


def test_two_texts_of_many_lines_in_little_memory(spark):
    lines = [f"{'abcdefghij'[i % 10]}{i} line" for i in range(20000)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(lines[::-1] + ["own end"])), (3, "own words\n" + "\n".join(lines[::2]))], "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["lines_dropped"]) for r in line_templates.drop_recurring_lines(docs).collect()}
    assert found == {1: ("\n".join(lines), 0), 2: ("own end", 20000), 3: ("own words", 10000)}
