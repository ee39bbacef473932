import pytest

#: Invented rows: copies, a near copy, NULL and empty texts, a repeated row, a long
#: text, and columns whose names the operators use for themselves.
LONG = "a long text of many words, which goes on, and says little " * 40
ROWS = [
    (1, LONG + "to the end", 0, "x"),
    (2, LONG + "to the end", 0, "x"),
    (3, LONG + "until its end", 0, "x"),
    (4, None, 0, "x"),
    (5, "", 0, None),
    (6, "It's 12 o'clock\n\n  in   Zürich — 日本 😀 isn't it? ", 0, "x"),
    (6, "It's 12 o'clock\n\n  in   Zürich — 日本 😀 isn't it? ", 0, "x"),
    (None, "no id at all", 0, "x"),
    (7, "ab" * 30000, 0, "x"),
    (8, " \t\n ", 0, "x"),
]
SCHEMA = "doc_id long, text string, start int, row string"


@pytest.fixture()
def odd_docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
