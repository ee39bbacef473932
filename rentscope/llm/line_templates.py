"""Drop lines that repeat, fields apart, what an earlier document says.

Numbers never tell two lines apart if enough words remain beside them. Other
fields, such as names, are found by comparing lines: a tree of fixed depth sorts
them by their number of tokens (separated by single spaces) and their leading
tokens. Lines of one leaf that also share a quarter of the tokens after these are
compared token by token: each token counts in how many different lines it stands
at its place. The tokens that most lines share make up the template; up to a third
of the tokens, those that vary most, are left open, wherever they stand. Lines of
one template in several documents recur: they stay in the document with the
smallest `doc_id` and are dropped from the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.session import work_dir

#: Tokens that lead to a leaf of the tree.
LEADING = 2
#: Parts of the other tokens, of which one must be the same for a closer look.
PARTS = 4
#: Tokens with a letter that must be the same before anything else may differ.
LEAST_WORDS = 3
#: Shorter lines have open fields only if they also hold a number, as few sentences do.
LONG_LINE = 8
#: Below this no third of a line can be left open beside `LEAST_WORDS`.
SHORT_LINE = 5
#: Rows of a few numbers each that are sent to all tasks at most; larger tables are joined by key.
FEW = 500_000


def _masked(line: Column) -> Column:
    return F.regexp_replace(F.trim(line), "[0-9]+", "0")


def _is_word(token: Column) -> Column:
    return token.rlike("\\p{L}")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _stored(rows: DataFrame) -> DataFrame:
    """The same rows, written to the shared folder and read back."""
    path = work_dir(rows.sparkSession, "line_templates", fresh=True)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _lookup(rows: DataFrame) -> DataFrame:
    """`rows`, to be sent to all tasks if they are few."""
    rows = _stored(rows)
    return F.broadcast(rows) if rows.count() <= FEW else rows


def _line_keys(line: Column) -> Column:
    """`key`, the same for lines that differ in numbers only, and `open`: the number of
    tokens `n`, the `leaf` and the `parts` below it, NULL for lines without open fields.
    Lines of few words keep their numbers; those of numbers alone have no key, for they
    are data."""
    wordy = "\\p{L}[^ ]* .*?" * (LEAST_WORDS - 1) + "\\p{L}"

    def keys(masked: Column) -> Column:
        numbers = masked.contains("0")
        # Without numbers the words are the line, so only lines with numbers need enough of them.
        return _with(~numbers | masked.rlike(wordy), lambda enough: F.struct(
            F.when(enough, F.xxhash64(masked)).when(_is_word(masked), F.xxhash64(F.trim(line), F.lit(0))).alias("key"),
            F.when(enough, _with(F.split(masked, " "), lambda tokens: opened(tokens, numbers))).alias("open"),
        ))

    def opened(tokens: Column, numbers: Column) -> Column:
        n = F.size(tokens)
        cut = lambda i: LEADING + F.floor((n - LEADING) * i / PARTS).cast("int")
        part = lambda leaf, i: F.xxhash64(leaf, F.lit(i), F.slice(tokens, cut(i) + 1, cut(i + 1) - cut(i)))
        found = lambda leaf: F.struct(n.alias("n"), leaf.alias("leaf"), F.array(*[part(leaf, i) for i in range(PARTS)]).alias("parts"))
        return F.when((n >= LONG_LINE) | ((n >= SHORT_LINE) & numbers), _with(F.xxhash64(n, F.slice(tokens, 1, LEADING)), found))

    return _with(_masked(line), keys)


def _alike_lines(fitted: DataFrame) -> DataFrame:
    """`key`, `leaf`, `first`, `last` and one place of each line that shares a part with
    a different line of another document."""
    parts = fitted.where("open IS NOT NULL").select("id", "key", F.explode("open.parts").alias("part"))
    shared = parts.groupBy("part").agg(F.min("key").alias("a"), F.max("key").alias("b"), F.min("id").alias("first"), F.max("id").alias("last"))
    keys = parts.join(_lookup(shared.where("a < b AND first < last").select("part")), "part", "left_semi").select("key").distinct()
    at = F.min(F.struct("id", "version", "place", "open.n")).alias("at")
    return fitted.join(_lookup(keys), "key").groupBy("key", F.col("open.leaf").alias("leaf")).agg(F.min("id").alias("first"), F.max("id").alias("last"), at)


def _open_templates(lines: DataFrame, alike: DataFrame) -> DataFrame:
    """`key`, `first`, `last` and `template` of the lines that share two thirds of their
    tokens or more with others. `alike` has a row for each different line."""
    several = _lookup(alike.select("key", "leaf", "first", "last", "at.*"))
    # A token's key names its leaf and place as well; its lowest bit tells words from others.
    token = lambda t, i: F.xxhash64("leaf", i, t).bitwiseAND(F.lit(-2)).bitwiseOR(_is_word(t).cast("long"))
    tokens = _stored(lines.join(several, ["id", "version", "place"]).select("key", F.explode(F.transform(F.split(_masked(F.col("line")), " "), token)).alias("token")))
    # Repeated rows bring their lines again, so a shared token is one of two different keys.
    shared = tokens.groupBy("token").agg(F.count("*").alias("lines"), F.min("key").alias("a"), F.max("key").alias("b")).where("a < b").select("token", "lines")
    ranked = tokens.join(shared, "token").groupBy("key").agg(F.sort_array(F.collect_set(F.struct("lines", "token")), asc=False).alias("tokens"))
    sized = ranked.join(several.select("key", "first", "last", "n"), "key").withColumn("least", F.col("n") - F.floor(F.col("n") / 3)).where("size(tokens) >= least")
    fixed = sized.withColumn("fixed", F.expr("transform(filter(tokens, t -> t.lines >= tokens[int(least) - 1].lines), t -> t.token)"))
    enough = fixed.where(F.size(F.filter("fixed", lambda t: t.bitwiseAND(F.lit(1)) == 1)) >= LEAST_WORDS)
    return _stored(enough.select("key", "first", "last", F.xxhash64(F.array_sort("fixed")).alias("template")))


def _without(text: Column, places: Column) -> Column:
    """The lines of `text` but those at `places` (in order, one at least): what lies before,
    between and after them."""

    def kept(lines: Column) -> Column:
        begin = lambda i: F.when(i == 0, 0).otherwise(F.get(places, i - 1) + 1)
        end = lambda i: F.coalesce(F.get(places, i), F.size(lines))
        between = F.transform(F.sequence(F.lit(0), F.size(places)), lambda i: F.slice(lines, begin(i) + 1, end(i) - begin(i)))
        return F.array_join(F.flatten(between), "\n")

    return _with(F.split(text, "\n"), kept)


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """`docs` with recurring lines removed from `text`, and `lines_dropped`.

    Every other column stays as it is (an existing `lines_dropped` is replaced).
    Lines that recur only within one document stay. NULL and empty texts are left
    alone, as are documents with a NULL `doc_id`: nothing tells which came first.
    Repeated rows lose the same lines; different texts under one `doc_id` lose their
    own. Lines without any token, or of numbers alone, always stay.
    """
    version = F.xxhash64(docs["text"])
    # The whole text ends here: each line goes on alone.
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("id"), version.alias("version"), F.split("text", "\n").alias("lines"))
    lines = texts.select("id", "version", F.posexplode("lines").alias("place", "line")).where("trim(line) <> ''")
    # Lines without a key are left out after writing: a filter before would compute every key twice.
    fitted = _stored(lines.select("id", "version", "place", _line_keys(F.col("line")).alias("keys"))).select("id", "version", "place", "keys.*").where("key IS NOT NULL")
    opened = _open_templates(lines, _alike_lines(fitted))
    earliest = opened.groupBy("template").agg(F.min("first").alias("earliest"), F.max("last").alias("b")).where("earliest < b")
    alike = opened.join(earliest, "template").where("last > earliest").select("key", F.col("earliest").alias("first"))
    same = fitted.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("key", "first")
    recurring = _lookup(same.unionByName(alike).groupBy("key").agg(F.min("first").alias("first")))
    dropped = fitted.select("id", "version", "place", "key").join(recurring, "key").where("id > first").groupBy("id", "version").agg(F.array_sort(F.collect_set("place")).alias("places"))
    places = dropped["places"]
    changed = F.when(places.isNull(), docs["text"]).otherwise(_without(docs["text"], places)).alias("text")
    kept = [changed if c == "text" else docs[c] for c in docs.columns if c != "lines_dropped"]
    count = F.when(places.isNull(), 0).otherwise(F.size(places)).alias("lines_dropped")
    return docs.join(dropped, (docs["doc_id"] == dropped["id"]) & (version == dropped["version"]), "left").select(*kept, count)
