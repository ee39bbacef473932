"""Find credentials in text: by their known shapes, and by their randomness.

Keys and passwords are random strings in some encoding. Each long run of letters
and digits is read in the smallest alphabet that holds it and put to three tests
of randomness: chi-squared for even use of the alphabet, the number of runs above
and below its middle, and the correlation of neighbours. Runs that pass may
still be words, the shorter the likelier, so the evidence against ordinary text
is weighed as well: how much likelier the run is as random symbols than as text.
A threshold per length class, set over the whole corpus, holds the expected share
of false finds down.

Everything is built from DataFrame functions and runs inside the JVM.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.session import cut_lineage

#: Known shapes, in the order in which spans of equal start are listed: the pattern, the
#: group that counts, and the characters it needs. Runs and prefixes that always match
#: greedily carry their least length in the pattern.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Runs to test for randomness.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}"
#: Shares of lower-case letters, capitals, digits and signs among the characters of such
#: runs in ordinary text.
TEXT_SHARES = {"a-z": (0.92, 26), "A-Z": (0.04, 26), "0-9": (0.03, 10), "+/_-": (0.01, 4)}
#: Standard deviations at which a test of randomness fails.
TOO_FAR = 3.3
#: Upper ends of the length classes.
LENGTHS = [20, 24, 32, 40, 64, 128]


def _let(value: Column, f) -> Column:
    """`f(value)` with `value` computed once."""
    return F.transform(F.array(value), f)[0]


def find_spans(text: Column, pattern: str, group: int, least: int) -> Column:
    """Start and end of all matches whose `group` has `least` characters.

    What lies between matches gives their places: the lengths of both alternate.
    """
    own = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else own
    steps = F.arrays_zip(own.alias("own"), F.split(text, pattern, -1).alias("gap"), counts.alias("counted"))
    none = F.array().cast("array<struct<start:int,stop:int>>")

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + F.length(step["gap"])
        stop = start + F.coalesce(F.length(step["own"]), F.lit(0))
        found = F.when(F.length(step["counted"]) >= least, F.array(F.struct(start.alias("start"), stop.alias("stop")))).otherwise(none)
        return F.struct(stop.alias("at"), F.concat(done["found"], found).alias("found"))

    located = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda x: x["found"])
    return F.when(text.rlike(pattern), located).otherwise(none)


def randomness(run: Column) -> Column:
    """`passes`: no test finds the run uneven; `evidence`: log10 of how much likelier
    it is as random symbols than as text."""
    symbols = F.translate(F.rtrim(F.translate(run, "=", " ")), "-_", "+/")
    alphabets = [
        ("^([0-9a-f]+|[0-9A-F]+)$", F.lower, string.digits + "abcdef"),
        ("^[A-Z2-7]+$", F.col, string.ascii_uppercase + "234567"),
        ("^([0-9a-z]+|[0-9A-Z]+)$", F.lower, string.digits + string.ascii_lowercase),
        ("^[0-9A-Za-z]+$", F.col, string.ascii_letters + string.digits),
        ("", F.col, string.ascii_letters + string.digits + "+/"),
    ]

    def measure(s: Column) -> Column:
        read = None
        for shape, change, alphabet in reversed(alphabets):
            own = F.struct((F.lower(s) if change is F.lower else s).alias("text"), F.lit(alphabet).alias("alphabet"))
            read = own if read is None else F.when(s.rlike(shape), own).otherwise(read)
        return _let(read, lambda r: tests(s, r["text"], r["alphabet"]))

    def tests(s: Column, text: Column, alphabet: Column) -> Column:
        n, k = F.length(text).cast("double"), F.length(alphabet).cast("double")
        total = lambda values, zero=0.0: F.aggregate(values, F.lit(zero), lambda a, b: a + b)
        uses = F.transform(F.split(alphabet, ""), lambda c: F.when(c == "", 0.0).otherwise(F.pow(n - F.length(F.replace(text, c, F.lit(""))), F.lit(2))))
        chi = k / n * total(uses) - n
        # Cube-root transform of chi-squared to a standard normal (Wilson and Hilferty).
        uneven = (F.pow(F.greatest(chi, F.lit(0.0)) / (k - 1), F.lit(1 / 3)) - (1 - 2 / (9 * (k - 1)))) / F.sqrt(2 / (9 * (k - 1)))
        places = F.transform(F.filter(F.split(text, ""), lambda c: c != ""), lambda c: F.instr(alphabet, c) - (k + 1) / 2)

        def neighbours(x: Column) -> Column:
            pairs = F.zip_with(F.slice(x, F.lit(1), F.size(x) - 1), F.slice(x, F.lit(2), F.size(x) - 1), lambda a, b: F.struct((a * b).alias("product"), F.when(a * b < 0, 1.0).otherwise(0.0).alias("turn")))
            turns = (total(F.transform(pairs, lambda p: p["turn"])) - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
            serial = total(F.transform(pairs, lambda p: p["product"])) / ((k * k - 1) / 12 * F.sqrt(n - 1))
            return F.greatest(F.abs(turns), F.abs(serial))

        evidence = sum(
            (n - F.length(F.regexp_replace(s, f"[{chars}]", ""))) * F.log10(size / (share * k)) for chars, (share, size) in TEXT_SHARES.items()
        )
        return F.struct((F.greatest(uneven, _let(places, neighbours)) < TOO_FAR).alias("passes"), evidence.alias("evidence"))

    return _let(symbols, measure)


def _candidates(text: Column) -> Column:
    """Runs that could be random, with their length class and evidence.

    A run of one kind of letter alone, but perhaps a capital in front, is a word; one
    of digits alone is a number.
    """
    spans = find_spans(text, CANDIDATE, 0, 16)

    def weigh(span: Column) -> Column:
        run = F.substring(text, span["start"] + 1, span["stop"] - span["start"])
        length = span["stop"] - span["start"]
        group = sum((F.when(length > most, 1).otherwise(0) for most in LENGTHS), F.lit(0))
        word = run.rlike("^([A-Za-z]?([a-z]+|[A-Z]+)|[0-9]+)$")
        tested = F.when(~word, randomness(run))
        return F.struct(span["start"].alias("start"), span["stop"].alias("stop"), group.alias("class"), tested.alias("test"))

    return F.transform(spans, weigh)


def evidence_needed(candidates: DataFrame, share_false: float) -> dict[int, float]:
    """For each length class the evidence from which at most `share_false` of the
    finds are expected to be ordinary text.

    With e-values, `m / (share_false * r)` is needed of the r-th strongest of m
    candidates (Wang and Ramdas 2022). Evidence is counted in steps of a tenth,
    rounded down, so a few hundred counts per class decide for any corpus.
    """
    step = F.when(F.col("passes"), F.least(F.floor(F.col("evidence") * 10), F.lit(1000))).otherwise(-1)
    counts: dict[int, dict[int, int]] = {}
    for r in candidates.groupBy("class", F.greatest(step, F.lit(-1)).alias("step")).count().collect():
        counts.setdefault(r["class"], {})[r["step"]] = r["count"]
    needed = {}
    for group, steps in counts.items():
        every, stronger = sum(steps.values()), 0
        for at in sorted((s for s in steps if s > 0), reverse=True):
            stronger += steps[at]
            if 10 ** (at / 10) * share_false * stronger >= every:
                needed[group] = at / 10
    return needed


def find_secrets(docs: DataFrame, share_false: float = 0.001, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The `keys` columns and `spans` of every document: structs of `start` and `stop`
    (characters, the end exclusive), `rank` of the kind and `kind`, in order of start.

    Kinds are those of `KINDS` and `random`. A random run that touches a span of
    known shape is not listed again. NULL and empty texts have no spans; repeated rows
    are scanned each; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    known = [find_spans(text, *shape).alias(kind) for kind, shape in KINDS.items()]
    scanned = cut_lineage(docs.select(*keys, *known, _candidates(text).alias("random")))
    tests = scanned.select(F.explode("random").alias("r")).select("r.class", F.coalesce("r.test.passes", F.lit(False)).alias("passes"), "r.test.evidence")
    needed = evidence_needed(tests, share_false)
    enough = lambda r: sum((F.when((r["class"] == c) & (F.floor(r["test"]["evidence"] * 10) / 10 >= e), 1).otherwise(0) for c, e in needed.items()), F.lit(0)) > 0
    tag = lambda spans, rank, kind: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["stop"].alias("stop"), F.lit(kind).alias("kind")))
    base = F.concat(*[tag(F.col(kind), i, kind) for i, kind in enumerate(KINDS)])
    apart = lambda r: ~F.exists("base", lambda b: (b["start"] < r["stop"]) & (r["start"] < b["stop"]))
    random = F.filter("random", lambda r: F.coalesce(r["test"]["passes"] & enough(r), F.lit(False)) & apart(r))
    spans = F.array_sort(F.concat("base", tag(random, len(KINDS), "random")))
    return scanned.select(*keys, "random", base.alias("base")).select(*keys, spans.alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """`docs` with every found span in `text` replaced by `mask`; nothing else changes.

    NULL ids and different texts under one `doc_id` are masked each by their own spans.
    """
    version = F.xxhash64(docs["text"])
    spans = find_secrets(docs.select("doc_id", "text", version.alias("version")), keys=("doc_id", "version")).where("size(spans) > 0")
    found = spans.groupBy(F.col("doc_id").alias("found_id"), F.col("version").alias("found_version")).agg(F.max("spans").alias("found_spans"))
    text = docs["text"]

    def cut(done: Column, span: Column) -> Column:
        """Text up to the span and the mask; overlapping spans share one."""
        fresh = span["start"] >= done["at"]
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["stop"]).alias("at"), F.when(fresh, F.concat(done["text"], between, F.lit(mask))).otherwise(done["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    masked = F.aggregate(found["found_spans"], start, cut, lambda d: F.concat(d["text"], F.substring(text, d["at"] + 1, F.length(text))))
    changed = F.when(found["found_spans"].isNull(), text).otherwise(masked).alias("text")
    same = docs["doc_id"].eqNullSafe(found["found_id"]) & (version == found["found_version"])
    return docs.join(found, same, "left").select(*(changed if c == "text" else docs[c] for c in docs.columns))
