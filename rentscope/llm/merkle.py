"""A Merkle manifest of a dataset, and proofs that climb it.

Each row is a leaf, the SHA-256 of its fields. The leaves of a group (such as one
source) form a tree in which every three neighbours have one parent, up to the
group's own root; those roots form the last tree. Whoever keeps the one digest at
its top can tell later whether any row has changed, and which.

The manifest is a table of nodes. A node's row links it to an ancestor up to `SPAN`
levels above and holds the siblings on the way there, so that even a tree of billions
of rows is climbed in a few steps. A recursive query climbs from all leaves at once:
in each step it appends the siblings to the leaf's proof and folds them into its
digest. An unchanged leaf ends at the root's digest. Leaves are read with their own
siblings, so only the far fewer nodes above them are looked up.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.ordering import numbered
from rentscope.session import work_dir

#: Neighbours that share a parent.
ARITY = 3
#: Levels between a stored node and the ancestor that its row names.
SPAN = 6
#: The tree of the groups' roots; groups are numbered from 0.
TOP_TREE = -1

ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

#: A digest and a proof after one more row of the way up.
FOLDED = "aggregate(siblings, folded, (h, s) -> unhex(sha2(lower(concat(hex(s.before), hex(h), hex(s.after))), 256)))"
PROOF = "aggregate(siblings, proof, (p, s) -> concat(p, s.before, s.after))"
#: Climb from the leaves' own rows through those of the nodes above, step by step.
CLIMB = f"""
WITH RECURSIVE climb AS (
    SELECT leaf, up_tree, up_step, up_place, subroot, {FOLDED} AS folded, {PROOF} AS proof
    FROM (SELECT *, leaf.received AS folded, X'' AS proof FROM {{leaves}})
    UNION ALL
    SELECT c.leaf, n.up_tree, n.up_step, n.up_place, coalesce(c.subroot, n.subroot), {FOLDED}, {PROOF}
    FROM climb c JOIN {{nodes}} n ON c.up_tree = n.tree AND c.up_step = n.step AND c.up_place = n.place
)
SELECT leaf.id, leaf.digest AS leaf, subroot, proof, folded FROM climb WHERE up_tree = {{top_tree}} AND up_step = {{top_step}}
"""


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each preceded by its length in bytes; NULL reads `-`."""
    told = [F.coalesce(F.concat(F.octet_length(f.cast("string")), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.unhex(F.sha2(F.concat(*told).cast("binary"), 256))


def _joined(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda all_of, d: F.concat(all_of, d))


def _parents(level: Column) -> Column:
    """Digests one level up: of every three neighbours, written as text."""
    three = lambda i: F.slice(level, i * ARITY + 1, F.lit(ARITY))
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(level) - 1) / ARITY).cast("int")), lambda i: F.unhex(F.sha2(F.lower(F.hex(_joined(three(i)))).cast("binary"), 256)))


def _stored_levels(level: DataFrame, step: int) -> DataFrame:
    """Up to `SPAN` levels above `level` (`tree`, `nodes`, `place`, `node` with its
    `digest`): a row for each set of nodes whose ancestor there is the same."""
    width = ARITY**SPAN
    block = F.floor(F.col("place") / width).alias("block")
    blocks = level.groupBy("tree", "nodes", block).agg(F.sort_array(F.collect_list(F.struct("place", "node"))).alias("own"))
    # A level is built while its tree has several nodes on the one below.
    below = F.filter(F.array(*[F.lit(ARITY**i) for i in range(SPAN)]), lambda size: size < F.col("nodes"))
    grown = F.aggregate(below, F.array(F.col("own.node.digest")), lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))
    return blocks.select("tree", "nodes", "block", F.lit(step).alias("step"), F.col("own.node").alias("own"), grown.alias("levels"))


def _node_rows(blocks: DataFrame) -> DataFrame:
    """The row of every node: its ancestor and the siblings on the way."""
    last = F.col("nodes") <= ARITY**SPAN

    def siblings(at: Column) -> Column:
        def beside(level: Column, height: Column) -> Column:
            own = F.floor(at / F.pow(F.lit(ARITY), height)).cast("int")
            left = own % ARITY
            before, after = F.slice(level, own - left + 1, left), F.slice(level, own + 2, ARITY - 1 - left)
            return F.struct(_joined(before).alias("before"), _joined(after).alias("after"))

        return F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), beside)

    top = F.element_at("levels", -1)[0]
    each = blocks.select("*", F.posexplode("own").alias("at", "leaf"))
    return each.select(
        "leaf", "tree", "step", (F.col("block") * ARITY**SPAN + F.col("at")).alias("place"), siblings(F.col("at")).alias("siblings"),
        F.when(last & (F.col("tree") != TOP_TREE), top).alias("subroot"),
        F.when(last, TOP_TREE).otherwise(F.col("tree")).alias("up_tree"),
        F.when(last & (F.col("tree") != TOP_TREE), 0).otherwise(F.col("step") + 1).alias("up_step"),
        F.when(last & (F.col("tree") != TOP_TREE), F.col("tree")).otherwise(F.col("block")).alias("up_place"),
    )


@dataclass
class Manifest:
    """The stored trees of a table."""

    leaves: DataFrame  #: rows of the leaves
    nodes: DataFrame  #: rows of all nodes above them
    top_step: int  #: where the climb ends in the last tree
    root: str  #: the digest at its top


def build(leaves: DataFrame, path: str) -> Manifest:
    """Write the trees of `leaves` to folders under `path`.

    `leaves` has `tree` (from 0, in order), `nodes` (the tree's leaves), `place` and
    `node`, a struct with the leaf's `digest` and whatever its row shall carry.
    """
    spark = leaves.sparkSession

    def grow(level: DataFrame, name: str) -> list[DataFrame]:
        """The stored levels of each step, until every tree has its root."""
        steps = []
        while True:
            built = _stored_levels(level, len(steps))
            built.write.parquet(f"{path}/{name}/{len(steps)}")
            steps.append(spark.read.schema(built.schema).parquet(f"{path}/{name}/{len(steps)}"))
            more = steps[-1].where(F.col("nodes") > ARITY**SPAN)
            if more.isEmpty():
                return steps
            node = F.struct(F.element_at("levels", -1)[0].alias("digest")).alias("node")
            level = more.select("tree", F.ceil(F.col("nodes") / ARITY**SPAN).alias("nodes"), F.col("block").alias("place"), node)

    def tops(steps: list[DataFrame]) -> DataFrame:
        found = [s.where(F.col("nodes") <= ARITY**SPAN).select("tree", F.struct(F.element_at("levels", -1)[0].alias("digest")).alias("node")) for s in steps]
        return reduce(DataFrame.union, found)

    groups = grow(leaves, "groups")
    roots = tops(groups)
    last = grow(roots.select(F.lit(TOP_TREE).cast("long").alias("tree"), F.lit(roots.count()).alias("nodes"), F.col("tree").alias("place"), "node"), "top")
    root = tops(last).select(F.lower(F.hex("node.digest"))).first()
    above = reduce(DataFrame.union, [_node_rows(s).drop("leaf") for s in groups[1:] + last])
    return Manifest(_node_rows(groups[0]), above, len(last), root[0] if root else "")


@contextmanager
def _unlimited_recursion(spark: SparkSession):
    """Lift the limit on a recursive query's rows, which grow with the table."""
    before = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        yield
    finally:
        spark.conf.set(ROW_LIMIT, before)


def prove(docs: DataFrame, key: str, group: str, fields: list[str], received: dict[str, Column] | None = None) -> DataFrame:
    """Build the manifest of `docs` and check every row as it was received.

    `received` names the fields that may have changed since, each with the column that
    holds its present value. Returns for each row its `key`, and as lowercase
    hexadecimal text `leaf`, `subroot` (of its `group`), `root`, `proof_sha256` (of all
    its siblings), `folded_root` (from the fields as received) and whether that is the
    root (`verified`). Groups stand in their order, NULL first, and their rows by `key`,
    NULL first; equal keys by content. NULL fields differ from empty ones; other columns
    are ignored. An empty table has no proofs.
    """
    spark = docs.sparkSession
    now = [(received or {}).get(f, F.col(f)) for f in fields]
    leaf = docs.select(F.col(key).alias("id"), F.col(group).alias("group"), row_digest(*map(F.col, fields)).alias("leaf"), row_digest(*now).alias("received"))
    placed = numbered(leaf, ["group", "id", "leaf"], "at")
    groups = placed.groupBy("group").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("nodes"))
    trees = numbered(groups, ["first"], "tree")
    leaves = placed.join(trees.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
    folder = work_dir(spark, "merkle", fresh=True)
    node = F.struct(F.col("leaf").alias("digest"), "id", "received").alias("node")
    made = build(leaves.select("tree", "nodes", (F.col("at") - F.col("first")).alias("place"), node), folder)
    with _unlimited_recursion(spark):
        climbed = spark.sql(CLIMB, leaves=made.leaves, nodes=made.nodes, top_tree=TOP_TREE, top_step=made.top_step)
        climbed.write.parquet(f"{folder}/proofs")
    told = lambda c: F.lower(F.hex(c))
    proofs = spark.read.schema(climbed.schema).parquet(f"{folder}/proofs")
    return proofs.select(
        F.col("id").alias(key), told("leaf").alias("leaf"), told("subroot").alias("subroot"), F.lit(made.root).alias("root"),
        F.sha2(told("proof").cast("binary"), 256).alias("proof_sha256"), told("folded").alias("folded_root"), (told("folded") == made.root).alias("verified"),
    )
