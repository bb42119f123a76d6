"""A Merkle manifest of a dataset: one digest for everything, and a proof for every row.

Rows are leaves of one hash tree per group, and the groups' roots are the leaves
of a last tree.  A row's place in its group is written in base ``RUN``; grouping
its digits away one after the other, lowest first, nests the children of each
node inside it.  That happens within blocks of ``RUN ** BLOCK_LEVELS`` leaves, so
no row grows beyond a block whatever the size of a group.  The blocks' digests
are the leaves of the next round of blocks.  On the way back every block unfolds
into its leaves, and each step down adds the siblings that it leaves behind to the
proof.  Inside a block no join is needed; a block receives its own path to the
root by its number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.operators import lookup_join, stage, with_running_sums, with_seq_no

RUN = 3  # nodes that share a parent
BLOCK_LEVELS = 6
BLOCK = RUN**BLOCK_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_SIBLINGS = "array<struct<before:string,after:string>>"


def record_digest(*fields: str | Column) -> Column:
    """SHA-256 of the fields, each with its length in bytes in front, so that no two records read the same."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def _parent(digests: Column) -> Column:
    return F.sha2(F.concat_ws("", digests), 256)


def _block_nodes(nodes: DataFrame) -> DataFrame:
    """``tree, size, block, node``: the top node of every block, with all nodes below nested in it.

    ``nodes`` has ``tree, size, place, digest, row``; ``size`` counts the tree's
    leaves.  A tree that ends inside a block keeps its root's digest from there on.
    """
    digits = [F.floor(F.col("place") / RUN**level) % RUN for level in range(BLOCK_LEVELS)]
    found = nodes.select("tree", "size", F.floor(F.col("place") / BLOCK).alias("block"), F.struct("digest", "row").alias("node"),
                         *[d.cast("int").alias(f"digit{i}") for i, d in enumerate(digits)])
    found = found.repartition("tree", "block")  # serves all groupings below
    for level in range(BLOCK_LEVELS):
        keys = ["tree", "size", "block", *[f"digit{i}" for i in range(level + 1, BLOCK_LEVELS)]]
        run = F.sort_array(F.collect_list(F.struct(f"digit{level}", "node")))
        found = found.groupBy(*keys).agg(F.transform(run, lambda x: x["node"]).alias("run"))
        digest = F.when(F.col("size") > RUN**level, _parent(F.col("run.digest"))).otherwise(F.col("run")[0]["digest"])
        found = found.select(*keys, F.struct(digest.alias("digest"), F.col("run").alias("row")).alias("node"))
    return found


def _rounds(nodes: DataFrame) -> list[DataFrame]:
    """Blocks over the nodes, blocks over those blocks, and so on until every tree is one block."""
    rounds = [stage(_block_nodes(nodes), "blocks")]
    while not rounds[-1].where(F.col("size") > BLOCK).isEmpty():
        size = F.ceil(F.col("size") / BLOCK)
        upper = rounds[-1].select("tree", size.alias("size"), F.col("block").alias("place"), F.col("node.digest").alias("digest"),
                                  F.struct(F.col("block").alias("place")).alias("row"))
        rounds.append(stage(_block_nodes(upper), "blocks"))
    return rounds


def _unfold(blocks: DataFrame) -> DataFrame:
    """``tree, top, path, digest, row`` of every leaf, from blocks with the ``path`` that lies above them."""
    found = blocks.select("tree", "size", "top", "path", "node")
    for level in reversed(range(BLOCK_LEVELS)):
        run = F.col("node.row")
        found = found.select("tree", "size", "top", "path", run["digest"].alias("run"), F.posexplode(run).alias("at", "node"))
        before = F.concat_ws("", F.slice("run", F.lit(1), F.col("at")))
        after = F.concat_ws("", F.slice("run", F.col("at") + 2, F.lit(RUN)))
        longer = F.concat(F.array(F.struct(before.alias("before"), after.alias("after"))), "path")
        path = F.when(F.col("size") > RUN**level, longer).otherwise(F.col("path"))
        found = found.select("tree", "size", "top", path.alias("path"), "node")
    return found.select("tree", "top", "path", "node.digest", "node.row")


def _leaves(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves under ``rounds``; ``tops`` has ``tree, top, path`` for what lies above each tree."""
    above = tops.select("tree", "top", "path", F.lit(0).cast("bigint").alias("block"))
    for blocks in reversed(rounds):
        leaves = _unfold(lookup_join(blocks, above, ["tree", "block"], how="inner"))
        if blocks is not rounds[0]:
            above = leaves.select("tree", "top", "path", F.col("row.place").alias("block"))
    return leaves


def manifest(leaves: DataFrame, group: str = "source", order_by: str = "doc_id", digest: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot`` (of its group), ``root`` (of everything) and ``path``.

    ``path`` lists, from the leaf up to the root, the joined digests before and
    after the node in its run; ``folded`` applies it.  Groups stand in byte order,
    a NULL group first; leaves stand by ``order_by``, NULL first and ties by digest.
    Repeated rows are leaves of their own.  An empty table gives an empty result.
    All other columns are carried along; maps aren't possible among them.
    """
    spark, by_group = leaves.sparkSession, F.col("_group").asc_nulls_first()
    named = leaves.select(F.col(group).alias("_group"), F.col(order_by).alias("_order"), F.col(digest).alias("_digest"),
                          F.struct(*leaves.columns).alias("_row"))
    sizes = stage(named.groupBy("_group").agg(F.count(F.lit(1)).alias("size")), "group_sizes")
    groups = stage(with_running_sums(sizes, [by_group], {"tree": F.lit(1), "through": "size"}), "groups")
    placed = with_seq_no(named, [by_group, F.col("_order").asc_nulls_first(), "_digest"], "seq_no")
    trees = groups.select(F.col("_group").alias("_tree_group"), "tree", "size", (F.col("through") - F.col("size")).alias("first"))
    placed = lookup_join(placed, trees, F.col("_group").eqNullSafe(F.col("_tree_group")), how="inner")
    rounds = _rounds(placed.select("tree", "size", (F.col("seq_no") - 1 - F.col("first")).alias("place"),
                                   F.col("_digest").alias("digest"), F.col("_row").alias("row")))

    subroots = rounds[-1].select(F.lit(0).cast("bigint").alias("tree"), F.lit(groups.count()).cast("bigint").alias("size"),
                                 (F.col("tree") - 1).alias("place"), "node.digest", F.struct("tree").alias("row"))
    last = _rounds(subroots)
    root = last[-1].select("tree", F.struct(F.col("node.digest").alias("root")).alias("top"), F.lit(None).cast(_SIBLINGS).alias("path"))
    root = root.withColumn("path", F.coalesce("path", F.array().cast(_SIBLINGS)))
    tops = _leaves(last, root).select("row.tree", F.struct(F.col("digest").alias("subroot"), "top.root").alias("top"), "path")
    found = _leaves(rounds, stage(tops, "subroots"))
    return found.select("row.*", "top.subroot", "top.root", "path")


def folded(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a leaf's digest leads to with these siblings; any other leaf leads elsewhere."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def siblings_digest(path: Column | str = "path") -> Column:
    """One digest for all siblings of a proof."""
    return _parent(F.transform(path, lambda run: F.concat(run["before"], run["after"])))
