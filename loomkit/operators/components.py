"""Connected components of a graph that is given by its links (alternating large and small stars)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.operators.joins import lookup_join
from loomkit.operators.ordering import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach: ``node, root``.

    ``links`` holds pairs of nodes ``a, b`` of one sortable type, in any
    direction; repeated pairs, loops and pairs with a NULL don't matter.  Each
    round hangs neighbours under the smallest node nearby, first those above a
    node, then those below it, until nothing moves; the rounds grow with the
    logarithm of the number of nodes.  Every round is staged in the shared
    checkpoint folder, and a node with very many links is joined by a checked
    broadcast or a join that can be split.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = stage(pairs.distinct(), "links")
    seen = None
    while (state := _fingerprint(pairs)) != seen:
        seen = state
        both = pairs.union(pairs.select("b", "a"))
        pairs = _hang(both, both.where("b > a"))
        pairs = _hang(pairs, pairs)
    roots = pairs.select("b").distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("b", "b"))


def _hang(around: DataFrame, moved: DataFrame) -> DataFrame:
    """Hang each moved neighbour ``b`` of ``a``, and ``a`` itself, under the smallest node around ``a``."""
    least = stage(around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")), "least")
    hung = lookup_join(moved, least, "a", how="inner")
    pairs = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return stage(pairs.where("a <> b").distinct(), "links")


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())
