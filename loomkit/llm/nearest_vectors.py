"""Exact top-k inner products by a Voronoi join.

Every vector belongs to the cell of its nearest pivot, and each cell has a
summary: how many vectors it holds and how far they lie from the pivot.  The
summaries bound the scores between any two cells, so a cell of queries meets
only the cells that can hold one of its best, and each such pair is solved as
one small matrix product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.operators import stage

CELL_ROWS = 4096  # vectors per cell that the number of pivots aims at
MOST_PIVOTS = 1024  # beyond them cells grow and are solved in parts
PART_ROWS = 8192  # most vectors of a cell in one matrix product, on average
SCALE = 1024


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector``: the components as whole numbers, ``floor(scale * x)``.

    Vectors that are NULL, or hold a NULL or a value that isn't finite, take no
    part, nor do rows without ``vec_id``; of rows that share one, the greatest
    vector stands.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    return usable.select("vec_id", whole.alias("vector")).groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _matrix(vectors, width: int) -> np.ndarray:
    """Rows padded with zeros to the same width."""
    found = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        found[i, : len(v)] = v
    return found


def _meetings(summary: pd.DataFrame, pivots: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The pairs (cell of queries, cell of data) that can hold one of the ``k`` best scores of some query."""
    center, norm = pivots @ pivots.T, np.linalg.norm(pivots, axis=1)
    reach, asked, size = (summary[c].to_numpy(dtype=float) for c in ("reach", "query_reach", "rows"))
    cells = summary["cell"].to_numpy()
    found = []
    for i in np.flatnonzero(summary["queries"]):
        a = cells[i]
        # |q.x - p.p'| is at most |p| r' + |p'| r + r r' for vectors within r and r' of their pivots.
        slack = norm[a] * reach + norm[cells] * asked[i] + asked[i] * reach + 1e-6 * (1 + np.abs(center[a, cells]))
        low, high = center[a, cells] - slack, center[a, cells] + slack
        order = np.argsort(-low)
        enough = np.searchsorted(np.cumsum(size[order]), k + 1)  # one more: a query is no neighbour of its own
        least = low[order[enough]] if enough < len(order) else -np.inf
        found += [(int(a), int(b)) for b in cells[high >= least]]
    return found


def _solve(k: int):
    def run(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        data = data.sort_values("vec_id", ignore_index=True)
        width = max([len(v) for v in [*queries["vector"], *data["vector"]]], default=0)
        q, x = _matrix(queries["vector"], width), _matrix(data["vector"], width)
        if width * np.abs(q).max(initial=0) * np.abs(x).max(initial=0) >= 2.0**53:  # beyond exact doubles
            q, x = q.astype(np.int64), x.astype(np.int64)
        ids, rows = data["vec_id"].to_numpy(), []
        for at in range(0, len(q), 256):
            scores = q[at : at + 256] @ x.T
            for query, line in zip(queries["vec_id"].iloc[at : at + 256], scores):
                others = np.flatnonzero(ids != query)
                if len(others) > k:
                    kth = np.partition(line[others], len(others) - k)[len(others) - k]
                    others = others[line[others] >= kth]
                best = others[np.argsort(-line[others], kind="stable")[:k]]  # ties: data is in the order of ids
                rows += [(query, ids[j], int(line[j])) for j in best]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype("int64")

    return run


def top_inner_products(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    ``vectors`` has ``vec_id, vector`` with whole numbers, one row per id;
    ``is_query`` is a condition on it.  Returns ``query_id, rank, vec_id, score``
    with ranks from 1; equal scores go to the smaller ``vec_id``, and a query is
    no neighbour of its own.  Vectors of different lengths are compared as if
    the shorter one went on with zeros.
    """
    spark = vectors.sparkSession
    vectors = stage(vectors.withColumn("is_query", F.coalesce(is_query, F.lit(False))), "vectors")
    total = vectors.count()
    number = min(MOST_PIVOTS, max(1, total // CELL_ROWS))
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(number).select("vector").collect()
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    pivots = _matrix([r.vector for r in drawn], width)
    shared = spark.sparkContext.broadcast(pivots)

    @F.pandas_udf("cell int, distance double")
    def nearest(values: pd.Series) -> pd.DataFrame:
        x, p = _matrix(values, shared.value.shape[1]), shared.value
        cell = ((p**2).sum(axis=1) - 2 * x @ p.T).argmin(axis=1) if len(p) else np.zeros(len(x), dtype=int)
        return pd.DataFrame({"cell": cell.astype("int32"), "distance": np.linalg.norm(x - p[cell], axis=1)})

    placed = stage(vectors.withColumn("at", nearest.asNondeterministic()("vector"))
                   .select("vec_id", "vector", "is_query", "at.*"), "placed")
    asked = F.when(F.col("is_query"), F.col("distance"))
    summary = placed.groupBy("cell").agg(
        F.count(F.lit(1)).alias("rows"), F.max("distance").alias("reach"), F.count(asked).alias("queries"),
        F.coalesce(F.max(asked), F.lit(0.0)).alias("query_reach")).toPandas()  # a row per pivot at most
    rows = dict(zip(summary["cell"], summary["rows"]))
    asks = dict(zip(summary["cell"], summary["queries"]))

    def parts(count: int) -> int:
        return -(-int(count) // PART_ROWS)

    # Each meeting of two cells, in parts when a cell is large; at most a row per pair of pivots and parts.
    meetings = [(a, b, i, j, parts(asks[a]), parts(rows[b])) for a, b in _meetings(summary, pivots, k)
                for i in range(parts(asks[a])) for j in range(parts(rows[b]))]
    met = spark.createDataFrame(meetings, "query_cell int, cell int, query_part int, part int, query_parts int, parts int")
    part = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 31))
    keys = ["query_cell", "cell", "query_part", "part"]
    asking = placed.where("is_query").withColumnRenamed("cell", "query_cell").join(met, "query_cell")
    asking = asking.where(part % F.col("query_parts") == F.col("query_part")).select(*keys, "vec_id", "vector")
    answering = placed.join(met, "cell").where(part % F.col("parts") == F.col("part")).select(*keys, "vec_id", "vector")
    answering = answering.toDF(*answering.columns)  # columns of its own: both sides come from one table
    found = asking.groupBy(*keys).cogroup(answering.groupBy(*keys)).applyInPandas(
        _solve(k), "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest ``embeddings`` of every one whose ``vec_id`` is divisible by 100."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_inner_products(vectors, F.col("vec_id") % 100 == 0)
