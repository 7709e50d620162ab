"""Nearest neighbours of query vectors with vantage-point trees.

Vectors are dealt into shards of bounded size, and each shard gets a tree: a
vantage point splits the rest into a near and a far half.  The triangle
inequality tells which halves cannot hold a nearer vector.  A factor above one
skips more than that, trading recall for time; factor one searches exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgauge.operators.ordering import top_k

SHARD_ROWS, QUERY_ROWS, LEAF_ROWS = 20_000, 5_000, 128


class VantagePointTree:
    """Nearest ``k`` of a shard's vectors for many queries at once."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points = ids, points
        self.root = self._build(np.arange(len(ids)))

    def _distances(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        found = np.empty((len(queries), len(rows)))
        for i, query in enumerate(queries):
            found[i] = np.sqrt(((self.points[rows] - query) ** 2).sum(1))
        return found

    def _build(self, rows: np.ndarray) -> tuple:
        if len(rows) <= LEAF_ROWS:
            return (rows,)
        distance = self._distances(self.points[rows[:1]], rows[1:])[0]
        radius = np.median(distance)
        near = distance <= radius
        if near.all():  # copies of one vector
            return (rows,)
        return rows[:1], radius, self._build(rows[1:][near]), self._build(rows[1:][~near])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids, nearest first; infinite distances where there are fewer than ``k``."""
        best = np.full((len(queries), k), np.inf)
        best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)

        def offer(who: np.ndarray, rows: np.ndarray) -> np.ndarray:
            distance = self._distances(queries[who], rows)
            ids = np.broadcast_to(self.ids[rows], distance.shape)
            all_distances = np.hstack([best[who], np.where(ids == query_ids[who, None], np.inf, distance)])
            all_ids = np.hstack([best_ids[who], ids])
            order = np.lexsort((all_ids, all_distances), axis=1)[:, :k]
            best[who] = np.take_along_axis(all_distances, order, 1)
            best_ids[who] = np.take_along_axis(all_ids, order, 1)
            return distance

        def visit(node: tuple, who: np.ndarray) -> None:
            if not len(who):
                return
            if len(node) == 1:
                offer(who, node[0])
                return
            vantage, radius, near, far = node
            beyond = offer(who, vantage)[:, 0] - radius
            inside = beyond <= 0
            visit(near, who[inside])
            visit(far, who[~inside])
            # The other half is at least this far away; rounding must not hide a tie.
            open_ = np.abs(beyond) * factor <= best[who, -1] * (1 + 1e-12)
            visit(far, who[inside & open_])
            visit(near, who[~inside & open_])

        visit(self.root, np.arange(len(queries)))
        return best, best_ids


def usable(vector: str) -> Column:
    """True for vectors without NULL or non-finite parts that are not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 10, factor: float = 1.0) -> DataFrame:
    """The ``k`` vectors with the smallest Euclidean distance to each query, its own id excepted.

    Returns ``query_id``, ``rank`` from 1, the id column and ``score`` (the
    distance in double precision); ties go to the smaller id.  Vectors that are
    NULL, zero or hold NULL or non-finite parts take no part, rows without id
    neither, and vectors of different length are never compared.  Queries are
    searched in blocks, so a task holds a bounded number of vectors and queries.
    """
    def prepared(rows: DataFrame) -> DataFrame:
        return (rows.where(F.col(id_col).isNotNull() & usable(vector_col))
                .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                        F.size(vector_col).alias("dim")))

    points, asked = prepared(vectors), prepared(queries)
    shards = -(-points.count() // SHARD_ROWS) or 1
    blocks = -(-asked.count() // QUERY_ROWS) or 1
    each_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    each_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    points = points.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).withColumn("block", each_block)
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("shard", each_shard)

    def search(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(wanted):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        tree = VantagePointTree(rows["id"].to_numpy(), np.stack(rows["vector"]).astype(float))
        query_ids = wanted["id"].to_numpy()
        distance, ids = tree.search(query_ids, np.stack(wanted["vector"]).astype(float), k, factor)
        found = np.isfinite(distance)
        return pd.DataFrame({"query_id": np.repeat(query_ids, found.sum(1)), "id": ids[found], "score": distance[found]})

    keys = ["dim", "shard", "block"]
    found = points.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, id long, score double")
    return (top_k(found, ["query_id"], [F.col("score"), F.col("id")], k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth of ``embeddings`` among all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
