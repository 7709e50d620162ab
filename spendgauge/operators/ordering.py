"""Ordered numbering and ranked top-k, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendgauge.session import checkpoint_root


def number_rows(df: DataFrame, order: list[Column | str], name: str = "line_no",
                checkpoint: bool = True) -> DataFrame:
    """Add a 1-based position in ``order`` to every row, computed in parallel.

    A ``row_number()`` over an unpartitioned window moves every row into one
    task.  Instead the rows are range-partitioned by the sort (``orderBy``),
    each partition is counted (one number per partition reaches the driver),
    and a row's position is its partition's offset plus its index inside the
    partition.  The sorted rows are checkpointed first so both passes see the
    same partitioning.
    """
    ordered = df.orderBy(*order)
    ordered = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id())
    if checkpoint:
        checkpoint_root(df.sparkSession)
        ordered = ordered.checkpoint(eager=True)
    stats = (ordered.groupBy("_pid")
             .agg(F.count(F.lit(1)).alias("n"), F.min("_mid").alias("first"))
             .collect())
    base, total = [], 0
    for row in sorted(stats, key=lambda r: r["_pid"]):
        base.append((row["_pid"], total - row["first"]))
        total += row["n"]
    spark = df.sparkSession
    base_df = F.broadcast(spark.createDataFrame(base or [(0, 0)], "_pid int, _base long"))
    return (ordered.join(base_df, "_pid")
            .withColumn(name, F.col("_base") + F.col("_mid") + 1)
            .drop("_pid", "_mid", "_base"))


def top_k(df: DataFrame, partition_by: list[str], order: list[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a per-partition group limit
    before the shuffle, so each group ships at most ``k`` rows per task.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))
