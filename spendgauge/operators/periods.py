"""Period catalogues: newest periods, recency ranks and the pending set.

These operators work on catalogues of period ids (one row per bucket and
period), which stay small however large the reports are; windows over them
are partitioned by bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A sync fetches the newest three periods of a bucket.
LATEST_COUNT = 3


def latest_periods(periods: DataFrame, count: int = LATEST_COUNT) -> DataFrame:
    """The ``count`` greatest period ids per bucket, ascending.

    Adds ``position`` (1..n in ascending id order) and ``is_current`` (the
    greatest).  ``periods`` holds distinct ``(bucket, period_id)``.
    """
    by_bucket = Window.partitionBy("bucket")
    ranked = (periods.withColumn("_r", F.row_number().over(by_bucket.orderBy(F.col("period_id").desc())))
              .where(F.col("_r") <= count))
    kept = ranked.withColumn("_n", F.count(F.lit(1)).over(by_bucket))
    return (kept.withColumn("position", (F.col("_n") - F.col("_r") + 1).cast("int"))
            .withColumn("is_current", F.col("_r") == 1)
            .drop("_r", "_n"))


def pending(latest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Latest periods to fetch: those without a ledger row, and always the current one.

    ``reason`` is ``new`` for a period missing from the ledger, else ``current``.
    """
    recorded = ledger.select("bucket", "period_id").distinct().withColumn("_recorded", F.lit(True))
    joined = latest.join(recorded, ["bucket", "period_id"], "left")
    return (joined.where(F.col("_recorded").isNull() | F.col("is_current"))
            .withColumn("reason", F.when(F.col("_recorded").isNull(), F.lit("new")).otherwise(F.lit("current")))
            .drop("_recorded"))


def recency_ranks(period_ids: DataFrame) -> DataFrame:
    """Rank distinct period ids newest first (0 = current) and name their aliases.

    The window has no partition key, so it must only ever see a period
    catalogue, never report rows.
    """
    w = Window.orderBy(F.col("period_id").desc())
    ranked = period_ids.withColumn("rank", (F.row_number().over(w) - 1).cast("int"))
    return ranked.withColumn(
        "alias",
        F.when(F.col("rank") == 0, F.lit("report-current.csv"))
        .otherwise(F.format_string("report-%d.csv", F.col("rank"))))
