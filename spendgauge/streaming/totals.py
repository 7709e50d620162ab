"""Running per-period totals of the most recent delivery, kept by a stream.

Deliveries may arrive in any order and a delivery may span several files
and micro-batches.  A streaming aggregation keeps running totals per
(period, delivery) in Spark's state store (exactly once with respect to the
checkpoint); every micro-batch then upserts, per period, the delivery with
the greatest ``delivered_at`` seen so far into a state table.  An older
delivery never replaces a newer one, and replaying a batch writes the same
rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgauge.functions.numbers import number
from spendgauge.operators import line_items as li
from spendgauge.operators.series_state import read_state, upsert

#: Partitions of a new stream's running totals.  They hold one row per delivery, and every
#: task reports on all partitions to the driver, so many partitions cost more than they help.
STATE_PARTITIONS = 8
TOTALS_SCHEMA = "period_id string, delivered_at timestamp, lines bigint, positive_cost decimal(38,10)"


def delivery_totals(stream: DataFrame) -> DataFrame:
    """Running lines and positive cost per (period, delivery) of a line-item stream."""
    cost = number(li.COST)
    return (stream.groupBy("period_id", "delivered_at")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum(F.when(cost > 0, cost)), F.lit(0).cast("decimal(38,10)")).alias("positive_cost")))


def upsert_latest(updates: DataFrame, state_location: str) -> None:
    """Keep, per period, the greatest delivery among the stored row and the updates.

    For the same delivery the update wins, since it carries the newer
    running totals.  The updates (one row per changed delivery) are kept in
    memory while they are read several times.
    """
    spark = updates.sparkSession
    updates = updates.persist()
    try:
        if updates.isEmpty():
            return
        fresh = updates.withColumn("_rank", F.lit(1))
        stored = read_state(spark, state_location)
        if stored is not None:
            stored = (stored.join(updates.select("period_id").distinct(), "period_id", "left_semi")
                      .select("period_id", "delivered_at", "lines", "positive_cost").withColumn("_rank", F.lit(0)))
            fresh = fresh.unionByName(stored)
        best = (fresh.groupBy("period_id")
                .agg(F.max_by(F.struct("delivered_at", "lines", "positive_cost"),
                              F.struct("delivered_at", "_rank")).alias("_b"))
                .select("period_id", "_b.*"))
        upsert(best, state_location, ["period_id"])
    finally:
        updates.unpersist()


def start_totals_stream(spark: SparkSession, source_dir: str, schema, checkpoint_dir: str, state_location: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the running-totals stream over ``source_dir``; returns the running query.

    A new stream keeps its totals in STATE_PARTITIONS partitions; one that restarts
    keeps the number in its checkpoint.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    totals = delivery_totals(reader.parquet(source_dir))
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, bid: upsert_latest(df, state_location)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    # The stream copies the session's settings as it starts.
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(min(STATE_PARTITIONS, int(partitions))))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def run_period_totals(spark: SparkSession, source_dir: str, checkpoint_dir: str, state_location: str,
                      schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every delivery available now; returns ``(period_id, delivered_at, lines, positive_cost)``."""
    query = start_totals_stream(spark, source_dir, schema, checkpoint_dir, state_location,
                                True, max_files_per_trigger)
    query.awaitTermination()
    state = read_state(spark, state_location)
    if state is None:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return state.select("period_id", "delivered_at", "lines", "positive_cost")
