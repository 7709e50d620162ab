"""The ingest ledger: when each bucket's period was first seen.

The ledger is a small table ``(bucket, period_id, first_seen, state_version)``
with ``first_seen`` kept as RFC 3339 text, as the state file
holds it.  Go's zero time and NULL mean "unknown".  Entries are never
pruned; a merge keeps an existing usable time and fills a missing one.

A ledger location is a folder of committed versions (see
``tables.write_new_version``); a plain Parquet table can serve as the first
version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgauge.functions.periods import usable_ledger_time
from spendgauge.sources.tables import latest_version, path_exists, write_new_version

STATE_VERSION = "1"
LEDGER_SCHEMA = "bucket string, period_id string, first_seen string, state_version string"


def read_ledger(spark: SparkSession, location: str) -> DataFrame:
    """The current ledger at ``location`` (a version folder root or a Parquet table)."""
    current = latest_version(spark, location)
    if current:
        return spark.read.parquet(current)
    if path_exists(spark, location):
        return spark.read.parquet(location)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def rfc3339_text(ts: Column) -> Column:
    """A timestamp as RFC 3339 UTC text with microseconds."""
    return F.concat(F.date_format(F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz")),
                                  "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z"))


def merge_seen(ledger: DataFrame, seen: DataFrame, as_of: Column) -> DataFrame:
    """Merge seen ``(bucket, period_id)`` into the ledger.

    One row per key in either: ``first_seen`` is the ledger's usable time,
    else ``as_of`` for a seen key, else NULL.  No ledger entry is dropped, and
    merging the result again with the same keys changes nothing.
    """
    recorded = (ledger.select("bucket", "period_id", usable_ledger_time("first_seen").alias("_t"))
                .groupBy("bucket", "period_id").agg(F.min("_t").alias("_t")))
    marked = seen.select("bucket", "period_id").distinct().withColumn("_seen", F.lit(True))
    merged = recorded.join(marked, ["bucket", "period_id"], "full")
    return merged.select(
        "bucket", "period_id",
        F.coalesce(F.col("_t"), F.when(F.col("_seen"), as_of)).alias("first_seen"))


def write_ledger(merged: DataFrame, location: str) -> str:
    """Commit ``merged`` (bucket, period_id, first_seen timestamp) as the new ledger version."""
    rows = merged.select("bucket", "period_id",
                         rfc3339_text(F.col("first_seen")).alias("first_seen"),
                         F.lit(STATE_VERSION).alias("state_version"))
    return write_new_version(rows.coalesce(1), location)
