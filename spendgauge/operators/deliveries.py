"""Selecting reports out of a table of deliveries.

Report tables keep every delivered row together with its ``period_id`` and
``delivered_at``.  A period may be delivered more than once; the *report* of a
period is the rows of its earliest delivery, because a cached report is never
fetched again.

The set of deliveries is metadata: one entry per (period, delivery time),
tens to thousands of entries however large the reports are.  It is computed
with a partial aggregate over two columns, brought to the driver, and turned
into a filter.  For a few deliveries (the current report, the previous one)
the filter is a disjunction of equalities that Parquet pushes down to row
groups and that prunes partitions of period-partitioned tables; beyond that
it is a broadcast hash semi-join whose size is the counted number of
deliveries, and past the broadcast bound a shuffled semi-join.
"""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At most this many (period, delivery) pairs become a pushed-down OR filter;
# more become a hash semi-join, which costs one lookup per row.
MAX_FILTER_KEYS = 16
# Up to so many pairs go to every task, so that the rows need not be shuffled to meet them.
MAX_BROADCAST_KEYS = 100_000


@dataclass(frozen=True)
class Delivery:
    period_id: str
    delivered_micros: int

    @property
    def delivered_at(self) -> Column:
        return F.timestamp_micros(F.lit(self.delivered_micros))


def delivery_catalogue(raw: DataFrame) -> DataFrame:
    """One row per (period_id, delivered_at) with its row count."""
    return raw.groupBy("period_id", "delivered_at").agg(F.count(F.lit(1)).alias("rows"))


def first_deliveries(raw: DataFrame) -> list[Delivery]:
    """The earliest delivery of every period, newest period first (collected metadata)."""
    rows = (raw.groupBy("period_id")
            .agg(F.unix_micros(F.min("delivered_at")).alias("micros"))
            .collect())
    out = [Delivery(r["period_id"], r["micros"]) for r in rows if r["period_id"] is not None]
    out.sort(key=lambda d: d.period_id, reverse=True)
    return out


def newest_first_deliveries(raw: DataFrame, count: int) -> list[Delivery]:
    """The earliest delivery of the ``count`` greatest period ids, newest first.

    A top-k over the per-period aggregate: only ``count`` rows reach the driver.
    """
    rows = (raw.where(F.col("period_id").isNotNull())
            .groupBy("period_id")
            .agg(F.unix_micros(F.min("delivered_at")).alias("micros"))
            .orderBy(F.col("period_id").desc())
            .limit(count)
            .collect())
    return [Delivery(r["period_id"], r["micros"]) for r in rows]


def _keys_filter(keys: list[Delivery]) -> Column:
    cond = F.lit(False)
    for key in keys:
        cond = cond | ((F.col("period_id") == F.lit(key.period_id))
                       & (F.col("delivered_at") == key.delivered_at))
    return cond


def rows_of(raw: DataFrame, keys: list[Delivery]) -> DataFrame:
    """Rows of ``raw`` that belong to one of the given deliveries."""
    if len(keys) <= MAX_FILTER_KEYS:
        return raw.where(_keys_filter(keys))
    spark = raw.sparkSession
    key_df = spark.createDataFrame(
        [(k.period_id, k.delivered_micros) for k in keys],
        "period_id string, micros long",
    ).select("period_id", F.timestamp_micros("micros").alias("delivered_at"))
    if len(keys) <= MAX_BROADCAST_KEYS:
        key_df = F.broadcast(key_df)
    return raw.join(key_df, ["period_id", "delivered_at"], "left_semi")


def reports(raw: DataFrame) -> DataFrame:
    """Every period's report: the rows of its earliest delivery, repeats kept."""
    return rows_of(raw, first_deliveries(raw))


def current_report(raw: DataFrame, rank: int = 0) -> DataFrame:
    """The report of the ``rank``-th greatest period (0 is the current one).

    Empty when the table has fewer periods.
    """
    keys = newest_first_deliveries(raw, rank + 1)
    if len(keys) <= rank:
        return raw.where(F.lit(False))
    return rows_of(raw, [keys[rank]])
