"""Properties: equivalent plans agree, costs are conserved, reruns change nothing."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import functions as F

from spendgauge.functions.numbers import NUMBER_TYPE, number
from spendgauge.operators import allocation as alloc
from spendgauge.operators import deliveries
from spendgauge.plans import allocation as alloc_jobs
from spendgauge.plans import ingest
from spendgauge.sources.tables import ALLOCATION_ROWS, partition_values, read_table


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_inline_unpivot_equals_five_way_union(spark, sf001):
    report = deliveries.current_report(read_table(spark, sf001, ALLOCATION_ROWS))
    keep = ["name", "operation", "type", "start", "end"]
    branches = []
    for usage, amount, cost in alloc.ALLOCATION_COMPONENTS:
        branches.append(report.select(
            *keep, F.lit(usage).alias("usage_type"),
            (number(amount) if amount else F.lit(0).cast(NUMBER_TYPE)).alias("amount"),
            number(cost).alias("cost")))
    union = reduce(lambda a, b: a.unionByName(b), branches)
    assert _sorted_rows(alloc.unpivot_components(report)) == _sorted_rows(union)


def test_published_plus_rejected_equals_positive_cost(spark, odd_dir):
    rows = alloc_jobs.rejected_cost_reconciliation(spark, odd_dir).collect()
    assert rows and all(r["balanced"] for r in rows)


def test_rollup_does_not_depend_on_partitioning(spark, sf001):
    raw = read_table(spark, sf001, ALLOCATION_ROWS)
    one = alloc.rollup(deliveries.reports(raw.coalesce(1)), by=["period_id"])
    many = alloc.rollup(deliveries.reports(raw.repartition(13, "name")), by=["period_id"])
    assert _sorted_rows(one) == _sorted_rows(many)


def test_backfill_twice_writes_nothing_new(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, ALLOCATION_ROWS)
    table = str(tmp_path / "reports")
    first = ingest.backfill(raw, table)
    before = _sorted_rows(spark.read.parquet(table))
    second = ingest.backfill(raw, table)
    assert first and second == []
    assert _sorted_rows(spark.read.parquet(table)) == before
    assert sorted(partition_values(spark, table, "period_id")) == sorted(first)


def test_report_selection_keeps_first_delivery_only(spark, odd_dir):
    raw = read_table(spark, odd_dir, ALLOCATION_ROWS)
    firsts = raw.groupBy("period_id").agg(F.min("delivered_at").alias("first"))
    picked = deliveries.reports(raw).join(firsts, "period_id")
    assert picked.where(F.col("delivered_at") != F.col("first")).count() == 0
    expected = raw.join(firsts, (raw["period_id"] == firsts["period_id"])
                        & (raw["delivered_at"] == firsts["first"])).count()
    assert picked.count() == expected


def test_many_deliveries_use_a_semi_join(spark, sf0001):
    raw = read_table(spark, sf0001, ALLOCATION_ROWS)
    keys = deliveries.first_deliveries(raw)
    many = keys * 3  # beyond the pushed-down filter size, same deliveries repeated
    assert len(many) > deliveries.MAX_FILTER_KEYS
    assert deliveries.rows_of(raw, many).count() == deliveries.rows_of(raw, keys).count()


def test_history_keeps_numeric_looking_period_ids_as_text(spark, tmp_path):
    # Made-up report rows whose period id looks like a number.
    rows = [("0042", None, "S", "E", "w", "c", "n", "run", "pod", "0.5", "1", "0.5", "2", "0", "0", None)]
    schema = ("period_id string, delivered_at timestamp, start string, end string, name string, cluster string, "
              "namespace string, operation string, type string, cpuEfficiency string, cpuCost string, "
              "ramEfficiency string, ramCost string, networkCost string, loadBalancerCost string, pvCost string")
    warehouse = tmp_path / "warehouse"
    spark.createDataFrame(rows, schema).withColumn("delivered_at", F.current_timestamp()) \
        .write.parquet(str(warehouse / "allocation_rows.parquet"))
    history = alloc_jobs.allocation_rollup_history(spark, str(warehouse), output_dir=str(tmp_path / "out"))
    assert dict(history.dtypes)["report_period"] == "string"
    assert {r["report_period"] for r in history.collect()} == {"0042"}
