"""Plan shape: one scan per report, pushed filters, pruned columns, no Python in the hot path."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from spendgauge.plans import allocation, line_items, quality, spend, workloads

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_component_unpivot_scans_the_report_once(spark, sf0001):
    plan = _plan(allocation.cost_component_unpivot(spark, sf0001))
    assert plan.count("FileScan parquet") == 1
    assert "Generate inline" in plan


def test_current_report_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(allocation.allocation_rollup(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "EqualTo(period_id," in scan and "EqualTo(delivered_at," in scan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(allocation.allocation_rollup(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read_schema = scan.split("ReadSchema:")[1]
    assert "cluster" not in read_schema and "namespace" not in read_schema
    assert "cpuCost" in read_schema


@pytest.mark.parametrize("job", [
    allocation.allocation_rollup, allocation.namespace_cost_rollup, line_items.line_item_rollup,
    line_items.label_projection, workloads.workload_cost_trend, spend.resource_lifespan,
    spend.cost_anomaly_flags, spend.approx_cost_quantiles, quality.unit_rate_check,
    quality.duplicate_line_items,
], ids=lambda f: f.__name__)
def test_no_python_in_the_plan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_rollup_aggregates_partially_before_the_shuffle(spark, sf0001):
    df = line_items.line_item_rollup(spark, sf0001)
    df.collect()
    plan = _plan(df)
    assert "partial_sum" in plan


def test_each_alias_view_reads_one_delivery(spark, sf0001):
    from spendgauge.plans.periods import register_recency_views
    from spendgauge.sources.tables import ALLOCATION_ROWS, read_table

    views = register_recency_views(read_table(spark, sf0001, ALLOCATION_ROWS))
    assert views[0][0] == "report-current.csv" and views[1][0] == "report-1.csv"
    for alias, period_id in views[:3]:
        plan = _plan(spark.table(f"`{alias}`"))
        scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
        assert f"EqualTo(period_id,{period_id})" in scan
        assert "period_id" not in spark.table(f"`{alias}`").columns


def test_series_are_counted_without_keeping_their_label_sets(spark, tmp_path):
    columns = "period_id delivered_at start end name operation type cpuEfficiency cpuCost ramEfficiency ramCost networkCost loadBalancerCost pvCost".split()
    rows = [("p", "d", "S", "E", name, "run", "pod", "1", "2", "1", "0", network, "0", "0")
            for name, network in (('a"', "3"), ('a\\"', "0"), ('a"', "3"), ("b", "0"), (None, "1"))]
    spark.createDataFrame(rows, columns).withColumn("delivered_at", F.lit(0).cast("timestamp")).write.parquet(str(tmp_path / "allocation_rows.parquet"))
    found = allocation.series_cardinality(spark, str(tmp_path))
    assert {(r["series"], r["distinct_values"]) for r in found.where("label_name = 'product'").collect()} == {(4, 3)}
    assert not re.search(r"keys=\[metric#\d+, labels#", found._jdf.queryExecution().executedPlan().toString())
