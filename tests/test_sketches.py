"""Sketch-based jobs stay within their stated error against brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from spendgauge.functions.numbers import number
from spendgauge.operators import deliveries
from spendgauge.plans import spend
from spendgauge.sources.tables import CUR_LINE_ITEMS, read_table


def _exact_distinct(spark, tables_dir):
    reports = deliveries.reports(read_table(spark, tables_dir, CUR_LINE_ITEMS))
    rows = (reports.groupBy("period_id", F.col("product_product_name").alias("product"))
            .agg(F.count_distinct("line_item_resource_id").alias("n")).collect())
    return {(r["period_id"], r["product"]): r["n"] for r in rows}


def _check_distinct(spark, tables_dir):
    exact = _exact_distinct(spark, tables_dir)
    got = {(r["period_id"], r["product"]): r["resources"]
           for r in spend.approx_distinct_resources(spark, tables_dir).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        if n < 50:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, key


def test_distinct_resources_within_error(spark, sf001):
    _check_distinct(spark, sf001)


def test_distinct_resources_within_error_on_odd_rows(spark, odd_dir):
    _check_distinct(spark, odd_dir)


def test_cost_quantiles_within_rank_error(spark, sf001):
    reports = deliveries.reports(read_table(spark, sf001, CUR_LINE_ITEMS))
    cost = number("line_item_unblended_cost")
    values: dict = {}
    for r in (reports.where(cost > 0)
              .select(F.col("product_product_name").alias("p"), cost.cast("double").alias("v")).collect()):
        values.setdefault(r["p"], []).append(r["v"])
    result = {r["product"]: r for r in spend.approx_cost_quantiles(spark, sf001).collect()}
    assert result.keys() == values.keys()
    for product, vals in values.items():
        vals.sort()
        n = len(vals)
        row = result[product]
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            got = row[col]
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (product, col)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (product, col)
