"""Chargeback, coverage, change drivers, churn and metric text on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendgauge.operators.allocation import COST_COLUMNS
from spendgauge.operators.samples import numeric_value
from spendgauge.plans import chargeback, workloads

RESOURCES = [("r1", "c1", "web"), ("r2", "c1", None), ("r3", "c2", "db"), ("r4", None, "web"), ("r5", "c3", "gone")]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "period_id string, line_item_resource_id string, line_item_unblended_cost string")


def _allocation(spark, rows):
    base = spark.createDataFrame(rows, "period_id string, cluster string, namespace string, name string, cpuCost string")
    return base.withColumns({c: F.lit(None).cast("string") for c in COST_COLUMNS if c != "cpuCost"})


@pytest.fixture(scope="module")
def bill(spark):
    lines = _lines(spark, [("p", "r1", "6"), ("p", "r1", "6"), ("p", "r2", "3"), ("p", "r2", "-1"), ("p", "r3", "4"), ("p", "r4", "9"),
                           ("p", "r5", "2"), ("p", None, "7"), ("q", "r1", "junk")])
    allocation = _allocation(spark, [("p", "c1", "a", "web", "1"), ("p", "c1", "a", "web", "1"), ("p", "c1", None, "job", "1"),
                                     ("p", "c1", "a", "__idle__", "50"), ("p", "c2", "b", "db", "0"), ("q", "c1", "a", "web", "2")])
    return lines, allocation, spark.createDataFrame(RESOURCES, "resource_id string, cluster string, workload string")


def test_namespaces_pay_for_idle_capacity(bill):
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in chargeback.charge_namespaces(*bill).collect()}
    assert rows == {("p", "c1", "a"): (2.0, 10.0), ("p", "c1", "__unallocated__"): (1.0, 5.0), ("p", "c2", "__unallocated__"): (0.0, 4.0),
                    ("p", "c3", "__unallocated__"): (0.0, 2.0), ("q", "c1", "a"): (2.0, 0.0)}


def test_coverage_counts_a_line_once_however_many_rows_match(bill):
    rows = {r["cluster"]: tuple(map(float, tuple(r)[2:])) for r in chargeback.coverage_gaps(*bill).collect()}
    assert rows == {"c1": (15.0, 3.0, 1.0), "c2": (4.0, 0.0, 0.0), "c3": (2.0, 2.0, 1.0)}


def test_change_drivers_add_up_to_the_change(spark):
    rows = [("2026-09-30T23:00:00Z", "vm", "10", "2"), ("2026-10-01T00:00:00Z", "vm", "30", "4"), ("2026-09-02T00:00:00Z", "old", "5", "1"),
            ("2026-10-03T00:00:00Z", "new", "7", "1"), ("2026-10-03T00:00:00Z", "new", "7", "0"), ("bad", "vm", "1", "1"),
            ("2026-12-01T00:00:00Z", "vm", "1", "1")]
    lines = spark.createDataFrame(rows, "line_item_usage_start_date string, line_item_product_code string, line_item_unblended_cost string, "
                                        "line_item_usage_amount string").withColumns(
        {c: F.lit(None).cast("string") for c in ("line_item_usage_type", "pricing_unit", "line_item_currency_code")})
    found = {r["product_code"]: tuple(r)[5:] for r in chargeback.change_drivers(lines).collect()}
    # The machine doubled its use at 5 each; its rate rose from 5 to 7.5.  December has no month before it.
    assert found == {"vm": (10.0, 30.0, 10.0, 10.0, 0.0), "old": (5.0, 0.0, 0.0, 0.0, -5.0), "new": (0.0, 7.0, 0.0, 0.0, 7.0)}


def test_churn_with_a_rewritten_and_a_late_report(spark):
    at = lambda hour: dt.datetime(2026, 9, 9, hour)
    rows = [("p2", at(1), "a", "1"), ("p2", at(1), "b", "2"), ("p3", at(2), "a", "1"), ("p3", at(2), "c", "3"), ("p2", at(3), "a", "9"),
            ("p1", at(4), "z", "1"), ("p4", at(5), "a", "5"), ("p4", at(5), "c", "3"), ("p4", at(5), None, "3")]
    raw = spark.createDataFrame(rows, "period_id string, delivered_at timestamp, name string, cpuCost string").withColumns(
        {c: F.lit(None).cast("string") for c in COST_COLUMNS if c != "cpuCost"})
    assert sorted(map(tuple, workloads.count_churn(raw).collect())) == [
        (1, "p2", "p2", 2, 0, 0, 0), (2, "p3", "p3", 1, 0, 1, 1), (3, "p1", "p3", 0, 0, 2, 0), (4, "p4", "p4", 0, 1, 1, 0)]


def test_metric_text_must_be_a_decimal_number(spark):
    texts = {"1.5": 1.5, " 2e3 ": 2000.0, "0x1p3": None, "5d": None, "1,5": None, "": None, "-Infinity": float("-inf")}
    df = spark.createDataFrame([(t,) for t in texts], "metric_x string")
    assert {r[0]: r[1] for r in df.select("metric_x", numeric_value(df, "metric_x")).collect()} == texts
