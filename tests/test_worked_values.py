"""Jobs on a few made-up rows whose results were worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendgauge.functions.numbers import number
from spendgauge.operators.samples import to_samples
from spendgauge.plans import allocation, quality, spend
from spendgauge.plans.packs import run_queries
from spendgauge.plans.planning import forecast_workloads, plan_utilization
from spendgauge.sources.tables import latest_version, write_new_version

PERIOD = "20260901000000-20260902000000"
NOON = dt.datetime(2026, 9, 2, 12)


def write_table(spark, folder, name, rows):
    columns = sorted({c for row in rows for c in row})
    schema = ", ".join(f"`{c}` {'timestamp' if c == 'delivered_at' else 'string'}" for c in columns)
    spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_large_costs_keep_their_weight(spark, tmp_path):
    row = {"period_id": PERIOD, "delivered_at": NOON, "name": "api", "cpuEfficiency": "0.5", "ramCost": None, "ramEfficiency": None}
    folder = write_table(spark, tmp_path, "allocation_rows", [row | {"cpuCost": "2e10"}, row | {"cpuCost": "10"}])
    assert allocation.cost_weighted_efficiency(spark, folder).first()["cpu_efficiency"] == pytest.approx(0.5)
    assert allocation.workload_waste(spark, folder).first()["cpu_waste"] == pytest.approx(1e10 + 5)


def test_large_amounts_can_mismatch(spark):
    rows = spark.createDataFrame([("2e14", "1", "5"), ("2e14", "1", "2e14"), ("2", "3", "6"), ("2", "3", "7"), ("x", "3", "7")],
                                 "line_item_usage_amount string, line_item_unblended_rate string, line_item_unblended_cost string")
    assert [r[0] for r in rows.select(quality.rate_mismatch()).collect()] == [True, False, False, True, None]


def test_forecast_starts_after_the_last_day_even_if_unreadable(spark, tmp_path):
    rows = [{"period_id": PERIOD, "delivered_at": NOON, "product_product_name": "p", "line_item_unblended_cost": str(d),
             "line_item_usage_start_date": f"2026-09-{d:02}T01:00:00Z"} for d in range(1, 16)]
    rows.append(rows[0] | {"line_item_unblended_cost": "abc", "line_item_usage_start_date": "2026-09-20T01:00:00Z"})
    found = spend.spend_forecast(spark, write_table(spark, tmp_path, "cur_line_items", rows)).orderBy("day").collect()
    assert found[0]["day"] == dt.date(2026, 9, 21) and len(found) == 7
    assert found[0]["forecast"] == pytest.approx(21)


def test_only_plain_numbers_are_read(spark):
    texts = [" 1.5 ", "1E2", "\t1", "1\n", "１２", "5d", "-.5", "", None, "NaN", "+3"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(number("t"))
    expected = ["1.5", "100", None, None, None, None, "-0.5", None, None, None, "3"]
    assert [r[0] for r in rows.collect()] == [None if e is None else Decimal(e) for e in expected]


def test_text_with_a_type_suffix_is_no_metric(spark):
    samples, rejects = to_samples(spark.createDataFrame([("a", "5d"), ("b", "5")], "team string, metric_cost string"))
    assert [r["value"] for r in samples.collect()] == [5.0] and rejects.count() == 1


def test_failing_query_without_metrics_ends_the_run(spark):
    with pytest.raises(Exception, match="made up"):
        run_queries(spark, [("labels.sql", "select raise_error('made up') as team")])


def test_a_failed_version_does_not_block_the_next(spark, tmp_path):
    root = str(tmp_path / "ledger")
    write_new_version(spark.range(1), root)
    failing = spark.range(3).select(F.when(F.col("id") < 2, F.col("id")).otherwise(F.raise_error(F.lit("made up")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="made up"):
        write_new_version(failing, root)
    (tmp_path / "ledger" / "v-0000000002").mkdir(exist_ok=True)
    assert spark.read.parquet(latest_version(spark, root)).count() == 1
    write_new_version(spark.range(5), root)
    assert spark.read.parquet(latest_version(spark, root)).count() == 5


def test_savings_plans_count_for_their_owner(spark):
    line = ("P", "SavingsPlanCoveredUsage")
    reports = spark.createDataFrame([(*line, "a"), (*line, "a"), (*line, "b"), (*line, "gone"), ("P", "Usage", "c")],
                                    "period_id string, line_item_line_item_type string, identity_line_item_id string")
    usage = spark.createDataFrame([("a", "s1", "2"), ("b", "s2", "1.5"), ("c", "s1", "9")],
                                  "line_item_id string, savings_plan_id string, effective_cost string")
    fees = spark.createDataFrame([("P", "s1", "x", "10"), ("P", "s2", "x", "abc"), ("P", "s3", "y", "0"), ("Q", "s1", "x", "3")],
                                 "period_id string, savings_plan_id string, account_id string, recurring_fee string")
    found = {(r["period_id"], r["account_id"]): tuple(r)[2:] for r in plan_utilization(reports, usage, fees).collect()}
    assert found == {("P", "x"): (Decimal(10), Decimal("5.5"), Decimal("4.5"), 0.55),
                     ("P", "y"): (Decimal(0), Decimal(0), Decimal(0), None), ("Q", "x"): (Decimal(3), Decimal(0), Decimal(3), 0.0)}


def test_workload_forecast_follows_a_straight_line(spark):
    rows = []
    for d in range(1, 16):
        # Cost per day is 2 + t at the midpoint t = d - 0.5.
        rows.append((f"202609{d:02}000000-202609{d + 1:02}000000", "api", str(1.5 + d), "-4", None))
    rows += [("20260901000000-20260901000000", "api", "99", None, None), (rows[0][0], "rare", "1", None, None)]
    reports = spark.createDataFrame(rows, "period_id string, name string, cpuCost string, ramCost string, pvCost string")
    reports = reports.withColumns({c: F.lit(None).cast("string") for c in ("networkCost", "loadBalancerCost")})
    found = forecast_workloads(reports).orderBy("day").collect()
    assert [r["day"] for r in found] == [dt.date(2026, 9, 17 + i) for i in range(7)]
    assert found[0]["slope"] == pytest.approx(1) and found[0]["forecast"] == pytest.approx(2 + 16.5)
