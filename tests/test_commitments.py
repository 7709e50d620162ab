"""Amortized cost, commitments and orphaned resources on hand-worked rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from spendgauge.plans import chargeback, commitments

LINES = ("period_id string, identity_line_item_id string, line_item_line_item_type string, line_item_usage_account_id string, "
         "line_item_product_code string, line_item_usage_start_date string, line_item_unblended_cost string")


def test_unused_fees_stay_with_the_owner_of_the_plan(spark):
    lines = spark.createDataFrame([
        ("p", "1", "Usage", "a", "vm", None, "5"), ("p", "2", "SavingsPlanCoveredUsage", "a", "vm", None, "10"),
        ("p", "2", "SavingsPlanCoveredUsage", "a", "vm", None, "10"), ("p", "3", "SavingsPlanNegation", "a", "vm", None, "-20"),
        ("p", "4", "SavingsPlanCoveredUsage", "b", "vm", None, "3"), ("p", "5", None, "b", "vm", None, "junk")], LINES)
    usage = spark.createDataFrame([("2", "s1", "4")], "line_item_id string, savings_plan_id string, effective_cost string")
    fees = spark.createDataFrame([("s1", "p", "o", "10"), ("s2", "p", "o", "1"), ("s1", "q", "o", None)],
                                 "savings_plan_id string, period_id string, account_id string, recurring_fee string")
    found = {tuple(r)[:3]: tuple(map(float, tuple(r)[3:])) for r in commitments.amortize(lines, usage, fees).collect()}
    assert found == {("p", "a", "vm"): (5.0, 13.0), ("p", "b", "vm"): (3.0, 0.0), ("p", "o", None): (11.0, 3.0), ("q", "o", None): (0.0, 0.0)}


def test_commitment_covers_hours_while_it_pays_off(spark):
    usage_lines = [("p", "u", "Usage", "a", "vm", f"2026-09-01T0{hour}:30:00Z", cost) for hour, cost in enumerate(["2", "4", "4", "10"])]
    lines = spark.createDataFrame([*usage_lines, ("p", "c", "SavingsPlanCoveredUsage", "a", "vm", None, "10"),
                                   ("p", "x", "Usage", "a", "disk", "2026-09-01T00:00:00Z", "9")], LINES)
    usage = spark.createDataFrame([("c", "s", "5")], "line_item_id string, savings_plan_id string, effective_cost string")
    # At half the price, covering 4 an hour costs 2 x 4 hours, and 6 stay uncovered.  Nothing tells the price of disks.
    assert [tuple(r) for r in commitments.plan_commitments(lines, usage).collect()] == [("vm", 0.5, 2.0, 20.0, 14.0)]


def test_resources_outlive_their_workload(spark):
    lines = spark.createDataFrame([("p1", "r", "1"), ("p2", "r", "2"), ("p2", "r", "2"), ("p3", "r", "4"), ("p2", "s", "8")],
                                  "period_id string, line_item_resource_id string, line_item_unblended_cost string")
    allocation = spark.createDataFrame([("p1", "c", "web"), ("p2", "c", "db"), ("p2", "c", None)], "period_id string, cluster string, name string")
    resources = spark.createDataFrame([("r", "c", "web"), ("s", "c", "db")], "resource_id string, cluster string, workload string")
    # The cluster sent no report for the third period, so nothing is known about it.
    found = chargeback.find_orphans(lines, allocation, resources).withColumn("orphaned_cost", F.col("orphaned_cost").cast("int"))
    assert [tuple(r) for r in found.select("resource_id", "last_seen", "last_billed", "orphaned_cost").collect()] == [("r", "p1", "p2", 4)]
