"""Workload cost-allocation reports: components, rollups and workload costs.

An allocation report has one wide row per workload and period with five cost
components.  The rollup turns every row into one (usage type,
amount, cost) row per component, keeps positive costs, and sums by nine
labels.  Here the five components are produced by one ``inline`` over an
array of structs, so the report is scanned once rather than once per
component, and constant and copied labels are added after the aggregation
so the shuffle carries only the distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgauge.functions.numbers import NUMBER_TYPE, number
from spendgauge.functions.periods import period_label

# The five cost components of an allocation row, in report order:
# (usage_type label, amount column or None for a fixed 0, cost column).
ALLOCATION_COMPONENTS = [
    ("cpu", "cpuEfficiency", "cpuCost"),
    ("ram", "ramEfficiency", "ramCost"),
    ("network", None, "networkCost"),
    ("load_balancer", None, "loadBalancerCost"),
    ("pv", None, "pvCost"),
]

COST_COLUMNS = [cost for _, _, cost in ALLOCATION_COMPONENTS]

# Constant labels of the allocation rollup.
USAGE_UNIT_LABEL = "0"
CURRENCY_LABEL = "USD"

ROLLUP_COLUMNS = ["period", "resourceId", "product", "operation", "item_type",
                  "item_description", "usage_type", "usage_unit", "metric_amount",
                  "metric_cost", "currency"]
LABEL_COLUMNS = [c for c in ROLLUP_COLUMNS if not c.startswith("metric_")]


def component_array() -> Column:
    zero = F.lit(0).cast(NUMBER_TYPE)
    return F.array(*[
        F.struct(F.lit(usage).alias("usage_type"),
                 (number(amount) if amount else zero).alias("amount"),
                 number(cost).alias("cost"))
        for usage, amount, cost in ALLOCATION_COMPONENTS
    ])


def unpivot_components(report: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Five rows per allocation row: ``keep`` columns, usage_type, amount and cost.

    Nothing is filtered; NULL numbers stay NULL.
    """
    keep = keep if keep is not None else ["name", "operation", "type", "start", "end"]
    return report.select(*keep, F.inline(component_array()))


def positive_components(report: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Components whose own cost is above zero (each filtered on its own cost)."""
    return unpivot_components(report, keep).where(F.col("cost") > 0)


def rollup(report: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The allocation rollup, optionally per extra key columns ``by``.

    One row per distinct label combination (NULL being a value), summing
    amounts (efficiencies are summed, not averaged) and costs.  Repeats count
    again.
    """
    by = list(by or [])
    comps = positive_components(report, by + ["name", "operation", "type", "start", "end"])
    grouped = (comps
               .withColumn("period", period_label("start", "end"))
               .groupBy(*by, "period", "name", "operation", "type", "usage_type")
               .agg(F.sum("amount").alias("metric_amount"), F.sum("cost").alias("metric_cost")))
    return grouped.select(
        *by,
        "period",
        F.col("name").alias("resourceId"),
        F.col("name").alias("product"),
        "operation",
        F.col("type").alias("item_type"),
        F.col("name").alias("item_description"),
        "usage_type",
        F.lit(USAGE_UNIT_LABEL).alias("usage_unit"),
        "metric_amount",
        "metric_cost",
        F.lit(CURRENCY_LABEL).alias("currency"),
    )


def row_positive_cost(prefix: str = "") -> Column:
    """Sum of a row's five costs, each counted only when above zero (0 when none)."""
    total = None
    for cost in COST_COLUMNS:
        n = number(F.col(prefix + cost))
        part = F.when(n > 0, n).otherwise(F.lit(0).cast(NUMBER_TYPE))
        total = part if total is None else total + part
    return total


def workload_costs(report: DataFrame, by: list[str] | None = None, records: bool = False) -> DataFrame:
    """Per non-NULL workload name (and ``by`` keys): the positive cost of its rows.

    A workload with no positive cost gets 0.  The sum is exact (decimal) and
    is returned as ``cost`` decimal(38,10), with the number of rows as
    ``records`` if asked for.
    """
    by = list(by or [])
    return (report.where(F.col("name").isNotNull())
            .select(*by, "name", row_positive_cost().alias("_c"))
            .groupBy(*by, "name")
            .agg(F.sum("_c").alias("cost"), *([F.count("*").alias("records")] if records else [])))
