"""Who pays for the bill and why it changed: chargeback, coverage gaps and cost drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendgauge.functions.numbers import number
from spendgauge.functions.periods import report_utc_date
from spendgauge.operators import allocation as alloc
from spendgauge.operators import deliveries
from spendgauge.operators.line_items import AMOUNT, COST
from spendgauge.plans.sqlparts import num, reports_cte, row_positive_cost
from spendgauge.sources.tables import ALLOCATION_ROWS, CUR_LINE_ITEMS, read_table

CLUSTER_RESOURCES = "cluster_resources"
IDLE = "__idle__"
UNALLOCATED = "__unallocated__"
MONEY = "decimal(38,10)"


def resource_bills(lines: DataFrame, resources: DataFrame) -> DataFrame:
    """Positive cost of each resource that belongs to a cluster, per period, with its cluster and workload.

    Lines are summed by resource before they meet the inventory, so a resource
    with a large part of all lines is one row in the join.
    """
    cost = number(COST)
    bills = (lines.where((cost > 0) & F.col("line_item_resource_id").isNotNull())
             .groupBy("period_id", F.col("line_item_resource_id").alias("resource_id")).agg(F.sum(cost).cast(MONEY).alias("cost")))
    return bills.join(resources.where("cluster is not null").select("resource_id", "cluster", "workload"), "resource_id")


# --- chargeback -------------------------------------------------------------------

def charge_namespaces(lines: DataFrame, allocation: DataFrame, resources: DataFrame) -> DataFrame:
    """Spread each cluster's bill over its namespaces in proportion to their own allocated cost.

    Idle capacity has no cost of its own here, so all namespaces pay for it.  A
    bill in a cluster without any own cost is kept as ``__unallocated__``.
    """
    bills = resource_bills(lines, resources).groupBy("period_id", "cluster").agg(F.sum("cost").cast("double").alias("bill"))
    busy = allocation.where(F.col("cluster").isNotNull() & ~F.col("name").eqNullSafe(IDLE))
    own = (busy.groupBy("period_id", "cluster", F.coalesce("namespace", F.lit(UNALLOCATED)).alias("namespace"))
           .agg(F.sum(alloc.row_positive_cost()).cast("double").alias("own_cost")).where("own_cost > 0")
           .withColumn("_all", F.sum("own_cost").over(Window.partitionBy("period_id", "cluster"))))
    # Without own cost there is no share, and the bill stays whole.
    billed = F.coalesce(F.col("bill") * F.coalesce(F.col("own_cost") / F.col("_all"), F.lit(1.0)), F.lit(0.0))
    return own.join(bills, ["period_id", "cluster"], "full").select(
        "period_id", "cluster", F.coalesce("namespace", F.lit(UNALLOCATED)).alias("namespace"),
        F.coalesce("own_cost", F.lit(0.0)).alias("own_cost"), billed.alias("billed_cost"))


def namespace_chargeback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each namespace pays of its cluster's cloud bill, per period."""
    return charge_namespaces(deliveries.reports(read_table(spark, tables_dir, CUR_LINE_ITEMS)),
                             deliveries.reports(read_table(spark, tables_dir, ALLOCATION_ROWS)),
                             read_table(spark, tables_dir, CLUSTER_RESOURCES))


_BILLED = f"""lines AS (SELECT r.period_id, r.line_item_resource_id AS resource_id, c.cluster, c.workload, {num(COST)} AS cost
          FROM rep r JOIN cluster_resources c ON c.resource_id = r.line_item_resource_id
          WHERE c.cluster IS NOT NULL AND {num(COST)} > 0)"""

NAMESPACE_CHARGEBACK_SQL = f"""
WITH {reports_cte('cur_line_items')}, {reports_cte('allocation_rows', 'alloc')}, {_BILLED},
bill AS (SELECT period_id, cluster, sum(cost)::DOUBLE AS bill FROM lines GROUP BY ALL),
own AS (SELECT period_id, cluster, coalesce(namespace, '{UNALLOCATED}') AS namespace, sum({row_positive_cost()})::DOUBLE AS own_cost
        FROM alloc WHERE cluster IS NOT NULL AND name IS DISTINCT FROM '{IDLE}' GROUP BY ALL HAVING own_cost > 0),
total AS (SELECT period_id, cluster, sum(own_cost) AS total FROM own GROUP BY ALL)
SELECT own.*, coalesce(bill * own_cost / total, 0) AS billed_cost
FROM own JOIN total USING (period_id, cluster) LEFT JOIN bill USING (period_id, cluster)
UNION ALL
SELECT period_id, cluster, '{UNALLOCATED}', 0, bill FROM bill ANTI JOIN own USING (period_id, cluster)
"""


# --- coverage -----------------------------------------------------------------------

def coverage_gaps(lines: DataFrame, allocation: DataFrame, resources: DataFrame) -> DataFrame:
    """Cost of cluster resources per period and cluster, and the part whose workload no allocation row names."""
    known = (allocation.select("period_id", "cluster", F.col("name").alias("workload")).distinct().withColumn("_known", F.lit(True)))
    bills = resource_bills(lines, resources).join(known, ["period_id", "cluster", "workload"], "left")
    lost = F.col("_known").isNull()
    return bills.groupBy("period_id", "cluster").agg(
        F.sum("cost").cast(MONEY).alias("resource_cost"),
        F.coalesce(F.sum(F.when(lost, F.col("cost"))), F.lit(0)).cast(MONEY).alias("undistributed_cost"),
        F.count_if(lost).alias("undistributed_resources"))


def allocation_coverage_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed cost of cluster resources that the allocation reports do not distribute."""
    return coverage_gaps(deliveries.reports(read_table(spark, tables_dir, CUR_LINE_ITEMS)),
                         deliveries.reports(read_table(spark, tables_dir, ALLOCATION_ROWS)),
                         read_table(spark, tables_dir, CLUSTER_RESOURCES))


ALLOCATION_COVERAGE_GAP_SQL = f"""
WITH {reports_cte('cur_line_items')}, {reports_cte('allocation_rows', 'alloc')}, {_BILLED},
marked AS (SELECT *, EXISTS (SELECT 1 FROM alloc a WHERE a.period_id = lines.period_id AND a.cluster = lines.cluster
                             AND a.name = lines.workload) AS known FROM lines)
SELECT period_id, cluster, CAST(sum(cost) AS DECIMAL(38,10)) AS resource_cost,
       CAST(coalesce(sum(cost) FILTER (WHERE NOT known), 0) AS DECIMAL(38,10)) AS undistributed_cost,
       count(DISTINCT resource_id) FILTER (WHERE NOT known) AS undistributed_resources
FROM marked GROUP BY period_id, cluster
"""


# --- orphans --------------------------------------------------------------------------

def find_orphans(lines: DataFrame, allocation: DataFrame, resources: DataFrame) -> DataFrame:
    """Resources billed after the last period in which their workload ran, and the cost since.

    Only periods in which the cluster reported at all count, so a cluster that
    stopped reporting does not make its resources orphans.
    """
    seen = allocation.where("cluster is not null").select("period_id", "cluster", F.col("name").alias("workload")).distinct()
    last = seen.where("workload is not null").groupBy("cluster", "workload").agg(F.max("period_id").alias("last_seen"))
    return (resource_bills(lines, resources).join(last, ["cluster", "workload"]).where("period_id > last_seen")
            .join(seen.select("period_id", "cluster").distinct(), ["period_id", "cluster"], "left_semi")
            .groupBy("resource_id", "cluster", "workload", "last_seen")
            .agg(F.max("period_id").alias("last_billed"), F.sum("cost").cast(MONEY).alias("orphaned_cost")))


def orphaned_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster resources still billed although the workload they serve is gone."""
    return find_orphans(deliveries.reports(read_table(spark, tables_dir, CUR_LINE_ITEMS)),
                        deliveries.reports(read_table(spark, tables_dir, ALLOCATION_ROWS)),
                        read_table(spark, tables_dir, CLUSTER_RESOURCES))


ORPHANED_RESOURCES_SQL = f"""
WITH {reports_cte('cur_line_items')}, {reports_cte('allocation_rows', 'alloc')}, {_BILLED},
last AS (SELECT cluster, name AS workload, max(period_id) AS last_seen FROM alloc GROUP BY ALL)
SELECT resource_id, cluster, workload, last_seen, max(period_id) AS last_billed, sum(cost) AS orphaned_cost
FROM lines JOIN last USING (cluster, workload)
WHERE period_id > last_seen AND (period_id, cluster) IN (SELECT (period_id, cluster) FROM alloc)
GROUP BY ALL
"""


# --- drivers of change ------------------------------------------------------------------

SERVICE = {"product_code": "line_item_product_code", "usage_type": "line_item_usage_type", "unit": "pricing_unit",
           "currency": "line_item_currency_code"}


def change_drivers(lines: DataFrame) -> DataFrame:
    """Each service's cost in a month against the month before, split into what changed it.

    More or less usage counts at the old rate, the rest of the change of a
    service that ran in both months is its rate, and a service that ran in one
    of them started or stopped.  The effects add up to the change.
    """
    cost, amount = number(COST), number(AMOUNT)
    monthly = (lines.where((cost > 0) & (amount > 0))
               .groupBy(F.trunc(report_utc_date("line_item_usage_start_date"), "month").alias("month"),
                        *[F.col(source).alias(name) for name, source in SERVICE.items()])
               .agg(F.sum(cost).cast("double").alias("c"), F.sum(amount).cast("double").alias("q")).where("month is not null"))
    # Each sum counts for its own month and, as the previous one, for the next.
    sides = monthly.select(*SERVICE, F.inline(F.array(
        F.struct(F.col("month"), F.col("c").alias("c1"), F.col("q").alias("q1"), F.lit(None).cast("double").alias("c0"), F.lit(None).cast("double").alias("q0")),
        F.struct(F.add_months("month", 1).alias("month"), F.lit(None).cast("double").alias("c1"), F.lit(None).cast("double").alias("q1"),
                 F.col("c").alias("c0"), F.col("q").alias("q0")))))
    both = sides.groupBy("month", *SERVICE).agg(*[F.max(c).alias(c) for c in ("c0", "q0", "c1", "q1")])
    months = monthly.select("month").distinct()
    compared = months.join(months.select(F.add_months("month", 1).alias("month")), "month", "left_semi")
    before, now = F.coalesce("c0", F.lit(0.0)), F.coalesce("c1", F.lit(0.0))
    lasting = F.col("c0").isNotNull() & F.col("c1").isNotNull()
    return both.join(compared, "month").select(
        "month", *SERVICE, before.alias("previous_cost"), now.alias("cost"),
        F.when(lasting, (F.col("q1") - F.col("q0")) * F.col("c0") / F.col("q0")).otherwise(0.0).alias("usage_effect"),
        F.when(lasting, F.col("c1") - F.col("q1") * F.col("c0") / F.col("q0")).otherwise(0.0).alias("rate_effect"),
        F.when(lasting, 0.0).otherwise(now - before).alias("start_stop_effect"))


def cost_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month changes of the bill by service: usage, rates, and services started or stopped."""
    return change_drivers(deliveries.reports(read_table(spark, tables_dir, CUR_LINE_ITEMS)))


_SAME = " AND ".join(f"a.{name} IS NOT DISTINCT FROM b.{name}" for name in SERVICE)
_EITHER = ", ".join(f"coalesce(a.{name}, b.{name}) AS {name}" for name in SERVICE)

COST_CHANGE_DRIVERS_SQL = f"""
WITH {reports_cte('cur_line_items')},
m AS (SELECT date_trunc('month', try_strptime(line_item_usage_start_date, '%Y-%m-%dT%H:%M:%SZ'))::DATE AS month,
             {", ".join(f"{source} AS {name}" for name, source in SERVICE.items())},
             sum({num(COST)})::DOUBLE AS c, sum({num(AMOUNT)})::DOUBLE AS q
      FROM rep WHERE {num(COST)} > 0 AND {num(AMOUNT)} > 0
        AND try_strptime(line_item_usage_start_date, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL GROUP BY ALL),
pairs AS (SELECT DISTINCT month FROM m WHERE (month - INTERVAL 1 MONTH)::DATE IN (SELECT month FROM m)),
a AS (SELECT p.month, m.* EXCLUDE (month) FROM pairs p JOIN m ON m.month = p.month),
b AS (SELECT p.month, m.* EXCLUDE (month) FROM pairs p JOIN m ON m.month = (p.month - INTERVAL 1 MONTH)::DATE)
SELECT coalesce(a.month, b.month) AS month, {_EITHER}, coalesce(b.c, 0) AS previous_cost, coalesce(a.c, 0) AS cost,
       coalesce((a.q - b.q) * b.c / b.q, 0) AS usage_effect, coalesce(a.c - a.q * b.c / b.q, 0) AS rate_effect,
       CASE WHEN a.c IS NULL THEN -b.c WHEN b.c IS NULL THEN a.c ELSE 0 END AS start_stop_effect
FROM a FULL JOIN b ON a.month = b.month AND {_SAME}
"""
