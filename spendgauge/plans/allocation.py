"""Allocation report jobs: components, rollups, exports and cost breakdowns.

Every job reads ``allocation_rows`` from a warehouse folder: one row per
delivered CSV row, tagged with ``period_id`` and ``delivered_at``, measures
kept as delivered text.  A period's report is the rows of its earliest
delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgauge.functions.labels import labels_text
from spendgauge.functions.numbers import number
from spendgauge.operators import allocation as alloc
from spendgauge.operators import deliveries
from spendgauge.operators.exports import ExportPaths, export_rollup
from spendgauge.operators.samples import DEFAULT_PREFIX, classify_rows, to_samples
from spendgauge.plans.sqlparts import components_cte, current_report_cte, num, reports_cte, row_positive_cost
from spendgauge.session import work_dir
from spendgauge.sources.tables import ALLOCATION_ROWS, read_table, write_partitioned

# Files per report period when a rollup history is written; the rollup is
# aggregated, so a few files per period hold it.
ROLLUP_FILES_PER_PERIOD = 4


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ALLOCATION_ROWS)


# --- components ------------------------------------------------------------

def cost_component_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current report, one row per row and cost component, before any filter."""
    report = deliveries.current_report(_rows(spark, tables_dir))
    return alloc.unpivot_components(report)


COST_COMPONENT_UNPIVOT_SQL = f"""
WITH {current_report_cte('allocation_rows')},
{components_cte('rep', keep='name, operation, "type", "start", "end"')}
SELECT name, operation, "type", "start", "end", usage_type, amount, cost FROM comp
"""


# --- rollups ---------------------------------------------------------------

def allocation_rollup_of(report: DataFrame) -> DataFrame:
    """The allocation rollup of one report, ordered by period, product, operation."""
    return alloc.rollup(report).orderBy("period", "product", "operation")


def allocation_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive allocation cost and summed efficiencies of the current period by nine labels."""
    return allocation_rollup_of(deliveries.current_report(_rows(spark, tables_dir)))


_ROLLUP_SELECT = """
  "start" || '-' || "end" AS period, name AS "resourceId", name AS product, operation,
  "type" AS item_type, name AS item_description, usage_type, '0' AS usage_unit,
  sum(amount) AS metric_amount, sum(cost) AS metric_cost, 'USD' AS currency"""

ALLOCATION_ROLLUP_SQL = f"""
WITH {current_report_cte('allocation_rows')},
{components_cte('rep', keep='name, operation, "type", "start", "end"')}
SELECT {_ROLLUP_SELECT}
FROM comp WHERE cost > 0
GROUP BY "start" || '-' || "end", name, operation, "type", usage_type
ORDER BY period, product, operation
"""


def allocation_rollup_history_of(raw: DataFrame) -> DataFrame:
    """The allocation rollup of every period's report, keyed by ``report_period``."""
    reports = deliveries.reports(raw).withColumnRenamed("period_id", "report_period")
    return alloc.rollup(reports, by=["report_period"])


def allocation_rollup_history(spark: SparkSession, tables_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """The allocation rollup for every loaded period, written partitioned by report period."""
    out = output_dir or work_dir(spark, "allocation_rollup_history")
    history = allocation_rollup_history_of(_rows(spark, tables_dir))
    write_partitioned(history, out, "report_period", files_per_partition=ROLLUP_FILES_PER_PERIOD)
    # Read back with the written schema, so period ids stay text whatever they look like.
    written = spark.read.schema(history.schema).parquet(out)
    return written.select("report_period", *alloc.ROLLUP_COLUMNS)


ALLOCATION_ROLLUP_HISTORY_SQL = f"""
WITH {reports_cte('allocation_rows')},
{components_cte('rep', keep='period_id, name, operation, "type", "start", "end"')}
SELECT period_id AS report_period, {_ROLLUP_SELECT}
FROM comp WHERE cost > 0
GROUP BY period_id, "start" || '-' || "end", name, operation, "type", usage_type
"""


# --- rejection and export --------------------------------------------------

def rejected_groups(rollup: DataFrame) -> DataFrame:
    """Rollup groups that cannot become samples, with ``reason``."""
    classified = classify_rows(rollup)
    return (classified.where(F.col("_reason").isNotNull())
            .withColumnRenamed("_reason", "reason"))


def metric_row_rejection(spark: SparkSession, tables_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Current-period rollup groups with a NULL label or metric, written as a rejects table."""
    rollup = alloc.rollup(deliveries.current_report(_rows(spark, tables_dir)))
    out = output_dir or work_dir(spark, "metric_row_rejection")
    rejected_groups(rollup).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


METRIC_ROW_REJECTION_SQL = f"""
WITH {current_report_cte('allocation_rows')},
{components_cte('rep', keep='name, operation, "type", "start", "end"')},
g AS (SELECT {_ROLLUP_SELECT}
      FROM comp WHERE cost > 0
      GROUP BY "start" || '-' || "end", name, operation, "type", usage_type)
SELECT *, CASE WHEN period IS NULL OR "resourceId" IS NULL OR operation IS NULL OR item_type IS NULL
              THEN 'null_label' ELSE 'null_metric' END AS reason
FROM g
WHERE period IS NULL OR "resourceId" IS NULL OR operation IS NULL OR item_type IS NULL
   OR metric_amount IS NULL OR metric_cost IS NULL
"""


def export_allocation(report_table: DataFrame, output_dir: str,
                      prefix: str = DEFAULT_PREFIX) -> ExportPaths:
    """Publish the current period of an allocation report table as gauge samples.

    Writes ``samples`` (Parquet), ``rejects`` (Parquet) and ``metrics.prom``
    (Prometheus text) under ``output_dir``.
    """
    rollup = alloc.rollup(deliveries.current_report(report_table))
    return export_rollup(rollup, output_dir, prefix)


def allocation_cost_export(spark: SparkSession, tables_dir: str,
                           output_dir: str | None = None, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Gauge samples of the current allocation period (amount and cost per label set)."""
    out = output_dir or work_dir(spark, "allocation_cost_export")
    paths = export_allocation(_rows(spark, tables_dir), out, prefix)
    return spark.read.parquet(paths.samples)


def _samples_sql(group_sql: str, label_names: list[str], prefix: str = DEFAULT_PREFIX) -> str:
    labels = ", ".join(f"{{'name': '{n}', 'value': \"{n}\"}}" for n in sorted(label_names))
    not_null = " AND ".join(f'"{n}" IS NOT NULL' for n in label_names)
    return f"""
{group_sql},
kept AS (SELECT * FROM g WHERE {not_null} AND metric_amount IS NOT NULL AND metric_cost IS NOT NULL)
SELECT '{prefix}amount' AS metric, [{labels}] AS labels, CAST(metric_amount AS DOUBLE) AS value FROM kept
UNION ALL
SELECT '{prefix}cost' AS metric, [{labels}] AS labels, CAST(metric_cost AS DOUBLE) AS value FROM kept
"""


ALLOCATION_COST_EXPORT_SQL = _samples_sql(f"""
WITH {current_report_cte('allocation_rows')},
{components_cte('rep', keep='name, operation, "type", "start", "end"')},
g AS (SELECT {_ROLLUP_SELECT}
      FROM comp WHERE cost > 0
      GROUP BY "start" || '-' || "end", name, operation, "type", usage_type)""",
    [c for c in alloc.LABEL_COLUMNS])


# --- reconciliation and cardinality ---------------------------------------

def rejected_cost_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period: positive cost = published + rejected cost, so no cost disappears."""
    reports = deliveries.reports(_rows(spark, tables_dir))
    rollup = alloc.rollup(reports, by=["period_id"])
    labels_null = None
    for c in alloc.LABEL_COLUMNS:
        cond = F.col(c).isNull()
        labels_null = cond if labels_null is None else labels_null | cond
    rejected = labels_null | F.col("metric_amount").isNull() | F.col("metric_cost").isNull()
    zero = F.lit(0).cast("decimal(38,10)")
    per_period = (rollup.groupBy("period_id").agg(
        F.coalesce(F.sum(F.when(~rejected, F.col("metric_cost"))), zero).alias("published_cost"),
        F.coalesce(F.sum(F.when(rejected, F.col("metric_cost"))), zero).alias("rejected_cost"),
        F.count(F.when(rejected, F.lit(1))).alias("rejected_groups")))
    positive = (alloc.positive_components(reports, ["period_id"])
                .groupBy("period_id").agg(F.sum("cost").alias("positive_cost")))
    periods = reports.select("period_id").distinct()
    return (periods.join(positive, "period_id", "left").join(per_period, "period_id", "left")
            .select("period_id",
                    F.coalesce("positive_cost", zero).alias("positive_cost"),
                    F.coalesce("published_cost", zero).alias("published_cost"),
                    F.coalesce("rejected_cost", zero).alias("rejected_cost"),
                    F.coalesce("rejected_groups", F.lit(0).cast("long")).alias("rejected_groups"))
            .withColumn("balanced", F.col("published_cost").cast("decimal(37,10)")
                        + F.col("rejected_cost").cast("decimal(37,10)") == F.col("positive_cost")))


REJECTED_COST_RECONCILIATION_SQL = f"""
WITH {reports_cte('allocation_rows')},
{components_cte('rep', keep='period_id, name, operation, "type", "start", "end"')},
g AS (SELECT period_id, {_ROLLUP_SELECT}
      FROM comp WHERE cost > 0
      GROUP BY period_id, "start" || '-' || "end", name, operation, "type", usage_type),
f AS (SELECT *, (period IS NULL OR "resourceId" IS NULL OR operation IS NULL OR item_type IS NULL
                 OR metric_amount IS NULL) AS rej FROM g),
pc AS (SELECT period_id, sum(cost) AS positive_cost FROM comp WHERE cost > 0 GROUP BY period_id),
gc AS (SELECT period_id,
              coalesce(sum(CASE WHEN NOT rej THEN metric_cost END), 0) AS published_cost,
              coalesce(sum(CASE WHEN rej THEN metric_cost END), 0) AS rejected_cost,
              count(*) FILTER (WHERE rej) AS rejected_groups FROM f GROUP BY period_id),
p AS (SELECT DISTINCT period_id FROM rep)
SELECT p.period_id,
       CAST(coalesce(positive_cost, 0) AS DECIMAL(38,10)) AS positive_cost,
       CAST(coalesce(published_cost, 0) AS DECIMAL(38,10)) AS published_cost,
       CAST(coalesce(rejected_cost, 0) AS DECIMAL(38,10)) AS rejected_cost,
       coalesce(rejected_groups, 0) AS rejected_groups,
       coalesce(published_cost, 0) + coalesce(rejected_cost, 0) = coalesce(positive_cost, 0) AS balanced
FROM p LEFT JOIN pc USING (period_id) LEFT JOIN gc USING (period_id)
"""


def series_cardinality(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Series per metric and distinct values per label, over every period's export."""
    reports = deliveries.reports(_rows(spark, tables_dir))
    rollup = alloc.rollup(reports, by=["period_id"]).drop("period_id")
    samples, _ = to_samples(rollup, prefix)
    # A series is (metric, label set); samples of different periods with the
    # same labels are one series, so count distinct label sets.
    exploded = samples.select("metric", "labels", F.explode("labels").alias("l"))
    # Their digests are counted: the nine names and values of a set take many times the memory.
    series = samples.groupBy("metric").agg(F.count_distinct(F.unhex(F.sha2(labels_text("metric", "labels"), 256))).alias("series"))
    values = (exploded.groupBy("metric", F.col("l.name").alias("label_name"))
              .agg(F.count_distinct("l.value").alias("distinct_values")))
    return values.join(series, "metric").select("metric", "label_name", "series", "distinct_values")


SERIES_CARDINALITY_SQL = f"""
WITH {reports_cte('allocation_rows')},
{components_cte('rep', keep='period_id, name, operation, "type", "start", "end"')},
g AS (SELECT period_id, {_ROLLUP_SELECT}
      FROM comp WHERE cost > 0
      GROUP BY period_id, "start" || '-' || "end", name, operation, "type", usage_type),
kept AS (SELECT * FROM g WHERE period IS NOT NULL AND "resourceId" IS NOT NULL AND operation IS NOT NULL
         AND item_type IS NOT NULL AND metric_amount IS NOT NULL),
ls AS (SELECT DISTINCT period, "resourceId", product, operation, item_type, item_description,
              usage_type, usage_unit, currency FROM kept),
lv AS (SELECT 'currency' AS label_name, currency AS v FROM ls UNION ALL
       SELECT 'item_description', item_description FROM ls UNION ALL
       SELECT 'item_type', item_type FROM ls UNION ALL
       SELECT 'operation', operation FROM ls UNION ALL
       SELECT 'period', period FROM ls UNION ALL
       SELECT 'product', product FROM ls UNION ALL
       SELECT 'resourceId', "resourceId" FROM ls UNION ALL
       SELECT 'usage_type', usage_type FROM ls UNION ALL
       SELECT 'usage_unit', usage_unit FROM ls),
per_label AS (SELECT label_name, count(DISTINCT v) AS distinct_values FROM lv GROUP BY label_name),
n AS (SELECT count(*) AS series FROM ls)
SELECT m.metric, label_name, n.series, distinct_values
FROM per_label, n, (VALUES ('{DEFAULT_PREFIX}amount'), ('{DEFAULT_PREFIX}cost')) m(metric)
"""


# --- breakdowns ------------------------------------------------------------

def namespace_cost_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive allocation cost per period, cluster, namespace and component."""
    reports = deliveries.reports(_rows(spark, tables_dir))
    comps = alloc.positive_components(reports, ["period_id", "cluster", "namespace"])
    return (comps.groupBy("period_id", "cluster", "namespace", "usage_type")
            .agg(F.sum("cost").alias("cost"), F.count(F.lit(1)).alias("rows")))


NAMESPACE_COST_ROLLUP_SQL = f"""
WITH {reports_cte('allocation_rows')},
{components_cte('rep', keep='period_id, cluster, namespace')}
SELECT period_id, cluster, namespace, usage_type, sum(cost) AS cost, count(*) AS "rows"
FROM comp WHERE cost > 0 GROUP BY period_id, cluster, namespace, usage_type
"""


def cost_share_by_component(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each period's positive cost split into its five components, with shares."""
    reports = deliveries.reports(_rows(spark, tables_dir))
    comps = alloc.unpivot_components(reports, ["period_id"])
    per = (comps.groupBy("period_id", F.col("usage_type").alias("component"))
           .agg(F.coalesce(F.sum(F.when(F.col("cost") > 0, F.col("cost"))),
                           F.lit(0).cast("decimal(38,10)")).alias("cost")))
    # The period total is a second, tiny aggregate over the five rows per period.
    totals = per.groupBy("period_id").agg(F.sum("cost").alias("_total"))
    return (per.join(totals, "period_id")
            .select("period_id", "component", F.col("cost").cast("double").alias("cost"),
                    F.when(F.col("_total") != 0, F.col("cost").cast("double") / F.col("_total").cast("double"))
                    .alias("share")))


COST_SHARE_BY_COMPONENT_SQL = f"""
WITH {reports_cte('allocation_rows')},
{components_cte('rep', keep='period_id')},
per AS (SELECT period_id, usage_type AS component,
               coalesce(sum(CASE WHEN cost > 0 THEN cost END), 0) AS cost FROM comp GROUP BY 1, 2)
SELECT period_id, component, CAST(cost AS DOUBLE) AS cost,
       CAST(cost AS DOUBLE) / nullif(CAST(sum(cost) OVER (PARTITION BY period_id) AS DOUBLE), 0) AS share
FROM per
"""


def idle_cost_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period and cluster: idle (``__idle__``) cost, total cost and the idle share."""
    reports = deliveries.reports(_rows(spark, tables_dir)).where(F.col("cluster").isNotNull())
    rows = reports.select("period_id", "cluster", "name", alloc.row_positive_cost().alias("c"))
    agg = rows.groupBy("period_id", "cluster").agg(
        F.sum(F.when(F.col("name") == "__idle__", F.col("c")).otherwise(F.lit(0))).alias("idle"),
        F.sum("c").alias("total"))
    return agg.select(
        "period_id", "cluster",
        F.col("idle").cast("double").alias("idle_cost"),
        F.col("total").cast("double").alias("total_cost"),
        F.when(F.col("total") != 0, F.col("idle").cast("double") / F.col("total").cast("double"))
        .alias("idle_share"))


IDLE_COST_SHARE_SQL = f"""
WITH {reports_cte('allocation_rows')},
r AS (SELECT period_id, cluster, name, {row_positive_cost()} AS c FROM rep WHERE cluster IS NOT NULL)
SELECT period_id, cluster,
       CAST(sum(CASE WHEN name = '__idle__' THEN c ELSE 0 END) AS DOUBLE) AS idle_cost,
       CAST(sum(c) AS DOUBLE) AS total_cost,
       CASE WHEN sum(c) <> 0 THEN CAST(sum(CASE WHEN name = '__idle__' THEN c ELSE 0 END) AS DOUBLE)
                                  / CAST(sum(c) AS DOUBLE) END AS idle_share
FROM r GROUP BY period_id, cluster
"""


def _weighted(efficiency, cost):
    """efficiency x cost as a double, which holds the product whatever its size."""
    return efficiency.cast("double") * cost.cast("double")


def cost_weighted_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost-weighted CPU and RAM efficiency per workload and period."""
    reports = deliveries.reports(_rows(spark, tables_dir)).where(F.col("name").isNotNull())
    cpu_cost, cpu_eff = number("cpuCost"), number("cpuEfficiency")
    ram_cost, ram_eff = number("ramCost"), number("ramEfficiency")
    cpu_ok = (cpu_cost > 0) & cpu_eff.isNotNull()
    ram_ok = (ram_cost > 0) & ram_eff.isNotNull()
    rows = reports.where(cpu_ok | ram_ok).select(
        "period_id", "name",
        F.when(cpu_ok, cpu_cost).alias("cc"), F.when(cpu_ok, _weighted(cpu_eff, cpu_cost)).alias("cw"),
        F.when(ram_ok, ram_cost).alias("rc"), F.when(ram_ok, _weighted(ram_eff, ram_cost)).alias("rw"))
    agg = rows.groupBy("period_id", "name").agg(
        F.sum("cc").alias("cc"), F.sum("cw").alias("cw"), F.sum("rc").alias("rc"), F.sum("rw").alias("rw"))
    return agg.select(
        "period_id", "name",
        F.coalesce(F.col("cc").cast("double"), F.lit(0.0)).alias("cpu_cost"),
        (F.col("cw").cast("double") / F.col("cc").cast("double")).alias("cpu_efficiency"),
        F.coalesce(F.col("rc").cast("double"), F.lit(0.0)).alias("ram_cost"),
        (F.col("rw").cast("double") / F.col("rc").cast("double")).alias("ram_efficiency"))


COST_WEIGHTED_EFFICIENCY_SQL = f"""
WITH {reports_cte('allocation_rows')},
r AS (SELECT period_id, name,
             {num('"cpuCost"')} AS cc0, {num('"cpuEfficiency"')} AS ce,
             {num('"ramCost"')} AS rc0, {num('"ramEfficiency"')} AS re
      FROM rep WHERE name IS NOT NULL),
f AS (SELECT period_id, name,
             CASE WHEN cc0 > 0 AND ce IS NOT NULL THEN cc0 END AS cc,
             CASE WHEN cc0 > 0 AND ce IS NOT NULL THEN CAST(ce AS DOUBLE) * CAST(cc0 AS DOUBLE) END AS cw,
             CASE WHEN rc0 > 0 AND re IS NOT NULL THEN rc0 END AS rc,
             CASE WHEN rc0 > 0 AND re IS NOT NULL THEN CAST(re AS DOUBLE) * CAST(rc0 AS DOUBLE) END AS rw
      FROM r)
SELECT period_id, name,
       coalesce(CAST(sum(cc) AS DOUBLE), 0) AS cpu_cost,
       CAST(sum(cw) AS DOUBLE) / CAST(sum(cc) AS DOUBLE) AS cpu_efficiency,
       coalesce(CAST(sum(rc) AS DOUBLE), 0) AS ram_cost,
       CAST(sum(rw) AS DOUBLE) / CAST(sum(rc) AS DOUBLE) AS ram_efficiency
FROM f WHERE cc IS NOT NULL OR rc IS NOT NULL GROUP BY period_id, name
"""


# --- unused capacity ---------------------------------------------------------

def workload_waste_of(reports: DataFrame) -> DataFrame:
    """Per period and workload: cost of requested CPU and RAM left unused.

    A row's waste is cost x (1 - efficiency), counted when the cost is
    positive and the efficiency readable; an efficiency above 1 (bursting
    past the request) wastes nothing.
    """
    def waste(cost_col: str, eff_col: str):
        cost, eff = number(cost_col), number(eff_col)
        unused = F.greatest(1 - eff.cast("double"), F.lit(0.0))
        return F.when((cost > 0) & eff.isNotNull(), _weighted(unused, cost))

    rows = reports.where(F.col("name").isNotNull()).select(
        "period_id", "name", waste("cpuCost", "cpuEfficiency").alias("cw"),
        waste("ramCost", "ramEfficiency").alias("rw"))
    agg = rows.groupBy("period_id", "name").agg(F.sum("cw").alias("cw"), F.sum("rw").alias("rw"))
    return agg.where(F.col("cw").isNotNull() | F.col("rw").isNotNull()).select(
        "period_id", "name",
        F.coalesce(F.col("cw").cast("double"), F.lit(0.0)).alias("cpu_waste"),
        F.coalesce(F.col("rw").cast("double"), F.lit(0.0)).alias("ram_waste"),
        (F.coalesce(F.col("cw").cast("double"), F.lit(0.0))
         + F.coalesce(F.col("rw").cast("double"), F.lit(0.0))).alias("total_waste"))


def workload_waste(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of unused requested CPU and RAM per workload and period."""
    return workload_waste_of(deliveries.reports(_rows(spark, tables_dir)))


WORKLOAD_WASTE_SQL = f"""
WITH {reports_cte('allocation_rows')},
r AS (SELECT period_id, name,
             CASE WHEN {num('"cpuCost"')} > 0 AND {num('"cpuEfficiency"')} IS NOT NULL
                  THEN CAST(greatest(1 - {num('"cpuEfficiency"')}, 0) AS DOUBLE)
                       * CAST({num('"cpuCost"')} AS DOUBLE) END AS cw,
             CASE WHEN {num('"ramCost"')} > 0 AND {num('"ramEfficiency"')} IS NOT NULL
                  THEN CAST(greatest(1 - {num('"ramEfficiency"')}, 0) AS DOUBLE)
                       * CAST({num('"ramCost"')} AS DOUBLE) END AS rw
      FROM rep WHERE name IS NOT NULL)
SELECT period_id, name, coalesce(CAST(sum(cw) AS DOUBLE), 0) AS cpu_waste,
       coalesce(CAST(sum(rw) AS DOUBLE), 0) AS ram_waste,
       coalesce(CAST(sum(cw) AS DOUBLE), 0) + coalesce(CAST(sum(rw) AS DOUBLE), 0) AS total_waste
FROM r GROUP BY period_id, name HAVING sum(cw) IS NOT NULL OR sum(rw) IS NOT NULL
"""
