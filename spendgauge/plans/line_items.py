"""Line-item (cost and usage report) jobs: projection, rollups, samples and exports.

Every job reads ``cur_line_items`` from a warehouse folder: one row per
delivered report line, tagged with ``period_id`` and ``delivered_at``,
measures kept as delivered text.  A period's report is the rows of its
earliest delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgauge.functions.numbers import number
from spendgauge.operators import deliveries
from spendgauge.operators import line_items as li
from spendgauge.operators.exports import ExportPaths, export_rollup, exposition_lines, write_exposition
from spendgauge.operators.samples import DEFAULT_PREFIX, to_samples
from spendgauge.plans.sqlparts import current_report_cte, num, reports_cte
from spendgauge.session import work_dir
from spendgauge.sources.tables import CUR_LINE_ITEMS, read_table, write_partitioned

# Files per report period when a rollup history is written; the rollup is
# aggregated, so a few files per period hold it.
ROLLUP_FILES_PER_PERIOD = 4


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CUR_LINE_ITEMS)


_GROUP_SQL = ("bill_billing_period_start_date, bill_billing_period_end_date, product_product_name, "
              "line_item_operation, line_item_line_item_type, line_item_usage_type, pricing_unit, "
              "line_item_currency_code")

_ROLLUP_SELECT_SQL = f"""
  bill_billing_period_start_date || '-' || bill_billing_period_end_date AS period,
  product_product_name AS product, line_item_operation AS operation,
  line_item_line_item_type AS item_type, line_item_usage_type AS usage_type,
  pricing_unit AS usage_unit,
  sum({num('line_item_usage_amount')}) AS metric_amount,
  sum({num('line_item_unblended_cost')}) AS metric_cost,
  line_item_currency_code AS currency"""


# --- projection and filter -------------------------------------------------

def label_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-period lines projected onto the gauge labels and measures."""
    return li.project_labels(deliveries.current_report(_rows(spark, tables_dir)))


LABEL_PROJECTION_SQL = f"""
WITH {current_report_cte('cur_line_items')}
SELECT bill_billing_period_start_date || '-' || bill_billing_period_end_date AS period,
       product_product_name AS product, line_item_operation AS operation,
       line_item_line_item_type AS item_type, line_item_usage_type AS usage_type,
       pricing_unit AS usage_unit, {num('line_item_usage_amount')} AS amount,
       {num('line_item_unblended_cost')} AS cost, line_item_currency_code AS currency
FROM rep
"""


def positive_cost_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-period lines with a cost above zero, with their usage and cost."""
    report = deliveries.current_report(_rows(spark, tables_dir))
    return li.positive_lines(report).select(
        F.col("identity_line_item_id").alias("line_item_id"),
        number(li.AMOUNT).alias("amount"), number(li.COST).alias("cost"))


POSITIVE_COST_FILTER_SQL = f"""
WITH {current_report_cte('cur_line_items')}
SELECT identity_line_item_id AS line_item_id, {num('line_item_usage_amount')} AS amount,
       {num('line_item_unblended_cost')} AS cost
FROM rep WHERE {num('line_item_unblended_cost')} > 0
"""


# --- rollups ---------------------------------------------------------------

def line_item_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive line-item usage and cost of the current period by the eight report columns."""
    report = deliveries.current_report(_rows(spark, tables_dir))
    return li.rollup(report).orderBy("period", "product", "operation")


LINE_ITEM_ROLLUP_SQL = f"""
WITH {current_report_cte('cur_line_items')}
SELECT {_ROLLUP_SELECT_SQL}
FROM rep WHERE {num('line_item_unblended_cost')} > 0
GROUP BY {_GROUP_SQL}
ORDER BY period, product, operation
"""


def line_item_rollup_history_of(raw: DataFrame) -> DataFrame:
    reports = deliveries.reports(raw).withColumnRenamed("period_id", "report_period")
    return li.rollup(reports, by=["report_period"])


def line_item_rollup_history(spark: SparkSession, tables_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """The line-item rollup of every loaded period, written partitioned by report period."""
    out = output_dir or work_dir(spark, "line_item_rollup_history")
    history = line_item_rollup_history_of(_rows(spark, tables_dir))
    write_partitioned(history, out, "report_period", files_per_partition=ROLLUP_FILES_PER_PERIOD)
    # Read back with the written schema, so period ids stay text whatever they look like.
    return spark.read.schema(history.schema).parquet(out).select("report_period", *li.ROLLUP_COLUMNS)


LINE_ITEM_ROLLUP_HISTORY_SQL = f"""
WITH {reports_cte('cur_line_items')}
SELECT period_id AS report_period, {_ROLLUP_SELECT_SQL}
FROM rep WHERE {num('line_item_unblended_cost')} > 0
GROUP BY period_id, {_GROUP_SQL}
"""


# --- samples and exports ---------------------------------------------------

_LABELS7 = ["currency", "item_type", "operation", "period", "product", "usage_type", "usage_unit"]


def _samples_sql(group_cte: str, labels: list[str], prefix: str = DEFAULT_PREFIX) -> str:
    pairs = ", ".join(f"{{'name': '{n}', 'value': \"{n}\"}}" for n in sorted(labels))
    not_null = " AND ".join(f'"{n}" IS NOT NULL' for n in labels)
    return f"""
{group_cte},
kept AS (SELECT * FROM g WHERE {not_null} AND metric_amount IS NOT NULL AND metric_cost IS NOT NULL)
SELECT '{prefix}amount' AS metric, [{pairs}] AS labels, CAST(metric_amount AS DOUBLE) AS value FROM kept
UNION ALL
SELECT '{prefix}cost' AS metric, [{pairs}] AS labels, CAST(metric_cost AS DOUBLE) AS value FROM kept
"""


def metric_samples(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                   prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Gauge samples of the every-period line-item rollup, written as a table."""
    rollup = line_item_rollup_history_of(_rows(spark, tables_dir))
    samples, _ = to_samples(rollup, prefix)
    out = output_dir or work_dir(spark, "metric_samples")
    samples.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


METRIC_SAMPLES_SQL = _samples_sql(f"""
WITH {reports_cte('cur_line_items')},
g AS (SELECT period_id AS report_period, {_ROLLUP_SELECT_SQL}
      FROM rep WHERE {num('line_item_unblended_cost')} > 0
      GROUP BY period_id, {_GROUP_SQL})""", _LABELS7 + ["report_period"])


def export_line_items(report_table: DataFrame, output_dir: str,
                      prefix: str = DEFAULT_PREFIX) -> ExportPaths:
    """Publish the current period of a line-item report table as gauge samples.

    Writes ``samples`` and ``rejects`` (Parquet) and ``metrics.prom``
    (Prometheus text) under ``output_dir``.
    """
    rollup = li.rollup(deliveries.current_report(report_table))
    return export_rollup(rollup, output_dir, prefix)


def line_item_cost_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Gauge samples of the current line-item period (amount and cost per label set)."""
    out = output_dir or work_dir(spark, "line_item_cost_export")
    paths = export_line_items(_rows(spark, tables_dir), out, prefix)
    return spark.read.parquet(paths.samples)


LINE_ITEM_COST_EXPORT_SQL = _samples_sql(f"""
WITH {current_report_cte('cur_line_items')},
g AS (SELECT {_ROLLUP_SELECT_SQL}
      FROM rep WHERE {num('line_item_unblended_cost')} > 0
      GROUP BY {_GROUP_SQL})""", _LABELS7)


def metrics_exposition(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The current line-item samples as numbered Prometheus text lines, also written as a file."""
    rollup = li.rollup(deliveries.current_report(_rows(spark, tables_dir)))
    samples, _ = to_samples(rollup, prefix)
    lines = exposition_lines(samples)
    out = output_dir or work_dir(spark, "metrics_exposition")
    lines.write.mode("overwrite").parquet(f"{out}/lines")
    written = spark.read.parquet(f"{out}/lines")
    write_exposition(written, f"{out}/metrics.prom")
    return written.select("line_no", "metric", "series_text", "value")


def _escape_sql(expr: str) -> str:
    return (f"replace(replace(replace({expr}, '\\', '\\\\'), '\"', '\\\"'), "
            f"chr(10), '\\n')")


METRICS_EXPOSITION_SQL = f"""
WITH s AS ({LINE_ITEM_COST_EXPORT_SQL}),
t AS (SELECT metric, metric || '{{' || array_to_string(
        list_transform(labels, lambda l: l.name || '="' || {_escape_sql('l.value')} || '"'), ',') || '}}' AS series_text,
        value FROM s),
lines AS (SELECT metric, 0 AS k, NULL::VARCHAR AS series_text, NULL::DOUBLE AS value FROM (SELECT DISTINCT metric FROM t)
          UNION ALL SELECT metric, 1, series_text, value FROM t)
SELECT row_number() OVER (ORDER BY metric, k, series_text) AS line_no, metric, series_text, value FROM lines
"""
