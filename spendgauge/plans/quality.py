"""Data-quality checks on delivered line-item reports.

Rewritten reports, duplicated line ids, unreadable numbers, usage outside
the billing period, what the positive-cost filter drops, rate arithmetic,
unit consistency and a profile of every measure column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgauge.functions.numbers import number
from spendgauge.functions.periods import parse_compact_utc, parse_report_time
from spendgauge.operators import deliveries
from spendgauge.operators import line_items as li
from spendgauge.plans.sqlparts import num, reports_cte
from spendgauge.session import checkpoint_root, work_dir
from spendgauge.sources.tables import ALLOCATION_ROWS, CUR_LINE_ITEMS, read_table, write_partitioned

COST_SQL = num("line_item_unblended_cost")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CUR_LINE_ITEMS)


# --- deliveries ------------------------------------------------------------------

def rewritten_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods delivered more than once, with the first and last delivery's total cost."""
    per_delivery = (_raw(spark, tables_dir)
                    .groupBy("period_id", "delivered_at")
                    .agg(F.sum(number(li.COST)).alias("cost")))
    per_period = per_delivery.groupBy("period_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
        F.min_by("cost", "delivered_at").alias("first_cost"),
        F.max_by("cost", "delivered_at").alias("last_cost"))
    return per_period.where(F.col("_n") > 1).select(
        "period_id", "first_delivered_at", "last_delivered_at",
        F.col("first_cost").cast("double").alias("first_cost"),
        F.col("last_cost").cast("double").alias("last_cost"),
        (F.col("last_cost").cast("decimal(37,10)") - F.col("first_cost").cast("decimal(37,10)"))
        .cast("double").alias("delta"))


REWRITTEN_REPORTS_SQL = f"""
WITH d AS (SELECT period_id, delivered_at, sum({COST_SQL}) AS cost FROM cur_line_items GROUP BY 1, 2)
SELECT period_id, min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at,
       CAST(arg_min(cost, delivered_at) AS DOUBLE) AS first_cost, CAST(arg_max(cost, delivered_at) AS DOUBLE) AS last_cost,
       CAST(arg_max(cost, delivered_at) - arg_min(cost, delivered_at) AS DOUBLE) AS delta
FROM d GROUP BY period_id HAVING count(*) > 1
"""


LINE_KEY = ["period_id", "delivered_at", "identity_line_item_id"]


def duplicate_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line ids repeated within one delivery: copies, and how many distinct rows they hold.

    Two passes keep the wide rows out of the big shuffle.  First the narrow
    key (delivery and line id) is counted, which finds the repeated ids.
    Then only the rows of those ids are compared column by column.
    """
    raw = _raw(spark, tables_dir)
    copies = (raw.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") > 1))
    checkpoint_root(spark)
    copies = copies.checkpoint(eager=True)
    candidates = raw.join(copies.select(*LINE_KEY), LINE_KEY, "left_semi")
    distinct_rows = (candidates.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
                     .groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("distinct_rows")))
    return copies.join(distinct_rows, LINE_KEY).select(
        "period_id", "delivered_at", F.col("identity_line_item_id").alias("line_item_id"),
        "copies", "distinct_rows")


DUPLICATE_LINE_ITEMS_SQL = """
WITH d AS (SELECT *, count(*) AS c FROM cur_line_items GROUP BY ALL)
SELECT period_id, delivered_at, identity_line_item_id AS line_item_id, CAST(sum(c) AS BIGINT) AS copies,
       count(*) AS distinct_rows
FROM d GROUP BY 1, 2, 3 HAVING sum(c) > 1
"""


# --- readable numbers ------------------------------------------------------------------

def quarantine_reason() -> Column:
    """First failing check of a line: ``bad_cost``, ``bad_amount`` or ``no_type``; NULL when clean."""
    cost, amount = F.col(li.COST), F.col(li.AMOUNT)
    return (F.when(cost.isNotNull() & number(cost).isNull(), F.lit("bad_cost"))
            .when(amount.isNotNull() & number(amount).isNull(), F.lit("bad_amount"))
            .when(F.col("line_item_line_item_type").isNull(), F.lit("no_type")))


def split_quarantine(reports: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean lines partitioned by period and quarantined lines (with reason) separately."""
    marked = reports.withColumn("_reason", quarantine_reason())
    write_partitioned(marked.where(F.col("_reason").isNull()).drop("_reason"), clean_path, "period_id")
    (marked.where(F.col("_reason").isNotNull())
     .select("period_id", F.col("identity_line_item_id").alias("line_item_id"),
             F.col("_reason").alias("reason"), F.col(li.COST).alias("raw_cost"), F.col(li.AMOUNT).alias("raw_amount"))
     .write.mode("overwrite").parquet(quarantine_path))


def line_item_quarantine(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Lines of every first delivery with unreadable numbers or no line type."""
    out = output_dir or work_dir(spark, "line_item_quarantine")
    split_quarantine(deliveries.reports(_raw(spark, tables_dir)), f"{out}/clean", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


LINE_ITEM_QUARANTINE_SQL = f"""
WITH {reports_cte('cur_line_items')},
q AS (SELECT period_id, identity_line_item_id AS line_item_id,
             CASE WHEN line_item_unblended_cost IS NOT NULL AND {COST_SQL} IS NULL THEN 'bad_cost'
                  WHEN line_item_usage_amount IS NOT NULL AND {num('line_item_usage_amount')} IS NULL THEN 'bad_amount'
                  WHEN line_item_line_item_type IS NULL THEN 'no_type' END AS reason,
             line_item_unblended_cost AS raw_cost, line_item_usage_amount AS raw_amount FROM rep)
SELECT * FROM q WHERE reason IS NOT NULL
"""

# Measure columns of the two report tables, as delivered text.
AUDITED_COLUMNS = [
    (CUR_LINE_ITEMS, [li.AMOUNT, li.RATE, li.COST]),
    (ALLOCATION_ROWS, ["cpuEfficiency", "cpuCost", "ramEfficiency", "ramCost",
                       "networkCost", "loadBalancerCost", "pvCost"]),
]


def profile_columns(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """NULL, readable, other and negative counts of measure columns, in one scan."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        n = number(c)
        aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__nulls"),
                 F.count(n).alias(f"{c}__numbers"),
                 F.count(F.when(F.col(c).isNotNull() & n.isNull(), 1)).alias(f"{c}__others"),
                 F.count(F.when(n < 0, 1)).alias(f"{c}__negatives")]
    wide = df.agg(*aggs)
    per_column = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"),
                 F.col(f"{c}__numbers").alias("numbers"), F.col(f"{c}__others").alias("others"),
                 F.col(f"{c}__negatives").alias("negatives"))
        for c in columns])
    return (wide.select("rows", F.inline(per_column))
            .select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls", "numbers",
                    "others", "negatives"))


def numeric_coercion_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every measure column of both report tables (all rows, all deliveries)."""
    frames = [profile_columns(read_table(spark, tables_dir, t), t, cols) for t, cols in AUDITED_COLUMNS]
    return frames[0].unionByName(frames[1])


def _audit_sql() -> str:
    parts = []
    for table, cols in AUDITED_COLUMNS:
        for c in cols:
            q = f'"{c}"'
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS \"rows\", "
                f"count(*) FILTER (WHERE {q} IS NULL) AS nulls, count({num(q)}) AS numbers, "
                f"count(*) FILTER (WHERE {q} IS NOT NULL AND {num(q)} IS NULL) AS others, "
                f"count(*) FILTER (WHERE {num(q)} < 0) AS negatives FROM {table}")
    return "\nUNION ALL\n".join(parts)


NUMERIC_COERCION_AUDIT_SQL = _audit_sql()


# --- periods and usage -------------------------------------------------------------------

def usage_outside_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines whose usage hour lies wholly outside their report's billing period."""
    parts = F.split("period_id", "-", -1)
    start = parse_compact_utc(F.get(parts, 0))
    end = parse_compact_utc(F.get(parts, 1))
    u_start = parse_report_time("line_item_usage_start_date")
    u_end = parse_report_time("line_item_usage_end_date")
    outside = (u_end <= start) | (u_start >= end)
    return (deliveries.reports(_raw(spark, tables_dir)).where(outside)
            .groupBy("period_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(number(li.COST)).cast("double").alias("cost")))


USAGE_OUTSIDE_PERIOD_SQL = f"""
WITH {reports_cte('cur_line_items')},
b AS (SELECT *, try_strptime(split_part(period_id, '-', 1), '%Y%m%d%H%M%S') AS ps,
             try_strptime(split_part(period_id, '-', 2), '%Y%m%d%H%M%S') AS pe,
             try_strptime(line_item_usage_start_date, '%Y-%m-%dT%H:%M:%SZ') AS us,
             try_strptime(line_item_usage_end_date, '%Y-%m-%dT%H:%M:%SZ') AS ue FROM rep)
SELECT period_id, count(*) AS lines, CAST(sum({COST_SQL}) AS DOUBLE) AS cost
FROM b WHERE ue <= ps OR us >= pe GROUP BY period_id
"""


def cost_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period: lines kept by the positive-cost filter and lines removed, by reason."""
    cost = number(li.COST)
    outcome = (F.when(cost > 0, F.lit("kept")).when(cost == 0, F.lit("zero"))
               .when(cost < 0, F.lit("negative")).otherwise(F.lit("unreadable")))
    return (deliveries.reports(_raw(spark, tables_dir))
            .groupBy("period_id", outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(cost).cast("double").alias("cost")))


COST_FILTER_AUDIT_SQL = f"""
WITH {reports_cte('cur_line_items')},
o AS (SELECT period_id, {COST_SQL} AS c,
             CASE WHEN {COST_SQL} > 0 THEN 'kept' WHEN {COST_SQL} = 0 THEN 'zero'
                  WHEN {COST_SQL} < 0 THEN 'negative' ELSE 'unreadable' END AS outcome FROM rep)
SELECT period_id, outcome, count(*) AS lines, CAST(sum(c) AS DOUBLE) AS cost FROM o GROUP BY 1, 2
"""


# --- arithmetic and units -------------------------------------------------------------------

def _units(x: Column) -> Column:
    """number(x) in units of 1e-10 as an exact integer-valued decimal(38,0).

    decimal(28,10) times 10^10 is typed decimal(38,8) by Spark; the product
    is a whole number, so nothing is rounded.
    """
    return (number(x) * F.lit(10 ** 10).cast("decimal(11,0)")).cast("decimal(38,0)")


def rate_mismatch() -> Column:
    """|cost - amount x rate| > 0.000001 + 0.0001 x |amount x rate|, in exact integer arithmetic.

    With every value scaled to units of 1e-10, amount x rate is in units of
    1e-20 and the test reads 10000 |C x 1e10 - A x R| > 1e18 + |A x R|.
    Spark would round a product of two decimal(28,10) values to six places,
    so the products are formed on integer-valued decimals instead.  Where these
    run out of digits (differences of 1e14 and more) doubles decide: their
    rounding is far below the tolerance.
    """
    a, r, c = _units(F.col(li.AMOUNT)), _units(F.col(li.RATE)), _units(F.col(li.COST))
    product = F.try_multiply(a, r)
    diff = F.try_subtract(F.try_multiply(c, F.lit(10 ** 10).cast("decimal(11,0)")), product)
    lhs = F.try_multiply(F.abs(diff), F.lit(10_000).cast("decimal(5,0)"))
    rhs = F.try_add(F.lit(10 ** 18).cast("decimal(19,0)"), F.abs(product))
    amount, rate, cost = (number(F.col(c)).cast("double") for c in (li.AMOUNT, li.RATE, li.COST))
    return F.coalesce(lhs > rhs, F.abs(cost - amount * rate) > 0.000001 + 0.0001 * F.abs(amount * rate))


def unit_rate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period and line type: lines whose cost is not amount times rate."""
    reports = deliveries.reports(_raw(spark, tables_dir))
    checked = reports.where(number(li.AMOUNT).isNotNull() & number(li.RATE).isNotNull()
                            & number(li.COST).isNotNull())
    bad = rate_mismatch()
    return (checked.groupBy("period_id", F.col("line_item_line_item_type").alias("line_item_type"))
            .agg(F.count(F.lit(1)).alias("checked"), F.count(F.when(bad, 1)).alias("mismatched"),
                 F.coalesce(F.sum(F.when(bad, number(li.COST))), F.lit(0).cast("decimal(38,10)"))
                 .alias("mismatch_cost")))


UNIT_RATE_CHECK_SQL = f"""
WITH {reports_cte('cur_line_items')},
v AS (SELECT period_id, line_item_line_item_type AS line_item_type, {COST_SQL} AS cost,
             CAST({num('line_item_usage_amount')} * 10000000000 AS HUGEINT) AS a,
             CAST({num('line_item_unblended_rate')} * 10000000000 AS HUGEINT) AS r,
             CAST({COST_SQL} * 10000000000 AS HUGEINT) AS c
      FROM rep WHERE {num('line_item_usage_amount')} IS NOT NULL AND {num('line_item_unblended_rate')} IS NOT NULL
        AND {COST_SQL} IS NOT NULL),
m AS (SELECT *, 10000 * abs(c * 10000000000 - a * r) > 1000000000000000000 + abs(a * r) AS bad FROM v)
SELECT period_id, line_item_type, count(*) AS checked, count(*) FILTER (WHERE bad) AS mismatched,
       CAST(coalesce(sum(CASE WHEN bad THEN cost END), 0) AS DECIMAL(38,10)) AS mismatch_cost
FROM m GROUP BY 1, 2
"""


def unit_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage types billed under more than one pricing unit (NULL and empty text count as units)."""
    raw = _raw(spark, tables_dir)
    per_unit = (raw.groupBy(F.col("line_item_usage_type").alias("usage_type"), F.col("pricing_unit").alias("unit"))
                .agg(F.count(F.lit(1)).alias("n")))
    # collect_list drops NULLs, so units travel inside a struct.
    per_type = (per_unit.groupBy("usage_type")
                .agg(F.collect_list(F.struct("unit")).alias("_u"), F.sum("n").alias("lines"),
                     F.count(F.lit(1)).alias("_k")))
    return (per_type.where(F.col("_k") > 1)
            .select("usage_type", F.sort_array(F.transform("_u", lambda s: s["unit"])).alias("units"), "lines"))


UNIT_CONSISTENCY_CHECK_SQL = """
WITH u AS (SELECT line_item_usage_type AS usage_type, pricing_unit AS unit, count(*) AS n
           FROM cur_line_items GROUP BY 1, 2)
SELECT usage_type, list_sort(list(unit), 'ASC', 'NULLS FIRST') AS units, CAST(sum(n) AS BIGINT) AS lines
FROM u GROUP BY usage_type HAVING count(*) > 1
"""
