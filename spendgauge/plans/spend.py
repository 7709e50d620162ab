"""Spend analytics over line-item reports: accounts, teams, credits, discounts,
resources, daily series, anomalies, forecasts and sketches.

Each job reads every period's report (the rows of its earliest delivery)
unless it says otherwise.  Sums are exact decimals; shares, ratios and
statistics are doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendgauge.functions.numbers import number
from spendgauge.functions.periods import parse_report_time, report_utc_date
from spendgauge.operators import allocation as alloc
from spendgauge.operators import deliveries
from spendgauge.operators import line_items as li
from spendgauge.operators.ordering import top_k
from spendgauge.plans.sqlparts import num, reports_cte, row_positive_cost
from spendgauge.session import checkpoint_root
from spendgauge.sources.tables import ALLOCATION_ROWS, CUR_LINE_ITEMS, read_table

COST_SQL = num("line_item_unblended_cost")


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.reports(read_table(spark, tables_dir, CUR_LINE_ITEMS))


def _cost() -> Column:
    return number(li.COST)


def _sum_or_zero(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(38,10)"))


# --- accounts, teams, credits ----------------------------------------------------

def account_cost_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross, credit and net cost per period, usage account and product."""
    cost = _cost()
    return (_reports(spark, tables_dir)
            .groupBy("period_id", F.col("line_item_usage_account_id").alias("account"),
                     F.col("product_product_name").alias("product"))
            .agg(_sum_or_zero(F.when(cost > 0, cost)).alias("gross"),
                 _sum_or_zero(F.when(cost < 0, cost)).alias("credits"),
                 F.count(F.lit(1)).alias("lines"))
            .select("period_id", "account", "product", "gross", "credits",
                    (F.col("gross").cast("decimal(37,10)") + F.col("credits").cast("decimal(37,10)"))
                    .cast("decimal(38,10)").alias("net"), "lines"))


ACCOUNT_COST_ROLLUP_SQL = f"""
WITH {reports_cte('cur_line_items')},
g AS (SELECT period_id, line_item_usage_account_id AS account, product_product_name AS product,
             CAST(coalesce(sum(CASE WHEN {COST_SQL} > 0 THEN {COST_SQL} END), 0) AS DECIMAL(38,10)) AS gross,
             CAST(coalesce(sum(CASE WHEN {COST_SQL} < 0 THEN {COST_SQL} END), 0) AS DECIMAL(38,10)) AS credits,
             count(*) AS lines
      FROM rep GROUP BY 1, 2, 3)
SELECT period_id, account, product, gross, credits, CAST(gross + credits AS DECIMAL(38,10)) AS net, lines FROM g
"""


def team_of(tag: Column) -> Column:
    """Team tag with outer white space removed and lower-cased; ``untagged`` when NULL or empty."""
    cleaned = F.lower(F.regexp_replace(tag, r"^\s+|\s+$", ""))
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit("untagged")).otherwise(cleaned)


def team_cost_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive cost per period and normalised team tag, with the team's share of the period."""
    cost = _cost()
    per = (_reports(spark, tables_dir).where(cost > 0)
           .groupBy("period_id", team_of(F.col("resource_tags_user_team")).alias("team"))
           .agg(F.sum(cost).alias("cost")))
    total = F.sum("cost").over(Window.partitionBy("period_id"))
    return per.select("period_id", "team", F.col("cost").cast("double").alias("cost"),
                      (F.col("cost").cast("double") / total.cast("double")).alias("share"))


TEAM_COST_ALLOCATION_SQL = f"""
WITH {reports_cte('cur_line_items')},
t AS (SELECT period_id, lower(regexp_replace(resource_tags_user_team, '^\\s+|\\s+$', '', 'g')) AS t0, {COST_SQL} AS c
      FROM rep WHERE {COST_SQL} > 0),
g AS (SELECT period_id, CASE WHEN t0 IS NULL OR t0 = '' THEN 'untagged' ELSE t0 END AS team, sum(c) AS cost
      FROM t GROUP BY 1, 2)
SELECT period_id, team, CAST(cost AS DOUBLE) AS cost,
       CAST(cost AS DOUBLE) / CAST(sum(cost) OVER (PARTITION BY period_id) AS DOUBLE) AS share FROM g
"""

# Line types that reduce the bill and that the positive-cost rollups leave out.
CREDIT_TYPES = ["Credit", "Refund", "SavingsPlanNegation"]


def credit_refund_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits, refunds and savings-plan negations per period, account and type."""
    return (_reports(spark, tables_dir).where(F.col("line_item_line_item_type").isin(CREDIT_TYPES))
            .groupBy("period_id", F.col("line_item_usage_account_id").alias("account"),
                     F.col("line_item_line_item_type").alias("line_item_type"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(_cost()).alias("amount")))


CREDIT_REFUND_SUMMARY_SQL = f"""
WITH {reports_cte('cur_line_items')}
SELECT period_id, line_item_usage_account_id AS account, line_item_line_item_type AS line_item_type,
       count(*) AS lines, sum({COST_SQL}) AS amount
FROM rep WHERE line_item_line_item_type IN ('Credit', 'Refund', 'SavingsPlanNegation') GROUP BY 1, 2, 3
"""

# Line types of usage billed at the on-demand rate and under discounts.
ON_DEMAND_TYPES = ["Usage"]
DISCOUNTED_TYPES = ["DiscountedUsage", "SavingsPlanCoveredUsage"]


def discount_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each product's positive usage cost that ran under discounts or savings plans."""
    cost = _cost()
    kind = F.col("line_item_line_item_type")
    agg = (_reports(spark, tables_dir).where((cost > 0) & kind.isin(ON_DEMAND_TYPES + DISCOUNTED_TYPES))
           .groupBy("period_id", F.col("product_product_name").alias("product"))
           .agg(_sum_or_zero(F.when(kind.isin(ON_DEMAND_TYPES), cost)).alias("od"),
                _sum_or_zero(F.when(kind.isin(DISCOUNTED_TYPES), cost)).alias("dc")))
    # Sums are decimal(38,10); adding two of them would round to nine places,
    # so the total is formed at precision 37.
    total = F.col("od").cast("decimal(37,10)") + F.col("dc").cast("decimal(37,10)")
    return (agg.where(total > 0)
            .select("period_id", "product", F.col("od").cast("double").alias("on_demand"),
                    F.col("dc").cast("double").alias("discounted"),
                    (F.col("dc").cast("double") / total.cast("double")).alias("coverage")))


DISCOUNT_COVERAGE_SQL = f"""
WITH {reports_cte('cur_line_items')},
g AS (SELECT period_id, product_product_name AS product,
             coalesce(sum(CASE WHEN line_item_line_item_type = 'Usage' THEN {COST_SQL} END), 0) AS od,
             coalesce(sum(CASE WHEN line_item_line_item_type IN ('DiscountedUsage', 'SavingsPlanCoveredUsage')
                               THEN {COST_SQL} END), 0) AS dc
      FROM rep WHERE {COST_SQL} > 0 GROUP BY 1, 2)
SELECT period_id, product, CAST(od AS DOUBLE) AS on_demand, CAST(dc AS DOUBLE) AS discounted,
       CAST(dc AS DOUBLE) / CAST(od + dc AS DOUBLE) AS coverage
FROM g WHERE od + dc > 0
"""


def currency_mix_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency codes (exact text, NULL included) of each period with lines and positive cost."""
    cost = _cost()
    return (_reports(spark, tables_dir)
            .groupBy("period_id", F.col("line_item_currency_code").alias("currency"))
            .agg(F.count(F.lit(1)).alias("lines"), _sum_or_zero(F.when(cost > 0, cost)).alias("positive_cost")))


CURRENCY_MIX_CHECK_SQL = f"""
WITH {reports_cte('cur_line_items')}
SELECT period_id, line_item_currency_code AS currency, count(*) AS lines,
       CAST(coalesce(sum(CASE WHEN {COST_SQL} > 0 THEN {COST_SQL} END), 0) AS DECIMAL(38,10)) AS positive_cost
FROM rep GROUP BY 1, 2
"""


# --- bill against allocation ----------------------------------------------------------

def bill_vs_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per billing period: positive bill cost, positive allocated cost and their ratio."""
    cost = _cost()
    bill = (_reports(spark, tables_dir).groupBy("period_id")
            .agg(_sum_or_zero(F.when(cost > 0, cost)).alias("bill")))
    allocated = (deliveries.reports(read_table(spark, tables_dir, ALLOCATION_ROWS))
                 .groupBy("period_id").agg(F.sum(alloc.row_positive_cost()).alias("allocated")))
    both = bill.join(allocated, "period_id", "full")
    return both.select("period_id", F.col("bill").cast("double").alias("bill_cost"),
                       F.col("allocated").cast("double").alias("allocated_cost"),
                       F.when(F.col("bill") > 0, F.col("allocated").cast("double") / F.col("bill").cast("double"))
                       .alias("ratio"))


BILL_VS_ALLOCATION_SQL = f"""
WITH {reports_cte('cur_line_items', 'cr')},
{reports_cte('allocation_rows', 'ar')},
b AS (SELECT period_id, coalesce(sum(CASE WHEN {COST_SQL} > 0 THEN {COST_SQL} END), 0) AS bill FROM cr GROUP BY 1),
a AS (SELECT period_id, sum({row_positive_cost()}) AS allocated FROM ar GROUP BY 1)
SELECT coalesce(b.period_id, a.period_id) AS period_id, CAST(bill AS DOUBLE) AS bill_cost,
       CAST(allocated AS DOUBLE) AS allocated_cost,
       CASE WHEN bill > 0 THEN CAST(allocated AS DOUBLE) / CAST(bill AS DOUBLE) END AS ratio
FROM b FULL JOIN a ON b.period_id = a.period_id
"""


# --- resources ----------------------------------------------------------------------

def resource_lifespan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cloud resource: first and last usage, distinct hours and periods, positive cost.

    Grouping by resource is a partial (map-side) aggregation, so a resource
    carrying a large share of all lines does not gather its lines in one task.
    """
    cost = _cost()
    rows = _reports(spark, tables_dir).where(F.col("line_item_resource_id").isNotNull())
    start = parse_report_time("line_item_usage_start_date")
    end = parse_report_time("line_item_usage_end_date")
    return (rows.groupBy(F.col("line_item_resource_id").alias("resource_id"))
            .agg(F.min(start).alias("first_usage"), F.max(end).alias("last_usage"),
                 F.count_distinct(start).alias("hours"),
                 F.count_distinct("period_id").cast("int").alias("periods"),
                 _sum_or_zero(F.when(cost > 0, cost)).cast("double").alias("cost")))


RESOURCE_LIFESPAN_SQL = f"""
WITH {reports_cte('cur_line_items')},
r AS (SELECT line_item_resource_id AS resource_id, period_id,
             try_strptime(line_item_usage_start_date, '%Y-%m-%dT%H:%M:%SZ') AS s,
             try_strptime(line_item_usage_end_date, '%Y-%m-%dT%H:%M:%SZ') AS e, {COST_SQL} AS c
      FROM rep WHERE line_item_resource_id IS NOT NULL)
SELECT resource_id, timezone('UTC', min(s)) AS first_usage, timezone('UTC', max(e)) AS last_usage,
       count(DISTINCT s) AS hours, CAST(count(DISTINCT period_id) AS INTEGER) AS periods,
       CAST(coalesce(sum(CASE WHEN c > 0 THEN c END), 0) AS DOUBLE) AS cost
FROM r GROUP BY resource_id
"""


def top_resources_by_cost(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` costliest resources of each period, with their line counts."""
    cost = _cost()
    per = (_reports(spark, tables_dir).where(F.col("line_item_resource_id").isNotNull())
           .groupBy("period_id", F.col("line_item_resource_id").alias("resource_id"))
           .agg(F.sum(F.when(cost > 0, cost)).alias("cost"), F.count(F.lit(1)).alias("lines"))
           .where(F.col("cost").isNotNull()))
    ranked = top_k(per, ["period_id"], [F.col("cost").desc(), F.col("resource_id").asc()], k)
    return ranked.select("period_id", F.col("rank").cast("int").alias("rank"), "resource_id",
                         F.col("cost").cast("double").alias("cost"), "lines")


TOP_RESOURCES_BY_COST_SQL = f"""
WITH {reports_cte('cur_line_items')},
g AS (SELECT period_id, line_item_resource_id AS resource_id,
             sum(CASE WHEN {COST_SQL} > 0 THEN {COST_SQL} END) AS cost, count(*) AS lines
      FROM rep WHERE line_item_resource_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY period_id ORDER BY cost DESC, resource_id ASC) AS rk
      FROM g WHERE cost IS NOT NULL)
SELECT period_id, CAST(rk AS INTEGER) AS rank, resource_id, CAST(cost AS DOUBLE) AS cost, lines FROM r WHERE rk <= 10
"""


# --- daily series, anomalies and forecasts ------------------------------------------------

def daily_costs(reports: DataFrame) -> DataFrame:
    """Net cost and line count per usage day (UTC) and product; unreadable dates left out."""
    day = report_utc_date("line_item_usage_start_date")
    return (reports.select(day.alias("day"), F.col("product_product_name").alias("product"),
                           _cost().alias("c"))
            .where(F.col("day").isNotNull())
            .groupBy("day", "product")
            .agg(F.sum("c").alias("net_cost"), F.count(F.lit(1)).alias("lines")))


def daily_cost_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net line-item cost per usage day and product across all periods."""
    daily = daily_costs(_reports(spark, tables_dir))
    return daily.select("day", "product", F.col("net_cost").cast("double").alias("net_cost"), "lines")


_DAILY_SQL = f"""{reports_cte('cur_line_items')},
d AS (SELECT CAST(try_strptime(line_item_usage_start_date, '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS day,
             product_product_name AS product, {COST_SQL} AS c FROM rep),
daily AS (SELECT day, product, sum(c) AS net_cost, count(*) AS lines FROM d WHERE day IS NOT NULL GROUP BY 1, 2)"""

DAILY_COST_SERIES_SQL = f"""
WITH {_DAILY_SQL}
SELECT day, product, CAST(net_cost AS DOUBLE) AS net_cost, lines FROM daily
"""

# Window of the anomaly baseline, in days, and the threshold in standard deviations.
BASELINE_DAYS = 7
ANOMALY_SIGMAS = 3.0


def cost_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-days whose cost exceeds the previous week's mean by three standard deviations.

    Only days whose seven previous days all have a cost are scored.  The
    window is per product over the daily series, which holds one row per
    product and day.
    """
    daily = (daily_costs(_reports(spark, tables_dir)).where(F.col("net_cost").isNotNull())
             .select("product", "day", F.col("net_cost").cast("double").alias("cost"),
                     F.unix_date("day").alias("_d")))
    w = Window.partitionBy("product").orderBy("_d").rangeBetween(-BASELINE_DAYS, -1)
    scored = (daily.withColumn("_n", F.count("cost").over(w))
              .withColumn("baseline_mean", F.avg("cost").over(w))
              .withColumn("baseline_sd", F.stddev_pop("cost").over(w)))
    return (scored.where(F.col("_n") == BASELINE_DAYS)
            .select("product", "day", "cost", "baseline_mean", "baseline_sd",
                    ((F.col("cost") > F.col("baseline_mean") + ANOMALY_SIGMAS * F.col("baseline_sd"))
                     & (F.col("baseline_sd") > 0)).alias("anomaly")))


COST_ANOMALY_FLAGS_SQL = f"""
WITH {_DAILY_SQL},
x AS (SELECT product, day, CAST(net_cost AS DOUBLE) AS cost FROM daily WHERE net_cost IS NOT NULL),
s AS (SELECT product, day, cost,
             count(cost) OVER w AS n, avg(cost) OVER w AS m, stddev_pop(cost) OVER w AS sd
      FROM x WINDOW w AS (PARTITION BY product ORDER BY day
                          RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT product, day, cost, m AS baseline_mean, sd AS baseline_sd, (cost > m + 3 * sd AND sd > 0) AS anomaly
FROM s WHERE n = 7
"""

# A product needs this many days of history for a forecast; forecasts cover a week.
MIN_HISTORY_DAYS = 14
FORECAST_DAYS = 7


def spend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Straight-line forecast of each product's daily cost for the week after the data ends.

    The fit is ordinary least squares of cost on the day number; the slope
    and intercept come from one aggregate per product (population
    covariance over variance), so no per-product data is collected.
    """
    daily = (daily_costs(_reports(spark, tables_dir)).select("product", F.unix_date("day").cast("double").alias("t"),
                     F.col("net_cost").cast("double").alias("y"), "day"))
    # The daily series (products x days) is small and read twice: once for
    # the last day, which counts even if its costs are unreadable, once for the fit.
    checkpoint_root(spark)
    daily = daily.checkpoint(eager=True)
    last_day = daily.agg(F.max("day")).collect()[0][0]
    fit = (daily.where(F.col("y").isNotNull()).groupBy("product")
           .agg(F.count(F.lit(1)).alias("n"), F.covar_pop("t", "y").alias("cov"),
                F.var_pop("t").alias("var"), F.avg("t").alias("mt"), F.avg("y").alias("my"))
           .where(F.col("n") >= MIN_HISTORY_DAYS)
           .withColumn("slope", F.col("cov") / F.col("var"))
           .withColumn("intercept", F.col("my") - F.col("slope") * F.col("mt")))
    if last_day is None:
        return spark.createDataFrame([], "product string, day date, forecast double, slope double")
    end = F.lit(last_day)
    days = fit.select(
        "product", "slope", "intercept",
        F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, FORECAST_DAYS))).alias("day"))
    return days.select("product", "day",
                       (F.col("intercept") + F.col("slope") * F.unix_date("day").cast("double")).alias("forecast"),
                       "slope")


SPEND_FORECAST_SQL = f"""
WITH {_DAILY_SQL},
x AS (SELECT product, day, CAST(day - DATE '2026-09-01' AS DOUBLE) AS t, CAST(net_cost AS DOUBLE) AS y
      FROM daily WHERE net_cost IS NOT NULL),
f AS (SELECT product, regr_slope(y, t) AS b, regr_intercept(y, t) AS a FROM x GROUP BY product HAVING count(*) >= 14),
lastd AS (SELECT max(day) AS last_day FROM x),
g AS (SELECT product, a, b, CAST(last_day + CAST(k AS INTEGER) AS DATE) AS day FROM f, lastd, range(1, 8) r(k))
SELECT product, day, a + b * CAST(day - DATE '2026-09-01' AS DOUBLE) AS forecast, b AS slope FROM g
"""


# --- sketches ----------------------------------------------------------------------------

# Relative standard deviation of the distinct-count sketch (about 1%: a 5%
# error is five standard deviations away); groups whose estimate is below
# EXACT_BELOW are counted exactly instead.
DISTINCT_RSD = 0.01
EXACT_BELOW = 100


def approx_distinct_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct resources per period and product; exact for small groups.

    A HyperLogLog sketch per group is merged map-side, so the shuffle moves
    one sketch per group and task.  Groups estimated below ``EXACT_BELOW``
    (where a sketch's rounding matters) are recounted exactly over their
    rows only.
    """
    reports = _reports(spark, tables_dir).select(
        "period_id", F.col("product_product_name").alias("product"), "line_item_resource_id")
    est = (reports.groupBy("period_id", "product")
           .agg(F.approx_count_distinct("line_item_resource_id", DISTINCT_RSD).alias("resources")))
    checkpoint_root(spark)
    est = est.checkpoint(eager=True)
    small = est.where(F.col("resources") < EXACT_BELOW).select("period_id", "product")
    n_small = small.count()
    if n_small == 0:
        return est
    cond = [reports["period_id"].eqNullSafe(small["period_id"]), reports["product"].eqNullSafe(small["product"])]
    exact = (reports.join(small, cond, "left_semi")
             .groupBy("period_id", "product")
             .agg(F.count_distinct("line_item_resource_id").alias("exact")))
    joined = est.join(exact, [est["period_id"].eqNullSafe(exact["period_id"]),
                              est["product"].eqNullSafe(exact["product"])], "left")
    return joined.select(est["period_id"], est["product"],
                         F.coalesce(exact["exact"], est["resources"]).alias("resources"))


APPROX_DISTINCT_RESOURCES_SQL = f"""
WITH {reports_cte('cur_line_items')}
SELECT period_id, product_product_name AS product, count(DISTINCT line_item_resource_id) AS resources
FROM rep GROUP BY 1, 2
"""

# Rank accuracy of the quantile sketch: 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_cost_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive line cost per product."""
    cost = _cost()
    values = (_reports(spark, tables_dir).where(cost > 0)
              .select(F.col("product_product_name").alias("product"), cost.cast("double").alias("v")))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (values.groupBy("product").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("product", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
