"""Savings plans: what usage really cost under them, and how much to commit to next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgauge.functions.numbers import NUMBER_TYPE, number
from spendgauge.functions.periods import parse_report_time
from spendgauge.operators import deliveries
from spendgauge.operators.line_items import COST
from spendgauge.plans.sqlparts import num, reports_cte
from spendgauge.sources.tables import CUR_LINE_ITEMS, read_table

PLAN_USAGE = "savings_plan_usage"
PLAN_FEES = "savings_plan_fees"
TYPE = "line_item_line_item_type"
COVERED = "SavingsPlanCoveredUsage"
NEGATION = "SavingsPlanNegation"
MONEY = "decimal(38,10)"


def _or_zero(text: str) -> Column:
    return F.coalesce(number(text), F.lit(0).cast(NUMBER_TYPE))


def covered_lines(lines: DataFrame, usage: DataFrame) -> DataFrame:
    """Lines that a savings plan covers, with the plan and the part of its fee they used (NULL if unrecorded)."""
    drawn = usage.select(F.col("line_item_id").alias("identity_line_item_id"), "savings_plan_id", "effective_cost")
    return lines.where(F.col(TYPE) == COVERED).join(drawn, "identity_line_item_id", "left")


# --- amortized cost -----------------------------------------------------------------

def amortize(lines: DataFrame, usage: DataFrame, fees: DataFrame) -> DataFrame:
    """Billed and amortized cost per period, account and product.

    Covered usage costs what it drew from its plan, and negations cost
    nothing.  Each owner of plans has one more row, without a product: the
    fees billed, and the part of them that no usage drew.
    """
    zero = F.lit(0).cast(NUMBER_TYPE)
    keys = ["period_id", F.col("line_item_usage_account_id").alias("account_id"), F.col("line_item_product_code").alias("product_code")]
    covered = covered_lines(lines, usage)
    own_cost = F.when(F.col(TYPE).isin(COVERED, NEGATION), zero).otherwise(_or_zero(COST))
    by_use = (lines.select(*keys, _or_zero(COST).alias("billed"), own_cost.alias("amortized"))
              .unionByName(covered.select(*keys, zero.alias("billed"), _or_zero("effective_cost").alias("amortized")))
              .groupBy("period_id", "account_id", "product_code"))
    drawn = (covered.where("savings_plan_id is not null").groupBy("period_id", "savings_plan_id")
             .agg(F.sum(_or_zero("effective_cost")).alias("drawn")))
    left = F.col("fee").cast("decimal(37,10)") - F.coalesce("drawn", zero).cast("decimal(37,10)")
    by_plan = (fees.select("period_id", "savings_plan_id", "account_id", _or_zero("recurring_fee").alias("fee"))
               .join(drawn, ["period_id", "savings_plan_id"], "left")
               .select("period_id", "account_id", F.lit(None).cast("string").alias("product_code"), F.col("fee").alias("billed"),
                       F.greatest(left, zero).alias("amortized"))
               .groupBy("period_id", "account_id", "product_code"))
    sums = [F.sum("billed").cast(MONEY).alias("billed_cost"), F.sum("amortized").cast(MONEY).alias("amortized_cost")]
    return by_use.agg(*sums).unionByName(by_plan.agg(*sums))


def amortized_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bill restated by what usage really cost, with unused savings plan fees kept visible."""
    return amortize(deliveries.reports(read_table(spark, tables_dir, CUR_LINE_ITEMS)),
                    read_table(spark, tables_dir, PLAN_USAGE), read_table(spark, tables_dir, PLAN_FEES))


AMORTIZED_COST_SQL = f"""
WITH {reports_cte('cur_line_items')},
lines AS (SELECT r.period_id, r.line_item_usage_account_id AS account_id, r.line_item_product_code AS product_code, r.{TYPE} AS type,
                 coalesce({num('r.' + COST)}, 0) AS cost, u.savings_plan_id, coalesce({num('u.effective_cost')}, 0) AS drawn
          FROM rep r LEFT JOIN savings_plan_usage u ON u.line_item_id = r.identity_line_item_id AND r.{TYPE} = '{COVERED}'),
fees AS (SELECT *, coalesce({num('recurring_fee')}, 0) AS fee FROM savings_plan_fees),
plans AS (SELECT period_id, savings_plan_id, sum(drawn) AS drawn FROM lines WHERE savings_plan_id IS NOT NULL GROUP BY ALL)
SELECT period_id, account_id, product_code, sum(cost) AS billed_cost,
       sum(CASE WHEN type = '{NEGATION}' THEN 0 WHEN type = '{COVERED}' THEN drawn ELSE cost END) AS amortized_cost
FROM lines GROUP BY ALL
UNION ALL
SELECT period_id, account_id, NULL, sum(fee), sum(greatest(fee - coalesce(drawn, 0), 0))
FROM fees LEFT JOIN plans USING (period_id, savings_plan_id) GROUP BY ALL
"""


# --- how much to commit to -------------------------------------------------------------

def plan_commitments(lines: DataFrame, usage: DataFrame) -> DataFrame:
    """The hourly commitment per product that makes its usage outside savings plans cheapest.

    A commitment of ``c`` covers demand up to ``c / ratio`` in every hour.  One
    more unit of cover pays off while the share of hours whose demand exceeds
    it is above the price ratio, so the best cover is 0 or the demand of one hour.
    An array per product holds its demand by hour: under 9,000 numbers a year,
    however many lines there are.
    """
    cost = number(COST)
    priced = lines.withColumn("cost", cost).where("cost > 0")
    ratios = (covered_lines(priced, usage).withColumn("effective", number("effective_cost")).where("effective > 0")
              .groupBy("line_item_product_code").agg(F.sum("effective").cast(NUMBER_TYPE).alias("effective"),
                                                     F.sum("cost").cast(NUMBER_TYPE).alias("full")))
    hour = F.floor(F.unix_timestamp(parse_report_time("line_item_usage_start_date")) / 3600)
    demand = (priced.where(F.col(TYPE) == "Usage").groupBy("line_item_product_code", hour.alias("hour"))
              .agg(F.sum("cost").cast("double").alias("demand")).where("hour is not null"))
    hours = demand.agg(F.count_distinct("hour")).first()[0]
    products = demand.groupBy("line_item_product_code").agg(F.sort_array(F.collect_list("demand")).alias("demands"))
    # So many hours may exceed the best cover; decimals keep ties exact.
    exceeding = F.expr(f"(cast({hours} as decimal(9,0)) * effective) div full")
    cover = F.when(F.size("demands") <= exceeding, 0.0).otherwise(
        F.element_at("demands", (F.size("demands") - F.least(exceeding, F.size("demands") - 1)).cast("int")))
    excess = F.expr("aggregate(demands, 0D, (total, d) -> total + greatest(d - cover, 0D))")
    return (products.join(ratios, "line_item_product_code").withColumn("cover", cover)
            .withColumn("price_ratio", F.col("effective").cast("double") / F.col("full").cast("double"))
            .withColumn("commitment", F.col("cover") * F.col("price_ratio"))
            .select(F.col("line_item_product_code").alias("product_code"), "price_ratio", "commitment",
                    F.expr("aggregate(demands, 0D, (total, d) -> total + d)").alias("on_demand_cost"),
                    (F.col("commitment") * hours + excess).alias("planned_cost")))


def commitment_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommended hourly savings plan commitment per product, and what it would have saved."""
    return plan_commitments(deliveries.reports(read_table(spark, tables_dir, CUR_LINE_ITEMS)), read_table(spark, tables_dir, PLAN_USAGE))


COMMITMENT_PLAN_SQL = f"""
WITH {reports_cte('cur_line_items')},
lines AS (SELECT line_item_product_code AS product_code, identity_line_item_id AS id, {TYPE} AS type, {num(COST)} AS cost,
                 date_trunc('hour', try_strptime(line_item_usage_start_date, '%Y-%m-%dT%H:%M:%SZ')) AS hour
          FROM rep WHERE {num(COST)} > 0),
ratios AS (SELECT product_code, sum({num('effective_cost')})::DOUBLE / sum(cost)::DOUBLE AS r
           FROM lines JOIN savings_plan_usage ON line_item_id = id
           WHERE type = '{COVERED}' AND {num('effective_cost')} > 0 GROUP BY ALL),
demand AS (SELECT product_code, hour, sum(cost)::DOUBLE AS d FROM lines WHERE type = 'Usage' AND hour IS NOT NULL GROUP BY ALL),
n AS (SELECT count(DISTINCT hour) AS hours FROM demand),
covers AS (SELECT DISTINCT product_code, d AS x FROM demand UNION SELECT DISTINCT product_code, 0 FROM demand),
costs AS (SELECT c.product_code, r, x, hours * x * r + sum(greatest(d - x, 0)) AS total, sum(d) AS on_demand
          FROM covers c JOIN demand USING (product_code) JOIN ratios USING (product_code), n
          GROUP BY c.product_code, r, x, hours)
SELECT product_code, r AS price_ratio, x * r AS commitment, on_demand AS on_demand_cost, total AS planned_cost
FROM costs QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY round(total, 6), x) = 1
"""
