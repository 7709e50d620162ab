"""Looking ahead: how well savings plans are used, and what workloads will cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgauge.functions.numbers import number
from spendgauge.functions.periods import parse_period_id
from spendgauge.operators import deliveries
from spendgauge.plans.spend import FORECAST_DAYS, MIN_HISTORY_DAYS
from spendgauge.sources.tables import ALLOCATION_ROWS, CUR_LINE_ITEMS, read_table

COSTS = ["cpuCost", "ramCost", "networkCost", "loadBalancerCost", "pvCost"]
ORIGIN = "timestamp'2026-09-01 00:00:00Z'"
DAY = 86400.0


def plan_utilization(reports: DataFrame, usage: DataFrame, fees: DataFrame) -> DataFrame:
    """Per period and owning account: the plans' fee, the part covered usage used up, and the rest.

    Usage counts for the account that owns the plan, whichever account ran it.
    Lines without a plan, and plans without a fee in the period, are left out.
    """
    zero = F.lit(0).cast("decimal(38,10)")
    owned = fees.select("period_id", "savings_plan_id", "account_id", number("recurring_fee").alias("fee"))
    drawn = (reports.where("line_item_line_item_type = 'SavingsPlanCoveredUsage'")
             .select("period_id", F.col("identity_line_item_id").alias("line_item_id"))
             .join(usage, "line_item_id").groupBy("period_id", "savings_plan_id")
             .agg(F.sum(number("effective_cost")).alias("used")))
    per_account = (owned.join(drawn, ["period_id", "savings_plan_id"], "left").groupBy("period_id", "account_id")
                   .agg(F.coalesce(F.sum("fee"), zero).cast("decimal(38,10)").alias("fee"),
                        F.coalesce(F.sum("used"), zero).cast("decimal(38,10)").alias("used")))
    rest = F.col("fee").cast("decimal(37,10)") - F.col("used").cast("decimal(37,10)")
    return per_account.select(
        "period_id", "account_id", "fee", "used", rest.cast("decimal(38,10)").alias("unused"),
        F.when(F.col("fee") > 0, F.col("used").cast("double") / F.col("fee").cast("double")).alias("utilization"))


def savings_plan_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unused savings-plan commitment per period and account."""
    return plan_utilization(deliveries.reports(read_table(spark, tables_dir, CUR_LINE_ITEMS)),
                            read_table(spark, tables_dir, "savings_plan_usage"),
                            read_table(spark, tables_dir, "savings_plan_fees"))


def forecast_workloads(reports: DataFrame) -> DataFrame:
    """Daily cost of each workload for the week after the last period, from a straight line.

    The line is fitted to cost per day at each period's midpoint, weighted by
    the period's length; workloads in fewer than 14 reports get none.
    """
    periods = reports.select("period_id").distinct().select("period_id", parse_period_id("period_id").alias("p"))
    seconds = F.unix_timestamp("p.period_end") - F.unix_timestamp("p.period_start")
    periods = periods.select("period_id", "p.period_end", (seconds / DAY).alias("w"), (
        (F.unix_timestamp("p.period_start") + seconds / 2 - F.unix_timestamp(F.expr(ORIGIN))) / DAY).alias("t")).where("w > 0")
    cost = sum((F.coalesce(F.when(number(c) > 0, number(c)), F.lit(0)).cast("decimal(34,10)") for c in COSTS),
               F.lit(0).cast("decimal(34,10)"))
    costs = reports.where("name is not null").groupBy("period_id", "name").agg(F.sum(cost).cast("double").alias("cost"))
    points = costs.join(periods, "period_id").select("name", "w", "t", (F.col("cost") / F.col("w")).alias("y"))
    fit = (points.groupBy("name").agg(
        F.count("*").alias("n"), F.sum("w").alias("w"), F.sum(F.expr("w * t")).alias("wt"), F.sum(F.expr("w * y")).alias("wy"),
        F.sum(F.expr("w * t * t")).alias("wtt"), F.sum(F.expr("w * t * y")).alias("wty")).where(F.col("n") >= MIN_HISTORY_DAYS)
        .withColumn("slope", F.expr("try_divide(w * wty - wt * wy, w * wtt - wt * wt)"))
        .withColumn("level", F.expr("(wy - slope * wt) / w")))
    last = periods.agg(F.date_format(F.max("period_end"), "yyyy-MM-dd").alias("d")).first()["d"]
    ahead = F.explode(F.sequence(F.lit(1), F.lit(FORECAST_DAYS)))
    noon = F.datediff("day", F.to_date(F.lit("2026-09-01"))) + 0.5
    days = fit.withColumn("ahead", ahead).withColumn("day", F.date_add(F.to_date(F.lit(last)), F.col("ahead")))
    return days.select("name", "day", (F.col("level") + F.col("slope") * noon).alias("forecast"), "slope")


def workload_cost_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of every workload on each of the seven days after the data ends."""
    return forecast_workloads(deliveries.reports(read_table(spark, tables_dir, ALLOCATION_ROWS)))
