"""Workload cost series: last-write series, state upserts, trends and rankings.

A workload's cost in a report is the sum over its rows of the five
components, each counted only when its cost is positive.  It is
published as ``cost_report_workload_cost{name="..."}``; a later write of
the same series replaces its value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendgauge.functions.labels import sorted_labels
from spendgauge.operators import allocation as alloc
from spendgauge.operators import deliveries
from spendgauge.operators.ordering import top_k
from spendgauge.operators.samples import DEFAULT_PREFIX
from spendgauge.operators.series_state import read_state, upsert
from spendgauge.plans.sqlparts import current_report_cte, reports_cte, row_positive_cost
from spendgauge.session import work_dir
from spendgauge.sources.tables import ALLOCATION_ROWS, read_table

WORKLOAD_METRIC = "workload_cost"


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ALLOCATION_ROWS)


def workload_samples(report: DataFrame, by: list[str] | None = None, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Workload cost samples ``(metric, labels, value, *by)`` of a report."""
    by = list(by or [])
    costs = alloc.workload_costs(report, by)
    return costs.select(F.lit(prefix + WORKLOAD_METRIC).alias("metric"),
                        sorted_labels({"name": F.col("name")}).alias("labels"),
                        F.col("cost").cast("double").alias("value"), *by)


def _name_of(labels: str = "labels") -> F.Column:
    return F.col(labels)[0]["value"]


# --- last write ---------------------------------------------------------------

def series_last_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workload series written once per period in period order; the last write wins."""
    samples = workload_samples(deliveries.reports(_rows(spark, tables_dir)), by=["period_id"])
    last = (samples.groupBy("metric", "labels")
            .agg(F.max_by("value", "period_id").alias("value"), F.max("period_id").alias("period_id")))
    return last.select(_name_of().alias("name"), "value", "period_id")


SERIES_LAST_WRITE_SQL = f"""
WITH {reports_cte('allocation_rows')},
c AS (SELECT period_id, name, sum({row_positive_cost()}) AS cost FROM rep WHERE name IS NOT NULL GROUP BY 1, 2)
SELECT name, CAST(arg_max(cost, period_id) AS DOUBLE) AS value, max(period_id) AS period_id FROM c GROUP BY name
"""


# --- state upsert ----------------------------------------------------------------

def apply_refresh(refresh: DataFrame, state_location: str) -> DataFrame:
    """Upsert a refresh's ``(name, value, source)`` series into the stored state; returns the state."""
    upsert(refresh, state_location, ["name"])
    return read_state(refresh.sparkSession, state_location)


def series_state_upsert(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """State of the previous period's series, merged with the current period's refresh."""
    raw = _rows(spark, tables_dir)
    out = output_dir or work_dir(spark, "series_state_upsert")
    state = f"{out}/state"
    previous = alloc.workload_costs(deliveries.current_report(raw, rank=1))
    current = alloc.workload_costs(deliveries.current_report(raw, rank=0))
    upsert(previous.select("name", F.col("cost").cast("double").alias("value"), F.lit("state").alias("source")),
           state, ["name"])
    refresh = current.select("name", F.col("cost").cast("double").alias("value"), F.lit("refresh").alias("source"))
    return apply_refresh(refresh, state).select("name", "value", "source")


SERIES_STATE_UPSERT_SQL = f"""
WITH {current_report_cte('allocation_rows', 'cur', 0)},
{current_report_cte('allocation_rows', 'prev', 1)},
c AS (SELECT name, sum({row_positive_cost()}) AS cost FROM cur WHERE name IS NOT NULL GROUP BY 1),
p AS (SELECT name, sum({row_positive_cost()}) AS cost FROM prev WHERE name IS NOT NULL GROUP BY 1)
SELECT coalesce(c.name, p.name) AS name, CAST(coalesce(c.cost, p.cost) AS DOUBLE) AS value,
       CASE WHEN c.name IS NOT NULL THEN 'refresh' ELSE 'state' END AS source
FROM c FULL JOIN p ON c.name = p.name
"""


def series_snapshot_latest_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The series set by the latest refresh only: the current period's workload costs.

    Deliveries are applied in time order and a refresh always publishes the
    greatest loaded period, so the last refresh publishes the greatest
    period of the whole table.
    """
    raw = _rows(spark, tables_dir)
    keys = deliveries.newest_first_deliveries(raw, 1)
    if not keys:
        return spark.createDataFrame([], "name string, value double, period_id string")
    costs = alloc.workload_costs(deliveries.rows_of(raw, keys))
    return costs.select("name", F.col("cost").cast("double").alias("value"),
                        F.lit(keys[0].period_id).alias("period_id"))


SERIES_SNAPSHOT_LATEST_REFRESH_SQL = f"""
WITH {current_report_cte('allocation_rows')}
SELECT name, CAST(sum({row_positive_cost()}) AS DOUBLE) AS value, max(period_id) AS period_id
FROM rep WHERE name IS NOT NULL GROUP BY name
"""


# --- comparisons -------------------------------------------------------------------

def period_over_period_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each workload's cost in the current period against the previous period."""
    raw = _rows(spark, tables_dir)
    cur = alloc.workload_costs(deliveries.current_report(raw, 0)).select("name", F.col("cost").alias("c"))
    prev = alloc.workload_costs(deliveries.current_report(raw, 1)).select("name", F.col("cost").alias("p"))
    both = cur.join(prev, "name", "full")
    zero = F.lit(0).cast("decimal(37,10)")
    c = F.coalesce(F.col("c").cast("decimal(37,10)"), zero)
    p = F.coalesce(F.col("p").cast("decimal(37,10)"), zero)
    return both.select(
        "name",
        c.cast("double").alias("current_cost"),
        p.cast("double").alias("previous_cost"),
        (c - p).cast("double").alias("change"),
        F.when(p > 0, (c - p).cast("double") / p.cast("double")).alias("pct_change"),
        F.when(F.col("p").isNull(), F.lit("new")).when(F.col("c").isNull(), F.lit("gone"))
        .otherwise(F.lit("both")).alias("status"))


PERIOD_OVER_PERIOD_CHANGE_SQL = f"""
WITH {current_report_cte('allocation_rows', 'cur', 0)},
{current_report_cte('allocation_rows', 'prev', 1)},
c AS (SELECT name, sum({row_positive_cost()}) AS cost FROM cur WHERE name IS NOT NULL GROUP BY 1),
p AS (SELECT name, sum({row_positive_cost()}) AS cost FROM prev WHERE name IS NOT NULL GROUP BY 1)
SELECT coalesce(c.name, p.name) AS name,
       CAST(coalesce(c.cost, 0) AS DOUBLE) AS current_cost, CAST(coalesce(p.cost, 0) AS DOUBLE) AS previous_cost,
       CAST(coalesce(c.cost, 0) - coalesce(p.cost, 0) AS DOUBLE) AS change,
       CASE WHEN coalesce(p.cost, 0) > 0 THEN CAST(coalesce(c.cost, 0) - coalesce(p.cost, 0) AS DOUBLE)
            / CAST(p.cost AS DOUBLE) END AS pct_change,
       CASE WHEN p.name IS NULL THEN 'new' WHEN c.name IS NULL THEN 'gone' ELSE 'both' END AS status
FROM c FULL JOIN p ON c.name = p.name
"""


def workload_cost_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every workload's cost per period with the change since its previous period."""
    costs = alloc.workload_costs(deliveries.reports(_rows(spark, tables_dir)), by=["period_id"])
    w = Window.partitionBy("name").orderBy("period_id")
    trend = (costs.withColumn("prev_period_id", F.lag("period_id").over(w))
             .withColumn("prev_cost", F.lag("cost").over(w)))
    return trend.select("period_id", "name", F.col("cost").cast("double").alias("cost"), "prev_period_id",
                        F.col("prev_cost").cast("double").alias("prev_cost"),
                        (F.col("cost").cast("decimal(37,10)") - F.col("prev_cost").cast("decimal(37,10)"))
                        .cast("double").alias("change"))


WORKLOAD_COST_TREND_SQL = f"""
WITH {reports_cte('allocation_rows')},
c AS (SELECT period_id, name, sum({row_positive_cost()}) AS cost FROM rep WHERE name IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, lag(period_id) OVER w AS prev_period_id, lag(cost) OVER w AS prev_cost FROM c
      WINDOW w AS (PARTITION BY name ORDER BY period_id))
SELECT period_id, name, CAST(cost AS DOUBLE) AS cost, prev_period_id, CAST(prev_cost AS DOUBLE) AS prev_cost,
       CAST(cost - prev_cost AS DOUBLE) AS change FROM t
"""


def top_workloads_by_cost(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` costliest workloads of each allocation period (ties by name)."""
    costs = alloc.workload_costs(deliveries.reports(_rows(spark, tables_dir)), by=["period_id"])
    ranked = top_k(costs, ["period_id"], [F.col("cost").desc(), F.col("name").asc()], k)
    return ranked.select("period_id", F.col("rank").cast("int").alias("rank"), "name",
                         F.col("cost").cast("double").alias("cost"))


TOP_WORKLOADS_BY_COST_SQL = f"""
WITH {reports_cte('allocation_rows')},
c AS (SELECT period_id, name, sum({row_positive_cost()}) AS cost FROM rep WHERE name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY period_id ORDER BY cost DESC, name ASC) AS rk FROM c)
SELECT period_id, CAST(rk AS INTEGER) AS rank, name, CAST(cost AS DOUBLE) AS cost FROM r WHERE rk <= 10
"""


# --- churn ----------------------------------------------------------------------

def count_churn(raw: DataFrame) -> DataFrame:
    """How the workload series change at each refresh, in the order in which reports were first delivered.

    A refresh publishes the series of the greatest period loaded so far.  Only a
    refresh that brings a new greatest period compares series; a late report
    publishes the same ones again.
    """
    periods = raw.where("period_id is not null").groupBy("period_id").agg(F.min("delivered_at").alias("first"))
    # These windows see one row per period, never report rows.
    arrival = Window.orderBy("first", "period_id")
    refreshes = (periods.select(F.row_number().over(arrival).alias("refresh"), F.col("period_id").alias("loaded_period"),
                                F.max("period_id").over(arrival).alias("current_period"))
                 .withColumn("previous", F.lag("current_period").over(Window.orderBy("refresh"))))
    moves = refreshes.where("loaded_period = current_period").select("current_period", "previous")
    costs = alloc.workload_costs(deliveries.reports(raw), by=["period_id"])
    new = costs.join(moves, F.col("period_id") == F.col("current_period")).select("current_period", "name", F.col("cost").alias("new"))
    old = costs.join(moves, F.col("period_id") == F.col("previous")).select("current_period", "name", F.col("cost").alias("old"))
    series = (new.unionByName(old, allowMissingColumns=True).groupBy("current_period", "name")
              .agg(F.max("new").alias("new"), F.max("old").alias("old")))
    counts = series.groupBy("current_period").agg(
        F.count("new").alias("_all"), F.count_if(F.expr("new is not null and old is null")).alias("appeared"),
        F.count_if(F.expr("new <> old")).alias("changed"), F.count_if(F.expr("new = old")).alias("unchanged"),
        F.count_if(F.expr("new is null")).alias("disappeared"))
    moved = F.col("loaded_period") == F.col("current_period")
    count = lambda name, otherwise: F.coalesce(F.when(moved, F.col(name)).otherwise(otherwise), F.lit(0)).alias(name)
    return refreshes.join(counts, "current_period", "left").select(
        "refresh", "loaded_period", "current_period", count("appeared", F.lit(0)), count("changed", F.lit(0)),
        count("unchanged", F.col("_all")), count("disappeared", F.lit(0)))


def series_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workload series that appear, change, stay and disappear at each refresh."""
    return count_churn(_rows(spark, tables_dir))


SERIES_CHURN_SQL = f"""
WITH {reports_cte('allocation_rows')},
f AS (SELECT period_id, min(delivered_at) AS first FROM allocation_rows WHERE period_id IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(row_number() OVER w AS INTEGER) AS refresh, period_id AS loaded_period, max(period_id) OVER w AS current_period
      FROM f WINDOW w AS (ORDER BY first, period_id)),
s AS (SELECT r.refresh, c.name, c.cost FROM r JOIN (
        SELECT period_id, name, sum({row_positive_cost()}) AS cost FROM rep WHERE name IS NOT NULL GROUP BY 1, 2) c
      ON c.period_id = r.current_period),
d AS (SELECT coalesce(a.refresh, b.refresh + 1) AS refresh, a.cost AS new, b.cost AS old
      FROM s a FULL JOIN s b ON a.refresh = b.refresh + 1 AND a.name = b.name)
SELECT r.refresh, r.loaded_period, r.current_period, count(new) FILTER (WHERE old IS NULL) AS appeared,
       count(*) FILTER (WHERE new <> old) AS changed, count(*) FILTER (WHERE new = old) AS unchanged,
       count(old) FILTER (WHERE new IS NULL) AS disappeared
FROM r LEFT JOIN d USING (refresh) GROUP BY ALL
"""
