"""Period jobs: discovery, parsing, newest periods, aliases, the pending set and checks.

Period catalogues are small (one row per bucket and period), so these jobs
are cheap; they read report tables only through two-column aggregates.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendgauge.functions.periods import parse_compact_utc, parse_period_id, parse_rfc3339
from spendgauge.operators import deliveries
from spendgauge.operators.periods import latest_periods as latest_of
from spendgauge.operators.periods import pending, recency_ranks
from spendgauge.plans.sqlparts import report_key_id, valid_id
from spendgauge.sources.bucket import discovered_reports, valid_report_periods
from spendgauge.sources.tables import (ALLOCATION_ROWS, BUCKET_OBJECTS, CUR_LINE_ITEMS, INGEST_LEDGER,
                                       read_table)


def as_of_column(as_of: str | datetime | None) -> Column:
    """A timestamp literal for ``as_of`` (RFC 3339 text or datetime); now when None."""
    if as_of is None:
        as_of = datetime.now(timezone.utc)
    if isinstance(as_of, datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=timezone.utc)
        as_of = as_of.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return parse_rfc3339(F.lit(as_of))


# --- discovery --------------------------------------------------------------

def period_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report keys of each bucket with their period id, flagging ids under several keys."""
    reports = discovered_reports(read_table(spark, tables_dir, BUCKET_OBJECTS)).select(
        "bucket", "key", "period_id").distinct()
    w = Window.partitionBy("bucket", "period_id")
    return reports.withColumn("duplicate", F.count(F.lit(1)).over(w) > 1)


_REPORTS_SQL = f"""r AS (SELECT DISTINCT bucket, key, {report_key_id('key')} AS period_id
       FROM bucket_objects WHERE suffix(key, '.csv'))"""

PERIOD_DISCOVERY_SQL = f"""
WITH {_REPORTS_SQL}
SELECT bucket, key, period_id, count(*) OVER (PARTITION BY bucket, period_id) > 1 AS duplicate FROM r
"""


def period_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discovered period ids parsed into start and end, with malformed ids classified."""
    ids = discovered_reports(read_table(spark, tables_dir, BUCKET_OBJECTS)).select(
        "bucket", "period_id").distinct()
    p = parse_period_id("period_id")
    return ids.select("bucket", "period_id", p["status"].alias("status"),
                      p["period_start"].alias("period_start"), p["period_end"].alias("period_end"))


PERIOD_PARSE_SQL = f"""
WITH {_REPORTS_SQL},
ids AS (SELECT DISTINCT bucket, period_id FROM r),
p AS (SELECT bucket, period_id, string_split(period_id, '-') AS parts FROM ids),
s AS (SELECT *, CASE WHEN len(parts) <> 2 OR length(parts[2]) <> 14 THEN 'bad_shape'
                     WHEN NOT {valid_id('period_id')} THEN 'bad_date' ELSE 'ok' END AS status FROM p)
SELECT bucket, period_id, status,
       CASE WHEN status = 'ok' AND regexp_full_match(parts[1], '[0-9]{{14}}')
            THEN timezone('UTC', try_strptime(parts[1], '%Y%m%d%H%M%S')) END AS period_start,
       CASE WHEN status = 'ok' THEN timezone('UTC', try_strptime(parts[2], '%Y%m%d%H%M%S')) END AS period_end
FROM s
"""


def latest_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three newest well-formed periods of each bucket, marking the current one."""
    periods = valid_report_periods(read_table(spark, tables_dir, BUCKET_OBJECTS)).select("bucket", "period_id")
    return latest_of(periods).select("bucket", "period_id", "position", "is_current")


_VALID_SQL = f"""v AS (SELECT DISTINCT bucket, {report_key_id('key')} AS period_id FROM bucket_objects
       WHERE suffix(key, '.csv') AND {valid_id(report_key_id('key'))})"""

_LATEST_SQL = f"""{_VALID_SQL},
rk AS (SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY period_id DESC) AS r FROM v),
top AS (SELECT *, count(*) OVER (PARTITION BY bucket) AS n FROM rk WHERE r <= 3)"""

LATEST_PERIODS_SQL = f"""
WITH {_LATEST_SQL}
SELECT bucket, period_id, CAST(n - r + 1 AS INTEGER) AS position, r = 1 AS is_current FROM top
"""


def pending_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest-three periods to fetch: missing from the ledger (``new``) or the newest (``current``)."""
    periods = valid_report_periods(read_table(spark, tables_dir, BUCKET_OBJECTS)).select("bucket", "period_id")
    ledger = read_table(spark, tables_dir, INGEST_LEDGER)
    return pending(latest_of(periods), ledger).select("bucket", "period_id", "reason")


PENDING_PERIODS_SQL = f"""
WITH {_LATEST_SQL},
l AS (SELECT DISTINCT bucket, period_id FROM ingest_ledger)
SELECT t.bucket, t.period_id, CASE WHEN l.period_id IS NULL THEN 'new' ELSE 'current' END AS reason
FROM top t LEFT JOIN l ON t.bucket = l.bucket AND t.period_id = l.period_id
WHERE l.period_id IS NULL OR t.r = 1
"""


def ledger_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger periods gone from the bucket, and valid reports never recorded."""
    valid = valid_report_periods(read_table(spark, tables_dir, BUCKET_OBJECTS)).select(
        "bucket", "period_id", F.lit(True).alias("_b"))
    ledger = read_table(spark, tables_dir, INGEST_LEDGER).select("bucket", "period_id").distinct() \
        .withColumn("_l", F.lit(True))
    both = valid.join(ledger, ["bucket", "period_id"], "full")
    return (both.where(F.col("_b").isNull() | F.col("_l").isNull())
            .select("bucket", "period_id",
                    F.when(F.col("_b").isNull(), F.lit("ledger_only")).otherwise(F.lit("bucket_only")).alias("side")))


LEDGER_ORPHANS_SQL = f"""
WITH {_VALID_SQL},
l AS (SELECT DISTINCT bucket, period_id FROM ingest_ledger)
SELECT bucket, period_id, 'bucket_only' AS side FROM (SELECT * FROM v EXCEPT SELECT * FROM l)
UNION ALL
SELECT bucket, period_id, 'ledger_only' FROM (SELECT * FROM l EXCEPT SELECT * FROM v)
"""


# --- recency ------------------------------------------------------------------

def recency_alias_table(raw: DataFrame) -> DataFrame:
    """``(period_id, rank, alias, rows)`` for every period of a report table."""
    catalogue = deliveries.delivery_catalogue(raw).where(F.col("period_id").isNotNull())
    first = (catalogue.groupBy("period_id")
             .agg(F.min_by("rows", "delivered_at").alias("rows")))
    return recency_ranks(first).select("period_id", "rank", "alias", "rows")


def alias_of(rank: int) -> str:
    """Alias of the report ranked ``rank`` (0 is the current period)."""
    return "report-current.csv" if rank == 0 else f"report-{rank}.csv"


def register_recency_views(raw: DataFrame, columns: list[str] | None = None,
                           only: set[str] | None = None) -> list[tuple[str, str]]:
    """Create one temp view per alias over that period's report; returns (alias, period_id).

    Views hold the table's columns except ``period_id`` and ``delivered_at``
    (or ``columns`` when given).  Each view filters the table on one
    (period, delivery) pair, so a query over an alias reads one period.
    ``only`` limits the views to the named aliases.
    """
    keys = deliveries.first_deliveries(raw)
    cols = columns or [c for c in raw.columns if c not in ("period_id", "delivered_at")]
    out = []
    for rank, key in enumerate(keys):
        alias = alias_of(rank)
        if only is not None and alias not in only:
            continue
        deliveries.rows_of(raw, [key]).select(*[F.col(f"`{c}`") for c in cols]) \
            .createOrReplaceTempView(f"`{alias}`")
        out.append((alias, key.period_id))
    return out


def recency_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every allocation period ranked newest first, with its alias and report row count.

    Also registers the alias views on the session.
    """
    raw = read_table(spark, tables_dir, ALLOCATION_ROWS)
    register_recency_views(raw)
    return recency_alias_table(raw)


RECENCY_ALIASES_SQL = """
WITH f AS (SELECT period_id, min(delivered_at) AS d FROM allocation_rows WHERE period_id IS NOT NULL GROUP BY 1),
c AS (SELECT f.period_id, count(*) AS "rows" FROM allocation_rows a JOIN f
      ON a.period_id = f.period_id AND a.delivered_at = f.d GROUP BY 1),
r AS (SELECT period_id, CAST(row_number() OVER (ORDER BY period_id DESC) - 1 AS INTEGER) AS rank, "rows" FROM c)
SELECT period_id, rank, CASE WHEN rank = 0 THEN 'report-current.csv' ELSE 'report-' || rank || '.csv' END AS alias,
       "rows" FROM r
"""


# --- ledger periods -------------------------------------------------------------

def past_due(ledger: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    """Per distinct ledger period id: its end and whether it ended strictly before ``as_of``."""
    ids = ledger.select("period_id").distinct()
    p = parse_period_id("period_id")
    end = F.when(p["status"] == "ok", p["period_end"])
    return ids.select("period_id", end.alias("period_end"),
                      (end < as_of_column(as_of)).alias("past_due"))


def period_past_due(spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None) -> DataFrame:
    """Whether each recorded billing period has ended by ``as_of`` (default now)."""
    return past_due(read_table(spark, tables_dir, INGEST_LEDGER), as_of)


# --- report-table period checks ---------------------------------------------------

def period_continuity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps and overlaps between consecutive line-item billing periods."""
    ids = read_table(spark, tables_dir, CUR_LINE_ITEMS).select("period_id").distinct() \
        .where(F.col("period_id").isNotNull())
    p = parse_period_id("period_id")
    parsed = ids.select("period_id",
                        parse_compact_utc(F.split("period_id", "-", -1).getItem(0)).alias("s"),
                        p["period_end"].alias("e"))
    w = Window.orderBy("period_id")
    paired = parsed.withColumn("prev_period_id", F.lag("period_id").over(w)) \
        .withColumn("prev_end", F.lag("e").over(w))
    diff = F.unix_seconds("s") - F.unix_seconds("prev_end")
    return (paired.where(F.col("prev_period_id").isNotNull() & (diff != 0))
            .select("prev_period_id", "period_id",
                    F.when(diff > 0, F.lit("gap")).otherwise(F.lit("overlap")).alias("kind"),
                    F.abs(diff).alias("seconds")))


PERIOD_CONTINUITY_CHECK_SQL = """
WITH ids AS (SELECT DISTINCT period_id FROM cur_line_items WHERE period_id IS NOT NULL),
p AS (SELECT period_id,
             epoch(strptime(split_part(period_id, '-', 1), '%Y%m%d%H%M%S'))::BIGINT AS s,
             epoch(strptime(split_part(period_id, '-', 2), '%Y%m%d%H%M%S'))::BIGINT AS e FROM ids),
l AS (SELECT period_id, s, lag(period_id) OVER (ORDER BY period_id) AS prev_period_id,
             lag(e) OVER (ORDER BY period_id) AS prev_e FROM p)
SELECT prev_period_id, period_id, CASE WHEN s > prev_e THEN 'gap' ELSE 'overlap' END AS kind,
       abs(s - prev_e) AS seconds
FROM l WHERE prev_period_id IS NOT NULL AND s <> prev_e
"""


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods whose first delivery came after the first delivery of a newer period."""
    first = (read_table(spark, tables_dir, CUR_LINE_ITEMS).where(F.col("period_id").isNotNull())
             .groupBy("period_id").agg(F.min("delivered_at").alias("delivered_at")))
    newer = first.select(F.col("period_id").alias("_q"), F.col("delivered_at").alias("_qd"))
    # A non-equi self-join of the period catalogue (one row per period, never
    # report rows); only qualifying pairs are produced.
    pairs = first.join(newer, (F.col("_q") > F.col("period_id")) & (F.col("_qd") < F.col("delivered_at")))
    return (pairs.groupBy("period_id", "delivered_at")
            .agg(F.count(F.lit(1)).cast("int").alias("newer_before")))


LATE_DELIVERIES_SQL = """
WITH f AS (SELECT period_id, min(delivered_at) AS delivered_at FROM cur_line_items
           WHERE period_id IS NOT NULL GROUP BY 1)
SELECT a.period_id, a.delivered_at, CAST(count(*) AS INTEGER) AS newer_before
FROM f a JOIN f b ON b.period_id > a.period_id AND b.delivered_at < a.delivered_at
GROUP BY a.period_id, a.delivered_at
"""
