"""Loading reports: incremental ingest, backfill, startup sync and the ledger merge.

Loaded reports live in a Parquet table partitioned by ``period_id``.  Every
load writes with dynamic partition overwrite, so a retried or repeated load
replaces exactly the partitions it loads and nothing else; the ledger is
written only after the load has committed, as a new ledger version.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgauge.functions.periods import parse_rfc3339
from spendgauge.operators import deliveries
from spendgauge.operators.periods import latest_periods
from spendgauge.plans.periods import as_of_column
from spendgauge.session import work_dir
from spendgauge.sources.bucket import discovered_reports, list_objects, one_file_per_period, valid_report_periods
from spendgauge.sources.ledger import merge_seen, read_ledger, write_ledger
from spendgauge.sources.reports import list_report_files, read_reports
from spendgauge.sources.tables import (ALLOCATION_ROWS, BUCKET_OBJECTS, INGEST_LEDGER, latest_version,
                                       partition_values, read_table, table_path, write_new_version,
                                       write_partitioned)


def _recorded_ids(ledger: DataFrame, bucket: str) -> set[str]:
    """Period ids the ledger holds for ``bucket`` (any first-seen value counts)."""
    rows = ledger.where(F.col("bucket") == bucket).select("period_id").distinct().collect()
    return {r["period_id"] for r in rows}


def load_periods(raw: DataFrame, keys: list[deliveries.Delivery], table: str) -> list[str]:
    """Write the rows of the given deliveries into the period-partitioned ``table``."""
    if not keys:
        return []
    write_partitioned(deliveries.rows_of(raw, keys), table, "period_id")
    return [k.period_id for k in keys]


def read_loaded(spark: SparkSession, table: str, schema, period_ids: list[str]) -> DataFrame:
    """Rows of ``period_ids`` from a loaded table, with the source table's schema and column order."""
    if not period_ids:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(table)
    return df.where(F.col("period_id").isin(period_ids)).select(*[F.col(f"`{c}`") for c in schema.names])


# --- incremental ingest ------------------------------------------------------

def ingest_pending(raw: DataFrame, ledger_location: str, bucket: str, table: str,
                   as_of: str | datetime | None = None) -> list[str]:
    """Load the pending periods of a report table and record them in the ledger.

    Pending periods are those the ledger does not hold for ``bucket``, plus
    always the current (greatest) period; each is loaded from its first
    delivery only.  Returns the loaded period ids.
    """
    spark = raw.sparkSession
    ledger = read_ledger(spark, ledger_location)
    recorded = _recorded_ids(ledger, bucket)
    keys = deliveries.first_deliveries(raw)
    current = keys[0].period_id if keys else None
    todo = [k for k in keys if k.period_id not in recorded or k.period_id == current]
    loaded = load_periods(raw, todo, table)
    seen = spark.createDataFrame([(bucket, p) for p in loaded], "bucket string, period_id string")
    write_ledger(merge_seen(ledger, seen, as_of_column(as_of)), ledger_location)
    return loaded


def report_ingest(spark: SparkSession, tables_dir: str, bucket: str,
                  output_dir: str | None = None) -> DataFrame:
    """Incrementally load the pending allocation reports; returns the loaded rows.

    The ledger starts from the warehouse's ``ingest_ledger`` table and new
    versions are written under ``output_dir``.
    """
    raw = read_table(spark, tables_dir, ALLOCATION_ROWS)
    out = output_dir or work_dir(spark, "report_ingest")
    ledger_location = f"{out}/ledger"
    write_ledger_seed(spark, table_path(tables_dir, INGEST_LEDGER), ledger_location)
    loaded = ingest_pending(raw, ledger_location, bucket, f"{out}/reports")
    return read_loaded(spark, f"{out}/reports", raw.schema, loaded)


def write_ledger_seed(spark: SparkSession, source: str, location: str) -> None:
    """Start a ledger location from an existing ledger table when it has no version yet."""
    if latest_version(spark, location) is None:
        write_new_version(spark.read.parquet(source).coalesce(1), location)


# --- backfill ------------------------------------------------------------------

def backfill(raw: DataFrame, table: str) -> list[str]:
    """Load the first delivery of every period not yet in ``table``; returns loaded ids."""
    spark = raw.sparkSession
    present = set(partition_values(spark, table, "period_id"))
    todo = [k for k in deliveries.first_deliveries(raw) if k.period_id not in present]
    return load_periods(raw, todo, table)


def delivery_summary(raw: DataFrame) -> DataFrame:
    """Per period: first delivery time, its row count and the number of later deliveries."""
    catalogue = deliveries.delivery_catalogue(raw).where(F.col("period_id").isNotNull())
    return (catalogue.groupBy("period_id").agg(
        F.min("delivered_at").alias("delivered_at"),
        F.min_by("rows", "delivered_at").alias("row_count"),
        (F.count_distinct("delivered_at") - 1).cast("int").alias("later_deliveries")))


def report_backfill(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load every period's first delivery once into a partitioned table and summarise it."""
    raw = read_table(spark, tables_dir, ALLOCATION_ROWS)
    out = output_dir or work_dir(spark, "report_backfill")
    backfill(raw, f"{out}/reports")
    return delivery_summary(raw)


REPORT_BACKFILL_SQL = """
WITH c AS (SELECT period_id, delivered_at, count(*) AS n FROM allocation_rows WHERE period_id IS NOT NULL GROUP BY 1, 2)
SELECT period_id, min(delivered_at) AS delivered_at, arg_min(n, delivered_at) AS row_count,
       CAST(count(DISTINCT delivered_at) - 1 AS INTEGER) AS later_deliveries
FROM c GROUP BY period_id
"""


# --- startup sync ------------------------------------------------------------------

def sync_bucket(objects: DataFrame, reports_source: DataFrame, ledger_location: str, bucket: str,
                table: str, as_of: str | datetime | None = None) -> DataFrame:
    """Discover a bucket's newest three periods, load those pending, then record them.

    Returns ``(period_id, rank, loaded, first_seen)`` for the newest three
    valid ids.  ``reports_source`` supplies report rows with ``period_id``
    and ``delivered_at``: a table of delivered rows, or a function of the
    wanted period ids (see ``bucket_reports``) so only those reports are read.
    """
    spark = objects.sparkSession
    periods = valid_report_periods(objects.where(F.col("bucket") == bucket)).select("bucket", "period_id")
    latest = latest_periods(periods).select("period_id", "position", "is_current").collect()
    latest.sort(key=lambda r: r["period_id"], reverse=True)
    ledger = read_ledger(spark, ledger_location)
    recorded = _recorded_ids(ledger, bucket)
    rows = [(r["period_id"], rank + 1, r["period_id"] not in recorded or rank == 0)
            for rank, r in enumerate(latest)]
    present = set(partition_values(spark, table, "period_id"))
    wanted = {p for p, _, loaded in rows if loaded and p not in present}
    if wanted:
        source = reports_source(sorted(wanted)) if callable(reports_source) else reports_source
        source = source.where(F.col("period_id").isin(sorted(wanted)))
        load_periods(source, deliveries.first_deliveries(source), table)
    seen = spark.createDataFrame([(bucket, p) for p, _, _ in rows], "bucket string, period_id string")
    merged = merge_seen(ledger, seen, as_of_column(as_of))
    write_ledger(merged, ledger_location)
    result = spark.createDataFrame(rows, "period_id string, rank int, loaded boolean")
    times = merged.where(F.col("bucket") == bucket).select("period_id", "first_seen")
    return result.join(times, "period_id", "left")


def report_sync(spark: SparkSession, tables_dir: str, bucket: str, as_of: str | datetime | None = None,
                output_dir: str | None = None) -> DataFrame:
    """Startup sync of one bucket against the warehouse ledger; reports come from allocation_rows."""
    out = output_dir or work_dir(spark, "report_sync")
    ledger_location = f"{out}/ledger"
    write_ledger_seed(spark, table_path(tables_dir, INGEST_LEDGER), ledger_location)
    result = sync_bucket(read_table(spark, tables_dir, BUCKET_OBJECTS),
                         read_table(spark, tables_dir, ALLOCATION_ROWS),
                         ledger_location, bucket, f"{out}/reports", as_of)
    result.write.mode("overwrite").parquet(f"{out}/result")
    return spark.read.parquet(f"{out}/result")


# --- ledger merge ----------------------------------------------------------------------

def newest_seen(objects: DataFrame) -> DataFrame:
    """Per bucket, the three greatest distinct valid report ids."""
    periods = valid_report_periods(objects).select("bucket", "period_id")
    return latest_periods(periods).select("bucket", "period_id")


def ingest_ledger_merge(spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None,
                        output_dir: str | None = None) -> DataFrame:
    """Merge the newest discovered periods into the ledger and commit it as a new version."""
    ledger = read_table(spark, tables_dir, INGEST_LEDGER)
    merged = merge_seen(ledger, newest_seen(read_table(spark, tables_dir, BUCKET_OBJECTS)), as_of_column(as_of))
    out = output_dir or work_dir(spark, "ingest_ledger_merge")
    path = write_ledger(merged, out)
    written = spark.read.parquet(path)
    return written.select("bucket", "period_id", parse_rfc3339("first_seen").alias("first_seen"))



# --- report files -----------------------------------------------------------------------

def load_report_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every CSV report under ``folder`` by header name, every column as text.

    Reports whose headers differ are unioned by column name; a column a
    report lacks is NULL there.  ``key=value`` folders (such as
    ``period_id=<id>``) become columns, and ``ragged`` flags rows whose field
    count does not match their header.
    """
    return read_reports(spark, list_report_files(spark, folder), base_path=folder)


def bucket_reports(spark: SparkSession, bucket_path: str, period_ids: list[str] | None = None) -> DataFrame:
    """The CSV reports of a bucket folder as rows with ``period_id`` and ``delivered_at``.

    Report keys end exactly in ``.csv``; the period id is the key's base
    name and the delivery time the file's modification time.  With
    ``period_ids`` only those reports are read.
    """
    found = discovered_reports(list_objects(spark, bucket_path))
    if period_ids is not None:
        found = found.where(F.col("period_id").isin(period_ids))
    root = bucket_path.rstrip("/")
    paths = sorted(f"{root}/{r['key']}" for r in one_file_per_period(found.select("key"), "key").collect())
    if not paths:
        return spark.createDataFrame([], "period_id string, delivered_at timestamp")
    rows = read_reports(spark, paths)
    return (rows.withColumn("period_id", F.regexp_extract("source_path", r"([^/]*)\.csv$", 1))
            .withColumn("delivered_at", F.col("modified_at"))
            .drop("source_path", "modified_at"))


def sync_bucket_folder(spark: SparkSession, bucket_path: str, ledger_location: str, bucket: str, table: str,
                       as_of: str | datetime | None = None) -> DataFrame:
    """Startup sync straight from a bucket folder: list it, read only the reports to load, record them."""
    objects = list_objects(spark, bucket_path, bucket)
    return sync_bucket(objects, lambda wanted: bucket_reports(spark, bucket_path, wanted),
                       ledger_location, bucket, table, as_of)
