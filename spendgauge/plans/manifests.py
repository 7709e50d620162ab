"""Line-item report manifests: validation, change detection and part keys.

A line-item report is delivered as gzipped CSV parts listed by a manifest at
``/<report>/<period id>/<report>-Manifest.json``.  A manifest is usable when
its content type is exactly ``text/csv``, it names the configured bucket and
it lists at least one part key.  A period needs fetching when its manifest
changed after the time the ledger recorded for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgauge.functions.periods import usable_ledger_time
from spendgauge.session import work_dir
from spendgauge.sources.bucket import object_key
from spendgauge.sources.ledger import write_ledger
from spendgauge.sources.reports import read_reports
from spendgauge.sources.tables import BUCKET_OBJECTS, INGEST_LEDGER, REPORT_MANIFESTS, read_table

CONTENT_TYPE = "text/csv"
MANIFEST_SCHEMA = ("assemblyId string, compression string, contentType string, "
                   "billingPeriod struct<start:string,end:string>, bucket string, reportKeys array<string>")


def read_manifests(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read manifest JSON objects with a fixed schema, adding ``manifest_key`` and ``last_modified``."""
    df = spark.read.schema(MANIFEST_SCHEMA).option("multiLine", "true").json(paths)
    return df.select("*", F.col("_metadata.file_path").alias("manifest_key"),
                     F.col("_metadata.file_modification_time").alias("last_modified"))


def manifest_period_id(key: Column | str) -> Column:
    """The period id of a manifest key: its next-to-last ``/`` segment."""
    k = F.col(key) if isinstance(key, str) else key
    return F.element_at(F.split(k, "/"), -2)


def manifest_status(bucket: str) -> Column:
    """First failing check: ``content_type``, ``bucket``, ``no_keys``; else ``ok``."""
    keys = F.col("reportKeys")
    return (F.when(F.col("contentType").isNull() | (F.col("contentType") != CONTENT_TYPE), F.lit("content_type"))
            .when(F.col("bucket").isNull() | (F.col("bucket") != bucket), F.lit("bucket"))
            .when(keys.isNull() | (F.size(keys) == 0), F.lit("no_keys"))
            .otherwise(F.lit("ok")))


def validate(manifests: DataFrame, bucket: str) -> DataFrame:
    """Manifests with ``period_id``, ``status`` and ``key_count``."""
    keys = F.col("reportKeys")
    return manifests.select(
        "*",
        manifest_period_id("manifest_key").alias("period_id"),
        manifest_status(bucket).alias("status"),
        F.when(keys.isNull(), F.lit(0)).otherwise(F.size(keys)).cast("int").alias("key_count"))


def recorded_times(ledger: DataFrame, bucket: str) -> DataFrame:
    """Usable recorded time per period id of ``bucket`` (copies collapse)."""
    return (ledger.where(F.col("bucket") == bucket)
            .select("period_id", usable_ledger_time("first_seen").alias("recorded"))
            .groupBy("period_id").agg(F.min("recorded").alias("recorded")))


def with_change(manifests: DataFrame, ledger: DataFrame, bucket: str) -> DataFrame:
    """Add ``recorded`` and ``changed`` (no usable record, or modified strictly later)."""
    joined = manifests.join(recorded_times(ledger, bucket), "period_id", "left")
    return joined.withColumn("changed", F.col("recorded").isNull() | (F.col("last_modified") > F.col("recorded")))


def resolve(manifests: DataFrame, ledger: DataFrame, bucket: str) -> tuple[DataFrame, DataFrame]:
    """(part keys to fetch, rejected manifests) for accepted manifests that changed."""
    checked = with_change(validate(manifests, bucket), ledger, bucket)
    rejects = checked.where(F.col("status") != "ok").select("period_id", F.col("status").alias("reason"))
    fetch = (checked.where((F.col("status") == "ok") & F.col("changed"))
             .select("period_id", "last_modified", F.explode("reportKeys").alias("report_key"))
             .dropDuplicates(["period_id", "report_key"]))
    return fetch, rejects


def record_fetched(ledger: DataFrame, fetched: DataFrame, bucket: str, location: str) -> str:
    """Commit a ledger version holding each fetched period's manifest time.

    Other entries are kept as they are; nothing is pruned.
    """
    times = (fetched.groupBy("period_id").agg(F.max("last_modified").alias("_m"))
             .withColumn("bucket", F.lit(bucket)))
    current = (ledger.select("bucket", "period_id", usable_ledger_time("first_seen").alias("_t"))
               .groupBy("bucket", "period_id").agg(F.min("_t").alias("_t")))
    merged = current.join(times, ["bucket", "period_id"], "full").select(
        "bucket", "period_id", F.coalesce("_m", "_t").alias("first_seen"))
    return write_ledger(merged, location)


# --- jobs ---------------------------------------------------------------------

def manifest_resolve(spark: SparkSession, tables_dir: str, bucket: str) -> DataFrame:
    """Status and part-key count of every line-item manifest."""
    checked = validate(read_table(spark, tables_dir, REPORT_MANIFESTS), bucket)
    return checked.select("period_id", "status", "key_count")


def changed_periods(spark: SparkSession, tables_dir: str, bucket: str) -> DataFrame:
    """Per manifest: its time, the ledger's recorded time and whether it changed since."""
    manifests = read_table(spark, tables_dir, REPORT_MANIFESTS).select(
        manifest_period_id("manifest_key").alias("period_id"), "last_modified")
    ledger = read_table(spark, tables_dir, INGEST_LEDGER)
    return with_change(manifests, ledger, bucket).select("period_id", "last_modified", "recorded", "changed")


def manifest_report_sync(spark: SparkSession, tables_dir: str, bucket: str,
                         output_dir: str | None = None) -> DataFrame:
    """Part keys to fetch for accepted, changed manifests; rejects and the new ledger are written."""
    out = output_dir or work_dir(spark, "manifest_report_sync")
    ledger = read_table(spark, tables_dir, INGEST_LEDGER)
    fetch, rejects = resolve(read_table(spark, tables_dir, REPORT_MANIFESTS), ledger, bucket)
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    fetch.write.mode("overwrite").parquet(f"{out}/fetch")
    fetched = spark.read.parquet(f"{out}/fetch")
    record_fetched(ledger, fetched, bucket, f"{out}/ledger")
    return fetched.select("period_id", "report_key")


def _strip_slash(c: Column) -> Column:
    return F.regexp_replace(c, "^/", "")


def manifest_key_check(spark: SparkSession, tables_dir: str, bucket: str) -> DataFrame:
    """Manifest keys missing from the bucket, and report parts no manifest lists."""
    listed = (read_table(spark, tables_dir, REPORT_MANIFESTS).where(F.col("bucket") == bucket)
              .select(F.explode("reportKeys").alias("key"))
              .select(_strip_slash(F.col("key")).alias("key")).distinct()
              .withColumn("_l", F.lit(True)))
    parts = (read_table(spark, tables_dir, BUCKET_OBJECTS)
             .where((F.col("bucket") == bucket) & F.col("key").endswith(".csv.gz"))
             .select(_strip_slash(F.col("key")).alias("key")).distinct()
             .withColumn("_o", F.lit(True)))
    both = listed.join(parts, "key", "full")
    return (both.where(F.col("_l").isNull() | F.col("_o").isNull())
            .select("key", F.get(F.split("key", "/"), 1).alias("period_id"),
                    F.when(F.col("_o").isNull(), F.lit("missing")).otherwise(F.lit("unlisted")).alias("problem")))


def scan_report_parts(spark: SparkSession, bucket_path: str, fetch: DataFrame) -> DataFrame:
    """Read the gzipped CSV parts listed for each period, by header, as one table with ``period_id``.

    ``fetch`` holds ``(period_id, report_key)``; keys are relative to
    ``bucket_path``.  Parts of one period may have different headers; they
    are unioned by column name.
    """
    keys = fetch.select("period_id", F.regexp_replace("report_key", "^/", "").alias("_key")).distinct()
    paths = [f"{bucket_path.rstrip('/')}/{r['_key']}" for r in keys.select("_key").distinct().collect()]
    if not paths:
        return spark.createDataFrame([], "period_id string")
    periods = F.broadcast(keys.withColumnRenamed("period_id", "_period"))
    parts = read_reports(spark, sorted(paths), describe=lambda files: (
        files.withColumn("_key", object_key(spark, "_file", bucket_path)).join(periods, "_key").drop("_key")))
    return parts.withColumn("period_id", F.col("_period")).drop("_period")
