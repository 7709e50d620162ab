"""Query packs: user SQL over the recency aliases, merged into one set of gauge series.

A pack is a folder of SQL files (or a table of ``file_name, is_dir,
sql_text``).  Every file that is not a folder runs, in file-name order and
whatever its extension, as one Spark SQL query over the aliases
``report-current.csv``, ``report-1.csv``, ... (see
``periods.register_recency_views``).  A failing query ends the run.

Result columns named ``metric_*`` (case-sensitive) are values; the others
are labels.  A metric first published with one set of label names is not
published by a later file with another set (the metrics store would refuse
it); such (file, metric) pairs are reported as conflicts.  For one series
the later file wins and, within a file, the greater value.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgauge.functions.labels import LABEL_TYPE, sorted_labels
from spendgauge.operators.samples import (DEFAULT_PREFIX, check_names, last_write, metric_name, numeric_value,
                                          reject_reason, split_columns)
from spendgauge.plans.periods import register_recency_views
from spendgauge.session import work_dir
from spendgauge.sources.tables import ALLOCATION_ROWS, CUR_LINE_ITEMS, QUERY_FILES, read_table

# The report table each stored pack runs over.
PACK_TABLES = {"allocation": ALLOCATION_ROWS, "cur": CUR_LINE_ITEMS}
CONFLICT_SCHEMA = "file_name string, metric string, label_set string, status string"


@dataclass
class PackResult:
    samples: DataFrame
    rejects: DataFrame
    conflicts: DataFrame
    outputs: DataFrame | None = None


def read_pack_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A pack folder as ``(file_name, is_dir, sql_text)``; only its top level is listed."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory():
            rows.append((name, True, None))
            continue
        stream = fs.open(status.getPath())
        try:
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        rows.append((name, False, text))
    return spark.createDataFrame(rows, "file_name string, is_dir boolean, sql_text string")


ALIAS_PATTERN = re.compile(r"report-(?:current|[0-9]+)\.csv")


def referenced_aliases(queries: list[tuple[str, str]]) -> set[str]:
    """Recency aliases named anywhere in the pack's SQL text."""
    return {m.group(0) for _, text in queries for m in ALIAS_PATTERN.finditer(text or "")}


def pack_queries(pack: DataFrame) -> list[tuple[str, str]]:
    """``(file_name, sql_text)`` of the pack's files in name order; folders are skipped."""
    rows = pack.where(~F.col("is_dir")).select("file_name", "sql_text").collect()
    return sorted(((r["file_name"], r["sql_text"]) for r in rows), key=lambda t: t[0])


def analyse(spark: SparkSession, queries: list[tuple[str, str]], prefix: str = DEFAULT_PREFIX):
    """Plan every query and decide which (file, metric) pairs are published.

    Returns ``(plans, conflicts)`` where plans hold (sequence, file, result,
    published metric columns).  Only column names are inspected here;
    nothing runs.
    """
    first_labels: dict[str, tuple[str, ...]] = {}
    plans, conflicts = [], []
    for seq, (file_name, text) in enumerate(queries):
        result = spark.sql(text)
        labels, metrics = split_columns(result.columns)
        label_set = tuple(sorted(labels))
        published = []
        for column in metrics:
            metric = metric_name(column, prefix)
            known = first_labels.setdefault(metric, label_set)
            status = "published" if known == label_set else "conflict"
            conflicts.append((file_name, metric, ",".join(label_set), status))
            if status == "published":
                published.append(column)
        plans.append((seq, file_name, result, published))
    return plans, spark.createDataFrame(conflicts, CONFLICT_SCHEMA)


OUTPUT_TYPE = (f"struct<kind:string,metric:string,labels:{LABEL_TYPE},value:double,"
               f"reason:string,row:string>")


def file_outputs(result: DataFrame, seq: int, file_name: str, published: list[str],
                 prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One pass over a file's result: its samples and its rejected rows together.

    Every result row becomes either one ``sample`` per published metric or a
    single ``reject`` carrying the reason and the row as JSON, so the query
    runs once for both.
    """
    labels, metrics = split_columns(result.columns)
    check_names(labels, metrics, prefix)
    reason = reject_reason(result)
    label_col = sorted_labels({c: F.col(f"`{c}`").cast("string") for c in labels})
    no_text = F.lit(None).cast("string")
    samples = [F.struct(F.lit("sample").alias("kind"), F.lit(metric_name(c, prefix)).alias("metric"),
                        label_col.alias("labels"), numeric_value(result, c).alias("value"),
                        no_text.alias("reason"), no_text.alias("row"))
               for c in published]
    sample_array = F.array(*samples) if samples else F.array().cast(f"array<{OUTPUT_TYPE}>")
    reject = F.struct(F.lit("reject").alias("kind"), no_text.alias("metric"),
                      F.lit(None).cast(LABEL_TYPE).alias("labels"), F.lit(None).cast("double").alias("value"),
                      reason.alias("reason"),
                      F.to_json(F.struct(*[F.col(f"`{c}`") for c in result.columns])).alias("row"))
    outputs = F.when(reason.isNull(), sample_array).otherwise(F.array(reject))
    return result.select(F.lit(seq).alias("_seq"), F.lit(file_name).alias("file_name"), F.inline(outputs))


def run_queries(spark: SparkSession, queries: list[tuple[str, str]], prefix: str = DEFAULT_PREFIX) -> PackResult:
    """Run pack queries over the registered aliases and merge their samples.

    ``PackResult.outputs`` holds every file's samples and rejects from a
    single pass over each query; samples and rejects are views of it.
    """
    return run_plans(spark, *analyse(spark, queries, prefix), prefix)


def run_plans(spark: SparkSession, plans: list, conflicts: DataFrame, prefix: str = DEFAULT_PREFIX) -> PackResult:
    """Run what ``analyse`` planned; the aliases may name other reports by now."""
    for _, _, result, _ in plans:
        if not split_columns(result.columns)[1]:  # publishes nothing, but its failure ends the run
            result.write.format("noop").mode("overwrite").save()
    outputs = [file_outputs(result, seq, file_name, published, prefix)
               for seq, file_name, result, published in plans if split_columns(result.columns)[1]]
    if not outputs:
        empty = spark.createDataFrame([], f"_seq int, file_name string, kind string, metric string, "
                                          f"labels {LABEL_TYPE}, value double, reason string, row string")
        outputs = [empty]
    merged = outputs[0]
    for df in outputs[1:]:
        merged = merged.unionByName(df)
    return result_of(merged, conflicts)


def result_of(outputs: DataFrame, conflicts: DataFrame) -> PackResult:
    """Series (last write per series) and rejects of the pack's combined outputs."""
    samples = outputs.where(F.col("kind") == "sample")
    series = last_write(samples, order=["_seq"]).select("metric", "labels", "value")
    rejects = outputs.where(F.col("kind") == "reject").select("file_name", "reason", "row")
    return PackResult(series, rejects, conflicts, outputs)


def run_pack(pack: DataFrame, report_table: DataFrame, prefix: str = DEFAULT_PREFIX,
             output_dir: str | None = None) -> PackResult:
    """Run a pack over a report table's recency aliases.

    With ``output_dir`` the combined outputs are written once (each query
    runs once), and the series, rejects and conflicts are written there as
    tables and read back.
    """
    spark = report_table.sparkSession
    queries = pack_queries(pack)
    register_recency_views(report_table, only=referenced_aliases(queries))
    result = run_queries(spark, queries, prefix)
    if output_dir is None:
        return result
    out = output_dir.rstrip("/")
    result.outputs.write.mode("overwrite").parquet(f"{out}/outputs")
    written = result_of(spark.read.parquet(f"{out}/outputs"), result.conflicts)
    written.samples.write.mode("overwrite").parquet(f"{out}/series")
    written.rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    result.conflicts.write.mode("overwrite").parquet(f"{out}/conflicts")
    return PackResult(spark.read.parquet(f"{out}/series"), spark.read.parquet(f"{out}/rejects"),
                      spark.read.parquet(f"{out}/conflicts"), spark.read.parquet(f"{out}/outputs"))


def run_pack_folder(spark: SparkSession, folder: str, report_table: DataFrame,
                    prefix: str = DEFAULT_PREFIX, output_dir: str | None = None) -> PackResult:
    """Run the pack stored in ``folder`` over ``report_table``."""
    return run_pack(read_pack_folder(spark, folder), report_table, prefix, output_dir)


def _stored_pack(spark: SparkSession, tables_dir: str, pack: str) -> tuple[DataFrame, DataFrame]:
    files = read_table(spark, tables_dir, QUERY_FILES).where(F.col("pack") == pack)
    return files, read_table(spark, tables_dir, PACK_TABLES[pack])


def allocation_query_pack(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Gauge series of the stored allocation pack over the allocation report aliases."""
    files, reports = _stored_pack(spark, tables_dir, "allocation")
    out = output_dir or work_dir(spark, "allocation_query_pack")
    return run_pack(files, reports, DEFAULT_PREFIX, out).samples


def line_item_query_pack(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Gauge series of the stored line-item pack over the line-item report aliases."""
    files, reports = _stored_pack(spark, tables_dir, "cur")
    out = output_dir or work_dir(spark, "line_item_query_pack")
    return run_pack(files, reports, DEFAULT_PREFIX, out).samples


def metric_family_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per allocation-pack file and metric: its label set and whether it is published or a conflict."""
    files, reports = _stored_pack(spark, tables_dir, "allocation")
    queries = pack_queries(files)
    register_recency_views(reports, only=referenced_aliases(queries))
    _, conflicts = analyse(spark, queries)
    return conflicts
