"""Publishing rollups: samples and rejects tables, Prometheus text exposition."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgauge.operators.ordering import number_rows
from spendgauge.operators.samples import DEFAULT_PREFIX, series_text, to_samples


@dataclass(frozen=True)
class ExportPaths:
    samples: str
    rejects: str
    text: str


def format_value(value: F.Column) -> F.Column:
    """Sample value as exposition text that reads back as exactly the same double.

    Spark prints the shortest round-tripping decimal (``1.0E7``, ``0.25``);
    infinities are spelled ``+Inf`` and ``-Inf`` and NaN stays ``NaN``.
    """
    return (F.when(F.isnan(value), F.lit("NaN"))
            .when(value == float("inf"), F.lit("+Inf"))
            .when(value == float("-inf"), F.lit("-Inf"))
            .otherwise(value.cast("string")))


def exposition_lines(samples: DataFrame) -> DataFrame:
    """Exposition lines of samples, numbered in file order.

    Families come in ascending metric order; each starts with its
    ``# TYPE <metric> gauge`` line (no series, no value), followed by one line
    per series in ascending series-text order.
    """
    series = series_text(samples).select(
        "metric", F.lit(1).alias("_kind"), "series_text", "value")
    families = (samples.select("metric").distinct()
                .select("metric", F.lit(0).alias("_kind"),
                        F.lit(None).cast("string").alias("series_text"),
                        F.lit(None).cast("double").alias("value")))
    lines = series.unionByName(families)
    numbered = number_rows(lines, ["metric", "_kind", "series_text"], "line_no")
    text = (F.when(F.col("_kind") == 0, F.concat(F.lit("# TYPE "), F.col("metric"), F.lit(" gauge")))
            .otherwise(F.concat(F.col("series_text"), F.lit(" "), format_value(F.col("value")))))
    return numbered.select("line_no", "metric", "series_text", "value", text.alias("text"))


def write_exposition(lines: DataFrame, path: str) -> None:
    """Write numbered exposition lines as text, in line order.

    Each range of lines is written by its own task as a part file, and the
    parts in name order form the exposition.
    """
    lines.orderBy("line_no").select("text").write.mode("overwrite").text(path)


def export_rollup(rollup: DataFrame, output_dir: str, prefix: str = DEFAULT_PREFIX) -> ExportPaths:
    """Write the samples, rejects and exposition text of a rollup under ``output_dir``.

    The rollup is computed once and written as ``groups``; samples, rejects
    and the exposition all derive from that table, so the report is not
    scanned again for each output.
    """
    out = output_dir.rstrip("/")
    paths = ExportPaths(f"{out}/samples", f"{out}/rejects", f"{out}/metrics.prom")
    spark = rollup.sparkSession
    rollup.write.mode("overwrite").parquet(f"{out}/groups")
    groups = spark.read.parquet(f"{out}/groups")
    samples, rejects = to_samples(groups, prefix)
    rejects.write.mode("overwrite").parquet(paths.rejects)
    samples.write.mode("overwrite").parquet(paths.samples)
    written = spark.read.parquet(paths.samples)
    write_exposition(exposition_lines(written), paths.text)
    return paths
