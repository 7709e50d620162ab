"""From query results to gauge samples.

A result column whose name starts with ``metric_`` (case-sensitive) is a
value; every other column is a label.  The prefix is stripped once and a
metric prefix is put in front.  A row with a NULL label, or a NULL or
non-numeric metric, cannot become samples and is rejected whole.

Samples have the schema ``metric string, labels array<struct<name, value>>,
value double`` with labels sorted by name.  Labels are an array rather than a
map so that a series can be a grouping and join key.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from spendgauge.functions.labels import LABEL_TYPE, labels_text, sorted_labels

METRIC_COLUMN_PREFIX = "metric_"
# Prometheus naming rules for metric and label names.
METRIC_NAME = re.compile(r"^[a-zA-Z_:][a-zA-Z0-9_:]*$")
LABEL_NAME = re.compile(r"^[a-zA-Z_][a-zA-Z0-9_]*$")
DEFAULT_PREFIX = "cost_report_"
SAMPLE_SCHEMA = f"metric string, labels {LABEL_TYPE}, value double"


def split_columns(columns: list[str]) -> tuple[list[str], list[str]]:
    """(label columns, metric columns) of a result, by name alone."""
    metrics = [c for c in columns if c.startswith(METRIC_COLUMN_PREFIX)]
    labels = [c for c in columns if not c.startswith(METRIC_COLUMN_PREFIX)]
    return labels, metrics


def metric_name(column: str, prefix: str = DEFAULT_PREFIX) -> str:
    return prefix + column[len(METRIC_COLUMN_PREFIX):]


def check_names(labels: list[str], metrics: list[str], prefix: str = DEFAULT_PREFIX) -> None:
    """Raise ValueError for a metric or label name the metrics store cannot hold."""
    bad = [metric_name(c, prefix) for c in metrics if not METRIC_NAME.match(metric_name(c, prefix))]
    bad += [c for c in labels if not LABEL_NAME.match(c) or c.startswith("__")]
    if bad:
        raise ValueError(f"invalid metric or label names: {bad}")


def numeric_value(df: DataFrame, column: str) -> Column:
    """A metric column as a double: numbers cast, text read as a number or NULL."""
    dtype = df.schema[column].dataType
    c = F.col(f"`{column}`")
    if isinstance(dtype, NumericType):
        return c.cast("double")
    if not isinstance(dtype, StringType):
        c = c.cast("string")
    # The cast also reads Java's type suffixes, as in 5d, and hexadecimal text, which are no decimal numbers.
    return F.when(~c.rlike(r"[0-9.][dDfF]\s*$|[xX]"), c).try_cast("double")


def _label_text(column: str) -> Column:
    return F.col(f"`{column}`").cast("string")


def reject_reason(result: DataFrame) -> Column:
    """NULL when a result row can become samples, else why not.

    ``null_label`` when a label is NULL, else ``null_metric`` when a metric
    is NULL or not a number.  Empty text is a value, and NaN is a number.
    """
    labels, metrics = split_columns(result.columns)
    label_null = reduce(lambda a, b: a | b, [_label_text(c).isNull() for c in labels], F.lit(False))
    metric_null = reduce(lambda a, b: a | b, [numeric_value(result, c).isNull() for c in metrics], F.lit(False))
    return (F.when(label_null, F.lit("null_label"))
            .when(metric_null, F.lit("null_metric")))


def classify_rows(result: DataFrame) -> DataFrame:
    """``result`` with ``_reason`` (see ``reject_reason``)."""
    return result.withColumn("_reason", reject_reason(result))


def to_samples(result: DataFrame, prefix: str = DEFAULT_PREFIX,
               extra: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(samples, rejects) of a query result.

    ``extra`` columns (e.g. a query sequence number) are carried into the
    samples unchanged and are neither labels nor metrics.  Rejects hold the
    whole result row and a ``reason``.  A result without metric columns gives
    no samples; a metric or label name the metrics store cannot hold raises
    ``ValueError``.
    """
    extra = list(extra or [])
    body_cols = [c for c in result.columns if c not in extra]
    labels, metrics = split_columns(body_cols)
    if metrics:
        check_names(labels, metrics, prefix)
    spark = result.sparkSession
    classified = classify_rows(result.select(*[F.col(f"`{c}`") for c in result.columns]))
    rejects = (classified.where(F.col("_reason").isNotNull())
               .withColumnRenamed("_reason", "reason"))
    if not metrics:
        empty = spark.createDataFrame([], SAMPLE_SCHEMA)
        for c in extra:
            empty = empty.withColumn(c, F.lit(None).cast(result.schema[c].dataType))
        return empty, rejects
    label_col = sorted_labels({c: _label_text(c) for c in labels})
    pairs = F.array(*[
        F.struct(F.lit(metric_name(c, prefix)).alias("metric"), numeric_value(result, c).alias("value"))
        for c in metrics
    ])
    samples = (classified.where(F.col("_reason").isNull())
               .select(*extra, label_col.alias("labels"), F.inline(pairs))
               .select("metric", "labels", "value", *extra))
    return samples, rejects


def last_write(samples: DataFrame, order: list[Column | str] | None = None) -> DataFrame:
    """One value per series: the sample that comes last in ``order``.

    With no order the greatest value wins.  Values are never added.  The
    aggregate is partial (map-side) per series, so a hot series does not
    gather all its samples in one task.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in (order or [])]
    key = F.struct(*order_cols, F.col("value")) if order_cols else F.col("value")
    return (samples.groupBy("metric", "labels")
            .agg(F.max_by("value", key).alias("value")))


def series_text(samples: DataFrame) -> DataFrame:
    """Add ``series_text``: ``metric{name="value",...}`` with escaped values."""
    return samples.withColumn("series_text", labels_text("metric", "labels"))
