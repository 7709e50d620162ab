"""Gauge labels: sorted (name, value) arrays and their text form."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_TYPE = "array<struct<name:string,value:string>>"


def sorted_labels(columns: Mapping[str, Column | str]) -> Column:
    """Array of ``(name, value)`` structs, sorted by label name.

    Label names are column names, known when the plan is built, so the sort
    happens here and not per row.  Values are cast to text.
    """
    pairs = []
    for name in sorted(columns):
        value = columns[name]
        value = F.col(value) if isinstance(value, str) else value
        pairs.append(F.struct(F.lit(name).alias("name"), value.cast("string").alias("value")))
    if not pairs:
        return F.array().cast(LABEL_TYPE)
    return F.array(*pairs)


def escape_label_value(value: Column) -> Column:
    """Prometheus label escaping: backslash, double quote and newline."""
    out = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    return F.replace(out, F.lit("\n"), F.lit("\\n"))


def labels_text(metric: Column | str, labels: Column | str) -> Column:
    """``metric{n1="v1",...}``, or the bare metric name when there are no labels."""
    m = F.col(metric) if isinstance(metric, str) else metric
    arr = F.col(labels) if isinstance(labels, str) else labels
    body = F.array_join(
        F.transform(arr, lambda l: F.concat(l["name"], F.lit('="'), escape_label_value(l["value"]), F.lit('"'))),
        ",")
    return F.when(F.size(arr) == 0, m).otherwise(F.concat(m, F.lit("{"), body, F.lit("}")))
