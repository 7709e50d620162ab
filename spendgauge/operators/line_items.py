"""Cost and usage report line items: projection, filter and rollup.

The line-item rollup keeps lines with a positive unblended cost and
sums usage and cost by the report's billing period, product, operation, line
type, usage type, pricing unit and currency.  It groups by the raw start and
end columns, not by their concatenation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgauge.functions.numbers import number
from spendgauge.functions.periods import period_label

START = "bill_billing_period_start_date"
END = "bill_billing_period_end_date"
COST = "line_item_unblended_cost"
AMOUNT = "line_item_usage_amount"
RATE = "line_item_unblended_rate"

# Report column -> gauge label, in the rollup's output order.
LABEL_SOURCES = [
    ("product", "product_product_name"),
    ("operation", "line_item_operation"),
    ("item_type", "line_item_line_item_type"),
    ("usage_type", "line_item_usage_type"),
    ("usage_unit", "pricing_unit"),
]
CURRENCY_SOURCE = "line_item_currency_code"

ROLLUP_COLUMNS = ["period", "product", "operation", "item_type", "usage_type",
                  "usage_unit", "metric_amount", "metric_cost", "currency"]
GROUP_COLUMNS = [START, END] + [src for _, src in LABEL_SOURCES] + [CURRENCY_SOURCE]


def project_labels(report: DataFrame) -> DataFrame:
    """One row per line: the gauge labels and measures, before any filter."""
    return report.select(
        period_label(START, END).alias("period"),
        *[F.col(src).alias(label) for label, src in LABEL_SOURCES],
        number(AMOUNT).alias("amount"),
        number(COST).alias("cost"),
        F.col(CURRENCY_SOURCE).alias("currency"),
    )


def positive_lines(report: DataFrame) -> DataFrame:
    """Lines whose cost is above zero; free, credit and unreadable lines go with their usage."""
    return report.where(number(COST) > 0)


def rollup(report: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Positive-cost lines summed by the eight raw report columns (and ``by``)."""
    by = list(by or [])
    grouped = (positive_lines(report)
               .groupBy(*by, *GROUP_COLUMNS)
               .agg(F.sum(number(AMOUNT)).alias("metric_amount"),
                    F.sum(number(COST)).alias("metric_cost")))
    return grouped.select(
        *by,
        period_label(START, END).alias("period"),
        *[F.col(src).alias(label) for label, src in LABEL_SOURCES],
        "metric_amount",
        "metric_cost",
        F.col(CURRENCY_SOURCE).alias("currency"),
    )
