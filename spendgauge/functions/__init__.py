"""Column expressions shared by every job."""

from spendgauge.functions.numbers import number, NUMBER_TYPE
from spendgauge.functions.periods import (
    period_label,
    parse_period_id,
    period_id_is_valid,
    parse_compact_utc,
    parse_rfc3339,
    usable_ledger_time,
    parse_report_time,
    report_key_period_id,
    is_report_key,
)
from spendgauge.functions.labels import sorted_labels, labels_text, escape_label_value

__all__ = [
    "number", "NUMBER_TYPE",
    "period_label", "parse_period_id", "period_id_is_valid", "parse_compact_utc",
    "parse_rfc3339", "usable_ledger_time", "parse_report_time",
    "report_key_period_id", "is_report_key",
    "sorted_labels", "labels_text", "escape_label_value",
]
