"""Billing periods, report keys and timestamps.

A period id is ``<start>-<end>``, both ``yyyyMMddHHmmss`` in UTC; ids of one
format sort by time as plain strings.  Only the end is checked when an id is
validated: a valid id splits on ``-`` into exactly two parts and the second is
a real 14-character time.  The start may be anything.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Go's zero time: a ledger entry holding it has no known first-seen time.
ZERO_TIME_TEXT = "0001-01-01T00:00:00Z"

# RFC 3339 as written in the ledger: optional fraction of up to nine
# digits (kept to microseconds, the rest dropped) and a zone designator.
RFC3339_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

# Report dates (`yyyy-MM-ddTHH:mm:ssZ`), read with their zone.
REPORT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_label(start: Column | str, end: Column | str) -> Column:
    """``start-end``; NULL when either side is NULL (unlike ``concat_ws``)."""
    return F.concat(_col(start), F.lit("-"), _col(end))


def parse_compact_utc(text: Column | str) -> Column:
    """A ``yyyyMMddHHmmss`` UTC time, or NULL unless it is 14 digits naming a real time."""
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyyMMddHHmmssX"))
    return F.when(t.rlike("^[0-9]{14}$"), parsed)


def parse_period_id(period_id: Column | str) -> Column:
    """Struct ``(status, period_start, period_end)`` for a period id.

    status is ``bad_shape`` unless the id has exactly two ``-`` parts and the
    second has 14 characters, else ``bad_date`` unless the second part is a
    real time, else ``ok``.  period_end is set only when ok; period_start only
    when ok and the first part is itself a real time (it never changes status).
    """
    parts = F.split(_col(period_id), "-", -1)
    first = F.get(parts, 0)
    second = F.get(parts, 1)
    shape_ok = (F.size(parts) == 2) & (F.length(second) == 14)
    end = F.when(shape_ok, parse_compact_utc(second))
    status = (F.when(~shape_ok, F.lit("bad_shape"))
              .when(end.isNull(), F.lit("bad_date"))
              .otherwise(F.lit("ok")))
    start = F.when(status == "ok", parse_compact_utc(first))
    return F.struct(status.alias("status"), start.alias("period_start"),
                    F.when(status == "ok", end).alias("period_end"))


def period_id_is_valid(period_id: Column | str) -> Column:
    """True for well-formed ids (see ``parse_period_id``); never NULL for non-NULL ids."""
    return parse_period_id(period_id)["status"] == "ok"


def parse_rfc3339(text: Column | str) -> Column:
    """An RFC 3339 timestamp kept to microseconds, or NULL when it does not parse."""
    return F.try_to_timestamp(_col(text), F.lit(RFC3339_PATTERN))


def usable_ledger_time(text: Column | str) -> Column:
    """A ledger first-seen time, NULL when missing, unparseable or Go's zero time."""
    parsed = parse_rfc3339(text)
    zero = F.try_to_timestamp(F.lit(ZERO_TIME_TEXT), F.lit(RFC3339_PATTERN))
    return F.when(parsed != zero, parsed)


def parse_report_time(text: Column | str) -> Column:
    """A report date ``yyyy-MM-ddTHH:mm:ssZ`` as a timestamp, NULL when unreadable."""
    return F.try_to_timestamp(_col(text), F.lit(REPORT_TIME_PATTERN))


def report_utc_date(text: Column | str) -> Column:
    """The UTC calendar date of a report date, NULL when the text does not parse.

    The date is taken from the text itself, so it does not depend on the
    session time zone.
    """
    t = _col(text)
    return F.when(parse_report_time(t).isNotNull(),
                  F.to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def is_report_key(key: Column | str) -> Column:
    """A report object: its key ends exactly (case-sensitively) in ``.csv``."""
    return _col(key).endswith(".csv")


def report_key_period_id(key: Column | str) -> Column:
    """Period id of a report key: its last ``/`` segment without ``.csv``."""
    return F.regexp_extract(_col(key), r"([^/]*)\.csv$", 1)
