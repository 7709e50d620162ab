"""Report files with differing headers: reading, loading by manifest, growing tables and streams."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from spendgauge.operators import deliveries

P1, P2, P3 = "20260901000000-20260902000000", "20260902000000-20260903000000", "20260903000000-20260904000000"
BUCKET = "bills"


def test_rows_of_many_deliveries_are_not_shuffled(spark):
    micros = 1_790_000_000_000_000
    raw = spark.range(40).select(F.format_string("p%02d", "id").alias("period_id"), F.timestamp_micros(F.lit(micros)).alias("delivered_at"))
    found = deliveries.rows_of(raw, [deliveries.Delivery(f"p{i:02d}", micros) for i in range(20)])
    assert found.count() == 20
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def _manifest(period, keys, hour=1, kind="text/csv"):
    return (f"/r/{period}/r-Manifest.json", dt.datetime(2026, 9, 9, hour, tzinfo=dt.timezone.utc), kind, BUCKET, keys)
