"""Loading jobs: repeated runs, ledger versions and the ledger merge rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spendgauge.plans import ingest
from spendgauge.sources.ledger import merge_seen, read_ledger, write_ledger
from spendgauge.sources.tables import (ALLOCATION_ROWS, BUCKET_OBJECTS, INGEST_LEDGER, latest_version,
                                       partition_values, read_table, table_path)

BUCKET = "costs-alloc-k7q2"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_twice_gives_the_same_table(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, ALLOCATION_ROWS)
    ledger = str(tmp_path / "ledger")
    ingest.write_ledger_seed(spark, table_path(sf0001, INGEST_LEDGER), ledger)
    table = str(tmp_path / "reports")
    first = ingest.ingest_pending(raw, ledger, BUCKET, table)
    snapshot = _rows(spark.read.parquet(table))
    second = ingest.ingest_pending(raw, ledger, BUCKET, table)
    assert _rows(spark.read.parquet(table)) == snapshot
    # After the first run every loaded period is recorded; only the current one is loaded again.
    assert len(second) == 1 and second[0] == max(first)
    recorded = {r["period_id"] for r in read_ledger(spark, ledger).where(F.col("bucket") == BUCKET).collect()}
    assert set(first) <= recorded


def test_sync_does_not_reload_a_loaded_period(spark, sf0001, tmp_path):
    ledger = str(tmp_path / "ledger")
    ingest.write_ledger_seed(spark, table_path(sf0001, INGEST_LEDGER), ledger)
    objects = read_table(spark, sf0001, BUCKET_OBJECTS)
    reports = read_table(spark, sf0001, ALLOCATION_ROWS)
    table = str(tmp_path / "reports")
    as_of = "2026-11-20T00:00:00Z"
    first = _rows(ingest.sync_bucket(objects, reports, ledger, BUCKET, table, as_of))
    files_before = sorted(p.name for p in (tmp_path / "reports").rglob("*.parquet"))
    second = _rows(ingest.sync_bucket(objects, reports, ledger, BUCKET, table, as_of))
    assert sorted(p.name for p in (tmp_path / "reports").rglob("*.parquet")) == files_before
    assert [r[0] for r in first] == [r[0] for r in second]
    assert all(not r[2] or r[1] == 1 for r in second)   # after the first sync only the newest reloads
    assert latest_version(spark, ledger).endswith("v-0000000003")
    assert set(partition_values(spark, table, "period_id")) <= {r[0] for r in first}


def test_ledger_merge_keeps_entries_and_times(spark, tmp_path):
    ledger = spark.createDataFrame(
        [("b", "p1", "2026-09-01T00:00:00.1234567Z", "1"), ("b", "p2", "0001-01-01T00:00:00Z", "1"),
         ("b", "p3", None, "1"), ("b", "gone", "2026-08-01T00:00:00Z", "1")],
        "bucket string, period_id string, first_seen string, state_version string")
    seen = spark.createDataFrame([("b", "p1"), ("b", "p2"), ("b", "p4")], "bucket string, period_id string")
    as_of = F.lit(dt.datetime(2026, 11, 20, tzinfo=dt.timezone.utc))
    merged = merge_seen(ledger, seen, as_of)
    got = {r["period_id"]: r["first_seen"] for r in merged.collect()}
    assert set(got) == {"p1", "p2", "p3", "p4", "gone"}
    assert got["p1"].astimezone(dt.timezone.utc) == dt.datetime(2026, 9, 1, 0, 0, 0, 123456, tzinfo=dt.timezone.utc)
    assert got["p2"].astimezone(dt.timezone.utc) == dt.datetime(2026, 11, 20, tzinfo=dt.timezone.utc)
    assert got["p3"] is None
    location = str(tmp_path / "ledger")
    write_ledger(merged, location)
    again = merge_seen(read_ledger(spark, location), seen, as_of)
    assert _rows(again) == _rows(merged)


def test_sync_from_a_bucket_folder_reads_only_reports_to_load(spark, tmp_path):
    bucket = tmp_path / "bucket"
    (bucket / "archive").mkdir(parents=True)
    header = "start,end,name,cpuCost\n"
    ids = ["20260901000000-20260902000000", "20260902000000-20260903000000",
           "20260903000000-20260904000000", "20260904000000-20260905000000"]
    for i, period_id in enumerate(ids):
        (bucket / f"{period_id}.csv").write_text(header + f"S,E,w{i},{i}\n")
    (bucket / "archive" / "20260801000000-20260802000000.csv").write_text(header + "S,E,old,1\n")
    (bucket / "a-b-c.csv").write_text(header)
    (bucket / "20260905000000-20260906000000.csv.gz").write_bytes(b"")
    ledger = str(tmp_path / "ledger")
    # The ledger already holds the second newest period.
    write_ledger(spark.createDataFrame([("bkt", ids[2], dt.datetime(2026, 9, 4, tzinfo=dt.timezone.utc))],
                                       "bucket string, period_id string, first_seen timestamp"), ledger)
    table = str(tmp_path / "reports")
    result = {r["period_id"]: (r["rank"], r["loaded"])
              for r in ingest.sync_bucket_folder(spark, str(bucket), ledger, "bkt", table,
                                                 "2026-11-20T00:00:00Z").collect()}
    assert result == {ids[3]: (1, True), ids[2]: (2, False), ids[1]: (3, True)}
    assert sorted(partition_values(spark, table, "period_id")) == [ids[1], ids[3]]
    names = sorted(r["name"] for r in spark.read.parquet(table).collect())
    assert names == ["w1", "w3"]
