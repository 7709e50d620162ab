"""Refresh streams: arrival sequence, late and rewritten reports, restarts and replays."""

from __future__ import annotations

import datetime as dt
from spendgauge.streaming.totals import run_period_totals

SCHEMA = ("period_id string, delivered_at timestamp, start string, end string, name string, cluster string, "
          "namespace string, operation string, type string, cpuEfficiency string, cpuCost string, "
          "ramEfficiency string, ramCost string, networkCost string, loadBalancerCost string, pvCost string")

P0 = "20260901000000-20260902000000"
P1 = "20260902000000-20260903000000"
P2 = "20260903000000-20260904000000"


def _t(hour):
    return dt.datetime(2026, 9, 10, hour, tzinfo=dt.timezone.utc)


def _delivery(spark, period_id, hour, costs):
    rows = [(period_id, _t(hour), "S", "E", name, "c1", "ns", "run", "pod", "0.5", str(cost),
             "0.5", "0", "0", "0", None) for name, cost in costs.items()]
    return spark.createDataFrame(rows, SCHEMA)


def _arrive(df, landing, n):
    df.coalesce(1).write.mode("overwrite").parquet(f"{landing}/delivery-{n:03d}")


def test_period_totals_keep_the_latest_delivery_whatever_the_arrival_order(spark, tmp_path):
    schema = ("identity_line_item_id string, period_id string, delivered_at timestamp, "
              "line_item_unblended_cost string")
    newer = spark.createDataFrame([("l1", P1, _t(5), "2"), ("l2", P1, _t(5), "-1"), ("l3", P1, _t(5), "x")], schema)
    older = spark.createDataFrame([("l1", P1, _t(1), "10")], schema)
    landing, ckpt, state = str(tmp_path / "landing"), str(tmp_path / "ckpt"), str(tmp_path / "state")
    _arrive(newer, landing, 1)
    run_period_totals(spark, landing, ckpt, state, newer.schema)
    _arrive(older, landing, 2)
    rows = run_period_totals(spark, landing, ckpt, state, newer.schema).collect()
    assert len(rows) == 1
    row = rows[0]
    assert (row["period_id"], row["lines"], float(row["positive_cost"])) == (P1, 3, 2.0)
    assert row["delivered_at"].astimezone(dt.timezone.utc) == _t(5)


def test_period_totals_keep_few_state_partitions(spark, tmp_path):
    rows = spark.createDataFrame([(P1, _t(5), "2")], "period_id string, delivered_at timestamp, line_item_unblended_cost string")
    _arrive(rows, str(tmp_path / "landing"), 1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        run_period_totals(spark, str(tmp_path / "landing"), str(tmp_path / "ckpt"), str(tmp_path / "state"), rows.schema)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([p for p in (tmp_path / "ckpt" / "state" / "0").iterdir() if p.name.isdigit()]) == 8


def test_pack_refresh_keeps_series_across_deliveries(spark, tmp_path):
    from spendgauge.plans.packs import read_pack_folder
    from spendgauge.streaming.pack_refresh import run_pack_refresh

    pack_dir = tmp_path / "pack"
    pack_dir.mkdir()
    (pack_dir / "10_cpu.sql").write_text(
        "SELECT name AS workload, SUM(try_cast(cpuCost AS DOUBLE)) AS metric_cpu "
        "FROM `report-current.csv` GROUP BY name")
    pack = read_pack_folder(spark, str(pack_dir))
    landing, ckpt, out = str(tmp_path / "landing"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    schema = _delivery(spark, P1, 1, {"a": 1}).schema

    def run():
        rows = run_pack_refresh(spark, landing, schema, ckpt, out, pack).collect()
        return {r["labels"][0]["value"]: r["value"] for r in rows}

    _arrive(_delivery(spark, P1, 1, {"a": 1, "b": 2}), landing, 1)
    assert run() == {"a": 1.0, "b": 2.0}
    _arrive(_delivery(spark, P2, 2, {"a": 5}), landing, 2)
    assert run() == {"a": 5.0, "b": 2.0}
    text = "".join(p.read_text() for p in sorted((tmp_path / "out" / "metrics.prom").glob("part-*")))
    assert text.splitlines() == ["# TYPE cost_report_cpu gauge", 'cost_report_cpu{workload="a"} 5.0',
                                 'cost_report_cpu{workload="b"} 2.0']


def test_pack_refresh_counts_every_file_of_a_delivery(spark, tmp_path):
    from spendgauge.streaming.pack_refresh import run_pack_refresh

    pack = spark.createDataFrame([
        ("1.sql", False, "SELECT name, SUM(CAST(cpuCost AS DOUBLE)) AS metric_cpu FROM `report-current.csv` GROUP BY name"),
        ("2.sql", False, "SELECT name, raise_error('stop') AS metric_no FROM `report-current.csv`"),
        ("3.sql", False, "SELECT name, 1 AS metric_late FROM `report-current.csv`")], "file_name string, is_dir boolean, sql_text string")
    landing = str(tmp_path / "landing")
    for n, costs in enumerate([{"a": 1}, {"a": 2, "b": 4}]):
        _arrive(_delivery(spark, P1, 1, costs), landing, n)
    rows = run_pack_refresh(spark, landing, _delivery(spark, P1, 1, {}).schema, str(tmp_path / "ckpt"), str(tmp_path / "out"), pack,
                            max_files_per_trigger=1).collect()
    assert {(r["metric"], r["labels"][0]["value"]): r["value"] for r in rows} == {("cost_report_cpu", "a"): 3.0, ("cost_report_cpu", "b"): 4.0}
