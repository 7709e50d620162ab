"""Worked examples: allocation and line-item rollups, samples, periods and manifests."""

from __future__ import annotations

import datetime as dt
import gzip
from decimal import Decimal

from pyspark.sql import functions as F
from spendgauge.operators.periods import latest_periods, recency_ranks
from spendgauge.operators.samples import last_write, to_samples
from spendgauge.plans.manifests import validate, with_change
from spendgauge.plans.packs import analyse, run_queries
from spendgauge.plans.periods import past_due

ALLOCATION_CSV = """start,end,name,operation,type,cpuEfficiency,cpuCost,ramEfficiency,ramCost,networkCost,loadBalancerCost,pvCost
S,E,api,run,pod,0.5,1.25,0.25,0.5,0,0,0
S,E,api,run,pod,0.75,2,0.5,-0.5,0.125,0,
S,E,db,run,pod,,4,0.5,1,0,0.25,3
S,E,job,,pod,0.5,1,0,0,0,0,0
S,E,idle,run,pod,0.5,0,0.5,abc,0,0,0
"""

LINE_ITEM_CSV = '''bill_billing_period_start_date,bill_billing_period_end_date,product_product_name,line_item_operation,line_item_line_item_type,line_item_usage_type,pricing_unit,line_item_usage_amount,line_item_unblended_cost,line_item_currency_code
S,E,Compute,Run,Usage,Box,Hrs,2,0.5,USD
S,E,Compute,Run,Usage,Box,Hrs,1,0.25,USD
S,E,Compute,Run,Usage,Box,Hrs,8,0,USD
S,E,Compute,Run,Credit,Box,Hrs,1,-0.5,USD
S,E,"Storage, ""cold""",Put,Usage,Req,Requests,100,1.5E-7,USD
S,E,Compute,Run,Tax,Box,,1,0.125,USD
'''


def _d(x):
    return None if x is None else Decimal(x)


def test_result_to_samples_rules(spark):
    df = spark.createDataFrame(
        [("a", "2", "3"), ("", "2", "1"), (None, "2", "1"), ("b", "2", "x"), ("c", "NaN", "1")],
        "team string, metric_cost string, metric_amount string")
    samples, rejects = to_samples(df)
    got = {(r["metric"], r["labels"][0]["value"]): r["value"] for r in samples.collect()}
    assert got[("cost_report_cost", "a")] == 2.0 and got[("cost_report_amount", "a")] == 3.0
    assert ("cost_report_cost", "") in got
    assert got[("cost_report_cost", "c")] != got[("cost_report_cost", "c")]  # NaN is kept
    assert sorted(r["reason"] for r in rejects.collect()) == ["null_label", "null_metric"]

    bare = spark.createDataFrame([("2.5",)], "metric_cost string")
    row = to_samples(bare)[0].collect()[0]
    assert (row["metric"], list(row["labels"]), row["value"]) == ("cost_report_cost", [], 2.5)

    labels_only = spark.createDataFrame([("2",)], "Metric_cost string")
    assert to_samples(labels_only)[0].count() == 0

    doubled = spark.createDataFrame([("1",)], "metric_metric_x string")
    assert to_samples(doubled)[0].collect()[0]["metric"] == "cost_report_metric_x"


def test_last_write_wins_and_conflicting_label_sets_are_refused(spark):
    spark.createDataFrame([("a", 5), ("b", 1)], "team string, c int").createOrReplaceTempView("golden_q1")
    queries = [("q1.sql", "SELECT team, c AS metric_cost FROM golden_q1 WHERE team = 'a'"),
               ("q2.sql", "SELECT team, 2 AS metric_cost FROM golden_q1 WHERE team = 'a'"),
               ("q3.sql", "SELECT team AS region, 7 AS metric_cost FROM golden_q1")]
    result = run_queries(spark, queries)
    rows = result.samples.collect()
    assert [(r["metric"], r["labels"][0]["value"], r["value"]) for r in rows] == [("cost_report_cost", "a", 2.0)]
    status = {(r["file_name"], r["status"]) for r in result.conflicts.collect()}
    assert status == {("q1.sql", "published"), ("q2.sql", "published"), ("q3.sql", "conflict")}

    samples = spark.createDataFrame(
        [("m", [("k", "v")], 5.0, 0), ("m", [("k", "v")], 2.0, 1)],
        "metric string, labels array<struct<name:string,value:string>>, value double, seq int")
    assert last_write(samples, ["seq"]).collect()[0]["value"] == 2.0


def test_seven_period_ids_rank_and_newest_three(spark):
    ids = ["20240201114649-20240202114649", "20240202114649-20240202140625", "20240202140625-20240202141522",
           "20240202141522-20240202141750", "20240202141750-20240205093020", "20240205093020-20240205104351",
           "20240205104351-20240205104906"]
    df = spark.createDataFrame([("b", i) for i in ids], "bucket string, period_id string")
    aliases = {r["period_id"]: r["alias"] for r in recency_ranks(df.select("period_id")).collect()}
    assert aliases[ids[-1]] == "report-current.csv" and aliases[ids[0]] == "report-6.csv"
    latest = sorted((r["position"], r["period_id"], r["is_current"]) for r in latest_periods(df).collect())
    assert latest == [(1, ids[4], False), (2, ids[5], False), (3, ids[6], True)]
    ledger = df.select("period_id").where(F.col("period_id") == ids[-1])
    edge = dt.datetime(2024, 2, 5, 10, 49, 6, tzinfo=dt.timezone.utc)
    assert past_due(ledger, edge).collect()[0]["past_due"] is False
    assert past_due(ledger, edge + dt.timedelta(seconds=1)).collect()[0]["past_due"] is True


def test_manifest_checks_in_order(spark):
    schema = ("manifest_key string, last_modified timestamp, contentType string, bucket string, "
              "reportKeys array<string>")
    t = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    rows = [("/r/p1/r-Manifest.json", t, "text/plain", "other", []),
            ("/r/p2/r-Manifest.json", t, "text/csv", "other", []),
            ("/r/p3/r-Manifest.json", t, "text/csv", "bkt", []),
            ("/r/p4/r-Manifest.json", t, "text/csv", "bkt", None),
            ("/r/p5/r-Manifest.json", t, "text/csv", "bkt", ["k1", "k2"]),
            ("/r/p6/r-Manifest.json", t, "text/csv; charset=utf-8", "bkt", ["k"])]
    checked = validate(spark.createDataFrame(rows, schema), "bkt")
    got = {r["period_id"]: (r["status"], r["key_count"]) for r in checked.collect()}
    assert got == {"p1": ("content_type", 0), "p2": ("bucket", 0), "p3": ("no_keys", 0),
                   "p4": ("no_keys", 0), "p5": ("ok", 2), "p6": ("content_type", 1)}
    ledger = spark.createDataFrame([("bkt", "p5", "2026-09-01T00:00:00Z", "1")],
                                   "bucket string, period_id string, first_seen string, state_version string")
    changed = {r["period_id"]: r["changed"] for r in with_change(checked, ledger, "bkt").collect()}
    assert changed["p5"] is False and changed["p1"] is True


def test_conflict_analysis_inspects_columns_only(spark):
    spark.createDataFrame([("a",)], "team string").createOrReplaceTempView("golden_cols")
    _, conflicts = analyse(spark, [("a.sql", "SELECT team FROM golden_cols")])
    assert conflicts.count() == 0


def test_invalid_metric_or_label_names_raise(spark):
    import pytest
    bad_label = spark.createDataFrame([("a", 1)], "`team name` string, metric_cost int")
    with pytest.raises(ValueError):
        to_samples(bad_label)
    bad_metric = spark.createDataFrame([("a", 1)], "team string, `metric_cost-usd` int")
    with pytest.raises(ValueError):
        to_samples(bad_metric)


def test_exposition_text_in_line_order(spark, tmp_path):
    from spendgauge.operators.exports import exposition_lines, write_exposition

    samples = spark.createDataFrame(
        [("b_metric", [("x", "1")], 2.0), ("a_metric", [("x", "2")], 1e7), ("a_metric", [("x", "1")], 0.5)],
        "metric string, labels array<struct<name:string,value:string>>, value double")
    lines = exposition_lines(samples)
    write_exposition(lines, str(tmp_path / "text"))
    parts = sorted((tmp_path / "text").glob("part-*"))
    text = "".join(p.read_text() for p in parts).splitlines()
    assert text == ["# TYPE a_metric gauge", 'a_metric{x="1"} 0.5', 'a_metric{x="2"} 1.0E7',
                    "# TYPE b_metric gauge", 'b_metric{x="1"} 2.0']
    assert float(text[2].split(" ")[1]) == 1e7
    assert [r["line_no"] for r in lines.orderBy("line_no").collect()] == [1, 2, 3, 4, 5]
