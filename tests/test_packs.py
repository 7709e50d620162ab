"""Query packs against a plain-Python merge of each file's collected result."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from spendgauge.plans import packs
from spendgauge.plans.periods import register_recency_views
from spendgauge.sources.tables import QUERY_FILES, read_table


def _as_float(v):
    if v is None:
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def _brute_force(spark, queries, prefix="cost_report_"):
    first_labels, series = {}, {}
    for file_name, text in queries:
        df = spark.sql(text)
        labels = [c for c in df.columns if not c.startswith("metric_")]
        metrics = [c for c in df.columns if c.startswith("metric_")]
        published = []
        for m in metrics:
            name = prefix + m[len("metric_"):]
            if first_labels.setdefault(name, tuple(sorted(labels))) == tuple(sorted(labels)):
                published.append((m, name))
        if not metrics:
            continue
        file_best = {}
        for row in df.collect():
            d = row.asDict()
            values = {m: _as_float(d[m]) for m in metrics}
            if any(d[c] is None for c in labels) or any(v is None for v in values.values()):
                continue
            key_labels = tuple(sorted((c, str(d[c])) for c in labels))
            for m, name in published:
                key = (name, key_labels)
                v = values[m]
                if key not in file_best or v > file_best[key]:
                    file_best[key] = v
        series.update(file_best)
    return series


def _check(spark, tables_dir, pack, table):
    files = read_table(spark, tables_dir, QUERY_FILES).where(F.col("pack") == pack)
    reports = read_table(spark, tables_dir, table)
    register_recency_views(reports)
    expected = _brute_force(spark, packs.pack_queries(files))
    result = packs.run_pack(files, reports)
    got = {(r["metric"], tuple((l["name"], l["value"]) for l in r["labels"])): r["value"]
           for r in result.samples.collect()}
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert math.isclose(got[key], value, rel_tol=1e-12, abs_tol=1e-12), key
    return result


def test_allocation_pack_matches_brute_force(spark, sf001):
    result = _check(spark, sf001, "allocation", "allocation_rows")
    conflicts = {(r["file_name"], r["metric"]): r["status"] for r in result.conflicts.collect()}
    assert "conflict" in conflicts.values()


def test_line_item_pack_matches_brute_force(spark, odd_dir):
    _check(spark, odd_dir, "cur", "cur_line_items")


def test_pack_folder_skips_subfolders(spark, tmp_path):
    (tmp_path / "b.sql").write_text("SELECT 'x' AS team, 2 AS metric_cost")
    (tmp_path / "a.sql.bak").write_text("SELECT 'x' AS team, 1 AS metric_cost")
    (tmp_path / "archive").mkdir()
    pack = packs.read_pack_folder(spark, str(tmp_path))
    assert [name for name, _ in packs.pack_queries(pack)] == ["a.sql.bak", "b.sql"]
    result = packs.run_queries(spark, packs.pack_queries(pack))
    assert [r["value"] for r in result.samples.collect()] == [2.0]


def test_conflicts_follow_first_label_sets(spark, sf001):
    files = read_table(spark, sf001, QUERY_FILES).where(F.col("pack") == "allocation")
    queries = packs.pack_queries(files)
    register_recency_views(read_table(spark, sf001, "allocation_rows"))
    first, expected = {}, set()
    for file_name, text in queries:
        columns = spark.sql(text).columns
        labels = ",".join(sorted(c for c in columns if not c.startswith("metric_")))
        for c in columns:
            if c.startswith("metric_"):
                metric = "cost_report_" + c[len("metric_"):]
                status = "published" if first.setdefault(metric, labels) == labels else "conflict"
                expected.add((file_name, metric, labels, status))
    got = {tuple(r) for r in packs.metric_family_conflicts(spark, sf001).collect()}
    assert got == expected
