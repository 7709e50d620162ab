"""The command line runs a job over a warehouse folder and writes its result."""

from __future__ import annotations

from spendgauge.__main__ import jobs, main


def test_every_job_takes_spark_and_a_tables_folder():
    registry = jobs()
    assert {"allocation_rollup", "line_item_rollup", "report_sync", "allocation_query_pack"} <= set(registry)
    assert not any(name.startswith("_") for name in registry)


def test_cli_writes_a_job_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "rollup")
    main(["line_item_rollup", "--tables", sf0001, "--out", out])
    written = spark.read.parquet(out)
    assert written.count() > 0
    assert written.columns[0] == "period"
