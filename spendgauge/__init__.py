"""spendgauge: cost-report analytics on Apache Spark.

The library loads per-period cloud cost reports (cost-and-usage line items and
workload allocation reports), rolls spend and usage up by labels, runs
user-supplied SQL packs over the current and earlier billing periods, and turns
any result into labelled gauge series that are kept as tables or written as
Prometheus text, in batch or with Structured Streaming.

Layout:

* ``functions``  column expressions: number parsing, period ids, labels.
* ``sources``    readers and writers: tables, CSV reports, bucket listings,
                 manifests, the ingest ledger.
* ``operators``  DataFrame-to-DataFrame building blocks: report selection,
                 unpivot, rollups, samples, series state, exposition.
* ``plans``      the jobs users run, each reading a folder of tables.
* ``streaming``  Structured Streaming refresh jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
