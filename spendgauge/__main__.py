"""Command line: run one job over a warehouse folder.

    python -m spendgauge JOB --tables DIR [--out DIR] [--bucket NAME] [--as-of TIME]
                              [--master URL] [--show N]

With ``--out`` the job's result is written there as Parquet; otherwise the
first ``--show`` rows are printed.  Under ``spark-submit`` leave out
``--master``.
"""

from __future__ import annotations

import argparse
import inspect

from spendgauge.plans import allocation, ingest, line_items, manifests, packs, periods, quality, spend, workloads
from spendgauge.session import build_session

MODULES = [allocation, line_items, workloads, spend, quality, periods, ingest, manifests, packs]


def jobs() -> dict:
    """Every job function ``name(spark, tables_dir, ...)`` of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "tables_dir"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="spendgauge", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--bucket", help="bucket name, for jobs that take one")
    parser.add_argument("--as-of", dest="as_of", help="RFC 3339 time, for jobs that take one")
    parser.add_argument("--master", help="Spark master URL (omit under spark-submit)")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    fn = registry[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if "bucket" in params:
        if not args.bucket:
            parser.error(f"{args.job} needs --bucket")
        kwargs["bucket"] = args.bucket
    if "as_of" in params and args.as_of:
        kwargs["as_of"] = args.as_of
    result = fn(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
