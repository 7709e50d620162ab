"""Every job with reference SQL gives the same rows as that SQL run on DuckDB.

Jobs and their SQL are found by name: a job function ``name`` of a plans
module and the module constant ``NAME_SQL``.  They run over the small scale
folder and over the odd tables (nulls, repeats, repeated keys).
"""

from __future__ import annotations

import importlib

import pytest

from tests.oracle import assert_same

MODULES = ["allocation", "line_items", "periods", "ingest", "workloads", "spend", "quality", "chargeback", "commitments"]


def _pairs():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(f"spendgauge.plans.{mod_name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{mod_name}.{fn.__name__}"))
    return out


PAIRS = _pairs()


def test_every_module_has_reference_sql():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_reference_sql_small(spark, sf0001, job, sql):
    assert_same(job(spark, sf0001), sql, sf0001)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_reference_sql_odd(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)
