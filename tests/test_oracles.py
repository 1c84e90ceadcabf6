"""Each job against its SQL statement, run by DuckDB over the same Parquet tables."""

import importlib
import os

import pytest

import oracle
from conftest import DATA_DIR

MODULES = ["subsidy", "exclusions", "inputs", "quality", "dimensions", "company_reports", "claims", "uploads"]


def _pairs():
    for module_name in MODULES:
        module = importlib.import_module(f"taxrecon.plans.{module_name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(module, attr[:-4].lower(), None)
                if job is not None:
                    yield module_name, attr[:-4].lower(), job, getattr(module, attr)


PAIRS = list(_pairs())
SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,job,sql", [(n, j, s) for _, n, j, s in PAIRS],
                         ids=[n for _, n, _, _ in PAIRS])
def test_job_matches_sql(spark, scale, name, job, sql):
    tables_dir = os.path.join(DATA_DIR, scale)
    con = oracle.duck(tables_dir)
    problem = oracle.compare(job(spark, tables_dir), con, sql)
    assert problem is None, f"{name} at {scale}: {problem}"


def test_every_pair_found():
    assert len(PAIRS) >= 50
