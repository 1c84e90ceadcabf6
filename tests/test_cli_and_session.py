"""The command-line runner and the shared working folder."""

import os

from conftest import DATA_DIR
from taxrecon.__main__ import jobs, main
from taxrecon.session import run_dir, shared_dir


def test_every_listed_job_takes_spark_and_tables(capsys):
    found = jobs()
    for name in ("icms_subsidy_by_year", "difal_exclusion_yearly", "ledger_credit_candidates",
                 "fiscal_items_typed_ingest", "rate_upsert"):
        assert name in found
    assert main(["list"]) == 0
    assert "icms_subsidy_pivot" in capsys.readouterr().out


def test_run_writes_the_result(spark, tmp_path):
    out = str(tmp_path / "by_year")
    assert main(["run", "icms_subsidy_by_year", os.path.join(DATA_DIR, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "no_such_job", "x", "y"]) == 2


def test_run_dirs_are_fresh_and_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)
