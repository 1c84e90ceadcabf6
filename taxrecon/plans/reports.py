"""All recovery reports of one upload in one run.

Writes, under ``out_root``, the subsidy report (detail by year and pivot), the
DIFAL and ICMS exclusion report pairs, the input-credit screening tables and
the per-company overview, and returns where each landed.  Each report is a
whole overwrite of its own folder, so rerunning after a failure is safe.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from taxrecon.plans import exclusions, inputs, subsidy
from taxrecon.sources import sinks


def run_reports(spark: SparkSession, tables_dir: str, out_root: str) -> dict:
    out_root = out_root.rstrip("/")
    written = {
        "subsidy": subsidy.subsidy_report(spark, tables_dir, f"{out_root}/subsidy"),
        "difal": exclusions.difal_report(spark, tables_dir, f"{out_root}/difal"),
        "icms_exclusion": exclusions.icms_exclusion_report(spark, tables_dir,
                                                           f"{out_root}/icms_exclusion"),
        "inputs": inputs.credit_screening_report(spark, tables_dir, f"{out_root}/inputs"),
    }
    overview = exclusions.company_recovery_overview(spark, tables_dir)
    written["overview"] = sinks.write_table(overview, f"{out_root}/overview")
    return written
