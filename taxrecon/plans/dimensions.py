"""Dimension jobs: rate-matrix maintenance from incoming rate batches, the CFOP
lookup, and the code-description joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxrecon.functions import codes
from taxrecon.functions.text import ascii_int
from taxrecon.operators import dimensions as dims
from taxrecon.plans.sql_parts import RATE_MATRIX_CTE, treatment_description, treatment_name
from taxrecon.plans.sql_parts import ascii_int as ascii_int_sql
from taxrecon.schemas import require_columns
from taxrecon.session import run_dir
from taxrecon.sources import sinks
from taxrecon.sources.tables import read_table

RATE_OUTPUT = ["origin", "destination", "old_rate", "effective_date", "new_rate", "change_id"]


def _changes(spark, tables_dir):
    return read_table(spark, tables_dir, "rate_changes")


def rate_insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed the matrix: incoming pairs it lacks get their first-loaded row; existing rows win."""
    return dims.insert_if_absent(dims.icms_rate_matrix(spark), _changes(spark, tables_dir))


RATE_INSERT_IF_ABSENT_SQL = f"""
WITH {RATE_MATRIX_CTE},
first AS (SELECT origin, destination, old_rate, effective_date, new_rate, change_id
          FROM rate_changes QUALIFY ROW_NUMBER() OVER (PARTITION BY origin, destination
                                                      ORDER BY change_id) = 1)
SELECT origin, destination, old_rate, effective_date, new_rate, CAST(NULL AS BIGINT) AS change_id
FROM icms_rate_matrix
UNION ALL
SELECT f.* FROM first f WHERE NOT EXISTS (
  SELECT 1 FROM icms_rate_matrix m WHERE m.origin = f.origin AND m.destination = f.destination)
"""


def upserted_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.upsert(dims.icms_rate_matrix(spark), _changes(spark, tables_dir))


def rate_upsert(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Apply the incoming batches (latest row per pair wins) and write a new snapshot.

    The snapshot goes to its own folder, never over its input; rerunning into the
    same folder overwrites it whole with the same rows.
    """
    snapshot_dir = snapshot_dir or run_dir(spark, "rate_snapshots")
    result = upserted_rates(spark, tables_dir).select(*RATE_OUTPUT)
    path = sinks.write_table(result, snapshot_dir)
    return sinks.read_back(spark, path, result)


RATE_UPSERT_SQL = f"""
WITH {RATE_MATRIX_CTE},
latest AS (SELECT origin, destination, old_rate, effective_date, new_rate, change_id
           FROM rate_changes QUALIFY ROW_NUMBER() OVER (PARTITION BY origin, destination
                                                       ORDER BY change_id DESC) = 1)
SELECT m.origin, m.destination, m.old_rate, m.effective_date, m.new_rate,
       CAST(NULL AS BIGINT) AS change_id
FROM icms_rate_matrix m WHERE NOT EXISTS (
  SELECT 1 FROM latest l WHERE l.origin = m.origin AND l.destination = m.destination)
UNION ALL
SELECT * FROM latest
"""


def rate_dedupe_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One loaded rate row per state pair: the first loaded."""
    first = dims.dedupe_first(_changes(spark, tables_dir).drop("loaded_at"))
    return first.select("origin", "destination", "change_id", "batch", "old_rate",
                        "effective_date", "new_rate")


RATE_DEDUPE_FIRST_SQL = """
SELECT origin, destination, change_id, batch, old_rate, effective_date, new_rate
FROM rate_changes
QUALIFY ROW_NUMBER() OVER (PARTITION BY origin, destination ORDER BY change_id) = 1
"""


def cfop_dimension_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CFOP lookup, missing descriptions as empty text."""
    return dims.cfop_dimension(read_table(spark, tables_dir, "cfop_codes"))


CFOP_DIMENSION_SCAN_SQL = "SELECT cfop, COALESCE(description, '') AS description FROM cfop_codes"


def cfop_description_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each invoice item with its operation-code description (codes compared as integers).

    The CFOP dimension is small, so the planner broadcasts it.
    """
    items = read_table(spark, tables_dir, "fiscal_items")
    require_columns(items, ("source_file", "source_row", "cfop"), "the item sheet")
    lookup = dims.cfop_dimension(read_table(spark, tables_dir, "cfop_codes")).select(
        ascii_int("cfop").alias("_code"), F.col("description").alias("cfop_description"))
    joined = items.join(lookup, ascii_int("cfop") == F.col("_code"), "left")
    return joined.select("source_file", "source_row", "cfop", "cfop_description")


CFOP_DESCRIPTION_JOIN_SQL = f"""
SELECT i.source_file, i.source_row, i.cfop, COALESCE(c.description, '') AS cfop_description
FROM fiscal_items i LEFT JOIN cfop_codes c ON {ascii_int_sql('c.cfop')} = {ascii_int_sql('i.cfop')}
WHERE c.cfop IS NOT NULL
UNION ALL
SELECT i.source_file, i.source_row, i.cfop, NULL FROM fiscal_items i
WHERE NOT EXISTS (SELECT 1 FROM cfop_codes c WHERE {ascii_int_sql('c.cfop')} = {ascii_int_sql('i.cfop')})
"""


def treatment_description_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's integer treatment code with its name and description."""
    items = read_table(spark, tables_dir, "fiscal_items")
    require_columns(items, ("source_file", "source_row", "cst"), "the item sheet")
    code = codes.treatment_code("cst")
    name, description = codes.treatment_name_description(code)
    return items.select("source_file", "source_row", "cst", code.alias("treatment_code"),
                        name.alias("treatment_name"), description.alias("treatment_description"))


TREATMENT_DESCRIPTION_JOIN_SQL = f"""
SELECT source_file, source_row, cst, {ascii_int_sql('substr(cst, 2)')} AS treatment_code,
       {treatment_name(ascii_int_sql('substr(cst, 2)'))} AS treatment_name,
       {treatment_description(ascii_int_sql('substr(cst, 2)'))} AS treatment_description
FROM fiscal_items
"""
