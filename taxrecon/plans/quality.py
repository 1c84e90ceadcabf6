"""Quality jobs on the uploads: typed ingest with quarantine, row rules, repeats,
late rows, routes, required columns, the upload manifest and table counts."""

from __future__ import annotations

import datetime as dt

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from taxrecon.functions import codes, routes
from taxrecon.functions.text import ascii_int
from taxrecon.operators import dimensions, quality
from taxrecon.plans.sql_parts import ascii_int as ascii_int_sql
from taxrecon.plans.sql_parts import period_date as period_date_sql
from taxrecon.plans.sql_parts import period_year as period_year_sql
from taxrecon.plans.sql_parts import strip as strip_sql
from taxrecon.schemas import REQUIRED_COLUMNS
from taxrecon.session import open_partitions, run_dir
from taxrecon.sources import manifest, sinks
from taxrecon.sources.tables import read_table, table_path

FLAG_COLUMNS = ["cnpj", "source_file", "source_row", "period_date", "year", "cfop_code",
                "route_ok", "cst_ok", "rate_ok", "amounts_ok", "quarantined"]


def _items(spark, tables_dir):
    return read_table(spark, tables_dir, "fiscal_items")


# ---------------------------------------------------------------- typed ingest

def typed_ingest(items: DataFrame, out_dir: str) -> str:
    """Write every row once, typed and with the names of the rules it fails.

    The folder is partitioned by ``quarantined`` and ``year``: its two halves are the
    typed table and the quarantine table (:func:`typed_items`), and the sheets are
    scanned and parsed in one pass.  Each run overwrites the folder whole, so a rerun
    after a stop leaves the same tables.
    """
    rows = quality.with_rule_flags(items).withColumn("failed_rules", quality.failed_rules())
    with open_partitions(items.sparkSession):
        return sinks.write_table(rows, f"{out_dir}/items", partition_by=quality.INGEST_PARTITIONS)


def typed_items(spark: SparkSession, out_dir: str, quarantined: bool = False) -> DataFrame:
    """The typed table of an ingest, or its quarantine table; only their own files are read."""
    return quality.read_ingested(spark, out_dir).filter(F.col("quarantined") == quarantined)


def fiscal_items_typed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, validated items: the typed and the quarantine tables read back together."""
    out = run_dir(spark, "fiscal_items_typed")
    typed_ingest(_items(spark, tables_dir), out)
    return quality.read_ingested(spark, out).select(*FLAG_COLUMNS)


_FLAGS_CTE = f"""flags AS (
  SELECT cnpj, source_file, source_row, {period_date_sql('period')} AS period_date,
         {period_year_sql('period')} AS year, {ascii_int_sql('cfop')} AS cfop_code,
         COALESCE(regexp_full_match(route, '[A-Z]{{2}}/[A-Z]{{2}}'), false) AS route_ok,
         COALESCE(regexp_full_match(cst, '[0-9]{{2,3}}'), false) AS cst_ok,
         COALESCE(stated_rate BETWEEN 0 AND 100, false) AS rate_ok,
         COALESCE(operation_value >= 0 AND icms_value >= 0, false) AS amounts_ok
  FROM fiscal_items
)"""

FISCAL_ITEMS_TYPED_INGEST_SQL = f"""
WITH {_FLAGS_CTE}
SELECT *, NOT (route_ok AND cst_ok AND rate_ok AND amounts_ok) AS quarantined FROM flags
"""


def row_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items breaking each declared row rule."""
    return quality.rule_violations(quality.with_rule_flags(_items(spark, tables_dir)))


ROW_RULE_VIOLATIONS_SQL = f"""
WITH {_FLAGS_CTE}
SELECT 'route_format' AS rule, COUNT(*) FILTER (WHERE NOT route_ok)::BIGINT AS violating_rows,
       COUNT(*)::BIGINT AS checked_rows FROM flags
UNION ALL SELECT 'cst_format', COUNT(*) FILTER (WHERE NOT cst_ok), COUNT(*) FROM flags
UNION ALL SELECT 'rate_range', COUNT(*) FILTER (WHERE NOT rate_ok), COUNT(*) FROM flags
UNION ALL SELECT 'amount_min', COUNT(*) FILTER (WHERE NOT amounts_ok), COUNT(*) FROM flags
"""


def required_columns_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each analysis feature, whether the stored item table has each required column."""
    stored = set(spark.read.parquet(table_path(tables_dir, "fiscal_items")).columns)
    rows = [(feature, col, col in stored) for feature, cols in REQUIRED_COLUMNS.items()
            for col in cols]
    schema = StructType([StructField("feature", StringType()), StructField("column_name", StringType()),
                         StructField("present", BooleanType())])
    return dimensions.literal_rows(spark, rows, schema)


# ---------------------------------------------------------------- routes

def route_split_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed origin and destination of every item's route, empty parts as null."""
    return quality.split_routes(_items(spark, tables_dir)).select(
        "source_file", "source_row", "route", "uf_origin", "uf_destination")


_SPLIT_CTE = f"""split AS (
  SELECT *, NULLIF({strip_sql("string_split(route, '/')[1]")}, '') AS uf_origin,
            NULLIF({strip_sql("string_split(route, '/')[2]")}, '') AS uf_destination
  FROM fiscal_items
)"""

ROUTE_SPLIT_CLEAN_SQL = f"""
WITH {_SPLIT_CTE}
SELECT source_file, source_row, route, uf_origin, uf_destination FROM split
"""


def invalid_route_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of items whose route lacks an origin or a destination, with five examples."""
    return quality.invalid_route_examples(quality.split_routes(_items(spark, tables_dir)))


INVALID_ROUTE_AUDIT_SQL = f"""
WITH {_SPLIT_CTE},
invalid AS (SELECT * FROM split WHERE uf_origin IS NULL OR uf_destination IS NULL),
ranked AS (SELECT route, ROW_NUMBER() OVER (ORDER BY source_file, source_row) AS example_rank
           FROM invalid)
SELECT example_rank::BIGINT AS example_rank, route AS example_route,
       (SELECT COUNT(*) FROM invalid)::BIGINT AS invalid_rows
FROM ranked WHERE example_rank <= 5
"""


def route_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes filled with EX/EX, once for exports only and once for every blank route."""
    rows = _items(spark, tables_dir).withColumn("cfop_code", ascii_int("cfop"))
    return rows.select("source_file", "source_row", "cfop_code", "route",
                       routes.export_fill("route", F.col("cfop_code")).alias("export_fill"),
                       routes.blank_fill("route").alias("blank_fill"))


ROUTE_FILLS_SQL = f"""
SELECT source_file, source_row, {ascii_int_sql('cfop')} AS cfop_code, route,
       CASE WHEN {ascii_int_sql('cfop')} >= 7000
                 AND (route IS NULL OR {strip_sql('route')} = '') THEN 'EX/EX'
            ELSE route END AS export_fill,
       CASE WHEN route IS NULL OR route = '' THEN 'EX/EX' ELSE route END AS blank_fill
FROM fiscal_items
"""


# ---------------------------------------------------------------- repeats and late rows

def late_items_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded file, rows whose period year is earlier than the file's latest year."""
    return quality.late_rows_by_file(_items(spark, tables_dir))


LATE_ITEMS_BY_FILE_SQL = f"""
WITH y AS (SELECT source_file, {period_year_sql('period')} AS year FROM fiscal_items),
l AS (SELECT source_file, MAX(year) AS latest_year FROM y GROUP BY source_file)
SELECT y.source_file, l.latest_year, COUNT(*)::BIGINT AS rows,
       COUNT(*) FILTER (WHERE y.year IS NOT NULL AND y.year < l.latest_year)::BIGINT AS late_rows,
       COUNT(*) FILTER (WHERE y.year IS NULL)::BIGINT AS undated_rows
FROM y JOIN l ON l.source_file = y.source_file GROUP BY y.source_file, l.latest_year
"""


def exact_repeat_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item files ingested with exact repeated rows, and their surplus copies."""
    return quality.exact_repeats_by_file(_items(spark, tables_dir))


EXACT_REPEAT_ROWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM fiscal_items),
r AS (SELECT source_file, COUNT(*) AS rows FROM fiscal_items GROUP BY 1),
k AS (SELECT source_file, COUNT(*) AS distinct_rows FROM d GROUP BY 1)
SELECT r.source_file, r.rows::BIGINT AS rows, k.distinct_rows::BIGINT AS distinct_rows,
       (r.rows - k.distinct_rows)::BIGINT AS surplus_rows
FROM r JOIN k ON k.source_file = r.source_file WHERE r.rows > k.distinct_rows
"""


def conflicting_item_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document key and item number pairs found in several different rows."""
    return quality.conflicting_keys(_items(spark, tables_dir))


CONFLICTING_ITEM_KEYS_SQL = """
SELECT cnpj, document_key, item_number,
       COUNT(DISTINCT (source_file, source_row))::BIGINT AS versions, COUNT(*)::BIGINT AS row_count,
       arg_min(source_file, (source_file, source_row)) AS first_source_file,
       arg_min(source_row, (source_file, source_row)) AS first_source_row
FROM fiscal_items WHERE document_key IS NOT NULL AND item_number IS NOT NULL
GROUP BY cnpj, document_key, item_number
HAVING COUNT(DISTINCT (source_file, source_row)) > 1
"""


def document_date_range_filter(spark: SparkSession, tables_dir: str,
                               start: dt.date = dt.date(2024, 1, 1),
                               end: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Items with a document date in [start, end], as written by :func:`date_range_report`."""
    out = run_dir(spark, "document_date_range")
    date_range_report(_items(spark, tables_dir).select("source_file", "source_row", "document_date"), start, end, out)
    return spark.read.parquet(f"{out}/items")


def date_range_report(items: DataFrame, start: dt.date, end: dt.date, out_dir: str) -> dict[str, str]:
    """Write the items in the range and, beside them, how many of how many these are.

    The figures are observed while the items are written, so the sheets are read once.
    """
    kept, seen = quality.date_range(items, "document_date", start, end)
    paths = {"items": sinks.write_table(kept, f"{out_dir}/items")}
    figures = dimensions.literal_rows(items.sparkSession, [(start, end, seen.get["kept"], seen.get["total"])],
                                      StructType.fromDDL("first_day date, last_day date, kept_rows bigint, total_rows bigint"))
    percent = F.when(F.col("total_rows") > 0, F.round(F.col("kept_rows") / F.col("total_rows") * 100, 2)).otherwise(0.0)
    return paths | {"statistics": sinks.write_table(figures.withColumn("percent_kept", percent), f"{out_dir}/statistics")}


DOCUMENT_DATE_RANGE_FILTER_SQL = """
SELECT source_file, source_row, document_date FROM fiscal_items
WHERE document_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
"""


# ---------------------------------------------------------------- manifest and counts

def input_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject each uploaded file by extension and the 200 MB cap."""
    return manifest.screen(read_table(spark, tables_dir, "upload_files"))


INPUT_MANIFEST_SQL = """
WITH e AS (
  SELECT file_id, path, size_bytes,
         lower(CASE WHEN string_split(path, '/')[-1] LIKE '%.%'
                    THEN regexp_extract(string_split(path, '/')[-1], '\\.([^.]*)$', 1)
                    ELSE '' END) AS extension
  FROM upload_files
)
SELECT file_id, path, extension, size_bytes,
       extension IN ('xlsx', 'xls') AND size_bytes <= 209715200 AS accepted,
       CASE WHEN extension NOT IN ('xlsx', 'xls') THEN 'extension'
            WHEN size_bytes > 209715200 THEN 'size' END AS reason
FROM e
"""

COUNTED_TABLES = ["fiscal_items", "pis_cofins_items", "contributions", "icms_assessment",
                  "difal_assessment", "chart_of_accounts", "ledger", "fiscal_inputs",
                  "rate_changes", "cfop_codes", "upload_files"]


def _row_count(spark: SparkSession, tables_dir: str, name: str) -> int:
    """Rows of a stored table; 0 if it is missing or one of its files is unreadable."""
    try:
        return read_table(spark, tables_dir, name).count()
    except AnalysisException:
        return 0
    except Py4JJavaError as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        return 0


def dimension_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every input and dimension table; an unreadable table counts 0."""
    counts = [F.struct(F.lit(name).alias("table_name"), F.lit(_row_count(spark, tables_dir, name)).cast("long").alias("row_count"))
              for name in COUNTED_TABLES]
    return spark.range(1).select(F.inline(F.array(*counts)))


DIMENSION_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, COUNT(*)::BIGINT AS row_count FROM {n}" for n in COUNTED_TABLES)


def dimension_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True only when every lookup dimension an analysis needs has rows."""
    fixed_ok = (len(codes.TREATMENT_LABELS) > 0 and len(codes.ORIGIN_LABELS) > 0
                and len(dimensions.rate_matrix_rows(dimensions.IN_STATE_RATES)) > 0)
    cfop = read_table(spark, tables_dir, "cfop_codes")
    return cfop.agg((F.count(F.lit(1)) > 0).alias("ok")).select(
        (F.col("ok") & F.lit(fixed_ok)).alias("ok"))


DIMENSION_INTEGRITY_SQL = "SELECT COUNT(*) > 0 AS ok FROM cfop_codes"

