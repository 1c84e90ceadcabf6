"""PIS/COFINS credits on inputs: ledger screening, chart cleaning and fiscal input lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from taxrecon.functions.text import ACCENTED, PLAIN, plain_decimal
from taxrecon.operators import cleaning
from taxrecon.operators import ledger as lg
from taxrecon.operators.dimensions import literal_rows
from taxrecon.schemas import CHART_OF_ACCOUNTS, FISCAL_INPUTS, LEDGER
from taxrecon.session import run_dir
from taxrecon.sources import sinks
from taxrecon.sources.tables import read_table

CANDIDATE_COLUMNS = ["cnpj", "source_file", "source_row", "entry_date", "account", "narrative",
                     "dc", "closing_balance", "nature", "description", "account_type",
                     "invoice_number"]
FISCAL_INPUT_COLUMNS = ["cnpj", "source_file", "source_row", "period", "document_number",
                        "item_number", "cfop", "item_value", "pis_rate"]


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def _fold_sql(expr: str) -> str:
    return f"upper(translate({expr}, '{ACCENTED}', '{PLAIN}'))"


def _metadata_sql(table_schema, alias: str = "") -> str:
    cells = ", ".join(f"CAST({alias}{f.name} AS VARCHAR)" for f in table_schema.fields
                      if f.name not in cleaning.ORIGIN_COLUMNS)
    return (f"({alias}source_row = 1 AND COALESCE(regexp_matches(concat_ws(' ', {cells}), "
            f"'(?i)\\[\\s*ecd[0-9]'), false))")


# ---------------------------------------------------------------- chart of accounts

def clean_chart(chart: DataFrame) -> tuple[DataFrame, list[str]]:
    """Drop all-null columns (reported) and fold every text column but the file path."""
    kept, dropped = cleaning.drop_all_null_columns(chart, protect=("source_file", "source_row"))
    return cleaning.fold_text_columns(kept), dropped


def write_dropped_columns(spark: SparkSession, table_name: str, dropped: list[str], path: str) -> str:
    """Report the all-null columns dropped from a sheet as a small (table, column) table."""
    schema = StructType([StructField("table_name", StringType()),
                         StructField("column_name", StringType())])
    rows = [(table_name, c) for c in dropped]
    return sinks.write_table(literal_rows(spark, rows, schema), path)


def chart_of_accounts_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned chart of accounts, written (with the report of dropped columns) and read back."""
    cleaned, dropped = clean_chart(_t(spark, tables_dir, "chart_of_accounts"))
    out = run_dir(spark, "chart_of_accounts_clean")
    write_dropped_columns(spark, "chart_of_accounts", dropped, f"{out}/dropped_columns")
    path = sinks.write_table(cleaned, f"{out}/chart")
    return sinks.read_back(spark, path, cleaned)


def chart_account_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart codes listed more than once per company, with first and winning descriptions."""
    return lg.account_duplicates(_t(spark, tables_dir, "chart_of_accounts"))


CHART_ACCOUNT_DUPLICATES_SQL = """
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY cnpj, account ORDER BY source_file, source_row) AS a,
         ROW_NUMBER() OVER (PARTITION BY cnpj, account ORDER BY source_file DESC, source_row DESC)
           AS z,
         COUNT(*) OVER (PARTITION BY cnpj, account) AS n
  FROM chart_of_accounts
)
SELECT f.cnpj, f.account, f.n::BIGINT AS row_count, f.description AS first_description,
       w.description AS winning_description
FROM ranked f JOIN ranked w ON w.cnpj = f.cnpj AND w.account = f.account AND w.z = 1
WHERE f.a = 1 AND f.n > 1
"""


def excluded_account_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart accounts split into kept and removed by the excluded-term list."""
    return lg.excluded_account_split(_t(spark, tables_dir, "chart_of_accounts")).select(
        "cnpj", "account", "source_file", "source_row", "description", "side")


def all_null_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the ledger, fiscal and chart sheets that hold no value at all."""
    parts = [cleaning.all_null_columns(_t(spark, tables_dir, n), n)
             for n in ("ledger", "fiscal_inputs", "chart_of_accounts")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _all_null_sql() -> str:
    parts = []
    for name, schema in (("ledger", LEDGER), ("fiscal_inputs", FISCAL_INPUTS),
                         ("chart_of_accounts", CHART_OF_ACCOUNTS)):
        for f in schema.fields:
            parts.append(f"SELECT '{name}' AS table_name, '{f.name}' AS column_name FROM {name} "
                         f"HAVING COUNT(*) > 0 AND COUNT({f.name}) = 0")
    return "\nUNION ALL\n".join(parts)


ALL_NULL_COLUMNS_SQL = _all_null_sql()


# ---------------------------------------------------------------- ledger

def ledger_chart_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each posting with its account's nature, description and type (latest chart row)."""
    rows = lg.enrich_with_chart(_t(spark, tables_dir, "ledger"),
                                _t(spark, tables_dir, "chart_of_accounts"))
    return rows.select("cnpj", "source_file", "source_row", "account", "nature", "description",
                       "account_type")


_LATEST_CHART_CTE = """latest AS (
  SELECT cnpj, account, nature, description, account_type, source_row AS _r
  FROM chart_of_accounts
  QUALIFY ROW_NUMBER() OVER (PARTITION BY cnpj, account
                             ORDER BY source_file DESC, source_row DESC) = 1
),
enriched AS (
  SELECT l.*, CASE WHEN c._r IS NOT NULL THEN c.nature ELSE l.account END AS nature,
         CASE WHEN c._r IS NOT NULL THEN c.description ELSE l.account END AS description,
         CASE WHEN c._r IS NOT NULL THEN c.account_type ELSE l.account END AS account_type
  FROM ledger l LEFT JOIN latest c ON c.cnpj = l.cnpj AND c.account = l.account
)"""

LEDGER_CHART_ENRICHMENT_SQL = f"""
WITH {_LATEST_CHART_CTE}
SELECT cnpj, source_file, source_row, account, nature, description, account_type FROM enriched
"""


def ecd_metadata_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of the ledger and fiscal input sheets headed by a bookkeeping metadata row."""
    return (cleaning.metadata_rows_by_file(_t(spark, tables_dir, "ledger"), "ledger")
            .unionByName(cleaning.metadata_rows_by_file(_t(spark, tables_dir, "fiscal_inputs"),
                                                        "fiscal_inputs")))


ECD_METADATA_ROWS_SQL = f"""
SELECT 'ledger' AS table_name, source_file, COUNT(*)::BIGINT AS metadata_rows FROM ledger
WHERE {_metadata_sql(LEDGER)} GROUP BY source_file
UNION ALL
SELECT 'fiscal_inputs', source_file, COUNT(*)::BIGINT FROM fiscal_inputs
WHERE {_metadata_sql(FISCAL_INPUTS)} GROUP BY source_file
"""


def invoice_number_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invoice number each ledger narrative cites, and the rule that found it."""
    rows = _t(spark, tables_dir, "ledger").withColumn(
        "folded_narrative", cleaning.fold_upper("narrative"))
    rows = lg.with_invoice_number(rows, "folded_narrative")
    return rows.select("source_file", "source_row", "folded_narrative", "invoice_number", "rule")


def candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.credit_candidates(_t(spark, tables_dir, "ledger"),
                                _t(spark, tables_dir, "chart_of_accounts"))


def ledger_credit_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screen ledger debits as input-credit candidates; writes and returns the candidate ledger.

    The ledger's all-null columns are dropped first (and reported); the
    columns the screening reads are protected.
    """
    ledger = _t(spark, tables_dir, "ledger")
    protect = ["cnpj", "account", "narrative", "dc", "closing_balance", "entry_date",
               "source_file", "source_row"]
    ledger, dropped = cleaning.drop_all_null_columns(cleaning.drop_metadata_rows(ledger), protect=protect)
    rows = lg.credit_candidates(ledger, _t(spark, tables_dir, "chart_of_accounts"))
    rows = rows.select(*CANDIDATE_COLUMNS)
    out = run_dir(spark, "ledger_credit_candidates")
    write_dropped_columns(spark, "ledger", dropped, f"{out}/dropped_columns")
    path = sinks.write_table(rows, f"{out}/candidates")
    return sinks.read_back(spark, path, rows)


def fiscal_inputs_positive_pis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned fiscal input lines with a positive PIS rate, written and read back."""
    fiscal = _t(spark, tables_dir, "fiscal_inputs")
    protect = ["cnpj", "period", "pis_rate", "source_file", "source_row"]
    fiscal, dropped = cleaning.drop_all_null_columns(cleaning.drop_metadata_rows(fiscal), protect=protect)
    rows = lg.positive_pis_inputs(fiscal)
    rows = rows.select(*[c for c in FISCAL_INPUT_COLUMNS if c in rows.columns])
    out = run_dir(spark, "fiscal_inputs_clean")
    write_dropped_columns(spark, "fiscal_inputs", dropped, f"{out}/dropped_columns")
    path = sinks.write_table(rows, f"{out}/fiscal_inputs")
    return sinks.read_back(spark, path, rows)


FISCAL_INPUTS_POSITIVE_PIS_SQL = f"""
WITH typed AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(pis_rate, ',', '.'), '[+-]?[0-9]+(\\.[0-9]*)?')
                 THEN TRY_CAST(regexp_replace(pis_rate, ',', '.') AS DECIMAL(7,4)) END AS _rate
  FROM fiscal_inputs WHERE NOT {_metadata_sql(FISCAL_INPUTS)}
)
SELECT {_fold_sql('cnpj')} AS cnpj, source_file, source_row, {_fold_sql('period')} AS period,
       {_fold_sql('document_number')} AS document_number, item_number,
       {_fold_sql('cfop')} AS cfop, item_value, _rate AS pis_rate
FROM typed WHERE _rate > 0
"""


def ledger_invoice_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate postings matched to the fiscal input lines of the invoice they cite."""
    return lg.invoice_matches(candidates(spark, tables_dir), _t(spark, tables_dir, "fiscal_inputs"))


def unclaimed_input_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger postings still open for an input credit: eligible account, invoice not credited yet."""
    credited = lg.positive_pis_inputs(_t(spark, tables_dir, "fiscal_inputs"))
    return lg.unclaimed_candidates(candidates(spark, tables_dir), credited).select(
        "cnpj", "source_file", "source_row", "entry_date", "account", "description", "narrative",
        "invoice_number", "closing_balance")


def credit_candidates_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate postings per company, account and year."""
    return lg.candidates_by_account(candidates(spark, tables_dir))


def ledger_unmatched_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger account codes missing from the company's chart of accounts."""
    return lg.unmatched_accounts(_t(spark, tables_dir, "ledger"),
                                 _t(spark, tables_dir, "chart_of_accounts"))


LEDGER_UNMATCHED_ACCOUNTS_SQL = """
SELECT cnpj, account, COUNT(*)::BIGINT AS postings FROM ledger l
WHERE account IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM chart_of_accounts c WHERE c.cnpj = l.cnpj AND c.account = l.account)
GROUP BY cnpj, account
"""


def sheet_figures(sheet: DataFrame, has_metadata: bool = True, numbers: dict | None = None) -> dict:
    """Rows, metadata rows and the columns without a value in any other row, from one scan.

    ``numbers`` names text columns that count as filled only where they hold a number,
    with the function that reads it.
    """
    metadata = cleaning.metadata_flag(sheet) if has_metadata else F.lit(False)
    value = lambda name: (numbers or {}).get(name, F.col)(name)
    figures = sheet.agg(F.count(F.lit(1)).alias("_rows"), F.count_if(metadata).alias("_metadata"),
                        *[F.count(F.when(~metadata, value(name))).alias(name) for name in sheet.columns]).first()
    left = figures["_rows"] - figures["_metadata"]
    return {"input_rows": figures["_rows"], "metadata_rows": figures["_metadata"],
            "dropped": sorted(name for name in sheet.columns if left and not figures[name])}


def credit_screening_report(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """The inputs analysis: cleaned chart, cleaned fiscal lines and the candidate ledger,
    each written to its own table without the columns that hold no value.

    Metadata rows go before columns are judged.  A column that goes is null in every
    row, so it counts as null where a later step reads it.  Returns the paths, the
    dropped columns and the figures of each sheet.
    """
    sheets = {name: _t(spark, tables_dir, name) for name in ("chart_of_accounts", "fiscal_inputs", "ledger")}
    figures = {"chart_of_accounts": sheet_figures(sheets["chart_of_accounts"], has_metadata=False),
               "fiscal_inputs": sheet_figures(sheets["fiscal_inputs"]),
               "ledger": sheet_figures(sheets["ledger"], numbers={"closing_balance": plain_decimal})}
    cleaned = {"chart_of_accounts": cleaning.fold_text_columns(sheets["chart_of_accounts"]),
               "fiscal_inputs": lg.positive_pis_inputs(sheets["fiscal_inputs"]),
               "ledger": lg.credit_candidates(sheets["ledger"], sheets["chart_of_accounts"])}
    names = {"chart_of_accounts": "chart", "fiscal_inputs": "fiscal", "ledger": "candidates"}
    paths = {names[table]: sinks.write_table(rows.drop(*figures[table]["dropped"]), f"{out_dir}/{names[table]}") for table, rows in cleaned.items()}
    for table, found in figures.items():
        found["written_rows"] = spark.read.parquet(paths[names[table]]).count()
    return paths | {"dropped_columns": {table: found["dropped"] for table, found in figures.items()}, "figures": figures}


def pis_cofins_inputs_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole inputs analysis and tell what each written table lost."""
    figures = credit_screening_report(spark, tables_dir, out_dir or run_dir(spark, "pis-cofins-inputs"))["figures"]
    schema = StructType.fromDDL("table_name string, input_rows bigint, metadata_rows bigint, written_rows bigint, dropped_columns string")
    return literal_rows(spark, [(table, found["input_rows"], found["metadata_rows"], found["written_rows"], ",".join(found["dropped"]))
                                for table, found in figures.items()], schema)
