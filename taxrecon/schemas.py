"""Explicit schemas of the uploaded sheets and of the dimensions.

Money is ``decimal(18,2)`` and rates ``decimal(7,4)`` in percent.  Codes,
CNPJs and document numbers stay text so leading zeros survive.  Every
sheet-derived table ends with ``source_file`` and ``source_row`` (1 for the
first data row of the file), the only ordering the data has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
RATE = DecimalType(7, 4)
QTY = DecimalType(18, 3)
SELIC = DecimalType(12, 6)
S, L, D = StringType(), LongType(), DateType()


def _struct(*cols) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


_ORIGIN = [("source_file", S), ("source_row", L)]

FISCAL_ITEMS = _struct(
    ("cnpj", S), ("state_registration", S), ("period", S), ("operation_type", S),
    ("participant_code", S), ("participant_name", S), ("route", S), ("document_model", S),
    ("document_status", S), ("series", S), ("document_number", S), ("document_key", S),
    ("document_date", D), ("item_number", L), ("item_code", S), ("item_description", S),
    ("ncm", S), ("quantity", QTY), ("unit", S), ("item_value", MONEY), ("item_discount", MONEY),
    ("operation_value", MONEY), ("cfop", S), ("cst", S), ("icms_base", MONEY),
    ("internal_rate", RATE), ("stated_rate", RATE), ("icms_value", MONEY),
    ("icms_st_value", MONEY), ("ipi_value", MONEY), *_ORIGIN)

PIS_COFINS_ITEMS = _struct(
    ("cnpj", S), ("period", D), ("participant_code", S), ("participant_cnpj", S),
    ("participant_cpf", S), ("participant_name", S), ("document_status", S),
    ("document_number", S), ("nfe_key", S), ("document_date", D), ("entry_exit_date", D),
    ("item_number", L), ("item_code", S), ("item_description", S), ("ncm", S), ("cfop", S),
    ("billing_cfop", S), ("cst_pis_cofins", S), ("item_value", MONEY), ("item_discount", MONEY),
    ("icms_base", MONEY), ("icms_rate", RATE), ("icms_value", MONEY),
    ("icms_ipi_paid_value", MONEY), ("freight_insurance_share", MONEY), ("ipi_value", MONEY),
    ("pis_cofins_base", MONEY), ("recalculated_base", MONEY),
    ("recalculated_base_difference", MONEY), ("stf_base", MONEY), ("base_difference", MONEY),
    ("selic_accumulated", SELIC), ("pis_rate", RATE), ("pis_value", MONEY),
    ("pis_stf_value", MONEY), ("pis_difference", MONEY), ("selic_on_pis", MONEY),
    ("pis_to_recover", MONEY), ("cofins_rate", RATE), ("cofins_value", MONEY),
    ("cofins_stf_value", MONEY), ("cofins_difference", MONEY), ("selic_on_cofins", MONEY),
    ("cofins_to_recover", MONEY), ("total_to_recover", MONEY), *_ORIGIN)

CONTRIBUTIONS = _struct(
    ("cnpj", S), ("period", D), ("regime", S), ("gross_revenue", MONEY),
    ("contribution_base", MONEY), ("exclusions_value", MONEY), *_ORIGIN)

ICMS_ASSESSMENT = _struct(
    ("cnpj", S), ("state_registration", S), ("period", D), ("uf", S), ("icms_debit", MONEY),
    ("other_debits", MONEY), ("icms_credit", MONEY), ("balance_due", MONEY), *_ORIGIN)

DIFAL_ASSESSMENT = _struct(
    ("cnpj", S), ("state_registration", S), ("period", D), ("uf", S),
    ("movement_indicator", S), ("prior_credit_balance", MONEY), ("debit_value", MONEY),
    ("other_debits", MONEY), ("credit_value", MONEY), ("other_credits", MONEY),
    ("balance_before_deduction", MONEY), ("deduction_value", MONEY), ("difal_paid", MONEY),
    ("credit_carried_forward", MONEY), ("extra_paid", MONEY), ("fcp_debit", MONEY),
    ("fcp_paid", MONEY), *_ORIGIN)

CHART_OF_ACCOUNTS = _struct(
    ("cnpj", S), ("account", S), ("nature", S), ("description", S), ("account_type", S),
    ("level", L), ("parent_account", S), *_ORIGIN)

LEDGER = _struct(
    ("cnpj", S), ("entry_date", D), ("account", S), ("narrative", S), ("dc", S),
    ("closing_balance", S), ("counterpart_account", S), ("batch_number", S), ("notes", S),
    *_ORIGIN)

FISCAL_INPUTS = _struct(
    ("cnpj", S), ("period", S), ("document_number", S), ("item_number", L), ("item_code", S),
    ("item_description", S), ("cfop", S), ("cst_pis", S), ("item_value", MONEY),
    ("pis_rate", S), ("cofins_rate", S), *_ORIGIN)

RATE_CHANGES = _struct(
    ("change_id", L), ("batch", S), ("origin", S), ("destination", S), ("old_rate", RATE),
    ("effective_date", D), ("new_rate", RATE), ("loaded_at", TimestampType()))

CFOP_CODES = _struct(("cfop", S), ("description", S))

UPLOAD_FILES = _struct(
    ("file_id", L), ("path", S), ("size_bytes", L), ("modified_at", TimestampType()),
    ("declared_kind", S))

RATE_MATRIX = _struct(
    ("origin", S), ("destination", S), ("old_rate", RATE), ("effective_date", D),
    ("new_rate", RATE))

STATE_RATES = _struct(("uf", S), ("old_rate", RATE), ("new_rate", RATE), ("effective_date", D))

TABLES: dict[str, StructType] = {
    "fiscal_items": FISCAL_ITEMS,
    "pis_cofins_items": PIS_COFINS_ITEMS,
    "contributions": CONTRIBUTIONS,
    "icms_assessment": ICMS_ASSESSMENT,
    "difal_assessment": DIFAL_ASSESSMENT,
    "chart_of_accounts": CHART_OF_ACCOUNTS,
    "ledger": LEDGER,
    "fiscal_inputs": FISCAL_INPUTS,
    "rate_changes": RATE_CHANGES,
    "cfop_codes": CFOP_CODES,
    "upload_files": UPLOAD_FILES,
}

# Sheet headers of the uploaded workbooks (as exported by the bookkeeping
# systems) and the column each maps to.  Headers not listed are snake-cased.
HEADER_MAP = {
    "CNPJ": "cnpj",
    "Período": "period",
    "CFOP": "cfop",
    "CST ICMS": "cst",
    "UF Origem/Destino": "route",
    "Vlr Operação": "operation_value",
    "Alíquota ICMS": "stated_rate",
    "Vlr ICMS": "icms_value",
    "Regime Incidência Tributária": "regime",
    "Vlr Receita Bruta": "gross_revenue",
    "Vlr Base Cálculo Contribuição Antes Ajustes": "contribution_base",
    "UF Apuração ICMS Diferencial Alíquota/FCP": "uf",
    "Vlr Recolhimento DIFAL": "difal_paid",
    "Vlr Débito": "icms_debit",
    "Vlr Diferença PIS": "pis_difference",
    "Vlr Diferença Cofins": "cofins_difference",
    "Código": "account",
    "Histórico": "narrative",
    "D/C": "dc",
    "Vlr Saldo Final": "closing_balance",
    "Conta": "account",
    "Natureza Conta": "nature",
    "Descrição Conta Societária": "description",
    "Tipo Conta": "account_type",
    "Alíquota PIS": "pis_rate",
}

# Columns each analysis needs on the invoice-item table.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "subsidy": ["cst"],
    "icms_calculation": ["operation_value", "stated_rate", "icms_value"],
    "route_split": ["route"],
}


class MissingColumnsError(ValueError):
    """Raised when a job's input lacks columns it needs; names all of them."""


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Fail, naming every missing column, unless ``df`` has all ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def require_feature(df: DataFrame, *features: str) -> None:
    """Check the columns of one or more analysis features at once."""
    needed = [c for f in features for c in REQUIRED_COLUMNS[f]]
    require_columns(df, needed, what=f"table for {', '.join(features)}")


def ordered(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns in schema order."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


BOOL = BooleanType()
