"""Headers of the sheets that users upload and download, each with the column it stands for.

The same header can mean different columns: ``Vlr Débito`` is the DIFAL debit on a
DIFAL assessment and the ICMS debit on an ICMS assessment.  So every sheet kind has a
list of its own, in the order of its columns.
"""

from __future__ import annotations

FISCAL_ITEMS = {
    "CNPJ": "cnpj",
    "Inscrição Estadual": "state_registration",
    "Período": "period",
    "Tipo Operação": "operation_type",
    "Código Participante": "participant_code",
    "Nome Participante": "participant_name",
    "UF Origem/Destino": "route",
    "Modelo": "document_model",
    "Situação": "document_status",
    "Série": "series",
    "Número Documento": "document_number",
    "Chave Documento Eletrônico": "document_key",
    "Data Documento": "document_date",
    "Número Item": "item_number",
    "Código Item": "item_code",
    "Descrição Item": "item_description",
    "NCM": "ncm",
    "Qtde Item": "quantity",
    "Unidade Medida": "unit",
    "Vlr Item": "item_value",
    "Vlr Desconto Item": "item_discount",
    "Vlr Operação": "operation_value",
    "CFOP": "cfop",
    "CST ICMS": "cst",
    "Vlr Base Cálculo ICMS": "icms_base",
    "Alíquota Interna ICMS - 0200": "internal_rate",
    "Vlr ICMS": "icms_value",
    "Vlr ICMS ST": "icms_st_value",
    "Vlr IPI": "ipi_value",
    "Alíquota ICMS": "stated_rate",
}

PIS_COFINS_ITEMS = {
    "CNPJ": "cnpj",
    "Período": "period",
    "Código Participante": "participant_code",
    "CNPJ Participante": "participant_cnpj",
    "CPF Participante": "participant_cpf",
    "Nome Participante": "participant_name",
    "Situação": "document_status",
    "Número Documento": "document_number",
    "Chave NF-e": "nfe_key",
    "Data Documento": "document_date",
    "Data Entrada/Saída": "entry_exit_date",
    "Número Item": "item_number",
    "Código Item": "item_code",
    "Descrição Item": "item_description",
    "NCM": "ncm",
    "CFOP": "cfop",
    "CFOP Faturamento": "billing_cfop",
    "CST PIS/Cofins": "cst_pis_cofins",
    "Vlr Item": "item_value",
    "Vlr Desconto Item": "item_discount",
    "Vlr Base Cálculo ICMS": "icms_base",
    "Alíquota ICMS": "icms_rate",
    "Vlr ICMS": "icms_value",
    "Vlr ICMS e IPI C/ Pagamento PIS/Cofins": "icms_ipi_paid_value",
    "Vlr Rateio Frete/Seguro/DA": "freight_insurance_share",
    "Valor IPI": "ipi_value",
    "Vlr Base Cálculo PIS/Cofins": "pis_cofins_base",
    "Vlr Base Cálculo Recalculada": "recalculated_base",
    "Vlr Diferença Base Recalculada": "recalculated_base_difference",
    "Vlr Base Cálculo - STF": "stf_base",
    "Vlr Diferença Base": "base_difference",
    "SELIC Acumulada": "selic_accumulated",
    "Alíquota PIS": "pis_rate",
    "Vlr PIS": "pis_value",
    "Vlr PIS - STF": "pis_stf_value",
    "Vlr Diferença PIS": "pis_difference",
    "Vlr SELIC S/PIS": "selic_on_pis",
    "Vlr Total PIS Recuperar": "pis_to_recover",
    "Alíquota Cofins": "cofins_rate",
    "Vlr Cofins": "cofins_value",
    "Vlr Cofins - STF": "cofins_stf_value",
    "Vlr Diferença Cofins": "cofins_difference",
    "Vlr SELIC S/Cofins": "selic_on_cofins",
    "Vlr Total Cofins Recuperar": "cofins_to_recover",
    "Vlr Total Recuperar Atualizado": "total_to_recover",
}

DIFAL_ASSESSMENT = {
    "CNPJ": "cnpj",
    "Inscrição Estadual": "state_registration",
    "Período": "period",
    "UF Apuração ICMS Diferencial Alíquota/FCP": "uf",
    "Indicador Movimento": "movement_indicator",
    "Vlr Saldo Credor Período Anterior": "prior_credit_balance",
    "Vlr Débito": "debit_value",
    "Vlr Outros Débitos": "other_debits",
    "Vlr Crédito": "credit_value",
    "Vlr Outros Créditos": "other_credits",
    "Vlr Saldo Devedor Antes Dedução": "balance_before_deduction",
    "Vlr Dedução": "deduction_value",
    "Vlr Recolhimento DIFAL": "difal_paid",
    "Vlr Saldo Credor Transportar Período Seguinte": "credit_carried_forward",
    "Vlr Recolhido/Recolher Extra Apuração": "extra_paid",
    "Vlr Débito FCP": "fcp_debit",
    "Vlr Recolhimento FCP": "fcp_paid",
}

ICMS_ASSESSMENT = {
    "CNPJ": "cnpj",
    "Inscrição Estadual": "state_registration",
    "Período": "period",
    "Vlr Débito": "icms_debit",
}

UPLOADED = {
    "fiscal_items": FISCAL_ITEMS,
    "pis_cofins_items": PIS_COFINS_ITEMS,
    "difal_assessment": DIFAL_ASSESSMENT,
    "icms_assessment": ICMS_ASSESSMENT,
}

#: Columns without which a sheet is of no use to the analyses that read it.
REQUIRED = {
    "fiscal_items": ("cst", "operation_value", "stated_rate", "icms_value", "route"),
    "pis_cofins_items": ("period", "pis_difference", "cofins_difference"),
    "difal_assessment": ("period", "difal_paid"),
    "icms_assessment": ("period", "icms_debit"),
}

#: What the subsidy report adds to the item sheet; the stated rate moves next to the computed one.
SUBSIDY_REPORT = {header: column for header, column in FISCAL_ITEMS.items() if column != "stated_rate"} | {
    "CST Primeiro Dígito": "cst_origin",
    "CST Descrição": "cst_origin_label",
    "CST Resto": "cst_treatment",
    "CST Resto Descrição": "cst_treatment_label",
    "Alíquota ICMS": "stated_rate",
    "Alíquota ICMS Calculada": "effective_rate",
    "Diferença ICMS": "icms_difference",
    "Ano": "year",
    "UF Origem": "uf_origin",
    "UF Destino": "uf_destination",
}


def difal_report() -> dict[str, str]:
    """The DIFAL sheet with the company's regime and the credit after the DIFAL paid."""
    out = {}
    for header, column in DIFAL_ASSESSMENT.items():
        out[header] = column
        if column == "difal_paid":
            out |= {"Regime Incidência Tributária": "regime", "CRÉDITO PIS COFINS": "pis_cofins_credit"}
    return out
