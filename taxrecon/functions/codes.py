"""Tax codes: CST split and labels, treatment descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxrecon.functions.text import ascii_int, col

# Goods-origin labels by the first CST digit.
ORIGIN_LABELS = {
    "0": "Nacional",
    "1": "Estrangeira – Importação direta",
    "2": "Estrangeira – Adquirida no mercado interno",
    "3": "Nacional",
    "4": "Nacional",
    "5": "Nacional",
    "6": "Estrangeira – Importação direta",
    "7": "Estrangeira – Adquirida no mercado interno",
    "8": "Nacional",
    "9": "Outros",
}

# What each goods-origin digit covers; 9 has no description.
ORIGIN_DESCRIPTIONS = {
    "0": "exceto as indicadas nos códigos 3, 4, 5 e 8",
    "1": "exceto a indicada no código 6",
    "2": "exceto a indicada no código 7",
    "3": "mercadoria ou bem com Conteúdo de Importação superior a 40% (quarenta por cento) e igual ou inferior a 70% (setenta por cento)",
    "4": "cuja produção tenha sido feita em conformidade com os processos produtivos básicos de que tratam o Decreto-Lei nº 288/1967, "
         "e as Leis nºs 8.248/1991, 8.387/1991, 10.176/2001 e 11.484/2007",
    "5": "mercadoria ou bem com Conteúdo de Importação inferior ou igual a 40%",
    "6": "sem similar nacional, constante em lista de Resolução Camex e gás natural",
    "7": "sem similar nacional, constante em lista de Resolução Camex e gás natural",
    "8": "Mercadoria ou bem com Conteúdo de Importação superior a 70% (setenta por cento)",
}

# ICMS tax-treatment labels by the two-digit treatment code.
TREATMENT_LABELS = {
    "00": "Tributada integralmente",
    "10": "Tributada e com cobrança do ICMS por substituição tributária",
    "20": "Com redução de base de cálculo",
    "30": "Isenta ou não tributada e com cobrança do ICMS por substituição tributária",
    "40": "Isenta",
    "41": "Não tributada",
    "50": "Suspensão",
    "51": "Diferimento",
    "60": "ICMS cobrado anteriormente por substituição tributária",
    "70": "Com redução de base de cálculo e cobrança do ICMS por substituição tributária",
    "90": "Outras",
}

# Tax-treatment names and descriptions of the lookup dimension, by integer code.
TREATMENT_DIMENSION = {
    0: ("Tributada integralmente", "Tributação normal com aplicação da alíquota integral"),
    10: ("Tributada e com cobrança do ICMS por substituição tributária", "Tributação normal com ST"),
    20: ("Com redução de base de cálculo", "Tributação com redução da base de cálculo"),
    30: ("Isenta ou não tributada e com cobrança do ICMS por substituição tributária",
         "Isenta/não tributada com ST"),
    40: ("Isenta", "Operação isenta de ICMS"),
    41: ("Não tributada", "Operação não tributada pelo ICMS"),
    50: ("Suspensão", "Suspensão do ICMS"),
    51: ("Diferimento", "Diferimento do ICMS"),
    60: ("ICMS cobrado anteriormente por substituição tributária", "ICMS já cobrado por ST"),
    70: ("Com redução de base de cálculo e cobrança do ICMS por substituição tributária",
         "Redução de BC com ST"),
    90: ("Outras", "Outras situações tributárias"),
}


_MAPS: dict[tuple, Column] = {}


def _literal_map(mapping: dict) -> Column:
    """A literal map column, built once per process (one parsed SQL expression)."""
    key = tuple(mapping.items())
    if key not in _MAPS:
        def quote(v):
            return str(v) if isinstance(v, int) else "'" + str(v).replace("'", "''") + "'"
        _MAPS[key] = F.expr("map(" + ", ".join(f"{quote(k)}, {quote(v)}" for k, v in key) + ")")
    return _MAPS[key]


def padded_cst(c) -> Column:
    """A two-digit CST that lost its leading origin zero ('40') as three digits ('040')."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]{2}\z"), F.concat(F.lit("0"), c)).otherwise(c)


def cst_origin(c) -> Column:
    """First character of the CST as stored (no trimming or padding)."""
    return F.substring(col(c), 1, 1)


def cst_treatment(c) -> Column:
    """The CST from its second character on ('' for a one-character CST)."""
    return F.substr(col(c), F.lit(2))


def decode(code: Column, mapping: dict) -> Column:
    """The label of ``code``; an unknown code is its own label, null stays null."""
    return F.coalesce(F.try_element_at(_literal_map(mapping), code), code)


def origin_label(code: Column) -> Column:
    return decode(code, ORIGIN_LABELS)


def origin_description(code: Column) -> Column:
    """What a goods-origin digit covers; null for any other code."""
    return F.try_element_at(_literal_map(ORIGIN_DESCRIPTIONS), code)


def treatment_label(code: Column) -> Column:
    return decode(code, TREATMENT_LABELS)


def treatment_code(c) -> Column:
    """Integer treatment code: the CST from its second character, when only ASCII digits."""
    return ascii_int(cst_treatment(c))


def treatment_name_description(code: Column) -> tuple[Column, Column]:
    names = {k: v[0] for k, v in TREATMENT_DIMENSION.items()}
    descriptions = {k: v[1] for k, v in TREATMENT_DIMENSION.items()}
    return (F.try_element_at(_literal_map(names), code),
            F.try_element_at(_literal_map(descriptions), code))
