"""Account descriptions that never yield an input credit (taxes, payroll, deductions)."""

from __future__ import annotations

from pyspark.sql import Column

from taxrecon.functions.text import col

# Tax and contribution names, matched as whole words.
TAX_NAMES = ["ICMS", "COFINS", "FGTS", "ISS", "IR", "CSRF", "CSLL", "IPI", "PIS", "IRPJ",
             "INSS", "VOFINS", "IOF"]
# Dotted spellings of tax names, word-bounded outside.
DOTTED_NAMES = ["I.O.F", "I.C.M.S", "F.G.T.S"]
# Expense and deduction words, matched as whole words.
WORDS = ["BRINDES", "ABONO", "AMOSTRAS", "MULTA", "MULTAS", "TRIBUTOS", "IMPOSTOS", "TAXAS",
         "DOACOES", "INDENIZACAO", "DESCONTOS", "JUROS", "DEVOLUCAO", "CANTINA",
         "GRATIFICACAO", "BENS", "BAIXAS", "GASTOS", "FERIAS"]
# Phrases; any white space (or none) may separate their words.
PHRASES = ["13 SALARIO", "13. SALARIO", "13O SALARIOS", "13º SALARIO", "PREVIDENCIA SOCIAL",
           "SIMPLES NACIONAL", "RENDIMENTO COM APLICACOES", "SALARIOS E ORDENADOS",
           "IMPOSTO DE RENDA"]
# Words joined by exactly one hyphen or white-space character.
COMPOUNDS = [("PRO", "LABORE")]
# Text starting with this marks an explicit deduction.
DEDUCTION_PREFIX = "(-)"


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".()[]{}*+?^$|\\" else ch for ch in text)


def excluded_terms_pattern() -> str:
    """One case-insensitive, Unicode-aware alternation of all the terms."""
    alternatives = [rf"\b{_escape(w)}\b" for w in TAX_NAMES + DOTTED_NAMES + WORDS]
    alternatives += [r"\b" + r"\s*".join(_escape(w) for w in p.split(" ")) + r"\b"
                     for p in PHRASES]
    alternatives += [rf"\b{a}[-\s]{b}\b" for a, b in COMPOUNDS]
    alternatives.append("^" + _escape(DEDUCTION_PREFIX))
    return "(?iU)" + "|".join(alternatives)


def has_excluded_term(c) -> Column:
    return col(c).rlike(excluded_terms_pattern())
