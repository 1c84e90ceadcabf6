"""Token counts of documents under a byte-level BPE vocabulary.

A byte-level BPE tokenizer first splits a text into pre-tokens (a word with its
leading space, a run of digits, ...) and then splits each pre-token into pieces
on its own.  The number of pieces is therefore a property of the pre-token: it is
counted once for each distinct pre-token, joined to the pre-token frequencies of
each document and summed.  No id list of a document is ever built.

The join is made inside the task that holds the document: frequencies of all
documents are several times the size of the texts and are not worth a shuffle.
"""

from __future__ import annotations

import json
from collections import Counter
from functools import lru_cache, partial
from operator import mul

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from taxrecon.llm.frames import add_text_columns
from taxrecon.llm.tokenizing import Memo, encode, load

#: The split that the byte-level pre-tokenizer of the vocabulary file applies.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

BATCH_CHARS = 2_000_000


UNSETTLED = float("nan")


@lru_cache(maxsize=100_000)
def _settled(path: str, sign: str) -> bool:
    """Whether the tokenizer sorts a character among letters, digits, spaces and the rest as PRE_TOKENS does.

    Characters that are younger than one side's Unicode tables may differ.
    """
    probe = f"a{sign}1 {sign}"
    return [span for _, span in load(path).pre_tokenizer.pre_tokenize_str(probe)] == [found.span() for found in PRE_TOKENS.finditer(probe)]


def _piece_counts(path: str, pre_tokens: list[str]) -> list[float]:
    return [len(ids) if one.isascii() or all(_settled(path, sign) for sign in one) else UNSETTLED
            for one, ids in zip(pre_tokens, encode(path, pre_tokens), strict=True)]


@lru_cache(maxsize=2)
def _pieces(path: str) -> Memo:
    return Memo(partial(_piece_counts, path))


@lru_cache(maxsize=2)
def _special_split(path: str):
    """Special strings stand for one token each and cut the text before pre-tokenization."""
    tokenizer = load(path)
    layout = json.loads(tokenizer.to_str())
    if layout["normalizer"] or layout["pre_tokenizer"] != {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    return regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None


def count_tokens(path: str, texts: list[str]) -> list[int]:
    """Number of tokens of each text.

    A text with a character that the tokenizer sorts differently is encoded whole.
    """
    pieces, special = _pieces(path), _special_split(path)
    frequencies, extra = [], []
    for text in texts:
        parts = special.split(text) if special and special.search(text) else [text]
        counts = Counter(PRE_TOKENS.findall(parts[0]))
        for part in parts[1:]:
            counts.update(PRE_TOKENS.findall(part))
        frequencies.append(counts)
        extra.append(len(parts) - 1)
    pieces.learn(set().union(*frequencies))
    totals = [more + sum(map(mul, map(pieces.__getitem__, counts), counts.values()))
              for more, counts in zip(extra, frequencies, strict=True)]
    return [total if total == total else len(encode(path, [text])[0]) for total, text in zip(totals, texts, strict=True)]


def with_token_counts(docs: DataFrame, tokenizer_path: str, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` (bigint), the number of tokens of the whole text.

    Special strings inside a text count as one token each; no begin or end tokens
    are added and nothing is truncated.  A null or empty text has 0 tokens.  Rows
    are handled one by one: repeated rows repeat their count, an empty table stays
    empty, and a column named ``n_tokens`` is replaced.
    """
    def compute(column: pa.Array) -> list:
        texts = [one or "" for one in column.to_pylist()]
        counts, start, size = [], 0, 0
        for at, one in enumerate(texts):
            size += len(one)
            if size >= BATCH_CHARS or at == len(texts) - 1:
                counts += count_tokens(tokenizer_path, texts[start:at + 1])
                start, size = at + 1, 0
        return [counts]

    return add_text_columns(docs, "n_tokens bigint", compute, keep, text, remembers=True)
