"""Quality rules: plain text figures and a log-likelihood ratio of hashed n-grams.

Every document adds the hashed byte 4-grams of its whole text to the raw-corpus
multinomial; the trusted documents add theirs to the target multinomial as well.
A document's ratio is the mean of ``log p_target / p_raw`` over its 4-grams, so
long and short texts compare.  Ordinary prose lies near 0 in every language the
trusted documents cover, symbol junk, shouting and table debris far below.

Trusted are texts that pass strict rules: no symbols of markup, no repeated line,
hardly any repeated word window, few capitals.  The counts grow with the corpus,
what leaves the tasks is one sum for each hash bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrecon.llm.arrays import SOLID, Texts, blocks, repeated
from taxrecon.llm.frames import add_text_columns

BUCKETS = 1 << 16
BUCKET_SHIFT = np.uint32(16)
LEAST_RATIO = -0.5

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
CAPITALS = np.zeros(256, bool)
CAPITALS[65:91] = True

FIGURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def figures(texts: Texts) -> np.ndarray:
    """The columns of FIGURES for a block of texts."""
    starts, ends, line_text = texts.lines
    _, again = repeated(line_text, texts.span_hashes(starts, ends))
    first, hashes = texts.windows(3)
    first = first[repeated(texts.word_text[first], hashes)[0]]
    covered = np.zeros(len(texts.words[0]), bool)
    for at in range(3):
        covered[first + at] = True
    return np.stack([
        np.diff(texts.first_word),
        texts.per_text(texts.inside & ((texts.data & 0xC0) != 0x80)),
        texts.per_text(SYMBOLS[texts.data]),
        np.bincount(line_text[again], minlength=len(texts)),
        np.bincount(texts.word_text[covered], minlength=len(texts)),
    ])


def base_failed(n_words, n_repeat_words):
    """Too short to judge, or mostly repetition.  Works on arrays and on columns."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def trusted(texts: Texts, table: np.ndarray) -> np.ndarray:
    """Texts that pass the strict rules."""
    words, chars, symbols, lines, repeats = table
    capitals = texts.per_text(CAPITALS[texts.data])
    return ~base_failed(words, repeats) & (symbols == 0) & (lines == 0) & (20 * repeats <= words) & (5 * capitals <= chars)


def log_ratios(docs: DataFrame, text: str = "text") -> np.ndarray:
    """``log p_target / p_raw`` of each hash bucket, from the counts of all documents."""
    def count(batches):
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for texts in blocks(batch.column(0), SOLID):
                good = trusted(texts, figures(texts))
                for gram, owner in texts.fourgrams():
                    bucket = gram >> BUCKET_SHIFT
                    raw += np.bincount(bucket, minlength=BUCKETS)
                    target += np.bincount(bucket[good[owner]], minlength=BUCKETS)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])], names=["bucket", "raw", "target"])

    sums = (docs.select(text).mapInArrow(count, "bucket bigint, raw bigint, target bigint")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    if not sums["target"].sum():
        return np.zeros(BUCKETS)
    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)
    raw[sums["bucket"]] += sums["raw"]
    target[sums["bucket"]] += sums["target"]
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def judge(docs: DataFrame, least_ratio: float = LEAST_RATIO, keep: list[str] | None = None, text: str = "text",
          only_kept: bool = False) -> DataFrame:
    """Add the FIGURES, ``base_failed``, ``log_ratio`` (double) and ``kept``.

    ``kept`` is false where ``base_failed``, else whether the ratio reaches
    ``least_ratio``.  With ``only_kept``, rejected rows go and no column is added.
    A null or empty text has no words and fails; repeated rows are judged alike;
    without any trusted document every ratio is 0; an empty table stays empty;
    columns with the names of added ones are replaced.
    """
    ratios = log_ratios(docs, text)

    def compute(column: pa.Array) -> list:
        tables, scores = [np.zeros((5, 0), np.int64)], [np.zeros(0)]
        for texts in blocks(column, SOLID):
            total, count = np.zeros(len(texts)), np.zeros(len(texts))
            for gram, owner in texts.fourgrams():
                total += np.bincount(owner, ratios[gram >> BUCKET_SHIFT], minlength=len(texts))
                count += np.bincount(owner, minlength=len(texts))
            tables.append(figures(texts))
            scores.append(total / np.maximum(count, 1))
        table, score = np.concatenate(tables, axis=1), np.concatenate(scores)
        failed = base_failed(table[0], table[4])
        passed = ~failed & (score >= least_ratio)
        return [passed] if only_kept else [*table, failed, score, passed]

    if only_kept:
        return add_text_columns(docs, "__kept boolean", compute, keep, text, only="__kept")
    return add_text_columns(docs, f"{FIGURES}, base_failed boolean, log_ratio double, kept boolean", compute, keep, text)
