"""Stretches of text that repeat themselves word for word, found by a dictionary of basic factors.

A basic factor is a window of 1, 2, 4, 8 ... words.  Windows of one length get equal
names where their words are equal; a name of the next length is a pair of names of
this one.  Where the text runs with period ``q``, each window at least ``q`` and less
than ``2 q`` long comes again exactly ``q`` words later, and so do all its neighbours:
the starts of one such window form an arithmetic progression, and starts side by side
with the same step cover the run from its first to its last word.  Each period belongs
to one window length, so no run is found twice.

Only windows that occur twice in their document are carried on to the next length,
which leaves little after the first one in ordinary prose.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from taxrecon.llm.arrays import SOLID, Texts, blocks, mix
from taxrecon.llm.frames import add_text_columns

LEAST_PERIODS = 4
LEAST_WORDS = 6

RUNS = "runs array<struct<start:bigint,length:bigint,period:bigint>>"


def find_runs(texts: Texts, least_periods: int = LEAST_PERIODS, least_words: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word (numbered through the block), length and period of every run, by first word and period.

    ``least_periods`` must be 3 or more: a shorter run may hide from its window length.
    """
    at = np.arange(len(texts.words[0]))
    name = mix(texts.word_hashes ^ mix(texts.word_text.astype(np.uint64), 1))
    width, found = 1, []
    while len(at):
        order = np.argsort(name, kind="stable")
        same = name[order[1:]] == name[order[:-1]]
        step = np.zeros(len(at), np.int64)
        step[order[:-1][same]] = (at[order[1:]] - at[order[:-1]])[same]
        near = np.flatnonzero((step > width // 2) & (step <= width))
        if len(near):
            breaks = np.flatnonzero((np.diff(at[near]) != 1) | (np.diff(step[near]) != 0)) + 1
            first, last = near[np.append(0, breaks)], near[np.append(breaks, len(near)) - 1]
            length = at[last] - at[first] + width + step[first]
            long = length >= np.maximum(least_words, least_periods * step[first])
            found.append(np.stack([at[first], length, step[first]])[:, long])
        rank, twice = np.empty(len(at), np.int64), np.zeros(len(at), bool)
        rank[order] = np.cumsum(np.append(False, ~same))
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        at, rank = at[twice], rank[twice]
        other = np.searchsorted(at, at + width)
        whole = np.flatnonzero(at[np.minimum(other, len(at) - 1)] == at + width) if len(at) else other
        name = rank[whole] * (int(rank.max(initial=0)) + 1) + rank[other[whole]]
        at, width = at[whole], 2 * width
    start, length, period = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    order = np.lexsort([period, start])
    return start[order], length[order], period[order]


def collapse(texts: Texts, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with one period left of each run and one space between words: bytes, and where each begins."""
    starts, ends = texts.words
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    shown = texts.inside.copy()
    edge = np.diff(np.concatenate([[True], kept, [True]]).astype(np.int8))
    for first, last in zip(np.flatnonzero(edge < 0), np.flatnonzero(edge > 0) - 1, strict=True):
        shown[starts[first]:ends[last]] = False
    words = np.flatnonzero(kept)
    gaps = ends[words[:-1]][texts.word_text[words[:-1]] == texts.word_text[words[1:]]]
    shown[gaps] = True
    data = texts.data.copy()
    data[gaps] = 0x20
    return data[shown], np.append(0, np.cumsum(texts.per_text(shown)))


def with_runs(docs: DataFrame, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed``, the text without the repeats.

    A run is a longest stretch of words in which every word equals that ``period``
    words on, for the smallest such period, with at least LEAST_PERIODS periods and
    LEAST_WORDS words.  Words are numbered from 0 and separated by ASCII white space.
    ``collapsed`` leaves out what any run has beyond its first period.

    A text is handled whole; a task needs about ten times the size of its longest
    one.  Null, empty and blank texts have no runs and collapse to an empty text;
    repeated rows fare alike; an empty table stays empty; columns with the names of
    added ones are replaced.
    """
    def compute(column: pa.Array) -> list:
        runs, first, shown, before = [], [np.zeros(1, np.int64)], [], [np.zeros(1, np.int64)]
        for texts in blocks(column, SOLID):
            start, length, period = find_runs(texts)
            data, offsets = collapse(texts, start, length, period)
            owner = texts.word_text[start]
            first.append(first[-1][-1] + np.searchsorted(owner, np.arange(len(texts)), "right"))
            runs.append(np.stack([start - texts.first_word[owner], length, period]))
            shown.append(data)
            before.append(before[-1][-1] + offsets[1:])
        values = np.concatenate([np.zeros((3, 0), np.int64), *runs], axis=1)
        spans = pa.StructArray.from_arrays([pa.array(one) for one in values], ["start", "length", "period"])
        data = np.concatenate([np.zeros(0, np.uint8), *shown])
        collapsed = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(np.concatenate(before)), pa.py_buffer(data))
        return [pa.ListArray.from_arrays(pa.array(np.concatenate(first), pa.int32()), spans), collapsed.cast(pa.string())]

    return add_text_columns(docs, f"{RUNS}, collapsed string", compute, keep, text)
