"""Benchmark decontamination with suffix arrays over the training documents.

Each shard of documents gets a suffix array: the word positions where a match can
begin, sorted by the words that follow.  Every suffix of the benchmark items is
binary-searched in it; the range found holds all places where its window of words
occurs.  Neighbouring places on the same item join up to the longest verbatim
matches, which are returned with their locations.

Words that no benchmark item has end every match, so only runs of benchmark words
enter the array; that leaves a small part of ordinary text.  Words are compared by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxrecon.llm.arrays import LETTERS, Texts, blocks
from taxrecon.llm.frames import add_text_columns

WINDOW = 10
ITEM_BYTES = 64 << 20
_FILTER_BITS = 20


@dataclass
class Suffixes:
    """All windows of a set of benchmark items, ready to be searched for."""

    words: np.ndarray      # hashes of the distinct words, sorted; word k has number k + 1
    present: np.ndarray    # for each value of the low hash bits, whether a word has it
    lows: np.ndarray       # smallest key that begins with the window
    highs: np.ndarray      # largest such key
    item: np.ndarray       # position in the items, for each window
    at: np.ndarray         # first word of the window in its item
    size: np.ndarray       # words in the window
    shortest: int


def _keys(numbers: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    return np.ascontiguousarray(numbers.astype(">u4")).view(f"S{4 * WINDOW}").ravel()


def suffixes(column: pa.Array) -> Suffixes:
    """The windows of each item: WINDOW consecutive words, or all words of a shorter item."""
    data = [(texts.word_hashes, np.diff(texts.first_word)) for texts in blocks(column, LETTERS, lower=True)]
    hashes = np.concatenate([np.empty(0, np.uint64), *(one for one, _ in data)])
    counts = np.concatenate([np.empty(0, np.int64), *(one for _, one in data)]).astype(np.int64)
    words, numbers = np.unique(hashes, return_inverse=True)
    size = np.minimum(counts, WINDOW)
    windows = np.where(counts > 0, counts - size + 1, 0)
    item = np.repeat(np.arange(len(counts)), windows)
    at = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
    first = (np.cumsum(counts) - counts)[item] + at
    table = np.zeros((len(item), WINDOW), np.int64)
    for k in range(WINDOW):
        inside = size[item] > k
        table[inside, k] = numbers[first[inside] + k] + 1
    beyond = np.arange(WINDOW) >= size[item][:, None]
    present = np.zeros(1 << _FILTER_BITS, bool)
    present[words & np.uint64(len(present) - 1)] = True
    return Suffixes(words, present, _keys(table), _keys(np.where(beyond, 0xFFFFFFFF, table)), item, at, size[item],
                    int(size[size > 0].min(initial=WINDOW)))


def suffix_array(texts: Texts, tests: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of a shard where a window may begin, sorted by their next WINDOW words, and those keys."""
    hashes = texts.word_hashes
    number = np.zeros(len(hashes) + WINDOW, np.int64)
    maybe = np.flatnonzero(tests.present[hashes & np.uint64(len(tests.present) - 1)])
    place = np.minimum(np.searchsorted(tests.words, hashes[maybe]), len(tests.words) - 1)
    found = tests.words[place] == hashes[maybe]
    number[maybe[found]] = place[found] + 1
    # a run of benchmark words ends at another word or at the end of its document
    stops = np.unique(np.concatenate([np.flatnonzero(number == 0), texts.first_word]))
    known = np.flatnonzero(number)
    left = stops[np.searchsorted(stops, known, "right")] - known
    start, left = known[left >= tests.shortest], left[left >= tests.shortest]
    table = np.zeros((len(start), WINDOW), np.int64)
    for k in range(WINDOW):
        table[:, k] = np.where(left > k, number[start + k], 0)
    keys = _keys(table)
    order = np.argsort(keys, kind="stable")
    return start[order], keys[order]


def matches(texts: Texts, tests: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal verbatim matches of a shard: item, first word in the shard, number of words."""
    array, keys = suffix_array(texts, tests)
    low = np.searchsorted(keys, tests.lows, "left")
    count = np.searchsorted(keys, tests.highs, "right") - low
    test = np.repeat(np.arange(len(count)), count)
    place = array[np.arange(len(test)) - np.repeat(np.cumsum(count) - count, count) + low[test]]
    item, shift = tests.item[test], place - tests.at[test]
    order = np.lexsort((place, shift, item))
    item, shift, place, size = item[order], shift[order], place[order], tests.size[test][order]
    new = np.ones(len(item) + 1, bool)
    new[1:-1] = (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (place[1:] != place[:-1] + 1)
    edges = np.flatnonzero(new)
    first, last = edges[:-1], edges[1:] - 1
    return item[first], place[first], place[last] - place[first] + size[last]


def _search(docs: DataFrame, items: pa.Table, keep: list[str], name: str, id_type: T.DataType, text: str) -> DataFrame:
    """One pass over the documents: ``n_words`` and the matches with these items."""
    tests, ids = suffixes(items.column("text").combine_chunks()), items.column("item_id").combine_chunks()

    def compute(column: pa.Array) -> list:
        words, counts, parts, done = [], [np.zeros(0, np.int64)], [], 0
        for texts in blocks(column, LETTERS, lower=True):
            words.append(np.diff(texts.first_word))
            item, place, size = matches(texts, tests) if len(tests.item) and len(texts.word_hashes) else (np.zeros(0, np.int64),) * 3
            owner = texts.word_text[place] if len(place) else place
            order = np.lexsort((item, place, owner))
            counts.append(np.bincount(owner, minlength=len(texts)))
            parts.append((item[order], (place - texts.first_word[owner])[order] if len(place) else place, size[order]))
            done += len(texts)
        item, place, size = (np.concatenate([np.zeros(0, np.int64), *(part[k] for part in parts)]) for k in range(3))
        found = pa.StructArray.from_arrays([ids.take(pa.array(item)), pa.array(place), pa.array(size)], names=["item_id", "word", "n_words"])
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
        return [np.concatenate([np.zeros(0, np.int64), *words]), pa.ListArray.from_arrays(pa.array(offsets), found)]

    return add_text_columns(docs, f"n_words bigint, `{name}` array<struct<item_id:{id_type.simpleString()},word:bigint,n_words:bigint>>",
                            compute, keep, text)


def _parts(benchmark: DataFrame, item_bytes: int) -> Iterator[pa.Table]:
    """The items with texts, in parts of about ``item_bytes``."""
    items = benchmark.select("item_id", "text").filter(F.col("text").isNotNull())
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // item_bytes
    for part in range(parts):
        yield items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()


def find_matches(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, text: str = "text",
                 item_bytes: int = ITEM_BYTES) -> DataFrame:
    """Add ``n_words`` and ``matches``, the longest verbatim matches with benchmark items.

    A match has the ``item_id``, the first ``word`` in the document (from 0) and
    ``n_words``.  It covers at least 10 words, or the whole item if that is shorter.
    ``benchmark`` has ``item_id`` and ``text``; items beyond ``item_bytes`` of text
    are searched for in several passes, each with a part of that size.

    Null texts and texts without words match nothing; repeated documents and items
    each get their matches; empty tables are fine; columns of ``docs`` with the
    names of added ones are replaced.
    """
    names = [name for name in (docs.columns if keep is None else keep) if name not in ("n_words", "matches")]
    found = []
    for part, items in enumerate(_parts(benchmark, item_bytes)):
        carried = list(dict.fromkeys([*names, text, *found]))
        found.append(f"__matches_{part}")
        docs = _search(docs, items, carried, found[-1], benchmark.schema["item_id"].dataType, text)
    return docs.select(*[F.col(f"`{name}`") for name in names], "n_words", F.concat(*found).alias("matches"))


def hit_words(matches: str = "matches"):
    """Number of words of a document that lie in at least one match."""
    return F.size(F.array_distinct(F.flatten(F.transform(
        matches, lambda one: F.sequence(one["word"], one["word"] + one["n_words"] - 1)))))


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_bytes: int = ITEM_BYTES) -> DataFrame:
    """The documents in which no window of any benchmark item occurs, with their columns."""
    for items in _parts(benchmark, item_bytes):
        docs = _without(docs, suffixes(items.column("text").combine_chunks()), text)
    return docs


def _without(docs: DataFrame, tests: Suffixes, text: str) -> DataFrame:
    def compute(column: pa.Array) -> list:
        clean = [np.zeros(0, bool)]
        for texts in blocks(column, LETTERS, lower=True):
            clean.append(np.ones(len(texts), bool))
            if len(tests.item) and len(texts.word_hashes):
                clean[-1][texts.word_text[matches(texts, tests)[1]]] = False
        return [np.concatenate(clean)]

    return add_text_columns(docs, "__clean boolean", compute, text=text, only="__clean")
