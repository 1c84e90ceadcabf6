"""Periodic runs against a search of every period at every word."""

import random

import pyarrow as pa
import pytest

from taxrecon.llm import arrays
from taxrecon.llm.arrays import SOLID, Texts, byte_column
from taxrecon.llm.periodic_runs import collapse, find_runs, with_runs


def searched(words: list[str]) -> list[tuple[int, int, int]]:
    """Runs by their definition: maximal, of at least 4 smallest periods and 6 words."""
    count, found = len(words), []
    for period in range(1, count // 4 + 1):
        at = 0
        while at < count - period:
            end = at
            while end < count - period and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(6, 4 * period):
                if not any(words[at:at + length - one] == words[at + one:at + length] for one in range(1, period)):
                    found.append((at, length, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def shortened(words: list[str], runs) -> str:
    gone = {at for start, length, period in runs for at in range(start + period, start + length)}
    return " ".join(word for at, word in enumerate(words) if at not in gone)


def random_words(draw: random.Random) -> list[str]:
    words = []
    for _ in range(draw.randint(0, 6)):
        part = [draw.choice("abé") for _ in range(draw.choice([1, 1, 2, 3, 4, 5, 8, 9, 16]))]
        words += (part * 60)[:draw.randint(1, 80)]
    return words


@pytest.mark.parametrize("segment", [arrays.SEGMENT, 64])
def test_every_run_is_found_once(monkeypatch, segment):
    monkeypatch.setattr(arrays, "SEGMENT", segment)
    arrays._powers.cache_clear()
    draw = random.Random(11)
    for _ in range(60):
        docs = [random_words(draw) for _ in range(draw.randint(1, 10))]
        texts = Texts(*byte_column(pa.array([draw.choice(["", " \n"]) + draw.choice([" ", "\t\n "]).join(words) for words in docs])), SOLID)
        runs = list(zip(*find_runs(texts)))
        data, offsets = collapse(texts, *find_runs(texts))
        for number, words in enumerate(docs):
            own = [(int(start - texts.first_word[number]), int(length), int(period)) for start, length, period in runs if texts.word_text[start] == number]
            assert own == searched(words)
            assert bytes(data[offsets[number]:offsets[number + 1]]).decode() == shortened(words, own)
    arrays._powers.cache_clear()


def test_tables_with_odd_rows(spark):
    # made-up texts; the last one is a single long run
    texts = [None, "", " \t\n", "one two", "na " * 7 + "batman", "na " * 7 + "batman", "a b c " * 50_000]
    docs = spark.createDataFrame([(at, text, at) for at, text in enumerate(texts)], "doc_id long, text string, runs long")
    rows = {row.doc_id: row for row in with_runs(docs).collect()}
    assert [rows[at].collapsed for at in range(7)] == ["", "", "", "one two", "na batman", "na batman", "a b c"]
    assert [[tuple(run) for run in rows[at].runs] for at in range(7)] == [[], [], [], [], [(0, 7, 1)], [(0, 7, 1)], [(0, 150_000, 3)]]
    assert with_runs(docs.limit(0)).collect() == []
