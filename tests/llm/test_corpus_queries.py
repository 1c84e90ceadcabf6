"""Whole queries against plain Python over the same tables."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pandas as pd
import pytest
from tokenizers import Tokenizer

from taxrecon.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SOLID = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda found: found[0].lower(), text or "")


def read(folder, name):
    path = Path(folder, f"{name}.parquet")
    return pd.read_parquet(path)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def rows(frame, *order):
    """Sorted rows with missing values as None."""
    found = [tuple(None if pd.isna(value) else value for value in row) for row in frame.toPandas().astype(object).itertuples(index=False)]
    return sorted(found, key=lambda row: tuple((value is None, value) for value in row))


def expected(found):
    return sorted((tuple(None if pd.isna(value) else value for value in row) for row in found),
                  key=lambda row: tuple((value is None, value) for value in row))


def documents(folder):
    return [(None if pd.isna(i) else int(i), t or "") for i, t in read(folder, "documents")[["doc_id", "text"]].itertuples(index=False)]


def test_tokens(spark, folder):
    encode = Tokenizer.from_file(queries.tokenizer("byte_bpe_50k.json")).encode
    want = [(i, len(t.encode()), n := len(encode(t, add_special_tokens=False).ids), n > 512) for i, t in documents(folder)]
    assert rows(queries.document_tokens(spark, folder)) == expected(want)


def test_rules(spark, folder):
    want = []
    for i, text in documents(folder):
        words = SOLID.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {at + k for at in range(len(words) - 2) if windows[tuple(words[at:at + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if SOLID.search(line)]
        want.append((i, len(words), sum(map(len, words)), sum(sign in "#*$%&|<>" for sign in text), len(lines) - len(set(lines)),
                     len(again), len(words) < 50 or 100 * len(again) > 50 * len(words)))
    found = queries.document_rules(spark, folder)
    assert rows(found.select(*found.columns[:7])) == expected(want)
    assert not found.filter("base_failed and kept").count()


def test_benchmark_overlap(spark, folder):
    places = defaultdict(set)
    for item, text in read(folder, "benchmark")[["item_id", "text"]].itertuples(index=False):
        words = WORD.findall(lower(text))
        for at in range(max(1, len(words) - 9) if words else 0):
            places[tuple(words[at:at + 10])].add(str(int(item)))
    sizes, want = {len(window) for window in places}, []
    for i, text in documents(folder):
        words, hit, items = WORD.findall(lower(text)), set(), set()
        for size in sizes:
            for at in range(len(words) - size + 1):
                if (window := tuple(words[at:at + size])) in places:
                    hit.update(range(at, at + size))
                    items |= places[window]
        want.append((i, len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)))
    assert rows(queries.benchmark_overlap(spark, folder)) == expected(want)
    assert any(row[5] for row in want)


def shingles(text):
    words = WORD.findall(lower(text))
    return {tuple(words[at:at + 5]) for at in range(max(1, len(words) - 4))} if words else {text}


def test_similar_documents(spark, folder):
    docs = documents(folder)
    sets = [shingles(text) for _, text in docs]
    holders = defaultdict(list)
    for k, some in enumerate(sets):
        for one in some:
            holders[one].append(k)
    links, group = Counter(), list(range(len(docs)))

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    for k, some in enumerate(sets):
        shared = Counter(other for one in some for other in holders[one] if other > k)
        for other, both in shared.items():
            if both >= 0.8 * (len(some) + len(sets[other]) - both) - 1e-9:
                links.update([k, other])
                group[top(other)] = top(k)
    smallest = defaultdict(list)
    for k, (i, _) in enumerate(docs):
        if i is not None:
            smallest[top(k)].append(i)
    want = [(i, min(smallest[top(k)], default=None), links[k]) for k, (i, _) in enumerate(docs)]
    found = rows(queries.similar_documents(spark, folder))
    assert len(found) == len(want)
    missed = set(expected(want)) - set(found)
    assert len(missed) <= len(want) // 200, sorted(missed)[:5]
    assert sum(row[2] for row in found) <= sum(row[2] for row in want)


def test_packing(spark, folder):
    encode = Tokenizer.from_file(queries.tokenizer("word_bpe_49k.json")).encode
    want = []
    for i, text in documents(folder):
        ids = [*encode(text, add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start:start + 4096]
            want.append((i, piece, start, len(part), zlib.crc32(b"".join(one.to_bytes(4, "little") for one in part))))
    table = queries.packed_sequences(spark, folder).toPandas()
    found = table[["doc_id", "piece", "start", "length", "ids_crc32"]].astype(object).itertuples(index=False)
    assert expected(found) == expected(want)
    ends = defaultdict(int)
    for row in table.sort_values(["sequence_id", "offset"]).itertuples():
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 4096
    assert len(ends) <= 1.02 * sum(ends.values()) / 4096 + 2


def test_shards(spark, folder):
    table = queries.document_shards(spark, folder).toPandas()
    want = [(i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in documents(folder)]
    assert expected(table[["doc_id", "size", "text_crc32"]].astype(object).itertuples(index=False)) == expected(want)
    counts = table.groupby("shard").size()
    assert list(counts.index) == list(range(8)) and counts.max() - counts.min() <= 1
    for _, some in table.groupby("shard"):
        assert sorted(some["slot"]) == list(range(len(some)))
    groups = table.groupby(["size", "text_crc32"])["shard"].nunique()
    assert (groups > 1).sum() <= 2


def test_urls(spark, folder):
    rules = [(host, path, verdict) for host, path, verdict in queries.URL_RULES]
    want = []
    for page, url in read(folder, "pages")[["page_id", "url"]].itertuples(index=False):
        host = path = ""
        if url and "://" in url:
            rest = url.split("://", 1)[1]
            host = re.match("[^/?#]*", rest)[0]
            path = re.match("[^?#]*", rest[len(host):])[0]
            host = lower(host)
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want.append((page, host, path, *(max(fits)[1:] if fits else (None, "allow"))))
    assert rows(queries.url_verdicts(spark, folder)) == expected(want)


def test_archived_pages(spark, folder):
    pages = [(page, (html or "").encode()) for page, html in read(folder, "pages")[["page_id", "html"]].itertuples(index=False)]
    first = {}
    for page, payload in pages:
        if not pd.isna(page):
            first[payload] = min(page, first.get(payload, page))
    want = []
    for page, payload in pages:
        revisit = len(payload) >= 100 and not pd.isna(page) and first[payload] != page
        want.append((page, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", first[payload] if revisit else None))
    assert rows(queries.archived_pages(spark, folder)) == expected(want)


@pytest.mark.parametrize("query, label, folds, out, least", [
    (queries.document_quality, "quality", 4, 2, 0.97), (queries.document_toxicity, "toxic", 3, 1, 0.93)])
def test_classifiers_on_held_out_documents(spark, query, label, folds, out, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    table = query(spark, folder).toPandas()
    assert len(table) == len(read(folder, "documents"))
    assert table["score"].between(0, 1).all()
    assert (table["held_out"] == [zlib.crc32(str(i).encode()) % folds == out for i in table["doc_id"]]).all()
    known = table[table["held_out"]].merge(read(folder, "labels"), on="doc_id")
    assert (known["predicted"] == known[label]).mean() >= least
