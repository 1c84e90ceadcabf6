"""Mixtures of sources: targets, schedule and the words that are taken."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from taxrecon.llm.mixing import mix, schedule, source_targets


def test_targets_are_shared_until_none_is_above_its_limit(spark):
    sizes = {"a": (5, 1000), "b": (2, 10), "c": (1, 4000), "d": (5, 300), "e": (0, 70), "f": (3, 0)}
    sources = spark.createDataFrame([(name, weight, size) for name, (weight, size) in sizes.items()], "source string, weight int, source_size long")
    targets = {row.source: row.target for row in source_targets(sources).collect()}
    # shared in rounds, as one would by hand
    left, expected, free = 1.5 * sum(size for _, size in sizes.values()), dict.fromkeys(sizes, 0.0), set(sizes)
    while left > 1e-9 and free:
        weights = sum(sizes[name][0] for name in free)
        expected |= {name: expected[name] + left * sizes[name][0] / weights for name in free}
        left = sum(max(0, expected[name] - 2 * sizes[name][1]) for name in free)
        free -= {name for name in free if expected[name] >= 2 * sizes[name][1]}
        expected = {name: min(target, 2 * sizes[name][1]) for name, target in expected.items()}
    assert all(abs(targets[name] - expected[name]) < 1e-6 for name in sizes)


def test_every_stretch_of_the_schedule_is_mixed(spark):
    sources = spark.createDataFrame([(0, 600_000), (1, 300_000), (2, 100_000), (3, 1), (4, 0)], "number long, quota long")
    rows = schedule(sources, 100).orderBy("slot").collect()
    assert [row.slot for row in rows[:10_000]] == list(range(10_000))
    for start in range(0, 10_000, 500):
        seen = Counter(row.number for row in rows[start:start + 500])
        assert all(abs(seen[number] - share) <= 4 for number, share in [(0, 300), (1, 150), (2, 50)])
    ranks = defaultdict(list)
    for row in rows:
        ranks[row.number].append(row["rank"])
    assert all(own == list(range(len(own))) for own in ranks.values()) and set(ranks) == {0, 1, 2, 3}


def test_sources_give_their_targets_and_documents_their_words_in_order(spark):
    draw = random.Random(2)
    docs = [(at, draw.choice(["x", "x", "x", "y", None]), draw.choice([None, 0, 3, 50, 2000])) for at in range(800)] + [(800, "z", 7), (801, "unknown", 9)] * 2
    weights = spark.createDataFrame([("x", 1), ("y", 5), (None, 2), ("z", 1)], "source string, weight int")
    frame = spark.createDataFrame([(*row, "extra") for row in docs], "doc_id long, source string, size long, target string")
    rows, mixture = mix(frame, weights, block=64)
    rows = {row["row"]: row for row in rows.collect()}
    assert Counter((row.doc_id, row.source, row["size"]) for row in rows.values()) == Counter((one, source, size or 0) for one, source, size in docs)
    words, target = defaultdict(Counter), {row.source: row.target for row in rows.values()}
    for part in mixture.collect():
        words[part["row"]].update(range(part.begin, part.begin + part.length))
    taken = Counter()
    for number, seen in words.items():
        assert max(seen) < rows[number]["size"] and max(seen.values()) <= 2
        taken[rows[number].source] += sum(seen.values())
    assert all(abs(taken[source] - target[source]) <= 0.5 for source in target)
    again = mix(frame, weights, block=64)[1]
    assert again.agg(F.sum(F.xxhash64("slot", "begin", "length") % 1000)).first() == mixture.agg(F.sum(F.xxhash64("slot", "begin", "length") % 1000)).first()


def test_empty_tables(spark):
    weights = spark.createDataFrame([("x", 1)], "source string, weight int")
    for rows in ([], [(1, "x", 0), (2, "y", None)]):
        docs, mixture = mix(spark.createDataFrame(rows, "doc_id long, source string, size long"), weights)
        assert docs.count() == len(rows) and mixture.count() == 0
