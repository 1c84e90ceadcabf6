"""The tree of shared beginnings against a plain count of all beginnings."""

import hashlib
import random
from collections import defaultdict

from taxrecon.llm import prefix_trie
from taxrecon.llm.prefix_trie import ROOT, ZFastTrie, shared_beginnings

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SCHEMA = "conv_id long, position long, role string, text string"


def counted(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The result by its definition: every beginning, its members and its subtree."""
    members = defaultdict(list)
    for number, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(number)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        last = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(members[node]) - 1) * last + sum(saved[child] for child in children[node])
        ends = ",".join(str(one) for one in sorted(members[node]) if len(conversations[one]) == len(node))
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                  leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def tree(spark, conversations, ids=None):
    # made-up chat turns
    rows = [(number, at, role, text) for number, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    found = shared_beginnings(spark.createDataFrame(rows, SCHEMA).repartition(3), ids)
    assert found.columns == COLUMNS
    return [tuple(row) for row in found.collect()]


def test_random_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PIECE_BITS", 2)
    draw = random.Random(4)
    conversations = {number: [(draw.choice(["user", "bot"]), draw.choice(["", "é", "hello"])) for _ in range(int(12 * draw.random() ** 2))]
                     for number in range(150)}
    conversations |= {number: [("user", "hello")] * 9 for number in range(150, 260)}
    ids = spark.createDataFrame([(number,) for number in conversations], "conv_id long")
    found = tree(spark, conversations, ids)
    assert len(found) == len(set(found)) and set(found) == counted(conversations)


def test_odd_rows(spark):
    rows = [(1, 0, None, None), (1, None, "user", "first"), (2, 0, "user", "first"), (2, 1, "", ""), (None, 0, "user", "nobody")]
    found = shared_beginnings(spark.createDataFrame([(*row, "x") for row in rows], SCHEMA + ", longest string"))
    assert {tuple(row) for row in found.collect()} == counted({1: [("user", "first"), ("", "")], 2: [("user", "first"), ("", "")]})
    assert shared_beginnings(spark.createDataFrame([], SCHEMA)).collect() == []


def test_search_finds_where_a_path_leaves():
    draw = random.Random(8)
    for _ in range(300):
        trie, known = ZFastTrie(lambda one, other: (one[0] + other[0],)), []
        for _ in range(draw.randint(1, 12)):
            path = [ROOT]
            for _ in range(draw.randint(0, 20)):
                path.append(path[-1][-15:] + draw.choice([b"a", b"b"]) if draw.random() < 0.5 else path[-1][-15:] + b"a")
            path = [bytes([depth]) + one for depth, one in enumerate(path)]
            for depth in range(1, len(path)):
                path[depth] = hashlib.md5(path[depth - 1] + path[depth]).digest()
            if known:
                common = max(sum(1 for one, other in zip(path, some) if one == other) for some in known) - 1
                assert trie.exit(path)[1] == common
            trie.insert(path, list(range(len(path))), (1,))
            known.append(path)
        nodes = {node[0]: node[5][0] for node in trie.nodes()}
        assert nodes == {one: sum(one in path for path in known) for path in known for one in path}
