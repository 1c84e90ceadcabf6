"""Connected components against a union-find on small graphs."""

from __future__ import annotations

import pytest

from taxrecon.llm import components as module

GRAPHS = {
    "star": [(0, leaf) for leaf in range(1, 300)],
    "path": [(node, node + 1) for node in range(60)],
    "joined stars": [(node % 5, node) for node in range(5, 200)] + [(0, 3), (3, 4)],
    "repeats and loops": [(1, 2), (2, 1), (1, 2), (3, 3), (5, 4)],
    "empty": [],
}


def union_find(edges: list[tuple[int, int]]) -> set[frozenset[int]]:
    groups: dict[int, set[int]] = {}
    for a, b in edges:
        if a != b:
            both = groups.get(a, {a}) | groups.get(b, {b})
            groups.update(dict.fromkeys(both, both))
    return {frozenset(group) for group in groups.values()}


@pytest.mark.parametrize("shape", GRAPHS)
def test_components(spark, shape):
    found: dict[int, set[int]] = {}
    for row in module.components(spark.createDataFrame(GRAPHS[shape], "a bigint, b bigint")).collect():
        found.setdefault(row["component"], set()).add(row["node"])
    assert {frozenset(group) for group in found.values()} == union_find(GRAPHS[shape])
    assert all(name in group for name, group in found.items())


def test_star_takes_one_round(spark, monkeypatch):
    names, write = [], module.written
    monkeypatch.setattr(module, "written", lambda rows, name: names.append(name) or write(rows, name))
    module.components(spark.createDataFrame(GRAPHS["star"], "a bigint, b bigint"))
    assert names.count("component-merges") == 1
