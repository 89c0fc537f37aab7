"""Connected components against union-find, and the jobs that they take."""

from __future__ import annotations

import random

import pytest

from epispark.llm.components import connected_components

_random = random.Random(5)
STARS = [(node, node % 10) for node in range(200)]
GRAPHS = {
    "stars": STARS,
    "chain": [(node, node + 1) for node in range(40)],
    "random": [(_random.randrange(300), _random.randrange(300)) for _ in range(200)],
    "odd": [(1, None), (None, 2), (3, 3), (5, 4), (5, 4), (4, 5)],
    "none": [],
}


def union_find(edges: list[tuple[int | None, int | None]]) -> dict[int, int]:
    root: dict[int, int] = {}

    def top(node: int) -> int:
        while root.setdefault(node, node) != node:
            node = root[node]
        return node

    for a, b in edges:
        if a is not None and b is not None and a != b:
            least, other = sorted((top(a), top(b)))
            root[other] = least
    return {node: top(node) for node in list(root)}


@pytest.mark.parametrize("name", GRAPHS)
def test_each_node_has_the_least_node_of_its_component(spark, name):
    rows = connected_components(spark.createDataFrame(GRAPHS[name], "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in rows) == sorted(union_find(GRAPHS[name]).items())


def test_stars_take_no_rounds(spark):
    """Every job takes memory of the driver, so edges that need no work start few."""
    sc = spark.sparkContext
    sc.setJobGroup("components of stars", "")
    try:
        connected_components(spark.createDataFrame(STARS, "a long, b long"))
        assert 0 < len(sc.statusTracker().getJobIdsForGroup("components of stars")) <= 8
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
