"""Connected components against a plain search, joined in one block and in rounds."""

from __future__ import annotations

import random

import pytest

from regionstats.llm.components import connected_components


def plain_roots(links: list[tuple[int, int]]) -> dict[int, int]:
    near: dict[int, set[int]] = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    roots: dict[int, int] = {}
    for start in sorted(near):
        waiting = [] if start in roots else [start]
        while waiting:
            node = waiting.pop()
            if node not in roots:
                roots[node] = start
                waiting += near[node]
    return {node: root for node, root in roots.items() if node != root}


@pytest.mark.parametrize("block", [1_000_000, 40])
def test_components_of_paths_hubs_and_random_links(spark, block):
    draw = random.Random(3)
    path = [(k, k + 1) for k in range(100, 140)]
    hub = [(500, k) for k in range(400, 480)]
    scattered = [(draw.randrange(-50, 90), draw.randrange(-50, 90)) for _ in range(70)]
    links = path + hub + scattered + scattered[:9] + [(7, 7), (-(2**62), 2**62)]
    draw.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long"), block).collect()
    assert {row.node: row.root for row in found} == plain_roots(links)
    assert len(found) == len(plain_roots(links))


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
