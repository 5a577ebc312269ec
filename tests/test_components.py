"""Groups of linked ids against a plain loop over the links."""

from __future__ import annotations

import random

import pytest

from claimflow.operators.components import connected_components
from claimflow.session import Workspace


def grouped(links):
    group = {x: x for pair in links for x in pair}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {x: g for x, g in group.items() if any(a != b and x in (a, b) for a, b in links)}


draw = random.Random(5)
LINKS = {
    "a hub in the middle of the ids": [(500, i) for i in range(1000)],
    "a chain in mixed order": draw.sample([(i, i + 1) for i in range(60)], 60),
    "repeated, turned and empty links": [(1, 2), (2, 1), (1, 2), (3, 3), (5, 4)],
    "groups of all sizes": [(draw.randrange(300), draw.randrange(300)) for _ in range(140)],
    "nothing": [],
}


@pytest.mark.parametrize("links", LINKS.values(), ids=LINKS)
def test_every_id_gets_the_smallest_it_is_linked_with(spark, links):
    work = Workspace(spark, "test-components")
    found = connected_components(work, spark.createDataFrame(links, "a bigint, b bigint"))
    assert sorted(map(tuple, found.collect())) == sorted(grouped(links).items())
    work.discard()
