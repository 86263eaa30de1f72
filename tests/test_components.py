"""Connected components against a plain search over random graphs."""

import random

import pytest

from roadlens.operators.components import connected_components
from roadlens.session import runs_in_one_process


def reachable(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in found:
                found[node] = start
                stack.extend(near[node])
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_a_plain_search(spark, seed):
    rng = random.Random(seed)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    links += [(i, i + 1) for i in range(1000, 1040)]  # a long chain
    links += [(2000, i) for i in range(2001, 2100)] + [(2100, 2050)]  # a hub
    links = [(a, b) for a, b in links if a != b]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links + links[:9], "a long, b long")).collect()}
    assert got == reachable(links)


def test_no_links_and_null_ends(spark):
    links = spark.createDataFrame([(None, 1), (2, None), (3, 3)], "a long, b long")
    assert connected_components(links).count() == 0


def test_only_one_process_may_use_a_temporary_folder():
    assert runs_in_one_process("local") and runs_in_one_process("local[*]") and runs_in_one_process("local[4,2]")
    assert not runs_in_one_process("local-cluster[3,2,1024]") and not runs_in_one_process("yarn")
