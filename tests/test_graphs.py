"""Graph operators against plain walks over small random graphs with circles and long chains."""

from __future__ import annotations

import random

import pytest

from stonefly.operators import graphs


def random_edges(seed: int, nodes: int, number: int):
    rng = random.Random(seed)
    return [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(number)]


def reach(edges, start):
    """The fewest steps from ``start`` to every node it leads to."""
    out, steps = {}, 0
    ends = {start}
    while ends:
        steps += 1
        ends = {b for a, b in edges if a in ends} - out.keys()
        out |= dict.fromkeys(ends, steps)
    return out


def test_components(spark):
    edges = random_edges(1, 60, 40) + [(k, k + 1) for k in range(100, 400)] + [(None, 3), (500, 500)]
    both = [(a, b) for a, b in edges if None not in (a, b) and a != b]
    both += [(b, a) for a, b in both]
    found = {r.node: r.component for r in graphs.connected_components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert found == {n: min([n, *reach(both, n)]) for n in {a for a, _ in both}}


@pytest.mark.parametrize("seed", [1, 2])
def test_circles_and_levels(spark, seed):
    edges = random_edges(seed, 40, 45) + [(50, 51), (51, 52), (52, 50), (52, 60), (60, 61), (61, 62), (62, 61), (70, 70)]
    table = spark.createDataFrame(edges, "src int, dst int")
    found = {r.node: r.circle for r in graphs.circles(table).collect()}
    proper = [(a, b) for a, b in edges if a != b]
    ways = {n: reach(proper, n) for e in edges for n in e}
    expected = {n: min(m for m in ways[n] if n in ways[m]) for n in ways if n in ways[n]}
    assert found == expected
    assert graphs.circles(table.where("src > dst")).count() == 0

    group = lambda n: found.get(n, n)
    needs = {(group(a), group(b)) for a, b in proper if group(a) != group(b)}
    nodes = {group(n) for n in ways}
    height = lambda n: 1 + max([height(b) for a, b in needs if a == n], default=0)
    levels = graphs.levels(spark.createDataFrame([(n,) for n in nodes], "node int"), spark.createDataFrame(sorted(needs), "node int, needed int"))
    assert {r.node: r.level for r in levels.collect()} == {n: height(n) for n in nodes}


def plain_totals(rows):
    up = {n: u for n, u, _ in rows}
    pay = {n: p or 0 for n, _, p in rows}
    below = {n: {} for n in up}
    for node in up:
        at, steps, seen = up[node], 1, {node}
        while at in up and at not in seen:
            below[at][node] = steps
            seen.add(at)
            at, steps = up[at], steps + 1
    return {n: (len(b), sum(pay[m] for m in b), max(b.values(), default=0)) for n, b in below.items()}


def test_totals_below_with_chains_and_circles(spark):
    rng = random.Random(7)
    trees = [(k, rng.choice([rng.randrange(k), None, 9999]) if k else None, rng.choice([None, k])) for k in range(80)]
    chain = [(1000 + k, 1001 + k, 1) for k in range(600)] + [(1600, None, 5)]
    ring = [(2000 + k, 2000 + (k * 3 + 1) % 7, k) for k in range(7)] + [(2100 + k, rng.choice([2003, 2005, 2100 + k - 1]), 2) for k in range(1, 20)]
    pair = [(3000, 3001, 1), (3001, 3000, 2), (3002, 3002, 3), (3003, 3002, 4)]
    for rows in (trees + chain, trees + chain + ring + pair, pair, []):
        table = spark.createDataFrame(rows, "node int, up int, pay int")
        found = {r.node: (r.people, r.pay, r.levels) for r in graphs.totals_below(table, ["pay"]).collect()}
        assert found == plain_totals(rows)
