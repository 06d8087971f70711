"""Connected components on random graphs against a union-find."""

from __future__ import annotations

import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.ml.components import connected_components
from tidewater.rounds import RoundStore


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=60),
       st.lists(st.integers(0, 45), max_size=10))
def test_components_match_union_find(spark, edges, extra_nodes):
    nodes = sorted({n for e in edges for n in e} | set(extra_nodes) | {0})
    e = spark.createDataFrame(edges or [(0, 0)], "u long, v long")
    n = spark.createDataFrame([(x,) for x in nodes], "node long")
    store = RoundStore(spark, "test-cc-property", uuid.uuid4().hex)
    got = {r.node: r.component for r in connected_components(e, n, store).collect()}
    assert got == union_find(nodes, edges)
