"""Connected components on chains, stars and odd edges."""

import random

from feedworks.operators import components


def _found(spark, edges):
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    return {r.node: r.component for r in found.collect()}


def test_long_chain_becomes_one_component_in_few_rounds(spark, monkeypatch):
    # Ids fall towards both ends, so the smallest lie farthest apart.
    order = [*range(0, 5000, 2), *range(4999, 0, -2)]
    written = []
    write = components.write_scratch
    monkeypatch.setattr(components, "write_scratch", lambda df, name: written.append(name) or write(df, name))
    found = _found(spark, list(zip(order, order[1:])))
    assert len(found) == 5000 and set(found.values()) == {0}
    assert len(written) < 30


def test_random_graph_matches_union_find(spark):
    draw = random.Random(5)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)] + [(7, 7), (None, 3)]
    root = {n: n for e in edges if None not in e for n in e}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        if a is not None:
            a, b = top(a), top(b)
            root[max(a, b)] = min(a, b)
    assert _found(spark, edges) == {n: top(n) for n in root}


def test_no_edges_give_no_nodes(spark):
    assert _found(spark, []) == {}
