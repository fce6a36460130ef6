"""Graph jobs against brute-force computations in plain Python."""

from __future__ import annotations

from collections import defaultdict

from hackney.plans import network as net
from hackney.plans.trips import all_trips


def _edges(spark, folder):
    rows = net.od_edges(all_trips(spark, folder)).collect()
    return {(r.src, r.dst): r.w for r in rows}


def test_pagerank_matches_power_iteration(spark, sf0001):
    edges = _edges(spark, sf0001)
    nodes = sorted({u for u, _ in edges} | {v for _, v in edges})
    n = len(nodes)
    out = defaultdict(int)
    for (u, _), w in edges.items():
        out[u] += w
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(1000):
        dangling = sum(rank[v] for v in nodes if out[v] == 0)
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for (u, v), w in edges.items():
            new[v] += 0.85 * rank[u] * w / out[u]
        rank = new
    got = {r.location_id: r.rank for r in net.zone_flow_pagerank(spark, sf0001).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - rank[v]) <= 1e-7 * rank[v]


def test_components_match_union_find(spark, sf0001):
    edges = _edges(spark, sf0001)
    nodes = {u for u, _ in edges} | {v for _, v in edges}
    total = sum(edges.values())
    both = defaultdict(int)
    for (u, v), w in edges.items():
        if u != v:
            both[(min(u, v), max(u, v))] += w
    parent = {v: v for v in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (u, v), w in both.items():
        if w >= 0.0001 * total:
            parent[find(u)] = find(v)
    groups = defaultdict(list)
    for v in nodes:
        groups[find(v)].append(v)
    expected = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.location_id: (r.component_id, r.component_size) for r in net.od_connected_components(spark, sf0001).collect()}
    assert got == expected


def test_components_with_a_high_threshold_split(spark, sf0001):
    got = net.od_connected_components(spark, sf0001, min_share=0.01).collect()
    assert any(r.component_size == 1 for r in got)
