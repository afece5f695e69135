"""Hubs, authorities and connected groups against a plain version."""

import math
import random

from threatloom.operators import graph
from threatloom.operators.graph import LEAST_SCORE, connected_groups, traffic_hubs


def plain_hubs(links, rounds):
    nodes = {ip for link in links for ip in link}
    authority = dict.fromkeys(nodes, 1.0)

    def unit(scores):
        size = math.sqrt(sum(v * v for v in scores.values()))
        return {ip: v / size for ip, v in scores.items()}

    for _ in range(rounds):
        hub = unit({ip: sum(authority[b] for a, b in links if a == ip) for ip in nodes})
        authority = unit({ip: sum(hub[a] for a, b in links if b == ip) for ip in nodes})
    group = {ip: ip for ip in nodes}
    for _ in nodes:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    return {ip: (hub[ip], authority[ip], group[ip], sizes[group[ip]]) for ip in nodes}


def test_hubs_match_a_plain_version_and_planted_hubs_rank_first(spark):
    rng = random.Random(4)
    links = [(f"10.0.0.{rng.randrange(60)}", f"10.0.1.{rng.randrange(40)}") for _ in range(150)]
    links += [("10.9.9.9", f"10.0.1.{i}") for i in range(40)]  # a scanner
    links += [(f"10.0.0.{i}", "203.0.113.7") for i in range(60)]  # a host that all others report to
    links += [("é", "é"), ("x1", "x2"), ("x3", "x2"), ("x3", "x4")]
    edges = spark.createDataFrame(links + links[:30], "src_ip string, dst_ip string")
    got = {r["ip"]: tuple(r)[1:] for r in traffic_hubs(edges, 12).collect()}
    want = plain_hubs(set(links), 12)
    assert got.keys() == want.keys()
    for ip, (hub, authority, group, size) in want.items():
        assert got[ip][2:] == (group, size)
        for mine, plain in zip(got[ip], (hub, authority)):
            assert abs(mine - (plain if plain >= LEAST_SCORE else 0)) < 1e-9
    assert max(got, key=lambda ip: got[ip][0]) == "10.9.9.9"
    assert max(got, key=lambda ip: got[ip][1]) == "203.0.113.7"


def test_long_chains_are_one_group(spark):
    order = list(range(120))
    random.Random(2).shuffle(order)
    links = [(f"h{a:03d}", f"h{b:03d}") for a, b in zip(order, order[1:])]
    groups = connected_groups(spark.createDataFrame(links, "src_ip string, dst_ip string")).collect()
    assert len(groups) == 120 and {r["group_ip"] for r in groups} == {"h000"}


def test_no_traffic_has_no_hubs(spark):
    assert traffic_hubs(spark.createDataFrame([], "src_ip string, dst_ip string"), 2).collect() == []


def test_no_round_sends_links_or_scores_through_the_driver(spark, monkeypatch):
    plans, write = [], graph.stored_step

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(graph, "stored_step", noted)
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("d", "c")], "src_ip string, dst_ip string")
    graph.hub_scores(edges, 2)
    graph.connected_groups(edges)
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)
