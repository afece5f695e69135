"""The host traffic graph: neighbourhoods, per-node risk, hubs and connected groups."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatloom.functions.columns import topology_severity
from threatloom.operators.common import stored_step

#: Bands counted as risky peers.
RISKY_BANDS = ("Critical", "High")

#: Rounds of the hub and authority scores, and the value below which a score is given as 0.
HUB_ROUNDS, LEAST_SCORE = 20, 1e-9


def host_neighbours(edges: DataFrame, k: int = 15) -> DataFrame:
    """Each source's ``k`` busiest peers.

    The rank filter is planned as a per-group limit applied before the
    shuffle as well as after it, so a host with a huge fan-out sends at
    most ``k`` edges per map task.
    """
    total = F.col("orig_bytes") + F.col("resp_bytes")
    w = Window.partitionBy("src_ip").orderBy(F.col("connections").desc(), total.desc(), F.col("dst_ip").asc())
    return (edges.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))
            .select("src_ip", F.col("rank").cast("int").alias("rank"), "dst_ip", "connections",
                    total.cast("long").alias("total_bytes")))


def risk_topology(edges: DataFrame, latest: DataFrame, alerts: DataFrame) -> DataFrame:
    """Fan-in, fan-out, latest band, alerts and risky peers of every graph node."""
    out_side = edges.select(F.col("src_ip").alias("ip"), F.col("dst_ip").alias("peer"),
                            F.lit(True).alias("outgoing"), "connections")
    in_side = edges.select(F.col("dst_ip").alias("ip"), F.col("src_ip").alias("peer"),
                           F.lit(False).alias("outgoing"), "connections")
    sides = out_side.unionByName(in_side)
    degrees = sides.groupBy("ip").agg(
        F.count_if(F.col("outgoing")).alias("fan_out"),
        F.count_if(~F.col("outgoing")).alias("fan_in"),
        F.coalesce(F.sum(F.when(F.col("outgoing"), F.col("connections"))), F.lit(0)).cast("long").alias("conns_out"),
        F.coalesce(F.sum(F.when(~F.col("outgoing"), F.col("connections"))), F.lit(0)).cast("long").alias("conns_in"))
    banded = latest.select("ip", "anomaly_score", topology_severity(F.col("anomaly_score")).alias("band"))
    risky = banded.where(F.col("band").isin(*RISKY_BANDS)).select(F.col("ip").alias("peer"))
    risky_peers = (sides.where(F.col("ip") != F.col("peer")).join(risky, "peer", "left_semi")
                   .groupBy("ip").agg(F.count_distinct("peer").alias("high_risk_peers")))
    alert_stats = alerts.distinct().groupBy("ip").agg(
        F.count(F.lit(1)).alias("alerts"), F.max("threat_score").alias("max_threat_score"))
    return (degrees.join(banded, "ip", "left").join(alert_stats, "ip", "left").join(risky_peers, "ip", "left")
            .select("ip", "fan_out", "fan_in", "conns_out", "conns_in", "anomaly_score", "band",
                    F.coalesce(F.col("alerts"), F.lit(0)).cast("long").alias("alerts"), "max_threat_score",
                    F.coalesce(F.col("high_risk_peers"), F.lit(0)).cast("long").alias("high_risk_peers")))


def hub_scores(edges: DataFrame, rounds: int = HUB_ROUNDS) -> DataFrame:
    """Hub and authority score of every node of the links ``edges`` (src_ip, dst_ip).

    A hub reaches good authorities, and an authority is reached by good hubs: a
    scanner or a controlling host stands out even when its single links do not.
    Each round sums authorities over the links of their sources, then hubs over
    those of their destinations; the squares of each score sum to 1.

    Half a round is one join and one partial aggregate.  The join is a shuffle: scores
    sent to all tasks would pass through the driver forty times.  Each round's result is
    written out, which keeps the plan short and lets a lost executor repeat one round only.
    """
    links = stored_step(edges.select("src_ip", "dst_ip").distinct(), "links")
    # no round lets the scores grow by more than this, so they stay in range until they are scaled at the end
    growth = math.sqrt(links.count() or 1)

    def spread(scores: DataFrame, source: str, target: str) -> DataFrame:
        return (links.join(scores.withColumnRenamed("ip", source).hint("shuffle_hash"), source).groupBy(F.col(target).alias("ip"))
                .agg((F.sum("score") / growth).alias("score")))

    authority = links.select(F.col("dst_ip").alias("ip")).distinct().withColumn("score", F.lit(1.0))
    hub = authority.limit(0)
    for _ in range(rounds):
        hub = spread(authority, "dst_ip", "src_ip")
        authority = stored_step(spread(hub, "src_ip", "dst_ip"), "authorities")

    hub = stored_step(hub, "hubs")

    def unit(scores: DataFrame, name: str) -> DataFrame:
        squares = scores.agg(F.sum(F.col("score") * F.col("score"))).first()[0] or 1.0
        value = F.col("score") / F.lit(math.sqrt(squares))
        return scores.select("ip", F.when(value >= LEAST_SCORE, value).otherwise(0.0).alias(name))

    none = F.lit(0.0)
    return unit(hub, "hub_score").join(unit(authority, "authority_score"), "ip", "full").select(
        "ip", F.coalesce("hub_score", none).alias("hub_score"), F.coalesce("authority_score", none).alias("authority_score"))


def connected_groups(edges: DataFrame) -> DataFrame:
    """(ip, group_ip): the least node that each one can reach over links in either direction.

    In each round a node takes the least group among its own and its neighbours', then
    that group's own group, so that long chains shrink by half or more.  Links and groups
    are joined by a shuffle, so neither passes through the driver.
    """
    ways = edges.select("src_ip", "dst_ip").union(edges.select("dst_ip", "src_ip")).distinct().toDF("ip", "peer")
    ways = stored_step(ways, "links")
    groups = stored_step(ways.groupBy("ip").agg(F.least("ip", F.min("peer")).alias("group_ip")), "groups")
    while True:
        near = ways.join(groups.withColumnRenamed("ip", "peer").hint("shuffle_hash"), "peer").groupBy("ip").agg(F.min("group_ip").alias("near"))
        closer = groups.join(near.hint("shuffle_hash"), "ip").select("ip", F.col("group_ip").alias("old"), F.least("group_ip", "near").alias("group_ip"))
        jump = groups.select(F.col("ip").alias("group_ip"), F.col("group_ip").alias("next"))
        step = stored_step(closer.join(jump.hint("shuffle_hash"), "group_ip").select("ip", "old", F.least("group_ip", "next").alias("group_ip")), "groups")
        groups = step.select("ip", "group_ip")
        if step.where(F.col("old") != F.col("group_ip")).isEmpty():
            return groups


def traffic_hubs(edges: DataFrame, rounds: int = HUB_ROUNDS) -> DataFrame:
    """Hub and authority scores, connected group and its size for every node of the traffic graph."""
    groups = connected_groups(edges)
    sizes = groups.groupBy("group_ip").agg(F.count(F.lit(1)).alias("group_size"))
    return hub_scores(edges, rounds).join(groups, "ip").join(sizes, "group_ip").select(
        "ip", "hub_score", "authority_score", "group_ip", "group_size")
