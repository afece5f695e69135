"""Threat hunting over the logs: beaconing, DNS tunnels, incident timelines, scans and outbreaks.

Busy hosts are measured day by day first, so that the events of one host are never
sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatloom.functions.columns import FAILED_CONN_STATES, char_entropy, iso_instant
from threatloom.operators.common import stored_step
from threatloom.operators.scores import latest_probabilities
from threatloom.sources.logs import event_time

DAY_S = 86_400

#: Fewest connections whose gaps are worth measuring.
MIN_CONNECTIONS = 3

#: Scores above this are evidence.
EVIDENCE = 0.5

_CHANNEL = ["id_orig_h", "id_resp_h", "id_resp_p"]


def beacon_scan(conn: DataFrame, min_connections: int = MIN_CONNECTIONS) -> DataFrame:
    """How regularly each host contacts each destination and port.

    ``gap_cv`` is the spread of the seconds between connections relative to
    their mean: near 0 for machine-like check-ins.  Repeated rows count once;
    rows without a source or a time are left out.
    """
    rows = (conn.distinct().where(F.col("id_orig_h").isNotNull() & F.col("ts").isNotNull())
            .select(*_CHANNEL, "ts", "orig_bytes", F.floor(F.col("ts") / DAY_S).alias("day")))
    gap = F.col("ts") - F.lag("ts").over(Window.partitionBy(*_CHANNEL, "day").orderBy("ts"))
    days = rows.withColumn("gap", gap).groupBy(*_CHANNEL, "day").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last"),
        F.sum(F.col("gap") * F.col("gap")).alias("squares"), F.sum("orig_bytes").alias("bytes"))
    night = F.col("first") - F.lag("last").over(Window.partitionBy(*_CHANNEL).orderBy("day"))
    total = days.withColumn("night", night).groupBy(*_CHANNEL).agg(
        F.sum("n").alias("connections"), F.min("first").alias("first_ts"), F.max("last").alias("last_ts"),
        (F.coalesce(F.sum("squares"), F.lit(0.0)) + F.coalesce(F.sum(F.col("night") * F.col("night")), F.lit(0.0))).alias("squares"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("orig_bytes")).where(F.col("connections") >= min_connections)
    gaps = F.col("connections") - 1
    mean = (F.col("last_ts") - F.col("first_ts")) / gaps
    spread = F.sqrt(F.greatest(F.col("squares") / gaps - mean * mean, F.lit(0.0)))
    return total.select(*_CHANNEL, "connections", "first_ts", "last_ts", mean.alias("mean_gap"),
                        F.when(mean > 0, spread / mean).alias("gap_cv"), "orig_bytes")


def dns_tunnel_scan(dns: DataFrame) -> DataFrame:
    """How much distinct text each host sends in names under each domain.

    Names are compared in lower case without a final dot; a domain is a name's
    last two labels.  Asking a name again adds to ``queries`` and ``nxdomain`` only.
    """
    name = F.regexp_replace(F.lower(F.col("query")), r"\.\z", "")
    rows = dns.distinct().select("id_orig_h", name.alias("name"), F.col("rcode_name").eqNullSafe("NXDOMAIN").alias("missing"))
    names = (rows.where(F.col("id_orig_h").isNotNull() & (F.length("name") > 0)).groupBy("id_orig_h", "name")
             .agg(F.count(F.lit(1)).alias("queries"), F.count_if("missing").alias("nxdomain"))
             .withColumn("domain", F.substring_index("name", ".", -2)))
    size = F.length("name") - F.length("domain") - 1
    prefixes = names.withColumn("prefix", F.when(size > 0, F.left(F.col("name"), size)).otherwise("")).groupBy(
        "id_orig_h", "domain", "prefix").agg(
        F.sum("queries").alias("queries"), F.sum("nxdomain").alias("nxdomain"), F.count(F.lit(1)).alias("names"),
        F.max(F.length("name")).alias("longest"))
    return prefixes.groupBy("id_orig_h", "domain").agg(
        F.sum("queries").alias("queries"), F.sum("names").alias("names"),
        F.sum(F.length("prefix")).cast("long").alias("prefix_chars"), F.max("longest").alias("longest_name"),
        F.avg(char_entropy(F.col("prefix"))).alias("prefix_entropy"), F.sum("nxdomain").alias("nxdomain"))


def incident_timeline(alerts: DataFrame, history: DataFrame, files_log: DataFrame, writes: DataFrame) -> DataFrame:
    """Alerts, high anomaly scores and risky transfers of every alerted host, in order of time."""
    def high(score: str):
        return (F.col(score) > EVIDENCE) & ~F.isnan(score)

    def event(rows: DataFrame, kind: str, time, score: str, sha256=None, fuid=None) -> DataFrame:
        text = F.lit(None).cast("string")
        return rows.select("ip", time.alias("event_time"), F.lit(kind).alias("kind"), (text if sha256 is None else sha256).alias("sha256"),
                           (text if fuid is None else fuid).alias("fuid"), F.col(score).cast("double").alias("score"))

    known = F.when(F.col("sha256") != "Unknown", F.col("sha256"))
    events = event(alerts.distinct(), "alert", iso_instant(F.col("timestamp")), "threat_score", known).union(
        event(history.distinct().where(high("anomaly_score")), "anomaly", event_time(F.col("timestamp")), "anomaly_score"))
    risky = latest_probabilities(writes).where(high("malware_prob"))
    moved = files_log.distinct().join(risky, "sha256")
    for kind, hosts in (("received", "rx_hosts"), ("sent", "tx_hosts")):
        each = moved.withColumn("ip", F.explode(F.array_distinct(hosts)))
        events = events.union(event(each, kind, event_time(F.col("ts")), "malware_prob", F.col("sha256"), F.col("fuid")))
    alerted = alerts.select("ip").where(F.col("ip").isNotNull()).distinct()
    dated = events.join(alerted, "ip", "left_semi").withColumn("day", F.to_date("event_time"))
    # events of earlier days are counted once a day, those of the same day one by one
    days = dated.groupBy("ip", "day").agg(F.count(F.lit(1)).alias("n"))
    before = days.where(F.col("day").isNotNull()).select("ip", "day", (F.sum("n").over(
        Window.partitionBy("ip").orderBy("day")) - F.col("n")).alias("before"))
    today = F.rank().over(Window.partitionBy("ip", "day").orderBy("event_time")) - 1
    return dated.withColumn("today", today).join(before, ["ip", "day"], "left").select(
        "ip", "event_time", "kind", "sha256", "fuid", "score",
        F.when(F.col("event_time").isNotNull(), F.col("before") + F.col("today")).cast("long").alias("earlier_events"))


#: Longest pause within a scanning episode, and the slices of time in which a host's attempts are sorted.
EPISODE_GAP_S, SLICE_S = 600, 3600


def scan_episodes(conn: DataFrame, gap_s: float = EPISODE_GAP_S) -> DataFrame:
    """Bursts of failed connections per host, with how many hosts and ports each tried.

    Attempts belong to one episode while each follows the one before within ``gap_s``
    seconds.  They are sorted hour by hour, and the bursts of a host's hours are then put
    together, so that a scanner's whole history never meets in one task.
    """
    tried = (conn.where(F.col("conn_state").isin(*FAILED_CONN_STATES) & F.col("id_orig_h").isNotNull())
             .select("uid", "id_orig_h", "id_resp_h", "id_resp_p", "ts").dropDuplicates(["uid"])
             .withColumn("slice", F.floor(F.col("ts") / SLICE_S)))
    hour = Window.partitionBy("id_orig_h", "slice").orderBy("ts")
    begins = F.coalesce(F.col("ts") - F.lag("ts").over(hour) > gap_s, F.lit(True))
    tried = stored_step(tried.withColumn("_begins", begins.cast("int")).withColumn("burst", F.sum("_begins").over(hour)).drop(
        "_begins", "uid"), "attempts")
    key = ["id_orig_h", "slice", "burst"]
    bursts = tried.groupBy(*key).agg(F.min("ts").alias("from"), F.max("ts").alias("to"))
    of_host = Window.partitionBy("id_orig_h").orderBy("from")
    apart = F.coalesce(F.col("from") - F.lag("to").over(of_host) > gap_s, F.lit(True))
    episodes = bursts.withColumn("_apart", apart.cast("int")).withColumn("episode", F.sum("_apart").over(of_host)).select(*key, "episode")
    pairs = tried.join(episodes, key).groupBy("id_orig_h", "episode", "id_resp_h", "id_resp_p").agg(
        F.count(F.lit(1)).alias("attempts"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    episode = ["id_orig_h", "episode"]
    targets = pairs.groupBy(*episode, "id_resp_h").agg(
        F.count("id_resp_p").alias("ports"), F.sum("attempts").alias("attempts"), F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts")).groupBy(*episode).agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("attempts").alias("attempts"),
        F.count("id_resp_h").alias("targets"), F.max("ports").alias("ports_on_one_host"))
    ports = (pairs.where(F.col("id_resp_p").isNotNull()).groupBy(*episode, "id_resp_p").agg(F.count("id_resp_h").alias("hosts"))
             .groupBy(*episode).agg(F.count(F.lit(1)).alias("ports"), F.max("hosts").alias("hosts_on_one_port")))
    none = F.lit(0).cast("long")
    return targets.join(ports, episode, "left").select(
        "id_orig_h", "first_ts", "last_ts", "attempts", "targets", F.coalesce("ports", none).alias("ports"),
        F.coalesce("hosts_on_one_port", none).alias("hosts_on_one_port"), "ports_on_one_host")


def malicious_hashes(writes: DataFrame, intel: DataFrame) -> DataFrame:
    """(sha256, flagged_at): hashes that the classifier's latest score or an intel feed calls malicious, and since when."""
    def risky(prob: str):
        return (F.col(prob) > EVIDENCE) & ~F.isnan(prob)

    listed = intel.where("known_malicious").select(F.lower(F.trim("sha256")).alias("sha256"), "timestamp")
    scored = writes.where(risky("malware_prob")).select("sha256", "timestamp")
    judged = latest_probabilities(writes).where(risky("malware_prob")).select("sha256").union(listed.select("sha256")).distinct()
    since = listed.union(scored).groupBy("sha256").agg(F.min("timestamp").alias("flagged_at"))
    return judged.join(since, "sha256")


def outbreak_trace(files_log: DataFrame, writes: DataFrame, intel: DataFrame) -> DataFrame:
    """How each malicious file spread: who had it first, who passed it to whom, and when it was recognised.

    A host got a file from the least sender of its first transfer, or is an origin
    (generation 0) when it sent the file itself by then.  Generations are counted by
    doubling: each round looks twice as many senders back, so a long chain takes few.
    """
    flagged = malicious_hashes(writes, intel)
    rows = files_log.join(flagged.select("sha256"), "sha256", "left_semi").select("sha256", "ts", "tx_hosts", "rx_hosts").distinct()
    sent = rows.select("sha256", "ts", F.explode("tx_hosts").alias("ip")).where("ip IS NOT NULL")
    got = rows.select("sha256", "ts", F.array_min("tx_hosts").alias("sender"), F.explode("rx_hosts").alias("ip")).where("ip IS NOT NULL")
    # among rows of one time a sent one wins, then the least sender
    seen = sent.select("sha256", "ip", "ts", F.lit(0).alias("received"), F.lit(None).cast("string").alias("sender")).union(
        got.select("sha256", "ip", "ts", F.lit(1).alias("received"), "sender"))
    first = seen.groupBy("sha256", "ip", "ts").agg(F.min("received").alias("received"), F.min("sender").alias("sender")).groupBy(
        "sha256", "ip").agg(F.min(F.struct("ts", "received", "sender")).alias("f")).select(
        "sha256", "ip", F.col("f.ts").alias("first_seen"), F.when(F.col("f.received") == 1, F.col("f.sender")).alias("source_ip"))
    first = stored_step(first, "first-seen")
    back = first.select("sha256", "ip", F.col("source_ip").alias("ancestor"), F.col("source_ip").isNotNull().cast("int").alias("generation"))
    while not back.where("ancestor IS NOT NULL").isEmpty():
        above = back.select("sha256", F.col("ip").alias("ancestor"), F.col("ancestor").alias("_next"), F.col("generation").alias("_more"))
        back = stored_step(back.join(above, ["sha256", "ancestor"], "left").select(
            "sha256", "ip", F.col("_next").alias("ancestor"),
            (F.col("generation") + F.coalesce("_more", F.lit(0))).alias("generation")), "generations")
    passed = (rows.select("sha256", "rx_hosts", F.explode("tx_hosts").alias("ip")).select("sha256", "ip", F.explode("rx_hosts").alias("to"))
              .where("ip <> to").distinct().groupBy("sha256", "ip").agg(F.count(F.lit(1)).alias("passed_to")))
    return first.join(back.select("sha256", "ip", "generation"), ["sha256", "ip"]).join(flagged, "sha256").join(
        passed, ["sha256", "ip"], "left").select(
        "sha256", "ip", "first_seen", "flagged_at", "source_ip", "generation", F.coalesce("passed_to", F.lit(0).cast("long")).alias("passed_to"))


def indicator_feed(files_log: DataFrame, http: DataFrame, writes: DataFrame, intel: DataFrame) -> DataFrame:
    """A block list: hashes, senders, domains and URLs that delivered malicious files.

    Each indicator has its victims and its other transfers, which tell what blocking it
    would break.  A transfer counts once per indicator, however many requests it took.
    """
    bad = malicious_hashes(writes, intel).select("sha256", F.lit(True).alias("bad"))
    transfers = files_log.dropDuplicates(["fuid"]).select("fuid", "uid", "sha256", "ts", "tx_hosts", "rx_hosts").join(
        bad, "sha256", "left").withColumn("bad", F.coalesce("bad", F.lit(False)))
    domain = F.regexp_replace(F.lower("host"), r"\.\z", "")
    requests = (http.join(transfers.select("uid").distinct(), "uid", "left_semi").select("uid", domain.alias("domain"), "uri")
                .where("domain <> ''").select("uid", "domain", F.concat("domain", "uri").alias("url")).distinct())
    kept = ["fuid", "sha256", "ts", "bad", "rx_hosts"]

    def named(rows: DataFrame, kind: str, value) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), value.alias("value"), *kept)

    asked = transfers.join(requests, "uid")
    found = (named(transfers, "sha256", F.col("sha256")).union(named(transfers, "ip", F.explode(F.array_distinct("tx_hosts"))))
             .union(named(asked.dropDuplicates(["fuid", "domain"]), "domain", F.col("domain"))).union(named(asked, "url", F.col("url")))
             .where("value IS NOT NULL"))
    key = ["kind", "value"]
    totals = found.groupBy(*key).agg(
        F.count_if("bad").alias("deliveries"), F.count_distinct(F.when(F.col("bad"), F.col("sha256"))).alias("malicious_files"),
        F.min(F.when(F.col("bad"), F.col("ts"))).alias("first_seen"), F.max(F.when(F.col("bad"), F.col("ts"))).alias("last_seen"),
        F.count_if(~F.col("bad")).alias("other_transfers")).where("deliveries > 0")
    victims = found.where("bad").select(*key, F.explode("rx_hosts").alias("victim")).groupBy(*key).agg(
        F.count_distinct("victim").alias("victims"))
    return totals.join(victims, key, "left").select(
        *key, "deliveries", "malicious_files", F.coalesce("victims", F.lit(0).cast("long")).alias("victims"),
        "first_seen", "last_seen", "other_transfers")
