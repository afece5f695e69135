"""Filtering of web pages by their URL: rules kept by hand, then the reputation of hosts.

Reputation is learned from pages whose text is labelled.  The share of bad pages of a
host is estimated by empirical Bayes: every suffix (``co.uk``) is shrunk towards all
pages, every registered domain towards its suffix and every host towards its domain,
each by a beta-binomial prior whose strength follows from how much such groups differ.
A host is blocked when, by its posterior, most of its pages are almost surely bad, so
one bad page condemns nobody, and an unseen host inherits what its domain deserves.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatloom.llm.common import lower_ascii, saved, table
from threatloom.llm.html_text import page_blocks


class Rule(NamedTuple):
    """A verdict on the pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


#: Rules kept by hand; of those that fit a page the longest counts.
RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))

#: Second-level names below which countries register domains, as in co.uk.
SHARED_LABELS = ("ac", "co", "com", "edu", "go", "gov", "ne", "net", "or", "org")

#: A host is blocked when its share of bad pages exceeds MOST_BAD with probability SURE.
MOST_BAD, SURE = 0.5, 0.95

#: Up to this many blocked hosts are sent to all tasks; more are joined by a shuffle.
SENT_HOSTS = 200_000

#: White space of any kind, which does not count when texts are compared.
ANY_SPACE = r"(?U)[\s\x1C-\x1F]+"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both empty for NULL and without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or NULL."""
    def fits(rule: Rule) -> Column:
        return ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)

    found = [F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
             for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def with_domains(hosts: DataFrame) -> DataFrame:
    """Add the registered ``domain`` and public ``suffix`` of each ``host``; an IP address is its own domain."""
    name = F.regexp_replace(F.regexp_replace("host", r"^.*@|:[0-9]*$", ""), r"\.+$", "")
    shared = "|".join(SHARED_LABELS)
    suffix = F.regexp_extract(name, rf"(?:^|\.)((?:(?:{shared})\.[a-z]{{2}})|[^.]+)$", 1)
    domain = F.regexp_extract(name, rf"((?:^|[^.]+\.)(?:(?:(?:{shared})\.[a-z]{{2}})|[^.]+))$", 1)
    address = name.rlike(r"^[0-9.]+$|^\[")
    return hosts.withColumn("suffix", F.when(address, "").otherwise(suffix)).withColumn(
        "domain", F.when(address, name).otherwise(domain))


def chance_above(limit: float, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Probability that a Beta(a, b) variable exceeds ``limit``, by the continued fraction of its integral."""
    flip = limit > (a + 1) / (a + b + 2)  # the fraction converges fast below the mean
    p, q = np.where(flip, b, a), np.where(flip, a, b)
    x = np.where(flip, 1 - limit, limit)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    front = np.exp(log_gamma(p + q) - log_gamma(p) - log_gamma(q) + p * np.log(x) + q * np.log1p(-x)) / p
    # numerators of the fraction, evaluated from the innermost level outwards
    fraction = np.ones_like(x)
    for m in range(300, 0, -1):
        k = m // 2
        step = k * (q - k) / ((p + 2 * k - 1) * (p + 2 * k)) if m % 2 == 0 else (
            -(p + k) * (p + q + k) / ((p + 2 * k) * (p + 2 * k + 1)))
        fraction = 1 + step * x / fraction
    below = front / fraction
    return np.clip(np.where(flip, below, 1 - below), 0, 1)


def _strength(groups: DataFrame) -> float:
    """How many pages the prior of ``groups`` (pages, bad, expected share) weighs.

    The more the groups' shares differ beyond chance, the less one says about another.
    """
    spread = F.col("expected") * (1 - F.col("expected"))
    sums = groups.filter(spread > 0).agg(
        F.sum(F.pow(F.col("bad") - F.col("pages") * F.col("expected"), 2) / spread),
        F.sum("pages"), F.sum(F.col("pages").cast("double") * (F.col("pages") - 1))).first()
    if not sums[2]:
        return 1.0
    alike = min(max((sums[0] - sums[1]) / sums[2], 1e-4), 0.5)
    return 1 / alike - 1


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """Posterior share of bad pages of every host.

    ``outcomes`` has one row (host, pages, bad) per host: its labelled pages, 0 allowed,
    and how many of them are bad.  Returns (host, domain, suffix, pages, bad, bad_share,
    bad_chance): the posterior mean, and the probability that the share exceeds MOST_BAD.
    Without any labelled page no host is suspected.  An empty table gives no rows.
    """
    hosts = saved(with_domains(outcomes), "host-outcomes")
    total = hosts.agg(F.sum("pages"), F.sum("bad")).first()
    share = (total[1] + 0.5) / (total[0] + 1) if total[0] else 0.0
    above = hosts.select("suffix").distinct().withColumn("expected", F.lit(share))
    for level, below in (("suffix", "domain"), ("domain", "host"), ("host", None)):
        groups = hosts.groupBy(level).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad")).join(above, level)
        weight = _strength(groups)
        a = F.col("bad") + weight * F.col("expected")
        b = F.col("pages") - F.col("bad") + weight * (1 - F.col("expected"))
        groups = groups.withColumn("bad_share", a / (a + b)).withColumn("_a", a).withColumn("_b", b)
        if below:
            above = saved(hosts.select(level, below).distinct().join(groups, level).select(
                below, F.col("bad_share").alias("expected")), "host-priors")

    def chances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = (np.maximum(batch[c].to_numpy(float), 1e-9) for c in ("_a", "_b"))
            yield batch[["host", "bad_share"]].assign(bad_chance=chance_above(MOST_BAD, a, b))

    judged = groups.select("host", "bad_share", "_a", "_b").mapInPandas(
        chances, "host string, bad_share double, bad_chance double")
    return hosts.join(judged, "host").select("host", "domain", "suffix", "pages", "bad", "bad_share", "bad_chance")


def judge_pages(pages: DataFrame, reputations: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row (page_id, host, path, rule, verdict) per page: the rule's verdict, else that on the host.

    NULL and malformed URLs have an empty host and are allowed.  Repeated rows get one
    row each, and an empty table gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    blocked = saved(reputations.filter((F.col("bad_chance") >= SURE) & (F.col("host") != ""))
                    .select("host", F.lit(True).alias("_blocked")), "blocked-hosts")
    if blocked.count() <= SENT_HOSTS:
        blocked = F.broadcast(blocked)
    fitting = matching_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("_blocked"), "block").otherwise("allow")
    return rows.withColumn("_rule", fitting).join(blocked, "host", "left").select(
        "page_id", "host", "path", "_rule.rule", F.coalesce("_rule.verdict", own).alias("verdict"))


def _shown_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def digest(blocks: list[str]) -> str:
        return hashlib.md5("".join("".join(blocks).split()).encode("utf-8", "surrogatepass")).hexdigest()

    for batch in batches:
        blocks = [page_blocks(h or "")[0] for h in batch["html"]]
        yield pd.DataFrame({"host": batch["host"], "whole": [digest(b) for b in blocks],
                            "body": [digest(b[1:]) for b in blocks]})


def labelled_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(host, pages, bad) per host of ``pages``: those whose text is a labelled document, and the bad ones.

    A page shows a document when its main text, with or without the heading, is the
    document's but for white space.  It is bad when any label of that text says toxic or
    of low quality.
    """
    text = F.regexp_replace("text", ANY_SPACE, "")
    texts = docs.select("doc_id", F.when(text != "", F.md5(text)).alias("digest")).filter("digest IS NOT NULL")
    bad = (F.coalesce(F.col("toxic") == 1, F.lit(False)) | F.coalesce(F.col("quality") == 0, F.lit(False))).cast("int")
    known = saved(texts.join(labels, "doc_id").groupBy("digest").agg(F.max(bad).alias("bad")), "labelled-texts")
    shown = (pages.select(host_and_path(F.col("url"))[0].alias("host"), "html")
             .mapInPandas(_shown_texts, "host string, whole string, body string")
             .groupBy("host", "whole", "body").agg(F.count(F.lit(1)).alias("n")))
    found = reduce(lambda rows, c: rows.join(
        known.select(F.col("digest").alias(c), F.col("bad").alias(f"{c}_bad")), c, "left"), ("whole", "body"), shown)
    outcome = F.coalesce("whole_bad", "body_bad")
    return found.groupBy("host").agg(F.sum(F.when(outcome.isNotNull(), F.col("n")).otherwise(0)).alias("pages"),
                                     F.sum(F.coalesce(outcome * F.col("n"), F.lit(0))).alias("bad"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages, docs, labels = (table(spark, tables, t) for t in ("pages", "documents", "labels"))
    return judge_pages(pages, host_reputations(labelled_outcomes(pages, docs, labels)))
