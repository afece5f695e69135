"""Rules, domains and reputations of the URL filter."""

import numpy as np
from pyspark.sql import functions as F

from threatloom.llm import url_filter


def test_hosts_paths_and_rules(spark):
    urls = {
        None: ("", "", None), "no scheme": ("", "", None), "": ("", "", None),
        "https://Blog.Example.ORG/es/5?q=://x": ("blog.example.org", "/es/5", "example.org/es/"),
        "http://example.org/en/150#top": ("example.org", "/en/150", "example.org/en/1"),
        "http://example.org/en/250": ("example.org", "/en/250", "org/"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "http://a.com/fr/": ("a.com", "/fr/", "com/fr/"), "http://a.com": ("a.com", "", None),
        "http://a.org?x=/": ("a.org", "", None), "ftp://É.com/DE/": ("É.com", "/DE/", None),
        "://a.com/de/x\ny": ("a.com", "/de/x\ny", "com/de/"), "http://com.net/fr/": ("com.net", "/fr/", None)}
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id long, url string, host int")
    nobody = spark.createDataFrame([], "host string, bad_chance double")
    rows = {r["page_id"]: r for r in url_filter.judge_pages(pages, nobody).collect()}
    verdicts = {r.host + r.path: r.verdict for r in url_filter.RULES}
    for i, (host, path, rule) in enumerate(urls.values()):
        assert tuple(rows[i]) == (i, host, path, rule, verdicts.get(rule, "allow"))


def test_registered_domains(spark):
    want = {"a.b.co.uk": ("b.co.uk", "co.uk"), "x.com": ("x.com", "com"), "m.x.com:80": ("x.com", "com"),
            "1.2.3.4": ("1.2.3.4", ""), "localhost": ("localhost", "localhost"), "": ("", "")}
    hosts = spark.createDataFrame([(h,) for h in want], "host string")
    assert {r["host"]: (r["domain"], r["suffix"]) for r in url_filter.with_domains(hosts).collect()} == want


def test_chances_match_drawn_shares():
    rng = np.random.default_rng(3)
    for a, b in ((0.3, 0.7), (2, 5), (50, 3), (4000, 3900), (0.001, 5), (30_000, 100)):
        for limit in (0.2, 0.5, 0.9):
            drawn = (rng.beta(a, b, 200_000) > limit).mean()
            assert abs(url_filter.chance_above(limit, np.array([float(a)]), np.array([float(b)]))[0] - drawn) < 0.005


def test_bad_hosts_are_blocked_and_one_bad_page_condemns_nobody(spark):
    hosts = [(f"h{i}.good{i % 4}.com", 40, i % 4) for i in range(40)]
    hosts += [(f"h{i}.bad.net", 30, 29) for i in range(6)]
    hosts += [("new.bad.net", 0, 0), ("new.good1.com", 0, 0), ("one.good1.com", 1, 1), ("spam.good2.com", 200, 190), ("", 50, 50)]
    found = url_filter.host_reputations(spark.createDataFrame(hosts, "host string, pages long, bad long"))
    chance = {r["host"]: r["bad_chance"] for r in found.collect()}
    assert len(chance) == len(hosts)
    blocked = {h for h, c in chance.items() if c >= url_filter.SURE and h}
    assert blocked >= {f"h{i}.bad.net" for i in range(6)} | {"spam.good2.com"}
    assert not any("good" in h for h in blocked - {"spam.good2.com"})
    assert chance["new.bad.net"] > 0.9 and chance["new.good1.com"] < 0.1
    pages = spark.createDataFrame([(1, "http://h1.bad.net/x"), (2, "http://one.good1.com/"), (3, "x")], "page_id int, url string")
    assert {r[0]: r[4] for r in url_filter.judge_pages(pages, found).collect()} == {1: "block", 2: "allow", 3: "allow"}


def test_outcomes_come_from_labelled_texts(spark):
    pages = spark.createDataFrame([
        (1, "http://a.com/1", "<article><h1>Head</h1><p>Some  text.</p><p>More &amp; more</p></article>"),
        (2, "http://a.com/2", "<article><p>Some text.</p><p>More &amp; more</p></article>"),
        (3, "http://a.com/3", "<article><p>Fine text.</p></article>"), (4, "http://b.com/", None), (5, None, "<p>x</p>")],
        "page_id long, url string, html string")
    docs = spark.createDataFrame([(1, "Some text.\nMore & more"), (2, "Fine text."), (3, None), (4, " ")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 1), (2, 1, None), (3, 0, 0), (4, 0, 1)], "doc_id long, quality int, toxic int")
    rows = url_filter.labelled_outcomes(pages, docs, labels).collect()
    assert {tuple(r) for r in rows} == {("a.com", 3, 2), ("b.com", 0, 0), ("", 0, 0)}


def test_nothing_known_blocks_nothing(spark):
    none = spark.createDataFrame([], "host string, pages long, bad long")
    assert url_filter.host_reputations(none).collect() == []
    unseen = none.union(spark.createDataFrame([("a.com", 0, 0)], none.schema))
    assert url_filter.host_reputations(unseen).filter(F.col("bad_chance") > 0.01).count() == 0
