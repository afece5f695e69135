"""Each operator against a plain version in Python, on small made-up rows."""

import hashlib
import html
import math
import random
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from threatloom.llm import (
    decontamination,
    html_text,
    mixing,
    near_duplicates,
    private_data,
    quality_classifier,
    quality_rules,
    repeated_passages,
    sharding,
)


def words(text):
    return (text or "").encode().split()


def test_quality_measures_match_a_plain_count(documents, texts):
    got = quality_rules.with_measures(documents).select("doc_id", "text", "_measures.*").collect()
    assert len(got) == len(texts)
    for r in got:
        w = [x.decode() for x in words(r["text"])]
        runs = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        covered = {j for i in range(len(w) - 7) if runs[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in (r["text"] or "").split("\n") if words(x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"], r["n_symbols"]) == (
            len(w), sum(map(len, w)), len(covered), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", r["text"] or "")))


def test_quality_rules_separate_junk_from_prose(spark):
    rng = random.Random(5)
    good = [(i, prose(rng, 200)) for i in range(60)]
    # junk made up for the test: symbols after every word, shouting, one word over and over
    bad = [(100 + i, " ".join(w + "***" for w in prose(rng, 200).split())) for i in range(8)]
    bad += [(200 + i, " ".join(w.upper() + "!!" for w in prose(rng, 200).split())) for i in range(8)]
    kept = quality_rules.keep_good(spark.createDataFrame(good + bad, "doc_id long, text string"))
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i, _ in good]


def test_near_duplicates_match_an_exact_join(documents, texts):
    for size in (2, 5):
        rows = near_duplicates.near_duplicate_classes(documents, size=size).collect()
        assert len(rows) == len(texts)
        sets = {}
        for i, t in texts:
            w = words(t and re.sub("[A-Z]", lambda m: m[0].lower(), t))
            sets[i, t] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
        root = {k: k for k in sets}

        def find(k, root=root):
            while root[k] != k:
                k = root[k]
            return k
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[find(a)] = find(b)
        least = {}
        for k in sets:
            least[find(k)] = min((x for x in (least.get(find(k)), k[0]) if x is not None), default=None)
        want = Counter((i, len(sets[i, t]), least[find((i, t))]) for i, t in texts)
        assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in rows) == want


def test_near_duplicates_link_members_that_the_centre_misses(spark):
    rng = random.Random(8)
    chain = [prose(rng, 300).split()]
    for _ in range(12):  # each copy changes a few more words, so only neighbours are alike
        chain.append([w if rng.random() > 0.03 else prose(rng, 1) for w in chain[-1]])
    docs = spark.createDataFrame([(i, " ".join(c)) for i, c in enumerate(chain)], "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates.near_duplicate_classes(docs, size=2).collect()} == {0}


def test_decontamination_finds_edited_items_only(spark):
    rng = random.Random(9)
    items = [(i, prose(rng, 20 + i)) for i in range(12)]
    docs, planted = [], set()
    for i, (item, text) in enumerate(items):
        w = text.split()
        for _ in range(i % 4):
            w[rng.randrange(len(w))] = "edited"
        docs.append((i, f"{prose(rng, 90)} {' '.join(w)} {prose(rng, 50)}"))
        planted.add((i, item))
    docs += [(100 + i, prose(rng, 300)) for i in range(10)] + [(200, None), (201, ""), (202, items[3][1].upper())]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(items + [(50, None)], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == planted | {(202, 3)}


def test_best_match_is_the_edit_distance():
    rng = random.Random(1)
    for _ in range(300):
        a = [rng.randrange(5) for _ in range(rng.randint(1, 12))]
        b = [rng.randrange(5) for _ in range(rng.randint(0, 20))]
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert decontamination.best_match(a, b)[0] == min(row)


def test_repeated_passages_match_a_plain_removal(documents, texts):
    got = repeated_passages.cut_repeats(documents).collect()
    place = lambda i: float("inf") if i is None else i
    first = {}
    for i, t in texts:
        w = words(t)
        for k in range(len(w) - 49):
            key = tuple(w[k:k + 50])
            first[key] = min(first.get(key, place(i)), place(i))
    want = Counter()
    for i, t in texts:
        w = words(t)
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < place(i) for j in range(k, k + 50)}
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone)
        want[i, len(w), len(gone), hashlib.sha256(kept).hexdigest()] += 1
    assert Counter((r["doc_id"], r["n_words"], r["n_removed"], r["kept_sha256"]) for r in got) == want


def test_personal_data_seeds_match_plain_patterns(spark):
    # addresses and numbers made up for the test
    samples = ["mail a.b@x.example.com_c@d.example.org now", "ip 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5", "card 4111 1111 1111 1111, 4111111111111112",
               "call +1 (499) 555-6503 or +12", "a@b@c.example.net", "é 🙂 10.0.0.7", None, "", "9" * 5000, "a" * 50_000 + "@"]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rows = private_data.find_private(spark.createDataFrame(list(enumerate(samples)), "doc_id long, text string")).collect()
    assert len(rows) == len(samples)

    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        luhn = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in value.split(".")),
                "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]
    for r in rows:
        text = samples[r["doc_id"]] or ""
        if len(text) > 10_000:
            assert not r["_email"]
            continue
        for kind, form in plain.items():
            want = [(m.start(), m.end()) for m in re.finditer(form, text) if valid(kind, m[0])]
            assert [(m["start"], m["end"]) for m in r[f"_{kind}"]] == want


def test_personal_data_is_searched_for_only_where_it_can_be(spark, monkeypatch):
    # names and numbers made up for the test
    rng = random.Random(21)
    parts = ["Ann", "Bo-Lee", "ÉVA", "x", "@", ".", "+", "-", " ", " ", "(", "/", "'", "12", "3456789", "10.0.0.7", "4111 1111 1111 1111",
             "a@b.example", "+1 499 555 6503", "é", "\n"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(1, 9)))) for i in range(3000)]
    rows += [(-1, None), (-2, ""), (-3, "In 2024 one of 3.5 met Ann, twice."), (-3, "In 2024 one of 3.5 met Ann, twice.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").cache()
    kinds = (*private_data.KINDS, "other")
    searched = docs.filter("doc_id = -3").select(*[private_data.may_hold(F.col("text"), k) for k in kinds]).collect()
    assert not any(any(r) for r in searched)

    quick = private_data.with_seeds(docs, "text")
    monkeypatch.setattr(private_data, "may_hold", lambda text, kind: F.lit(True))
    whole = private_data.with_seeds(docs, "text")
    assert quick.exceptAll(whole).count() == 0 and quick.count() == whole.count()
    assert all(quick.filter(F.size(f"_{k}") > 0).count() > 9 for k in kinds)

    word = r"(?<![A-Za-z0-9@._+-])(?=(?:[A-Za-z@._+-]*+[0-9]){6})[A-Za-z0-9@._+-]*[A-Za-z0-9]"
    groups = r"(?<![\p{L}0-9@._+-])[0-9]++(?:[\x20()/-]{1,2}[0-9]++)++"
    name = r"(?<![\p{L}\p{N}'-])\p{Lu}[\p{L}'-]*+(?:\x20\p{Lu}[\p{L}'-]*+){1,3}"
    found, plain = (F.regexp_extract_all("text", F.lit(form), 0) for form in (private_data.IDENTIFIER, f"{word}|{groups}|{name}"))
    assert docs.filter(~found.eqNullSafe(plain)).count() == 0


def test_personal_data_in_known_context_is_discovered(spark):
    # keys made up for the test; the last has no known form, but stands where the others do
    known = [(i, f'the word token = "{hashlib.sha1(str(i).encode()).hexdigest()}" follows') for i in range(9)]
    docs = spark.createDataFrame([*known, (50, 'the word token = "zz81-77x301w55" follows'), (51, "version zz81-77x301w55")], "doc_id long, text string")
    found = {r["doc_id"]: r["_added"] for r in private_data.find_private(docs).collect()}
    assert [m["kind"] for m in found[50]] == ["secret"] and not found[51]


def test_mixing_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 30), rng.choice(["en", "en", "en", "de"]), rng.choice("aab")) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    targets = {"_lang": {"en": 0.5, "de": 0.5}, "_source": {"a": 0.5, "b": 0.5}}
    mixed = mixing.calibrated(mixing.with_cells(docs), targets, keep=0.3)
    for margin in targets:
        sums = {r[0]: r[1] for r in mixed.groupBy(margin).agg(F.sum(F.col("_tokens") * F.col("probability"))).collect()}
        assert all(v / sum(sums.values()) == pytest.approx(0.5, abs=0.01) for v in sums.values())
    assert mixing.mix(docs, targets, 0.3).columns == docs.columns


def test_shards_number_rows_and_grow_into_the_new_one_only(documents, texts):
    rows = sharding.assign_shards(documents, sharding.even_tree(6)).toPandas()
    assert len(rows) == len(texts)
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert ((rows["grown_shard"] == rows["shard"]) | (rows["grown_shard"] == 6)).all()
    assert sorted(rows["size"]) == sorted(8 + len((t or "").encode()) for _, t in texts)


def test_written_shards_hold_every_document_once(spark, documents, texts, scratch):
    sharding.write_shards(documents, sharding.even_tree(4), f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    placed = sharding.assign_shards(documents, sharding.even_tree(4))
    assert back.count() == len(texts)
    assert back.select("doc_id", "shard").exceptAll(placed.select("doc_id", "shard")).count() == 0


def test_shards_are_even_by_weight(spark):
    rows = sharding.with_placement(spark.range(20_000), F.col("id"), {"r": {"k": {0: 1.0, 1: 3.0}}, "q": {"j": {2: 4.0}}}, "s")
    share = {r["s"]: r["count"] / 20_000 for r in rows.groupBy("s").count().collect()}
    assert share == pytest.approx({0: 1 / 8, 1: 3 / 8, 2: 1 / 2}, abs=0.02)


def test_compression_classifier_on_held_out_texts():
    rng = random.Random(6)
    good = [prose(rng, 150) for _ in range(160)]
    bad = [" | ".join(prose(rng, 100).split()) for _ in range(160)]
    model = quality_classifier.CompressionClassifier.fit(good[:100], bad[:100])
    right = [s >= 0.5 for s in model.score(good[100:])] + [s < 0.5 for s in model.score(bad[100:])]
    assert sum(right) / len(right) > 0.95
    assert 0 <= model.score([""])[0] <= 1
    assert 0 <= quality_classifier.CompressionClassifier.fit([], []).score(["any"])[0] <= 1


def test_page_text(spark):
    page = ("<!DOCTYPE html><html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a>menu</a></nav>"
            "<div class='ad'>buy</div><article><h1>A &amp;\n B</h1><p><b>one<br>two<p>three <i>f</i>our</p>"
            "<div class='comments'><p>first!</p></div></article><footer>&copy; x</footer>")
    host = "<body><p>{} {}</p><p>home news sport weather travel shop help about us</p></body>"
    rng = random.Random(7)
    plain = [prose(rng, 20) for _ in range(5)]
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "http://a.example/3", ""), (3, "http://a.example/3", "")]
    rows += [(10 + i, f"http://b.example/{i}", host.format(p, html.escape(f"<{i}>"))) for i, p in enumerate(plain)]
    got = html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).toPandas()
    assert len(got) == len(rows)
    text = dict(zip(got["page_id"], got["text"], strict=True))
    assert text[1] == "A & B\n\none two\n\nthree four" and text[2] == text[3] == ""
    assert [text[10 + i] for i in range(5)] == [f"{p} <{i}>" for i, p in enumerate(plain)]


def test_layout_names_do_not_drop_the_page():
    for page in ('<body class="no-sidebar"><p>text</p></body>', '<article class="post has-comments"><p>text</p></article>',
                 '<html class="cookies"><body id="widget"><main class="related"><p>text</p></main></body></html>',
                 '<div class="with_ads"><p>text</p><div class="cookie_notice">we use cookies</div><p class="big ad">buy</p></div>'):
        assert html_text.page_blocks(page)[0] == ["text"]


def test_boilerplate_of_a_few_pages_is_found_on_a_large_host(spark):
    rng = random.Random(12)
    own = [prose(rng, 20) for _ in range(4_500)]
    notice = "<p>this section is closed for the winter until further notice</p>"
    rows = [(i, f"http://c.example/{i}", f"<p>{p}</p>{notice if i < 4 else ''}") for i, p in enumerate(own)]
    got = html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).toPandas()
    assert dict(zip(got["page_id"], got["text"], strict=True)) == dict(enumerate(own))


def test_repeated_pages_keep_their_text(spark):
    rng = random.Random(13)
    menu = "home news sport weather travel shop help about us"
    same, near, own = prose(rng, 90), prose(rng, 90).split(), [prose(rng, 40) for _ in range(3)]
    texts = [same] * 4 + [" ".join([*near[:9 * i + 9], f"changed{i}", *near[9 * i + 10:]]) for i in range(5)]
    rows = [(1, "http://d.example/1", f"<p>{same}</p>")] * 3
    rows += [(10 + i, f"http://e.example/{i}", f"<p>{menu}</p><p>{t}</p>") for i, t in enumerate(texts + own)]
    got = html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).toPandas()
    assert len(got) == len(rows)
    assert dict(zip(got["page_id"], got["text"], strict=True)) == {1: same} | {10 + i: t for i, t in enumerate(texts + own)}
