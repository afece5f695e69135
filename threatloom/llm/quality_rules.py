"""Quality rules under weak supervision.

Each rule looks at one trait of a text (symbols, shouting, repetition, ...) and
votes good, votes bad or abstains.  No rule decides alone: expectation
maximisation over the counts of vote patterns estimates how often each rule
votes either way on good and on bad texts, and a text is kept by its posterior
probability of being good.

All text work and all sums run as native Spark expressions.  The fit works on
one row per vote pattern, at most 3 to the number of rules, however many texts
there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatloom.llm.common import let, saved, table, words

#: A text below this many words, or with more than this percentage of its
#: words in repeated eight-word windows, fails outright.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Before the first step: share of good texts, and how often a rule votes 1, 0 and
#: -1 on good and on bad texts.  A rule knows one kind of bad text only, so it
#: often finds nothing wrong with a bad one, but rarely objects to a good one.
START_GOOD = 0.8
START_ON_GOOD = {1: 0.94, 0: 0.05, -1: 0.01}
START_ON_BAD = {1: 0.60, 0: 0.10, -1: 0.30}

#: A word of letters, with at most one mark after it.
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])\p{L}++\p{P}?(?![^\x20\x09-\x0D])"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_shouts",
            "n_plain", "n_stutters", "n_distinct")


def repeated_window_words(word_list: Column, width: int = 8) -> Column:
    """Words that lie in a window of ``width`` words found at least twice in the text.

    Window digests are built by doubling (two words, four, eight), so each
    takes three steps a word.  Only texts with a repeated digest are sorted.
    ``width`` is a power of two.
    """
    def widen(digests: Column, span: int) -> Column:
        if span == width:
            return digests
        return let(F.transform(digests, lambda x, i: F.xxhash64(x, F.get(digests, i + span))),
                   lambda wider: widen(wider, span * 2))

    def covered(digests: Column) -> Column:
        placed = F.array_sort(F.transform(digests, lambda x, i: F.struct(x.alias("d"), i.alias("at"))))
        starts = let(placed, lambda p: F.array_sort(F.transform(
            F.filter(p, lambda x, i: (x["d"] == F.get(p, i - 1)["d"]) | (x["d"] == F.get(p, i + 1)["d"])),
            lambda x: x["at"])))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, i: F.least(F.lit(width), F.coalesce(F.get(s, i + 1) - at, F.lit(width)))),
            F.lit(0), lambda total, n: total + n))

    def count(digests: Column) -> Column:
        return F.when(F.size(F.array_distinct(digests)) == F.size(digests), 0).otherwise(covered(digests))

    digests = let(F.transform(word_list, lambda w: F.xxhash64(w)), lambda d: let(
        widen(d, 1), lambda all_starts: F.slice(all_starts, 1, F.size(all_starts) - (width - 1))))
    return F.when(F.size(word_list) <= width, 0).otherwise(let(digests, count)).cast("long")


def with_measures(docs: DataFrame, text_col: str = "text", into: str = "_measures") -> DataFrame:
    """``docs`` with one more column ``into``, a struct of MEASURES; NULL text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))

    def without(chars: str) -> Column:
        return F.length(text) - F.length(F.translate(text, chars, ""))

    of_words = let(words(text), lambda w: F.struct(
        F.size(w).alias("n_words"), F.size(F.array_distinct(w)).alias("n_distinct"),
        repeated_window_words(w).alias("n_repeat_words"),
        F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1))).alias("n_stutters")))
    of_lines = let(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    counts = {
        "word_chars": F.length(F.translate(text, " \t\n\x0b\f\r", "")),
        "n_symbols": without("#*$%&|<>"),
        "n_upper": without("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "n_shouts": F.regexp_count(text, F.lit(r"[!?]{2,}")),
        "n_plain": F.regexp_count(text, F.lit(PLAIN_WORD)),
    }
    raw = docs.withColumns({"_of_words": of_words, "_of_lines": of_lines,
                            **{f"_{k}": c for k, c in counts.items()}})

    def measure(name: str) -> Column:
        if name in counts:
            return F.col(f"_{name}")
        return F.col("_of_lines" if name.endswith("lines") else "_of_words")[name]

    return raw.withColumn(into, F.struct(*[measure(k).cast("long").alias(k) for k in MEASURES])).drop(
        "_of_words", "_of_lines", *[f"_{k}" for k in counts])


def rule_votes(m: Column) -> dict[str, Column]:
    """Each rule's vote on a struct of measures: 1 good, -1 bad, 0 abstains."""
    def vote(bad: Column, good: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    n = m["n_words"]
    return {
        "symbols": vote(m["n_symbols"] * 10 > n, m["n_symbols"] * 50 <= n),
        "plain_words": vote(m["n_plain"] * 10 < n * 7, m["n_plain"] * 10 >= n * 9),
        "capitals": vote(m["n_upper"] * 10 > m["word_chars"] * 3, m["n_upper"] * 10 < m["word_chars"]),
        "shouting": vote(m["n_shouts"] * 20 > n, m["n_shouts"] == 0),
        "repetition": vote(m["n_repeat_words"] * 100 > n * MAX_REPEAT_PERCENT, m["n_repeat_words"] == 0),
        # long texts reuse words anyway, so variety speaks only for those up to 2,000 words
        "variety": vote((m["n_distinct"] * 4 < n) & (n <= 2000), m["n_distinct"] * 5 >= n * 2),
        "stutters": vote(m["n_stutters"] * 5 > n, m["n_stutters"] * 50 <= n),
        "lines": vote(m["n_dup_lines"] * 2 > m["n_lines"], m["n_dup_lines"] == 0),
        "word_length": vote((m["word_chars"] < n * 2) | (m["word_chars"] > n * 12),
                            (m["word_chars"] >= n * 3) & (m["word_chars"] <= n * 8)),
        "length": vote(n < MIN_WORDS, n >= 50),
    }


def fit_rules(votes: DataFrame, rules: list[str], steps: int = 12) -> dict:
    """Estimate each rule's voting habits from unlabelled votes.

    Returns ``{"good": share of good texts, "rules": {name: {vote: log odds}}}``
    where a vote's log odds say how much more often it falls on good texts.
    Every step is one small aggregate over the vote patterns; the driver holds
    only the estimates.  No votes at all give the starting estimates.
    """
    patterns = saved(votes.groupBy(*rules).agg(F.count(F.lit(1)).alias("_n")), "vote-patterns").coalesce(1)
    start = {v: math.log(START_ON_GOOD[v] / START_ON_BAD[v]) if v else 0.0 for v in (1, 0, -1)}
    model = {"good": START_GOOD, "rules": {r: dict(start) for r in rules}}
    for _ in range(steps):
        scored = patterns.withColumn("_p", posterior({r: F.col(r) for r in rules}, model))
        sums = [F.sum("_n").alias("n"), F.sum(F.col("_n") * F.col("_p")).alias("good")]
        for r in rules:
            for v in (1, 0, -1):
                hit = F.when(F.col(r) == v, F.col("_n")).otherwise(0)
                sums += [F.sum(hit).alias(f"{r}:{v}"), F.sum(hit * F.col("_p")).alias(f"{r}:{v}:good")]
        got = scored.agg(*sums).first()
        if not got["n"]:
            break
        n, good = got["n"], got["good"]
        model = {"good": (good + 1) / (n + 2), "rules": {r: {} for r in rules}}
        for r in rules:
            for v in (1, 0, -1):
                on_good = got[f"{r}:{v}:good"]
                in_good = (on_good + 1) / (good + 3)
                in_bad = (got[f"{r}:{v}"] - on_good + 1) / (n - good + 3)
                model["rules"][r][v] = math.log(in_good / in_bad) if v else 0.0
    return model


def posterior(votes: dict[str, Column], model: dict) -> Column:
    """Probability that a text with these votes is good; an abstention says nothing."""
    logit = F.lit(math.log(model["good"] / (1 - model["good"])))
    for r, v in votes.items():
        odds = model["rules"][r]
        logit = logit + F.when(v == 1, odds[1]).when(v == -1, odds[-1]).otherwise(0.0)
    return 1 / (1 + F.exp(-logit))


def judge(measured: DataFrame, measures: str = "_measures", cut: float = 0.5,
          into: str = "_verdict") -> DataFrame:
    """Add a struct ``into`` (base_failed, quality, kept) to rows that carry measures.

    Texts with too few words or too much repetition fail whatever the votes
    say; all others are kept at a posterior of ``cut`` or more.  The fit reads
    ``measured`` once, so hand in a written table.
    """
    m = F.col(measures)
    votes = rule_votes(m)
    model = fit_rules(measured.select(*[v.alias(r) for r, v in votes.items()]), list(votes))
    failed = (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] * 100 > m["n_words"] * MAX_REPEAT_PERCENT)
    quality = posterior(votes, model)
    return measured.withColumn(into, F.struct(
        failed.alias("base_failed"), quality.alias("quality"), (~failed & (quality >= cut)).alias("kept")))


def keep_good(docs: DataFrame, text_col: str = "text", cut: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged.

    NULL and empty texts fail; equal texts share one verdict; an empty table
    stays empty.
    """
    judged = judge(saved(with_measures(docs, text_col), "measured-texts"), cut=cut)
    return judged.filter(F.col("_verdict")["kept"]).select(*[F.col(f"`{c}`") for c in docs.columns])


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measures, posterior quality and verdict of every document."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    measured = saved(with_measures(docs).drop("text"), "text-measures")
    return judge(measured).select(
        "doc_id", *[F.col("_measures")[k].alias(k) for k in MEASURES[:5]],
        *[F.col("_verdict")[k].alias(k) for k in ("base_failed", "kept", "quality")])
