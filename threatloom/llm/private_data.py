"""Personal data by bootstrapped contextual extraction.

Entities of a known form (mail and IP addresses, payment cards, telephone
numbers, long hexadecimal keys) are the seeds.  The words around them are lexical
patterns.  Patterns and the identifiers found in them form a graph, scored in
rounds: a pattern is as good as the share of its identifiers that are known, and
an identifier is as sure as its patterns make it.  Identifiers of unknown form in
high-confidence patterns, such as names and numbers written in groups, are then taken
over with the pattern's kind.

Every step is a native Spark expression or aggregate.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatloom.llm.common import let, saved, table

# The seeds' forms.  Runs are possessive and start only where a run starts, or
# where the last match ended, so long runs cost one pass.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(FORMS)

#: Text that may name a person, account or secret: one word with at least six digits, not
#: counting quotes and punctuation around it; digits in groups; or two to four capitalised words.
IDENTIFIER = (
    r"(?<![A-Za-z0-9-])(?:"
    r"(?<![@._+])(?=(?:[A-Za-z@._+-]*+[0-9]){6})[A-Za-z0-9@._+-]*[A-Za-z0-9]"
    r"|(?=[0-9])(?<![\p{L}@._+])[0-9]++(?:[\x20()/-]{1,2}[0-9]++)++"
    r"|(?=\p{Lu})(?<![\p{L}\p{N}'])\p{Lu}[\p{L}'-]*+(?:\x20\p{Lu}[\p{L}'-]*+){1,3})")
LONGEST = 200

#: Texts without these characters or forms cannot hold a seed of the kind, or any other
#: identifier.  A quick look for them spares most texts the slower searches.
MARKS = {"email": "@", "phone": "+"}
HINTS = {
    "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
    "card": r"[0-9](?:[\x20-]?[0-9]){15}",
    "other": r"(?=[0-9\p{Lu}])(?:[0-9](?:[A-Za-z@._+-]*+[0-9]){5}|[0-9][\x20()/-]{1,2}[0-9]"
             r"|(?<![\p{L}\p{N}'-])\p{Lu}[\p{L}'-]*+\x20\p{Lu})",
}
SECRET = r"^(?=.*[a-fA-F])[0-9a-fA-F]{32,}$"

#: A pattern counts when at least this many distinct known identifiers stand in
#: it and at least this share of all its identifiers is known.
SUPPORT, CONFIDENCE, ROUNDS = 3, 0.8, 3

#: Lengths are summed up in portions of this many, so that long texts take time in proportion.
PORTION = 64

SPAN = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def matches(text: Column, form: str) -> Column:
    """All leftmost non-overlapping matches as structs, with up to 40 characters on either side.

    The text between matches gives their positions, in code points.
    """
    def total(lengths: Column) -> Column:
        return F.aggregate(lengths, F.lit(0), lambda a, n: a + n)

    def place(pieces: Column, values: Column, lengths: Column, starts: Column) -> Column:
        def one(i: Column) -> Column:
            at = F.floor(i / PORTION).cast("int")
            begin = F.get(starts, at) + total(F.slice(lengths, at * PORTION + 1, i % PORTION)) + F.length(F.get(pieces, i))
            return F.struct(begin.alias("start"), (begin + F.length(F.get(values, i))).alias("end"), F.get(values, i).alias("value"),
                            F.substring(F.get(pieces, i), -40, 40).alias("before"), F.substring(F.get(pieces, i + 1), 1, 40).alias("after"))

        return F.transform(F.sequence(F.lit(0), F.size(values) - 1), one).cast(SPAN)

    def placed(pieces: Column, values: Column) -> Column:
        def portions(lengths: Column) -> Column:
            sums = F.transform(F.sequence(F.lit(1), F.size(values), F.lit(PORTION)), lambda k: total(F.slice(lengths, k, F.lit(PORTION))))
            return F.aggregate(sums, F.array(F.lit(0)).cast("array<int>"), lambda a, n: F.concat(
                a, F.array(F.element_at(a, -1) + n)).cast("array<int>"))

        lengths = F.zip_with(F.slice(pieces, F.lit(1), F.size(values)), values, lambda p, v: F.length(p) + F.length(v))
        return let(lengths, lambda n: let(portions(n), lambda starts: place(pieces, values, n, starts)))

    return let(F.regexp_extract_all(text, F.lit(form), 0), lambda v: F.when(F.size(v) == 0, F.array().cast(SPAN)).otherwise(
        let(F.split(text, form), lambda p: placed(p, v))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _all_differ(parts: Column) -> Column:
    """Whether no word occurs twice, as none does in a name but in text that repeats itself."""
    return F.size(F.array_distinct(parts)) == F.size(parts)


def _valid(kind: str, match: Column) -> Column:
    """Whether a match of the form is one of the kind."""
    value = match["value"]
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        twice = lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2)
        total = F.aggregate(
            F.transform(F.split(F.reverse(_digits(value)), ""), lambda c, i: F.when(
                i % 2 == 1, twice(c.cast("int"))).otherwise(c.cast("int"))), F.lit(0), lambda a, d: a + d)
        return F.when(F.length(_digits(value)).between(16, 19), total % 10 == 0).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def may_hold(text: Column, kind: str) -> Column:
    """Whether a search for the kind, or for ``other`` identifiers, can find anything in a text."""
    return text.contains(MARKS[kind]) if kind in MARKS else text.rlike(HINTS[kind])


def with_seeds(docs: DataFrame, text: str) -> DataFrame:
    """Add one array column ``_<kind>`` of valid seeds for each kind, and ``_other`` identifiers."""
    t = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast(SPAN)
    found = {f"_{k}": F.when(may_hold(t, k), F.filter(matches(t, FORMS[k]), partial(_valid, k)))
             .otherwise(none) for k in KINDS}
    # what lies too close together to be told apart, as in a table of numbers, is no identifier
    found["_other"] = F.when(may_hold(t, "other"), F.filter(matches(t, IDENTIFIER), lambda m: (F.length(m["value"]) <= LONGEST) & (
        F.when(m["value"].rlike("[0-9]"), F.length(_digits(m["value"])) >= 6).otherwise(
            _all_differ(F.split(m["value"], " ")))))).otherwise(none)
    return docs.withColumns(found)


def _tagged(kind: str, match: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), *[match[c].alias(c) for c in ("start", "end", "value", "before", "after")])


def _instances(seeded: DataFrame) -> DataFrame:
    """One row per identifier: where it is, its kind if known, and its two patterns."""
    parts = [F.transform(F.col(f"_{k}"), partial(_tagged, k)) for k in (*KINDS, "other")]
    rows = (seeded.filter(F.size(F.concat(*parts)) > 0)
            .select("_doc", F.explode(F.concat(*parts)).alias("m")).select("_doc", "m.*"))
    shape = lambda c: F.regexp_replace(F.lower(c), "[0-9]+", "0")
    left = F.regexp_extract(shape(F.col("before")), r"(\S+\s+\S*|\S+)$", 1)
    right = F.regexp_extract(shape(F.col("after")), r"^(\S*\s*\S+)", 1)
    near = F.regexp_extract(shape(F.col("before")), r"(\S+\s*)$", 1)
    kind = F.when(F.col("kind") != "other", F.col("kind")).when(F.col("value").rlike(SECRET), "secret")
    # what has a seed's form but failed its test is known to be something else
    refuted = kind.isNull() & F.col("value").rlike("^(?:" + "|".join(FORMS.values()) + ")$") & (
        F.col("value").rlike("[^0-9\\x20-]") | (F.length(_digits(F.col("value"))) >= 16))
    # what stands before an identifier speaks only for those made of the same sorts of characters;
    # what stands on both sides speaks for all, names included
    make = F.when(F.col("value").contains("@"), "@").when(F.col("value").rlike("[A-Za-z]"), "x").otherwise("9")
    return rows.select(
        "_doc", "start", "end", F.md5("value").alias("value"), kind.alias("kind"), refuted.alias("refuted"),
        F.explode(F.array(F.concat(F.lit("L"), make, left),
                          F.concat(F.lit("B"), near, F.lit(" _ "), right))).alias("pattern"))


def sure_patterns(instances: DataFrame) -> DataFrame:
    """High-confidence (pattern, found_kind) pairs after ROUNDS of scoring the graph.

    Each edge (pattern, identifier) counts once however often it occurs, so a
    frequent pattern or identifier is summed on the map side first.
    """
    edges = saved(instances.groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "pattern-edges")
    belief = edges.withColumn("sure", F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0))
    for turn in range(ROUNDS):
        by_kind = belief.groupBy("pattern", "kind").agg(F.sum("sure").alias("sure"), F.count(F.lit(1)).alias("n"))
        scored = by_kind.groupBy("pattern").agg(
            F.max(F.struct(F.when(F.col("kind").isNotNull(), F.col("sure")).alias("s"), "kind"))["kind"].alias("found_kind"),
            F.max(F.when(F.col("kind").isNotNull(), F.col("sure"))).alias("known"),
            (F.sum("sure") / F.sum("n")).alias("score"))
        good = scored.filter((F.col("known") >= SUPPORT) & (F.col("found_kind").isNotNull()))
        if turn == ROUNDS - 1:
            return good.filter(F.col("score") >= CONFIDENCE).select("pattern", "found_kind")
        # an unknown identifier is as sure as its patterns together make it
        doubt = (belief.filter("kind IS NULL").join(good, "pattern").groupBy("value")
                 .agg(F.exp(F.sum(F.log(1.0001 - F.col("score")))).alias("doubt")))
        belief = saved(edges.join(doubt, "value", "left").select("pattern", "value", "kind", F.when(
            F.col("kind").isNotNull(), 1.0).otherwise(1 - F.least(F.lit(1.0), F.coalesce("doubt", F.lit(1.0)))).alias("sure")),
            "pattern-beliefs")
    raise ValueError("at least one round is needed")


def find_private(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add to each row's id its seeds by kind and the ``_added`` spans (kind, start, end).

    Spans that overlap a seed are not added twice.  NULL and empty texts have no
    spans, repeated rows get equal results, and an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("_doc"),
                       F.col(text_col).alias("_text"))
    seeded = saved(with_seeds(rows, "_text").drop("_text"), "private-seeds")
    found = saved(_instances(seeded.dropDuplicates(["_doc"]).filter(" OR ".join(
        f"size(_{k}) > 0" for k in (*KINDS, "other")))), "private-instances")
    in_text = Window.partitionBy("_doc")
    taken = in_text.orderBy("start", F.col("kind").isNull(), F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    # the rows after each, read backwards: frames that reach to the end are worked out anew for every row
    later = in_text.orderBy(F.desc("start"), F.col("kind").isNotNull(), "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = (found.join(sure_patterns(found), "pattern", "left")
             .groupBy("_doc", "start", "end", "refuted").agg(F.max("kind").alias("kind"), F.max("found_kind").alias("found_kind"))
             .withColumn("_until", F.max(F.when(F.col("kind").isin(*KINDS), F.col("end")))
                         .over(taken))
             .withColumn("_next", F.min(F.when(F.col("kind").isin(*KINDS), F.col("start")))
                         .over(later))
             .filter("kind IS NULL AND NOT refuted AND found_kind IS NOT NULL OR kind = 'secret'")
             .filter("(_until IS NULL OR _until <= start) AND (_next IS NULL OR _next >= end)"))
    added = fresh.groupBy("_doc").agg(F.sort_array(F.collect_set(F.struct(
        F.coalesce("kind", "found_kind").alias("kind"), "start", "end"))).alias("_added"))
    return seeded.join(added, "_doc", "left").drop("_doc", "_other")


def private_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    def listed(kind: Column, spans: Column) -> Column:
        return F.transform(spans, lambda m: F.concat_ws(":", kind, m["start"].cast("string"), m["end"].cast("string")))

    found = find_private(table(spark, tables, "documents"))
    base = F.concat(*[listed(F.lit(k), F.col(f"_{k}")) for k in KINDS])
    place = {k: i for i, k in enumerate((*KINDS, "secret"))}
    order = F.create_map(*[F.lit(x) for kv in place.items() for x in kv])

    def sortable(kind: Column, m: Column) -> Column:
        return F.struct(order[kind].alias("order"), m["start"].alias("start"), m["end"].alias("end"), kind.alias("kind"))

    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    every = F.concat(*[F.transform(F.col(f"_{k}"), partial(sortable, F.lit(k))) for k in KINDS],
                     F.transform(F.coalesce("_added", none), lambda m: sortable(m["kind"], m)))
    return found.select(
        "doc_id", *[F.size(f"_{k}").cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.transform(F.array_sort(every), lambda m: F.concat_ws(
            ":", m["kind"], m["start"].cast("string"), m["end"].cast("string"))), ",").alias("spans"))
