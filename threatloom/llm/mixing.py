"""Mixing documents to target weights by iterative proportional fitting.

Tokens are counted per cell (source, language, topic).  Raking scales the tokens
to keep in each cell until the totals by source, by language and by topic meet
their targets, never keeping more of a cell than it has.  Every document is then
kept or left out by its cell's calibrated probability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatloom.llm.common import saved, table

#: Share of all tokens to keep, and the power that flattens each margin:
#: 1 keeps the corpus as it is mixed, 0 gives every source (language, topic) the same.
KEEP, FLATTEN = 0.8, 0.7

MARGINS = ("_source", "_lang", "_topic")

# What a text is about, by the first cue found in it.
TOPIC_CUES = (
    ("contact", r"@[A-Za-z0-9-]+\.|\+[0-9]+ \("),
    ("legal", r"(?i)licen[cs]e|copyright"),
    ("technical", r"(?i)token =|[{};]|://"),
    ("tables", r" \| "),
)


def topic_of(text: Column) -> Column:
    """The topic whose cue occurs first in TOPIC_CUES, else 'general'."""
    topic = F.lit("general")
    for name, cue in reversed(TOPIC_CUES):
        topic = F.when(text.rlike(cue), name).otherwise(topic)
    return topic


def rake(cells: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep: float = KEEP,
         flatten: float = FLATTEN, cycles: int = 8) -> DataFrame:
    """Add ``probability``: the share of its tokens that each cell should keep.

    ``cells`` has the MARGINS and ``_tokens``.  ``targets`` gives the wanted
    shares of a margin's values; a margin without targets gets its own shares
    raised to ``flatten``.  Where the targets ask for more than there is, a cell
    is kept whole and the others make up for it as far as they can.
    """
    kept = F.col("_tokens") * F.lit(keep)
    everything = Window.partitionBy(F.lit(0))
    rows = cells.withColumn("_kept", kept).withColumn("_all", F.sum(kept).over(everything))
    for m in MARGINS:
        share = F.sum("_tokens").over(Window.partitionBy(m))
        if targets and m in targets:
            wanted = F.coalesce(F.create_map(*[F.lit(x) for kv in targets[m].items() for x in kv])[F.col(m)], F.lit(0.0))
            rows = rows.withColumn(f"_want{m}", wanted * F.col("_all"))
            continue
        rows = rows.withColumn("_flat", F.pow(share, F.lit(flatten)))
        # each value's weight once, however many cells it has
        once = F.sum(F.col("_flat") * F.col("_tokens") / share).over(everything)
        rows = rows.withColumn(f"_want{m}", F.col("_flat") / once * F.col("_all")).drop("_flat")
    for _ in range(cycles):
        for m in MARGINS:
            now = F.sum("_kept").over(Window.partitionBy(m))
            rows = rows.withColumn("_kept", F.least(
                F.col("_tokens").cast("double"), F.when(now > 0, F.col("_kept") * F.col(f"_want{m}") / now).otherwise(0.0)))
        rows = rows.withColumn("_kept", F.least(F.col("_tokens").cast("double"),
                                                F.col("_kept") * F.col("_all") / F.sum("_kept").over(everything)))
    return rows.select(*MARGINS, "_tokens", (F.col("_kept") / F.col("_tokens")).alias("probability"))


def with_cells(docs: DataFrame, text_col: str = "text", source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """Add each document's cell and its ``_tokens``: its words and one end mark."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumns({
        "_source": F.coalesce(F.col(source_col).cast("string"), F.lit("")),
        "_lang": F.coalesce(F.col(lang_col).cast("string"), F.lit("")), "_topic": topic_of(text),
        "_tokens": F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")).cast("long") + 1})


def calibrated(rows: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep: float = KEEP) -> DataFrame:
    """Add each row's ``probability`` to rows with cells.

    The cell table is small, so the join broadcasts it by its size; a hot cell
    of a larger table is split by the engine's skew handling.
    """
    cells = saved(rows.groupBy(*MARGINS).agg(F.sum("_tokens").alias("_tokens")), "mix-cells")
    return rows.join(saved(rake(cells, targets, keep), "mix-shares").drop("_tokens"), list(MARGINS), "left")


def drawn(probability: Column, *identity: Column, seed: int = 17) -> Column:
    """True with the given probability, by a hash of the row: the same on every run."""
    part = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11).cast("double") / float(1 << 53)
    return part < probability


def mix(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep: float = KEEP) -> DataFrame:
    """The documents drawn for the mix, with their columns unchanged.

    NULL sources and languages count as one value '', NULL text as empty.  Equal
    rows are kept or left out together.  An empty table stays empty.
    """
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"),
                      F.col("doc_id").alias("_id"), F.col("text").alias("_text"),
                      F.col("source").alias("_from"), F.col("lang").alias("_in"))
    rows = calibrated(with_cells(own, "_text", "_from", "_in"), targets, keep)
    return rows.filter(drawn(F.col("probability"), F.col("_id"), F.col("_text"))).select("_doc.*")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's cell, tokens, sampling probability and whether it was drawn."""
    docs = table(spark, tables, "documents").select("doc_id", "text", "source", "lang")
    rows = with_cells(docs).withColumn("_hash", F.xxhash64("text")).drop("text")
    return calibrated(saved(rows, "mix-tokens")).select(
        "doc_id", "source", "lang", F.col("_topic").alias("topic"), F.col("_tokens").alias("n_tokens"), "probability",
        drawn(F.col("probability"), F.col("doc_id"), F.col("_hash")).alias("kept"))
