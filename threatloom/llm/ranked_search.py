"""Ranked lexical search over all documents by K2-treaps.

Documents are dealt into ranges.  Each range keeps a grid of its terms (rows) and
documents (columns) whose filled cells hold the impact of a term in a document.  The
grid is stored as a quadtree without its empty quadrants: four bits a cell name the
quadrants that are filled, and each cell has the greatest impact below it, in one byte.

A search follows one path for each term of an item down the quadtree.  All paths of an
item halve the same range of documents at each step, and the maxima of their cells sum
up to a bound on the score of every document in it.  The ranges with the best bounds are
opened first; ranges that cannot reach the best scores found so far are left.  Scores of
single documents are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatloom.llm.common import saved, table

#: Bytes of a text as terms see them: digits, letters in lower case, and all beyond ASCII; others separate.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: A range ends at this many documents or words, so that its grid fits a task.
RANGE_DOCS, RANGE_WORDS = 2048, 2_000_000

#: Cells above single documents store their maxima in these steps, rounded up to fit a byte.
STEP = 4096

#: Items searched for at once, and best documents kept for each.
ITEMS_AT_ONCE, BEST = 500, 20

#: Ranges opened at once for an item at first, and paths followed at once at most.
FIRST_WAVE, MOST_PATHS = 32, 2_000_000

#: Groups that cut each item's candidates of many tasks down before they are ranked.
RANK_GROUPS = 256

GRID = ("docs array<bigint>, terms array<string>, term_docs array<int>, cells array<int>, filled binary, "
        "maxima binary, impacts binary")
QUADRANTS = np.array([bin(m).count("1") for m in range(16)], np.int64)


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text in order."""
    return text.translate(TERM_BYTES).split() if text else []


def _spread(x: np.ndarray) -> np.ndarray:
    """Move bit k of each number below 2**32 to bit 2k."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


def build_grid(ids: list, counts: list[Counter], all_docs: int, all_terms: int) -> dict:
    """The quadtree of one range of documents, given the terms of each and the size of the whole collection."""
    lengths = np.array([c.total() for c in counts], np.int64)
    order = np.argsort(lengths, kind="stable")  # like lengths side by side keep the maxima close
    terms = pa.array([t for i in order for t in counts[i]], pa.large_binary()).dictionary_encode()
    row, names = terms.indices.to_numpy(), terms.dictionary.to_numpy(zero_copy_only=False)
    times = np.array([n for i in order for n in counts[i].values()], np.int64)
    column = np.repeat(np.arange(len(order)), [len(counts[i]) for i in order])
    found = np.bincount(row, minlength=len(names))
    by_use = np.argsort(-found, kind="stable")
    place = np.empty_like(by_use)
    place[by_use] = np.arange(len(by_use))

    length = 100 - 25 + 25 * lengths[order][column] * all_docs // all_terms
    impact = 1_000_000_000 * times // (1000 * times + 12 * length)
    where = _spread(place[row]) << np.uint64(1) | _spread(column)
    by_place = np.argsort(where)
    where, impacts = where[by_place], impact[by_place]
    depth = max(len(names) - 1, len(ids) - 1, 1).bit_length()
    cells, filled, maxima, top = [len(where)], [], [], -(-impacts // STEP)
    for _ in range(depth):
        quadrant, where = np.uint8(1) << (where & np.uint64(3)).astype(np.uint8), where >> np.uint64(2)
        start = np.flatnonzero(np.r_[True, where[1:] != where[:-1]])
        filled.append(np.bitwise_or.reduceat(quadrant, start))
        top = np.maximum.reduceat(top, start)
        maxima.append(top.astype(np.uint8))
        where = where[start]
        cells.append(len(where))
    bits = np.concatenate(filled[::-1])
    bits = np.r_[bits, np.zeros(len(bits) % 2, np.uint8)]
    return {"docs": [ids[i] for i in order], "terms": [t.decode("utf-8", "replace") for t in names[by_use]],
            "term_docs": found[by_use], "cells": cells[::-1], "filled": (bits[::2] | bits[1::2] << 4).tobytes(),
            "maxima": np.concatenate(maxima[::-1]).tobytes(), "impacts": impacts.astype(np.int32).tobytes()}


def term_grids(docs: DataFrame) -> tuple[DataFrame, int]:
    """An index of all documents (doc_id, text), one row per range, and the number of documents with a term.

    Documents without a term are left out, as no search can find them.  Repeated rows
    are documents of their own.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [len(terms_of(t.as_py())) for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"docs": [sum(k > 0 for k in n)], "terms": [sum(n)]})

    total = rows.select("text").mapInArrow(sizes, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    all_docs, all_terms = int(total[0] or 0), int(total[1] or 0)
    schema = pa.schema([("docs", pa.list_(pa.int64())), ("terms", pa.list_(pa.string())),
                        ("term_docs", pa.list_(pa.int32())), ("cells", pa.list_(pa.int32())), ("filled", pa.binary()),
                        ("maxima", pa.binary()), ("impacts", pa.binary())])

    def grids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            grid = build_grid(ids, counts, all_docs, all_terms)
            return pa.RecordBatch.from_pydict({k: [v] for k, v in grid.items()}, schema)

        ids, counts, held = [], [], 0
        for batch in batches:
            for i, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                count = Counter(terms_of(text.as_py()))
                if count:
                    ids.append(i.as_py())
                    counts.append(count)
                    held += count.total()
                if len(ids) == RANGE_DOCS or held >= RANGE_WORDS:
                    yield packed()
                    ids, counts, held = [], [], 0
        if ids:
            yield packed()

    return saved(rows.mapInArrow(grids, GRID), "term-grids"), all_docs


class Found:
    """The best documents found so far for each of ``items`` items."""

    def __init__(self, items: int, best: int):
        self.best = best
        self.least = np.ones(items)  # scores below cannot be among the best any more
        self.item, self.score, self.doc, self.named = (np.zeros(0, t) for t in (np.int64, float, np.int64, bool))

    def add(self, item: np.ndarray, score: np.ndarray, doc: np.ndarray, named: np.ndarray) -> None:
        """Offer documents; equal scores go to the smaller id, documents without one first."""
        item, score, doc, named = (np.concatenate(p) for p in (
            (self.item, item), (self.score, score), (self.doc, doc), (self.named, named)))
        order = np.lexsort((doc, named, -score, item))
        rank = _ranks(item[order])
        last = order[rank == self.best - 1]
        self.least[item[last]] = score[last]
        kept = order[rank < self.best]
        self.item, self.score, self.doc, self.named = item[kept], score[kept], doc[kept], named[kept]


def _ranks(group: np.ndarray) -> np.ndarray:
    """Position from 0 of each element within its run of equal values."""
    start = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else np.zeros(0, np.int64)
    return np.arange(len(group)) - np.repeat(start, np.diff(np.r_[start, len(group)]))


class Frontier:
    """Ranges of documents still to open, each with the quadtree cells of its item's terms.

    ``item``, ``column`` and ``bound`` describe the ranges; ``owner`` (a range), ``cell``,
    ``row`` and ``weight`` describe the paths.
    """

    def __init__(self, level, item, column, bound, owner, cell, row, weight):
        self.level, self.item, self.column, self.bound = level, item, column, bound
        self.owner, self.cell, self.row, self.weight = owner, cell, row, weight

    def only(self, kept: np.ndarray) -> Frontier:
        """The ranges marked in ``kept``, with their paths."""
        if kept.all():
            return self
        paths = np.flatnonzero(kept[self.owner])
        return Frontier(self.level, self.item[kept], self.column[kept], self.bound[kept],
                        (np.cumsum(kept) - 1)[self.owner[paths]], self.cell[paths], self.row[paths], self.weight[paths])


def search_grid(grid: dict, items: np.ndarray, rows: np.ndarray, weights: np.ndarray, found: Found) -> None:
    """Add the best documents of a range to ``found``; item ``items[k]`` has the term of row ``rows[k]``."""
    cells = np.array(grid["cells"], np.int64)
    depth, starts = len(cells) - 1, np.r_[0, np.cumsum(cells[:-1])]
    packed = np.frombuffer(grid["filled"], np.uint8)
    filled = np.stack([packed & 15, packed >> 4], 1).ravel()[:starts[-1]]
    maxima = np.frombuffer(grid["maxima"], np.uint8)
    impacts = np.frombuffer(grid["impacts"], np.int32)
    below = np.r_[0, np.cumsum(QUADRANTS[filled])] + 1  # place of each cell's first filled quadrant
    docs = np.array([d or 0 for d in grid["docs"]], np.int64)
    named = np.array([d is not None for d in grid["docs"]])

    def opened(f: Frontier) -> Frontier:
        """Both halves of every range, as far as a term of its item is found there."""
        half = f.row >> (depth - 1 - f.level) & 1
        here = filled[f.cell]
        parts = []
        for side in (0, 1):
            quadrant = 2 * half + side
            has = np.flatnonzero(here >> quadrant & 1)
            before = here[has] & ((1 << quadrant[has]) - 1)
            parts.append((2 * f.owner[has] + side, below[f.cell[has]] + QUADRANTS[before], f.row[has], f.weight[has]))
        owner, cell, row, weight = (np.concatenate(p) for p in zip(*parts, strict=True))
        top = impacts[cell - starts[-1]] if f.level + 1 == depth else maxima[cell] * np.int64(STEP)
        bound = np.bincount(owner, weight * top, 2 * len(f.item))
        halves = np.arange(2 * len(f.item))
        return Frontier(f.level + 1, f.item[halves >> 1], 2 * f.column[halves >> 1] + (halves & 1), bound,
                        owner, cell, row, weight)

    first, owner = np.unique(items, return_inverse=True)
    nothing = np.zeros(len(first), np.int64)
    waiting = [Frontier(0, first, nothing, np.full(len(first), np.inf), owner, np.zeros(len(rows), np.int64), rows, weights)]
    wave = FIRST_WAVE
    while waiting:
        f = waiting.pop()
        f = f.only(f.bound >= found.least[f.item])
        if not len(f.item):
            continue
        if f.level == depth:
            found.add(f.item, f.bound, docs[f.column], named[f.column])
            wave *= 8
            continue
        f = opened(f)
        able = f.bound >= found.least[f.item]
        order = np.flatnonzero(able)
        order = order[np.lexsort((-f.bound[order], f.item[order]))]
        now = np.zeros(len(able), bool)
        now[order[_ranks(f.item[order]) < wave]] = True
        if len(f.owner) > MOST_PATHS:  # the first half of the ranges, the others later
            now[np.flatnonzero(now)[-(-now.sum() // 2):]] = False
        if len(order) > now.sum():
            waiting.append(f.only(able & ~now))
        waiting.append(f.only(now))


def _item_terms(items: DataFrame) -> DataFrame:
    """(item, term, times) for the terms of items (item, text)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i.as_py(), t.decode("utf-8", "replace"), n) for i, text in zip(
                batch.column("item"), batch.column("text"), strict=True) for t, n in Counter(terms_of(text.as_py())).items()]
            yield pa.RecordBatch.from_pydict(dict(zip(("item", "term", "times"), zip(*rows, strict=True), strict=True)) if rows else {
                "item": pa.array([], pa.int64()), "term": pa.array([], pa.string()), "times": pa.array([], pa.int64())})

    return items.select("item", F.col("text").cast("binary").alias("text")).mapInArrow(
        counted, "item long, term string, times long")


def _candidates(grids: DataFrame, weights: list, best: int) -> DataFrame:
    """(item, doc_id, score): the best documents of each task for items given as rows (item, term, weight)."""
    wanted: dict[str, list[tuple[int, int]]] = {}
    numbers: dict[int, int] = {}
    for r in weights:
        wanted.setdefault(r["term"], []).append((numbers.setdefault(r["item"], len(numbers)), r["weight"]))
    names = list(numbers)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, terms, uses = Found(len(names), best), pa.array(wanted, pa.string()), list(wanted.values())
        for batch in batches:
            for k in range(batch.num_rows):
                # a range has many more terms than are searched for: Arrow finds those without making objects of all
                places = pc.index_in(batch.column("terms")[k].values, terms)
                rows = np.flatnonzero(places.is_valid())
                paths = [(i, row, w) for row, n in zip(rows, places.drop_null().to_pylist(), strict=True) for i, w in uses[n]]
                grid = {c: batch.column(c)[k].as_py() for c in batch.schema.names if c != "terms"}
                if paths:
                    search_grid(grid, *np.array(paths, np.int64).T, found)
        yield pa.RecordBatch.from_pydict({
            "item": pa.array([names[i] for i in found.item], pa.int64()),
            "doc_id": pa.array(found.doc, pa.int64(), mask=~found.named), "score": found.score.astype(np.int64)})

    return grids.select("docs", "terms", "cells", "filled", "maxima", "impacts").mapInArrow(
        search, "item long, doc_id long, score long")


def search(grids: DataFrame, all_docs: int, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents of an index for each of ``items`` (item_id, text), as (item_id, rank, doc_id, score).

    Items are searched in blocks of about ITEMS_AT_ONCE.  A repeated item counts once.
    Items without text or without a term found anywhere give no rows.  Equal scores rank
    by ascending ``doc_id``, NULL first.
    """
    items = saved(items.select("item_id", "text").distinct().withColumn("item", F.monotonically_increasing_id()), "items")
    terms = saved(_item_terms(items), "item-terms")
    used = (grids.select(F.explode(F.arrays_zip("terms", "term_docs")).alias("t")).select("t.terms", "t.term_docs")
            .join(terms.select(F.col("term").alias("terms")).distinct(), "terms", "left_semi")
            .groupBy(F.col("terms").alias("term")).agg(F.sum("term_docs").alias("docs")))
    rarity = F.floor(1000 * F.log(F.lit(2.0 * all_docs + 2) / (2 * F.col("docs") + 1)))
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    weights = saved(terms.join(used, "term").select(
        "item", "term", (rarity * F.col("times")).alias("weight"), F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block"))
        .filter("weight > 0"), "item-weights")
    found = reduce(DataFrame.union, [
        saved(_candidates(grids, weights.filter(F.col("block") == b).collect(), best).withColumn(
            "_group", F.spark_partition_id() % RANK_GROUPS), "found-documents") for b in range(blocks)])

    def first(rows: DataFrame, *groups: str) -> DataFrame:
        by_score = Window.partitionBy(*groups).orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
        return rows.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= best)

    return first(first(found, "item", "_group"), "item").join(items, "item").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    grids, all_docs = term_grids(table(spark, tables, "documents"))
    return search(grids, all_docs, table(spark, tables, "benchmark"))
