"""Benchmark decontamination tolerant of edits.

The CGK random walk turns a sequence of words into a longer one such that two
sequences a few edits apart differ in few places.  Random places of the walks then
serve as keys of a locality-sensitive hash: a window of a document that shares a
key with a benchmark item is a candidate, and an exact edit distance decides.

Windows are as long as the items.  A window within the allowed edits of an item
has at most that many words foreign to it, so windows with more foreign words
than any item of that length allows are never walked.  That test loses nothing.

Items are read in blocks of bounded size, each compared with all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatloom.llm.common import saved, table, word_digests

#: Words of an item that may be changed, added or missing, in percent.
EDITS = 20

#: Random walks, keys drawn from each walk, and places of the walk in a key.  Windows
#: with the most edits allowed are found with a probability of about 0.95, fewer
#: edits more surely.
WALKS, KEYS, PLACES = 2, 24, 3

#: Items in one block, and items of equal length that are looked for together.
BLOCK_ITEMS, GROUP_ITEMS = 5_000, 8

#: Items of fewer words than this are too common to be evidence.
MIN_ITEM_WORDS = 5


def allowed(words: int) -> int:
    return words * EDITS // 100


def best_match(item: list[int], window: list[int]) -> tuple[int, int]:
    """Fewest edits that turn the item into some run of the window's words, and where that run ends.

    The columns of the dynamic programme are kept as bits of two integers.
    """
    n = len(item)
    places: dict[int, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    full, top = (1 << n) - 1, 1 << (n - 1)
    up, down, edits, best = full, 0, n, (n, 0)
    for at, w in enumerate(window):
        eq = places.get(w, 0)
        x = eq | down
        d = ((((eq & up) + up) ^ up) | x) & full
        plus, minus = (down | ~(d | up)) & full, up & d
        edits += bool(plus & top) - bool(minus & top)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = (minus | ~(d | plus)) & full, plus & d
        if edits < best[0]:
            best = (edits, at + 1)
    return best


class ItemGroup:
    """A few items of one length, ready to be looked for."""

    def __init__(self, members: list[tuple[int, np.ndarray]], vocabulary: np.ndarray):
        self.members, self.length = members, len(members[0][1])
        self.edits = allowed(self.length)
        own = np.unique(np.concatenate([m for _, m in members]))
        # the group's own words count from 1; all others are 0, the filler comes last
        self.own = np.zeros(len(vocabulary) + 1, np.int16 if len(own) < 30_000 else np.int32)
        self.own[np.searchsorted(vocabulary, own) + 1] = np.arange(1, len(own) + 1)
        rng = np.random.default_rng(self.length)
        steps = 3 * self.length // 2
        self.moves = rng.integers(0, 2, (WALKS, steps, len(own) + 2), dtype=np.uint8)
        self.places = np.sort(rng.integers(0, steps, (WALKS, KEYS, PLACES)), axis=2)
        text = np.concatenate([np.searchsorted(own, m) + 1 for _, m in members])
        starts = np.arange(len(members)) * self.length
        self.keys = self.walk_keys(text, starts, starts + self.length)

    def walk_keys(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Keys (walk, key, window) of windows; past the end a walk reads one filler word."""
        filler, out = self.moves.shape[2] - 1, np.zeros((WALKS, KEYS, len(starts)), np.int64)
        for k in range(WALKS):
            at, seen = starts.copy(), []
            for step in range(self.moves.shape[1]):
                word = np.where(at < ends, codes[np.minimum(at, len(codes) - 1)], filler)
                seen.append(word)
                at = at + self.moves[k, step][word]
            walked = np.stack(seen)
            for j, places in enumerate(self.places[k]):
                for p in places:
                    out[k, j] = out[k, j] * (filler + 1) + walked[p]
        return out

    def candidates(self, codes: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Per item, starts of the windows that share a key with it; ``ends`` closes each document."""
        width = self.length - self.edits
        if len(codes) < width:
            return
        codes = self.own[codes]
        foreign = np.zeros(len(codes) + 1, np.int32)
        np.cumsum(codes == 0, out=foreign[1:])
        starts = np.flatnonzero(foreign[width:] - foreign[:-width] <= self.edits)
        close = ends[np.searchsorted(ends, starts, "right")]
        fits = starts + width <= close
        starts, close = starts[fits], close[fits]
        for lo in range(0, len(starts), 50_000):
            some = starts[lo:lo + 50_000]
            keys = self.walk_keys(codes, some, np.minimum(some + self.length, close[lo:lo + 50_000]))
            for i in range(len(self.members)):
                hit = (keys == self.keys[:, :, i:i + 1]).any(axis=(0, 1))
                if hit.any():
                    yield i, some[hit]


def _search(items: list[tuple[int, list[int]]]):
    """A mapInArrow function: rows (doc, item_id, n_edits, first_word) of all matches."""
    vocabulary = np.unique(np.concatenate([np.array(w, np.int64) for _, w in items]))
    by_length: dict[int, list] = {}
    for i, w in items:
        by_length.setdefault(len(w), []).append((i, np.array(w, np.int64)))
    parts = [same[k:k + GROUP_ITEMS] for same in by_length.values() for k in range(0, len(same), GROUP_ITEMS)]
    schema = pa.schema([("_row", pa.int64()), ("item_id", pa.int64()), ("n_edits", pa.int64()), ("first_word", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = [ItemGroup(p, vocabulary) for p in parts]
        for batch in batches:
            lists = batch.column("words")
            values = lists.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            at = np.minimum(np.searchsorted(vocabulary, values), len(vocabulary) - 1)
            codes = np.where(vocabulary[at] == values, at + 1, 0)
            ids, best = batch.column("_row").to_pylist(), {}
            for g in groups:
                for i, starts in g.candidates(codes, ends):
                    item_id, item = g.members[i]
                    covered = -1
                    for s in starts.tolist():
                        if s < covered:
                            continue
                        doc = int(np.searchsorted(ends, s, "right"))
                        first = max(s - g.edits, int(ends[doc - 1]) if doc else 0)
                        last = min(s + g.length + 2 * g.edits, int(ends[doc]))
                        n, end = best_match(item.tolist(), values[first:last].tolist())
                        if n <= g.edits:
                            covered = first + end
                            begin = max(0, covered - g.length - (int(ends[doc - 1]) if doc else 0))
                            best[doc, item_id] = min(best.get((doc, item_id), (n, begin)), (n, begin))
            rows = [(ids[d], i, n, b) for (d, i), (n, b) in sorted(best.items())]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(4)], schema=schema)
    return run


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Rows (doc_id, item_id, n_edits, first_word): benchmark items found in documents.

    Case is ignored; words are otherwise compared whole.  NULL or empty texts and
    items of fewer than MIN_ITEM_WORDS words match nothing; equal items are each
    reported; a document that repeats an item is reported once with the fewest
    edits.  Empty tables give no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("_row"), word_digests(F.col(text_col)).alias("words"))
    wanted = saved(items.select(F.col(item_id).cast("long").alias("i"), word_digests(F.col(item_text)).alias("w"))
                   .filter(F.size("w") >= MIN_ITEM_WORDS).orderBy("i", "w"), "benchmark-items")
    block: list = []
    found = spark.createDataFrame([], "_row long, item_id long, n_edits long, first_word long")

    def search(part: list) -> DataFrame:
        return rows.mapInArrow(_search(part), "_row long, item_id long, n_edits long, first_word long")

    for r in wanted.toLocalIterator():
        block.append((r["i"], list(r["w"])))
        if len(block) == BLOCK_ITEMS:
            found, block = found.union(saved(search(block), "leaks")), []
    if block:
        found = found.union(search(block))
    return found.withColumnRenamed("_row", "doc_id")


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, with their columns unchanged.

    Documents are told apart by id and text, so rows that repeat an id are judged
    each by its own text.
    """
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), F.col("text").alias("_text"),
                      F.xxhash64("doc_id", "text").alias("_key"))
    leaks = find_leaks(own.select("_key", "_text"), items, "_key", "_text").select(F.col("doc_id").alias("_key")).distinct()
    return own.join(leaks, "_key", "left_anti").select("_doc.*")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in a document, with its edits and place."""
    return find_leaks(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
