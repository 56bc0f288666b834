"""Benchmark passages in training text, found through suffix arrays of the training text.

The words of a bounded run of documents form one shard with a suffix array of its own, sorted as
deep as the longest window. Every suffix of the benchmark is then looked up by binary search: its
first words select an interval of the array, and the interval holds the places where the passage
stands. Overlapping places join into the longest verbatim matches. Suffixes of the training text
that begin with no two words that a benchmark suffix begins with can match none, and the array
leaves them out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import MARKS, mix, slices, words
from tidewater.session import load

WINDOW_WORDS = 10
BLOCK_WINDOWS = 4_000_000

_FOUND = "struct<start:bigint,end:bigint>"


def _window_blocks(benchmark: DataFrame, item_id: str, text: str, width: int,
                   most: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[str]]]:
    """The benchmark's windows in blocks of about `most`: words (one row each, 0 past a short item), item numbers
    and item names."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, offsets = words(part["text"], MARKS)
                runs = [hashes[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays([part["item"], pa.array(runs, pa.binary())], names=["item", "words"])

    source = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
    names, rows, owners, held = [], [], [], 0
    for item in source.mapInArrow(cut, "item string, words binary").toLocalIterator():
        run = np.frombuffer(item["words"], np.uint64)
        if item["item"] is None or not len(run):
            continue
        if len(run) < width:
            run = np.concatenate([run, np.zeros(width - len(run), np.uint64)])
        found = np.lib.stride_tricks.sliding_window_view(run, width)
        rows.append(found)
        owners.append(np.full(len(found), len(names), np.int32))
        names.append(item["item"])
        held += len(found)
        if held >= most:
            yield np.concatenate(rows), np.concatenate(owners), names
            names, rows, owners, held = [], [], [], 0
    if names:
        yield np.concatenate(rows), np.concatenate(owners), names


def _beginnings(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 22-bit number for each pair of first words."""
    return (mix(first + second * np.uint64(3)) >> np.uint64(42)).astype(np.int64)


def suffix_array(text: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes that start at `places`, ordered by their first `depth` words."""
    padded = np.concatenate([text, np.zeros(depth, np.uint64)])
    return places[np.lexsort([padded[places + k] for k in reversed(range(depth))])]


def intervals(text: np.ndarray, order: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last place in the suffix array of the suffixes that begin with each window."""
    padded = np.concatenate([text, np.zeros(windows.shape[1], np.uint64)])

    def bound(past: bool) -> np.ndarray:
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(order), np.int64)
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            at, before, same = order[middle], np.zeros(len(open_), bool), np.ones(len(open_), bool)
            for k in range(windows.shape[1]):
                have, want = padded[at + k], windows[open_, k]
                same_here = same & (want != 0)
                before |= same_here & (have < want)
                same &= (have == want) | (want == 0)
            right = before | same if past else before
            low[open_[right]], high[open_[~right]] = middle[right] + 1, middle[~right]
            open_ = open_[low[open_] < high[open_]]
        return low

    return bound(False), bound(True)


def _shard_matches(texts: pa.Array, block: tuple, width: int) -> tuple[np.ndarray, list[list], list[list[str]]]:
    """Words, matched stretches and names of matched items of each text."""
    windows, owners, names = block
    hashes, offsets = words(texts, MARKS)
    n, count = len(texts), np.diff(offsets)
    spans: list[list] = [[] for _ in range(n)]
    items: list[list[str]] = [[] for _ in range(n)]
    if not len(hashes):
        return count, spans, items
    # A zero stands between texts; no window holds one, so no match crosses.
    doc = np.repeat(np.arange(n), count)
    shard = np.zeros(len(hashes) + n, np.uint64)
    shard[np.arange(len(hashes)) + doc] = hashes
    begin = offsets[:-1] + np.arange(n)
    known = np.zeros(1 << 22, bool)
    known[_beginnings(windows[:, 0], windows[:, 1] if width > 1 else np.uint64(0))] = True
    after = np.append(shard[1:], np.uint64(0))
    possible = known[_beginnings(shard, after if width > 1 else np.uint64(0))]
    if width > 1 and (windows[:, 1] == 0).any():
        possible |= known[_beginnings(shard, np.zeros(1, np.uint64))]
    order = suffix_array(shard, np.flatnonzero(possible), width)
    low, high = intervals(shard, order, windows)
    hit = np.flatnonzero(high > low)
    if not len(hit):
        return count, spans, items
    size = (windows[hit] != 0).sum(1)
    edge, owned = np.zeros(len(shard) + 1, np.int64), []
    # Windows that begin alike have the same interval; their places are gone through once per item.
    for a, b, length, owner in zip(low[hit], high[hit], size, owners[hit]):
        places = order[a:b]
        np.add.at(edge, places, 1)
        np.add.at(edge, places + length, -1)
        owned.append(np.unique(np.searchsorted(begin, places, "right") - 1) * len(names) + owner)
    for pair in np.unique(np.concatenate(owned)).tolist():
        items[pair // len(names)].append(names[pair % len(names)])
    inside = np.concatenate([[0], np.cumsum(edge[:-1]) > 0, [0]]).astype(np.int8)
    turns = np.flatnonzero(np.diff(inside))
    for a, b in zip(turns[::2].tolist(), turns[1::2].tolist()):
        k = int(np.searchsorted(begin, a, "right")) - 1
        spans[k].append({"start": a - int(begin[k]), "end": b - int(begin[k])})
    return count, spans, items


def _marked(docs: DataFrame, block: Broadcast, width: int, text: str, carried: list[str]) -> DataFrame:
    """Add one block's matches to the columns _words, _spans and _items."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for part in slices(batch, text):
                count, spans, items = _shard_matches(part[text], block.value, width)
                spans = [a + b for a, b in zip(part["_spans"].to_pylist(), spans)]
                items = [a + b for a, b in zip(part["_items"].to_pylist(), items)]
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in carried), pa.array(count, pa.int64()), pa.array(spans, span),
                     pa.array(items, pa.list_(pa.string()))], names=[*carried, "_words", "_spans", "_items"])

    return docs.mapInArrow(scan, docs.schema)


def _covered(spans: Column) -> Column:
    """Positions inside at least one of the spans."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(F.array_sort(spans), start, lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["end"]))).alias("n"),
        F.greatest(a["end"], s["end"]).alias("end")), lambda a: a["n"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, text: str = "text",
                      item_id: str = "item_id", item_text: str = "text",
                      block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Every row of `docs`, with the benchmark passages that its text repeats.

    Added columns: n_words; matches, the (start, end) word ranges that repeat a benchmark passage,
    joined where they overlap; n_hit, the words inside them; items, the sorted distinct ids of the
    items they come from. A passage is `width` consecutive words of an item, or the whole of a
    shorter item. Words are compared without regard to A-Z case and punctuation.

    The benchmark is sent to the tasks in blocks of `block_windows` windows, which bounds a
    broadcast whatever its size; the texts pass once by each block. Null and empty texts have no
    words and no matches. Items without id or words are left out. Repeated rows stay, and columns
    of `docs` with the added names are replaced. Nothing is shuffled.
    """
    added = {"n_words", "matches", "n_hit", "items", "_words", "_spans", "_items"}
    carried = [c for c in docs.columns if c not in added or c == text]
    out = docs.select(*carried, F.lit(0).cast("long").alias("_words"), F.array().cast(f"array<{_FOUND}>").alias("_spans"),
                      F.array().cast("array<string>").alias("_items"))
    empty = (np.zeros((0, width), np.uint64), np.zeros(0, np.int32), [])
    blocks = _window_blocks(benchmark, item_id, item_text, width, block_windows)
    first = next(blocks, empty)
    while first is not None:
        out = _marked(out, docs.sparkSession.sparkContext.broadcast(first), width, text, carried)
        first = next(blocks, None)
    return out.select(*carried, F.col("_words").alias("n_words"), F.col("_spans").alias("matches"),
                      _covered(F.col("_spans")).alias("n_hit"),
                      F.array_sort(F.array_distinct("_items")).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that repeat no benchmark passage, with all their columns."""
    numbered = docs.toDF(*[f"c{k}" for k in range(len(docs.columns))])
    found = benchmark_matches(numbered, benchmark, text=f"c{docs.columns.index('text')}")
    return found.where("n_hit = 0").select(*numbered.columns).toDF(*docs.columns)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark text, with a digest of the items concerned."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmark_matches(docs, load(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
