"""Runs of lines that repeat earlier text, found with a suffix array over line ids.

All texts together form one long sequence of line ids. Its suffixes are ranked by prefix doubling:
from the ranks of all suffixes by their first h lines follow those by their first 2h, as the rank of
a suffix and of the one h lines later, sorted as a pair. A line that occurs once ends every run, so
only repeated lines take part.

Suffixes whose common prefix reaches a length form an interval of the suffix array. The length
that matters is the fewest lines that hold enough words to count as a passage. The intervals at that
length cover exactly the repeated runs of at least so many words, however long these are, and
since every line has a word, the ranks need no more rounds than the logarithm of that number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import stored
from tidewater.llm.words import lines, slices
from tidewater.session import load

RUN_WORDS = 50


def text_lines(docs: DataFrame) -> DataFrame:
    """doc and copy (the row's identity), line, place, id and n_words of every line with a word."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = lines(part["text"])
                row = pa.array(found.pop("text"))
                yield pa.RecordBatch.from_arrays(
                    [pc.take(part["doc"], row), pc.take(part["copy"], row), *map(pa.array, found.values())],
                    names=["doc", "copy", *found])

    return docs.select("doc", "copy", "text").mapInArrow(
        split, "doc bigint, copy bigint, line bigint, place bigint, id bigint, n_words bigint")


def dense_ranks(keys: DataFrame) -> DataFrame:
    """The distinct rows of `keys` with their place `rank` in sorted order, from 0.

    The rows are sorted in ranges; only the number of rows in each range meets in one place.
    """
    columns = keys.columns
    ranges = stored(keys.distinct().repartitionByRange(*columns).withColumn("range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").agg(F.count("*").alias("n")).select(
        "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(*columns)) - 1
    return ranges.withColumn("within", within).join(starts, "range").select(
        *columns, (F.col("before") + F.col("within")).alias("rank"))


def _double(ranks: DataFrame, reach: int) -> DataFrame:
    """Ranks by the first 2 * reach lines from the ranks by the first `reach`; suffixes that end before drop out."""
    later = ranks.select("doc", "copy", (F.col("place") - reach).alias("place"), F.col("rank").alias("second"))
    pairs = ranks.withColumnRenamed("rank", "first").join(later, ["doc", "copy", "place"])
    named = dense_ranks(pairs.select("first", "second"))
    return stored(pairs.join(named, ["first", "second"]).select("doc", "copy", "place", "rank"), "ranks")


def _passages(repeated: DataFrame, run_words: int) -> DataFrame:
    """The shortest passages of `run_words` words that start at each line, and those that end at each line.

    `repeated` has doc, copy, place and n_words of repeated lines. A passage lies within one document
    and skips no place. Columns of the result: doc, copy, place, size (lines).
    """
    grouped = repeated.groupBy("doc", "copy").agg(F.array_sort(F.collect_list(F.struct("place", "n_words"))).alias("lines"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["lines"].flatten()
            place, n_words = (values.field(c).to_numpy() for c in ("place", "n_words"))
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["lines"]).to_numpy())
            stretch = np.cumsum((np.diff(place, prepend=-2) != 1) | (np.diff(row, prepend=-1) != 0))
            upto = np.cumsum(n_words)
            before = upto - n_words
            here = np.arange(len(place))
            end = np.searchsorted(upto, before + run_words)
            start = np.searchsorted(before, upto - run_words, "right") - 1
            forward = here[(end < len(place)) & (stretch[np.minimum(end, len(place) - 1)] == stretch)]
            backward = here[(start >= 0) & (stretch[start] == stretch)]
            both = np.unique(np.stack([np.concatenate([forward, start[backward]]),
                                       np.concatenate([end[forward], backward])]), axis=1)
            rows = pa.array(row[both[0]])
            yield pa.RecordBatch.from_arrays(
                [pc.take(batch["doc"], rows), pc.take(batch["copy"], rows), pa.array(place[both[0]]),
                 pa.array(both[1] - both[0] + 1)], names=["doc", "copy", "place", "size"])

    return grouped.mapInArrow(cut, "doc bigint, copy bigint, place bigint, size bigint")


def repeated_lines(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """(doc, copy, line) of every line inside a later copy of a run of `run_words` words or more.

    `docs` has text and the integers doc and copy, which together name a row and order the texts.
    The first copy of a run stays. Lines are equal if they have the same words, without regard to
    A-Z case; lines without a word neither match nor break a run.
    """
    found = stored(text_lines(docs), "lines")
    common = found.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id")
    repeated = stored(found.join(common, "id").dropDuplicates(["doc", "copy", "place"]), "repeated-lines")

    passages = stored(_passages(repeated, run_words), "passages")
    longest = passages.agg(F.max("size")).first()[0] or 0
    ranks = repeated.join(dense_ranks(repeated.select("id")), "id").select("doc", "copy", "place", "rank")
    reach, same = 1, None
    while reach <= longest:
        # A passage of reach to 2 * reach - 1 lines is told by the ranks at its start and `reach` lines before its end.
        now = passages.where(F.col("size").between(reach, 2 * reach - 1))
        ends = ranks.select("doc", "copy", F.col("place").alias("tail"), F.col("rank").alias("second"))
        told = (now.withColumn("tail", F.col("place") + F.col("size") - reach)
                .join(ranks.withColumnRenamed("rank", "first"), ["doc", "copy", "place"])
                .join(ends, ["doc", "copy", "tail"]).select("doc", "copy", "place", "size", "first", "second"))
        told = stored(told, "told-passages")
        same = told if same is None else same.union(told)
        reach *= 2
        if reach <= longest:
            ranks = _double(ranks, reach // 2)
    if same is None:
        return repeated.select("doc", "copy", "line").limit(0)

    key = ["size", "first", "second"]
    earliest = same.groupBy(*key).agg(F.min(F.struct("doc", "copy", "place")).alias("origin"), F.count("*").alias("n"))
    later = same.join(earliest.where("n > 1"), key)
    # A run that repeats within itself keeps its first passage whole.
    apart = ((F.col("doc") != F.col("origin.doc")) | (F.col("copy") != F.col("origin.copy"))
             | (F.col("place") >= F.col("origin.place") + F.col("size")))
    places = later.where(apart).select("doc", "copy", F.explode(
        F.sequence("place", F.col("place") + F.col("size") - 1)).alias("place")).distinct()
    return repeated.join(places, ["doc", "copy", "place"]).select("doc", "copy", "line")


def drop_repeated_lines(docs: DataFrame, run_words: int = RUN_WORDS, doc_id: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """`docs` with its columns, less the lines that repeat a run of earlier text.

    Texts are ordered by doc_id. A document that loses all its lines that hold a word is dropped;
    documents that never had one stay as they are, as do those that lose nothing. Rows with equal
    doc_id and text are one document twice: both keep what a single one would. A null doc_id comes
    before all others. A text that loses lines is joined again from those that are left.
    """
    named = docs.toDF(*[f"c{k}" for k in range(len(docs.columns))])
    id_at, text_at = (f"c{docs.columns.index(c)}" for c in (doc_id, text))
    doc = F.coalesce(F.col(id_at).cast("long"), F.lit(-2**63))
    copy = F.coalesce(F.xxhash64(text_at), F.lit(0))
    keyed = named.withColumns({"doc": doc, "copy": copy})
    gone = repeated_lines(keyed.select("doc", "copy", F.col(text_at).alias("text")), run_words)
    cuts = stored(gone.groupBy("doc", "copy").agg(F.collect_set("line").alias("gone")), "cut-lines")
    left = F.array_join(F.filter(F.split(text_at, "\n"), lambda line, k: ~F.array_contains("gone", k)), "\n")
    cut = keyed.join(cuts.hint("merge"), ["doc", "copy"], "left").withColumn(
        text_at, F.when(F.col("gone").isNull(), F.col(text_at)).otherwise(left))
    kept = cut.where(F.col("gone").isNull() | F.col(text_at).rlike(r"\S"))
    return kept.select(*named.columns).toDF(*docs.columns)


def line_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that repeat a passage of 50 words or more from an earlier one."""
    return drop_repeated_lines(load(spark, tables_dir, "documents"))
