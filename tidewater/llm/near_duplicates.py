"""Near-duplicate documents by SuperMinHash signatures, banding, exact confirmation and grouping.

SuperMinHash gives every shingle a permutation of the signature's slots: the shingle's rank in a
slot is its place in that permutation plus a fraction. Ranks of one shingle differ between slots,
so its signature estimates similarity with less variance than independent hashes do, and once all
slots hold small ranks the later places of the permutations need not be looked at.

Texts with equal shingle sets are one class from the start. Classes whose signatures agree on a band
share a bucket. Within buckets whole signatures are compared, which joins the classes that may be
similar into clusters, and within clusters whole shingle sets are compared, which confirms the links.
Both comparisons run in blocks and return only the links that still join something, so a large group
of near copies never turns into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.tables import stored
from tidewater.llm.words import BLANKS, mix, shingle_sets, slices, words
from tidewater.session import load

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
SLOTS = 128
BAND_SLOTS = 4
#: Signatures of a pair that is similar enough agree on fewer slots than this with a chance below 1e-8.
LEAST_AGREEING = 66
BLOCK_CLASSES = 1024

_RANK_BITS = 24


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signature of each set, one row of SLOTS 32-bit ranks; empty sets keep the largest rank."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingles = mix(np.concatenate([*sets, np.zeros(0, np.uint64)]))
    rows = np.full((len(sets), SLOTS), 2**32 - 1, np.uint32)
    flat = rows.reshape(-1)
    # The permutation of a shingle steps through the slots by an odd number from a first slot.
    first, step = shingles & np.uint64(SLOTS - 1), (shingles >> np.uint64(7)) | np.uint64(1)
    for place in range(SLOTS):
        slot = (first + step * np.uint64(place)) & np.uint64(SLOTS - 1)
        fraction = mix(shingles + np.uint64(place)) >> np.uint64(64 - _RANK_BITS)
        np.minimum.at(flat, owner * SLOTS + slot.astype(np.int64),
                      (np.uint64(place << _RANK_BITS) + fraction).astype(np.uint32))
        # A set is finished when no slot holds a rank that a later place could still beat.
        going = (rows.max(1) >= (place + 1) << _RANK_BITS)[owner]
        if not going.any():
            break
        if not going.all():
            owner, shingles, first, step = owner[going], shingles[going], first[going], step[going]
    return rows


def _described(docs: DataFrame) -> DataFrame:
    """doc, n_shingles, class_key (digest of the shingle set) and signature of every row."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(*words(part["text"], BLANKS), SHINGLE_WORDS)
                keys = [np.array([s.sum(), mix(s).sum(), len(s)], np.uint64).tobytes() for s in sets]
                marks = [row.tobytes() for row in signatures(sets)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc"], pa.array(list(map(len, sets)), pa.int64()), pa.array(keys, pa.binary()),
                     pa.array(marks, pa.binary())], names=["doc", "n_shingles", "class_key", "signature"])

    return docs.mapInArrow(describe, "doc bigint, n_shingles bigint, class_key binary, signature binary")


def _buckets(classes: DataFrame) -> DataFrame:
    """One row per class and band: doc and bucket."""

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(-1, SLOTS)
            bands = rows.reshape(len(rows), -1, BAND_SLOTS).astype(np.uint64)
            keys = np.arange(bands.shape[1], dtype=np.uint64)[None, :]
            for k in range(BAND_SLOTS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch["doc"].to_numpy(), bands.shape[1])), pa.array(keys.reshape(-1).view(np.int64))],
                names=["doc", "bucket"])

    return classes.select("doc", "signature").mapInArrow(band, "doc bigint, bucket bigint")


def _shingles(docs: DataFrame) -> DataFrame:
    """doc and its shingle set as packed 64-bit hashes."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(*words(part["text"], BLANKS), SHINGLE_WORDS)
                yield pa.RecordBatch.from_arrays([part["doc"], pa.array([s.tobytes() for s in sets], pa.binary())],
                                                 names=["doc", "marks"])

    return docs.mapInArrow(shingle, "doc bigint, marks binary")


def _agreeing(marks: list[bytes]) -> Callable[[int], np.ndarray]:
    """Which signatures may belong to a text similar to the k-th one."""
    rows = np.frombuffer(b"".join(marks), np.uint32).reshape(-1, SLOTS)
    return lambda k: (rows == rows[k]).sum(1) >= LEAST_AGREEING


def _similar(marks: list[bytes], percent: int) -> Callable[[int], np.ndarray]:
    """Which shingle sets are similar enough to the k-th one."""
    size = np.array([len(m) // 8 for m in marks])
    start = np.cumsum(size) - size
    distinct, number = np.unique(np.frombuffer(b"".join(marks), np.uint64), return_inverse=True)
    held = np.zeros(len(distinct), bool)

    def near(k: int) -> np.ndarray:
        own = number[start[k]:start[k] + size[k]]
        held[own] = True
        both = np.add.reduceat(held[number], start, dtype=np.int64)
        held[own] = False
        return 100 * both >= percent * (size + size[k] - both)

    return near


def _joining(members: DataFrame, compare: Callable[[list[bytes]], Callable[[int], np.ndarray]]) -> DataFrame:
    """Links (a, b) that join all classes of a group which `compare` finds near each other, directly or through others.

    `members` has group, doc and marks. Groups are split into blocks of about BLOCK_CLASSES, and each
    pair of blocks is one piece of work. A piece returns fewer links than it has classes.
    """
    blocks = F.ceil(F.col("size") / BLOCK_CLASSES).cast("int")
    sizes = members.groupBy("group").agg(F.count("*").alias("size")).where("size > 1").select("group", blocks.alias("blocks"))
    placed = members.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("doc"), "blocks").cast("int"))
    # Block i meets every block j: the piece of work is named by the smaller and the larger number.
    spread = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    work = spread.select("group", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                         F.col("block"), "doc", "marks")

    def join(table: pa.Table) -> pa.Table:
        doc, block = table["doc"].to_numpy(), table["block"].to_numpy()
        near = compare(table["marks"].to_pylist())
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        right = block == j
        joined = np.arange(len(doc))
        for k in np.flatnonzero(block == i).tolist():
            if (joined[right] == joined[k]).all():
                continue
            found = np.unique(joined[near(k) & right & (joined != joined[k])])
            if len(found):
                joined[np.isin(joined, found)] = joined[k]
        # Each class is linked with the smallest one that it was joined with.
        least = np.full(len(doc), np.iinfo(np.int64).max)
        np.minimum.at(least, joined, doc)
        other = doc != least[joined]
        return pa.table({"a": doc[other], "b": least[joined][other]})

    return work.groupBy("group", "i", "j").applyInArrow(join, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    percent: int = SIMILAR_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of `docs`; doc_id is an integer column.

    Two documents are linked when the sets of their five-word shingles share at least `percent` of
    their union. A text of fewer words is one shingle. component_id is the smallest doc_id that links
    reach, and the document with that id is kept. A link is confirmed on the whole sets. A similar
    pair goes unseen only if no band agrees, about 5 times in a million at 75 percent, and then only
    matters if no other document joins the two.

    Null and empty texts, and texts of white space, have no shingles and no links. Rows without
    doc_id are left out. Rows that share a doc_id are alike in component_id if their texts are.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text")).where("doc is not null")
    described = stored(_described(source), "signatures")
    classes = stored(described.where("n_shingles > 0").groupBy("class_key").agg(
        F.min("doc").alias("doc"), F.first("signature").alias("signature")), "classes")
    buckets = _buckets(classes)
    shared = buckets.groupBy("bucket").agg(F.min("doc").alias("group"), F.count("*").alias("n")).where("n > 1")
    members = stored(buckets.join(shared, "bucket").select("group", "doc").distinct(), "bucket-members")
    possible = _joining(members.join(classes.select("doc", F.col("signature").alias("marks")), "doc"), _agreeing)
    clusters = stored(connected_components(possible).toDF("doc", "group"), "clusters")

    sets = _shingles(source.join(clusters.select("doc"), "doc", "left_semi"))
    links = _joining(clusters.join(sets, "doc"), lambda marks: _similar(marks, percent))
    found = connected_components(links).toDF("doc", "reached")
    components = classes.join(found, "doc", "left").select("class_key", F.coalesce("reached", "doc").alias("component"))
    return described.join(components, "class_key", "left").select(
        F.col("doc").alias("doc_id"), "n_shingles", F.coalesce("component", "doc").alias("component_id"),
        (F.coalesce("component", "doc") == F.col("doc")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with its columns, less all but the smallest doc_id of each near-duplicate group.

    Texts without a shingle and rows without doc_id stay. Rows with equal doc_id stay or go together.
    """
    others = near_duplicates(docs, doc_id, text).where("not kept").select(F.col("doc_id").alias("_other")).distinct()
    return docs.join(others, docs[doc_id].cast("long") == others["_other"], "left_anti")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicate documents that each document belongs to, and whether it is the one to keep."""
    return near_duplicates(load(spark, tables_dir, "documents"))
