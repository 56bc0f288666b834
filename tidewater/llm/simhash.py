"""Near-duplicate documents by SimHash fingerprints, found through shared blocks of bits.

A fingerprint has a bit for each of 64 places, set if most shingles of the text have it set in their
hash, so like texts have fingerprints that differ in few bits. If two differ in 2 bits at most and
are cut into 3 blocks, they agree on a whole block. Fingerprints are joined on each block, and only
those that meet there are compared bit by bit.

Copies and short texts crowd into the same blocks. A crowded block is cut further: what lies outside
it is again 3 blocks, one of which a close pair shares as well. At the latest when MOST_LEFT bits are
open, no more than 2**MOST_LEFT different fingerprints can meet, so every comparison is small whatever
the data, and no pair is lost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.tables import stored
from tidewater.llm.words import slices
from tidewater.session import load

SHINGLE_WORDS = 3
MOST_DIFFERING = 2
SEED = 42
MOST_LEFT = 10
PART_BYTES = 1 << 20

_SMALL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BLANK = re.compile(rb"[\t-\r ]")


def shingle_hashes(text: bytes, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """XXH64 of every shingle of a text, repeats included, a part of a long text at a time."""
    words, start, whole = [], 0, True
    while start < len(text):
        blank = _BLANK.search(text, start + PART_BYTES)
        end = blank.start() if blank else len(text)
        words = words[1 - width:] if width > 1 else []
        words += text[start:end].translate(_SMALL).split()
        if len(words) >= width:
            shingles = map(b" ".join, zip(*[words[k:] for k in range(width)]))
            yield np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, len(words) - width + 1)
            whole = False
        start = end
    if whole and words:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], np.uint64)


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """The bits that over half of a text's shingle hashes have set; 0 for a text without words."""
    total, ones = 0, np.zeros(64, np.int64)
    for hashes in shingle_hashes(text or b"", width):
        total += len(hashes)
        for part in np.array_split(hashes, len(hashes) // 65536 + 1):
            ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """doc and code (the fingerprint as a signed 64-bit integer) of every row with a doc_id."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                codes = [fingerprint(t, width) for t in part["text"].cast(pa.large_binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc"], pa.array(np.array(codes, np.uint64).view(np.int64))],
                                                 names=["doc", "code"])

    source = docs.select(F.col(doc_id).cast("bigint").alias("doc"), F.col(text).alias("text")).where("doc is not null")
    return source.mapInArrow(describe, "doc bigint, code bigint")


def finer_blocks(mask: int, most: int = MOST_DIFFERING) -> list[int]:
    """`mask` with each of most + 1 equal parts of the bits outside it."""
    left = [1 << k for k in range(64) if not mask >> k & 1]
    return [mask | sum(left[k * len(left) // (most + 1):(k + 1) * len(left) // (most + 1)]) for k in range(most + 1)]


def _signed(mask: int) -> int:
    return int(np.uint64(mask).astype(np.int64))


def close_links(codes: np.ndarray, most: int) -> np.ndarray:
    """For each code the place of the first one that it is linked with, directly or through others."""
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= most
    first = np.arange(len(codes))
    while True:
        reached = np.where(near, first[None, :], len(codes)).min(1)
        if (reached == first).all():
            return first
        first = reached


def _verified(groups: DataFrame, most: int) -> DataFrame:
    """Links (a, b) that join the members of each group whose codes differ in `most` bits at most."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, members = batch["members"].offsets.to_numpy(), batch["members"].values
            docs, codes = (members.field(name).to_numpy() for name in ("doc", "code"))
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
                first = close_links(codes[start:end].view(np.uint64), most)
                linked = np.flatnonzero(first != np.arange(end - start))
                a.append(docs[start:end][linked])
                b.append(docs[start:end][first[linked]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return groups.select("members").mapInArrow(compare, "a bigint, b bigint")


def close_codes(classes: DataFrame, most: int = MOST_DIFFERING) -> DataFrame:
    """Links (a, b) between rows of `classes` (doc, code; codes are distinct) that join all codes at most `most` bits apart."""
    links, masks = [], finer_blocks(0, most)
    waiting = classes.withColumn("mask", F.explode(F.lit([_signed(mask) for mask in masks])))
    while True:
        placed = waiting.withColumn("block", F.col("code").bitwiseAND(F.col("mask")))
        sizes = placed.groupBy("mask", "block").agg(F.count("*").alias("size")).where("size > 1")
        shared = stored(placed.join(sizes, ["mask", "block"]), "shared-blocks")
        groups = shared.where(F.col("size") <= 2**MOST_LEFT).groupBy("mask", "block").agg(
            F.collect_list(F.struct("doc", "code")).alias("members"))
        links.append(_verified(groups, most))
        crowded = shared.where(F.col("size") > 2**MOST_LEFT)
        if crowded.isEmpty():
            break
        # Every cut makes most + 1 masks of one, and a few cuts leave no more than MOST_LEFT bits.
        cuts = {mask: finer_blocks(mask, most) for mask in masks}
        table = classes.sparkSession.createDataFrame([(_signed(mask), _signed(f)) for mask in masks for f in cuts[mask]],
                                                     "mask bigint, finer bigint")
        waiting = crowded.join(F.broadcast(table), "mask").select("doc", "code", F.col("finer").alias("mask"))
        masks = sorted({f for finer in cuts.values() for f in finer})
    found = links[0]
    for more in links[1:]:
        found = found.union(more)
    return found


def simhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS,
                   most: int = MOST_DIFFERING) -> DataFrame:
    """doc_id, code and component_id of every row of `docs`; doc_id is an integer column.

    Documents are linked if their fingerprints differ in `most` bits at most. component_id is the
    smallest doc_id that links reach. A text of fewer than `width` words is one shingle. Null texts and
    texts without words have the fingerprint 0 and are linked like all others. Rows without doc_id are
    left out. Repeated rows are in the same component.
    """
    described = stored(fingerprints(docs, doc_id, text, width), "fingerprints")
    classes = stored(described.groupBy("code").agg(F.min("doc").alias("doc")), "distinct-fingerprints")
    found = connected_components(close_codes(classes, most)).toDF("doc", "reached")
    components = classes.join(found, "doc", "left").select("code", F.coalesce("reached", "doc").alias("component_id"))
    return described.join(components, "code").select(F.col("doc").alias("doc_id"), "code", "component_id")


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies that it belongs to."""
    groups = simhash_groups(load(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")
