"""Exact nearest neighbours of binary codes by multi-index hashing.

A vector becomes a code of its signs, one bit for each component. Codes are indexed by each of their
16-bit segments. If two codes of s segments differ in d bits, they differ in at most d // s bits of
some segment. So looking up all segments within radius r of the query's finds every code within
distance s * r + s - 1. The radius grows until the k-th nearest code found lies within that distance;
then none can be missing.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import stored
from tidewater.session import load

NEIGHBOURS = 10
SEGMENT_BITS = 16
#: Most queries and codes that meet in one task, on average.
QUERY_BLOCK = 100_000
INDEX_CODES = 1_000_000


def sign_codes(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """id and code of every vector: an array of 64-bit words in which bit i is set where component i is above 0.

    Missing and null components count as 0. Rows without id or vector are left out.
    """
    none = F.lit(0).cast("long")

    def word(k: Column) -> Column:
        bits = F.transform(F.slice(embedding, k * 64 + 1, F.lit(64)), lambda x, i: F.when(
            x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(none))
        return F.aggregate(bits, none, lambda a, b: a.bitwiseOR(b))

    last = F.floor((F.greatest(F.size(embedding), F.lit(1)) - 1) / 64).cast("int")
    return (vectors.where(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull())
            .select(F.col(vec_id).cast("long").alias("id"), F.transform(F.sequence(F.lit(0), last), word).alias("code")))


def _flips(radius: int) -> np.ndarray:
    """All segment values with `radius` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], np.int64)


def _code_words(codes: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row of `width` words for each code; shorter codes end in zeros."""
    codes = codes.combine_chunks()
    size = pc.list_value_length(codes).to_numpy(zero_copy_only=False)
    out = np.zeros((len(codes), width), np.uint64)
    out[np.arange(width) < size[:, None]] = codes.flatten().to_numpy().view(np.uint64)
    return out


class MultiIndex:
    """Codes, rows of 64-bit words, by each of their segments, in memory."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order, self.start = [], []
        for part in self._segments(codes).T:
            self.order.append(np.argsort(part, kind="stable"))
            self.start.append(np.concatenate([[0], np.cumsum(np.bincount(part, minlength=1 << SEGMENT_BITS))]))

    @staticmethod
    def _segments(codes: np.ndarray) -> np.ndarray:
        shifts = np.arange(0, 64, SEGMENT_BITS, dtype=np.uint64)
        return ((codes[:, :, None] >> shifts) & np.uint64((1 << SEGMENT_BITS) - 1)).reshape(len(codes), -1).astype(np.int64)

    def within_kth(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of all codes at most as far from the query as the k-th nearest one."""
        seen = np.zeros(len(self.codes), bool)
        at, far = np.zeros(0, np.int64), np.zeros(0, np.int64)
        parts = self._segments(query[None])[0].tolist()
        for radius in range(SEGMENT_BITS + 1):
            found = []
            for part, order, start in zip(parts, self.order, self.start):
                keys = _flips(radius) ^ part
                low, n = start[keys], start[keys + 1] - start[keys]
                keep = n > 0
                low, n = low[keep], n[keep]
                inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                found.append(order[np.repeat(low, n) + inside])
            new = np.unique(np.concatenate(found))
            new = new[~seen[new]]
            seen[new] = True
            at = np.concatenate([at, new])
            far = np.concatenate([far, np.bitwise_count(self.codes[new] ^ query).sum(1, dtype=np.int64)])
            covered = len(parts) * (radius + 1) - 1
            if len(far) >= k and (kth := np.partition(far, k - 1)[k - 1]) <= covered:
                return at[far <= kth], far[far <= kth]
            if len(far) == len(self.codes):
                break
        return at, far


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest ids of every query: query_id, place (from 1), id and distance in bits.

    Both frames have id and code, an array of 64-bit words; missing words count as 0. Equal distances
    go by the smaller id, and a query finds itself if it is among the codes. With fewer than k codes
    all are returned. Repeated rows count once.

    Equal codes are one entry of the index and stand for their k smallest ids, so copies neither
    crowd a bucket nor hide others. Entries are dealt into shards and queries into blocks by hash. Each
    shard meets each block in a task of its own, which indexes the shard and finds the k nearest in
    it; the best of all shards stay. There are at least as many such tasks as cores.
    """
    spark = codes.sparkSession
    smallest = Window.partitionBy("code").orderBy("id")
    # Two steps, so that a code that a large share of the rows has never meets in one task whole.
    salted = codes.distinct().withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(64)))
    first = salted.withColumn("n", F.row_number().over(Window.partitionBy("code", "salt").orderBy("id"))).where(f"n <= {k}")
    ranked = first.withColumn("n", F.row_number().over(smallest)).where(f"n <= {k}")
    entries = stored(ranked.groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids")), "codes")
    asked = stored(queries.distinct(), "queries")
    shards = max(1, -(-entries.count() // INDEX_CODES))
    blocks = max(-(-asked.count() // QUERY_BLOCK), -(-spark.sparkContext.defaultParallelism // shards))

    def answer(left: pa.Table, right: pa.Table) -> pa.Table:
        width = max([1, *(pc.max(pc.list_value_length(t["code"])).as_py() or 0 for t in (left, right))])
        rows: list[tuple[int, int, int]] = []
        if len(left) and len(right):
            index, ids = MultiIndex(_code_words(left["code"], width)), left["ids"].to_pylist()
            for query, code in zip(right["id"].to_pylist(), _code_words(right["code"], width)):
                at, far = index.within_kth(code, k)
                near = sorted((d, i) for p, d in zip(at.tolist(), far.tolist()) for i in ids[p])[:k]
                rows += [(query, i, d) for d, i in near]
        return pa.table(list(np.array(rows, np.int64).reshape(-1, 3).T), names=["query_id", "id", "distance"])

    def dealt(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("code"), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    found = dealt(entries, "shard", shards, "block", blocks).groupBy("shard", "block").cogroup(
        dealt(asked, "block", blocks, "shard", shards).groupBy("shard", "block")).applyInArrow(
        answer, "query_id bigint, id bigint, distance bigint")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return found.withColumn("place", place).where(f"place <= {k}").select("query_id", "place", "id", "distance")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings, by signs, of every embedding whose id is divisible by 100."""
    codes = sign_codes(load(spark, tables_dir, "embeddings"))
    return nearest_codes(codes, codes.where("id % 100 = 0"))
