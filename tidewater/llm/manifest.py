"""Merkle manifest of a dataset: one digest for all rows, and for every row the proof that it is among them.

Rows of a source are leaves in the order of their ids. Every run of 16 nodes has the digest of its
members as its parent, until one is left; the sources' digests form a tree in the same way.

The rank of a node, written with digits to base 16, tells its place in every run above it. Digits are
grouped away one after the other, and each grouping nests the children in their parent as structs. A
block holds BLOCK_DIGITS digits, so a nested row has 256 leaves at most, however large a source is.
The tops of blocks are the nodes of the next, 256 times smaller table. On the way back every block
meets the path above its top in the grouping that it needs anyway, and then its children, with their
siblings beside them, are exploded down to the leaves: no proof needs a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import stored
from tidewater.session import load

FANOUT = 16
BLOCK_DIGITS = 2
_PLACE_BITS = 33  # monotonically_increasing_id has the place in a partition in its lower bits.


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts one after the other."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values, each with its length before it, so that no two rows read alike; null is `-`."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                    for text in texts])


def _ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """`nodes` with rank (from 0, within its tree, in `order`) and count (nodes of the tree).

    Ranges of the whole order are sorted on their own, so a large tree is spread over many tasks.
    A node's rank is its place in its range behind the nodes of earlier ranges.
    """
    ranges = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(ranges.withColumn("_at", F.monotonically_increasing_id()), "ranges")
    placed = placed.withColumn("_range", F.shiftrightunsigned("_at", _PLACE_BITS))
    parts = placed.groupBy("tree", "_range").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("tree").alias("_tree"), F.col("_range").alias("_part"), F.sum("_n").over(whole).alias("count"),
                         (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = placed["tree"].eqNullSafe(parts["_tree"]) & (placed["_range"] == parts["_part"])
    return placed.join(parts, same).select(*nodes.columns, (F.col("_at") + F.col("_shift")).alias("rank"), "count")


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """One row per block of `nodes`: tree, rank and count (of and among the tops of blocks) and node.

    `nodes` has tree, rank, count and node, a struct with a digest. The node of a block is its top; it
    holds its children as an array, in order, and so on down to the given nodes.
    """
    block = F.floor(F.col("rank") / FANOUT**BLOCK_DIGITS)
    # One shuffle: all groupings below keep tree and block together.
    rolled = nodes.withColumn("block", block).repartition("tree", "block")
    for _ in range(BLOCK_DIGITS):
        parent = F.floor(F.col("rank") / FANOUT)
        run = F.sort_array(F.collect_list(F.struct((F.col("rank") % FANOUT).alias("digit"), "node")))
        rolled = rolled.withColumn("parent", parent).groupBy("tree", "block", "parent").agg(
            run.alias("run"), F.max("count").alias("count"))
        children = F.transform("run", lambda child: child["node"])
        # A tree that has come down to one node is finished: the node stands for itself from there on.
        top = F.when(F.col("count") > 1, digest(F.array_join(F.transform("run", lambda child: child["node"]["digest"]), "")))
        rolled = rolled.select("tree", "block", F.col("parent").alias("rank"), F.ceil(F.col("count") / FANOUT).alias("count"),
                               F.struct(F.coalesce(top, F.col("run")[0]["node"]["digest"]).alias("digest"),
                                        (F.col("count") > 1).alias("joined"), children.alias("children")).alias("node"))
    return rolled.select("tree", "rank", "count", "node")


def _unrolled(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """tree, rank, node and above of every node that was rolled up into `blocks`.

    `above` has tree, rank and above for the top of every block: a struct whose field path lists the
    steps from there to the root. The nodes' paths begin with their steps inside the block.
    """
    above_type, node_type = above.schema["above"].dataType, blocks.schema["node"].dataType
    both = blocks.select("tree", "rank", "node", F.lit(None).cast(above_type).alias("above")).union(
        above.select("tree", "rank", F.lit(None).cast(node_type), "above"))
    rows = both.groupBy("tree", "rank").agg(F.first("node", ignorenulls=True).alias("node"),
                                            F.first("above", ignorenulls=True).alias("above"))
    for _ in range(BLOCK_DIGITS):
        digests = F.transform("node.children", lambda child: child["digest"])
        step = lambda i: F.struct(F.array_join(F.slice(digests, 1, i), "").alias("before"),
                                  F.array_join(F.slice(digests, i + 2, FANOUT), "").alias("after"))
        steps = lambda i: F.when(F.col("node.joined"), F.array(step(i))).otherwise(F.array().cast("array<struct<before:string,after:string>>"))
        placed = F.transform("node.children", lambda child, i: F.struct(
            (F.col("rank") * FANOUT + i).alias("rank"), child.alias("node"), steps(i).alias("steps")))
        rows = rows.select("tree", "above", F.inline(placed)).select(
            "tree", "rank", "node", F.col("above").withField("path", F.concat("steps", "above.path")).alias("above"))
    return rows


def _tree_tops(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The last node of every tree, and the tables of blocks below it, from the leaves up."""
    levels = []
    while not levels or not nodes.where("count > 1").isEmpty():
        levels.append(stored(_rolled_up(nodes), "blocks"))
        nodes = levels[-1].select("tree", "rank", "count", F.struct("node.digest").alias("node"))
    return nodes, levels


def _down(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    for blocks in reversed(levels):
        above = _unrolled(blocks, above)
    return above


def merkle_proofs(rows: DataFrame, leaf: str = "leaf", source: str = "source", order: str = "doc_id",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """source, order, leaf, the columns of `keep`, subroot (digest of the source), root and path of every row.

    `rows` has the digest of each row in the column `leaf`. Leaves of a source ascend by `order`, nulls
    first; rows that share it by their digest. Sources ascend bytewise, null first, as a source of its
    own. path lists a step for every run between leaf and root: the digests of the siblings before
    and after, joined. `folded` leads from a leaf along it to the root. Repeated rows are leaves of
    their own. No rows give no proofs.
    """
    item = F.struct(F.col(order).alias("id"), *[F.col(name).alias(f"kept{k}") for k, name in enumerate(keep)])
    leaves = rows.select(F.col(source).alias("tree"), F.col(order).alias("id"), F.col(leaf).alias("digest"), item.alias("item"))
    # Written first: the digests of whole texts are then not computed again to find the ranges.
    ranked = _ranked(stored(leaves, "leaves"), ["id", "digest"])
    subroots, levels = _tree_tops(ranked.select("tree", "rank", "count", F.struct("digest", "item").alias("node")))

    sources = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("source"), F.col("node.digest").alias("digest"))
    ranked = _ranked(sources, ["source"])
    root, source_levels = _tree_tops(ranked.select("tree", "rank", "count", F.struct("digest", "source").alias("node")))

    path = F.array().cast("array<struct<before:string,after:string>>")
    above = root.select("tree", "rank", F.struct(F.col("node.digest").alias("root"), path.alias("path")).alias("above"))
    above = _down(source_levels, above).select(
        F.col("node.source").alias("tree"), F.lit(0).cast("bigint").alias("rank"),
        F.struct("above.root", F.col("node.digest").alias("subroot"), "above.path").alias("above"))
    return _down(levels, above).select(
        F.col("tree").alias(source), F.col("node.item.id").alias(order), F.col("node.digest").alias(leaf),
        *[F.col(f"node.item.kept{k}").alias(name) for k, name in enumerate(keep)], "above.subroot", "above.root", "above.path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that `leaf` and the siblings of `path` lead to."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def siblings_digest(path: Column) -> Column:
    """Digest of all siblings of a path, level by level, from left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))


CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf, roots and proof of every document, and whether the proof still holds.

    As a test of the proofs, the text of one document in five, chosen by a checksum of its id, is taken
    in lower case; its proof holds only if that changes nothing.
    """
    docs = load(spark, tables_dir, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    chosen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    altered = F.when(chosen, leaf_digest(*fields, F.translate("text", CAPITALS, SMALL)))
    proofs = merkle_proofs(docs.select("doc_id", "source", leaf_digest(*fields, F.col("text")).alias("leaf"),
                                       altered.alias("altered")), keep=("altered",))
    found = proofs.withColumn("folded_root", folded(F.coalesce("altered", "leaf"), F.col("path")))
    return found.select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("path")).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"), "source")
