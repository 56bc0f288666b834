"""Training sequences packed along a space-filling curve.

Each document becomes a point in a few dimensions: the mean of pseudo-random signs of its words,
which is a random projection of its hashed word vector. The points are put in the order of a
Hilbert curve, so documents that use the same words come to stand near each other. The token
stream in that order is cut into full sequences.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.tables import stored
from tidewater.llm.words import BLANKS, slices, words
from tidewater.session import load

SEQUENCE_TOKENS = 2048
END_ID = 1
DIMENSIONS = 3
DIMENSION_BITS = 16

# How the vocabulary splits a text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class ByteTokenizer:
    """Ids of a byte-level BPE tokenizer file, by a merge loop several times faster than the file's own library.

    That library takes over where the faster one gives up, as it does on huge runs of blanks.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        # Files write each byte as one visible character: itself if it prints, else the next from U+0100 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in visible}
        byte |= {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(visible)))}
        special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): k for token, k in parts["model"]["vocab"].items() if token not in special}
        self._fast = tiktoken.Encoding("documents", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._definition = definition

    def ids(self, text: str) -> list[int]:
        try:
            return self._fast.encode(text, allowed_special="all")
        except ValueError:
            return Tokenizer.from_str(self._definition).encode(text, add_special_tokens=False).ids


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of points given as rows of `bits`-bit coordinates.

    Bits are settled from the highest down: each coordinate's bit inverts or swaps the lower bits
    of the first coordinate, which turns the sub-cube so that the curve stays connected.
    """
    x = points.astype(np.uint64).T.copy()
    n, one = len(x), np.uint64(1)
    for level in range(bits - 1, 0, -1):
        top, low = np.uint64(level), np.uint64((1 << level) - 1)
        for i in range(n):
            high = (x[i] >> top) & one == one
            swapped = np.where(high, np.uint64(0), (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swapped)
            if i:
                x[i] ^= swapped
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.uint64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint64(level)) & one == one, np.uint64((1 << level) - 1), np.uint64(0))
    x ^= turn
    key = np.zeros(x.shape[1], np.uint64)
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << one) | ((x[i] >> np.uint64(level)) & one)
    return key.astype(np.int64)


def curve_positions(texts: pa.Array) -> np.ndarray:
    """Hilbert key of each text; texts without words stand in the middle of the cube."""
    hashes, offsets = words(texts, BLANKS)
    count = np.diff(offsets)
    points = np.empty((len(texts), DIMENSIONS))
    for d in range(DIMENSIONS):
        sums = np.concatenate([[0], np.cumsum((hashes >> np.uint64(d)) & np.uint64(1), dtype=np.int64)])
        points[:, d] = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(count, 1)
    points[count == 0] = 0.5
    # Shares of long texts lie close to one half, so the middle of the scale gets most of the cells.
    scaled = 0.5 + np.arctan(12 * (points - 0.5)) / np.pi
    return hilbert_keys((scaled * (2**DIMENSION_BITS - 1)).astype(np.uint64), DIMENSION_BITS)


def tokenized(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, curve (position on the curve) and ids (16-bit little-endian, closed by END_ID) of every row."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(definition.value)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [np.array([*tokenizer.ids(t.as_py() or ""), END_ID], "<u2").tobytes()
                       for t in part["text"]]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(curve_positions(part["text"])), pa.array(ids, pa.binary())],
                    names=["doc_id", "curve", "ids"])

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(encode, f"doc_id {kind}, curve bigint, ids binary")


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Cut all documents into sequences of at most `length` tokens, neighbours on the curve together.

    One row per piece: doc_id, start (tokens of the document before it), length, ids (32-bit
    little-endian), doc_tokens, sequence_id, offset (place in the sequence, gapless from 0).

    Each range of the curve is packed on its own: full sequences, and what is left at its end in
    sequences whose lengths are falling powers of two, so nothing is padded. Null and empty texts
    are a single END_ID. Repeated rows are packed as often as they occur; documents at the same
    point keep the order of their rows. A null doc_id stays null. No rows give no pieces.
    """
    # The row number spreads documents of one point over several ranges.
    table = stored(tokenized(docs, tokenizer_path, doc_id, text).withColumn("row", F.monotonically_increasing_id()),
                   "tokens")
    ordered = table.repartitionByRange("curve", "row").sortWithinPartitions("curve", "row").select("doc_id", "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        full, waiting, held = 0, [], 0

        def pieces(size: int) -> list[tuple]:
            """Take one sequence of `size` tokens off the waiting documents."""
            nonlocal full, held
            out, offset = [], 0
            while offset < size:
                doc, ids, start = waiting[0]
                taken = min(size - offset, len(ids) - start)
                out.append((doc, start, taken, ids[start:start + taken].astype("<u4").tobytes(), len(ids),
                            first + full, offset))
                offset += taken
                if start + taken == len(ids):
                    waiting.pop(0)
                else:
                    waiting[0] = (doc, ids, start + taken)
            full, held = full + 1, held - size
            return out

        def batch_of(rows: list[tuple], doc_type: pa.DataType) -> pa.RecordBatch:
            kinds = [doc_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                              names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id",
                                                     "offset"])

        rows, doc_type = [], None
        for batch in batches:
            doc_type = batch["doc_id"].type
            for doc, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                ids = np.frombuffer(ids.as_buffer(), "<u2")
                waiting.append((doc, ids, 0))
                held += len(ids)
                while held >= length:
                    rows += pieces(length)
                if len(rows) >= 2000:
                    yield batch_of(rows, doc_type)
                    rows = []
        while held:
            rows += pieces(1 << (held.bit_length() - 1))
        if rows:
            yield batch_of(rows, doc_type)

    kind = table.schema["doc_id"].dataType.simpleString()
    return ordered.mapInArrow(cut, f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, "
                                   "sequence_id bigint, offset bigint")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(load(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
