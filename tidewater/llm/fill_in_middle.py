"""Training texts for filling in a missing middle: each text is cut at two line ends and its parts are reordered.

Where the k-th line ends is read from a learned rank index. The boundaries of a batch of texts, as a
function from rank to offset, are covered by straight segments that are never off by more than ERROR
bytes; the small residuals are stored. A cut is predicted by its segment and corrected by its
residual, so it is exact, with one byte a boundary in place of eight.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import slices
from tidewater.session import load

#: Marks of the three parts: before the gap, after it, and the middle to be filled in.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
ERROR = 100
FIRST_SPAN = 64


class RankIndex:
    """Ascending offsets by rank: line segments that are off by `error` at most, and what they are off by."""

    def __init__(self, offsets: np.ndarray, error: int = ERROR):
        starts, slopes, at = [], [], 0
        while at < len(offsets):
            length, slope = self._segment(offsets, at, error)
            starts.append(at)
            slopes.append(slope)
            at += length
        self.starts, self.slopes = np.array(starts, np.int64), np.array(slopes, np.float64)
        self.firsts = offsets[self.starts]
        off = offsets - self._predicted(np.arange(len(offsets)))
        self.residuals = off.astype(np.int8 if error < 127 else np.int64)

    @staticmethod
    def _segment(offsets: np.ndarray, at: int, error: int) -> tuple[int, float]:
        """How many boundaries from `at` on one line covers, and its slope."""
        span = FIRST_SPAN
        while True:
            rise = offsets[at + 1:at + span] - offsets[at]
            run = np.arange(1, len(rise) + 1)
            # The slopes that keep all boundaries so far within the error narrow down to none.
            least = np.maximum.accumulate((rise - error) / run)
            most = np.minimum.accumulate((rise + error) / run)
            missed = np.flatnonzero(least > most)
            if not len(missed) and at + span < len(offsets):
                span *= 4
                continue
            length = int(missed[0]) if len(missed) else len(rise)
            return length + 1, float(least[length - 1] + most[length - 1]) / 2 if length else 0.0

    def _predicted(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.starts, ranks, "right") - 1
        return self.firsts[segment] + np.rint(self.slopes[segment] * (ranks - self.starts[segment])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """Exact offsets of the boundaries with these ranks."""
        return self._predicted(ranks) + self.residuals[ranks]


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each begins and the last ends."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def _characters(part: np.ndarray) -> int:
    return int(np.count_nonzero(part & 0xC0 != 0x80))


def _draws(seed: int, doc_id: object) -> tuple[int, int, int, int]:
    """Four 32-bit numbers that depend on the seed and the document alone."""
    return struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:16])


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = SEED, percent: int = 100,
                   suffix_first_percent: int = 50) -> DataFrame:
    """doc_id, n (lines), form, output, prefix_chars and middle_chars of every row of `docs`.

    A text is cut before or after any of its lines, at two places drawn from `seed` and doc_id. form is
    psm (prefix, suffix, middle), spm (suffix, prefix, middle) for `suffix_first_percent` of the texts, or
    plain: the text itself, for all but `percent` of the texts, for empty ones and for those that hold a
    mark already. Lengths are in characters, null for plain texts. Null texts count as empty. Repeated
    rows are cut alike; rows without doc_id are cut as if it were empty.
    """
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]

    def rearranged(part: pa.RecordBatch) -> pa.RecordBatch:
        data, bounds = _bytes_of(part["text"])
        boundaries = np.union1d(bounds, np.flatnonzero(data == 10) + 1)
        index, first = RankIndex(boundaries), np.searchsorted(boundaries, bounds)
        n = np.diff(first)
        draws = np.array([_draws(seed, key) for key in part["doc_id"].to_pylist()], np.int64).reshape(-1, 4)
        cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
        places = index.offsets(first[:-1, None] + cuts)
        columns: list[list] = [[], [], [], []]
        for k, (a, b) in enumerate(places.tolist()):
            start, end = int(bounds[k]), int(bounds[k + 1])
            whole = data[start:end].tobytes()
            if not whole or any(mark in whole for mark in marks) or draws[k, 2] % 100 >= percent:
                row = ("plain", whole, None, None)
            else:
                before, middle, after = whole[:a - start], whole[a - start:b - start], whole[b - start:]
                spm = draws[k, 3] % 100 < suffix_first_percent
                head = [marks[1], after, marks[0], before] if spm else [marks[0], before, marks[1], after]
                row = ("spm" if spm else "psm", b"".join([*head, marks[2], middle]), _characters(data[start:a]), _characters(data[a:b]))
            for column, value in zip(columns, row):
                column.append(value)
        form, output, prefix_chars, middle_chars = columns
        return pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(output, pa.binary()).view(pa.string()),
             pa.array(prefix_chars, pa.int64()), pa.array(middle_chars, pa.int64())],
            names=["doc_id", "n", "form", "output", "prefix_chars", "middle_chars"])

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(rearranged, slices(batch, "text"))

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(transform, f"doc_id {kind}, n bigint, form string, output string, prefix_chars bigint, middle_chars bigint")


def restored(output: Column, form: Column) -> Column:
    """The text that an output of `fill_in_middle` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form and cuts of every document, with checksums of the output and of the text that it restores to."""
    made = fill_in_middle(load(spark, tables_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
