"""Secrets in document texts: keyword automaton first, anchored patterns at its hits, then checksums.

One Aho-Corasick pass over a text finds the few places where a credential can begin. A pattern
is tried only there. Tokens that carry a checksum of themselves count only if it is right. Long
hexadecimal keys have no keyword, so their runs are looked for directly.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import load

BASE_KINDS = ("assign", "access", "hex")
CHECKED_KINDS = ("github", "npm")

_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
# Token prefixes whose last six characters are the CRC-32 of the thirty before them, in base 62.
_CHECKED_PREFIXES = {"ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github",
                     "npm_": "npm"}
_CHECKED = re.compile(r"[A-Za-z]{3}_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

_SPAN = "struct<kind:string,start:bigint,end:bigint>"


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in _ASSIGN_WORDS:
        found.add_word(word, ("assign", len(word)))
    found.add_word("akia", ("access", 4))
    for prefix, kind in _CHECKED_PREFIXES.items():
        found.add_word(prefix, (kind, len(prefix)))
    found.make_automaton()
    return found


def checksum62(body: str) -> str:
    """CRC-32 of a token's body as six base-62 digits."""
    value, digits = zlib.crc32(body.encode("ascii")), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


def secret_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, in code points, ordered by start and then by kind.

    Matches of one kind do not overlap: the leftmost counts, and a match too short to be a
    secret still uses up its characters.
    """
    # Folding bytes changes A-Z alone and so moves no position.
    folded = text.lower() if text.isascii() else text.encode("utf-8", "surrogatepass").lower().decode(
        "utf-8", "surrogatepass")
    spans, free = [], {}
    for last, (kind, width) in automaton.iter(folded):
        start = last - width + 1
        if start < free.get(kind, 0):
            continue
        pattern = _ASSIGN if kind == "assign" else _ACCESS if kind == "access" else _CHECKED
        match = pattern.match(text, start)
        if not match:
            continue
        if kind == "assign":
            real = len(match[1]) >= 8
        elif kind == "access":
            real = match.end() - start >= 16
        else:
            real = text[start:start + width] in _CHECKED_PREFIXES and checksum62(match[1]) == match[2]
            if not real:
                continue
        free[kind] = match.end()
        if real:
            spans.append((kind, start, match.end()))
    spans += [("hex", match.start(), match.end()) for match in _HEX.finditer(text)]
    order = {kind: k for k, kind in enumerate(BASE_KINDS + CHECKED_KINDS)}
    return sorted(spans, key=lambda span: (span[1], order[span[0]]))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of `docs` with its other columns and `secrets`, an array of (kind, start, end).

    Texts are scanned whole. Null and empty texts have an empty array. Repeated rows stay. A
    column of `docs` already named `secrets` is replaced. Nothing is shuffled.
    """
    kept = docs.drop(*{"secrets", text} - {text})
    carried = [c for c in kept.columns if c != text]
    out = kept.select(*carried, F.lit(None).cast(f"array<{_SPAN}>").alias("secrets")).schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(value.as_py() or "", automaton)]
                     for value in batch[text]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in carried), pa.array(found, kind)],
                                             names=[*carried, "secrets"])

    return kept.mapInArrow(scan, out)


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of secrets of each base kind per document, a digest of their places, and all places.

    A place reads kind:start:end. `base_sha256` covers the base kinds; `spans` also lists tokens
    confirmed by their checksum.
    """
    found = find_secrets(load(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(places(base), 256).alias("base_sha256"),
                        places(F.col("secrets")).alias("spans"))
