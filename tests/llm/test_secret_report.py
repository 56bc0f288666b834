"""The report of secrets against plain regular expressions.  All credentials are made up for the tests."""

import hashlib
import os
import random
import re

import pytest

from tidewater.llm.secrets import secret_report
from tidewater.session import load

# Keywords may have letters of either case, but only ASCII ones: a long s is no s.
PLAIN = {
    "assign": (r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}
PARTS = ["password", "PassWd", "secret", "TOKEN", "token", "api_key", "apikey", "api__key", '"', "'", " ", "  ", "\n", "\t", ":", "=", "AKIA", "akia",
         "AKIAAKIA", "ABCDEFGH1234", "x", "abc12345", "0123456789abcdef", "0123456789abcdef" * 2, "deadbeef", "é", "ſecret", "toKen", "𝒳", "İ", ".", "-", "+/"]


def plain_report(text):
    spans = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, (pattern, real)) in enumerate(PLAIN.items())
             for m in re.finditer(pattern, text or "") if real(m)]
    places = [place for _, _, place in sorted(spans)]
    counts = [sum(place.startswith(kind) for place in places) for kind in PLAIN]
    return *counts, hashlib.sha256(",".join(places).encode()).hexdigest(), places


def check(spark, tables):
    texts = {r.doc_id: r.text for r in load(spark, tables, "documents").select("doc_id", "text").collect()}
    found = secret_report(spark, tables).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for r in found:
        *expected, places = plain_report(texts[r.doc_id])
        assert [r.n_assign, r.n_access, r.n_hex, r.base_sha256] == expected, texts[r.doc_id]
        assert set(places) <= set(r.spans.split(","))


def test_random_texts(spark, tmp_path):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PARTS, k=rng.choice([3, 8, 30]))) for _ in range(4000)] + [None, "", "token=" + "a" * 300_000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    check(spark, str(tmp_path))


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_tables(spark, data_root, tables):
    check(spark, os.path.join(data_root, tables))
