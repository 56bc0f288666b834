"""Fill-in-middle texts against a plain version. Texts are made up for the tests."""

import hashlib
import os
import re

import numpy as np
import pytest

from tidewater.llm.fill_in_middle import RankIndex, fill_in_middle, fill_in_middle_texts, restored


def plain(doc_id, text, seed=7, percent=100, spm=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    name = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(name[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", text, None, None
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < spm:
        return len(lines), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(lines), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    texts = ["", None, "\n", "\n\n\n", "one line", "é\nü\n", "a\nb\nc", "ends <\nS>\n<", "has <P> in it\nx", "\r\n\r\n",
             "x" * 5000 + "\ny\n" + "z" * 300, "\n".join("ß" * int(k) for k in rng.integers(0, 400, 20_000)),
             *["\n".join("w" * int(k) for k in rng.integers(0, 90, 12)) for _ in range(40)]]
    return [*enumerate(texts), (None, "no\nid\n"), (4, "one line")]


@pytest.mark.parametrize("options", [{}, {"seed": 3, "percent": 40, "suffix_first_percent": 10}])
def test_output_equals_plain_version_and_restores(spark, rows, options):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id int, text string, form string, n int").repartition(2)
    made = fill_in_middle(docs, **options)
    found = made.withColumn("text", restored(made.output, made.form)).collect()
    texts = dict(rows)
    assert len(found) == len(rows)
    for r in found:
        assert r.text == (texts[r.doc_id] or "")
        expected = plain(r.doc_id, texts[r.doc_id], options.get("seed", 7), options.get("percent", 100), options.get("suffix_first_percent", 50))
        assert (r.n, r.form, r.output, r.prefix_chars, r.middle_chars) == expected
    assert fill_in_middle(docs.limit(0)).isEmpty()


def test_string_ids(spark):
    row = fill_in_middle(spark.createDataFrame([("doc-1", "a\nb\nc\n")], "name string, body string"), "name", "body").first()
    assert tuple(row) == ("doc-1", *plain("doc-1", "a\nb\nc\n"))


def test_index_is_exact_and_small():
    rng = np.random.default_rng(5)
    for lengths in (rng.integers(0, 100, 30_000), np.full(5000, 61), rng.integers(0, 2, 3000) * 50_000, np.zeros(0, int), np.zeros(9, int)):
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        index = RankIndex(offsets)
        assert (index.offsets(np.arange(len(offsets))) == offsets).all() and index.residuals.dtype == np.int8
    assert len(RankIndex(np.arange(5000) * 61).starts) == 1


def test_digests_of_documents(spark, data_root):
    tables = os.path.join(data_root, "odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.doc_id: r for r in fill_in_middle_texts(spark, tables).collect()}
    assert found.keys() == texts.keys()
    for k, r in found.items():
        n, form, output, prefix, middle = plain(k, texts[k])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output_sha256, r.restored_sha256) == (
            n, form, prefix, middle, sha(output), sha(texts[k] or ""))
