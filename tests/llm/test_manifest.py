"""Merkle manifest against a plain recursive version. Rows are made up for the tests."""

import hashlib
import os
import zlib
from collections import defaultdict

import pytest

from tidewater.llm.manifest import dataset_manifest, folded, leaf_digest, merkle_proofs, siblings_digest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and, for every node, the siblings before and after on the way to it."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            run = nodes[place // 16 * 16:place // 16 * 16 + 16]
            paths[k].append(("".join(run[:place % 16]), "".join(run[place % 16 + 1:])))
        nodes, at = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)], [place // 16 for place in at]
    return nodes[0], paths


def manifest_of(rows):
    """(source, doc_id, leaf) -> (subroot, root, path) of rows (doc_id, source, leaf)."""
    sources = defaultdict(list)
    for doc, source, leaf in rows:
        sources[source].append((doc is not None, doc or 0, leaf, doc))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: tree([leaf for *_, leaf, _ in sorted(sources[s], key=lambda x: x[:3])]) for s in names}
    root, above = tree([tops[s][0] for s in names])
    out = defaultdict(list)
    for s, rest in zip(names, above):
        for (_, _, leaf, doc), path in zip(sorted(sources[s], key=lambda x: x[:3]), tops[s][1]):
            out[s, doc, leaf].append((tops[s][0], root, path + rest))
    return out


def check(frame, rows):
    found = defaultdict(list)
    for r in frame.collect():
        found[r.source, r.doc_id, r.leaf].append((r.subroot, r.root, [tuple(step) for step in r.path]))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in manifest_of(rows).items()}


@pytest.mark.parametrize("sizes", [[1], [2, 1], [16, 17, 1], [300, 5, 256, 257] + [1] * 20])
def test_proofs_equal_a_recursive_tree(spark, sizes):
    names = [None, "", "é", "Z", "a", *[f"s{k}" for k in range(30)]]
    rows = [(7 * k % 1009, names[s], sha(f"{s} {k}")) for s, n in enumerate(sizes) for k in range(n)]
    check(merkle_proofs(spark.createDataFrame(rows, "doc_id bigint, source string, leaf string").repartition(3)), rows)


def test_odd_rows(spark):
    rows = [(None, None, sha("x")), (None, "a", sha("y")), (3, "a", sha("z")), (3, "a", sha("z")), (3, "a", sha("b")), (-1, "a", sha("c"))]
    frame = spark.createDataFrame([(*r, "kept", 1) for r in rows],
                                  "doc_id bigint, source string, leaf string, path string, rank int")
    check(merkle_proofs(frame), rows)
    carried = merkle_proofs(frame.withColumnRenamed("path", "tree"), keep=("tree", "rank"))
    assert {(r.tree, r["rank"]) for r in carried.collect()} == {("kept", 1)}
    assert merkle_proofs(frame.limit(0)).isEmpty()


def test_leaves_tell_null_from_text_and_where_values_end(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("é", ""), ("", None), ("x" * 3_000_000, "y")]
    frame = spark.createDataFrame(rows, "a string, b string")
    found = [r[0] for r in frame.select(leaf_digest(frame.a, frame.b)).collect()]
    assert found == [leaf_of(*r) for r in rows] and len(set(found)) == len(rows)


def test_manifest_of_documents(spark, data_root):
    tables = os.path.join(data_root, "odd")
    docs = {r.doc_id: r for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    leaves = {k: leaf_of(k, r.source, r.lang, r.n_chars, r.text) for k, r in docs.items()}
    expected = manifest_of([(k, r.source, leaves[k]) for k, r in docs.items()])
    found = {r.doc_id: r for r in dataset_manifest(spark, tables).collect()}
    assert found.keys() == docs.keys()
    for k, r in found.items():
        (subroot, root, path), = expected[docs[k].source, k, leaves[k]]
        text = docs[k].text
        if text is not None and zlib.crc32(str(k).encode()) % 5 == 0:
            text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        node = leaf_of(k, docs[k].source, docs[k].lang, docs[k].n_chars, text)
        for before, after in path:
            node = sha(before + node + after)
        assert (r.leaf, r.subroot, r.root, r.folded_root, r.verified) == (leaves[k], subroot, root, node, node == root)
        assert r.proof_sha256 == sha("".join(a + b for a, b in path))
    assert {r.verified for r in found.values()} == {True, False}


def test_path_leads_to_the_root(spark):
    rows = [(k, "s", sha(str(k))) for k in range(40)]
    proofs = merkle_proofs(spark.createDataFrame(rows, "doc_id bigint, source string, leaf string"))
    assert proofs.where(folded(proofs.leaf, proofs.path) != proofs.root).isEmpty()
    assert proofs.select(siblings_digest(proofs.path)).distinct().count() == 40
