"""SimHash groups against plain Python over all pairs. Texts are made up for the tests."""

import os
import re

import numpy as np
import xxhash

from tidewater.llm import simhash
from tidewater.llm.simhash import close_codes, close_links, finer_blocks, fingerprint, simhash_duplicates, simhash_groups


def plain(text) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(codes: dict[int, int]) -> dict[int, int]:
    reached = {k: k for k in codes}

    def root(k):
        while reached[k] != k:
            k = reached[k]
        return k

    for a in codes:
        for b in codes:
            if a < b and (codes[a] ^ codes[b]).bit_count() <= 2 and root(a) != root(b):
                reached[max(root(a), root(b))] = min(root(a), root(b))
    return {k: root(k) for k in codes}


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice([f"w{k}é" for k in range(300)], n))


def test_groups_match_all_pairs(spark):
    base = prose(1, 400)
    texts = [base, base.replace("w7é", "W7é"), base + " end", "start " + base, prose(2, 50), "", None, " \n", "one", "One two", "one\ttwo",
             "a b c", "a b c a b c", prose(3, 40_000), *[base.replace(f"w{k}é ", "") for k in range(0, 60, 3)]]
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t in enumerate(texts)], "doc_id int, text string, code string, component_id int")
    codes = {k: plain(t) for k, t in enumerate(texts)}
    found = simhash_groups(docs.union(docs).repartition(3)).collect()
    assert len(found) == 2 * len(texts)
    assert {r.doc_id: r.code % 2**64 for r in found} == codes
    assert {r.doc_id: r.component_id for r in found} == components(codes)


def test_long_text_is_read_in_parts(monkeypatch):
    texts = [prose(5, 500), "x" * 900 + " y", " " * 300 + "a b" + " " * 300 + "c", "a" + " " * 400 + "b"]
    whole = [fingerprint(t.encode()) for t in texts]
    monkeypatch.setattr(simhash, "PART_BYTES", 50)
    assert [fingerprint(t.encode()) for t in texts] == whole == [plain(t) for t in texts]


def test_crowded_blocks_are_cut_until_few_can_meet(spark):
    rng = np.random.default_rng(4)
    # Codes that share most of their bits, so that all of them meet in a block.
    codes = {k: c for k, c in enumerate({int(c) << 21 | 5 for c in rng.integers(0, 2**14, 1500)} | {3, 2**63, 2**64 - 1})}
    signed = [(k, int(np.uint64(c).astype(np.int64))) for k, c in codes.items()]
    links = close_codes(spark.createDataFrame(signed, "doc bigint, code bigint")).collect()
    reached = {k: k for k in codes}

    def root(k):
        while reached[k] != k:
            k = reached[k]
        return k

    for r in links:
        a, b = sorted((root(r.a), root(r.b)))
        reached[b] = a
    assert {k: root(k) for k in codes} == components(codes)


def test_blocks_cover_all_bits_and_shrink():
    masks = finer_blocks(0)
    assert masks[0] | masks[1] | masks[2] == 2**64 - 1 and sum(m.bit_count() for m in masks) == 64
    cuts = 1
    while max(64 - m.bit_count() for m in masks) > simhash.MOST_LEFT:
        masks, cuts = [finer for m in masks for finer in finer_blocks(m)], cuts + 1
    assert cuts == 5


def test_links_lead_to_the_first_of_a_chain():
    chain = np.array([(1 << 2 * k) - 1 for k in range(8)] + [2**63 | 2**62 | 2**61], np.uint64)
    assert close_links(chain[::-1].copy(), 2).tolist() == [0, *[1] * 8]


def test_empty_table_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c")], "doc_id bigint, text string")
    assert [r.doc_id for r in simhash_groups(docs).collect()] == [1]
    assert simhash_groups(docs.limit(0)).isEmpty()


def test_fingerprints_of_documents(spark, data_root):
    tables = os.path.join(data_root, "odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    codes = {k: plain(t) for k, t in texts.items()}
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_duplicates(spark, tables).collect()}
    assert found == {k: (f"{codes[k]:016x}", c) for k, c in components(codes).items()}
