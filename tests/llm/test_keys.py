"""Operators on codes, addresses, links and tool calls, against plain Python versions."""

import json
import random
from itertools import zip_longest

import pytest

from tidewater.llm import hamming_search
from tidewater.llm.components import connected_components
from tidewater.llm.hamming_search import nearest_codes, sign_codes
from tidewater.llm.tool_calls import dependency_levels, link_tool_calls
from tidewater.llm.url_filter import build_cascade, judge_urls


def test_components_of_chains_stars_and_cycles(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (7, 7), (300, None)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{k: 0 for k in range(51)}, **{k: 100 for k in range(100, 140)}, 200: 200, 201: 200, 202: 200}


@pytest.mark.parametrize("width", [1, 3])
def test_nearest_codes_equal_full_scan(spark, monkeypatch, width):
    rng = random.Random(width)
    word = lambda: rng.getrandbits(64) - 2**63
    centre = [word() for _ in range(width)]
    codes = [(k, [w ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for w in centre] if k % 3 else [word() for _ in range(width)])
             for k in range(800)] + [(1000 + k, [5]) for k in range(300)]
    frame = spark.createDataFrame(codes + codes[:5], "id bigint, code array<bigint>")
    queries = frame.where("id % 100 = 0")
    distance = lambda a, b: sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip_longest(a, b, fillvalue=0))
    expected = {(key, i + 1, *pair) for key, code in codes if key % 100 == 0
                for i, pair in enumerate(sorted((distance(code, other), k) for k, other in codes)[:7])}
    for size in (hamming_search.INDEX_CODES, 150):
        monkeypatch.setattr(hamming_search, "INDEX_CODES", size)
        found = [(r.query_id, r.place, r.distance, r.id) for r in nearest_codes(frame, queries, 7).collect()]
        assert len(found) == len(expected) and set(found) == expected
    assert nearest_codes(frame.limit(0), queries).isEmpty() and nearest_codes(frame, queries.limit(0)).isEmpty()
    assert nearest_codes(frame.where("id < 3"), queries.where("id = 0"), 7).count() == 3


def test_sign_codes(spark):
    wide = [1.0 if k % 5 == 0 else -1.0 for k in range(384)]
    rows = [(1, [1.0, -1.0, 0.5]), (2, None), (None, [1.0]), (3, []), (4, [None, 2.0]), (5, wide)]
    found = sign_codes(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()
    signs = sum(1 << k for k in range(0, 384, 5))
    assert {r.id: sum((w & (2**64 - 1)) << 64 * k for k, w in enumerate(r.code)) for r in found} == {1: 5, 3: 0, 4: 2, 5: signs}
    assert {r.id: len(r.code) for r in found} == {1: 1, 3: 1, 4: 1, 5: 6}


def test_cascade_is_exact_over_its_universe(spark):
    keys = [f"key{k}" for k in range(3000)]
    universe = spark.createDataFrame([(k,) for k in [*keys, None]], "key string")
    for listed in (keys[::3], keys, []):
        cascade = build_cascade(spark.createDataFrame([(k,) for k in listed], "key string"), universe, bits_per_key=3)
        found = {r.key for r in universe.where(cascade.has(universe["key"])).collect()}
        assert found == set(listed)


def test_long_list_takes_several_cascades(spark):
    keys = [f"key{k}" for k in range(2000)]
    universe = spark.createDataFrame([(k,) for k in [*keys, None]], "key string")
    barred = build_cascade(spark.createDataFrame([(k,) for k in keys[::2]], "key string"), universe, max_bits=6000)
    assert {r.key for r in universe.where(barred.has(universe["key"])).collect()} == set(keys[::2])


def test_url_rules(spark):
    urls = {"https://WWW.a.com/en/1?x": ("www.a.com", "/en/1", "a.com/en/", "block"), "http://b.com/en/#t": ("b.com", "/en/", "com/", "allow"),
            "http://xa.com/en/": ("xa.com", "/en/", "com/", "allow"), "http://bad.org/x": ("bad.org", "/x", None, "block"),
            "http://m.bad.org": ("m.bad.org", "", None, "block"), "no address": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "kept") for u in urls], "url string, title string")
    barred = spark.createDataFrame([("bad.org",)], "key string")
    found = judge_urls(pages, ["com/"], ["a.com/en/"], barred).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == urls


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls and results.
    def call(name, args, call_id, needs=()):
        return {"id": call_id, "name": name, "arguments": args, "needs": list(needs)}

    rows = [(1, 1, "assistant", json.dumps({"tool_calls": [call("find", {"q": "é", "n": {"b": 1, "a": 2}}, "x", ["y"]),
                                                           call("find", {"n": {}}, "y", ["gone"])]})),
            (1, 2, "tool", json.dumps({"call_id": "x", "content": "done"})), (1, 3, "tool", json.dumps({"call_id": "z", "content": "lost"})),
            (2, 1, "assistant", json.dumps({"tool_calls": [call("other", {}, "x", ["x"]), call("find", {"q": 3, "m": 1}, "w")]})),
            (2, 2, "user", None), (None, 1, "tool", "{}"), (3, None, "assistant", "not json")]
    tools = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "object", None)],
                                  "tool string, parameter string, type string, required boolean")
    found = {(r.conv_id, r.call_id): r for r in
             link_tool_calls(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"), tools).collect()}
    assert {k: (r.level, r.status, r.faults) for k, r in found.items()} == {
        (1, "x"): (1, "linked", []), (1, "y"): (0, "unanswered", ["missing q"]), (1, "z"): (None, "orphan", []),
        (2, "x"): (None, "unanswered", ["unknown tool"]), (2, "w"): (0, "unanswered", ["unknown m", "wrong type q"])}
    assert found[1, "x"].canonical == '{"arguments":{"n":{"a":2,"b":1},"q":"é"},"id":"x","name":"find","result":"done"}'


def test_level_is_the_depth_of_a_call(spark):
    # Made-up calls: a chain in the order of turns, one against it, calls with several needs, a cycle and one behind it.
    rows = [(1, f"c{k:02}", k, [f"c{k - 1:02}"]) for k in range(21)] + [(2, f"c{k:02}", k, [f"c{k + 1:02}"]) for k in range(6)]
    rows += [(3, f"c{k:02}", k, [f"c{j:02}" for j in (k - 1, k - 3)]) for k in range(9)]
    rows += [(4, "a", 1, ["b"]), (4, "b", 2, ["a"]), (4, "c", 3, ["b", "d"]), (4, "d", 4, None)]
    calls = spark.createDataFrame(rows, "conv_id bigint, call_id string, turn bigint, needs array<string>")
    found = {(r.conv_id, r.call_id): r.level for r in dependency_levels(calls).collect()}
    assert found == ({(1, f"c{k:02}"): k for k in range(21)} | {(2, f"c{k:02}"): 5 - k for k in range(6)}
                     | {(3, f"c{k:02}"): k for k in range(9)} | {(4, "a"): None, (4, "b"): None, (4, "c"): None, (4, "d"): 0})
