"""Verdicts on the addresses of pages against a plain loop over the rules.  All addresses are made up for the tests."""

import os
import random
import re

import pytest

from tidewater.llm.url_filter import url_verdicts
from tidewater.session import load

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
PARTS = ["http", "://", "://", "www.", "example.com", "EXAMPLE.com", "xexample.com", "a.net", "net", ".", "/", "/en/", "/es/", "/fr/x", "/En/", "?", "#", "é", "\n", " "]


def plain_rule(url):
    """Host, path and the longest rule that fits."""
    if url is None or "://" not in url:
        return "", "", None
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [rule for rule in RULES if f".{host}".endswith("." + rule.split("/", 1)[0]) and path.startswith("/" + rule.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def check(spark, tables):
    urls = {r.page_id: r.url for r in load(spark, tables, "pages").select("page_id", "url").collect()}
    found = url_verdicts(spark, tables).collect()
    assert sorted(r.page_id for r in found) == sorted(urls)
    for r in found:
        expected = plain_rule(urls[r.page_id])
        assert (r.host, r.path, r.rule) == expected, urls[r.page_id]
        assert r.verdict == RULES[r.rule] if r.rule else r.verdict in ("allow", "block")


def test_random_addresses(spark, tmp_path):
    rng = random.Random(6)
    urls = ["".join(rng.choices(PARTS, k=rng.choice([2, 5, 9]))) for _ in range(2000)]
    urls += ["http://" + "".join(rng.choices(PARTS[3:], k=4)) for _ in range(2000)] + [None, "", "http://www.example.com/en/" + "a" * 100_000]
    spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").write.parquet(str(tmp_path / "pages.parquet"))
    check(spark, str(tmp_path))


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_tables(spark, data_root, tables):
    check(spark, os.path.join(data_root, tables))
