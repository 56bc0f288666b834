"""Exact membership of URL keys by a cascade of Bloom filters.

A Bloom filter errs only by accepting keys that are not listed. Over a known universe of keys those
errors can be listed too, in a second filter, whose own errors go into a third, until none are left.
The first filter that rejects a key then tells exactly whether the key is listed. Looking a key up
reads a few bits that travel with the plan: no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import stored
from tidewater.session import load

HASHES = 5
BITS_PER_KEY = 10
#: Of one filter; longer lists take several.
MAX_BITS = 8 * (16 << 20)
_BLOCK_BITS = 32768

#: Host and path prefix of each rule: a page follows the longest rule that fits it.
ALLOW_RULES = ("com/", "www.example.com/en/")
BLOCK_RULES = ("example.com/en/", "net/es/", "net/fr/")
#: Words that no host name of a wanted site holds.
BLOCKED_TERMS = ("ads", "adult", "bets", "casino", "pills", "spam")


def _places(key: Column, bits: int, level: int) -> Column:
    return F.array(*[F.pmod(F.xxhash64(F.lit(level * HASHES + k), key), F.lit(bits)) for k in range(HASHES)])


def _filter_bits(keys: DataFrame, bits: int, level: int) -> bytes:
    """The Bloom filter of the column `key`: bit p stands in byte p // 8 at place p % 8."""
    place = keys.select(F.explode(_places(F.col("key"), bits, level)).alias("place"))
    blocks = place.groupBy((F.col("place") / _BLOCK_BITS).cast("int").alias("block")).agg(
        F.bitmap_construct_agg(F.pmod("place", F.lit(_BLOCK_BITS))).alias("bitmap"))
    out = bytearray(-(-bits // 8))
    for row in blocks.toLocalIterator():
        start = row["block"] * _BLOCK_BITS // 8
        out[start:start + _BLOCK_BITS // 8] = row["bitmap"][:len(out) - start]
    return bytes(out)


@dataclass
class Cascade:
    """The filters, each with its size in bits. `has` is exact for every key of the universe."""

    levels: list[tuple[bytes, int]] = field(default_factory=list)

    def passes(self, key: Column, level: int) -> Column:
        """Whether the filter of one level accepts a key."""
        data, bits = self.levels[level]

        def is_set(place: Column) -> Column:
            byte = F.ascii(F.decode(F.substring(F.lit(data), (place / 8).cast("int") + 1, F.lit(1)), "ISO-8859-1"))
            return F.getbit(byte, F.pmod(place, F.lit(8)).cast("int")) == 1

        return F.forall(_places(key, bits, level), is_set)

    def has(self, key: Column) -> Column:
        """True for listed keys: those whose first rejecting filter has an odd place. Null keys are not listed."""
        result = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            result = F.when(self.passes(key, level), result).otherwise(F.lit(level % 2 == 1))
        return F.coalesce(result & key.isNotNull(), F.lit(False))


def _half(key: Column, bit: int) -> Column:
    """One bit of a hash that no filter uses."""
    return F.getbit(F.xxhash64(F.lit(-1), key), F.lit(bit))


@dataclass
class Halves:
    """A cascade, or halves again, for the keys without and with one bit of their hash."""

    bit: int
    without: Cascade | Halves
    having: Cascade | Halves

    def has(self, key: Column) -> Column:
        """True for listed keys, each looked up in its own cascade. Null keys are not listed."""
        return F.when(_half(key, self.bit) == 1, self.having.has(key)).otherwise(self.without.has(key))


def build_cascade(listed: DataFrame, universe: DataFrame, bits_per_key: int = BITS_PER_KEY,
                  max_bits: int = MAX_BITS, bit: int = 0) -> Cascade | Halves:
    """Filters that tell exactly which keys of `universe` are in `listed`. Both have a string column `key`.

    The keys themselves never leave the executors; the driver holds about `bits_per_key` bits for
    each listed key. Where a filter would pass `max_bits`, the keys are halved by their hash, from
    `bit` on, until every part has a cascade of its own. Null keys and repeated keys count for nothing. An empty list
    gives a cascade without filters, which holds no key.
    """
    inside = stored(listed.select("key").where("key is not null").distinct(), "listed-keys")
    outside = stored(universe.select("key").where("key is not null").distinct().join(inside, "key", "left_anti"),
                     "other-keys")
    cascade = Cascade()
    encode, against = inside, outside
    while (count := encode.count()) > 0:
        level = len(cascade.levels)
        bits = max(64, bits_per_key * count)
        if bits > max_bits and count > 1:
            parts = [build_cascade(*(keys.where(_half(F.col("key"), bit) == side) for keys in (inside, outside)),
                                   bits_per_key, max_bits, bit + 1) for side in (0, 1)]
            return Halves(bit, *parts)
        cascade.levels.append((_filter_bits(encode, bits, level), bits))
        encode, against = stored(against.where(cascade.passes(F.col("key"), level)), "accepted-keys"), encode
    return cascade


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, in lower case; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_keys(host: Column) -> Column:
    """A host and all hosts above it: its endings at a dot. None for an empty host."""
    labels = F.split(host, r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    return F.when(host != "", endings).otherwise(F.array().cast("array<string>"))


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the rules that fit a page; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(set(rules), key=lambda r: (len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        below = (host == rule_host) | host.endswith("." + rule_host)
        found = F.when(below & path.startswith(slash + rest), rule).otherwise(found)
    return found


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], blocked_hosts: DataFrame,
               url: str = "url") -> DataFrame:
    """Every row of `pages` with host, path, rule and verdict (allow or block).

    A rule is a host and the start of a path, as in `example.com/en/`. It fits that host and all
    below it. The longest fitting rule decides; one that is in both lists blocks. Rules are few and
    written by hand, so they are plain conditions. A page without a rule is blocked if its host or a
    host above it is in `blocked_hosts` (column `key`), else allowed. That list may be long: it is
    held in a cascade built over all hosts of the given pages.

    A null url or one without :// has an empty host and path, no rule, and is allowed. Repeated rows
    stay. Columns of `pages` with the added names are replaced.
    """
    hosts = pages.select(url_host(F.col(url)).alias("host")).distinct()
    barred = build_cascade(blocked_hosts, hosts.select(F.explode(host_keys(F.col("host"))).alias("key")))
    by_host = F.when(F.exists(host_keys(F.col("host")), barred.has), "block").otherwise("allow")
    by_rule = F.when(F.col("rule").isin(*block), "block").otherwise("allow")
    return (pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
            .withColumn("rule", longest_rule(F.col("host"), F.col("path"), [*allow, *block]))
            .withColumn("verdict", F.when(F.col("rule").isNotNull(), by_rule).otherwise(by_host)))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the address of every page by the rules above, and by terms in host names where no rule fits."""
    pages = load(spark, tables_dir, "pages").select("page_id", "url")
    hosts = pages.select(url_host(F.col("url")).alias("key")).distinct()
    terms = F.split(F.col("key"), "[.-]")
    barred = hosts.where(F.arrays_overlap(terms, F.array(*map(F.lit, BLOCKED_TERMS))))
    return judge_urls(pages, ALLOW_RULES, BLOCK_RULES, barred).select("page_id", "host", "path", "rule", "verdict")
