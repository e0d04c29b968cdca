"""URL rules applied through Bloom filter cascades, without joining pages to rules.

A Bloom filter of the listed keys also passes some others. All keys that the
pages can ask for are known, so those false positives are found beforehand and
put into a second filter, the listed keys that this one passes by mistake into
a third, and so on until a filter makes no mistakes. Asking the levels in turn
is then exact for every page, and the filters are a few bits per listed key.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.sources.tables import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class BloomFilter:
    """Bits of a filter; a key sets one bit for each of ``hashes`` seeds."""

    data: bytes
    bits: int
    level: int
    hashes: int

    def passes(self, key: Column) -> Column:
        def is_set(position: Column) -> Column:
            byte = F.substring(F.lit(self.data), (position / 8).cast("int") + 1, F.lit(1))
            return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")) == 1

        return F.forall(F.array(*_positions(key, self.bits, self.level, self.hashes)), is_set)


def _positions(key: Column, bits: int, level: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level), F.lit(i), key), F.lit(bits)) for i in range(hashes)]


def bloom_filter(keys: DataFrame, level: int, bits_per_key: int = 10, hashes: int = 5) -> BloomFilter | None:
    """Filter of the column ``key``, or None for an empty table.

    It comes to the driver at ``bits_per_key`` bits for each key: about 125 MB
    for a hundred million listed keys.
    """
    count = keys.count()
    if not count:
        return None
    bits = max(64, 8 * -(-count * bits_per_key // 8))
    # Bitmap functions count from 1: position 1 is the first bit of page 1.
    places = [p + 1 for p in _positions(F.col("key"), bits, level, hashes)]
    at = keys.select(F.explode(F.array(*places)).alias("at"))
    pages = (
        at.groupBy(F.bitmap_bucket_number("at").alias("page"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bitmap"))
        .collect()
    )
    return BloomFilter(_joined({p.page: bytes(p.bitmap) for p in pages}, bits), bits, level, hashes)


def _joined(pages: dict[int, bytes], bits: int) -> bytes:
    size = 4096
    return b"".join(pages.get(i + 1, bytes(size)) for i in range(-(-bits // (8 * size))))[: bits // 8]


@dataclass(frozen=True)
class Cascade:
    """Filters of listed keys and of the mistakes of the level before, in turn."""

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        out = F.lit(len(self.levels) % 2 == 1)
        for i, level in reversed(list(enumerate(self.levels))):
            out = F.when(level.passes(key), out).otherwise(F.lit(i % 2 == 1))
        return out


def build_cascade(listed: DataFrame, universe: DataFrame, bits_per_key: int = 10) -> Cascade:
    """Cascade that is exact for every ``key`` of ``universe``.

    Both tables have the column ``key``; nulls are ignored. An empty list gives
    a cascade that contains nothing. The first filter is made fine enough to pass about as many keys
    by mistake as are listed. So all filters together follow the size of the list, and only the
    first one's bits per key grow, with the logarithm of the universe.
    """
    checkpoint_root(listed.sparkSession)
    inside = listed.select("key").where("key IS NOT NULL").distinct()
    outside = universe.select("key").where("key IS NOT NULL").distinct().join(inside, "key", "left_anti")
    levels: list[BloomFilter] = []
    # Each hash halves the mistakes of a filter that has 1 / ln 2 bits per key and hash.
    hashes = max(5, math.ceil(math.log2((outside.count() + 1) / max(1, inside.count()))))
    sizes = itertools.chain([(max(bits_per_key, math.ceil(hashes / math.log(2))), hashes)], itertools.repeat((bits_per_key, 5)))
    while (level := bloom_filter(inside, len(levels), *next(sizes))) is not None:
        levels.append(level)
        # What this level passes by mistake is what the next one must hold.
        inside, outside = outside.where(level.passes(F.col("key"))).checkpoint(), inside
    return Cascade(tuple(levels))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = [F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2)]
    return F.translate(part[0], UPPER, LOWER), part[1]


def _asked(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every rule text that could fit: each parent domain with each prefix length of the path."""
    labels = F.split(host, r"\.", -1)
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    starts = F.filter(
        F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]), lambda p: p.isNotNull()
    )
    return F.flatten(F.transform(parents, lambda h: F.transform(starts, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", bits_per_key: int = 10) -> DataFrame:
    """Apply ``rules`` (``rule`` like ``example.org/news/``, ``verdict`` allow or block) to ``pages``.

    A rule fits its host and all subdomains when the path starts with the
    rule's path; the longest one that fits decides. Returns ``page_id``,
    ``host``, ``path``, ``rule`` (null when none fits) and ``verdict``
    (``default`` then). A null URL, or one without ``://``, has an empty host
    and path. Rules without a path are ignored; a rule listed both ways blocks.
    """
    usable = rules.where("instr(rule, '/') > 0").cache()
    lengths = [r.n for r in usable.select(F.expr("length(rule) - instr(rule, '/') + 1").alias("n")).distinct().collect()]
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not lengths:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    asked = parts.withColumn("asked", _asked(F.col("host"), F.col("path"), sorted(lengths)))
    universe = asked.select(F.explode("asked").alias("key")).distinct()
    block, allow = (
        build_cascade(usable.where(F.col("verdict") == v).select(F.col("rule").alias("key")), universe, bits_per_key)
        for v in ("block", "allow")
    )
    usable.unpersist()
    judged = F.transform(
        "asked",
        lambda k: F.struct(
            F.length(k).alias("size"),
            F.when(block.contains(k), "block").when(allow.contains(k), "allow").alias("verdict"),
            k.alias("rule"),
        ),
    )
    best = F.array_max(F.filter(judged, lambda r: r["verdict"].isNotNull()))
    return asked.withColumn("best", best).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
