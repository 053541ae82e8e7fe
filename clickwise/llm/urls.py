"""Host and path rules for URLs, looked up in a cascade of Bloom filters.

A Bloom filter may answer yes for a key that was never listed.  A cascade takes
that away for a known universe of keys: its first level encodes the listed
keys, the second those keys of the universe that the first wrongly accepts, the
third the listed keys that the second accepts, and so on until nothing is left.
Every key of the universe is then answered exactly from a few small bit
arrays, so judging URLs needs no join.  Long lists are dealt to several cascades by
hash, each small enough for every executor, which are read one after the other.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.arrow import append_columns, unused
from clickwise.session import materialize

HASHES = 7
#: Bits for each key of a level; about one in ten million other keys is wrongly
#: accepted, so that the next level is small for any universe.
BITS_PER_KEY = 64
MIN_FILTER_BITS = 1 << 12
#: Size, in bits, that a cascade's first filter is meant to stay within (8 MB).
MAX_FILTER_BITS = 1 << 26

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class BloomCascade:
    """Bit arrays of alternating levels; ``size`` is each level's bit count."""

    levels: list[np.ndarray]

    def __contains__(self, key: str) -> bool:
        for depth, bits in enumerate(self.levels):
            if not _holds(bits, key, depth):
                return depth % 2 == 1
        return len(self.levels) % 2 == 1


def _holds(bits: np.ndarray, key: str, depth: int) -> bool:
    h = xxhash.xxh64_intdigest(f"{depth}\n{key}", 42)
    low, high, size = h & 0xFFFFFFFF, (h >> 32) | 1, len(bits) * 64
    for i in range(HASHES):
        at = (low + i * high) % size
        if not (int(bits[at >> 6]) >> (at & 63)) & 1:
            return False
    return True


def _encode(keys: DataFrame, depth: int, count: int) -> np.ndarray:
    """The bit array of one level.  Only its words come to the driver."""
    words = math.ceil(max(MIN_FILTER_BITS, count * BITS_PER_KEY) / 64)
    # Spark's xxhash64 of a string is XXH64 with seed 42, as in _holds.
    h = F.xxhash64(F.concat(F.lit(f"{depth}\n"), "key"))
    low, high = h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32).bitwiseOR(F.lit(1))
    at = F.explode(F.array(*[(low + F.lit(i) * high) % F.lit(words * 64) for i in range(HASHES)]))
    rows = (
        keys.select(at.alias("at"))
        .groupBy(F.shiftright("at", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits"))
        .collect()
    )
    out = np.zeros(words, np.int64)
    for row in rows:
        out[row.word] = row.bits
    return out.view(np.uint64)


def build_cascade(listed: DataFrame, universe: DataFrame) -> BloomCascade:
    """A cascade that tells the ``key`` values of ``listed`` from all others in
    ``universe``.

    Null keys are ignored and repeated ones count once.  Keys outside both
    tables may be answered wrongly.
    """
    keys = materialize(
        listed.select("key", F.lit(1).alias("listed"))
        .unionByName(universe.select("key", F.lit(0).alias("listed")))
        .where("key is not null")
        .groupBy("key")
        .agg(F.max("listed").alias("listed")),
        "url-keys",
    )
    wanted, others = keys.where("listed = 1"), keys.where("listed = 0")
    levels: list[np.ndarray] = []
    while count := wanted.count():
        depth = len(levels)
        bits = _encode(wanted, depth, count)
        levels.append(bits)

        def accepted(values: list, bits=bits, depth=depth) -> list[list]:
            return [[_holds(bits, v, depth) for v in values]]

        passed = materialize(append_columns(others, "key", "passed boolean", accepted).where("passed"), "url-level")
        wanted, others = passed, wanted
    return BloomCascade(levels)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty when it is null or
    has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _LOWER), F.regexp_extract(url, pattern, 2)


def rule_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule that could fit a URL: each suffix of its host at a dot, with
    each beginning of its path that is as long as some rule's path."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(
        F.transform(F.array(*[F.lit(n) for n in path_lengths]), lambda n: F.substring(path, F.lit(1), n)),
        lambda start, i: F.length(start) == F.get(F.array(*[F.lit(n) for n in path_lengths]), i),
    )
    return F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p))))


def judge_urls(
    pages: DataFrame,
    rules: list[tuple[str, str, str]],
    url: str = "url",
    default: str = "allow",
) -> DataFrame:
    """``pages`` with host, path, rule and verdict.

    ``rules`` holds (host, path, verdict), the verdict being allow or block.  A
    rule fits its host and all its subdomains when the URL's path starts with
    the rule's path; the longest rule wins.  ``rule`` is null and ``verdict`` is
    ``default`` where none fits, which includes null and malformed URLs.
    Columns with these names are replaced; repeated rows are judged alike.
    """
    spark: SparkSession = pages.sparkSession
    host, path = url_parts(F.col(url))
    lengths = sorted({len(p) for _, p, _ in rules})
    plain = pages.drop("host", "path", "rule", "verdict") if url not in ("host", "path", "rule", "verdict") else pages
    parsed = plain.withColumns({"host": host, "path": path})
    if not rules:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    table = spark.createDataFrame([(h + p, v) for h, p, v in rules], "key string, verdict string")
    parts = math.ceil(len(rules) * BITS_PER_KEY / MAX_FILTER_BITS)
    keys = unused(parsed, "keys")
    judged = parsed.withColumn(keys, rule_keys(F.col("host"), F.col("path"), lengths))
    found = [unused(parsed, f"found_{part}") for part in range(parts)]
    for part, name in enumerate(found):

        def mine(key: str, part: int = part) -> Column:
            return F.pmod(F.xxhash64(F.concat(F.lit("part\n"), key)), F.lit(parts)) == part

        own = table.where(mine("key"))
        known = build_cascade(own, judged.select(F.explode(keys).alias("key")).where(mine("key")))
        blocked = build_cascade(own.where("verdict = 'block'"), own)
        judged = append_columns(judged, keys, f"{name} struct<size:int,host:int,rule:string,verdict:string>", _longest_rule(known, blocked, part, parts))
        if parts > 1:
            judged = materialize(judged, "judged-urls")
    best = F.array_max(F.array(*found)) if parts > 1 else F.col(found[0])
    return judged.withColumns({"rule": best["rule"], "verdict": F.coalesce(best["verdict"], F.lit(default))}).drop(keys, *found)


def _longest_rule(known: BloomCascade, blocked: BloomCascade, part: int, parts: int) -> Callable[[list], list[list]]:
    """For lists of keys, the longest that is a rule of this part, with its verdict."""

    def is_rule(key: str) -> bool:
        h = xxhash.xxh64_intdigest(f"part\n{key}", 42)
        return (h - (h >> 63 << 64)) % parts == part and key in known

    def decide(values: list[list[str]]) -> list[list]:
        rules = [next((k for k in sorted(keys, key=len, reverse=True) if is_rule(k)), None) for keys in values]
        return [[r and {"size": len(r), "host": r.find("/"), "rule": r, "verdict": "block" if r in blocked else "allow"} for r in rules]]

    return decide
