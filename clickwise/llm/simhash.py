"""Near-duplicate documents by SimHash and the generalised pigeonhole principle.

Fingerprints of 64 bits are linked when few bits differ.  The bits are dealt to
parts, correlated ones together.  If each part i is probed up to t[i] differing
bits and the t[i] + 1 add up to the allowed distance + 1, no pair is missed.
Dynamic programming picks the t[i] that give the fewest expected candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.arrow import append_columns
from clickwise.llm.components import connected_components
from clickwise.session import materialize

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
#: Cost of shuffling one probe, in compared candidates.
PROBE_COST = 200.0
#: Fingerprints with one key that a task compares at once; larger sets are
#: compared in pairs of chunks.
MAX_BLOCK = 50_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash as a signed 64-bit number: bit i is set when it is set in over
    half of the XXH64 hashes of the word shingles.  No word: 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    windows = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, windows), repeat(SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[i : i + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def add_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with a ``fingerprint`` column (bigint); an existing one is replaced."""
    return append_columns(docs, text, "fingerprint bigint", lambda texts: [[fingerprint(t, shingle_words) for t in texts]])


def _bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how often each two bits are set together,
    over all rows.  64 sums for each task reach the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            together += bits.T @ bits
            n += len(bits)
        cells = np.append(together.ravel(), n).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells), dtype=np.int32)), pa.array(cells)], names=["cell", "n"])

    rows = prints.select("fingerprint").mapInArrow(count, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    cells = np.zeros(BITS * BITS + 1)
    for r in rows:
        cells[r.cell] = r.n
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def _parts(count: int, n: int, together: np.ndarray) -> list[list[int]]:
    """Bits dealt to ``count`` parts of like size, each grown by the bit that
    correlates most with those it has."""
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, parts = set(range(BITS)), []
    for k in range(count):
        size = len(free) // (count - k)
        part = [min(free)]
        free.discard(part[0])
        while len(part) < size:
            part.append(max(sorted(free), key=lambda b: related[part, b].sum()))
            free.discard(part[-1])
        parts.append(part)
    return parts


def plan_probes(n: int, together: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """(bits, probed distance) of each part to probe."""
    share = np.diag(together) / max(n, 1)
    differ = 2 * share * (1 - share)
    best: tuple[float, list] = (float("inf"), [])
    for count in range(1, distance + 2):
        parts = _parts(count, n, together)
        costs = []
        for part in parts:
            chance = np.zeros(distance + 1)  # of so many differing bits in the part
            chance[0] = 1
            for b in part:
                chance[1:] = chance[1:] * (1 - differ[b]) + chance[:-1] * differ[b]
                chance[0] *= 1 - differ[b]
            rows = np.cumsum([comb(len(part), t) for t in range(distance + 1)])
            costs.append([0.0, *(n * PROBE_COST * rows + n * n / 2 * np.cumsum(chance) * rows)])
        # state: how much of distance + 1 is dealt out -> cost, thresholds + 1
        states: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
        for cost in costs:
            after: dict[int, tuple[float, tuple]] = {}
            for used, (total, chosen) in states.items():
                for t in range(distance + 2 - used):
                    option = (total + cost[t], (*chosen, t))
                    after[used + t] = min(after.get(used + t, option), option)
            states = after
        total, chosen = states[distance + 1]
        best = min(best, (total, [(p, t - 1) for p, t in zip(parts, chosen) if t]), key=lambda x: x[0])
    return best[1]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def _keys(plan: list[tuple[list[int], int]]) -> Column:
    """(part, key) pairs under which a fingerprint is probed and found."""

    def probes(number: int, part: list[int], t: int) -> Column:
        flips = F.array(*[F.lit(_signed(c)).cast("bigint") for k in range(t + 1) for c in combinations(part, k)])
        own = F.col("fingerprint").bitwiseAND(F.lit(_signed(part)).cast("bigint"))
        return F.transform(flips, lambda f: F.struct(F.lit(number).alias("part"), own.bitwiseXOR(f).alias("key")))

    return F.concat(*[probes(i, part, t) for i, (part, t) in enumerate(plan)])


def _links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Edges that join what is linked within ``values``, fewer than its size."""
    rest, edges = np.unique(values), []
    while len(rest) > 1:
        open_ends, rest = [rest[0]], rest[1:]
        while open_ends and len(rest):
            x = open_ends.pop()
            near = np.bitwise_count((rest ^ x).view(np.uint64)) <= distance
            if near.any():
                hits, rest = rest[near], rest[~near]
                edges += [(int(x), int(h)) for h in hits]
                open_ends.extend(hits)
    return edges


def link_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """(a, b) edges between different fingerprints; two of them are connected
    exactly if a chain of fingerprints within ``distance`` bits joins them.

    Memory is bounded by ``MAX_BLOCK``: fingerprints that share a key beyond it
    are dealt to chunks, and every two chunks meet in one task.
    """
    n, together = _bit_statistics(prints)
    keys = prints.select("fingerprint", F.explode(_keys(plan_probes(n, together, distance))).alias("k")).select("fingerprint", "k.*")
    large = keys.groupBy("part", "key").count().where(F.col("count") > MAX_BLOCK).withColumn("chunks", F.ceil(F.col("count") / MAX_BLOCK).cast("int")).drop("count")
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    pair = F.explode(F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda j: F.least(mine, j) * F.col("chunks") + F.greatest(mine, j)))
    blocks = keys.join(large, ["part", "key"], "left").fillna(1, ["chunks"]).select("part", "key", pair.alias("pair"), "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, held = None, []

        def rows(edges: list) -> pa.RecordBatch:
            a, b = zip(*edges) if edges else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if not len(columns[0]):
                continue
            changes = np.flatnonzero(np.any([np.diff(c) != 0 for c in columns[:3]], axis=0)) + 1
            edges = []
            for i, j in zip(np.append(0, changes), np.append(changes, len(columns[0]))):
                key = (columns[0][i], columns[1][i], columns[2][i])
                if key != open_key:
                    if sum(map(len, held)) > 1:
                        edges += _links(np.concatenate(held), distance)
                    open_key, held = key, []
                held.append(columns[3][i:j])
            yield rows(edges)
        if sum(map(len, held)) > 1:
            yield rows(_links(np.concatenate(held), distance))

    return blocks.repartition("part", "key", "pair").sortWithinPartitions("part", "key", "pair").mapInArrow(link, "a bigint, b bigint")


def group_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    component_id is the smallest doc_id that a chain of links reaches, the
    row's own included.  Null, empty and blank texts have fingerprint 0 and are
    linked like any other.  Repeated rows come back as often as they occur; a
    null doc_id is kept and never names a group that has another.
    """
    prints = materialize(add_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle_words).drop("text"), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(link_fingerprints(distinct, distance)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
