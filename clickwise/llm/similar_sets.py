"""Documents that share most of their word shingles, by PartEnum signatures.

Two sets whose Jaccard similarity reaches a threshold differ in a bounded number
of elements.  The domain is dealt to more partitions than that, so the sets agree
in at least one, and the sum of a set's hashes there is a signature both have.  For
small sets, partitions hold several cells of which every subset but one is a
signature; then more elements back a signature.  Sets are compared within bands of
similar size, as the number of partitions follows from the size.

Sets that share a signature are first compared with one of them only, which links
most copies.  What is left apart in spite of a common signature is compared by
parity sketches, which never overstate a difference, and then exactly.  Of two
groups of copies, the closest pair is tried first; others matter only if it fails.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.arrow import append_columns, equal_runs, slices
from clickwise.llm.components import connected_components
from clickwise.llm.likely import with_likely_key
from clickwise.session import materialize

SHINGLE_WORDS = 5
#: Least size of the intersection, in percent of the union.
MIN_PERCENT = 80
#: Largest set of a band, as a multiple of the smallest.
BAND_RATIO = 1.5
#: Up to this many differing elements, partitions are divided in cells.
MAX_CELL_DIFFERENCE = 12
CELLS = 3
#: Sets with one signature that a task compares at once; larger groups are
#: compared in pairs of chunks.
MAX_GROUP = 4_000
#: Sets a task remembers, to send the signatures of copies once.
MAX_REMEMBERED = 1_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the word shingles of a text, A-Z lower-cased; of
    the whole sequence if it is shorter.  No words: empty."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    windows = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, map(b" ".join, windows)), np.uint64))


def _name(elements: np.ndarray) -> int:
    """A signed 64-bit number that stands for a set."""
    return xxhash.xxh3_64_intdigest(elements.tobytes()) - (1 << 63)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def _bands(size: int, percent: int) -> list[tuple[int, int]]:
    """(number, largest size) of the band of a set and of those that may hold a
    larger set it is similar to."""

    def limit(number: int) -> int:
        return math.floor(BAND_RATIO**number)

    number = max(0, math.floor(math.log(size, BAND_RATIO)) - 1)
    while limit(number) < size:
        number += 1
    found = [(number, limit(number))]
    while (limit(number) + 1) * percent <= 100 * size:
        number += 1
        found.append((number, limit(number)))
    return found


def _difference(a: int, b: int, percent: int) -> int:
    """The most elements in which similar sets of these sizes can differ."""
    return (a + b) * (100 - percent) // (100 + percent)


def signatures(elements: np.ndarray, percent: int = MIN_PERCENT) -> np.ndarray:
    """Signed hashes of which two similar sets share at least one.

    Agreeing in a partition where both are empty says little, so such signatures
    are left out.  They are needed only between sets that fill no more partitions
    than they may differ in; these are few, and keep them.
    """
    size, found = len(elements), []
    for number, largest in _bands(size, percent) if size else []:
        apart = _difference(largest, largest, percent)
        cells = CELLS if apart <= MAX_CELL_DIFFERENCE else 1
        # A partition with cells tolerates one difference in it.
        tolerated = 1 if cells > 1 else 0
        parts = apart // (tolerated + 1) + 2 + apart // 25
        cell = (_mixed(elements + np.uint64(number)) % np.uint64(parts * cells)).astype(np.int64)
        sums, filled = np.zeros(parts * cells, np.uint64), np.bincount(cell, minlength=parts * cells)
        np.add.at(sums, cell, elements)
        if tolerated:
            sums, filled = sums.reshape(parts, cells), filled.reshape(parts, cells)
            sums, filled = (sums.sum(1, keepdims=True) - sums).ravel(), (filled.sum(1, keepdims=True) - filled).ravel()
        solid = (filled.reshape(parts, cells) > 0).all(1).sum()
        most = _difference(size, min(largest, 100 * size // percent), percent) // (tolerated + 1)
        place = np.arange(len(sums), dtype=np.uint64) + np.uint64(number << 40)
        keys = _mixed(sums ^ _mixed(place + np.uint64(1)))
        found.append(keys if solid <= most else keys[filled > 0])
    return np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)


def sketch(elements: np.ndarray) -> bytes:
    """For each of some buckets, whether it holds an odd number of elements.  Two
    sketches differ in no more bits than the sets in elements."""
    bits = 1 << max(6, math.ceil(math.log2(4 * max(1, len(elements)))))
    odd = np.bincount((elements >> np.uint64(7) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _sketches(values: Sequence[bytes]) -> np.ndarray:
    """Sketches as rows of equal length: longer ones are folded."""
    size, rows = min(map(len, values)), []
    for value in values:
        row = np.frombuffer(value, np.uint64)
        while len(row) * 8 > size:
            row = row[: len(row) // 2] ^ row[len(row) // 2 :]
        rows.append(row)
    return np.stack(rows)


def _signature_rows(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(key, node): the signatures of each set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part, _, _ in slices(batch.column(0), 4 << 20):
                keys, nodes = [], []
                for text in part.to_pylist():
                    elements = shingle_set(text, shingle_words)
                    node = _name(elements)
                    if len(elements) and node not in seen:
                        if len(seen) >= MAX_REMEMBERED:
                            seen.clear()
                        seen.add(node)
                        keys.append(signatures(elements, percent))
                        nodes.append(np.full(len(keys[-1]), node, np.int64))
                if keys:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(nodes))], names=["key", "node"])

    return docs.select("text").mapInArrow(sign, "key bigint, node bigint")


def _texts_with(nodes: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """(text): for each node, a text that has this set, and a few others.  Texts are
    picked where they are read, without a shuffle."""
    holders = sets.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("holder"))
    return with_likely_key(docs.withColumn("key", F.xxhash64("doc_id")), holders.select(F.xxhash64("holder").alias("key"))).select("text")


def _linked(edges: DataFrame, docs: DataFrame, sets: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The (a, b) rows of ``edges`` whose sets are similar, compared element by element."""
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = _texts_with(nodes, docs, sets)

    def compute(values: list) -> list[list]:
        found = [shingle_set(t, shingle_words) for t in values]
        return [list(map(_name, found)), [e.view(np.int64) for e in found]]

    elements = append_columns(texts, "text", "node bigint, elements array<bigint>", compute).drop("text")
    elements = materialize(elements.join(nodes, "node", "left_semi").dropDuplicates(["node"]), "shingle-sets")
    a = elements.select(F.col("node").alias("a"), F.col("elements").alias("of_a"))
    b = elements.select(F.col("node").alias("b"), F.col("elements").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return edges.join(b, "b").join(a, "a").where(100 * common >= percent * union).select("a", "b")


def _room(bits: np.ndarray, others: np.ndarray, n: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    """In how many elements more, by their sketches, sets could differ from one of
    ``n`` elements and still be similar.  Negative: they can't be."""
    return (sizes + n) * (100 - percent) // (100 + percent) - np.bitwise_count(others ^ bits).sum(1, dtype=np.int64)


def _promising(edges: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The (a, b) rows of ``edges`` that size and sketch don't rule out."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, m = batch["n_a"].to_numpy(), batch["n_b"].to_numpy()
            near = []
            for i, pair in enumerate(zip(batch["sketch_a"].to_pylist(), batch["sketch_b"].to_pylist())):
                a, b = _sketches(pair)
                near.append(bool(_room(a, b[None], n[i], m[i : i + 1], percent)[0] >= 0))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    for mark in ("a", "b"):
        edges = edges.join(known.select(F.col("node").alias(mark), F.col("n").alias(f"n_{mark}"), F.col("sketch").alias(f"sketch_{mark}")), mark)
    return edges.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")).mapInArrow(judge, "a bigint, b bigint")


def _candidates(groups: DataFrame, percent: int, spanning: bool = False, known: DataFrame | None = None) -> DataFrame:
    """(a, b): sets that share a signature, belong to different components and may
    be similar by size and sketch.  ``groups``: key, node, component, n, sketch.

    The last two can be left to ``known`` (node, n, sketch).  It joins last, so that
    sketches, by far the largest column, are shuffled by signature only once.

    With ``spanning``, pairs are left out whose sets are connected if all the others
    are similar, so that a signature has fewer pairs than sets.
    """
    counted = groups.groupBy("key").count().where(F.col("count") > MAX_GROUP).select("key", F.ceil(F.col("count") / MAX_GROUP).cast("int").alias("chunks"))
    mine = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    pair = F.explode(F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda j: F.struct(F.least(mine, j).alias("x"), F.greatest(mine, j).alias("y"))))
    dealt = (
        groups.join(counted, "key", "left").fillna(1, ["chunks"]).withColumn("pair", pair)
        .select("*", "pair.x", "pair.y", (mine == F.col("pair.x")).alias("first"))
    )
    if known is not None:
        dealt = dealt.join(known, "node")
    dealt = dealt.select("key", "x", "y", "n", "component", "node", "first", "sketch")

    def pairs(x: int, y: int, n: np.ndarray, component: np.ndarray, node: np.ndarray, first: np.ndarray, sketches: np.ndarray) -> Iterator[np.ndarray]:
        bits, component = _sketches(sketches), component.copy()
        for i, end in enumerate(np.searchsorted(n, 100 * n // percent, "right")):
            other = i + 1 + np.flatnonzero(component[i + 1 : end] != component[i])
            if x < y:
                other = other[first[other] != first[i]]
            if len(other):
                room = _room(bits[i], bits[other], n[i], n[other], percent)
                if spanning:
                    other = other[np.argsort(-room, kind="stable")][: np.count_nonzero(room >= 0)]
                    joined, closest = np.unique(component[other], return_index=True)
                    other = other[closest]
                    component[np.isin(component, joined)] = component[i]
                else:
                    other = other[room >= 0]
                yield np.stack([np.full(len(other), node[i]), node[other]])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in equal_runs(batches, 3):
            found = [p for key, x, y, *columns in runs for p in pairs(x[0], y[0], *columns)]
            a, b = np.concatenate(found, 1) if found else np.zeros((2, 0), np.int64)
            ends = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(ends[0]), pa.array(ends[1])], names=["a", "b"])

    return dealt.repartition("key", "x", "y").sortWithinPartitions("key", "x", "y", "n").mapInArrow(compare, "a bigint, b bigint").distinct()


def group_similar_sets(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked when the intersection of their shingle sets has at
    least ``min_percent`` percent of the size of the union.  component_id is the
    smallest doc_id that a chain of links reaches, the row's own included.  Null
    and empty texts have no shingles and are linked with nothing.  Repeated rows
    come back as often as they occur; a null doc_id is kept and names no group that
    has another.  Sets are told apart by 64-bit hashes.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))

    def describe(values: list) -> list[list]:
        found = [shingle_set(t, shingle_words) for t in values]
        return [list(map(len, found)), list(map(_name, found)), list(map(sketch, found))]

    rows = materialize(append_columns(plain, "text", "n bigint, node bigint, sketch binary", describe).drop("text"), "shingle-counts")
    sets = rows.where("n > 0")

    # Each set with the first one under the same signature.
    together = Window.partitionBy("key")
    keyed = _signature_rows(plain, shingle_words, min_percent)
    shared = materialize(
        keyed.select("key", "node", F.min("node").over(together).alias("first"), F.max("node").over(together).alias("last"))
        .where("first <> last").select("key", "node", "first").distinct(),
        "shared-signatures",
    )
    known = materialize(
        sets.join(shared.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.first("n").alias("n"), F.first("sketch").alias("sketch")),
        "shared-sets",
    )
    likely = (
        shared.where("node <> first").groupBy("node", "first").count()
        .groupBy(F.col("node").alias("b")).agg(F.max_by("first", F.struct("count", "first")).alias("a"))
    )
    likely = materialize(_promising(likely, known, min_percent), "likely-links")
    links = materialize(_linked(likely, plain, sets, shingle_words, min_percent), "set-links")
    groups = connected_components(links)

    # Sets that are still apart in spite of a common signature.  Many signatures
    # are shared by the very same sets; one of these is enough.
    same = [F.count("*").alias("count"), F.bit_xor(F.xxhash64("node")).alias("h"), F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("g")]
    members = shared.select("key", "node")
    for spanning in (True, False):
        labelled = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        apart = (
            labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), *same).where("low <> high")
            .groupBy("count", "h", "g").agg(F.min("key").alias("key")).select("key")
        )
        mixed = materialize(labelled.join(apart, "key"), "mixed-signatures")
        tried = materialize(_candidates(mixed, min_percent, spanning, known), "set-candidates")
        found = materialize(_linked(tried, plain, sets, shingle_words, min_percent), "set-links")
        if not found.isEmpty():
            links = links.union(found)
            groups = connected_components(links)
        if spanning:
            # Pairs left out matter only under signatures with a pair that failed.
            failed = materialize(tried.join(found, ["a", "b"], "left_anti"), "different-sets")
            if failed.isEmpty():
                break
            held = materialize(members.join(failed.withColumnRenamed("a", "node"), "node").select("key", F.col("b").alias("node")), "signatures-of-one")
            members = members.join(materialize(held.join(members, ["key", "node"]).select("key").distinct(), "signatures-of-both"), "key")

    named = sets.groupBy("node").agg(F.min("doc_id").alias("smallest")).join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    result = rows.join(named.join(smallest, "component").select("node", "component_id"), "node", "left")
    return result.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
