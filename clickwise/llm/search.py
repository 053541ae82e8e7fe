"""Exact ranked search of all documents for many questions at once.

Documents are sparse vectors of whole-number term scores, questions are vectors
of term weights, and the best documents have the largest inner product.  Each task
arranges its documents in ball trees.  The centroid and radius of a ball bound the
product of every document inside, so whole subtrees that can't reach the best
ones found so far are left out.  Bounds are rounded up; scores are exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.arrow import slices
from clickwise.session import materialize

TOP = 10
#: Documents of a ball that isn't divided further.
LEAF_DOCUMENTS = 32
#: Term entries of the documents that share a tree.
TREE_ENTRIES = 2_000_000
#: Distinct terms of the questions that are searched in one pass over the documents.
PASS_TERMS = 500_000
PASS_ITEMS = 2_000

#: ASCII digits, letters in lower case and all bytes of other characters stay; the rest separates terms.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TERMS).split()


@dataclass
class Rows:
    """Sparse rows: the terms and values of row i lie at ``starts[i]`` and behind."""

    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """The inner product of each row with a dense vector."""
        return np.add.reduceat(weights[self.terms] * self.values, self.starts)

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(np.append(self.starts, len(self.terms)))
        taken = sizes[rows]
        starts = np.append(0, np.cumsum(taken)[:-1])
        at = np.arange(taken.sum()) + np.repeat(self.starts[rows] - starts, taken)
        return Rows(starts, self.terms[at], self.values[at])


class BallTree:
    """Balls of documents, each divided in two halves of equal size.

    A ball keeps its centroid, its radius and, through the centroid's entries, the
    terms that occur inside.  Only weights of these can add to a product.
    """

    def __init__(self, rows: Rows, dimensions: int):
        self.children: list[tuple[int, int] | None] = []
        self.radius: list[float] = []
        self.leaves: dict[int, tuple[np.ndarray, Rows]] = {}
        self.dimensions = dimensions
        entries: list[tuple] = []
        self._divide(np.arange(len(rows.starts)), rows, np.arange(dimensions), entries)
        terms, self.nodes, self.centroids = (np.concatenate(c) for c in zip(*entries))
        order = np.argsort(terms, kind="stable")
        self.nodes, self.centroids = self.nodes[order], self.centroids[order]
        self.begins = np.searchsorted(terms[order], np.arange(dimensions + 1))
        self.radii = np.array(self.radius)

    def _divide(self, members: np.ndarray, rows: Rows, names: np.ndarray, entries: list[tuple]) -> int:
        """Adds the ball of ``members``; ``names`` has the term behind each local number."""
        node = len(self.children)
        self.children.append(None)
        # Number the terms of this ball anew, so that work shrinks with it.
        present = np.flatnonzero(np.bincount(rows.terms, minlength=len(names)))
        local = np.zeros(len(names), np.int64)
        local[present] = np.arange(len(present))
        names, near = names[present], Rows(rows.starts, local[rows.terms], rows.values)
        centroid = np.bincount(near.terms, near.values, len(names)) / len(members)
        squares = np.add.reduceat(near.values * near.values, near.starts)

        def distances(point: np.ndarray) -> np.ndarray:
            """Squared distances, never too small after rounding."""
            size = point @ point
            return np.maximum(squares + size - 2 * near.sums(point), 0) + 1e-9 * (squares + size)

        self.radius.append(math.sqrt(distances(centroid).max()))
        entries.append((names, np.full(len(names), node), centroid))
        if len(members) <= LEAF_DOCUMENTS:
            self.leaves[node] = members, Rows(near.starts, names[near.terms], near.values.astype(np.int64))
            return node

        def row(i: int) -> np.ndarray:
            one, point = near.take(np.array([i])), np.zeros(len(names))
            point[one.terms] = one.values
            return point

        from_first = distances(row(int(distances(centroid).argmax())))
        from_second = distances(row(int(from_first.argmax())))
        order = np.argsort(from_first - from_second, kind="stable")
        halves = (order[: len(order) // 2], order[len(order) // 2 :])
        self.children[node] = tuple(self._divide(members[half], near.take(half), names, entries) for half in halves)
        return node

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each ball, a number that no product with a member exceeds."""
        spans = [slice(self.begins[t], self.begins[t + 1]) for t in terms]
        nodes = np.concatenate([self.nodes[s] for s in spans])
        repeated = np.repeat(weights, [s.stop - s.start for s in spans]).astype(float)
        centre = np.bincount(nodes, repeated * np.concatenate([self.centroids[s] for s in spans]), len(self.radii))
        length = np.sqrt(np.bincount(nodes, repeated * repeated, len(self.radii)))
        return (centre + length * self.radii) * (1 + 1e-9) + 1

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int, visit: Callable[[np.ndarray, np.ndarray], int]) -> None:
        """Calls ``visit`` with the members of a leaf and their products, most
        promising leaves first.  It returns the least product that is still of
        interest; balls bounded below that are left out."""
        bounds = self.bounds(terms, weights)
        dense = np.zeros(self.dimensions, np.int64)
        dense[terms] = weights
        queue = [(-bounds[0], 0)]
        while queue and -queue[0][0] >= least:
            _, node = heapq.heappop(queue)
            if node in self.leaves:
                members, rows = self.leaves[node]
                least = visit(members, rows.sums(dense))
            else:
                for child in self.children[node]:
                    if bounds[child] >= least:
                        heapq.heappush(queue, (-bounds[child], child))


def _best(found: list[tuple], top: int) -> list[tuple]:
    """The ``top`` (score, doc_id) pairs: highest score, then lowest id, null last."""
    return sorted(found, key=lambda f: (-f[0], f[1] is None, f[1] or 0))[:top]


def _term_table(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, tf): length of each document with a term, and how often
    it holds those of ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            for part, begin, size in slices(batch.column(1), 4 << 20):
                lengths, terms, uses = [], [], []
                for text in part.to_pylist():
                    words = terms_of(text)
                    known, n = np.unique([i for i in map(number, words) if i is not None], return_counts=True)
                    lengths.append(len(words))
                    terms.append(known.astype(np.int32))
                    uses.append(n.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, size), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(uses, pa.list_(pa.int32()))],
                    names=["doc_id", "n", "terms", "tf"],
                )

    return docs.mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, tf array<int>").where("n > 0")


def _search_pass(docs: DataFrame, items: list[tuple[int, set[bytes]]], top: int) -> DataFrame:
    """(item, doc_id, score): the best documents of each task for each item."""
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*(terms for _, terms in items))))}
    table = materialize(_term_table(docs, vocabulary), "document-terms")
    documents, occurrences = table.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for row in table.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holders], np.int64)
    questions = []
    for number, terms in items:
        ids = np.array(sorted(vocabulary[t] for t in terms), np.int64)
        ids = ids[(holders[ids] > 0) & (weights[ids] > 0)]
        if len(ids):
            questions.append((number, ids, weights[ids]))
    shared = docs.sparkSession.sparkContext.broadcast(questions)
    dimensions = len(vocabulary)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple]] = {number: [] for number, _, _ in shared.value}
        for batch in batches:
            sizes = np.cumsum(batch.column("terms").value_lengths().to_numpy())
            cuts = np.flatnonzero(np.diff(sizes // TREE_ENTRIES)) + 1
            for begin, end in zip(np.append(0, cuts), np.append(cuts, batch.num_rows)):
                _search_batch(batch.slice(begin, end - begin), shared.value, best)
        found = [(number, doc, score) for number, docs_found in best.items() for score, doc in docs_found]
        numbers, ids, scores = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(ids, pa.int64()), pa.array(scores, pa.int64())], names=["item", "doc_id", "score"])

    def _search_batch(batch: pa.RecordBatch, wanted: list[tuple], best: dict[int, list[tuple]]) -> None:
        sizes = batch.column("terms").value_lengths().to_numpy()
        used = np.flatnonzero(sizes)
        if not len(used):
            return
        tf = batch.column("tf").flatten().to_numpy().astype(np.int64)
        lengths = 10 + 90 * batch.column("n").to_numpy() * documents // occurrences
        values = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(lengths, sizes))
        ids = batch.column("doc_id").take(pa.array(used)).to_pylist()
        starts = np.append(0, np.cumsum(sizes[used])[:-1])
        tree = BallTree(Rows(starts, batch.column("terms").flatten().to_numpy().astype(np.int64), values.astype(float)), dimensions)
        for number, terms, weight in wanted:

            def least() -> int:
                return best[number][-1][0] if len(best[number]) == top else 1

            def visit(members: np.ndarray, scores: np.ndarray) -> int:
                good = np.flatnonzero(scores >= least())
                if len(good):
                    best[number] = _best(best[number] + [(int(scores[i]), ids[members[i]]) for i in good], top)
                return least()

            tree.search(terms, weight, least(), visit)

    return table.mapInArrow(search, "item bigint, doc_id bigint, score bigint")


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    top: int = TOP,
) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents for each item.

    A document's score adds up, over the item's distinct terms, the term's rarity
    times its saturated frequency in the document, both whole numbers.  Documents
    with score 0 are left out, and equal scores go by ascending ``doc_id``, which is
    a whole number; null comes last.  Null and empty texts have no terms; such
    items have no rows.  Repeated documents are ranked each; items with equal ids
    are searched as one with the terms of all.  Items are read in passes of
    bounded size, each over all documents.
    """
    spark = docs.sparkSession
    plain = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    asked = materialize(
        items.groupBy(F.col(item_id).alias("item_id")).agg(F.collect_set(F.col(item_text)).alias("texts"))
        .withColumn("item", F.monotonically_increasing_id()),
        "items",
    )
    passes, block, size = [], [], 0
    for row in asked.select("item", F.transform("texts", lambda t: t.cast("binary")).alias("texts")).toLocalIterator():
        terms = set().union(*map(terms_of, row["texts"]))
        if block and (size + len(terms) > PASS_TERMS or len(block) == PASS_ITEMS):
            passes.append(_search_pass(plain, block, top))
            block, size = [], 0
        if terms:
            block.append((row["item"], terms))
            size += len(terms)
    if block:
        passes.append(_search_pass(plain, block, top))
    found = spark.createDataFrame([], "item bigint, doc_id bigint, score bigint")
    for part in passes:
        found = found.unionByName(part)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
