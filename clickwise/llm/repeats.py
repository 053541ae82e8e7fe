"""Exact removal of byte strings that the corpus holds earlier.

Windows of ``length`` bytes are compared by hashes, through a sample of places:
the smallest gram of each window, which equal windows have at the same place.
Consecutive windows with one sampled place form a run.  No full suffix order is
built, as it would need several times the input in disk.

1. Run tuples (gram, content hash, document, place) are sorted externally, by
   merging spilled sorted files through priority queues.  A run whose whole
   content has come before is repeated altogether.
2. Where different runs share a gram, their common part is shorter than a run.
   Only the bytes of these runs are sent to the tasks of their grams, where the
   windows in them are induced and sorted in turn.

The first pass holds one tuple as state.  In the second, a gram that more than
``MAX_GROUP`` runs share is dealt out by the content of its windows.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.arrow import append_columns, slices
from clickwise.session import materialize

LENGTH = 100
GRAM = 20
#: Runs with one gram that are compared in one task.
MAX_GROUP = 20_000
#: Windows of one text that are hashed at a time.
_CHUNK = 1 << 20
_POSITION = np.uint64((1 << 21) - 1)
_FACTOR = 0x9E3779B97F4A7C15
_TUPLE = "gram bigint, content bigint, doc bigint, place bigint"


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte; powers of the factor and of its inverse."""
    size = _CHUNK + (1 << 12)
    up, down = np.full(size, _FACTOR, np.uint64), np.full(size, pow(_FACTOR, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    with np.errstate(over="ignore"):
        return _mix(np.arange(1, 257, dtype=np.uint64)), np.multiply.accumulate(up), np.multiply.accumulate(down)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Hashes:
    """Hashes of any substring of ``data`` in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        numbers, up, self.down = _tables()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(numbers[data] * up[: len(data)], out=self.sums[1:])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[begin]) * self.down[begin])


def _runs(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(gram, content hash, first window, number of windows) of the runs."""
    for start in range(0, len(data) - length + 1, _CHUNK):
        part = data[start : start + _CHUNK + length - 1]
        hashes = _Hashes(part)
        at = np.arange(len(part) - GRAM + 1)
        grams = hashes.of(at, at + GRAM)
        # The place in the low bits picks the first of equal grams.
        least = grams & ~_POSITION | at.astype(np.uint64)
        width, covered = length - GRAM + 1, 1
        while covered < width:
            step = min(covered, width - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        first = np.flatnonzero(np.append(True, np.diff(least) != 0))
        count = np.diff(np.append(first, len(least)))
        yield grams[(least[first] & _POSITION).astype(np.int64)], hashes.of(first, first + count + length - 1), first + start, count


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _tuples(columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c).view(np.int64)) for c in columns], names=["gram", "content", "doc", "place"])


# A place is the number of the first window, shifted by 32 bits, plus how many
# windows there are.  Negative: inverted, and already known to be repeated.


def _settled_here(gram: np.ndarray, content: np.ndarray, doc: np.ndarray, place: np.ndarray) -> list[np.ndarray]:
    """The same tuples, with those marked repeated that have an equal one
    earlier among them.  Marked ones get a gram of their own, so that a string
    in every text puts few tuples of each task in one partition."""
    order = np.lexsort((place, doc, content, gram))
    gram, content, doc, place = gram[order], content[order], doc[order], place[order]
    same = np.append(False, (np.diff(gram) == 0) & (np.diff(content) == 0))
    head = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
    later = same & ((doc != doc[head]) | (place != place[head]))
    spread = _mix(doc.view(np.uint64) * np.uint64(_FACTOR) + place.view(np.uint64))
    return [np.where(later, spread, gram), content, doc, np.where(later, ~place, place)]


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted tuples: those that are repeated, place inverted, and the
    first of each content whose gram has other contents."""
    # The first tuple of the last content seen; whether it is given out; whether
    # its gram is known to have several contents.
    held: list[np.ndarray] | None = None
    given = several = False
    for batch in batches:
        g, c, d, p = (x.to_numpy(zero_copy_only=False) for x in batch.columns)
        known = p < 0
        if known.any():
            yield _tuples([g[known], c[known], d[known], p[known]])
            g, c, d, p = g[~known], c[~known], d[~known], p[~known]
        if not len(g):
            continue
        carried = held is not None
        if carried:
            g, c, d, p = (np.append(h, x) for h, x in zip(held, (g, c, d, p)))
        new_gram = np.append(True, np.diff(g) != 0)
        new = new_gram | np.append(True, np.diff(c) != 0)
        head = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        later = (d != d[head]) | (p != p[head])
        of_gram = np.cumsum(new_gram) - 1
        shared = np.bincount(of_gram, new) > 1
        shared[0] |= carried and several
        first = ~later & shared[of_gram]
        if carried:
            first[0] &= not given
        if later.any():
            yield _tuples([g[later], c[later], d[later], ~p[later]])
        if first.any():
            yield _tuples([g[first], c[first], d[first], p[first]])
        last = head[-1]
        held, several = [x[last : last + 1] for x in (g, c, d, p)], bool(shared[-1])
        given = several


_PIECE = "key bigint, doc bigint, place bigint, bytes binary"


def _windows(piece: bytes, length: int) -> np.ndarray:
    at = np.arange(len(piece) - length + 1)
    return _Hashes(np.frombuffer(piece, np.uint8)).of(at, at + length)


def _compare(keys: list, docs: list, places: list, pieces: list[bytes], length: int) -> pa.RecordBatch:
    """(doc, place) of the windows in ``pieces`` that have an equal one earlier
    under the same key, with neighbours joined."""
    sizes = np.array([len(x) for x in pieces], np.int64)
    # A window that was dealt out by its content has only its gram left.
    counts = np.where(sizes < length, 1, sizes - length + 1)
    owner = np.repeat(np.arange(len(pieces)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = np.concatenate([_windows(x, length) if len(x) >= length else np.frombuffer(x, np.uint64) for x in pieces])
    key, doc = np.array(keys, np.int64)[owner], np.array(docs, np.int64)[owner]
    first = (np.array(places, np.int64) >> 32)[owner] + within
    order = np.lexsort((first, doc, hashes, key))
    same = np.append(False, (np.diff(key[order]) == 0) & (np.diff(hashes[order]) == 0))[: len(order)]
    head = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    later = order[same & ((doc[order] != doc[order][head]) | (first[order] != first[order][head]))]
    doc, first = doc[later], first[later]
    order = np.lexsort((first, doc))
    doc, first = doc[order], first[order]
    start = np.flatnonzero(np.append(True, (np.diff(doc) != 0) | (np.diff(first) != 1))[: len(doc)])
    many = np.diff(np.append(start, len(doc)))
    return pa.RecordBatch.from_arrays([pa.array(doc[start]), pa.array((first[start] << 32) + many)], names=["doc", "place"])


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc, place) of repeated windows, from columns doc (bigint) and text."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, begin, n in slices(batch.column(1), 4 << 20):
                found: list[list[np.ndarray]] = []
                for doc, text in zip(batch.column(0).slice(begin, n).to_pylist(), part.to_pylist()):
                    for gram, content, first, count in _runs(_bytes(text), length):
                        found.append([gram.view(np.int64), content, np.full(len(gram), doc), (first << 32) + count])
                if found:
                    yield _tuples(_settled_here(*(np.concatenate(x) for x in zip(*found))))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, places, large = (batch.column(i).to_pylist() for i in (2, 3, 4))
            for part, begin, _ in slices(batch.column(1), 1 << 20):
                rows: list[tuple] = []
                for i, text in enumerate(part.to_pylist(), begin):
                    doc, data = batch.column(0)[i].as_py(), _bytes(text).tobytes()
                    for gram, place, deal in zip(grams[i], places[i], large[i]):
                        first, count = place >> 32, place & 0xFFFFFFFF
                        if not deal:
                            rows.append((gram, doc, place, data[first : first + count + length - 1]))
                            continue
                        hashes = _windows(data[first : first + count + length - 1], length).view(np.int64)
                        left = np.int64(gram).tobytes()
                        rows += [(h, doc, (first + j << 32) + 1, left) for j, h in enumerate(hashes.tolist())]
                columns = zip(*rows) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names=["key", "doc", "place", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list] = [[], [], [], []]
        for batch in batches:
            for begin in range(0, batch.num_rows, 4000):
                for kept, column in zip(held, batch.slice(begin, 4000).columns):
                    kept += column.to_pylist()
                # The last key may go on in the next rows.
                whole = bisect_left(held[0], held[0][-1])
                if whole:
                    yield _compare(*(x[:whole] for x in held), length)
                    held = [x[whole:] for x in held]
                if len(held[3]) > 1 and len(held[3][0]) < length:
                    # Copies of one window: the first is enough to go on with.
                    yield _compare(*held, length)
                    held = [x[:1] for x in held]
        if held[0]:
            yield _compare(*held, length)

    ordered = docs.select("doc", "text").mapInArrow(sample, _TUPLE).repartition("gram").sortWithinPartitions("gram", "content", "doc", "place")
    settled = materialize(ordered.mapInArrow(_settle, _TUPLE), "repeated-runs")
    undecided = settled.where("place >= 0")
    large = undecided.groupBy("gram").count().where(F.col("count") > MAX_GROUP).select("gram", F.lit(True).alias("large"))
    runs = (
        undecided.join(large, "gram", "left").withColumn("large", F.coalesce("large", F.lit(False)))
        .groupBy("doc").agg(F.collect_list(F.struct("gram", "place", "large")).alias("runs"))
    )
    pieces = docs.join(runs, "doc").select("doc", "text", "runs.gram", "runs.place", "runs.large").mapInArrow(cut, _PIECE)
    induced = pieces.repartition("key").sortWithinPartitions("key", "doc", "place").mapInArrow(compare, "doc bigint, place bigint")
    return settled.where("place < 0").select("doc", (-F.col("place") - 1).alias("place")).union(induced)


def _remove(text: str | None, places: str, length: int) -> tuple[bytes, int, int]:
    """What is left of the text's bytes, how many went, in how many stretches."""
    data = _bytes(text)
    if not places:
        return data.tobytes(), 0, 0
    at = np.array(places.split(","), np.int64)
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, at >> 32, 1)
    np.add.at(edges, (at >> 32) + (at & 0xFFFFFFFF) + length - 1, -1)
    gone = np.cumsum(edges[:-1]) > 0
    return data[~gone].tobytes(), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans, kept_sha256) of each row.

    Texts count as UTF-8 (null: empty).  A byte goes when a string of ``length``
    bytes covers it that also starts earlier: in a document with a smaller
    doc_id, or further up in the same one.  ``kept`` is binary, because a
    stretch may end inside a character.  doc_id must fit a long.  Rows that
    share a doc_id count as one place and don't repeat each other; null comes
    before all others.  Other columns are ignored.
    """
    lowest = -(1 << 63)
    plain = docs.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(lowest)).alias("doc"), F.col(text).alias("text"))
    places = find_repeats(plain, length).groupBy("doc").agg(F.array_join(F.collect_list("place"), ",").alias("places"))
    both = plain.join(places, "doc", "left").select("doc", F.concat(F.coalesce("places", F.lit("")), F.lit("\n"), F.coalesce("text", F.lit(""))).alias("both"))

    def rewrite(values: list[str]) -> list[list]:
        rows = []
        for value in values:
            found, _, body = value.partition("\n")
            kept, removed, spans = _remove(body, found, length)
            rows.append((kept, len(kept) + removed, removed, spans, hashlib.sha256(kept).hexdigest()))
        return [list(x) for x in zip(*rows)]

    out = append_columns(both, "both", "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string", rewrite)
    return out.select(F.nullif("doc", F.lit(lowest)).alias("doc_id"), "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256")
