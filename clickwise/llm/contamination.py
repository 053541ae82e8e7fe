"""Benchmark questions inside training documents, re-parameterised ones included.

Texts become templates: numbers, names and units turn into typed placeholders,
neighbours of one type into a single one.  Windows of a template are joined by
hash with those of the benchmark.  Aligned matches of a document and an item
must fill equal placeholders of the item with equal values, or else they are
chance.  Words put in or left out shift the matches behind them, so those of
nearby shifts are added up.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickwise.llm.arrow import slices
from clickwise.session import materialize

WINDOW_WORDS = 8
#: Words of a window that must not be placeholders.
MIN_LITERALS = 4
#: Share of an item's windows that a document must hold.
MIN_COVERAGE = 0.5
#: Template words in a row that are a leak when quoted verbatim, however long the item.
MIN_QUOTE = 3 * WINDOW_WORDS
#: Shorter items are found only where they make up a whole line.
MIN_WORDS_WITHIN = 3
#: Most benchmark windows whose hashes are sent to every executor (32 MB).
MAX_SHARED_WINDOWS = 4_000_000

UNITS = frozenset(
    "% mm cm m km in ft yd mi mg g kg t lb oz ml l s sec min h hr hrs day days week weeks month months year years "
    "second seconds minute minutes hour hours meter meters metre metres mile miles inch inches foot feet pound pounds "
    "gram grams liter liters litre litres dollar dollars cent cents euro euros usd eur degree degrees mph kmh kw kwh w v".split()
)
_NUMBER = re.compile(r"[$€£]?[+-]?\d[\d.,:/]*%?")
_EDGES = " \t\n.,;:!?\"'()[]{}<>*#&|$%«»“”‘’…-–—"
_MARKS = ".,;:!?\"'()[]{}«»“”‘’…"
_NUMBER_FLAG, _NAME_FLAG, _UNIT_FLAG, _END_FLAG = 1, 2, 4, 8
_PLACEHOLDERS = {flag: np.uint64(xxhash.xxh64_intdigest(name) >> 8) for flag, name in ((_NUMBER_FLAG, "<number>"), (_NAME_FLAG, "<name>"), (_UNIT_FLAG, "<unit>"))}
_FACTOR = 0x9E3779B97F4A7C15


class _Coder(dict):
    """Word -> 56 bits of its hash and 8 of flags; emptied when it grows large."""

    def __missing__(self, word: str) -> int:
        bare = word.strip(_EDGES)
        flags = _END_FLAG if word[-1] in ".!?:" else 0
        if _NUMBER.fullmatch(word.strip(".,;:!?\"'()[]")):
            flags |= _NUMBER_FLAG
        elif bare[:1].isupper() and bare[1:].islower():
            flags |= _NAME_FLAG
        if bare.lower() in UNITS:
            flags |= _UNIT_FLAG
        code = xxhash.xxh64_intdigest(bare.lower().encode("utf-8", "surrogatepass")) >> 8 << 8 | flags
        if len(word) < 40:
            self[word] = code
        return code


@dataclass
class _Template:
    """Token hashes; which tokens are placeholders; the first word of each token,
    and the number of words behind them; tokens as they are at a text's start."""

    tokens: np.ndarray
    open: np.ndarray
    begins: np.ndarray
    leading: np.ndarray

    def values(self, words: list[str], begin: int, size: int) -> list[str | None]:
        """The words under each placeholder of a window; None for other tokens."""
        return [
            " ".join(w.strip(_EDGES) for w in words[self.begins[t] : self.begins[t + 1]]) if self.open[t] else None
            for t in range(begin, begin + size)
        ]


def _template(words: list[str], coder: _Coder) -> _Template:
    if len(coder) > 300_000:
        coder.clear()
    codes = np.fromiter(map(coder.__getitem__, words), np.uint64, len(words))
    flags = (codes & np.uint64(255)).astype(np.uint8)
    plain = codes >> np.uint64(8)
    number = flags & _NUMBER_FLAG > 0
    ends = flags & _END_FLAG > 0
    unit = (flags & _UNIT_FLAG > 0) & np.append(False, number[:-1]) & ~number
    name = (flags & _NAME_FLAG > 0) & ~np.append(True, ends[:-1]) & ~unit
    tokens, kinds = plain.copy(), np.zeros(len(words), np.uint8)
    for where, flag in ((number, _NUMBER_FLAG), (name, _NAME_FLAG), (unit, _UNIT_FLAG)):
        tokens[where], kinds[where] = _PLACEHOLDERS[flag], flag
    joined = (kinds[1:] == kinds[:-1]) & (kinds[1:] > 0) & ~ends[:-1]
    first = np.flatnonzero(np.append(True, ~joined))
    last = np.append(first[1:], len(words)) - 1
    # A capital that begins a question makes no name, wherever the question stands.
    leading = np.where(name[last], plain[last], tokens[last])
    return _Template(tokens[first], kinds[first] > 0, np.append(first, len(words)), leading)


def _literals(words: list[str]) -> np.ndarray:
    """Hashes of the words themselves, without punctuation around them."""
    return np.array([xxhash.xxh64_intdigest((w.strip(_MARKS) or w).lower().encode("utf-8", "surrogatepass")) for w in words], np.uint64)


@lru_cache(maxsize=32)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2 ** ``bits`` powers of the hash factor and of its inverse."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full((1 << bits) - 1, f, np.uint64)), dtype=np.uint64) for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))


def _hashes(tokens: np.ndarray, size: int) -> np.ndarray:
    """The hash of each window of ``size`` tokens, from running sums."""
    up, down = _powers(len(tokens).bit_length())
    sums = np.append(np.uint64(0), np.cumsum(tokens * up[: len(tokens)], dtype=np.uint64))
    return (sums[size:] - sums[:-size]) * down[: len(sums) - size]


def _whole_hashes(template: _Template, words: list[str], size: int, literal: bool) -> np.ndarray:
    """As ``_hashes``, for windows that hold a whole item of ``size`` tokens, or
    of ``size`` words if ``literal``."""
    tokens = _literals(words) if literal else template.tokens
    if len(tokens) < size:
        return np.zeros(0, np.uint64)
    found = _hashes(tokens, size)
    if not literal:
        found += (template.leading - tokens)[: len(found)]
    return found ^ np.uint64(xxhash.xxh64_intdigest(f"{size} {literal}"))


def _usable(template: _Template, size: int) -> np.ndarray:
    """Whether each window has ``MIN_LITERALS`` tokens that aren't placeholders."""
    filled = np.append(0, np.cumsum(template.open))
    return filled[size:] - filled[:-size] <= size - MIN_LITERALS


def _cut(texts: DataFrame, key: str, text: str, windows: Callable[[str, list[str], _Coder], Iterator[tuple]], schema: str) -> DataFrame:
    """(key, *``schema``) with a row for each tuple that ``windows`` gives for a text."""
    fields = StructType.fromDDL(schema)
    names = ["key", *fields.names]
    kind = texts.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types, coder = [f.type for f in to_arrow_schema(fields)], _Coder()
        for batch in batches:
            for part, begin, n in slices(batch.column(1), 4 << 20):
                rows = [(begin + i, *row) for i, value in enumerate(part.to_pylist()) if (words := (value or "").split()) for row in windows(value, words, coder)]
                owners, *columns = zip(*rows) if rows else [()] * len(names)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners, pa.int64())), *map(pa.array, columns, types)], names=names)

    return texts.select(key, text).mapInArrow(run, f"key {kind}, {schema}")


def _signed(h: np.uint64) -> int:
    return int(h.astype(np.int64))


def item_windows(benchmark: DataFrame, key: str, text: str) -> DataFrame:
    """The windows of each item, with the number of its windows and of its tokens.

    An item with fewer than two usable windows is also a window as a whole: with
    its own words, and as a template where that has enough literals.  ``whole`` is
    the window's length then, negative for own words, and otherwise 0.
    """

    def windows(value: str, words: list[str], coder: _Coder) -> Iterator[tuple]:
        template, size = _template(words, coder), WINDOW_WORDS
        n = len(template.tokens)
        good = np.flatnonzero(_usable(template, size)) if n >= size else np.zeros(0, int)
        total = max(1, len(good))
        if len(good):
            h = _hashes(template.tokens, size)
            for p in good:
                yield int(p), _signed(h[p]), template.values(words, p, size), 0, total, n
        if len(good) < 2:
            place = int(good[0]) if len(good) else 0
            yield place, _signed(_whole_hashes(template, words, len(words), True)[0]), [], -len(words), total, n
            if n - template.open.sum() >= MIN_LITERALS:
                yield place, _signed(_whole_hashes(template, words, n, False)[0]), template.values(words, 0, n), n, total, n

    return _cut(benchmark, key, text, windows, "item_position int, hash bigint, item_slots array<string>, whole int, total int, tokens int")


def document_windows(docs: DataFrame, key: str, text: str, whole: list[int], only: np.ndarray | None = None) -> DataFrame:
    """The windows of each document that an item could have, ``whole`` being the
    lengths of whole items.  With ``only``, a sorted array, just windows whose hash
    is in it."""
    shared = docs.sparkSession.sparkContext.broadcast(only)

    short = {-length for length in whole if -MIN_WORDS_WITHIN < length < 0}

    def listed(h: np.ndarray) -> np.ndarray:
        wanted = shared.value
        if wanted is None:
            return np.ones(len(h), bool)
        return wanted[np.minimum(np.searchsorted(wanted, h), len(wanted) - 1)] == h if len(wanted) else np.zeros(len(h), bool)

    def windows(value: str, words: list[str], coder: _Coder) -> Iterator[tuple]:
        template, size = _template(words, coder), WINDOW_WORDS
        if len(template.tokens) >= size:
            h = _hashes(template.tokens, size)
            for p in np.flatnonzero(_usable(template, size) & listed(h)):
                yield int(p), _signed(h[p]), template.values(words, p, size)
        at = 0
        for line in value.split("\n") if short else ():
            own = line.split()
            if len(own) in short:
                h = _whole_hashes(template, own, len(own), True)
                if listed(h)[0]:
                    yield at, _signed(h[0]), []
            at += len(own)
        for length in whole:
            if -length in short:
                continue
            h = _whole_hashes(template, words, abs(length), length < 0)
            for p in np.flatnonzero(listed(h)):
                yield int(p), _signed(h[p]), template.values(words, p, length) if length > 0 else []

    return _cut(docs, key, text, windows, "position int, hash bigint, slots array<string>")


def _fill(known: dict[str, str], pairs: set[tuple[int, str, str]]) -> tuple[dict[str, str], bool] | None:
    """``known`` values of an item's placeholders with those of ``pairs``, and
    whether all of these are the item's own; None if a placeholder gets two.

    At an item's ends (side -1 and 1) the text around it may go on with the same
    type, so a value may be longer there.
    """
    known, own = dict(known), True
    for side, item, value in sorted(pairs, key=lambda p: p[0] != 0):
        if not side and known.setdefault(item, value) != value:
            return None
        wanted = known.get(item, item)
        if side and (value.endswith(" " + wanted) if side < 0 else value.startswith(wanted + " ")):
            value = wanted
        if value != wanted and item in known:
            return None
        own &= value == item
    return known, own


def _nearby(tokens: int) -> int:
    """How many words may be put in or left out of an item."""
    return WINDOW_WORDS + tokens // 4


def align(matches: list[dict], total: int, tokens: int, min_coverage: float) -> tuple[float, bool] | None:
    """Coverage and verbatim of the best alignment of matched windows, if there
    is one that counts."""
    shifts: dict[int, dict[int, set]] = defaultdict(dict)
    for m in matches:
        q = m["item_position"]
        first = 0 if len(m["item_slots"]) == tokens else q
        pairs = {((first + j == tokens - 1) - (first + j == 0), i, v) for j, (i, v) in enumerate(zip(m["item_slots"], m["slots"])) if i is not None}
        shifts[m["position"] - q].setdefault(q, set()).update(pairs)
    order = sorted(shifts, key=lambda s: (-len(shifts[s]), s))
    best, tried = (0.0, False), set()
    for anchor in order:
        if anchor in tried:
            continue
        covered, known, verbatim = set(), {}, True
        for shift in [anchor, *(s for s in order if s != anchor and abs(s - anchor) <= _nearby(tokens))]:
            new = shifts[shift].keys() - covered
            filled = _fill(known, set().union(*(shifts[shift][q] for q in new)))
            if filled:
                known, verbatim = filled[0], verbatim and filled[1]
                covered |= new
                tried.add(shift)
            elif shift == anchor:
                break
        best = max(best, (len(covered) / total, verbatim and bool(covered)))
    if best[0] >= min_coverage and best[0]:
        return best
    quoted = 0
    for windows in shifts.values():
        begin = end = count = 0
        for q in sorted(q for q, pairs in windows.items() if (filled := _fill({}, pairs)) and filled[1]):
            begin, count = (begin, count + 1) if count and q <= end else (q, 1)
            end = q + WINDOW_WORDS
            if end - begin >= MIN_QUOTE:
                quoted = max(quoted, count)
    return (quoted / total, True) if quoted else None


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """(doc_id, item_id, coverage, verbatim), one row for each document and
    benchmark item that it holds.

    coverage is the share of the item's template windows found in one alignment
    with consistent placeholders.  It is ``min_coverage`` or more, or less where
    the document quotes ``MIN_QUOTE`` words in a row.  verbatim tells whether every
    placeholder has the item's own value.  Items too short or too full of
    placeholders for a window are found as a whole; those under ``MIN_WORDS_WITHIN``
    words, such as a name or "yes", only where they fill a line of their own.  Null
    and empty texts match nothing, nor do documents with a null id; repeated rows
    count once; other columns are ignored.
    """
    items = materialize(item_windows(benchmark, item_id, item_text).withColumnRenamed("key", "item_id").distinct(), "benchmark-windows")
    known = items.select("hash").distinct()
    only = None
    if known.count() <= MAX_SHARED_WINDOWS:
        only = np.sort(known.toPandas()["hash"].to_numpy(np.int64).view(np.uint64))
    whole = sorted(r.whole for r in items.where("whole <> 0").select("whole").distinct().collect())
    found = document_windows(docs, doc_id, text, whole, only).withColumnRenamed("key", "doc_id").where("doc_id is not null")
    # Overlapping blocks of a document, so long that each alignment lies within one.
    reach = F.col("tokens") + 2 * (WINDOW_WORDS + F.floor(F.col("tokens") / 4)) + 1
    block = F.floor(F.col("position") / reach)
    matched = (
        found.join(items, "hash")
        .withColumn("block", F.explode(F.array(block, block - 1)))
        .groupBy("doc_id", "item_id", "total", "tokens", "block")
        .agg(F.collect_set(F.struct("position", "item_position", "slots", "item_slots")).alias("matches"))
        .where(F.size("matches") >= F.least(F.col("total") * min_coverage, F.lit(-(-MIN_QUOTE // WINDOW_WORDS))))
        .drop("block")
    )
    ids = ", ".join(f"{c} {matched.schema[c].dataType.simpleString()}" for c in ("doc_id", "item_id"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 64):
                part = batch.slice(begin, 64)
                results = [align(r["matches"], r["total"], r["tokens"], min_coverage) for r in part.select(["matches", "total", "tokens"]).to_pylist()]
                kept = pa.array([i for i, r in enumerate(results) if r], pa.int64())
                coverage, verbatim = zip(*filter(None, results)) if len(kept) else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(kept), part.column("item_id").take(kept), pa.array(coverage, pa.float64()), pa.array(verbatim, pa.bool_())],
                    names=["doc_id", "item_id", "coverage", "verbatim"],
                )

    return (
        matched.mapInArrow(judge, f"{ids}, coverage double, verbatim boolean")
        .groupBy("doc_id", "item_id")
        .agg(F.max("coverage").alias("coverage"), F.max("verbatim").alias("verbatim"))
    )
