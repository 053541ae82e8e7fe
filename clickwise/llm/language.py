"""Language identification with spans of mixed-language text.

Every word is scored in each language by its letter trigrams.  The script of
the word narrows the languages that may claim it.  Viterbi then labels the
words of a document, paying a penalty for each change of language, so single
odd words don't break a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.arrow import append_columns, slices
from clickwise.session import materialize

BUCKETS = 1 << 16
#: Cost of a change of language, in units of log-probability.
SWITCH_PENALTY = 12.0
#: A language may claim a script that makes up this share of its letters.
MIN_SCRIPT_SHARE = 0.001
#: Most cells of a model's table, which goes to every executor (400 languages with
#: all buckets).  With more languages, neighbouring buckets share a cell.
MAX_CELLS = 400 * BUCKETS

# First code point of each range and its script; other letters are "other".
SCRIPTS = (
    (0x0041, 0x024F, "latin"), (0x0370, 0x03FF, "greek"), (0x0400, 0x052F, "cyrillic"),
    (0x0530, 0x058F, "armenian"), (0x0590, 0x05FF, "hebrew"), (0x0600, 0x077F, "arabic"),
    (0x0900, 0x097F, "devanagari"), (0x0980, 0x09FF, "bengali"), (0x0B80, 0x0BFF, "tamil"),
    (0x0E00, 0x0E7F, "thai"), (0x10A0, 0x10FF, "georgian"), (0x1E00, 0x1EFF, "latin"),
    (0x3040, 0x30FF, "kana"), (0x3400, 0x9FFF, "han"), (0xAC00, 0xD7AF, "hangul"),
)
SCRIPT_NAMES = ("other", *dict.fromkeys(name for _, _, name in SCRIPTS))


@dataclass
class LanguageModel:
    """languages; log-probability of each cell of trigram buckets [language, cell];
    which scripts a language uses [script, language]; the binary logarithm of the
    number of buckets in a cell."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray
    shift: int = 0


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: its lower-case letter (0: no letter), its script."""
    lower = np.zeros(0x110000, np.uint32)
    for i in range(0x20000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            lower[i] = ord(low) if len(low) == 1 else i
    lower[0x20000:0x32000] = np.arange(0x20000, 0x32000)
    script = np.zeros(0x110000, np.uint8)
    for first, last, name in SCRIPTS:
        script[first : last + 1] = SCRIPT_NAMES.index(name)
    return lower, script


@dataclass
class _Words:
    bucket: np.ndarray  # of each letter
    first: np.ndarray  # index of each word's first letter among the letters
    begin: np.ndarray  # its offset in the joined text
    end: np.ndarray
    script: np.ndarray
    document: np.ndarray
    offsets: np.ndarray  # of the documents in the joined text


def _words(texts: list[str | None]) -> _Words:
    lower, scripts = _letters()
    texts = [t or "" for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    points = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    padded = np.zeros(len(points) + 2, np.uint32)
    padded[1:-1] = lower[points]
    at = np.flatnonzero(padded) - 1
    before, here, after = padded[at], padded[at + 1], padded[at + 2]
    bucket = ((before * np.uint32(0x9E3779B1) + here) * np.uint32(0x85EBCA6B) + after) * np.uint32(0xC2B2AE35) >> np.uint32(16)
    first = np.flatnonzero(before == 0)
    last = np.flatnonzero(after == 0)
    begin = at[first]
    return _Words(bucket, first, begin, at[last] + 1, scripts[points[begin]], np.searchsorted(offsets, begin, "right") - 1, offsets)


def train_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """A model of every non-null ``lang`` value, counted over all rows of
    ``docs`` with a text.  Only trigram and script counts reach the driver, about
    ``MAX_CELLS`` at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for part, begin, n in slices(batch.column(0), 4 << 20):
                words = _words(part.to_pylist())
                lengths = np.diff(np.append(words.first, len(words.bucket)))
                owner = langs[begin : begin + n]
                for name in set(owner):
                    mine = (owner == name)[words.document]
                    total = totals.setdefault(name, np.zeros(BUCKETS + len(SCRIPT_NAMES), np.int64))
                    total[:BUCKETS] += np.bincount(words.bucket[np.repeat(mine, lengths)], minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(words.script[mine], lengths[mine], len(SCRIPT_NAMES)).astype(np.int64)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(total[used])], names=["lang", "feature", "n"])

    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    counts = known.mapInArrow(count, "lang string, feature int, n bigint").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    counts = materialize(counts, "language-counts")
    languages = sorted(r.lang for r in counts.select("lang").distinct().collect())
    shift = 0
    while len(languages) * (BUCKETS >> shift) > MAX_CELLS and BUCKETS >> shift > 1:
        shift += 1
    cells = BUCKETS >> shift
    table = np.zeros((len(languages), cells + len(SCRIPT_NAMES)))
    cell = F.when(F.col("feature") < BUCKETS, F.shiftright("feature", shift)).otherwise(F.col("feature") - BUCKETS + cells)
    found = counts.groupBy("lang", cell.alias("cell")).agg(F.sum("n").alias("n")).toArrow()
    rows = np.searchsorted(languages, found["lang"].to_numpy()) if languages else np.zeros(0, int)
    table[rows, found["cell"].to_numpy()] = found["n"].to_numpy()
    trigrams, scripts = table[:, :cells] + 0.5, table[:, cells:]
    weights = np.log(trigrams / trigrams.sum(1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, weights, (scripts >= MIN_SCRIPT_SHARE * scripts.sum(1, keepdims=True)).T & (scripts.T > 0), shift)


def _viterbi(scores: np.ndarray, first: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of each word.  Documents advance together, one word at a
    time, longest first, so that each step is one array operation."""
    order = np.argsort(-counts, kind="stable")
    first, counts = first[order], counts[order]
    states = scores.shape[1]
    total = np.zeros((len(counts), states), np.float32)
    stays = np.ones(scores.shape, bool)
    best = np.zeros(len(scores), np.int32)
    active = np.searchsorted(-counts, -np.arange(counts[0] if len(counts) else 0), "left")
    for t, n in enumerate(active):
        at, now = first[:n] + t, total[:n]
        top = now.argmax(1)
        other = now[np.arange(n), top][:, None] - penalty
        stays[at], best[at] = now >= other, top
        total[:n] = np.maximum(now, other) + scores[at]
        total[:n] -= total[:n].max(1, keepdims=True)
    labels, current = np.zeros(len(scores), np.int32), total.argmax(1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at, now = first[:n] + t, current[:n]
        labels[at] = now
        current[:n] = np.where(stays[at, now], now, best[at])
    return labels


def _label(texts: list[str | None], model: LanguageModel, penalty: float) -> list[list]:
    words = _words(texts)
    n, states = len(texts), len(model.languages)
    if not len(words.first) or not states:
        return [["und"] * n, [0.0] * n, [[] for _ in range(n)], [0.0] * n]
    cell = words.bucket >> model.shift
    scores = np.stack([np.add.reduceat(w[cell], words.first) for w in model.weights], 1)
    allowed = model.scripts[words.script]
    scores[~allowed & allowed.any(1, keepdims=True)] -= 1e4
    scores[~allowed.any(1)] = 0
    counts = np.bincount(words.document, minlength=n)
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    labels = _viterbi(scores, first, counts, penalty)
    letters = np.diff(np.append(words.first, len(words.bucket)))
    # Words in a script that no language uses speak for none.
    known = letters * allowed.any(1)
    share = np.bincount(words.document * states + labels, known, n * states).reshape(n, states)
    top, total = share.argmax(1), np.bincount(words.document, letters, n)
    spans: list[list] = [[] for _ in range(n)]
    change = np.flatnonzero(np.append(True, (np.diff(labels) != 0) | (np.diff(words.document) != 0)))
    for i, j in zip(change, np.append(change[1:], len(labels))):
        d = words.document[i]
        spans[d].append((int(words.begin[i] - words.offsets[d]), int(words.end[j - 1] - words.offsets[d]), model.languages[labels[i]]))
    return [
        [model.languages[k] if t else "und" for k, t in zip(top, total)],
        [float(share[i, k] / t) if t else 0.0 for i, (k, t) in enumerate(zip(top, total))],
        spans,
        [float(k / t) if t else 0.0 for k, t in zip(share.sum(1), total)],
    ]


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` with lang_pred, lang_score, lang_spans and lang_known.

    lang_spans lists (begin, end, lang) in code points, end exclusive.
    lang_pred is the language of most letters and lang_score its share of them,
    0 to 1.  lang_known is the share of letters in words whose script some language
    of the model uses; other words count for no language.  A null text, or one without a letter, is ``und`` with score 0 and
    no span.  Columns with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return append_columns(
        docs, text,
        "lang_pred string, lang_score double, lang_spans array<struct<begin:int,end:int,lang:string>>, lang_known double",
        lambda texts: _label(texts, shared.value, penalty),
    )
