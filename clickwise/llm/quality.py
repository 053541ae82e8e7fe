"""Rule-based text quality, compiled into one Spark projection.

``THRESHOLDS`` is a table of ratios with the range each may take.  It is turned
into a single boolean expression over built-in functions, so a corpus is judged
in one pass without a shuffle and without Python on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.arrow import unused

# White space that separates words: space, tab, line feed, vertical tab, form
# feed and carriage return.
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

# Frequent function words of the supported languages; running text holds some.
STOP_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "as", "was", "on", "by", "this"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "sur"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una"),
}

# ratio: (least, most); None leaves a side open.
THRESHOLDS = {
    "mean_word_length": (2.0, 15.0),
    "symbols_per_word": (None, 0.2),
    "stop_word_ratio": (0.02, None),
    "duplicate_line_ratio": (None, 0.5),
    "repeated_word_ratio": (None, 0.3),
    "upper_case_ratio": (None, 0.6),
}

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice.

    Sorting the windows by hash and position brings equal ones together, so the
    count takes n log n steps.
    """
    count = F.size(words) - 2
    windows = F.when(
        count > 1,
        F.transform(
            F.sequence(F.lit(0), count - 1),
            lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
        ),
    ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))

    def hits(s: Column) -> Column:
        def same(window: Column, j: Column) -> Column:
            return F.coalesce(window["h"] == F.get(s, j)["h"], F.lit(False))

        return F.transform(F.filter(s, lambda w, j: same(w, j - 1) | same(w, j + 1)), lambda w: w["i"])

    def covered(positions: Column) -> Column:
        return F.aggregate(
            F.transform(positions, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(positions, j + 1) - p, F.lit(3)))),
            F.lit(0).cast("bigint"),
            lambda total, n: total + n,
        )

    return _let(F.sort_array(_let(F.sort_array(windows), hits)), covered)


def _let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _within(name: str, low: float | None, high: float | None) -> Column:
    ratio = F.col(f"ratios.{name}")
    checks = [ratio >= low] if low is not None else []
    checks += [ratio <= high] if high is not None else []
    return reduce(Column.__and__, checks, F.lit(True))


def judge_quality(
    docs: DataFrame,
    text: str = "text",
    thresholds: dict[str, tuple[float | None, float | None]] | None = None,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """``docs`` with counts, a struct of ratios and two verdicts.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long),
    ratios, base_failed (under ``min_words`` words, or more than half of the
    words repeat) and kept (base passed and every ratio in its range).  A null
    or empty text has no words and fails.  Columns that already have these
    names are replaced; repeated rows are judged alike.
    """
    thresholds = THRESHOLDS if thresholds is None else thresholds
    own = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratios", "base_failed", "kept"}
    split, lines, stops, upper = (unused(docs, f"_{name}") for name in ("words", "lines", "stops", "upper"))
    body = F.coalesce(F.col(text), F.lit(""))
    stop = F.array(*[F.lit(w) for w in sorted({w for words in STOP_WORDS.values() for w in words})])
    trimmed = F.btrim(body, F.lit(SPACES))
    kept = [c for c in docs.columns if c.lower() not in own]
    words = docs.select(
        *kept,
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t\n\x0B\f\r]+")).alias(split),
        F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias(lines),
    )
    counted = words.select(
        *kept,
        F.size(split).cast("bigint").alias("n_words"),
        F.length(F.translate(body, SPACES, "")).cast("bigint").alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col(split)).alias("n_repeat_words"),
        F.size(lines).alias(lines),
        F.size(F.filter(split, lambda w: F.array_contains(stop, F.lower(w)))).alias(stops),
        F.length(F.regexp_replace(body, r"\P{Lu}+", "")).alias(upper),
    )
    n = F.greatest(F.col("n_words"), F.lit(1))
    rated = counted.select(
        *kept, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.struct(
            (F.col("word_chars") / n).alias("mean_word_length"),
            (F.col("n_symbols") / n).alias("symbols_per_word"),
            (F.col(stops) / n).alias("stop_word_ratio"),
            (F.col("n_dup_lines") / F.greatest(F.col(lines), F.lit(1))).alias("duplicate_line_ratio"),
            (F.col("n_repeat_words") / n).alias("repeated_word_ratio"),
            (F.col(upper) / F.greatest(F.col("word_chars"), F.lit(1))).alias("upper_case_ratio"),
        ).alias("ratios"),
        ((F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))).alias("base_failed"),
    )
    verdict = reduce(Column.__and__, (_within(k, *v) for k, v in thresholds.items()), ~F.col("base_failed"))
    return rated.withColumn("kept", verdict)
