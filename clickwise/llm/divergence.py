"""How the wording of each source differs from its language and its neighbours.

A term's divergence depends on nothing but how often its source and its language
use it.  Terms are therefore grouped by these two counts, the few distinct
(source count, language count) cells are evaluated and ranked by the number of
terms they hold, and only cells that reach the report are expanded to terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.session import materialize

#: Documents of a language that must hold a term.
MIN_DOCUMENTS = 30
#: Added to every count, so that an unused term has a share too.
SMOOTHING = 5
#: Shares are whole numbers of this part.
SCALE = 1_000_000_000
TOP_TERMS = 50
#: Bytes of text after which a task hands on its counts.
FLUSH_BYTES = 32 << 20

#: ASCII letters in lower case and all bytes of other characters stay; the rest separates terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_counts(docs: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents of each term.

    Every source of a language also has a row with an empty term and zeros.
    Tasks add up their own counts first, so a source that holds most documents
    sends no more rows than others.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[tuple, Counter] = defaultdict(Counter)
        holders: dict[tuple, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (language, origin), terms in uses.items():
                n = len(terms) + 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([language] * n, pa.string()), pa.array([origin] * n, pa.string()), pa.array([b"", *terms], pa.binary()),
                        pa.array([0, *terms.values()], pa.int64()), pa.array([0, *map(holders[language, origin].__getitem__, terms)], pa.int64()),
                    ],
                    names=["lang", "source", "term", "n", "docs"],
                )
            uses.clear()
            holders.clear()

        held = 0
        for batch in batches:
            for value, *group in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                body = value.as_py()
                terms, key = body.translate(_LETTERS).split(), tuple(group)
                uses[key].update(terms)
                holders[key].update(set(terms))
                held += len(body)
                if held > FLUSH_BYTES:
                    yield from counted()
                    held = 0
        yield from counted()

    def filled(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(""))

    rows = docs.select(filled(text).cast("binary").alias("text"), filled(lang).alias("lang"), filled(source).alias("source"))
    return (
        rows.mapInArrow(count, "lang string, source string, term binary, n bigint, docs bigint")
        .groupBy("lang", "source", F.col("term").cast("string").alias("term"))
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    )


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all occurrences, in decimals that can't overflow."""
    size = F.greatest(total + SMOOTHING * terms, F.lit(1)).cast("decimal(20,0)")
    return 1 + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(20,0)"), size)


def _top_terms(found: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms of each source that it uses more than its language does."""
    p = _share(F.col("n"), F.col("group_total"), F.col("terms"))
    q = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    cells = (
        found.groupBy("lang", "source", "n", "lang_n").agg(F.count("*").alias("held"))
        .join(groups, ["lang", "source"])
        .select("lang", "source", "n", "lang_n", "held", (p - q).alias("value")).where("value > 0")
    )
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    # Each value holds a term at least, so no more than ``top`` values matter.
    values = (
        cells.groupBy("lang", "source", "value").agg(F.sum("held").alias("held"))
        .withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= top)
        .withColumn("before", F.sum("held").over(best_first.rowsBetween(Window.unboundedPreceding, 0)) - F.col("held"))
        .where(F.col("before") < top).select("lang", "source", "value")
    )
    return (
        found.join(cells.join(values, ["lang", "source", "value"]).drop("held"), ["lang", "source", "n", "lang_n"])
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term")))
        .where(F.col("rank") <= top)
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    )


def _source_pairs(found: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed difference of each two sources of a language over all terms.

    Most terms are missing in one source or both.  The sum starts as if all were
    missing in both, is corrected by the counts of each source alone, and then by
    the terms that both use, again grouped by their two counts.
    """
    unused = _share(F.lit(0), F.col("group_total"), F.col("terms"))
    sides = groups.select("lang", "source", "terms", "group_total", unused.alias("unused"))

    def side(df: DataFrame, mark: str) -> DataFrame:
        return df.select("lang", *[F.col(c).alias(f"{c}_{mark}") for c in df.columns if c != "lang"])

    def gap(x: str, y: str) -> Column:
        return F.abs(F.col(x) - F.col(y))

    pairs = side(sides, "a").join(side(sides, "b"), "lang").where("source_a <> source_b")
    counts = found.groupBy("lang", "source", "n").agg(F.count("*").alias("held")).join(sides, ["lang", "source"])
    counts = counts.select("lang", "source", "held", "unused", _share(F.col("n"), F.col("group_total"), F.col("terms")).alias("p"))
    alone = (
        side(counts, "a").join(side(sides, "b"), "lang").where("source_a <> source_b")
        .groupBy("lang", "source_a", "source_b").agg(F.sum(F.col("held_a") * (gap("p_a", "unused_b") - gap("unused_a", "unused_b"))).alias("alone"))
    )
    used = found.select("lang", "term", "source", "n")
    both = (
        used.select("lang", "term", F.col("source").alias("source_a"), F.col("n").alias("n_a"))
        .join(used.select("lang", "term", F.col("source").alias("source_b"), F.col("n").alias("n_b")), ["lang", "term"])
        .where("source_a < source_b").groupBy("lang", "source_a", "source_b", "n_a", "n_b").agg(F.count("*").alias("held"))
        .join(pairs, ["lang", "source_a", "source_b"])
        .withColumn("p_a", _share(F.col("n_a"), F.col("group_total_a"), F.col("terms_a")))
        .withColumn("p_b", _share(F.col("n_b"), F.col("group_total_b"), F.col("terms_b")))
        .groupBy("lang", "source_a", "source_b")
        .agg(F.sum(F.col("held") * (gap("p_a", "p_b") - gap("p_a", "unused_b") - gap("unused_a", "p_b") + gap("unused_a", "unused_b"))).alias("alone"))
    )
    corrections = alone.unionByName(both)
    turned = corrections.select("lang", F.col("source_b").alias("source_a"), F.col("source_a").alias("source_b"), "alone")
    summed = corrections.unionByName(turned).groupBy("lang", "source_a", "source_b").agg(F.sum("alone").alias("change"))
    value = F.col("terms_a") * gap("unused_a", "unused_b") + F.coalesce("change", F.lit(0))
    return (
        pairs.join(summed, ["lang", "source_a", "source_b"], "left")
        .select("lang", F.col("source_a").alias("source"), F.lit("pair").alias("part"), F.col("source_b").alias("item"), value.cast("bigint").alias("value"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    )


def source_divergence(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    min_documents: int = MIN_DOCUMENTS,
    top: int = TOP_TERMS,
) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of a language.

    Terms are runs of letters, with A-Z lower-cased; a language keeps those that
    ``min_documents`` of its documents hold.  A term's share is its smoothed part
    of a billion occurrences.  Part ``pair`` ranks the other sources of the language
    by the summed difference of all shares, part ``term`` the ``top`` terms whose
    share in the source exceeds that in the language.  Equal values go by item.

    Null text, language and source count as empty ones.  A language without kept
    terms has pairs of value 0 and no terms; an only source has no pairs.
    Repeated rows count each time, other columns are ignored.
    """
    counts = materialize(term_counts(docs, text, lang, source), "term-counts")
    kept = materialize(
        counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= min_documents).drop("docs"),
        "kept-terms",
    )
    found = materialize(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "source-terms")
    groups = materialize(
        counts.select("lang", "source").distinct()
        .join(kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total")), "lang", "left")
        .join(found.groupBy("lang", "source").agg(F.sum("n").alias("group_total")), ["lang", "source"], "left")
        .fillna(0, ["terms", "lang_total", "group_total"]),
        "sources",
    )
    return _source_pairs(found, groups).unionByName(_top_terms(found, groups, top))
