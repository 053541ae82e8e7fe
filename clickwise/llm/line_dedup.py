"""Removal of repeated and nearly repeated lines, in built-in functions only.

A line goes when an equal line, or one within a few edits, comes earlier in the
corpus.  Longer lines may differ in more edits, up to ``max_edits``, but never in a
digit: another date or price is another fact.  Near lines are found by a segment-partition join: of a line cut
into ``max_edits`` + 1 segments, a line that near must hold at least one
unchanged.  Segments are indexed by number and line length, and each line
probes the substrings that could be a segment of a line of its length or
shorter.  Where very many lines share a segment, what is left of them without it is
cut into segments again, until few enough meet.  Pairs whose letter pairs differ too
much are ruled out, and a banded bit-parallel edit distance then verifies the rest,
each pair once.

Lines travel as hashes.  Texts are only shuffled for candidates and for the
final rewrite.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.likely import with_likely_key as _with_likely_key
from clickwise.session import materialize

MAX_EDITS = 2
#: Shorter lines go only when they are equal: few edits make any of them another.
MIN_CHARS = 3 * (MAX_EDITS + 1)
#: Code points a line must have for each edit.
CHARS_PER_EDIT = MIN_CHARS
#: Most segment keys that are sent to every executor; of more, only a filter is.
MAX_SHARED_KEYS = 1_000_000
#: Pairs of lines under one segment from which on the lines are told apart by a
#: second segment.
MAX_PAIRS = 250_000


def _with_segment_keys(lines: DataFrame, max_edits: int, text: str = "line", group: str | None = None, places: bool = False) -> DataFrame:
    """``lines`` with a row for each (key, index) pair k of the line: index keys
    name its own segments, the others the substrings that may be a segment of an
    equally long or shorter line.

    Segments are equally long; up to ``max_edits`` characters at the end belong to
    none.  Lengths are columns of their own, which keeps the generated code of the
    keys small enough for the JVM to compile.  Keys are equal only within a value of
    column ``group``, or among lines with the same digits.  With ``places``, k also has
    the part's begin (from 0) and size.
    """
    parts, keys = max_edits + 1, []
    same = F.col(group) if group else F.xxhash64(F.regexp_replace(text, "[^0-9]+", ""))
    lines = lines.withColumn("_chars", F.length(text)).withColumn("_same", same)
    lines = lines.withColumns({f"_size{shorter}": F.floor((F.col("_chars") - shorter) / parts).cast("int") for shorter in range(parts)})
    for shorter in range(parts):
        size = F.col(f"_size{shorter}")
        for i in range(parts):
            for shift in range(max(-i, shorter - (max_edits - i)), min(i, shorter + max_edits - i) + 1):
                key = F.xxhash64("_same", F.col("_chars") - shorter, F.lit(i), F.substring(text, size * i + (1 + shift), size))
                place = [(size * i + shift).alias("begin"), size.alias("size")] if places else []
                keys.append(F.struct(key.alias("key"), F.lit(shorter == 0 and shift == 0).alias("index"), *place))
    return lines.withColumn("k", F.explode(F.array(*keys))).drop("_chars", "_same", *[f"_size{shorter}" for shorter in range(parts)])


def within_edits(a: Column, b: Column, max_edits: int) -> Column:
    """Whether two strings, neither of them empty, are at most ``max_edits``
    edits apart.

    Only ``max_edits`` diagonals on each side of the main one of the distance
    table can matter.  For each number of edits e, an integer tells by one bit a
    diagonal whether the current row's cell there is at most e.  The next row
    then takes a few bit operations for each e, whatever the width of the band.
    """
    fields = [f"e{e}" for e in range(max_edits + 1)]

    def next_row(row: Column, equal: Column) -> Column:
        cells = [row["e0"].bitwiseAND(equal)]
        for fewer, field in zip(map(row.getField, fields), fields[1:]):  # and one edit more: replace, delete or insert
            edited = fewer.bitwiseOR(F.shiftright(fewer, 1)).bitwiseOR(F.shiftleft(cells[-1], 1))
            cells.append(row[field].bitwiseAND(equal).bitwiseOR(edited))
        return F.struct((row["i"] + 1).alias("i"), *[cell.alias(field) for cell, field in zip(cells, fields)])

    def close(others: Column) -> Column:
        def step(row: Column, char: Column) -> Column:
            # The diagonals on which b has the same character.
            equal = reduce(Column.bitwiseOR, [
                F.when(F.get(others, row["i"] + (d - max_edits)) == char, 1 << d).otherwise(0) for d in range(2 * max_edits + 1)
            ])
            # No cell left within max_edits: the strings are too far apart.
            return F.when(row[fields[-1]] == 0, row).otherwise(F.aggregate(F.array(equal), row, next_row))

        first = F.struct(F.lit(0).alias("i"), *[F.lit(((2 << e) - 1) << max_edits).alias(field) for e, field in enumerate(fields)])
        last = F.aggregate(F.split(a, ""), first, step)[fields[-1]]
        return F.getbit(last, F.length(b) - F.length(a) + max_edits) == 1

    near_length = F.abs(F.length(a) - F.length(b)) <= max_edits
    return F.when(near_length, F.exists(F.array(F.split(b, "")), close)).otherwise(False)


def letter_pairs(line: Column) -> Column:
    """For each of 64 buckets, whether the line holds an odd number of letter pairs
    that fall in it.  An edit changes four bits at most."""

    def bits(chars: Column) -> Column:
        pairs = F.transform(chars, lambda c, i: F.pmod(F.xxhash64(c, F.get(chars, i + 1)), F.lit(64)).cast("int"))
        return F.aggregate(pairs, F.lit(0).cast("bigint"), lambda odd, at: odd.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), at)))

    # The array around the characters has them split once, not for every pair.
    return F.get(F.transform(F.array(F.split(line, "")), bits), F.lit(0))


def _lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """doc_id, place and hashes of the lines that aren't blank; the two hashes
    together identify a line."""
    split = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(F.col(text), "\n")).alias("place", "line"))
    return split.where(F.col("line").rlike(r"(?U)\S")).select("doc_id", "place", "line", F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("g"))


def near_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """(h, g) hashes of the lines that have a different line with the same digits
    before them, both of ``min_chars`` code points or more, and no further apart than
    ``max_edits`` and an edit for every ``CHARS_PER_EDIT`` code points of the shorter."""
    lines = _lines(docs, doc_id, text).where(F.length("line") >= min_chars)
    keyed = _with_segment_keys(lines, max_edits)
    # Keys under which two different lines meet.  This is a sum over all lines,
    # combined before the shuffle, however often a line is repeated.
    live = materialize(
        keyed.groupBy("k.key").agg(F.min("h").alias("low"), F.max("h").alias("high"), F.max("k.index").alias("index"))
        .where("low <> high and index").select("key"),
        "line-keys",
    )
    shared = live.count() <= MAX_SHARED_KEYS
    rows = keyed.select("doc_id", "place", "line", "h", "g", "k.*")
    # Rows hold a line's text once for each of its segments, many times the corpus in all.
    rows = rows.join(F.broadcast(live), "key") if shared else _with_likely_key(rows, live)
    met = rows.groupBy("key", "index", "h", "g", "line").agg(F.min(F.struct("doc_id", "place")).alias("first"))
    candidates = materialize(
        (met if shared else met.join(live, "key", "left_semi")).withColumn("pairs", letter_pairs(F.col("line"))),
        "line-candidates",
    )
    large = materialize(
        candidates.groupBy("key").agg((F.count_if("index") * F.count("*")).alias("pairs")).where(F.col("pairs") > MAX_PAIRS).select("key"),
        "large-line-groups",
    )
    if large.isEmpty():
        return _later(_likely_pairs(candidates, candidates, max_edits), max_edits)

    lines = candidates.join(large, "key", "left_semi").select("h", "g", "line", "first", "pairs").distinct()
    crowded = materialize(
        _with_segment_keys(lines, max_edits, places=True).select("*", "k.key", "k.index", _without_part("line").alias("rest")).drop("k")
        .join(large, "key", "left_semi"),
        "crowded-lines",
    )
    # Most lines of a large group of near copies are near its first line.  They
    # needn't meet each other then, only lines that are still open.
    side = ("line", "first", "h", "g")
    heads = crowded.groupBy("key").agg(F.min_by(F.struct(*side, "pairs"), "first").alias("b"))
    with_first = (
        crowded.select("key", F.struct(*side, "pairs").alias("a")).join(heads, "key")
        .where("a.first <> b.first and a.line <> b.line").where(_alike(F.col("a.pairs"), F.col("b.pairs"), max_edits))
    )
    found = materialize(_later(with_first, max_edits), "lines-near-the-first")
    crowded = materialize(crowded.join(found.withColumn("closed", F.lit(True)), ["h", "g"], "left").fillna(False, ["closed"]), "crowded-lines")

    pairs = _likely_pairs(*[candidates.join(large, "key", "left_anti")] * 2, max_edits)
    for rows in _told_apart(crowded, max_edits):
        pairs = pairs.union(_likely_pairs(rows.where("not closed"), rows, max_edits)).union(_likely_pairs(rows.where("closed"), rows.where("not closed"), max_edits))
    return found.union(_later(pairs, max_edits)).distinct()


def _without_part(text: str) -> Column:
    """``text`` without the part whose place k tells."""
    return F.concat(F.substring(text, F.lit(1), F.col("k.begin")), F.substring(text, F.col("k.begin") + F.col("k.size") + 1, F.length(text)))


def _alike(a: Column, b: Column, max_edits: int) -> Column:
    """Whether letter pairs allow two lines to be near."""
    return F.bit_count(a.bitwiseXOR(b)) <= 4 * max_edits


def _likely_pairs(indexed: DataFrame, probing: DataFrame, max_edits: int) -> DataFrame:
    """(a, b): lines of both tables that meet under a key and may be near; a is the
    shorter one.  Equally long lines meet in both directions; once is enough."""
    a, b = (
        df.select("key", F.struct("line", "first", "h", "g").alias(side), F.col("pairs").alias(f"pairs_{side}"))
        for df, side in ((indexed.where("index"), "a"), (probing, "b"))
    )
    ordered = "a.first <> b.first and (length(a.line) < length(b.line) or length(a.line) = length(b.line) and a.line < b.line)"
    return a.join(b, "key").where(ordered).where(_alike(F.col("pairs_a"), F.col("pairs_b"), max_edits)).select("a", "b")


def _later(pairs: DataFrame, max_edits: int) -> DataFrame:
    """(h, g) of the later line of each pair (a, b) that is near.  Similar lines meet
    under several keys; each pair is compared once."""
    likely = pairs.groupBy("a.h", "a.g", F.col("b.h").alias("hb"), F.col("b.g").alias("gb")).agg(F.first("a").alias("a"), F.first("b").alias("b"))
    shorter, near = F.least(F.length("a.line"), F.length("b.line")), F.lit(False)
    for edits in range(1, max_edits + 1):
        # Each number of edits is tried only for lines that may have no more.
        most = shorter < (edits + 1) * CHARS_PER_EDIT if edits < max_edits else F.lit(True)
        near = near | (most & (shorter >= edits * CHARS_PER_EDIT if edits > 1 else F.lit(True)) & within_edits(F.col("a.line"), F.col("b.line"), edits))
    later = F.when(F.col("a.first") > F.col("b.first"), F.struct("a.h", "a.g")).otherwise(F.struct("b.h", "b.g"))
    return likely.where(near).select(later.alias("later")).select("later.h", "later.g").distinct()


def _meetings(rows: DataFrame, *keys: str) -> DataFrame:
    """How many pairs with an open line each key would compare, where there are any."""
    closed = F.count_if(F.col("index") & F.col("closed")) * F.count_if("closed")
    different = F.min("h") != F.max("h")
    return rows.groupBy(*keys).agg((F.count_if("index") * F.count("*") - closed).alias("meetings"), different.alias("different")).where("meetings > 0 and different").drop("different")


def _told_apart(rows: DataFrame, max_edits: int) -> list[DataFrame]:
    """``rows`` under keys that fewer lines share.

    Near lines with a common part are as near without it, so what is left of them
    (``rest``) has a common segment, too.  No near pair is lost.  A long common part
    spans several segments, so a group goes on with finer keys even where these don't
    yet lower the number of pairs, but not where they raise it, as among near copies
    and when nothing is left to cut.
    """
    done = []
    while True:
        groups = materialize(_meetings(rows, "key"), "line-groups")
        done.append(rows.join(groups.where(F.col("meetings") <= MAX_PAIRS), "key", "left_semi"))
        large = groups.where(F.col("meetings") > MAX_PAIRS)
        if large.isEmpty():
            return done
        parents = rows.join(large, "key", "left_semi").withColumnsRenamed({"key": "parent", "index": "indexed"})
        finer = _with_segment_keys(parents, max_edits, "rest", "parent", places=True).withColumn("rest", _without_part("rest"))
        finer = materialize(finer.select("*", "k.key", (F.col("k.index") & F.col("indexed")).alias("index")).drop("k", "indexed"), "finer-line-keys")
        live = materialize(_meetings(finer, "parent", "key"), "finer-line-groups")
        cost = live.groupBy(F.col("parent").alias("key")).agg(F.sum("meetings").alias("finer"))
        split = materialize(large.join(cost, "key", "left").select("key", (F.coalesce("finer", F.lit(0)) <= 1.25 * F.col("meetings")).alias("split")), "split-line-groups")
        done.append(rows.join(split.where("not split"), "key", "left_semi"))
        parted = split.where("split").select(F.col("key").alias("parent"))
        rows = finer.join(live.join(parted, "parent", "left_semi"), ["parent", "key"], "left_semi").drop("parent")


def deduplicate_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """``docs`` without lines that come earlier in the same or nearly the same
    form, with the number removed in n_removed_lines (long).

    Earlier means a smaller doc_id, or the same document further up.  Nearly the
    same is explained at ``near_lines``.  Lines under ``min_chars`` code points, which must be at least three times
    ``max_edits`` + 1, go only when an equal line came earlier.  Blank lines
    always stay.  A null text stays null.  Documents may end
    up empty.  Rows that share a doc_id count as one place, so copies of a row
    lose the same lines; rows with a null doc_id come first and stay whole.
    An existing column n_removed_lines is replaced.
    """
    if min_chars < 3 * (max_edits + 1):
        raise ValueError("min_chars must be at least 3 * (max_edits + 1)")
    lines = materialize(_lines(docs, doc_id, text).drop("line"), "lines")
    near = near_lines(docs, doc_id, text, max_edits, min_chars).withColumn("near", F.lit(True))
    repeated = (
        lines.groupBy("h", "g").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"))
        .join(near, ["h", "g"], "left").where("n > 1 or near")
    )
    removed = (
        lines.join(repeated, ["h", "g"]).where(F.col("near") | (F.struct("doc_id", "place") != F.col("first")))
        .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("place").alias("_places"))
    )
    plain = docs.drop("n_removed_lines", "_id", "_places")
    kept = F.filter(F.split(F.col(text), "\n"), lambda line, i: ~F.array_contains("_places", i))
    return (
        plain.join(removed, plain[doc_id] == removed["_id"], "left")
        .withColumn(text, F.when(F.col("_places").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
        .withColumn("n_removed_lines", F.greatest(F.size(F.coalesce("_places", F.array().cast("array<int>"))), F.lit(0)).cast("bigint"))
        .drop("_id", "_places")
    )
