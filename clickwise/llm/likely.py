"""A filter that drops rows before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the filter in words of 64 bits, a power of two.
FILTER_WORDS = 1 << 20


def with_likely_key(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` whose key is among ``keys``, and a few others.  Keys are 64-bit hashes.

    One bit for each value that a part of the key can have drops nearly all rows that
    aren't needed where they are, however many keys there are.
    """
    word, bit = F.shiftrightunsigned("key", 6).bitwiseAND(F.lit(FILTER_WORDS - 1)), F.col("key").bitwiseAND(F.lit(63)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bits = keys.groupBy(word.alias("_word")).agg(F.bit_or(one).alias("_bits"))
    likely = rows.withColumn("_word", word).join(F.broadcast(bits), "_word").where(F.getbit("_bits", bit) == 1)
    return likely.drop("_word", "_bits")
