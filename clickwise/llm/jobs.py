"""The corpus operators applied to stored tables.

Each function takes (spark, data_dir), where data_dir holds one Parquet table
per name: documents, pages, benchmark.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.contamination import find_contamination
from clickwise.llm.divergence import source_divergence
from clickwise.llm.language import label_languages, train_languages
from clickwise.llm.line_dedup import deduplicate_lines
from clickwise.llm.main_text import extract_main_text
from clickwise.llm.packing import pack_documents
from clickwise.llm.personal_data import find_personal_data, train_detector
from clickwise.llm.quality import judge_quality
from clickwise.llm.repeats import remove_repeats
from clickwise.llm.search import search_documents
from clickwise.llm.similar_sets import group_similar_sets
from clickwise.llm.simhash import group_near_duplicates
from clickwise.llm.urls import judge_urls

#: Host, path and verdict of each rule for page URLs.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
TOKENIZER = "byte_bpe_50k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file() -> str:
    """The tokenizer of packed sequences, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a
    checksum of its token ids."""
    pieces = pack_documents(read(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = judge_quality(read(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, winning rule and verdict of every page."""
    return judge_urls(read(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, which language models don't learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from a model of the labelled
    documents that aren't held out."""
    docs = read(spark, data_dir, "documents")
    model = train_languages(docs.where(~held_out(F.col("doc_id"))))
    return label_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = extract_main_text(read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("bigint").alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = group_near_duplicates(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the items they hold."""
    return find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document.  The counts and
    base_sha256 cover strict finds, ``spans`` also those of the trained trees."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train_detector(docs))
    strict = F.filter("pii_spans", lambda s: s["strict"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, ("email", "ip", "card", "phone")),
        F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("pii_spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that came earlier in the corpus."""
    return deduplicate_lines(read(spark, data_dir, "documents")).select("doc_id", "text", "n_removed_lines")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without strings that came earlier."""
    kept = remove_repeats(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and group of every document, linked by shared shingles."""
    return group_similar_sets(read(spark, data_dir, "documents"))


def source_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each source's wording differs from other sources and its language."""
    return source_divergence(read(spark, data_dir, "documents"))
