"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir) and
returns a DataFrame; all but the last return the columns of ``docs``.  ``run``
writes every step's result to the shared checkpoint folder and reads it again,
so a lost executor repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import jobs
from clickwise.llm.contamination import find_contamination
from clickwise.llm.language import label_languages, train_languages
from clickwise.llm.line_dedup import deduplicate_lines
from clickwise.llm.packing import pack_documents
from clickwise.llm.simhash import group_near_duplicates
from clickwise.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones have.  Those without a
    letter go, and those mostly in a script that no such language uses."""
    model = train_languages(docs.where(~jobs.held_out(F.col("doc_id"))))
    return label_languages(docs, model).where("lang_pred <> 'und' and lang_known >= 0.5").select(*docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that came earlier; n_chars is counted anew."""
    return deduplicate_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = group_near_duplicates(docs)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_first"))
    return docs.join(first, docs["doc_id"].eqNullSafe(first["_first"]), "left_semi")


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return docs.join(find_contamination(docs, jobs.read(spark, data_dir, "benchmark")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents, packed into training sequences."""
    return pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the packed pieces."""
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
