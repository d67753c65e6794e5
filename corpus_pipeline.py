"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, data_dir), where ``docs`` is what the stage
before it kept, and returns the table for the next one.  All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caddie.llm.expressions import free_name, with_columns_replaced
from caddie.llm.jaccard_join import similar_groups
from caddie.llm.language_id import UNKNOWN, identify_languages, learn_languages
from caddie.llm.line_dedup import drop_boilerplate
from caddie.llm.packing import pack_documents
from caddie.llm.quality_rules import assess_quality
from caddie.llm.queries import tokenizer_file
from caddie.session import new_work_dir

# Below this confidence a text is taken to be in no language that was learned.
MIN_LANGUAGE_SCORE = 0.5
# From this confidence on, the text decides against a different given language.
SURE_LANGUAGE_SCORE = 0.8


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are long enough, not mostly repeated, and close to real text of their language."""
    verdict = free_name(docs, "_quality")
    return assess_quality(docs, into=verdict).where(F.col(verdict)["kept"]).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognised; a missing ``lang`` is filled in, a clearly wrong one replaced."""
    found, score = free_name(docs, "_found"), free_name(docs, "_score")
    scored = identify_languages(docs, learn_languages(docs), language=found, score=score)
    kept = scored.where((F.col(found) != UNKNOWN) & (F.col(score) >= MIN_LANGUAGE_SCORE))
    lang = F.when(F.col(score) >= SURE_LANGUAGE_SCORE, F.col(found)).otherwise(F.coalesce("lang", found))
    return with_columns_replaced(kept, {"lang": lang}, docs)


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents without their site's repeated lines; ``n_chars`` follows the text."""
    cleaned = drop_boilerplate(docs)
    return with_columns_replaced(cleaned, {"n_chars": F.char_length("text").cast("long")}, docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: that of the smallest id, once.

    Documents are told apart by id and text, so each text of a repeated id is
    judged for itself.  One without an id stays only if its group has no other.
    """
    row = free_name(docs, "_row")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    groups = similar_groups(keyed, id=row).select(row, "component_id").join(keyed.select(row, "doc_id"), row)
    smallest = groups.groupBy("component_id").agg(F.min_by(row, F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias(row))
    path = new_work_dir(spark, "similar")
    smallest.select(row).write.parquet(path)
    return keyed.join(spark.read.parquet(path), row, "left_semi").dropDuplicates([row]).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, one row per piece of a document."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality_rules", keep_good_text),
    ("language_id", keep_known_languages),
    ("line_dedup", drop_site_boilerplate),
    ("similar_documents", keep_one_of_similar),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared checkpoint folder and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"pipeline-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
