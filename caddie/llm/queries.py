"""Corpus jobs over a data folder: each function takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caddie.llm.jaccard_join import similar_groups
from caddie.llm.language_id import identify_languages, learn_languages
from caddie.llm.line_dedup import drop_boilerplate
from caddie.llm.minhash_dedup import near_duplicates
from caddie.llm.packing import pack_documents
from caddie.llm.quality_rules import assess_quality
from caddie.llm.sentencepiece_codec import roundtrip_digests
from caddie.llm.sharding import assign_shards, write_shards
from caddie.llm.topk_search import quantised, top_k
from caddie.llm.vector_codes import encode_vectors, learn_codebooks
from caddie.llm.warc import archive_records, register_warc
from caddie.session import new_work_dir

SHARD_BYTES = 64 * 2**20


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files and report every record as read back from them."""
    register_warc(spark)
    path = new_work_dir(spark, "archive")
    archive_records(_table(spark, data_dir, "pages")).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").load(path)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    stored = F.col("record_type") == "response"
    return records.select(
        number("record_id").alias("page_id"),
        F.when(stored, F.length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
        "target_uri",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = learn_languages(docs.where(~held_out).select("text", "lang"))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth embedding, among all embeddings."""
    vectors = quantised(_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def piece_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents as SentencePiece ids, decode them again, and report both as digests."""
    return roundtrip_digests(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.75 or more."""
    return similar_groups(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances from real text and the verdict for every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return assess_quality(docs, keep_text=False).select("doc_id", "quality.*")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents in shards of at most 64 MiB of text, and list what each shard holds."""
    docs = _table(spark, data_dir, "documents")
    placed = assign_shards(docs, "doc_id", F.octet_length("text"), SHARD_BYTES)
    written = write_shards(placed, new_work_dir(spark, "document-shards"))
    rows = written.select("doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("text_bytes"))
    return rows.join(rows.groupBy("shard").agg(F.sum("text_bytes").alias("shard_bytes")), "shard").select(
        "doc_id", "shard", "text_bytes", "shard_bytes"
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that stand on more than a tenth of their site's pages."""
    return drop_boilerplate(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 2048 tokens."""
    packed = pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents, and which one of each group stays."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as a code of 16 bytes, with the error this makes for it and for its label."""
    vectors = quantised(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", scale=256, keep=("label",))
    codebooks = learn_codebooks(vectors)
    listed = ",".join(str(x) for entries in codebooks for x in entries.ravel().tolist())
    path = new_work_dir(spark, "vector-codes")
    encode_vectors(vectors, codebooks).write.parquet(f"{path}/codes")
    codes = spark.read.parquet(f"{path}/codes")
    codes.groupBy("label").agg(F.sum("error").alias("label_error")).write.parquet(f"{path}/labels")
    labels = spark.read.parquet(f"{path}/labels").withColumnRenamed("label", "of")
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256")
    )
