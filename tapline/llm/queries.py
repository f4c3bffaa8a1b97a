"""Runnable queries over a folder of text tables.

Each function takes a session and ``root``, the folder that holds
``documents``, ``pages``, ``labels``, ``benchmark`` and ``embeddings`` as Parquet tables, and
returns a DataFrame with a row for each row of its table unless it says
otherwise. Vocabulary files come from ``tokenizers``, by default the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm import (
    collocations, decontaminate, exact_dedup, filter_audit, html_text, near_dedup, packing, passages, personal_data, quality, sharding,
    token_counts, vector_dedup,
)

VOCABULARY = "word_bpe_49k.json"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def vocabulary_path(tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of identical texts; the document with the largest id stays."""
    return exact_dedup.copy_groups(read_table(spark, root, "documents"), keep="largest")


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens, a row for each piece."""
    return packing.pack(read_table(spark, root, "documents"), vocabulary_path(tokenizers))


def mixed_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt out to 16 shards of equal row counts and equal mixtures of sources."""
    rows = read_table(spark, root, "documents").select(
        "doc_id", "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.mixed_shards(rows, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"), width=4)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in a passage of 35 words found elsewhere too."""
    return passages.remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """A row for each document and benchmark item that it contains, edited by a fifth at most."""
    return decontaminate.find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def token_counts_of_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than 2,048 tokens."""
    return token_counts.count_tokens(read_table(spark, root, "documents"), vocabulary_path(tokenizers))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of each page."""
    return html_text.extract_text(read_table(spark, root, "pages"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores from a model that never sees the labels of the held-out third of documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, root, "labels").filter(~held_out)
    return quality.quality_scores(read_table(spark, root, "documents"), labels).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts, a digest of the basic spans, and all spans."""
    return personal_data.find_personal_data(read_table(spark, root, "documents")).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_url", "n_account")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each source, at each step of every order."""
    return filter_audit.audit_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best."""
    return collocations.collocations(read_table(spark, root, "documents"))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.95 or more."""
    return vector_dedup.similar_vectors(read_table(spark, root, "embeddings"))
