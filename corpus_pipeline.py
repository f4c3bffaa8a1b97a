"""From raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before it kept, and the
folder that holds the tables ``labels`` and ``benchmark``. Its result is written
as Parquet and read again for the next stage, so a stopped run loses one stage at
most and no stage depends on the plans of earlier ones. All stages but the last
keep every column of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapline.llm import decontaminate, exact_dedup, near_dedup, packing, quality
from tapline.llm.queries import read_table, vocabulary_path
from tapline.session import scratch_path

#: Words of the shortest benchmark item that drops a document. One to three words, such as an
#: answer or a name, are common in texts that never saw the benchmark; ``find_items`` lists them too.
LEAK_WORDS = 4


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text: the one with the smallest id."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    dropped = near_dedup.near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item of ``LEAK_WORDS`` words or more, not even a slightly edited one."""
    return decontaminate.drop_documents_with_items(docs, read_table(spark, sf_dir, "benchmark"), min_words=LEAK_WORDS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents and their places in sequences of at most 4,096 tokens."""
    return packing.pack(docs, vocabulary_path(None))


STAGES = [
    ("quality", drop_poor),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
