"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it left, as written Parquet: quality rules, exact
duplicates, near duplicates, secrets, packing. ``run`` applies them to the documents of a folder of tables.

    from corpus_pipeline import run
    sequences = run(spark, "/data/warehouse")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import exact_dedup, packing, quality, secrets, simhash
from tally.llm.vocabularies import tokenizer_file
from tally.session import job_dir
from tally.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, tokenizer_file("piece_bpe_32k.model"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every distinct text."""
    return exact_dedup.deduplicate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return simhash.keep_first(docs, shingle_words=4, max_bits=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in the text replaced by a mark."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), length=2048)


STAGES = [
    ("quality rules", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, each stage's result written to the checkpoint folder and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), job_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
