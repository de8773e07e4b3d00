"""The operations over whole stored tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import byte_bpe, exact_dedup, language, licenses, packing, quality, secrets, simhash, url_filter, vectors, warc
from tally.llm.vocabularies import tokenizer_file
from tally.session import job_dir
from tally.sources.tables import read_table

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, a row per piece with a checksum of its ids."""
    packed = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition and token measures of every document, and whether it is kept."""
    report = quality.quality_report(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return report.select(*first, *[c for c in report.columns if c not in first])


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: four-word shingles, at most four bits apart."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per pattern, all spans as text and a checksum of the patterns' spans."""
    found = secrets.scan_documents(read_table(spark, tables_dir, "documents"))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"] != "model")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"), count("model"),
    )


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays of its text, the number of copies and the text's SHA-256."""
    return exact_dedup.duplicate_groups(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def encoded_and_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as byte-level BPE ids and back: token count and checksums of the ids and the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(read_table(spark, tables_dir, "documents"), ranks)
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return licenses.find_notices(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back: what each record says about its payload."""
    pages = read_table(spark, tables_dir, "pages")
    rows = pages.select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    archives = warc.write_archives(warc.with_revisits(rows), job_dir(spark, "archives"))
    return warc.read_archives(spark, archives).select(
        F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("refers_to").cast("bigint").alias("refers_to"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by a checksum of the id, is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.learn(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.cross_entropy", "found.accepted")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding among those with a cosine of 0.9 or more, whatever their labels."""
    return vectors.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), threshold=0.9)
