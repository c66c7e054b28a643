"""The text operators over the corpus tables of a data folder.

Each function takes ``(spark, data_dir)`` and applies one operator, with production
parameters, to its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.config import fresh_output_dir
from reelflow.llm import (
    bpe_codec,
    filter_audit,
    html_extraction,
    language_id,
    line_dedup,
    ngram_join,
    secret_scan,
    source_mixing,
    token_alignment,
    token_counts,
    topk_search,
    vector_dedup,
    warc_archive,
)

HELD_OUT_FOLDS = 5
TOKEN_LIMIT = 4096


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """Content of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that language models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")), F.lit(0)) % HELD_OUT_FOLDS == 0


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` with small sources lifted: all copies, in random order."""
    return source_mixing.mix_sources(_table(spark, data_dir, "documents"))


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of byte-level BPE tokens and digests of the packed ids and
    of the bytes decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    documents = _table(spark, data_dir, "documents")
    decoded = bpe_codec.decode(bpe_codec.encode(documents.select("doc_id", "text"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out of training."""
    documents = _table(spark, data_dir, "documents")
    model = language_id.train(documents.where(~held_out(F.col("doc_id"))))
    predicted = language_id.predict(documents.select("doc_id", "text"), F.col("text"), model)
    return predicted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "language.lang_pred", "language.score")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the counts of secrets of known shapes, a digest of their spans, and
    the spans of all findings."""
    documents = _table(spark, data_dir, "documents")
    found = documents.select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found"))
    shaped = F.filter("found", lambda f: f["kind"] != "entropy")
    return found.select(
        "doc_id",
        *[secret_scan.count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in secret_scan.KINDS if kind != "entropy"],
        F.sha2(secret_scan.span_list(shaped), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("found")).alias("spans"),
        secret_scan.count_kind(F.col("found"), "entropy").alias("n_entropy"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its bytes, its tokens, and whether it exceeds the context limit."""
    documents = _table(spark, data_dir, "documents")
    model = tokenizer_file("piece_bpe_32k.model")
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(F.col("text"), model).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives and read them back: per page the length and digest
    of its payload, its record type, and the page that holds the payload of a revisit."""
    folder = fresh_output_dir(spark, "archives")
    index = warc_archive.write_archives(_table(spark, data_dir, "pages"), folder)
    records = warc_archive.read_records(index, folder)
    return records.select(
        "page_id",
        F.coalesce(F.octet_length("payload").cast("long"), F.col("payload_bytes")).alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-scored vectors for every hundredth one, searched among all."""
    vectors = _table(spark, data_dir, "embeddings")
    return topk_search.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of nearly parallel vectors with the same label."""
    return vector_dedup.near_vectors(_table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of documents that share most of their five-word n-grams."""
    return ngram_join.near_duplicate_texts(_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` with only the first of all lines that are alike, and the number of
    lines removed from each."""
    return line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order."""
    return filter_audit.audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how the tokens of two public tokenizers overlap, and how common its pairs
    of tokens are among all documents."""
    first, second = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return token_alignment.align_tokens(_table(spark, data_dir, "documents"), first, second)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_extraction.extract_texts(_table(spark, data_dir, "pages"))
