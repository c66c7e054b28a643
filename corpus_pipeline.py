"""From raw documents to token ids of a training mixture.

Each stage works on what the one before it kept, which is written out in between:

1. ``languages`` drops texts without a recognisable language.
2. ``lines`` removes lines that occur elsewhere, and documents of which none is left.
3. ``near_duplicates`` keeps one document of each group that shares most n-grams.
4. ``mixture`` repeats or leaves out documents so that small sources gain weight.
5. ``tokens`` encodes the texts and checks that decoding gives them back.

``run`` applies them to the ``documents`` table of a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm import bpe_codec, language_id, line_dedup, ngram_join, source_mixing
from reelflow.llm.queries import tokenizer_file
from reelflow.llm.stored import stored

# Texts whose best language is less likely than this are rejected.
LEAST_SCORE = 0.5


def languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told, learned from those with a known one."""
    model = language_id.train(docs)
    predicted = language_id.predict(docs, F.col("text"), model, "_language")
    known = (F.col("_language.lang_pred") != language_id.UNKNOWN) & (F.col("_language.score") >= LEAST_SCORE)
    return predicted.where(known).drop("_language")


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated lines; those that consisted of them are dropped."""
    rest = line_dedup.drop_repeated_lines(docs, removed="_removed")
    emptied = (F.col("_removed") > 0) & ~F.col("text").rlike(r"[\p{L}\p{N}]")
    return rest.where(~emptied).withColumn("n_chars", F.length("text").cast("long")).drop("_removed")


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.drop_near_duplicates(docs)


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated by their source's rate, in random order."""
    return source_mixing.mix_sources(docs, copy_col=None)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Per document its packed token ids, their number, and whether they decode to it."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    # Stored in between, so that no task needs a process for encoding and one for decoding at once.
    encoded = stored(bpe_codec.encode(docs.select("doc_id", "source", "text", digest.alias("digest")), ranks), "token-ids")
    decoded = bpe_codec.decode(encoded, ranks)
    same = F.sha2("decoded", 256) == F.col("digest")
    return decoded.select("doc_id", "source", F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids", same.alias("decodes"))


STAGES = [
    ("languages", languages),
    ("lines", lines),
    ("near_duplicates", near_duplicates),
    ("mixture", mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of the mixture made from the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
