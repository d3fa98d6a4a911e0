"""The corpus operators over the tables of a folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.llm import (
    filter_audit,
    fingerprints,
    language_model,
    lines,
    mixing,
    near_duplicates,
    online_packing,
    packing,
    repeats,
    rules,
    token_files,
    whitening,
)
from clickyield.operators.numbering import Key, with_positions
from clickyield.session import scratch_path


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def _tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def cycled_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources of ``docs`` in order of their names, NULL last."""
    sources = docs.select("source").distinct()
    return with_positions(sources, [Key("source", nulls_last=True)], "at", buckets=1).select("source", (F.col("at") % 3 + 1).alias("weight"))


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    docs = _documents(spark, base)
    mixed = mixing.mix_sources(docs, cycled_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def dedupe_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the line passages that the corpus had before."""
    return lines.dedupe_lines(_documents(spark, base)).select("doc_id", "text", "n_lines", "n_removed")


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """The training sequence of every piece of every document, near duplicates apart."""
    docs = _documents(spark, base)
    return packing.pack(docs, groups=near_duplicates.group_rows(docs))


def judge_quality(spark: SparkSession, base: str) -> DataFrame:
    """Text counts and the verdict of the learned quality rules for every document."""
    docs = _documents(spark, base)
    found = rules.fit_rules(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return rules.judge(docs.select("doc_id", "text"), found).drop("text")


def fingerprint_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how near they are."""
    return fingerprints.fingerprint_edits(_documents(spark, base))


def tokenize_documents(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token-id files, and describe each document as read back."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_documents(spark, base), path, _tokenizer_file())
    return token_files.read_token_files(spark, path)


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicates(_documents(spark, base), width=4)


def score_language(spark: SparkSession, base: str) -> DataFrame:
    """The log probability of every document by word counts and by the language model."""
    return language_model.score_texts(_documents(spark, base))


def find_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Passages of 50 words or more that the corpus has more than once."""
    return repeats.repeated_passages(_documents(spark, base))


def audit_filters(spark: SparkSession, base: str) -> DataFrame:
    """What five document filters remove in each language, in every order that they can run in."""
    return filter_audit.audit_filters(filter_audit.failure_counts(_documents(spark, base), spark.read.parquet(f"{base}/labels.parquet")))


def pack_tokens(spark: SparkSession, base: str) -> DataFrame:
    """The training sequence of every piece of every document's token ids."""
    return online_packing.pack_tokens(_documents(spark, base), _tokenizer_file())


def whiten_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The eight largest principal components of every embedding, scaled to unit variance."""
    return whitening.whiten(spark.read.parquet(f"{base}/embeddings.parquet"))
