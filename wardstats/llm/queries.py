"""The operations of this subpackage applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats.llm import (
    exact_dedup,
    language_id,
    license_scan,
    mixing,
    near_dedup,
    piece_coding,
    secret_scan,
    token_alignment,
    token_counts,
    url_filter,
    vector_dedup,
)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the equal text that stays, and how many share it."""
    return exact_dedup.duplicate_groups(documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the group of near copies it belongs to, on shingles of two words."""
    return near_dedup.near_duplicates(documents(spark, data_dir), words=2, similarity=0.8).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the words a mix of one and a half times the corpus takes from it, sources weighing 5, 2, 1 in turn."""
    return mixing.plan_mix(documents(spark, data_dir)).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from those not held out."""
    docs = documents(spark, data_dir).withColumn("held_out", language_id.held_out(F.col("doc_id"), 4))
    model = language_id.train(docs.where("not held_out"))
    return language_id.classify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def token_lengths(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's length in tokens, and whether it exceeds a context of 2,048; ``tokenizers`` defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(documents(spark, data_dir), path).withColumnRenamed("id", "doc_id")


def piece_ids(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as vocabulary pieces, and whether they decode to the same text; ``tokenizers`` defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_coding.encode_exactly(documents(spark, data_dir).select("doc_id", "text"), path)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan(documents(spark, data_dir)).withColumnRenamed("id", "doc_id")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, as spans."""
    return secret_scan.scan(documents(spark, data_dir)).withColumnRenamed("id", "doc_id")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vector its links at a cosine of 0.9 or more and the group they form."""
    return vector_dedup.linked_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), 0.9).withColumnRenamed("id", "vec_id")


#: Which pages a crawl may keep, by host and path.
URL_RULES = ("block net/", "allow example.net/en/", "block example.com/de/", "allow org/fr/")


def url_verdicts(spark: SparkSession, data_dir: str, rules: tuple[str, ...] = URL_RULES) -> DataFrame:
    """For every page its host and path, the rule that fits best and whether the page is allowed."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return url_filter.judge(pages, url_filter.rule_table(spark, rules)).withColumnRenamed("id", "page_id")


def token_agreement(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers agree in every document; ``tokenizers`` defaults to TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    return token_alignment.agreement(documents(spark, data_dir), *paths).withColumnRenamed("id", "doc_id")
