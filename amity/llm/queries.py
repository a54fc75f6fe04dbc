"""The corpus operators applied to the whole tables of a folder: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from amity.llm import (
    bpe, decontaminate, language, near_dedup, ngram_lm, passages, quality, shingle_join, topk, warc)
from amity.llm.common import table

VOCABULARY = "word_bpe_49k.json"


def vocabulary_file() -> str:
    """The vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup, address and host."""
    return language.page_languages(table(spark, tables_dir, "pages"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded with a word-end BPE vocabulary."""
    return bpe.token_digests(table(spark, tables_dir, "documents"), bpe.read_vocabulary(vocabulary_file()))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page as found again in newly written web archives."""
    return warc.archive_round_trip(table(spark, tables_dir, "pages"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that aren't held out."""
    return quality.document_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats phrases of the benchmark items."""
    return decontaminate.contamination_digests(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, with the number of texts it is linked to."""
    return shingle_join.near_duplicates(table(spark, tables_dir, "documents"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document, and whether the document is the one that stays."""
    return near_dedup.duplicate_groups(table(spark, tables_dir, "documents"))


def closest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth one, on whole numbers."""
    vectors = topk.integer_vectors(table(spark, tables_dir, "embeddings"))
    return topk.top_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur earlier in the corpus."""
    return passages.passage_digests(table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model counted from those that aren't held out."""
    return ngram_lm.document_scores(table(spark, tables_dir, "documents"))
