"""Corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

Tokenizer files are read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyscope.llm import (
    decontaminate, language_model, near_duplicates, personal_data, piece_codec, piece_counts, quality_rules,
    repeated_spans, similar_vectors, site_quality, token_files, vector_codes,
)
from tallyscope.session import run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return _table(spark, folder, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under the corpus's own language model."""
    return language_model.score_documents(_table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return repeated_spans.without_repeats(_table(spark, folder, "documents"))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text, its source, and its source's part in its language."""
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    labels = _table(spark, folder, "labels").select("doc_id", good.alias("good"))
    return site_quality.site_quality(_table(spark, folder, "documents"), labels, F.col("source"), F.col("lang"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return near_duplicates.duplicate_classes(_table(spark, folder, "documents"))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    return piece_codec.encoding_digests(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal_data.personal_data(_table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def count_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy word-piece counts of every document."""
    starts, rests = piece_counts.sentencepiece_vocabulary(_tokenizer("piece_bpe_32k.model"))
    return piece_counts.piece_counts(_table(spark, folder, "documents"), starts, rests)


def write_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to ORC files, and list where each document lies in them."""
    path = run_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), path)
    return token_files.token_spans(spark, path)


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules and likelihood ratio of every document."""
    return quality_rules.quality_verdicts(_table(spark, folder, "documents"), trusted_ids(spark, folder))


def find_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of near-duplicate vectors for every vector."""
    return similar_vectors.similar_vectors(_table(spark, folder, "embeddings"))


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Short code of every vector and what it loses, also summed by label."""
    return vector_codes.codes_by_label(_table(spark, folder, "embeddings"))
