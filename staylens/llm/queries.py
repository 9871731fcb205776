"""The corpus operators applied to whole tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.decontaminate import benchmark_overlaps
from staylens.llm.language_id import fit_languages, identify_languages
from staylens.llm.lexical_search import best_documents
from staylens.llm.license_scan import scan_licenses
from staylens.llm.log_bilinear import score_documents
from staylens.llm.near_dedup import near_duplicates
from staylens.llm.phrase_removal import remove_phrases
from staylens.llm.repeat_removal import remove_repeats
from staylens.llm.token_codec import encode_and_decode
from staylens.llm.token_counts import count_tokens
from staylens.llm.topk_search import top_k
from staylens.llm.toxicity import fit_toxicity, score_toxicity


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches by inner product for every hundredth vector id."""
    return top_k(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1024."""
    return count_tokens(_table(spark, tables_dir, "documents"), tokenizer_file())


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded, as digests of the ids and of the text."""
    decoded = encode_and_decode(_table(spark, tables_dir, "documents"), tokenizer_file())
    return decoded.select(
        "doc_id",
        F.expr("cast(octet_length(ids) / 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, changed in a few words at most."""
    return benchmark_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by 85 in 100 shared three-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), width=3, percent=85)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licenses and license notices in every document."""
    return scan_licenses(_table(spark, tables_dir, "documents"))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 bytes that an earlier document holds."""
    cleaned = remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _part(parts: int):
    """Part of a document's split into ``parts``, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, _table(spark, tables_dir, "labels"), _part(3) != 1)
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", (_part(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a known one."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_languages(docs, _part(4) != 2)
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_part(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_shares").alias("shares"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, learned from four fifths of them."""
    scored = score_documents(_table(spark, tables_dir, "documents"), _part(5) != 1)
    return scored.select("doc_id", (_part(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def item_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return best_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def documents_without_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the phrases of 13 words that an earlier document holds."""
    cleaned = remove_phrases(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
