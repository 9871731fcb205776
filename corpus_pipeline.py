"""Turns a table of documents into clean, tokenised training text in five stages.

``run(spark, tables_dir)`` reads ``documents`` and ``benchmark`` from the folder. The
result of each stage is written as Parquet in the session's shared folder and read
again, so a lost executor repeats a part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.decontaminate import without_benchmark
from staylens.llm.language_id import fit_languages, identify_languages
from staylens.llm.near_dedup import near_duplicates
from staylens.llm.queries import tokenizer_file
from staylens.llm.repeat_removal import remove_repeats
from staylens.llm.token_codec import encode_and_decode
from staylens.session import fresh_folder


def in_a_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents mostly in one language; a missing ``lang`` is filled in.

    Null texts and texts without a letter go, and so do those in which no language has
    half of the words. Where no language could be learned, the others all stay and a
    missing ``lang`` stays null.
    """
    model = fit_languages(docs, F.lit(True))
    found = identify_languages(docs.where(F.col("text").rlike(r"\p{L}")), model)
    known = F.when(F.col("lang_pred") != "und", F.col("lang_pred"))
    mostly_one = found.where(known.isNull() | (F.col("lang_score") >= 0.5))
    return mostly_one.withColumn("lang", F.coalesce("lang", known)).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the least id of each group of near-duplicates.

    Rows without an id stay; rows with one id are one document and stay together.
    """
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those left empty go."""
    cut = remove_repeats(docs, as_text=True).where("n_removed = 0 or kept != ''")
    changed = F.col("n_removed") > 0
    shortened = cut.withColumn("n_chars", F.when(changed, F.length("kept")).otherwise(F.col("n_chars")))
    return shortened.withColumn("text", F.when(changed, F.col("kept")).otherwise(F.col("text"))).select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def tokenised(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, its language, and the text the ids decode to."""
    decoded = encode_and_decode(docs, tokenizer_file(), keep=("lang",))
    return decoded.withColumn("n_tokens", F.expr("cast(octet_length(ids) / 4 as bigint)"))


STAGES = [
    ("language", in_a_language),
    ("near_duplicates", without_near_copies),
    ("repeated_passages", without_repeats),
    ("benchmark_passages", without_benchmark_passages),
    ("tokens", tokenised),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokenised documents that all stages keep."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name)
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
