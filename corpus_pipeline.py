"""Turn raw documents into packed training sequences, one stage after the other.

Each stage reads what the one before it kept, and its result is written to the shared
checkpoint folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from customer_value.llm.credentials import fit_randomness, labelled_samples, mask_secrets
from customer_value.llm.decontamination import drop_leaks
from customer_value.llm.language import UNKNOWN, fit_language_model, identify_language
from customer_value.llm.near_duplicates import drop_near_duplicates
from customer_value.llm.packing import pack_documents
from customer_value.session import scratch_path
from customer_value.sources.readers import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without a language and fill in missing language codes."""
    found = docs.withColumn("_found", identify_language("text", fit_language_model(docs))["lang"])
    return found.where(F.col("_found") != UNKNOWN).withColumn("lang", F.coalesce("lang", "_found")).drop("_found")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return drop_leaks(docs, spark.read.parquet(table_path(base_dir, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets in the texts and count their characters anew."""
    masked = docs.withColumn("text", mask_secrets("text", fit_randomness(labelled_samples(docs))))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place the documents in training sequences, with the vocabulary in $TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``base_dir``."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
