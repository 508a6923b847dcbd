"""From raw documents to packed training sequences, one written table per stage.

Each stage takes the rows that the one before kept. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.llm import exact_dedup, packing, quality, secrets, simhash, tables
from farelens.runtime import run_dir


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model, learnt from the labels, rejects."""
    return quality.keep_good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials in the texts; every document stays."""
    return secrets.mask_secrets(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents, with their token ids, in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tables.tokenizer_file("byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("quality", good_documents),
    ("exact_dedup", distinct_documents),
    ("near_dedup", dissimilar_documents),
    ("secrets", documents_without_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``data_dir`` and return the last one's table.

    Every stage is written below a new folder in the shared storage and read
    again, so a later stage never repeats an earlier one.
    """
    folder = run_dir(spark, "corpus_pipeline")
    docs = tables.documents(spark, data_dir)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
