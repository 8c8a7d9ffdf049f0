"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it left and
the folder of the tables, and returns a DataFrame.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartonflow.llm import line_dedup, mixing, packing, quality, simhash
from cartonflow.llm.queries import tokenizer_file
from cartonflow.session import store_root


def _measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove bad lines and the documents that fail the rules."""
    return _measured(quality.clean_documents(docs))


def shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that ten or more documents share."""
    return _measured(line_dedup.without_frequent_lines(docs, min_docs=10, min_chars=1))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, words=3, max_bits=3)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents until sources have their target weights."""
    return mixing.mixed_documents(docs, weights=(5, 2, 1), most=3)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 2048)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", shared_lines),
    ("near-duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written as Parquet and read by the next."""
    folder = f"{store_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
