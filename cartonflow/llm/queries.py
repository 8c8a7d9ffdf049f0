"""Each corpus operator over a folder of tables, with its production parameters.

Functions take the session and the folder that holds ``<table>.parquet``.
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartonflow.llm import (
    decontamination,
    filter_audit,
    line_dedup,
    mixing,
    packing,
    quality,
    secrets,
    simhash,
    token_files,
    toxicity,
    url_filter,
    vector_codes,
    vectors,
)
from cartonflow.session import store_root


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Vectors with the number of their near-duplicates and the group they belong to."""
    return vectors.near_duplicate_vectors(spark.read.parquet(f"{base}/embeddings.parquet"), min_cosine=0.98)


def token_file_checksums(spark: SparkSession, base: str) -> DataFrame:
    """Write the token ids of all documents to files, read them back and summarise each document."""
    path = f"{store_root(spark)}/token-files/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    token_files.write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_checksums(spark, path)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 2048)


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of every document, and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(spark.read.parquet(f"{base}/documents.parquet"), words=3, max_bits=3)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words the mix takes of every document, next to its source's target."""
    found = mixing.mix_report(spark.read.parquet(f"{base}/documents.parquet"), weights=(5, 2, 1), most=3)
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    judged = quality.judge_documents(spark.read.parquet(f"{base}/documents.parquet"))
    figures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *figures, "base_failed", "kept")


def shared_line_removal(spark: SparkSession, base: str) -> DataFrame:
    """Lines of every document, how many of them were dropped, and a digest of the text that stays."""
    left = line_dedup.drop_frequent_lines(spark.read.parquet(f"{base}/documents.parquet"), min_docs=10, min_chars=1)
    return left.select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets found in every document: counts by kind, a digest of the plain findings, and all spans."""
    found = secrets.find_secrets(spark.read.parquet(f"{base}/documents.parquet"))
    plain = F.concat(*secrets.STRONG)
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in secrets.STRONG],
        F.sha2(secrets.listed(plain), 256).alias("base_sha256"),
        secrets.listed(F.concat(plain, "linked")).alias("spans"),
    )


#: Sections of sites to keep or leave out of the corpus.
PAGE_RULES: url_filter.Rules = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each web page may enter the corpus, and the rule that says so."""
    judged = url_filter.judge_pages(spark.read.parquet(f"{base}/pages.parquet"), PAGE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of a fifth of them."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.train(docs, spark.read.parquet(f"{base}/labels.parquet").where(~held_out))
    scored = toxicity.score_texts(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def vector_code_table(spark: SparkSession, base: str) -> DataFrame:
    """Every usable vector as four bytes, with the error this makes, alone and over its label."""
    coded, books = vector_codes.compress_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
    digest = F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256")
    return vector_codes.with_label_error(coded).select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", digest)


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that lie in passages of ten words from benchmark items, and the items."""
    docs, items = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "benchmark"))
    return decontamination.find_benchmark_passages(docs, items, width=10).select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def filter_audit_table(spark: SparkSession, base: str) -> DataFrame:
    """What five quality filters remove in every language, for every order they can be applied in."""
    return filter_audit.audit_filters(*(spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels")))
