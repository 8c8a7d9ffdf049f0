"""Final print jobs: the label text a spooler prints for each print command."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonflow import config


def label_texts(responses: DataFrame) -> DataFrame:
    """Captured label text per URL; the latest capture wins."""
    return (
        responses.filter(F.col("kind") == "label")
        .groupBy(F.col("key").alias("label_url"))
        .agg(F.max_by("payload", "seq").alias("label_text"))
    )


def print_job_output(
    decisions: DataFrame, texts: DataFrame, errors: DataFrame, job_suffix: str = config.PRINT_JOB_SUFFIX
) -> DataFrame:
    """One job per print command whose label is reused or an error label.

    Reused labels print the captured text of their URL; error decisions print
    their error label.  Empty or missing text gives no job, and commands that
    still wait for a carrier reply (create, refetch, upgrade) give none here.
    """
    reuse = decisions.filter(F.col("decision") == "reuse").join(texts, "label_url", "left").select(
        "file_path", "line_no", "printer", "tc_lpn_id", F.col("label_text").alias("zpl"), F.lit("label").alias("source")
    )
    err = decisions.filter(F.col("decision") == "error").join(
        errors.select("file_path", "line_no", "zpl"), ["file_path", "line_no"], "left"
    ).select("file_path", "line_no", "printer", "tc_lpn_id", "zpl", F.lit("error").alias("source"))
    jobs = reuse.unionByName(err).filter(F.col("zpl").isNotNull() & (F.col("zpl") != ""))
    return jobs.select(
        "file_path",
        "line_no",
        "printer",
        F.concat(F.col("tc_lpn_id"), F.lit(job_suffix)).alias("job_name"),
        F.lit(1).alias("copies"),
        "zpl",
        "source",
    )
