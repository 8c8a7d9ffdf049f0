"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

STORE_CONF = "spark.cartonflow.store"


def store_root(spark: SparkSession) -> str:
    """Folder for published tables, outboxes and quarantines.

    Taken from ``spark.cartonflow.store`` when set, else a ``cartonflow``
    folder inside the cluster's ``spark.checkpoint.dir``, else inside the
    session's warehouse folder.  On a cluster each of these names storage
    that every executor shares.
    """
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/cartonflow"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cartonflow"


def checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def tune(spark: SparkSession) -> SparkSession:
    """Settings the jobs rely on: adaptive execution and its skew handling."""
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def cut_lineage(df, purpose: str = "scratch"):
    """Materialise ``df`` once so every later use sees the same rows.

    Uses ``checkpoint()`` into the cluster's checkpoint folder when one is
    set, else writes the frame under the store folder and reads it back.
    """
    import uuid

    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = f"{store_root(spark)}/scratch/{purpose}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
