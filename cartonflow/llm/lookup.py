"""Joins with tables that are small on most inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_counted(rows: DataFrame, table: DataFrame, on: Column | str, how: str = "inner", most: int = 200_000) -> DataFrame:
    """Join ``rows`` with a materialised ``table``, which is broadcast if it has at most ``most`` rows.

    A broadcast leaves ``rows`` where they are, so a key that holds a large
    share of them needs no care.  A larger table is joined by a shuffle, whose
    hot partitions adaptive execution splits.
    """
    return rows.join(F.broadcast(table) if table.count() <= most else table, on, how)
