"""Join a table of checked size to large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def sized(keys: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Materialised ``keys``, marked for broadcast if there are at most ``most``.

    Rows without a key are then dropped where they are scanned; more keys meet
    the rows in a shuffle.
    """
    return F.broadcast(keys) if keys.count() <= most else keys
