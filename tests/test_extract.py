"""Extract load counts against an independent DuckDB count, on the odd-rows copy."""

from __future__ import annotations

import os

import duckdb
import pytest

from cartonflow.plans import jobs
from cartonflow.sources.tables import IDENTITY, SCHEMAS
from tests.conftest import data_dir


def expected(folder: str, name: str) -> tuple[int, int, int, int]:
    con = duckdb.connect()
    path = os.path.join(folder, f"{name}.parquet")
    cols = []
    for f in SCHEMAS[name].fields:
        cols.append(f"NULLIF({f.name}, '') AS {f.name}" if f.dataType.simpleString() == "string" else f.name)
    ident = ", ".join(IDENTITY[name])
    null_ident = " OR ".join(f"{c} IS NULL" for c in IDENTITY[name])
    sql = f"""
    WITH n AS (SELECT {", ".join(cols)} FROM read_parquet('{path}')),
    d AS (SELECT DISTINCT * FROM n),
    k AS (SELECT {ident}, count(*) AS variants FROM d GROUP BY {ident})
    SELECT (SELECT count(*) FROM n), (SELECT count(*) FROM n) - (SELECT count(*) FROM d),
           (SELECT count(*) FROM d WHERE {null_ident}
              OR ({ident}) IN (SELECT ({ident}) FROM k WHERE variants > 1))
    """
    read, rep, rej = con.execute(sql).fetchone()
    return read, rep, rej, read - rep - rej


@pytest.mark.parametrize("folder", ["odd"])
def test_extract_counts(spark, folder):
    base = os.path.join(data_dir(), folder)
    got = {r.table_name: (r.rows_read, r.rows_repeated, r.rows_rejected, r.rows_kept)
           for r in jobs.warehouse_extract_load(spark, base).collect()}
    assert set(got) == set(SCHEMAS)
    for name in SCHEMAS:
        assert got[name] == expected(base, name), name
