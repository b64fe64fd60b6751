"""Compare a Spark result with DuckDB SQL over the same tables, as multisets.

The Spark side is written to Parquet and both sides are compared inside
DuckDB with ``EXCEPT ALL``, so large results never pass through Python.
"""

from __future__ import annotations

import tempfile

import duckdb

TABLES = ("client_log", "rule_log", "ad_log", "partner_log")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _normalized(con, relation: str, columns: list[str]) -> str:
    types = dict(con.execute(f"SELECT column_name, column_type FROM (DESCRIBE SELECT * FROM {relation})").fetchall())
    parts = []
    for c in columns:
        t = types[c].upper()
        if t.startswith("TIMESTAMP"):
            parts.append(f'CAST("{c}" AS TIMESTAMPTZ) AS "{c}"')
        elif t in ("DOUBLE", "FLOAT") or t.startswith("DECIMAL"):
            parts.append(f'round(CAST("{c}" AS DOUBLE), 9) AS "{c}"')
        elif t in ("INTEGER", "BIGINT", "HUGEINT", "SMALLINT"):
            parts.append(f'CAST("{c}" AS BIGINT) AS "{c}"')
        else:
            parts.append(f'"{c}"')
    return f"SELECT {', '.join(parts)} FROM {relation}"


def assert_same(df, data_dir: str, sql: str) -> int:
    """Assert the Spark DataFrame equals the SQL result as a multiset; returns the row count."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/result"
    df.write.parquet(path)
    con = duck(data_dir)
    con.execute(f"CREATE VIEW spark_raw AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE VIEW sql_raw AS {sql}")
    columns = df.columns
    con.execute(f"CREATE VIEW s AS {_normalized(con, 'spark_raw', columns)}")
    con.execute(f"CREATE VIEW o AS {_normalized(con, 'sql_raw', columns)}")
    only_s = con.execute("SELECT * FROM (SELECT * FROM s EXCEPT ALL SELECT * FROM o) LIMIT 5").fetchall()
    only_o = con.execute("SELECT * FROM (SELECT * FROM o EXCEPT ALL SELECT * FROM s) LIMIT 5").fetchall()
    n_s = con.execute("SELECT count(*) FROM s").fetchone()[0]
    n_o = con.execute("SELECT count(*) FROM o").fetchone()[0]
    if only_s or only_o or n_s != n_o:
        raise AssertionError(f"{n_s} Spark rows vs {n_o} SQL rows\nonly in Spark: {only_s}\nonly in SQL: {only_o}")
    return n_s
