"""Order-insensitive comparison of a Spark result with reference SQL in DuckDB.

Spark writes its result as Parquet; DuckDB compares it with the reference
rows as multisets (``EXCEPT ALL`` both ways), so large results never pass
through Python. Doubles are rounded and timestamps compared as UTC instants.
"""

from __future__ import annotations

import tempfile

import duckdb

DIGITS = 6


def _normalized(con: duckdb.DuckDBPyConnection, relation: str) -> tuple[list[str], str]:
    cols = con.execute(f"DESCRIBE {relation}").fetchall()
    exprs = []
    for name, typ, *_ in cols:
        q = f'"{name}"'
        if typ in ("DOUBLE", "FLOAT", "REAL") or typ.startswith("DECIMAL"):
            exprs.append(f"round({q}::DOUBLE, {DIGITS}) AS {q}")
        elif typ.startswith("TIMESTAMP"):
            exprs.append(f"{q}::TIMESTAMPTZ AS {q}")
        else:
            exprs.append(q)
    return [c[0] for c in cols], f"SELECT {', '.join(exprs)} FROM {relation}"


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """Spark's rows equal the rows of ``sql`` run on ``con``, as multisets."""
    out = tempfile.mkdtemp(prefix="tidewater-cmp-")
    spark_df.write.mode("overwrite").parquet(out + "/got")
    con.execute(f"CREATE OR REPLACE TEMP VIEW got AS SELECT * FROM read_parquet('{out}/got/*.parquet')")
    con.execute(f"CREATE OR REPLACE TEMP TABLE want AS {sql}")
    got_cols, got_sql = _normalized(con, "got")
    want_cols, want_sql = _normalized(con, "want")
    assert got_cols == want_cols, (got_cols, want_cols)
    n_got = con.execute("SELECT count(*) FROM got").fetchall()[0][0]
    n_want = con.execute("SELECT count(*) FROM want").fetchall()[0][0]
    extra = con.execute(f"SELECT * FROM ({got_sql} EXCEPT ALL {want_sql}) LIMIT 5").fetchall()
    missing = con.execute(f"SELECT * FROM ({want_sql} EXCEPT ALL {got_sql}) LIMIT 5").fetchall()
    assert not extra and not missing and n_got == n_want, (
        f"rows differ: spark={n_got} reference={n_want}\nextra in spark: {extra}\nmissing from spark: {missing}"
    )
