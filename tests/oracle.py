"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("trips", "zones", "file_listing", "expected_inputs", "trip_feed")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def same_multiset(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    ls = sorted((tuple(_norm(v) for v in r) for r in left), key=_sort_key)
    rs = sorted((tuple(_norm(v) for v in r) for r in right), key=_sort_key)
    for a, b in zip(ls, rs):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return False, f"first difference: {a} vs {b}"
    return True, ""


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    """Rows through Arrow: fast for wide results, and NULL stays distinct from NaN."""
    table = df.toArrow()
    return df.columns, [tuple(r.values()) for r in table.to_pylist()]


def _connection(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
}


def compare(df, folder: str, sql: str, rel: float = 1e-9) -> tuple[bool, str]:
    """Same columns and the same multiset of rows; doubles may differ by ``rel``.

    Exact equality is tested first inside DuckDB (EXCEPT ALL both ways over the Arrow result);
    only when that finds a difference are rows compared one by one with the tolerance.
    """
    table = df.toArrow()
    con = _connection(folder)
    con.execute(f"CREATE TEMP TABLE expected AS {sql}")
    described = con.execute("DESCRIBE expected").fetchall()
    d_cols = [r[0] for r in described]
    if list(df.columns) != d_cols:
        return False, f"columns differ: {df.columns} vs {d_cols}"
    d_types = [DUCKDB_TYPES.get(r[1], r[1]) for r in described]
    s_types = [t for _, t in df.dtypes]
    if s_types != d_types:
        return False, f"types differ: {list(zip(d_cols, s_types, d_types))}"
    con.register("actual", table)
    counts = con.execute(
        "SELECT (SELECT count(*) FROM actual), (SELECT count(*) FROM expected), "
        "(SELECT count(*) FROM (SELECT * FROM actual EXCEPT ALL SELECT * FROM expected)), "
        "(SELECT count(*) FROM (SELECT * FROM expected EXCEPT ALL SELECT * FROM actual))"
    ).fetchall()[0]
    if counts[0] != counts[1]:
        return False, f"row counts differ: {counts[0]} vs {counts[1]}"
    if counts[2] == 0 and counts[3] == 0:
        return True, ""
    s_rows = [tuple(r.values()) for r in table.to_pylist()]
    d_rows = con.execute("SELECT * FROM expected").fetchall()
    return same_multiset(s_rows, d_rows, rel)
