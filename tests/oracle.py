"""Run a query and its SQL statement in DuckDB over the same Parquet tables, and compare."""

from __future__ import annotations

import math
import os

import duckdb


def _norm(v, duck=False, as_map=False):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, duck) for x in v)
    if isinstance(v, dict):
        if duck and not as_map:
            return tuple(_norm(x, duck) for x in v.values())
        return tuple(sorted((k, _norm(x, duck)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def assert_same(df, con, sql: str) -> int:
    maps = {i for i, f in enumerate(df.schema.fields) if f.dataType.typeName() == "map"}
    got = sorted((tuple(_norm(x, as_map=i in maps) for i, x in enumerate(r)) for r in df.collect()), key=repr)
    res = con.execute(sql)
    assert [d[0] for d in res.description] == df.columns
    want = sorted((tuple(_norm(x, True, i in maps) for i, x in enumerate(r)) for r in res.fetchall()), key=repr)
    if got != want:
        only_got = [r for r in got if r not in set(want)][:3]
        only_want = [r for r in want if r not in set(got)][:3]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only query {only_got}; only SQL {only_want}")
    return len(got)
