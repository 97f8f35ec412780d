"""Compare a Spark result with a DuckDB reference query over the same tables."""

import datetime as dt
import math

import duckdb

from feedpulse.sources.tables import SCHEMAS, table_path


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SCHEMAS:
        con.execute(f"create view {t} as select * from read_parquet('{table_path(root, t)}')")
    return con


def assert_same(df, con, sql: str):
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    rel = con.sql(sql)
    want = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)
    assert df.columns == rel.columns
    missing = set(want) - set(got)
    extra = set(got) - set(want)
    assert got == want, f"{len(got)} vs {len(want)} rows; extra {list(extra)[:3]}; missing {list(missing)[:3]}"
