"""Compare a Spark result with the job's SQL statement run by DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

from tillroll.schema import LOGS, TABLE_NAMES


def duck_rows(folder: str, sql: str, extra_views: dict[str, str] | None = None):
    con = duckdb.connect()
    for name in [*TABLE_NAMES, *LOGS]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    for name, path in (extra_views or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, datetime.datetime):
        return v
    return v


def normalise(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def _key(row):
    return tuple((v is None, str(type(v)), round(v, 6) if isinstance(v, float) else (v if v is not None else 0)) for v in row)


def assert_same(spark_df, folder: str, sql: str, ordered: bool = True):
    cols, expected = duck_rows(folder, sql)
    got_rows = [tuple(r) for r in spark_df.collect()]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols]
    got, want = normalise(got_rows), normalise(expected)
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), f"row {i}: spark {g} != sql {w}"
            else:
                assert a == b, f"row {i}: spark {g} != sql {w}"
