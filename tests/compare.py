"""Helpers comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb


def duck(data_dir: str):
    con = duckdb.connect()
    for name in ("trip_records", "trip_files", "file_uploads", "taxi_zones"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        if math.isinf(v):
            return (2, "inf" if v > 0 else "-inf")
        return (3, float(f"{v:.9g}"))
    if isinstance(v, (int, decimal.Decimal)):
        return (3, float(f"{float(v):.12g}"))
    if isinstance(v, datetime.datetime):
        return (4, v.isoformat())
    if isinstance(v, datetime.date):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, str([_norm(x) for x in v]))
    return (6, str(v))


def normalise(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def compare_with_sql(df, con, sql: str, ordered: bool = False) -> None:
    rel = con.sql(sql)
    expected_cols = list(rel.columns)
    expected = rel.fetchall()
    got = spark_rows(df)
    assert list(df.columns) == expected_cols, (df.columns, expected_cols)
    assert len(got) == len(expected), (len(got), len(expected))
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        e = [tuple(_norm(v) for v in r) for r in expected]
        assert g == e
    else:
        g, e = normalise(got), normalise(expected)
        if g != e:
            diff = [(a, b) for a, b in zip(g, e) if a != b][:5]
            raise AssertionError(f"rows differ, first differences: {diff}")
