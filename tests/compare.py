"""Helpers that compare a Spark result with a DuckDB statement or with rows."""

import datetime as dt
import decimal
import math
import os

import duckdb

PROJECT_TABLES = (
    "slot_metrics", "api_responses", "fetch_runs", "slot_lists", "address_lists",
    "day_settings", "sql_dump", "media_rules",
)


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 9))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("dec", str(decimal.Decimal(v).normalize()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def rows_of_duck(folder, sql):
    cols, rows = duck(folder, sql)
    return cols, sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same(spark_df, folder, sql):
    cols, expected = rows_of_duck(folder, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = rows_of_spark(spark_df)
    if got != expected:
        gs, es = set(got), set(expected)
        only_got = [r for r in got if r not in es][:5]
        only_exp = [r for r in expected if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected\nonly spark: {only_got}\nonly duckdb: {only_exp}"
        )
