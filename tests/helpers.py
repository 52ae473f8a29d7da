"""Helpers for comparing query results as bags of rows."""

from __future__ import annotations

import duckdb

TABLES = (
    "diner_sales",
    "menu",
    "members",
    "runners",
    "customer_orders",
    "runner_orders",
    "pizza_names",
    "pizza_recipes",
    "pizza_toppings",
)


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw table under ``root`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def as_bag(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=_key)


def assert_same_bag(got, expected):
    g, e = as_bag(got), as_bag(expected)
    if g != e:
        only_g = [r for r in g if r not in e][:5]
        only_e = [r for r in e if r not in g][:5]
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected; only got {only_g}; only expected {only_e}")
