"""Shared test helpers: run reference SQL in DuckDB and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SALT = "test-salt"
NEW_SALT = "rotated-test-salt"
ROLE = "regional_northeast"
NULL_LABEL = "unknown"
#: Values of the parameters in reference statements, the jobs' defaults among them.
PARAMETERS = {
    "new_salt": NEW_SALT, "role": ROLE, "null_label": NULL_LABEL, "k": "5", "hot_threshold": "20", "inactive_since": "2024-01-01",
}

# Raw tables registered as DuckDB views under their own names.
TABLES = (
    "customers",
    "sellers",
    "products",
    "product_category_translation",
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "geolocation",
    "role_grants",
)


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and odd), from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(r) for r in cur.fetchall()]
    con.close()
    return cols, rows


def _norm(v, float_places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, float_places)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (dt.date, str, bool, int)):
        return v
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def normalise(rows, float_places: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, float_places) for v in r) for r in rows), key=_sort_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def reference_rows(sf_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    from veiled_orders.reference_sql import reference_sql

    return duckdb_rows(sf_dir, reference_sql(name, SALT, **PARAMETERS))


def assert_matches_reference(df, sf_dir: str, name: str, float_places: int = 6) -> None:
    from veiled_orders.reference_sql import reference_sql

    sql = reference_sql(name, SALT, **PARAMETERS)
    assert_same_rows(df, sf_dir, sql, float_places)


def assert_same_rows(df, sf_dir: str, sql: str, float_places: int = 6) -> None:
    """The DataFrame and the SQL give the same columns and the same rows as a multiset."""
    cols, expected = duckdb_rows(sf_dir, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = normalise(spark_rows(df), float_places)
    want = normalise(expected, float_places)
    if got != want:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}"
        )


def most_counted(df, metric: str) -> int:
    """The largest value of a metric, such as ``numOutputRows``, among the nodes of the plan that ran for ``df``."""
    df.collect()

    def values(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            yield from values(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            yield from values(node.plan())
        else:
            found = node.metrics().get(metric)
            if found.isDefined():
                yield found.get().value()
            children = node.children()
            for n in range(children.size()):
                yield from values(children.apply(n))

    return max(values(df._jdf.queryExecution().executedPlan()), default=0)
