"""Run a plan in Spark and its SQL twin in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import math
import pkgutil
from pathlib import Path

import duckdb

import postpulse.plans as plans_pkg

SQL_DIR = Path(plans_pkg.__file__).parent / "sql"
TABLES = ["feed_polls", "item_fetches", "post_messages", "post_history", "feature_requests",
          "predict_calls", "http_log", "lexicon"]


def plan_function(name: str):
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        module = importlib.import_module(f"postpulse.plans.{info.name}")
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise KeyError(name)


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v + 0.0)
    if isinstance(v, decimal.Decimal):
        return ("f", float(v) + 0.0)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2 ** 53 else ("i", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((str(k), _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return ("v", v)


def _coarse(v):
    """Sort key: floats rounded well above their last-bit noise."""
    if isinstance(v, tuple):
        if v and v[0] == "f":
            x = v[1]
            return ("f", x if math.isinf(x) or x == int(x) else round(x, 6))
        return tuple(_coarse(x) for x in v)
    return v


def normalized(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: repr(_coarse(r)))


def same(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    """Equal normalized values, floats within a relative tolerance (summation
    order differs between engines and between runs)."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        if a and b and a[0] == "f" and b[0] == "f":
            return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
        return len(a) == len(b) and all(same(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def compare(spark, name: str, base_dir: str) -> tuple[list, list]:
    df = plan_function(name)(spark, base_dir)
    got = normalized(df.collect())
    sql = (SQL_DIR / f"{name}.sql").read_text()
    rows = duck(base_dir).execute(sql).fetchall()
    want = normalized([tuple(r.items()) if isinstance(r, dict) else r for r in rows])
    return got, want
