"""Row comparison helpers: Spark results against DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

FLOAT_TOLERANCE = 1e-9


def _norm(v):
    if isinstance(v, dict):
        return ("s", repr(tuple(_norm(x) for x in v.values())))
    if isinstance(v, (list, tuple)):
        return ("s", repr(tuple(_norm(x) for x in v)))
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("f", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if v is None:
        return ("n", None)
    return ("s", str(v))


def _sort_key(row):
    return tuple((k, "" if v is None else (v if not isinstance(v, float) else round(v, 6)))
                 for k, v in row)


def normalize(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: repr(_sort_key(r)))


def rows_match(a, b) -> tuple[bool, str]:
    na, nb = normalize(a), normalize(b)
    if len(na) != len(nb):
        return False, f"row counts differ: {len(na)} vs {len(nb)}"
    for ra, rb in zip(na, nb):
        if len(ra) != len(rb):
            return False, f"widths differ: {ra} vs {rb}"
        for (ka, va), (kb, vb) in zip(ra, rb):
            if ka == "f" or kb == "f":
                if va is None or vb is None:
                    if va is not vb:
                        return False, f"{ra} vs {rb}"
                    continue
                if not math.isclose(float(va), float(vb), rel_tol=FLOAT_TOLERANCE,
                                    abs_tol=FLOAT_TOLERANCE):
                    return False, f"{ra} vs {rb}"
            elif va != vb:
                return False, f"{ra} vs {rb}"
    return True, ""


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).fetchall()
