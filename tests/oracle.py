"""Compare a job's Spark result with its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "regions", "county_zones", "plants", "weather", "grid_readings", "curtailment_reports",
    "generators", "pv_schedule", "generation_sheet", "issued_forecasts", "run_log",
    "plant_turbidity", "zone_meters", "grid_cells", "grid_fields",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic) and not isinstance(v, np.datetime64):
        v = v.item()
        return None if isinstance(v, float) and math.isnan(v) else v
    if isinstance(v, pd.Timestamp) and v.tzinfo is None and v == v.normalize() and getattr(v, "_is_date", False):
        return v.date()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return [_norm_value(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm_value(x) for x in v]
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as _dt
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _key(row):
    def one(v):
        if v is None:
            return (0, "")
        if isinstance(v, list):
            return (1, repr(v))
        if isinstance(v, float):
            return (1, f"{v:.6e}")
        if hasattr(v, "isoformat"):
            return (1, str(v)[:10] if str(v)[11:19] in ("", "00:00:00") else str(v))
        return (1, str(v))
    return tuple(one(v) for v in row)


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        if type(a) is not type(b):
            # A date read back as midnight of that date.
            return str(a)[:10] == str(b)[:10] and str(a)[11:19] in ("", "00:00:00") and str(b)[11:19] in ("", "00:00:00")
        return a == b
    return a == b


def _where(a, b, cols) -> str:
    out = []
    for c, x, y in zip(cols, a, b):
        if _close(x, y):
            continue
        if isinstance(x, list) and isinstance(y, list) and len(x) == len(y):
            i = next(i for i, (p, q) in enumerate(zip(x, y)) if not _close(p, q))
            out.append(f"{c}[{i}]: spark {x[i]!r} sql {y[i]!r}")
        else:
            out.append(f"{c}: spark {x!r} sql {y!r}")
    return "; ".join(out)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), _rows(pdf)


def compare(spark_df, sql: str, sf_dir: str, max_report: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when they agree)."""
    cols, srows = spark_rows(spark_df)
    ref = duck(sf_dir).execute(sql).df()
    problems = []
    if list(ref.columns) != cols:
        problems.append(f"columns differ: spark {cols} vs sql {list(ref.columns)}")
        common = [c for c in cols if c in ref.columns]
        ref = ref[common]
        pdf = spark_df.select(*common).toPandas()
        srows = _rows(pdf)
    rrows = _rows(ref)
    if len(srows) != len(rrows):
        problems.append(f"row counts differ: spark {len(srows)} vs sql {len(rrows)}")
    srows.sort(key=_key)
    rrows.sort(key=_key)
    bad = 0
    for a, b in zip(srows, rrows):
        if not all(_close(x, y) for x, y in zip(a, b)):
            bad += 1
            if bad <= max_report:
                problems.append(f"row differs at key {a[:2]}: " + _where(a, b, cols))
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
