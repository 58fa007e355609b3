"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def canonical(value) -> str:
    """One text per value, so Spark and DuckDB results compare exactly;
    doubles are compared to 12 significant digits, and an integral double
    reads as the integer (pandas turns a nullable bigint into doubles)."""
    if value is None or value is pd.NaT or value is pd.NA:
        return "\\N"
    if isinstance(value, float):
        if math.isnan(value):
            return "\\N"
        rounded = float(f"{value:.12g}")
        return str(int(rounded)) if rounded.is_integer() else repr(rounded)
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        return value.date().isoformat() if value == pd.Timestamp(value.date()) else str(value)
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, bool):
        return str(value)
    if hasattr(value, "item"):
        return canonical(value.item())
    if isinstance(value, int):
        return str(value)
    return str(value)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(canonical(v) for v in row) for row in df.itertuples(index=False, name=None)]


def same_rows(got: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False) -> tuple[bool, str]:
    """Whether two results hold the same rows (and columns, in order)."""
    if list(got.columns) != list(expected.columns):
        return False, f"columns {list(got.columns)} != {list(expected.columns)}"
    a, b = rows_of(got), rows_of(expected)
    if not ordered:
        a, b = sorted(a), sorted(b)
    if a == b:
        return True, ""
    if len(a) != len(b):
        return False, f"{len(a)} rows != {len(b)} rows"
    diff = [(x, y) for x, y in zip(a, b) if x != y][:3]
    return False, f"first differences: {diff}"
