"""Order-free comparison of a Spark result with a DuckDB result."""

import datetime
import decimal
import math

import numpy as np
import pandas as pd


def _value(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple((k, _value(x)) for k, x in sorted(v.asDict().items()))
    if isinstance(v, dict):
        return tuple((k, _value(x)) for k, x in sorted(v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_value(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (decimal.Decimal, float, np.floating)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, (int, np.integer)):
        return round(float(v), 6)
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp, np.datetime64)):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
    return str(v)


def rows_of(pdf: pd.DataFrame, columns) -> list:
    out = [tuple(_value(v) for v in row) for row in pdf[list(columns)].itertuples(index=False)]
    return sorted(out, key=repr)


def assert_same(spark_df, duck_pdf: pd.DataFrame, approx_cols=()):
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert set(cols) <= set(duck_pdf.columns), (cols, list(duck_pdf.columns))
    a, b = rows_of(got, cols), rows_of(duck_pdf, cols)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:3]
