"""Incremental loading: high-water marks, keyed upserts and per-key winners.

All of these are joins and aggregations. Picking one row per key uses ``max_by`` over a
sort key, an aggregate with a map-side partial step, so a key that holds a large share
of the rows is reduced before the shuffle rather than sorted in one task.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercalake.functions.dates import ntz

EPOCH_MARK = "1970-01-01 00:00:00"


def sort_key(*cols: str | Column, nulls_lowest: bool = True) -> Column:
    """A struct that orders rows by ``cols``, with NULL below every value in each column."""
    parts = []
    for i, c in enumerate(cols):
        c = F.col(c) if isinstance(c, str) else c
        if nulls_lowest:
            parts.append(c.isNotNull().alias(f"k{i}_set"))
        parts.append(c.alias(f"k{i}"))
    return F.struct(*parts)


def high_water_mark(target: DataFrame | None, column: str = "updated_at", default: str = EPOCH_MARK):
    """The largest ``column`` value already loaded, or ``default`` for a missing or empty target.

    Only this one scalar reaches the driver. Filtering on it as a literal lets the
    predicate reach the source scan (Parquet statistics, or the database over JDBC).
    """
    if target is None:
        return None
    return target.agg(F.max(column).alias("m")).first()["m"]


def high_water_filter(source: DataFrame, mark, column: str = "updated_at", lookback=None) -> DataFrame:
    """Rows strictly newer than ``mark`` (the epoch when None).

    Rows whose ``column`` is NULL or equal to the mark are not returned: the strict rule.
    ``lookback`` (a ``datetime.timedelta``) widens the window for late-arriving rows;
    the upsert that follows makes re-read rows harmless.
    """
    if mark is None:
        bound = ntz(EPOCH_MARK)
    else:
        value = mark - lookback if lookback else mark
        if isinstance(value, datetime.datetime):
            # Text keeps the wall time exact whatever the session and process time zones.
            bound = F.lit(value.isoformat(sep=" ")).cast(source.schema[column].dataType)
        else:
            bound = F.lit(value)
    return source.where(F.col(column) > bound)


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 order: Sequence[str | Column] | None = None) -> DataFrame:
    """Target rows whose key is not in the source, plus every source row.

    Keys compare by equality, so NULL keys never match and both sides keep them.
    Nothing is deleted. With ``order``, repeated source keys are resolved first (the
    largest ``order`` wins); without it the source must hold one row per key.
    """
    keys = list(keys)
    if order is not None:
        source = latest_per_key(source, keys, order)
    kept = target.join(source.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def merge_evolve_schema(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert where the source may carry new columns; old rows get NULL in them.

    Column order: the target's columns, then the source's new ones.
    """
    keys = list(keys)
    kept = target.join(source.select(*keys).distinct(), keys, "left_anti")
    merged = kept.unionByName(source, allowMissingColumns=True)
    new_cols = [c for c in source.columns if c not in target.columns]
    return merged.select(*target.columns, *new_cols)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   earliest: bool = False) -> DataFrame:
    """One row per key: the one with the largest (or smallest) ``order``; NULLs rank lowest.

    Ties on ``order`` are broken by all remaining columns so the pick is repeatable.
    """
    keys = list(keys)
    named = {c for c in order if isinstance(c, str)}
    rest = [c for c in df.columns if c not in keys and c not in named]
    # One struct both ranks the row and carries it; structs compare column by column, NULL lowest.
    ranked = [(F.col(c) if isinstance(c, str) else c).alias(f"o{i}") for i, c in enumerate(order)]
    pick = (F.min if earliest else F.max)(F.struct(*ranked, *[F.col(c).alias(f"r{i}") for i, c in enumerate(rest)]))
    back = [F.col(f"_row.o{i}").alias(c) for i, c in enumerate(order) if isinstance(c, str) and c not in keys]
    back += [F.col(f"_row.r{i}").alias(c) for i, c in enumerate(rest)]
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*keys, *back).select(*df.columns)
