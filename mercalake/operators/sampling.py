"""Repeatable sampling, top-k and ordered previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sample_n(df: DataFrame, n: int, key: str, seed, condition: Column | None = None) -> DataFrame:
    """Exactly ``n`` rows (all when fewer), chosen by the MD5 of ``seed:key``, with a ``rank`` from 1.

    The same seed gives the same rows on any cluster. The final ranking is a top-k:
    Spark keeps ``n`` rows per task and merges them, never sorting the whole input.
    """
    rows = df if condition is None else df.where(condition)
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return top_k(rows.withColumn("_draw", digest), n, [F.col("_draw").asc(), F.col(key).asc()]).drop("_draw")


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their position from 1."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: str, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their position from 1.

    Spark plans the rank filter as a per-group limit before the shuffle
    (``WindowGroupLimit``), so a large group sends only its first ``k`` rows on.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def sort_rows(df: DataFrame, order: Sequence[Column], n: int | None = None) -> DataFrame:
    """Rows sorted by ``order`` (a range-partitioned global sort); the first ``n`` when given."""
    out = df.orderBy(*order)
    return out.limit(n) if n is not None else out
