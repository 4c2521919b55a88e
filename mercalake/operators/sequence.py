"""Per-key sequence operators that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, which then
sorts them alone. These operators split each key's rows into chunks (for example the
sale day), run the window within ``(key, chunk)``, and carry values across chunks with a
second, small window over one summary row per chunk. The summary of a key has at most
one row per chunk value, so its size is bounded by the calendar, not by the data.

The per-chunk summary is read off the same ``(key, chunk)`` window, so its plan shares
the big exchange (Spark reuses it), and the join back to the rows keeps that
partitioning: the big side is shuffled once and only the small summary moves again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _chunk_carry(rows: DataFrame, keys: list[str], chunk: str, summary_cols: list[str], carry) -> DataFrame:
    """Join each row to values carried from the earlier (or later) chunks of its key.

    ``rows`` already holds, per row, its chunk's summary columns computed by a window
    over ``(key, chunk)``. The summary keeps one row per chunk; because it is derived from
    the windowed rows, its plan starts with the same ``(key, chunk)`` exchange, which
    Spark then reuses: the big side is shuffled once.
    """
    summary = rows.select(*keys, chunk, *summary_cols).dropDuplicates([*keys, chunk])
    carried = summary.select(*keys, chunk, *carry)
    return rows.join(carried, [*keys, chunk], "left")


def previous_non_null(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str],
                      values: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """For each row, each ``values`` column's latest non-NULL value on an earlier row of its key.

    "Earlier" is by ``(chunk, *order)``; ``chunk`` must be non-decreasing in that order
    (a date derived from the ordering timestamp, for instance). Adds ``prefix + value``.
    """
    keys, order = list(keys), list(order)
    w_chunk = Window.partitionBy(*keys, chunk).orderBy(*order)
    w_in = w_chunk.rowsBetween(Window.unboundedPreceding, -1)
    w_all = w_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = df.select("*", *[F.last(v, ignorenulls=True).over(w_in).alias(f"_in_{v}") for v in values],
                     *[F.last(v, ignorenulls=True).over(w_all).alias(f"_last_{v}") for v in values])
    w_chunks = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    joined = _chunk_carry(rows, keys, chunk, [f"_last_{v}" for v in values],
                          [F.last(f"_last_{v}", ignorenulls=True).over(w_chunks).alias(f"_carry_{v}") for v in values])
    return joined.select(*df.columns, *[
        F.coalesce(F.col(f"_in_{v}"), F.col(f"_carry_{v}")).alias(prefix + v) for v in values])


def previous_row(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str],
                 values: Sequence[str], prefix: str = "prev_", flag: str = "has_prev") -> DataFrame:
    """For each row, the ``values`` of the row just before it in its key (NULLs kept).

    Adds ``prefix + value`` columns and ``flag``, true when an earlier row exists.
    """
    keys, order = list(keys), list(order)
    w_chunk = Window.partitionBy(*keys, chunk).orderBy(*order)
    w_all = w_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    current = F.struct(*_cols(values))
    rows = df.select("*", F.lag(current).over(w_chunk).alias("_in"),
                     (F.row_number().over(w_chunk) > 1).alias("_has_in"),
                     F.last(current).over(w_all).alias("_last"))
    w_chunks = Window.partitionBy(*keys).orderBy(chunk)
    joined = _chunk_carry(rows, keys, chunk, ["_last"], [F.lag("_last").over(w_chunks).alias("_carry")])
    picked = F.when(F.col("_has_in"), F.col("_in")).otherwise(F.col("_carry"))
    return joined.select(*df.columns, *[picked[v].alias(prefix + v) for v in values],
                         (F.col("_has_in") | F.col("_carry").isNotNull()).alias(flag))


def next_non_null(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str],
                  values: Sequence[str], prefix: str = "next_") -> DataFrame:
    """For each row, each ``values`` column's first non-NULL value on a later row of its key."""
    keys, order = list(keys), list(order)
    w_chunk = Window.partitionBy(*keys, chunk).orderBy(*order)
    w_in = w_chunk.rowsBetween(1, Window.unboundedFollowing)
    w_all = w_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = df.select("*", *[F.first(v, ignorenulls=True).over(w_in).alias(f"_in_{v}") for v in values],
                     *[F.first(v, ignorenulls=True).over(w_all).alias(f"_first_{v}") for v in values])
    w_chunks = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(1, Window.unboundedFollowing)
    joined = _chunk_carry(rows, keys, chunk, [f"_first_{v}" for v in values],
                          [F.first(f"_first_{v}", ignorenulls=True).over(w_chunks).alias(f"_carry_{v}") for v in values])
    return joined.select(*df.columns, *[
        F.coalesce(F.col(f"_in_{v}"), F.col(f"_carry_{v}")).alias(prefix + v) for v in values])


def rows_before(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str],
                name: str = "rows_before") -> DataFrame:
    """For each row, the number of rows of its key that come earlier in ``(chunk, *order)``."""
    keys, order = list(keys), list(order)
    w_chunk = Window.partitionBy(*keys, chunk).orderBy(*order)
    rows = df.select("*", (F.row_number().over(w_chunk) - 1).alias("_in"),
                     F.count(F.lit(1)).over(Window.partitionBy(*keys, chunk)).alias("_n"))
    w_chunks = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    joined = _chunk_carry(rows, keys, chunk, ["_n"], [F.coalesce(F.sum("_n").over(w_chunks), F.lit(0)).alias("_carry")])
    return joined.select(*df.columns, (F.col("_in") + F.col("_carry")).cast("long").alias(name))
