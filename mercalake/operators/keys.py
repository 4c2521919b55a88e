"""Surrogate keys: dense, repeatable integer numbering without a single-task window.

A global ``row_number()`` over an unpartitioned window moves every row into one task. Here the
keys are cut into ranges at quantiles that are computed once and then stand in the plan as
literals, so a key falls into the same range wherever the plan is evaluated. Each range is
numbered by itself, after the rows of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_number(value: Column, bounds: list) -> Column:
    """How many of the ascending ``bounds`` lie at or below ``value``, by binary search."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value < F.lit(bounds[middle]), search(low, middle)).otherwise(search(middle + 1, high))
    return search(0, len(bounds))


def dense_numbering(df: DataFrame, order_col: str, name: str, start: int = 1, ranges: int | None = None) -> DataFrame:
    """Number the rows ``start, start + 1, ...`` in ascending ``order_col`` (a number, unique, not NULL).

    ``ranges`` is the number of tasks that share the sorting, by default the session's number of
    shuffle partitions. Only that many quantiles reach the driver.
    """
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = [i / ranges for i in range(1, ranges)]
    found = df.agg(F.percentile_approx(order_col, cuts, 20 * ranges).alias("q")).first()["q"] if cuts else None
    ranged = df.withColumn("_range", range_number(F.col(order_col), sorted(set(found or []))))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(order_col)))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    # One row for each range.
    numbered = local.join(F.broadcast(offsets), "_range")
    return numbered.select(*df.columns, (F.col("_offset") + F.col("_local") + F.lit(start - 1)).cast("long").alias(name))


def new_surrogate_keys(natural: DataFrame, natural_key: str, existing: DataFrame | None,
                       surrogate: str) -> DataFrame:
    """Keys for natural ids not yet in ``existing`` (columns ``natural_key``, ``surrogate``).

    New ids are numbered after the largest existing key, in ascending id order. Existing
    keys are never changed, so appending the result keeps every earlier assignment.
    """
    ids = natural.select(natural_key).where(F.col(natural_key).isNotNull()).distinct()
    if existing is None:
        start = 1
    else:
        ids = ids.join(existing.select(natural_key), natural_key, "left_anti")
        top = existing.agg(F.max(surrogate).alias("m")).first()["m"]
        start = (top or 0) + 1
    return dense_numbering(ids, natural_key, surrogate, start)


def resolve_keys(facts: DataFrame, fact_col: str, keys: DataFrame, natural_key: str,
                 surrogate: str) -> DataFrame:
    """Attach the surrogate key of ``fact_col`` to each fact row (NULL when unknown)."""
    lookup = keys.select(F.col(natural_key).alias(fact_col), F.col(surrogate))
    return facts.join(lookup, fact_col, "left")
