"""Stored tables parted by a hash bucket of a key, of which small batches read and rewrite only a part."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_buckets(rows: DataFrame, column: str, buckets: int) -> DataFrame:
    """``rows`` with ``bucket``, a hash of the column that parts a stored table."""
    return rows.withColumn("bucket", F.pmod(F.xxhash64(column), F.lit(buckets)))


def touched_buckets(rows: DataFrame) -> list[int]:
    """The buckets of the rows: as literals in a plan they keep other buckets' files from being read."""
    return [r[0] for r in rows.select("bucket").distinct().collect()]


def within(rows: DataFrame, buckets: list[int]) -> DataFrame:
    return rows.where(F.col("bucket").isin(buckets))


def rebuild(lake, table: tuple[str, str], rows: DataFrame, key: str, named: DataFrame, buckets: list[int]) -> None:
    """Put ``rows`` in the place of all stored rows whose ``key`` is among ``named``; all lie in ``buckets``."""
    if not lake.exists(*table):
        lake.replace(rows, *table, ("bucket",))
        return
    kept = within(lake.read(*table), buckets).join(named, key, "left_anti")
    lake.overwrite_partitions(kept.unionByName(rows), *table, emptied=[{"bucket": b} for b in buckets])
