"""Database tables over JDBC, read in parallel key ranges with the load predicate pushed down.

A JDBC read without partitioning options is one query in one task. Giving a numeric key,
its bounds and a number of partitions makes Spark issue one range query per partition;
the high-water predicate is given as a literal ``WHERE`` fragment, so the database filters
before sending rows. The bounds come from one ``min``/``max`` query that returns a single
row, the only thing that reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_bounds(spark: SparkSession, url: str, table: str, key: str, where: str | None = None,
                properties: dict | None = None) -> tuple:
    """The smallest and largest ``key`` of the rows matching ``where``."""
    clause = f" WHERE {where}" if where else ""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}{clause}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return row["lo"], row["hi"]


def jdbc_scan(spark: SparkSession, url: str, table: str, key: str | None = None, partitions: int = 8,
              where: str | None = None, properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """A database table as a DataFrame, read in ``partitions`` ranges of ``key``.

    ``where`` (for example ``"updated_at > TIMESTAMP '2025-01-01 00:00:00'"``) is applied
    by the database in every range query.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    source = f"(SELECT * FROM {table} WHERE {where}) src" if where else table
    if key is None:
        return spark.read.jdbc(url, source, properties=props)
    lo, hi = jdbc_bounds(spark, url, table, key, where, properties)
    if lo is None:
        return spark.read.jdbc(url, source, properties=props)
    return spark.read.jdbc(url, source, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=partitions, properties=props)


def extract_tables(spark: SparkSession, url: str, keys: dict[str, str], marks: dict | None = None,
                   column: str = "updated_at", partitions: int = 8, properties: dict | None = None) -> dict[str, DataFrame]:
    """Each table's rows newer than its mark (all rows when it has none), read in key ranges."""
    out = {}
    for table, key in keys.items():
        mark = (marks or {}).get(table)
        where = f"{column} > TIMESTAMP '{mark}'" if mark is not None else None
        out[table] = jdbc_scan(spark, url, table, key, partitions, where, properties)
    return out
