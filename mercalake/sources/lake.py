"""Layered lake tables: one catalog database per layer, Parquet files under a lake root.

Readers see a table as a view. Behind it stands a catalog table that is never changed once it is there:
the list of the partitions that hold the rows, each in the folder of the write that made it. A write puts its
rows in a fresh folder, lists them in a new catalog table together with the partitions it keeps, and then points
the view there, which is a single change in the catalog. So a write is seen whole or not at all, whether it
replaces a table, some of its partitions or adds rows, and one that is cut short can simply run again. Readers that
resolved a table before a write keep reading what it was. Each table has one writer at a time.

Rows of one partition value go to one task only while they fit: adaptive execution splits a
large value over several tasks and merges small ones. With clustering columns a range exchange
does the splitting, so that files hold disjoint ranges.
"""

from __future__ import annotations

import datetime
import re
import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The first partition column of each stored table; the view leaves it out.
WRITE = "lake_write"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _values(partition: str) -> dict[str, str | None]:
    """Columns and values of a partition as the catalog lists it: ``a=1/b=2``."""
    pairs = [part.split("=", 1) for part in partition.split("/")]
    return {unquote(name): None if value == NO_VALUE else unquote(value) for name, value in pairs}


def laid_out(df: DataFrame, partition_by: Sequence[str] = (), cluster_by: Sequence[str] = ()) -> DataFrame:
    """Rows arranged for a partitioned write, with large partition values split over tasks.

    With ``cluster_by`` rows are range-partitioned and sorted, so a value's files hold disjoint
    ranges. Without keys the DataFrame is returned unchanged.
    """
    keys = [F.col(k) for k in (*partition_by, *cluster_by)]
    if cluster_by:
        return df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return df.hint("rebalance", *keys) if keys else df


SMALLEST_TASK = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


class Lake:
    """A lake root with one catalog database per layer.

    ``namespace`` prefixes the database names so that several lakes can share a
    session catalog; layer ``silver`` of namespace ``shop_`` is database ``shop_silver``. ``file_format`` is
    that of all its files.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str = "", file_format: str = "parquet"):
        self.spark = spark
        self.file_format = file_format
        # A table by day has about a thousand files whatever its size. Unless the session says
        # otherwise, let several tasks write those of a small one.
        if spark.conf.get(SMALLEST_TASK, None) is None:
            spark.conf.set(SMALLEST_TASK, "32k")
        self.root = root.rstrip("/")
        self.namespace = namespace
        self.previous: dict[tuple[str, str], str] = {}
        self.replaced: dict[str, datetime.datetime] = {}

    # names and places
    def database(self, layer: str) -> str:
        return f"{self.namespace}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{_quote(self.database(layer))}.{_quote(table)}"

    def folder(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def ensure_layer(self, layer: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote(self.database(layer))} "
            f"LOCATION {_sql_literal(self.root + '/' + layer)}")

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{table}")

    def read(self, layer: str, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """The table as written last."""
        df = self.spark.table(self.name(layer, table))
        return df.select(*columns) if columns else df

    # what stands behind a view
    def stored(self, layer: str, table: str) -> str | None:
        """Name of the catalog table that the view reads at present; None before the first write."""
        if not self.exists(layer, table):
            return None
        about = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}").where("col_name = 'View Text'")
        return re.search(r"`(\w+)`$", about.first()["data_type"])[1]

    def partitions(self, layer: str, table: str) -> list[dict[str, str | None]]:
        """The partitions of a table, with the write that each comes from."""
        listed = self.spark.sql(f"SHOW PARTITIONS {self.name(layer, self.stored(layer, table))}")
        return [_values(r[0]) for r in listed.collect()]

    def partition_columns(self, layer: str, table: str) -> list[str]:
        cols = self.spark.catalog.listColumns(f"{self.database(layer)}.{self.stored(layer, table)}")
        return [c.name for c in cols if c.isPartition and c.name != WRITE]

    def _create(self, layer: str, table: str, fields: dict[str, str], partition_by: Sequence[str], location: str) -> None:
        columns = ", ".join(f"{_quote(name)} {kind}" for name, kind in fields.items())
        by = f"PARTITIONED BY ({', '.join(map(_quote, partition_by))})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE {self.name(layer, table)} ({columns}) USING {self.file_format} {by} LOCATION {_sql_literal(location)}")

    def _write(self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str], cluster_by: Sequence[str],
               rows_per_file: int | None = None) -> tuple[str, list[dict]]:
        """Put the rows in a fresh folder; returns its tag and its partitions."""
        self.ensure_layer(layer)
        tag = uuid.uuid4().hex[:12]
        location = f"{self.folder(layer, table)}/{WRITE}={tag}"
        writer = df.write.option("maxRecordsPerFile", rows_per_file) if rows_per_file else laid_out(df, partition_by, cluster_by).write
        (writer.partitionBy(*partition_by) if partition_by else writer).format(self.file_format).save(location)
        if not partition_by:
            return tag, [{WRITE: tag}]
        # The catalog finds out which values were written.
        found = f"{table}_{tag}_found"
        self._create(layer, found, {f.name: f.dataType.simpleString() for f in df.schema}, partition_by, location)
        self.spark.sql(f"ALTER TABLE {self.name(layer, found)} RECOVER PARTITIONS")
        listed = [r[0] for r in self.spark.sql(f"SHOW PARTITIONS {self.name(layer, found)}").collect()]
        self.spark.sql(f"DROP TABLE {self.name(layer, found)}")
        return tag, [{WRITE: tag, **_values(p)} for p in listed]

    def _publish(self, layer: str, table: str, fields: dict[str, str], partition_by: Sequence[str], partitions: list[dict],
                 at: datetime.datetime | None = None) -> None:
        """Point the view at a new list of partitions."""
        before, fresh = self.stored(layer, table), f"{table}_{uuid.uuid4().hex[:12]}"
        old = {p[WRITE] for p in self.partitions(layer, table)} if before else set()
        self._create(layer, fresh, {**fields, WRITE: "string"}, [WRITE, *partition_by], self.folder(layer, table))
        specs = [f"PARTITION ({', '.join(f'{_quote(k)} = {_sql_literal(v)}' for k, v in p.items())})" for p in partitions]
        if specs:
            self.spark.sql(f"ALTER TABLE {self.name(layer, fresh)} ADD {' '.join(specs)}")
        if not partition_by:
            # With its size known, a small table is broadcast before the rows it is joined to are shuffled.
            self.spark.sql(f"ANALYZE TABLE {self.name(layer, fresh)} COMPUTE STATISTICS NOSCAN")
        ordered = [c for c in fields if c not in partition_by] + list(partition_by)
        query = f"SELECT {', '.join(map(_quote, ordered))} FROM {self.name(layer, fresh)}"
        self.spark.sql(f"{'ALTER' if before else 'CREATE'} VIEW {self.name(layer, table)} AS {query}")
        for tag in old - {p[WRITE] for p in partitions}:
            self.replaced[f"{self.folder(layer, table)}/{WRITE}={tag}"] = at or datetime.datetime.now()
        # Queries planned before this write still ask for the table before it, not for older ones.
        older = self.previous.pop((layer, table), None)
        if older:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layer, older)}")
        if before:
            self.previous[layer, table] = before

    def _fields(self, layer: str, table: str) -> dict[str, str]:
        return {f.name: f.dataType.simpleString() for f in self.spark.table(self.name(layer, table)).schema}

    def _merged(self, df: DataFrame, layer: str, table: str) -> tuple[dict[str, str], DataFrame]:
        """The table's columns with the new ones of ``df``, and ``df`` with the table's types."""
        known = self._fields(layer, table)
        fields = {**known, **{f.name: f.dataType.simpleString() for f in df.schema if f.name not in known}}
        return fields, df.select(*(F.col(_quote(c)).cast(fields[c]).alias(c) for c in df.columns))

    # writes
    def replace(self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str] = (),
                cluster_by: Sequence[str] = (), at: datetime.datetime | None = None) -> str:
        """Create or replace a table with ``df``; returns the new data folder. ``at`` is the time of the
        write, by default the present."""
        tag, partitions = self._write(df, layer, table, partition_by, cluster_by)
        self._publish(layer, table, {f.name: f.dataType.simpleString() for f in df.schema}, partition_by, partitions, at)
        return f"{self.folder(layer, table)}/{WRITE}={tag}"

    def overwrite_partitions(self, df: DataFrame, layer: str, table: str, cluster_by: Sequence[str] = (), emptied: Iterable[dict] = (),
                             rows_per_file: int | None = None) -> None:
        """Replace exactly the partitions present in ``df``, and drop those in ``emptied`` that it lacks, in one
        step; others are kept. Columns that the table lacks are added, where older rows hold NULL. With
        ``rows_per_file`` rows are written as they are dealt to tasks, in files of at most so many."""
        by = self.partition_columns(layer, table)
        fields, rows = self._merged(df, layer, table)
        _, new = self._write(rows, layer, table, by, cluster_by, rows_per_file)
        value = lambda partition: tuple(partition[c] for c in by)
        gone = {value(p) for p in new} | {tuple(None if s[c] is None else str(s[c]) for c in by) for s in emptied}
        self._publish(layer, table, fields, by, [p for p in self.partitions(layer, table) if value(p) not in gone] + new)

    def append(self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str] = ()) -> None:
        """Append rows; creates the table on first use."""
        if not self.exists(layer, table):
            self.replace(df, layer, table, partition_by)
            return
        by = self.partition_columns(layer, table)
        fields, rows = self._merged(df, layer, table)
        _, new = self._write(rows, layer, table, by, ())
        self._publish(layer, table, fields, by, self.partitions(layer, table) + new)

    def remove_replaced(self, keep: datetime.timedelta, now: datetime.datetime | None = None) -> list[str]:
        """Delete data folders that this lake object wrote and replaced more than ``keep`` before ``now``.

        Returns them. Current data and folders written by others are never touched.
        """
        limit = (now or datetime.datetime.now()) - keep
        old = [folder for folder, at in self.replaced.items() if at < limit]
        for folder in old:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            del self.replaced[folder]
        return old
