"""Table history on an append-only change log.

The log has one row per recorded change: ``version``, ``dt_exec`` (time of the version),
the row image, and ``cmd`` (``insert`` or ``delete``). An update is a delete of the old
image and an insert of the new one under one version. Snapshots, history, restore and
compaction are queries over the log; writing a change means appending log rows.

Two readings of a version exist:

* the set reading (``state_as_of``, ``current_state``): distinct inserted images minus
  deleted ones, whatever the order, as an ``EXCEPT`` gives;
* the exact reading (``version_as_of``): copies are counted, so duplicates and
  re-inserted rows survive. ``exceptAll`` is an aggregation of signed counts, so it
  scales with the number of distinct images, not with the history's shape.

Images compare NULL-safely, as set operations do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT, DELETE = "insert", "delete"


def _images(log: DataFrame, image: Sequence[str], cmd: str, cond: Column | None = None) -> DataFrame:
    rows = log.where(F.col("cmd") == cmd)
    if cond is not None:
        rows = rows.where(cond)
    return rows.select(*image)


def current_state(log: DataFrame, image: Sequence[str]) -> DataFrame:
    """Distinct images inserted at any version and deleted at none."""
    return _images(log, image, INSERT).subtract(_images(log, image, DELETE))


def state_as_of(log: DataFrame, image: Sequence[str], version: int) -> DataFrame:
    """Set reading at ``version``: inserted images minus images deleted up to it or inserted after it."""
    removed = _images(log, image, DELETE, F.col("version") <= version).unionByName(
        _images(log, image, INSERT, F.col("version") > version))
    return _images(log, image, INSERT).subtract(removed)


def version_as_of(log: DataFrame, image: Sequence[str], version: int | None = None) -> DataFrame:
    """Exact snapshot: each image appears (inserts - deletes up to ``version``) times, when positive."""
    upto = None if version is None else F.col("version") <= version
    return _images(log, image, INSERT, upto).exceptAll(_images(log, image, DELETE, upto))


def latest_version(log: DataFrame):
    """The highest version in the log (None when empty). One scalar reaches the driver."""
    return log.agg(F.max("version").alias("v")).first()["v"]


def table_history(log: DataFrame) -> DataFrame:
    """One row per version: latest time, kind of operation, rows added and removed."""
    added = F.count_if(F.col("cmd") == INSERT)
    removed = F.count_if(F.col("cmd") == DELETE)
    return (log.groupBy("version")
            .agg(F.max("dt_exec").alias("dt_exec"), added.alias("rows_added"), removed.alias("rows_removed"))
            .select("version", "dt_exec",
                    F.when((F.col("rows_added") > 0) & (F.col("rows_removed") > 0), F.lit("update"))
                    .when(F.col("rows_added") > 0, F.lit("insert"))
                    .otherwise(F.lit("delete")).alias("operation"),
                    "rows_added", "rows_removed"))


def log_entries(rows: DataFrame, image: Sequence[str], version: int, at: str, cmd: str) -> DataFrame:
    """Rows of ``image`` recorded as ``cmd`` entries of ``version`` at time ``at``."""
    return rows.select(F.lit(version).cast("int").alias("version"),
                       F.lit(at).cast("timestamp_ntz").alias("dt_exec"),
                       *image, F.lit(cmd).alias("cmd"))


def log_insert(rows: DataFrame, image: Sequence[str], version: int, at: str) -> DataFrame:
    """Record new rows as inserts."""
    return log_entries(rows, image, version, at, INSERT)


def log_delete(current: DataFrame, image: Sequence[str], version: int, at: str,
               condition: Column | None = None) -> DataFrame:
    """Record the current rows matching ``condition`` (all when None) as deletes."""
    rows = current if condition is None else current.where(condition)
    return log_entries(rows, image, version, at, DELETE)


def log_update(current: DataFrame, image: Sequence[str], version: int, at: str,
               condition: Column, changes: dict[str, Column]) -> DataFrame:
    """Record matching rows as a delete of the old image and an insert of the changed one."""
    matched = current.where(condition)
    changed = matched.withColumns(changes)
    return (log_entries(matched, image, version, at, DELETE)
            .unionByName(log_entries(changed, image, version, at, INSERT)))


def restore_entries(log: DataFrame, image: Sequence[str], version: int, new_version: int,
                    at: str) -> DataFrame:
    """Entries that return the newest snapshot to the one at ``version``, as ``new_version``."""
    current = version_as_of(log, image)
    target = version_as_of(log, image, version)
    return (log_entries(current.exceptAll(target), image, new_version, at, DELETE)
            .unionByName(log_entries(target.exceptAll(current), image, new_version, at, INSERT)))


def compact_log(log: DataFrame, image: Sequence[str], version: int) -> DataFrame:
    """The log with the snapshot at ``version`` as its base and only later entries kept."""
    at = log.where(F.col("version") == version).agg(F.max("dt_exec").alias("t")).first()["t"]
    at_text = None if at is None else at.isoformat(sep=" ")
    base = log_insert(version_as_of(log, image, version), image, version, at_text)
    return base.unionByName(log.where(F.col("version") > version).select(*base.columns))
