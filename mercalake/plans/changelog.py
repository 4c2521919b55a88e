"""History of the trusted people dimension, kept as an append-only change log.

The log (``historico_pessoas``) records every version of the dimension as ``insert`` and
``delete`` entries of row images (sk_pessoa, id, nome, sexo, dt_nasc). Reading a version,
listing history, restoring and compacting are queries over it; recording a change
(rename, delete, insert of missing people) appends entries under a new version.
Jobs that change the log work on a copy in their own run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercalake.operators import history as H
from mercalake.operators.keys import dense_numbering
from mercalake.plans.medallion import new_lake
from mercalake.sources.tables import read_source

IMAGE = ("sk_pessoa", "id", "nome", "sexo", "dt_nasc")
LOG_COLUMNS = ("version", "dt_exec", *IMAGE, "cmd")
DEFAULT_AT = "2026-01-01 00:00:00"


def _log(spark, tables_dir) -> DataFrame:
    return read_source(spark, tables_dir, "historico_pessoas").select(*LOG_COLUMNS)


def rename_entries(log: DataFrame, version: int, at: str = DEFAULT_AT, suffix: str = " - revisado") -> DataFrame:
    current = H.version_as_of(log, IMAGE)
    return H.log_update(current, IMAGE, version, at, F.pmod(F.col("sk_pessoa"), F.lit(4)) == 0,
                        {"nome": F.concat(F.col("nome"), F.lit(suffix))})


def delete_placeholder_entries(log: DataFrame, version: int, at: str = DEFAULT_AT) -> DataFrame:
    current = H.version_as_of(log, IMAGE)
    return H.log_delete(current, IMAGE, version, at, F.col("id").isNull() | (F.col("id") == 0))


def insert_missing_entries(log: DataFrame, pessoas: DataFrame, version: int, at: str = DEFAULT_AT) -> DataFrame:
    """People missing from the dimension, with fresh surrogate keys after the largest in the log."""
    current_ids = H.version_as_of(log, IMAGE).select("id").where(F.col("id").isNotNull()).distinct()
    missing = pessoas.where(F.col("id").isNotNull()).join(current_ids, "id", "left_anti") \
        .select("id", "nome", "sexo", F.col("dt_nasc").cast("date").alias("dt_nasc"))
    top = log.agg(F.max("sk_pessoa").alias("m")).first()["m"] or 0
    keyed = dense_numbering(missing, "id", "sk_pessoa", start=top + 1)
    return H.log_insert(keyed, IMAGE, version, at)


def _append_and_return(spark: SparkSession, log: DataFrame, entries_fn, job: str) -> DataFrame:
    """Copy the log into a run folder, append the new version's entries, return those entries."""
    lake = new_lake(spark, job)
    lake.replace(log, "trusted", "historico_pessoas", ("version",))
    stored = lake.read("trusted", "historico_pessoas").select(*LOG_COLUMNS)
    new_version = (H.latest_version(stored) or 0) + 1
    entries = entries_fn(stored, new_version).checkpoint(eager=True)
    lake.append(entries, "trusted", "historico_pessoas")
    return lake.read("trusted", "historico_pessoas").where(F.col("version") == new_version).select(*LOG_COLUMNS)


# Entry functions

def current_state_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.current_state(_log(spark, tables_dir), IMAGE)


def state_as_of_query(spark: SparkSession, tables_dir: str, v: int = 2) -> DataFrame:
    return H.state_as_of(_log(spark, tables_dir), IMAGE, v)


def version_as_of_query(spark: SparkSession, tables_dir: str, v: int = 6) -> DataFrame:
    return H.version_as_of(_log(spark, tables_dir), IMAGE, v)


def table_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.table_history(_log(spark, tables_dir))


def restore_version_query(spark: SparkSession, tables_dir: str, v: int = 3, at: str = DEFAULT_AT) -> DataFrame:
    return _append_and_return(spark, _log(spark, tables_dir),
                              lambda log, nv: H.restore_entries(log, IMAGE, v, nv, at), "restore")


def compact_history_query(spark: SparkSession, tables_dir: str, v: int = 4) -> DataFrame:
    """Replace the log with its compacted form (a new table version) and read it back."""
    lake = new_lake(spark, "compact")
    compacted = H.compact_log(_log(spark, tables_dir), IMAGE, v)
    lake.replace(compacted, "trusted", "historico_pessoas", ("version",))
    return lake.read("trusted", "historico_pessoas").select(*LOG_COLUMNS)


def log_rename_people_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _append_and_return(spark, _log(spark, tables_dir), lambda log, nv: rename_entries(log, nv), "rename")


def log_delete_people_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _append_and_return(spark, _log(spark, tables_dir), lambda log, nv: delete_placeholder_entries(log, nv), "delete")


def log_insert_people_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    pessoas = read_source(spark, tables_dir, "pessoas")
    return _append_and_return(spark, _log(spark, tables_dir),
                              lambda log, nv: insert_missing_entries(log, pessoas, nv), "insert")


# Reference SQL (DuckDB, tables as views under their names).

CURRENT_STATE_SQL = """
SELECT sk_pessoa, id, nome, sexo, dt_nasc FROM historico_pessoas WHERE cmd = 'insert'
EXCEPT
SELECT sk_pessoa, id, nome, sexo, dt_nasc FROM historico_pessoas WHERE cmd = 'delete'
"""

STATE_AS_OF_SQL = """
SELECT sk_pessoa, id, nome, sexo, dt_nasc FROM historico_pessoas WHERE cmd = 'insert'
EXCEPT
(SELECT sk_pessoa, id, nome, sexo, dt_nasc FROM historico_pessoas WHERE cmd = 'delete' AND version <= 2
 UNION ALL
 SELECT sk_pessoa, id, nome, sexo, dt_nasc FROM historico_pessoas WHERE cmd = 'insert' AND version > 2)
"""

VERSION_AS_OF_SQL = """
SELECT sk_pessoa, id, nome, sexo, dt_nasc FROM historico_pessoas WHERE cmd = 'insert' AND version <= 6
EXCEPT ALL
SELECT sk_pessoa, id, nome, sexo, dt_nasc FROM historico_pessoas WHERE cmd = 'delete' AND version <= 6
"""

TABLE_HISTORY_SQL = """
SELECT version, max(dt_exec) AS dt_exec,
       CASE WHEN count(*) FILTER (WHERE cmd = 'insert') > 0 AND count(*) FILTER (WHERE cmd = 'delete') > 0 THEN 'update'
            WHEN count(*) FILTER (WHERE cmd = 'insert') > 0 THEN 'insert' ELSE 'delete' END AS operation,
       count(*) FILTER (WHERE cmd = 'insert') AS rows_added, count(*) FILTER (WHERE cmd = 'delete') AS rows_removed
FROM historico_pessoas GROUP BY version
"""

_SNAPSHOT = """(SELECT sk_pessoa, id, nome, sexo, dt_nasc FROM historico_pessoas WHERE cmd = 'insert' {upto}
 EXCEPT ALL SELECT sk_pessoa, id, nome, sexo, dt_nasc FROM historico_pessoas WHERE cmd = 'delete' {upto})"""

RESTORE_VERSION_SQL = """
WITH cur AS """ + _SNAPSHOT.format(upto="") + """,
tgt AS """ + _SNAPSHOT.format(upto="AND version <= 3") + """,
nv AS (SELECT max(version) + 1 AS v FROM historico_pessoas)
SELECT CAST((SELECT v FROM nv) AS INTEGER) AS version, TIMESTAMP '2026-01-01 00:00:00' AS dt_exec, *, 'delete' AS cmd
FROM (SELECT * FROM cur EXCEPT ALL SELECT * FROM tgt)
UNION ALL
SELECT CAST((SELECT v FROM nv) AS INTEGER), TIMESTAMP '2026-01-01 00:00:00', *, 'insert'
FROM (SELECT * FROM tgt EXCEPT ALL SELECT * FROM cur)
"""

COMPACT_HISTORY_SQL = """
SELECT 4 AS version, (SELECT max(dt_exec) FROM historico_pessoas WHERE version = 4) AS dt_exec, *, 'insert' AS cmd
FROM """ + _SNAPSHOT.format(upto="AND version <= 4") + """
UNION ALL
SELECT version, dt_exec, sk_pessoa, id, nome, sexo, dt_nasc, cmd FROM historico_pessoas WHERE version > 4
"""

LOG_RENAME_PEOPLE_SQL = """
WITH cur AS """ + _SNAPSHOT.format(upto="") + """,
nv AS (SELECT max(version) + 1 AS v FROM historico_pessoas),
m AS (SELECT * FROM cur WHERE sk_pessoa % 4 = 0)
SELECT CAST((SELECT v FROM nv) AS INTEGER) AS version, TIMESTAMP '2026-01-01 00:00:00' AS dt_exec,
       sk_pessoa, id, nome, sexo, dt_nasc, 'delete' AS cmd FROM m
UNION ALL
SELECT CAST((SELECT v FROM nv) AS INTEGER), TIMESTAMP '2026-01-01 00:00:00',
       sk_pessoa, id, nome || ' - revisado', sexo, dt_nasc, 'insert' FROM m
"""

LOG_DELETE_PEOPLE_SQL = """
WITH cur AS """ + _SNAPSHOT.format(upto="") + """
SELECT CAST((SELECT max(version) + 1 FROM historico_pessoas) AS INTEGER) AS version,
       TIMESTAMP '2026-01-01 00:00:00' AS dt_exec, sk_pessoa, id, nome, sexo, dt_nasc, 'delete' AS cmd
FROM cur WHERE id IS NULL OR id = 0
"""

LOG_INSERT_PEOPLE_SQL = """
WITH cur AS """ + _SNAPSHOT.format(upto="") + """,
missing AS (SELECT * FROM pessoas WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM cur WHERE id IS NOT NULL))
SELECT CAST((SELECT max(version) + 1 FROM historico_pessoas) AS INTEGER) AS version,
       TIMESTAMP '2026-01-01 00:00:00' AS dt_exec,
       (SELECT max(sk_pessoa) FROM historico_pessoas) + row_number() OVER (ORDER BY id) AS sk_pessoa,
       id, nome, sexo, dt_nasc, 'insert' AS cmd
FROM missing
"""
