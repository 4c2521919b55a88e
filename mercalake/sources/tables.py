"""Reading the shop's source tables from a folder of Parquet tables.

A source folder holds one Parquet table per name (``pessoas.parquet``, ``pedidos.parquet``
and so on). Reads are lazy: Catalyst prunes the columns and pushes the filters of each
job down to the scan, so a job that touches two columns of a table reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The six OLTP tables of the shop database, in load order.
OLTP_TABLES = ("pessoas", "categorias", "produtos", "pedidos", "itens_pedidos", "auditoria_pedidos")


def table_path(folder: str, name: str) -> str:
    """Location of one source table inside a source folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def read_sources(spark: SparkSession, folder: str, names=OLTP_TABLES) -> dict[str, DataFrame]:
    """Several source tables, keyed by name."""
    return {name: read_source(spark, folder, name) for name in names}


def stream_source(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One source table read as a stream of its files.

    The schema is taken from the table so the stream needs no inference. A table stored
    as a single file is matched with a one-name glob, which the file source accepts.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    parent, _, base = path.rpartition("/")
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.isFile(jvm_path):
        path = f"{parent}/{{{base}}}"
    return reader.parquet(path)
