"""Applying a Python function to every row of a DataFrame in Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mercalake.llm.files import create_file
from mercalake.session import run_folder

# Rows are handed on in batches of about this many bytes, whatever the length of the texts.
BATCH_BYTES = 8 << 20

_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Hand this package to the session's executors, once per application, through the shared folder."""
    context = spark.sparkContext
    if context.applicationId in _shipped_to:
        return
    package, archive = Path(__file__).resolve().parent.parent, io.BytesIO()
    with zipfile.ZipFile(archive, "w") as z:
        for source in sorted(package.rglob("*.py")):
            z.write(source, source.relative_to(package.parent))
    address, stream = create_file(run_folder(spark, "package"), package.name, ".zip")
    with stream:
        stream.write(archive.getvalue())
    context.addPyFile(address)
    _shipped_to.add(context.applicationId)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``mapInArrow`` with this library at hand on the executors, whether or not it is installed there."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def map_rows(df: DataFrame, function: Callable[[], Callable[..., tuple]], schema: StructType) -> DataFrame:
    """One output row for each input row.

    ``function`` is called once per task and returns the function that turns the values of a
    row into a tuple of ``schema``; what it loads (a tokenizer, say) is shared by the rows.
    """
    return flat_map_rows(df, lambda: _single(function()), schema)


def _single(function):
    def rows(*values):
        yield function(*values)
    return rows


def flat_map_rows(df: DataFrame, function: Callable[[], Callable[..., Iterator[tuple]]], schema: StructType) -> DataFrame:
    """As ``map_rows``, for a function that yields any number of tuples for a row."""
    arrow_schema = to_arrow_schema(schema)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, type=f.type) for c, f in zip(zip(*rows), arrow_schema)], schema=arrow_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_of, out, size = function(), [], 0
        for batch in batches:
            step = max(1, int(batch.num_rows * BATCH_BYTES / max(batch.nbytes, 1)))
            for start in range(0, batch.num_rows, step):
                for values in zip(*(c.to_pylist() for c in batch.slice(start, step).columns)):
                    for row in rows_of(*values):
                        out.append(row)
                        size += 64 + sum(len(v) for v in row if isinstance(v, (str, bytes, list)))
                        if size > BATCH_BYTES:
                            yield as_batch(out)
                            out, size = [], 0
        if out:
            yield as_batch(out)

    # Values are taken by position, so columns may share a name.
    return map_batches(df.toDF(*(f"c{i}" for i in range(len(df.columns)))), run, schema)
