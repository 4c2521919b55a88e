"""An archive of change messages by day, whose many small files can be merged while the stream goes on.

Each micro-batch lands as JSON in partitions of the UTC day of the commit and of the batch. Frequent batches
leave many small files, which ``merge_files`` puts together. Merged rows bear the number of the latest batch
among them: a batch up to that number has landed, so one that runs again after a crash or a merge adds nothing.
Landing and merging change the stored table in one step each, and readers see every message once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercalake.functions.dates import utc_date_of_millis
from mercalake.operators import cdc as C
from mercalake.operators.sequence import rows_before
from mercalake.sources.lake import Lake

ARCHIVE = ("raw", "mensagens_por_dia")
DAY = ("year", "month", "day")


def archived_rows(messages: DataFrame) -> DataFrame:
    """Parsed messages with their images as VARIANT, which keeps whatever fields they have, and the commit day."""
    day = utc_date_of_millis("commit_ms")
    return C.envelope_rows(messages).select(
        *C.MESSAGE_KEYS, "op", "tabela", "lsn", "commit_ms", F.parse_json("before_json").alias("before"),
        F.parse_json("after_json").alias("after"), F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day"))


def land(lake: Lake, messages: DataFrame, batch_id: int) -> None:
    """Add a batch of messages to the archive, unless it has landed before."""
    rows = archived_rows(messages).withColumn("batch", F.lit(batch_id))
    if not lake.exists(*ARCHIVE):
        lake.replace(rows, *ARCHIVE, (*DAY, "batch"))
    elif all(int(p["batch"]) < batch_id for p in lake.partitions(*ARCHIVE)):
        lake.append(rows, *ARCHIVE)


def start_landing(messages: DataFrame, lake: Lake, checkpoint: str, trigger: dict | None = None):
    """Land a stream of messages in ``lake``, whose file format should be JSON."""
    return (messages.writeStream.foreachBatch(lambda batch, batch_id: land(lake, batch, batch_id))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def files_by_day(lake: Lake) -> DataFrame:
    """For each day the number of messages, files, and messages in the largest file."""
    files = lake.read(*ARCHIVE).groupBy(*DAY, F.input_file_name().alias("file")).agg(F.count("*").alias("n"))
    return files.groupBy(*DAY).agg(F.sum("n").alias("n_messages"), F.count("*").alias("n_files"), F.max("n").alias("largest"))


def merge_files(lake: Lake, max_records: int = 100_000) -> None:
    """Leave each day with as few files of at most ``max_records`` messages as it needs.

    Only days that have more files, or larger ones, are written anew; a day of any size is shared among tasks.
    """
    needed = F.ceil(F.col("n_messages") / max_records)
    days = [r.asDict() for r in files_by_day(lake).where((F.col("n_files") > needed) | (F.col("largest") > max_records)).select(*DAY).collect()]
    if not days:
        return
    old = [p for p in lake.partitions(*ARCHIVE) if {c: int(p[c]) for c in DAY} in days]
    latest = max(int(p["batch"]) for p in lake.partitions(*ARCHIVE))
    # At most one literal for each day of the calendar.
    rows = lake.read(*ARCHIVE).where(F.struct(*DAY).isin([F.struct(*(F.lit(d[c]) for c in DAY)) for d in days]))
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*C.MESSAGE_KEYS), F.lit(64)))
    numbered = rows_before(rows, DAY, "_part", list(C.MESSAGE_KEYS), "_number")
    # All rows of one file go to one task, which fills its files before it begins another.
    dealt = numbered.repartition(*DAY, F.floor(F.col("_number") / max_records)).drop("_part", "_number").withColumn("batch", F.lit(latest))
    lake.overwrite_partitions(dealt, *ARCHIVE, emptied=old, rows_per_file=max_records)
