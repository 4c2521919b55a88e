"""Streaming jobs over the change messages."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mercalake.functions.dates import utc_date_of_millis
from mercalake.operators import cdc as C
from mercalake.operators.buckets import in_buckets, touched_buckets, within
from mercalake.operators.incremental import sort_key
from mercalake.plans.cdc_jobs import ORDER_EVENTS_SQL
from mercalake.session import run_folder
from mercalake.sources.tables import stream_source

ARCHIVE_SCHEMA = ("topico string, particao int, deslocamento bigint, op string, tabela string, lsn bigint, "
                  "commit_ms bigint, year int, month int, day int")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def archive_lines(messages: DataFrame) -> DataFrame:
    """One JSON line per parsed message, with the before and after images embedded unchanged.

    The message fields are serialised by ``to_json``; the images are appended as the JSON
    text they arrived in, so nothing about them is re-encoded.
    """
    rows = C.envelope_rows(messages)
    day = utc_date_of_millis("commit_ms")
    meta = F.to_json(F.struct(*C.MESSAGE_KEYS, "op", "tabela", "lsn", "commit_ms"))
    line = F.concat(F.expr("substring(_meta, 1, length(_meta) - 1)"),
                    F.lit(',"before":'), F.coalesce(F.col("before_json"), F.lit("null")),
                    F.lit(',"after":'), F.coalesce(F.col("after_json"), F.lit("null")), F.lit("}"))
    return rows.withColumn("_meta", meta).select(
        line.alias("value"), F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day"))


def start_archive(messages: DataFrame, path: str, checkpoint: str, quarantine: str | None = None,
                  trigger: dict | None = None):
    """Land parsed envelopes as JSON under year=/month=/day= of the UTC commit date.

    The file sink records each committed batch in its own log, so after a restart every
    message is landed exactly once. Malformed values go to ``quarantine`` through a
    second query with its own checkpoint.
    """
    trigger = trigger or {"availableNow": True}
    q = (archive_lines(messages).writeStream.format("text").partitionBy("year", "month", "day")
         .option("path", path).option("checkpointLocation", f"{checkpoint}/archive").trigger(**trigger).start())
    queries = [q]
    if quarantine:
        bad = C.malformed(messages).select(*C.MESSAGE_KEYS, "valor", "recebido_em")
        queries.append(bad.writeStream.format("json").option("path", quarantine)
                       .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(**trigger).start())
    return queries


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The landed archive with a declared schema; year, month and day come from the folders."""
    return spark.read.schema(ARCHIVE_SCHEMA).json(path)


# Current tables kept from the change stream

@dataclass(frozen=True)
class KeptTable:
    """A shop table whose current rows are kept from its change events.

    ``typed`` gives the columns of a row image, those of the key first.
    """
    source: str
    image: StructType
    typed: Callable[[str], list[Column]]
    keys: tuple[str, ...] = ("id",)

    @property
    def name(self) -> str:
        return f"{self.source}_cdc"


PEOPLE = KeptTable("pessoas", C.PEOPLE_IMAGE, C.typed_people)
ORDERS = KeptTable("pedidos", C.ORDERS_IMAGE, C.typed_orders)
ITEMS = KeptTable("itens_pedidos", C.ITEMS_IMAGE, C.typed_items, ("id_pedido", "id_produto"))
AUDIT = KeptTable("auditoria_pedidos", C.AUDIT_IMAGE, C.typed_audit, ("id_pedido",))


def latest_changes(batch: DataFrame, table: KeptTable) -> DataFrame:
    """The newest event per key in a batch of messages, as a state row (deletes as markers)."""
    return changes_in(C.envelope_rows(batch), table)


def changes_in(rows: DataFrame, table: KeptTable) -> DataFrame:
    """As ``latest_changes``, for messages that are parsed already."""
    events = C.with_images(rows.where(F.col("tabela") == table.source), table.image)
    keys = [F.when(F.col("op") == "d", F.col(f"before.{k}")).otherwise(F.col(f"after.{k}")).alias(k) for k in table.keys]
    latest = events.select(*keys, "op", "lsn", "after").dropna(subset=list(table.keys)).groupBy(*table.keys) \
        .agg(F.max_by(F.struct("op", "lsn", "after"), sort_key("lsn")).alias("e"))
    return latest.select(*table.keys, F.col("e.lsn").alias("lsn"), (F.col("e.op") == "d").alias("deleted"),
                         *table.typed("e.after")[len(table.keys):])


def merge_state(current: DataFrame | None, changes: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Per key, the row with the highest lsn of the current state and the changes.

    Taking the maximum makes the merge idempotent: replaying a batch, or an event older
    than the stored one, leaves the state as it is, and a delete marker keeps a late
    insert from reviving the key.
    """
    both = changes if current is None else current.select(*changes.columns).unionByName(changes)
    rest = [c for c in changes.columns if c not in keys]
    return both.groupBy(*keys).agg(F.max_by(F.struct(*rest), sort_key("lsn")).alias("s")).select(*keys, "s.*")


def keep_current(lake, layer: str, table: KeptTable, changes: DataFrame) -> None:
    """Upsert state rows with their ``bucket`` into the stored table, rewriting only their buckets."""
    if not lake.exists(layer, table.name):
        lake.replace(changes, layer, table.name, ("bucket",))
        return
    current = within(lake.read(layer, table.name), touched_buckets(changes))
    lake.overwrite_partitions(merge_state(current, changes, table.keys), layer, table.name)


def start_apply(messages: DataFrame, lake, checkpoint: str, table: KeptTable, buckets: int = 16,
                trigger: dict | None = None):
    """Keep a table of the silver layer current from the change stream, one upsert per micro-batch.

    The state is partitioned by a hash bucket of the first key column; a batch rewrites only the buckets its
    keys fall in. ``buckets`` bounds the number of parallel writers, so it should grow with the table. Each
    key keeps its last lsn and a deleted marker.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        changes = in_buckets(latest_changes(batch, table), table.keys[0], buckets).checkpoint()
        if not changes.isEmpty():
            keep_current(lake, "silver", table, changes)

    return (messages.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def current_rows(lake, table: KeptTable, layer: str = "silver") -> DataFrame:
    """Present keys of a kept table."""
    return lake.read(layer, table.name).where(~F.col("deleted")).drop("lsn", "deleted", "bucket")


# Redelivery removal

COPIES = ("silver", "mensagens_unicas")
COPY_COLUMNS = ("topico", "lsn", "particao", "deslocamento", "recebido_em")


def millis(duration: str) -> Column:
    """The milliseconds of an interval such as ``2 hours``."""
    return F.expr(f"unix_millis(timestamp'1970-01-01 00:00:00Z' + interval {duration})")


def judged_copies(copies: DataFrame, delay: str) -> DataFrame:
    """``copies`` with ``kept``: whether no other copy of the event (topic, lsn) arrived within ``delay`` before it.

    A copy is compared with the one that arrived just before it, kept or not, whatever the order in
    which the stream saw them. The first copy of an event is always kept.
    """
    before = F.lag("recebido_em").over(Window.partitionBy("topico", "lsn").orderBy("recebido_em", "particao", "deslocamento"))
    return copies.withColumn("_before", before).withColumn(
        "kept", F.col("_before").isNull() | (F.col("recebido_em") - F.col("_before") > millis(delay))).drop("_before")


def drop_redeliveries(lake, batch: DataFrame, batch_id: int, delay: str, disorder: str) -> None:
    """Judge the copies in a batch of messages beside those of late, and let go of older ones.

    Arrivals may be seen in any order within ``disorder``. Copies older than that, counted from the newest, are
    closed: their verdict stands. Open ones are judged again with each batch. Closed copies stay beside them only while
    an open one may follow within ``delay``. Open and closed rows change in one step, under the number of the batch, so
    one that runs again is known.
    """
    copies = C.envelopes(batch).withColumn("lsn", F.col("env.source.lsn")).select(*COPY_COLUMNS, F.lit(False).alias("closed"))
    before = []
    if lake.exists(*COPIES):
        before = [p for p in lake.partitions(*COPIES) if p["open"] == "true"]
        if any(int(p["batch"]) >= batch_id for p in before):
            return
        copies = lake.read(*COPIES).where("open").select(*COPY_COLUMNS, "closed").unionByName(copies)
    judged = judged_copies(copies, delay).checkpoint()
    newest = judged.agg(F.max("recebido_em")).first()[0]
    if newest is None:
        return
    closes = F.lit(newest) - millis(disorder)
    closing, still_needed = F.col("recebido_em") < closes, F.col("recebido_em") >= closes - millis(delay)
    rows = (judged.where(still_needed).withColumn("closed", closing).withColumn("open", F.lit(True))
            .unionByName(judged.where(closing & ~F.col("closed") & F.col("kept")).withColumn("closed", F.lit(True)).withColumn("open", F.lit(False))))
    rows = rows.withColumn("batch", F.lit(batch_id))
    if before:
        lake.overwrite_partitions(rows, *COPIES, emptied=[{"open": "true", "batch": p["batch"]} for p in before])
    else:
        lake.replace(rows, *COPIES, ("open", "batch"))


def start_dropping_redeliveries(messages: DataFrame, lake, checkpoint: str, delay: str = "2 hours", disorder: str = "7 days",
                                trigger: dict | None = None):
    """Keep a table of change messages without redeliveries; ``without_redeliveries`` reads it."""
    return (messages.writeStream.foreachBatch(lambda batch, batch_id: drop_redeliveries(lake, batch, batch_id, delay, disorder))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def without_redeliveries(lake) -> DataFrame:
    """The copies kept so far: closed ones, and open ones by their present verdict."""
    return lake.read(*COPIES).where(F.col("kept") & (F.col("open") != F.col("closed"))).select("topico", "lsn", "deslocamento", "recebido_em")


# Entry functions

def _lake(spark, job):
    from mercalake.plans.medallion import new_lake
    return new_lake(spark, job)


def cdc_archive_by_day_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "archive")
    for q in start_archive(stream_source(spark, tables_dir, "cdc_mensagens"), f"{root}/landed",
                           f"{root}/_checkpoints", quarantine=f"{root}/quarantine"):
        _run(q)
    return read_archive(spark, f"{root}/landed")


def cdc_landed_scan_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    archived = cdc_archive_by_day_query(spark, tables_dir)
    return archived.select("topico", "particao", "deslocamento", "op", "lsn", "year", "month", "day")


def _applied(spark: SparkSession, tables_dir: str, messages: str, table: KeptTable) -> DataFrame:
    lake = _lake(spark, "apply")
    _run(start_apply(stream_source(spark, tables_dir, messages), lake, f"{lake.root}/_checkpoints/apply", table))
    return current_rows(lake, table)


def cdc_apply_people_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _applied(spark, tables_dir, "cdc_mensagens", PEOPLE)


def cdc_apply_orders_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _applied(spark, tables_dir, "cdc_vendas", ORDERS)


def order_item_upserts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current order lines, kept from the change stream by order and product."""
    return _applied(spark, tables_dir, "cdc_vendas", ITEMS)


def cdc_stream_dedup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change messages without those that were delivered again within two hours."""
    lake = _lake(spark, "dedup")
    _run(start_dropping_redeliveries(stream_source(spark, tables_dir, "cdc_mensagens"), lake, f"{lake.root}/_checkpoints"))
    return without_redeliveries(lake)


# Reference SQL (DuckDB) for the people table kept from the stream: the batch answer.

CDC_APPLY_PEOPLE_SQL = """
WITH m AS (SELECT *, CASE WHEN valor IS NOT NULL AND json_valid(valor) THEN CAST(valor AS JSON) END AS j FROM cdc_mensagens),
e AS (SELECT CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN json_extract(j, '$.payload') ELSE j END AS env FROM m),
ev AS (SELECT env ->> '$.op' AS op, CAST(env ->> '$.source.lsn' AS BIGINT) AS lsn, json_extract(env, '$.after') AS a,
              CAST(CASE WHEN env ->> '$.op' = 'd' THEN env ->> '$.before.id' ELSE env ->> '$.after.id' END AS BIGINT) AS k
       FROM e WHERE json_type(env) = 'OBJECT' AND env ->> '$.op' IS NOT NULL AND env ->> '$.source.table' = 'pessoas'),
last AS (SELECT * FROM ev WHERE k IS NOT NULL QUALIFY row_number() OVER (PARTITION BY k ORDER BY lsn DESC) = 1)
SELECT CAST(a ->> '$.id' AS BIGINT) AS id, a ->> '$.nome' AS nome, a ->> '$.sexo' AS sexo,
       CAST(DATE '1970-01-01' + CAST(a ->> '$.dt_nasc' AS INTEGER) AS DATE) AS dt_nasc,
       make_timestamp(CAST(a ->> '$.created_at' AS BIGINT)) AS created_at,
       make_timestamp(CAST(a ->> '$.updated_at' AS BIGINT)) AS updated_at
FROM last WHERE op <> 'd'
"""

CDC_ARCHIVE_BY_DAY_SQL = """
WITH m AS (SELECT *, CASE WHEN valor IS NOT NULL AND json_valid(valor) THEN CAST(valor AS JSON) END AS j FROM cdc_mensagens),
e AS (SELECT *, CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN json_extract(j, '$.payload') ELSE j END AS env FROM m),
r AS (SELECT topico, particao, deslocamento, env ->> '$.op' AS op, env ->> '$.source.table' AS tabela,
             CAST(env ->> '$.source.lsn' AS BIGINT) AS lsn, CAST(env ->> '$.source.ts_ms' AS BIGINT) AS commit_ms
      FROM e WHERE json_type(env) = 'OBJECT' AND env ->> '$.op' IS NOT NULL)
SELECT topico, particao, deslocamento, op, tabela, lsn, commit_ms, year(d) AS year, month(d) AS month, day(d) AS day
FROM (SELECT *, CAST(DATE '1970-01-01' + CAST(floor(commit_ms / 86400000) AS INTEGER) AS DATE) AS d FROM r)
"""

CDC_LANDED_SCAN_SQL = """
SELECT topico, particao, deslocamento, op, lsn, year, month, day FROM (""" + CDC_ARCHIVE_BY_DAY_SQL + ")"

CDC_APPLY_ORDERS_SQL = ORDER_EVENTS_SQL + """
SELECT id, id_pessoa, sold AS dt_venda, valor_total, created_at, updated_at FROM ty
QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1 AND op <> 'd'
"""

ORDER_ITEM_UPSERTS_SQL = """
WITH m AS (SELECT *, CASE WHEN valor IS NOT NULL AND json_valid(valor) THEN CAST(valor AS JSON) END AS j FROM cdc_vendas),
e AS (SELECT CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN json_extract(j, '$.payload') ELSE j END AS env FROM m),
ev AS (SELECT env ->> '$.op' AS op, CAST(env ->> '$.source.lsn' AS BIGINT) AS lsn,
              CASE WHEN env ->> '$.op' = 'd' THEN json_extract(env, '$.before') ELSE json_extract(env, '$.after') END AS a
       FROM e WHERE json_type(env) = 'OBJECT' AND env ->> '$.op' IS NOT NULL AND env ->> '$.source.table' = 'itens_pedidos'),
l AS (SELECT *, CAST(a ->> '$.id_pedido' AS BIGINT) AS id_pedido, CAST(a ->> '$.id_produto' AS BIGINT) AS id_produto FROM ev)
SELECT id_pedido, id_produto, CAST(a ->> '$.qtde' AS INTEGER) AS qtde,
       CAST(round(CAST(a ->> '$.valor_total' AS DECIMAL(20,6)), 2) AS DECIMAL(10,2)) AS valor_total,
       make_timestamp(CAST(a ->> '$.created_at' AS BIGINT)) AS created_at, make_timestamp(CAST(a ->> '$.updated_at' AS BIGINT)) AS updated_at
FROM l WHERE id_pedido IS NOT NULL AND id_produto IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_pedido, id_produto ORDER BY lsn DESC) = 1 AND op <> 'd'
"""
