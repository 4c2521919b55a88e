"""Orders, items and audit rows carried through bronze and silver to gold as they stream in,
and fraud flags raised per order in near real time.

Gold is keyed by (order, product). Each micro-batch adds its rows to bronze and rebuilds the silver facts and the
gold rows of every order it touches from all bronze rows of those orders, so an item or audit row that
arrives after its order still reaches gold. Bronze keeps each batch in a partition of its own, so a
batch that runs again after a crash replaces its rows; older batches are merged. All tables are also split by a hash
bucket of the order id; a batch reads and rewrites only the buckets of the orders it touches.

The fraud flags remember each person's last device and latest order with ``applyInPandasWithState``, the
people of one hash group in one state, and flag an order as soon as it arrives. An order older than the
person's latest one is reported as late and leaves the state unchanged. ``settled_flags`` then judges the
orders of people with late orders anew, so that the flags equal those of the batch rules.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from mercalake.functions.text import geohash_cell, normalized_device
from mercalake.operators.buckets import in_buckets, rebuild, touched_buckets, within
from mercalake.operators.incremental import latest_per_key, sort_key
from mercalake.plans import medallion as M
from mercalake.plans.fraud import ALLOWED_STATES, with_device_change
from mercalake.session import run_folder
from mercalake.sources.tables import read_source, stream_source

GOLD_KEY = ("id_pedido", "id_produto")
BRONZE_FOR = ("pedidos", "itens_pedidos", "auditoria_pedidos")
FACTS, GOLD = ("silver", "fato_pedidos"), ("gold", "itens_by_person")
# Bronze keeps the rows of about so many batches apart before it merges them, under one number.
BATCHES_APART = 20
MERGED = -1


def order_facts(lake, order_ids: DataFrame, hit: list[int]) -> DataFrame:
    """Silver facts of the given orders, from all their bronze rows; the orders lie in the buckets ``hit``."""
    ids = order_ids.select("id_pedido").distinct()
    bronze = lambda name: within(lake.read("bronze", name), hit).drop("bucket", "batch")
    orders = bronze("pedidos").join(ids.withColumnRenamed("id_pedido", "id"), "id", "left_semi")
    items = latest_per_key(bronze("itens_pedidos").join(ids, "id_pedido", "left_semi"), list(GOLD_KEY), ["created_at", "valor_total"])
    audit = _latest_audit(bronze("auditoria_pedidos").join(ids, "id_pedido", "left_semi"))
    return M.fact_orders(latest_per_key(orders, ["id"], ["updated_at", "created_at"]), items, audit)


def merge_batches(lake, name: str, batch_id: int, limit: int) -> None:
    """Put the rows of finished batches together once a bronze table has more than ``limit`` partitions.

    The present batch stays apart: if it runs again, its rows must be found and replaced.
    """
    finished = [p for p in lake.partitions("bronze", name) if int(p["batch"]) != batch_id]
    if len(finished) > limit:
        rows = lake.read("bronze", name).where(F.col("batch") != batch_id).withColumn("batch", F.lit(MERGED))
        lake.overwrite_partitions(rows, "bronze", name, emptied=[{"batch": p["batch"], "bucket": p["bucket"]} for p in finished])


def _latest_audit(audit: DataFrame) -> DataFrame:
    """Latest audit row per order by created_at; ties go to the smallest device (NULL lowest).

    Two aggregations: the smallest device per (order, time), then the latest time per order.
    """
    rest = [c for c in audit.columns if c != "id_pedido"]
    per_time = audit.groupBy("id_pedido", "created_at").agg(
        F.min_by(F.struct(*[F.col(c) for c in rest]),
                 sort_key("dispositivo", *[c for c in rest if c != "dispositivo"])).alias("r"))
    latest = per_time.groupBy("id_pedido").agg(F.max_by("r", "created_at").alias("r"))
    return latest.select("id_pedido", "r.*")


def start_orders_to_gold(spark: SparkSession, streams: dict[str, DataFrame], lake, statics: dict[str, DataFrame],
                         checkpoint_root: str, buckets: int = 16, trigger: dict | None = None) -> list:
    """One query per source stream; each adds to bronze and upserts the touched orders into gold.

    ``buckets`` bounds the number of parallel writers and the share of gold that a small batch
    rewrites, so it should grow with the table. It must stay the same when the stream restarts.

    Gold has a single writer: the three queries run side by side, and their batch
    functions (which run in this driver process) take turns through one lock.
    """
    trigger = trigger or {"availableNow": True}
    queries = []
    gold_writer = threading.Lock()
    for name, stream in streams.items():
        key = "id" if name == "pedidos" else "id_pedido"

        def apply(batch: DataFrame, batch_id: int, name=name, key=key) -> None:
            with gold_writer:
                upsert(batch, batch_id, name, key)

        def upsert(batch: DataFrame, batch_id: int, name: str, key: str) -> None:
            rows = in_buckets(batch, key, buckets).withColumn("batch", F.lit(batch_id)).checkpoint()
            if rows.isEmpty():
                return
            if lake.exists("bronze", name):
                lake.overwrite_partitions(rows, "bronze", name)
                merge_batches(lake, name, batch_id, BATCHES_APART * buckets)
            else:
                lake.replace(rows, "bronze", name, ("batch", "bucket"))
            if not all(lake.exists("bronze", other) for other in BRONZE_FOR):
                return
            touched, hit = rows.select(F.col(key).alias("id_pedido")).distinct(), touched_buckets(rows)
            rebuild(lake, FACTS, in_buckets(order_facts(lake, touched, hit), "id_pedido", buckets), "id_pedido", touched, hit)
            facts = within(lake.read(*FACTS), hit).join(touched, "id_pedido", "left_semi")
            gold = M.items_by_person(facts, M.dim_products(statics["produtos"], statics["categorias"]), M.dim_people(statics["pessoas"]))
            rebuild(lake, GOLD, in_buckets(gold, "id_pedido", buckets), "id_pedido", touched, hit)

        queries.append(stream.writeStream.foreachBatch(apply)
                       .option("checkpointLocation", f"{checkpoint_root}/{name}").trigger(**trigger).start())
    return queries


# Near-real-time fraud flags

FLAG_SCHEMA = ("id_pedido long, id_pessoa long, dt_venda timestamp_ntz, uf string, location boolean, device string, "
               "device_change boolean, late boolean")
# What is remembered of the people of one group, a value for each person: the last device, and the latest order with its time.
STATE_SCHEMA = "person array<long>, device array<string>, sold_us array<long>, id_pedido array<long>"
# So many rows of a group are sorted and flagged together.
ROWS_AT_ONCE = 500_000


def flag_stream(orders: DataFrame, audit: DataFrame, celulas: DataFrame, groups: int = 1024) -> DataFrame:
    """Orders streaming in, joined to their earliest audit row and cell state, flagged per person.

    People are dealt to ``groups`` by a hash of their id. The orders of a whole group are flagged in one call, so
    the number of calls does not grow with the number of people. ``groups`` must stay the same when the stream restarts.

    The flagging function is defined here so that it travels to the Python workers
    by value, with nothing to import there but pandas.
    """
    remembered, rows_at_once = ["person", "device", "sold_us", "id_pedido"], ROWS_AT_ONCE

    def together(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The Arrow batches of a group, put together up to a bounded number of rows."""
        held, size = [], 0
        for pdf in pdfs:
            held, size = [*held, pdf], size + len(pdf)
            if size >= rows_at_once:
                yield pd.concat(held, ignore_index=True)
                held, size = [], 0
        if held:
            yield pd.concat(held, ignore_index=True)

    def flag_people(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        """Flag the orders of a group of people, each against the person's device before it."""
        known = pd.DataFrame(dict(zip(remembered, state.get if state.exists else [[]] * len(remembered))))
        known = known.astype({"person": "int64", "device": "object", "sold_us": "int64", "id_pedido": "int64"})
        for pdf in together(pdfs):
            sold_us = pdf.dt_venda.astype("datetime64[us]").astype("int64")
            # What is known of a person stands among the new orders as one more row, at the place of the latest order.
            rows = pd.concat([known.assign(row=-1), pdf[["person", "device", "id_pedido"]].assign(sold_us=sold_us, row=pdf.index)])
            rows = rows.sort_values(["person", "sold_us", "id_pedido", "row"], ignore_index=True)
            old = rows.row < 0
            late = old.groupby(rows.person).transform("any") & ~old.groupby(rows.person).cummax()
            on_time = rows[~late]
            used = on_time.device.groupby(on_time.person).ffill()
            before = used.groupby(on_time.person).shift().reindex(rows.index)
            # Late orders are held against the device in the state.
            before = before.where(~late, rows.device.where(old).groupby(rows.person).transform("first"))
            change = rows.device.notna() & before.notna() & (rows.device != before)
            flags = pd.DataFrame({"device_change": change, "late": late})[~old].set_index(rows.row[~old])
            known = on_time.assign(device=used).drop_duplicates("person", keep="last")[remembered]
            yield pdf[["id_pedido", "id_pessoa", "dt_venda", "uf", "location", "device"]].join(flags)
        known["device"] = known.device.astype("object").where(known.device.notna(), None)
        state.update(tuple(known[c].tolist() for c in remembered))

    audit_rows = latest_per_key(audit.select("id_pedido", "created_at", "dispositivo", "geohash", "telefone", "updated_at"),
                                ["id_pedido"], ["created_at", "dispositivo"], earliest=True)
    cells = celulas.select(F.col("geohash").alias("cell"), "uf")
    rows = orders.select(F.col("id").alias("id_pedido"), "id_pessoa", "dt_venda") \
        .join(audit_rows.select("id_pedido", "dispositivo", "geohash"), "id_pedido") \
        .withColumn("device", normalized_device("dispositivo")).withColumn("cell", geohash_cell("geohash")) \
        .join(cells, "cell", "left") \
        .withColumn("location", F.col("geohash").isNotNull() & (F.col("uf").isNull() | ~F.col("uf").isin(list(ALLOWED_STATES))))
    # Orders without a person share a group of their own.
    group = F.when(F.col("id_pessoa").isNotNull(), F.pmod(F.xxhash64("id_pessoa"), F.lit(groups))).otherwise(-1)
    return rows.select("id_pedido", "id_pessoa", "dt_venda", "uf", "location", "device",
                       F.coalesce("id_pessoa", F.lit(0)).alias("person"), group.alias("people")) \
        .groupBy("people").applyInPandasWithState(
            flag_people, FLAG_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def settled_flags(flags: DataFrame) -> DataFrame:
    """The streamed flags, with the device rule applied anew where orders arrived out of order.

    A late order may change its own flag and that of the person's next order. Only people with late
    orders are looked at again; the rule splits a person's history by day, so a key account with a
    large share of all orders does not land in one task.
    """
    hurried = flags.where("late").select("id_pessoa").distinct()
    again = with_device_change(flags.join(hurried, "id_pessoa", "left_semi").drop("device_change")
                               .withColumn("sale_day", F.col("dt_venda").cast("date")))
    columns = [c for c in flags.columns if c != "device"]
    return flags.join(hurried, "id_pessoa", "left_anti").select(*columns).union(again.select(*columns))


# Entry functions

def stream_orders_to_gold_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = M.new_lake(spark, "stream_gold")
    streams = {n: stream_source(spark, tables_dir, n) for n in BRONZE_FOR}
    statics = {n: read_source(spark, tables_dir, n) for n in ("pessoas", "produtos", "categorias")}
    for q in start_orders_to_gold(spark, streams, lake, statics, f"{lake.root}/_checkpoints"):
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return lake.read("gold", "itens_by_person").select(*M.GOLD_COLUMNS)


def stream_fraud_flags_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag orders as they stream in, then settle the flags of people whose orders came out of order."""
    root = run_folder(spark, "stream_fraud")
    flags = flag_stream(stream_source(spark, tables_dir, "pedidos"), read_source(spark, tables_dir, "auditoria_pedidos"),
                        read_source(spark, tables_dir, "celulas"))
    q = (flags.writeStream.format("parquet").option("path", f"{root}/flags")
         .option("checkpointLocation", f"{root}/_checkpoints").outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return settled_flags(spark.read.parquet(f"{root}/flags"))


# Reference SQL (DuckDB): the batch answer the streams converge to.

STREAM_ORDERS_TO_GOLD_SQL = """
WITH o AS (SELECT * FROM pedidos),
i AS (SELECT * FROM itens_pedidos QUALIFY row_number() OVER (PARTITION BY id_pedido, id_produto
        ORDER BY created_at DESC, valor_total DESC NULLS LAST, qtde DESC NULLS LAST, updated_at DESC NULLS LAST) = 1),
a AS (SELECT * FROM auditoria_pedidos QUALIFY row_number() OVER (PARTITION BY id_pedido
        ORDER BY created_at DESC, dispositivo NULLS FIRST, geohash NULLS FIRST, telefone NULLS FIRST, updated_at NULLS FIRST) = 1)
SELECT pe.nome,
       CASE WHEN pe.sexo = 'M' THEN 'Masculino' WHEN pe.sexo = 'F' THEN 'Feminino' ELSE 'Indefinido' END AS sexo,
       pe.dt_nasc, c.descricao AS cat_desc, pr.descricao, o.id AS id_pedido, o.id_pessoa, i.id_produto,
       CAST(o.dt_venda AS DATE) AS dt_venda, a.dispositivo, a.geohash,
       COALESCE(i.valor_total, 0)::DECIMAL(10,2) AS total, o.updated_at
FROM o JOIN i ON i.id_pedido = o.id JOIN a ON a.id_pedido = o.id
JOIN produtos pr ON pr.id = i.id_produto JOIN categorias c ON c.id = pr.id_categoria
JOIN pessoas pe ON pe.id = o.id_pessoa
"""
