"""Changes of the shop's rows carried through bronze and silver to the gold items-by-person table.

Corrections, renames and deletions must reach gold as well as new sales. Bronze holds the current
people, orders, lines and audit rows with the commit that each came from. A batch brings bronze up to date and then
rebuilds what follows from the rows it names: the silver facts and gold rows of those orders, or the silver
person and the gold rows of that person's orders, which a small table by person finds. Everything is rebuilt
from bronze, never added to, so neither the order of arrival nor a batch that runs twice matters.

Tables are parted by a hash bucket of the order (or person) id; a batch reads and writes only the buckets it
names.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercalake.operators import cdc as C
from mercalake.operators.buckets import in_buckets, rebuild, touched_buckets, within
from mercalake.plans import medallion as M
from mercalake.sources.tables import read_sources, stream_source
from mercalake.streaming.cdc_stream import AUDIT, ITEMS, ORDERS, PEOPLE, changes_in, current_rows, keep_current

SALES = (ORDERS, ITEMS, AUDIT)
FACTS, PERSON_ORDERS, GOLD = ("silver", "fato_pedidos"), ("silver", "pedidos_por_pessoa"), ("gold", "itens_by_person")
DIM_PEOPLE, DIM_PRODUCTS = ("silver", "dim_pessoas"), ("silver", "dim_produtos")


def facts_of(lake, orders: DataFrame, buckets: list[int], n_buckets: int) -> DataFrame:
    """Silver facts of the given orders from the current bronze rows."""
    current = {}
    for table in SALES:
        rows = within(lake.read("bronze", table.name), buckets).where(~F.col("deleted")).drop("lsn", "deleted", "bucket")
        current[table.source] = rows.join(orders.withColumnRenamed("id_pedido", table.keys[0]), table.keys[0], "left_semi")
    return in_buckets(M.fact_orders(current["pedidos"], current["itens_pedidos"], current["auditoria_pedidos"]), "id_pedido", n_buckets)


def refresh_gold(lake, orders: DataFrame, n_buckets: int) -> None:
    """Rebuild the gold rows of the given orders (``id_pedido``) from silver."""
    orders = in_buckets(orders, "id_pedido", n_buckets).checkpoint()
    buckets, named = touched_buckets(orders), orders.select("id_pedido")
    facts = within(lake.read(*FACTS), buckets).join(named, "id_pedido", "left_semi")
    gold = M.items_by_person(facts, lake.read(*DIM_PRODUCTS), lake.read(*DIM_PEOPLE))
    rebuild(lake, GOLD, in_buckets(gold, "id_pedido", n_buckets), "id_pedido", named, buckets)


def apply_sales(lake, messages: DataFrame, n_buckets: int) -> None:
    """Bring bronze up to date with changes of orders, lines and audit rows, and rebuild what the orders hold."""
    rows = C.envelope_rows(messages).persist()
    named = []
    for table in SALES:
        changes = in_buckets(changes_in(rows, table), table.keys[0], n_buckets).checkpoint()
        keep_current(lake, "bronze", table, changes)
        named.append(changes.select(F.col(table.keys[0]).alias("id_pedido"), "bucket"))
    rows.unpersist()
    orders = named[0].union(named[1]).union(named[2]).distinct().checkpoint()
    buckets, ids = touched_buckets(orders), orders.select("id_pedido")
    rebuild(lake, FACTS, facts_of(lake, ids, buckets, n_buckets), "id_pedido", ids, buckets)

    # Pairs are only ever added: one that no longer holds costs a look at an order, a missing one a stale name.
    pairs = within(lake.read(*FACTS), buckets).join(ids, "id_pedido", "left_semi").select("id_pessoa", "id_pedido").distinct()
    pairs = in_buckets(pairs, "id_pessoa", n_buckets).checkpoint()
    if lake.exists(*PERSON_ORDERS):
        known = within(lake.read(*PERSON_ORDERS), touched_buckets(pairs))
        lake.overwrite_partitions(known.unionByName(pairs).distinct(), *PERSON_ORDERS)
    else:
        lake.replace(pairs, *PERSON_ORDERS, ("bucket",))
    refresh_gold(lake, ids, n_buckets)


def apply_people(lake, messages: DataFrame, n_buckets: int) -> None:
    """Bring bronze and silver people up to date, and rebuild the gold rows of their orders."""
    changes = in_buckets(changes_in(C.envelope_rows(messages), PEOPLE), "id", n_buckets).checkpoint()
    if changes.isEmpty():
        return
    keep_current(lake, "bronze", PEOPLE, changes)
    buckets, ids = touched_buckets(changes), changes.select("id")
    present = within(lake.read("bronze", PEOPLE.name), buckets).where(~F.col("deleted")).join(ids, "id", "left_semi")
    rebuild(lake, DIM_PEOPLE, in_buckets(M.dim_people(present), "id", n_buckets), "id", ids, buckets)
    if lake.exists(*PERSON_ORDERS):
        orders = within(lake.read(*PERSON_ORDERS), buckets).join(ids.withColumnRenamed("id", "id_pessoa"), "id_pessoa", "left_semi")
        refresh_gold(lake, orders.select("id_pedido").distinct(), n_buckets)


def load_dimensions(lake, t: dict[str, DataFrame], n_buckets: int) -> None:
    """The people, products and categories known before the first change, unless they are stored already."""
    people = t["pessoas"].select("id", F.lit(None).cast("bigint").alias("lsn"), F.lit(False).alias("deleted"),
                                 "nome", "sexo", F.col("dt_nasc").cast("date").alias("dt_nasc"), "created_at", "updated_at")
    if not lake.exists(*DIM_PRODUCTS):
        lake.replace(M.dim_products(t["produtos"], t["categorias"]), *DIM_PRODUCTS)
    if not lake.exists("bronze", PEOPLE.name):
        lake.replace(in_buckets(people, "id", n_buckets), "bronze", PEOPLE.name, ("bucket",))
    if not lake.exists(*DIM_PEOPLE):
        lake.replace(in_buckets(M.dim_people(current_rows(lake, PEOPLE, "bronze")), "id", n_buckets), *DIM_PEOPLE, ("bucket",))


def start_changes_to_gold(sales: DataFrame, people: DataFrame, t: dict[str, DataFrame], lake, checkpoint_root: str,
                          buckets: int = 16, trigger: dict | None = None) -> list:
    """Carry both change streams to gold: one query each, taking turns, since a table has one writer at a time.

    ``t`` holds the people, products and categories to start from. ``buckets`` bounds the number of parallel writers and
    should grow with the tables; it must stay the same when the streams restart.
    """
    load_dimensions(lake, t, buckets)
    turn = threading.Lock()

    def start(stream: DataFrame, name: str, apply):
        def run(batch: DataFrame, batch_id: int) -> None:
            with turn:
                apply(lake, batch, buckets)
        return (stream.writeStream.foreachBatch(run).option("checkpointLocation", f"{checkpoint_root}/{name}")
                .trigger(**(trigger or {"availableNow": True})).start())

    return [start(sales, "sales", apply_sales), start(people, "people", apply_people)]


def cdc_to_gold_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold items-by-person as the changes of sales and people leave it."""
    lake = M.new_lake(spark, "changes")
    streams = [stream_source(spark, tables_dir, n) for n in ("cdc_vendas", "cdc_mensagens")]
    known = read_sources(spark, tables_dir, ("pessoas", "produtos", "categorias"))
    for query in start_changes_to_gold(*streams, known, lake, f"{lake.root}/_checkpoints"):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return lake.read(*GOLD).select(*M.GOLD_COLUMNS)


# Reference SQL (DuckDB): the batch answer that the streams arrive at.

CDC_TO_GOLD_SQL = """
WITH m AS (SELECT *, CASE WHEN valor IS NOT NULL AND json_valid(valor) THEN CAST(valor AS JSON) END AS j
           FROM (SELECT 'v' AS origin, valor FROM cdc_vendas UNION ALL SELECT 'm', valor FROM cdc_mensagens)),
e AS (SELECT origin, CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN json_extract(j, '$.payload') ELSE j END AS env FROM m),
ev AS (SELECT origin, env ->> '$.source.table' AS t, env ->> '$.op' AS op, CAST(env ->> '$.source.lsn' AS BIGINT) AS lsn,
              CASE WHEN env ->> '$.op' = 'd' THEN json_extract(env, '$.before') ELSE json_extract(env, '$.after') END AS a
       FROM e WHERE json_type(env) = 'OBJECT' AND env ->> '$.op' IS NOT NULL),
k AS (SELECT *, COALESCE(a ->> '$.id_pedido', a ->> '$.id') AS k1, CASE WHEN t = 'itens_pedidos' THEN a ->> '$.id_produto' ELSE '' END AS k2 FROM ev
      WHERE (origin = 'm') = (t = 'pessoas')),
s AS (SELECT * FROM k WHERE k1 IS NOT NULL AND k2 IS NOT NULL QUALIFY row_number() OVER (PARTITION BY t, k1, k2 ORDER BY lsn DESC) = 1),
o AS (SELECT CAST(k1 AS BIGINT) AS id, CAST(a ->> '$.id_pessoa' AS BIGINT) AS id_pessoa,
             CAST(make_timestamp(CAST(a ->> '$.dt_venda' AS BIGINT)) AS DATE) AS dt_venda,
             make_timestamp(CAST(a ->> '$.updated_at' AS BIGINT)) AS updated_at FROM s WHERE t = 'pedidos' AND op <> 'd'),
i AS (SELECT CAST(k1 AS BIGINT) AS id_pedido, CAST(k2 AS BIGINT) AS id_produto,
             COALESCE(CAST(round(CAST(a ->> '$.valor_total' AS DECIMAL(20,6)), 2) AS DECIMAL(10,2)), 0) AS total FROM s WHERE t = 'itens_pedidos' AND op <> 'd'),
u AS (SELECT CAST(k1 AS BIGINT) AS id_pedido, a ->> '$.dispositivo' AS dispositivo, a ->> '$.geohash' AS geohash
      FROM s WHERE t = 'auditoria_pedidos' AND op <> 'd'),
p AS (SELECT id, nome, sexo, dt_nasc FROM pessoas WHERE id NOT IN (SELECT CAST(k1 AS BIGINT) FROM s WHERE t = 'pessoas')
      UNION ALL SELECT CAST(k1 AS BIGINT), a ->> '$.nome', a ->> '$.sexo', CAST(DATE '1970-01-01' + CAST(a ->> '$.dt_nasc' AS INTEGER) AS DATE)
      FROM s WHERE t = 'pessoas' AND op <> 'd')
SELECT p.nome, CASE WHEN p.sexo = 'M' THEN 'Masculino' WHEN p.sexo = 'F' THEN 'Feminino' ELSE 'Indefinido' END AS sexo, p.dt_nasc,
       c.descricao AS cat_desc, pr.descricao, o.id AS id_pedido, o.id_pessoa, i.id_produto, o.dt_venda, u.dispositivo, u.geohash, i.total, o.updated_at
FROM o JOIN i ON i.id_pedido = o.id JOIN u ON u.id_pedido = o.id JOIN p ON p.id = o.id_pessoa
JOIN produtos pr ON pr.id = i.id_produto JOIN categorias c ON c.id = pr.id_categoria
"""
