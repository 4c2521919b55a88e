"""Everyday queries over the shop tables: people, sales, order totals, loads and checks.

Each ``*_query`` function takes ``(spark, tables_dir)`` and reads what it needs from the
folder of source tables. Constants ending in ``_SQL`` state the same results in DuckDB
SQL over the source tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercalake.functions.dates import exact_age, ntz, year_difference
from mercalake.functions.text import person_text_columns
from mercalake.operators.incremental import (
    high_water_filter,
    high_water_mark,
    latest_per_key,
    merge_evolve_schema,
    merge_upsert,
)
from mercalake.operators.keys import new_surrogate_keys, resolve_keys
from mercalake.operators.quality import key_violations, latency_summary, partition_counts, sparse_days
from mercalake.operators.sampling import sample_n, top_k
from mercalake.plans.medallion import bronze_orders, new_lake
from mercalake.sources.tables import read_source

DEFAULT_ON = "2025-12-31"
DEFAULT_CUT = "2025-01-01 00:00:00"


def _t(spark, tables_dir, name):
    return read_source(spark, tables_dir, name)


# People

def person_ages(pessoas: DataFrame, on: str = DEFAULT_ON) -> DataFrame:
    """Age in completed years on ``on``."""
    return pessoas.select("id", "dt_nasc", exact_age("dt_nasc", F.lit(on).cast("date")).alias("age"))


def person_segments(pessoas: DataFrame, on: str = DEFAULT_ON) -> DataFrame:
    """Four demographic segments by sex ('M' or 'F' exactly) and age 35; otherwise NULL."""
    age = exact_age("dt_nasc", F.lit(on).cast("date"))
    seg = (F.when(F.col("sexo").isin("M", "F") & age.isNotNull(),
                  F.concat(F.col("sexo"), F.when(age < 35, F.lit("_under_35")).otherwise(F.lit("_35_plus")))))
    return pessoas.select("id", "sexo", age.alias("age"), seg.alias("segment"))


def person_text_fields(pessoas: DataFrame, suffix: str = " - revisado") -> DataFrame:
    cols = person_text_columns("nome", "id", suffix)
    return pessoas.select("id", *[c.alias(n) for n, c in cols.items()])


def people_in_age_range(pessoas: DataFrame, year: int = 2025, lo: int = 18, hi: int = 40) -> DataFrame:
    """People whose birth year is ``year - hi`` to ``year - lo`` (birthdays ignored)."""
    return pessoas.where(year_difference(year, "dt_nasc").between(lo, hi)).select("id", "nome", "sexo", "dt_nasc")


def age_range_gender_count(pessoas: DataFrame, year: int = 2025, lo: int = 18, hi: int = 40) -> DataFrame:
    return people_in_age_range(pessoas, year, lo, hi).groupBy("sexo").agg(F.count(F.lit(1)).alias("n"))


def drop_incomplete_people(pessoas: DataFrame) -> DataFrame:
    """Rows with a name; only NULL names drop."""
    return pessoas.dropna(subset=["nome"]).select("id", "nome", "sexo", "dt_nasc")


def people_without_orders(pessoas: DataFrame, pedidos: DataFrame, start: str | None = None) -> DataFrame:
    """People with no order (on or after ``start`` when given): safe to delete."""
    orders = pedidos if start is None else pedidos.where(F.col("dt_venda") >= F.lit(start).cast("timestamp_ntz"))
    buyers = orders.select(F.col("id_pessoa").alias("id"))
    return pessoas.join(buyers, "id", "left_anti").select("id", "nome")


# Sales

def order_item_totals(itens: DataFrame) -> DataFrame:
    """Item rows and the exact sum of item amounts per order id found in the items."""
    return itens.groupBy("id_pedido").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum("valor_total"), F.lit(0)).cast("decimal(20,2)").alias("total"))


def order_total_mismatch(pedidos: DataFrame, itens: DataFrame) -> DataFrame:
    """Orders whose stored total is NULL, has no items, or differs from the sum of its items."""
    sums = itens.groupBy("id_pedido").agg(F.coalesce(F.sum("valor_total"), F.lit(0)).cast("decimal(20,2)").alias("items_total"))
    joined = pedidos.join(sums.withColumnRenamed("id_pedido", "id"), "id", "left")
    bad = F.col("valor_total").isNull() | F.col("items_total").isNull() | (F.col("valor_total") != F.col("items_total"))
    return joined.where(bad).select("id", "id_pessoa", "valor_total", "items_total")


# Orders and their items are dealt to so many tasks, however few adaptive execution would leave, so that each sorts a small part.
ORDER_SHARES = 200


def order_categories(pedidos: DataFrame, itens: DataFrame, kinds: DataFrame, *about: str) -> DataFrame:
    """Item rows ``n`` and their amount ``v`` for each order and category, with the order's sale date and the columns ``about``.

    ``kinds`` holds the category ``cat_desc`` of each ``id_produto``. Items get it first and are then dealt by order; the join
    with the orders and every later grouping that includes the order id need no other exchange.
    """
    orders = pedidos.select(F.col("id").alias("id_pedido"), F.col("dt_venda").cast("date").alias("dt_venda"), *about)
    lines = itens.select("id_pedido", "id_produto", "valor_total").join(kinds, "id_produto", "left") \
        .select("id_pedido", "cat_desc", "valor_total").repartition(ORDER_SHARES, "id_pedido")
    return lines.join(orders, "id_pedido").groupBy("id_pedido", "dt_venda", *about, "cat_desc").agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor_total").alias("v"))


def daily_sales_by_category(pedidos: DataFrame, itens: DataFrame, produtos: DataFrame, categorias: DataFrame) -> DataFrame:
    """Orders, item rows and revenue per sale date and category (NULL category when unknown).

    Distinct orders are counted per (date, category) group after a first grouping by order, where they lie together.
    """
    cats = categorias.select(F.col("id").alias("id_categoria"), F.col("descricao").alias("cat_desc"))
    kinds = produtos.select(F.col("id").alias("id_produto"), "id_categoria").join(cats, "id_categoria", "left").select("id_produto", "cat_desc")
    return order_categories(pedidos, itens, kinds).groupBy("dt_venda", "cat_desc").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("n").alias("n_lines"),
        F.coalesce(F.sum("v"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))


def top_products_by_revenue(itens: DataFrame, produtos: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest item revenue (ties by id)."""
    per = itens.groupBy("id_produto").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum("valor_total"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
    best = top_k(per, k, [F.col("revenue").desc(), F.col("id_produto").asc()])
    names = produtos.select(F.col("id").alias("id_produto"), "descricao")
    return best.join(names, "id_produto", "left").select("rank", "id_produto", "descricao", "n_lines", "revenue")


def sample_products_by_category(produtos: DataFrame, n: int = 5, seed=42, categories=(1, 4, 5, 6)) -> DataFrame:
    """Exactly ``n`` products drawn repeatably from the given categories."""
    picked = sample_n(produtos, n, "id", seed, F.col("id_categoria").isin(list(categories)))
    return picked.select(F.col("rank").cast("int"), "id", "id_categoria", "descricao", "valor_unit")


def stage_delays(pedidos: DataFrame, itens: DataFrame, auditoria: DataFrame) -> DataFrame:
    """``stage``, the order's ``created_at`` and the delay in ``seconds`` for each pipeline stage that an order reached."""
    first = lambda rows: rows.groupBy("id_pedido").agg(F.min("created_at").alias("t"))
    orders = pedidos.select(F.col("id").alias("id_pedido"), "dt_venda", "created_at")

    def delay(rows, stage, start, end):
        seconds = F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(1e6)
        return rows.select(F.lit(stage).alias("stage"), "created_at", seconds.alias("seconds"))

    return (delay(orders, "sale_to_order", "dt_venda", "created_at")
            .unionByName(delay(orders.join(first(auditoria), "id_pedido"), "order_to_audit", "created_at", "t"))
            .unionByName(delay(orders.join(first(itens), "id_pedido"), "order_to_items", "created_at", "t")))


def order_stage_latency(pedidos: DataFrame, itens: DataFrame, auditoria: DataFrame) -> DataFrame:
    """Delay in seconds between pipeline stages of an order, summarised per stage."""
    delays = stage_delays(pedidos, itens, auditoria)
    stages = [latency_summary(delays.where(F.col("stage") == s), s, F.col("seconds")) for s in ("sale_to_order", "order_to_audit", "order_to_items")]
    return stages[0].unionByName(stages[1]).unionByName(stages[2])


# Loads and checks

def changed_on_date(pedidos: DataFrame, day: str = "2024-07-15", full: bool = False) -> DataFrame:
    """Rows created or updated on ``day``; all rows when ``full``."""
    if full:
        return pedidos
    d = F.lit(day).cast("date")
    return pedidos.where((F.col("created_at").cast("date") == d) | (F.col("updated_at").cast("date") == d))


def new_rows_since_mark(source: DataFrame, target: DataFrame, column: str = "updated_at") -> DataFrame:
    """Source rows strictly newer than the target's largest ``column``."""
    return high_water_filter(source, high_water_mark(target, column), column)


def partition_row_counts(pedidos: DataFrame) -> DataFrame:
    return partition_counts(pedidos.select(F.col("dt_venda").cast("date").alias("dt_venda")), "dt_venda")


def sparse_sale_days(pedidos: DataFrame, minimum: int = 10) -> DataFrame:
    return sparse_days(pedidos.select(F.col("dt_venda").cast("date").alias("dt_venda")), "dt_venda", minimum)


OLTP_KEYS = {
    "pessoas": ["id"], "categorias": ["id"], "produtos": ["id"], "pedidos": ["id"],
    "itens_pedidos": ["id_pedido", "id_produto"], "auditoria_pedidos": ["id_pedido"],
}


def oltp_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, keys in OLTP_KEYS.items():
        row = key_violations(tables[name], keys, name)
        out = row if out is None else out.unionByName(row)
    return out


# Upserts

def merge_upsert_orders(pedidos: DataFrame, cut: str = DEFAULT_CUT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Target (older images before ``cut``), source (rows changed since) and their upsert."""
    c = ntz(cut)
    target = pedidos.where(F.col("created_at") < c).withColumn("updated_at", F.col("created_at")) \
        .withColumn("valor_total", F.lit(None).cast("decimal(10,2)")).select(*pedidos.columns)
    source = pedidos.where((F.col("updated_at") >= c) | (F.col("created_at") >= c))
    return target, source, merge_upsert(target, source, ["id"])


def merge_upsert_audit(auditoria: DataFrame, cut: str = DEFAULT_CUT) -> DataFrame:
    """Upsert audit rows by order id; within the source the latest row per key wins."""
    c = ntz(cut)
    old = auditoria.where(F.col("created_at") < c)
    target = latest_per_key(old, ["id_pedido"], ["created_at", "dispositivo"], earliest=True)
    source = latest_per_key(auditoria.where(F.col("created_at") >= c), ["id_pedido"], ["created_at", "dispositivo"])
    return merge_upsert(target, source, ["id_pedido"])


def merge_evolve_orders(pedidos: DataFrame, itens: DataFrame, cut: str = DEFAULT_CUT) -> DataFrame:
    """Upsert newer orders that carry a new ``n_itens`` column into the older ones."""
    c = ntz(cut)
    target = pedidos.where(F.col("created_at") < c)
    counts = itens.groupBy(F.col("id_pedido").alias("id")).agg(F.count(F.lit(1)).alias("n_itens"))
    source = pedidos.where(F.col("created_at") >= c).join(counts, "id", "left") \
        .withColumn("n_itens", F.coalesce(F.col("n_itens"), F.lit(0)).cast("long")).select(*pedidos.columns, "n_itens")
    return merge_evolve_schema(target, source, ["id"])


def person_purchases(pessoas: DataFrame, pedidos: DataFrame, itens: DataFrame, produtos: DataFrame, categorias: DataFrame) -> DataFrame:
    """One row per buyer: orders, lines, spending, first and last sale date and main category.

    Lines of unknown products or categories count in the totals but not for the main category. An order
    is counted with one of its categories, so that one grouping by person and category serves all columns.
    """
    kinds = produtos.join(categorias.select(F.col("id").alias("id_categoria"), F.col("descricao").alias("cat_desc")), "id_categoria") \
        .select(F.col("id").alias("id_produto"), "cat_desc")
    place = F.row_number().over(Window.partitionBy("id_pedido", "id_pessoa").orderBy("dt_venda", "cat_desc"))
    by_category = order_categories(pedidos, itens, kinds, "id_pessoa").withColumn("place", place).groupBy("id_pessoa", "cat_desc").agg(
        F.count_if(F.col("place") == 1).alias("orders"), F.sum("n").alias("n"), F.coalesce(F.sum("v"), F.lit(0)).cast("decimal(20,2)").alias("v"),
        F.min("dt_venda").alias("first"), F.max("dt_venda").alias("last"))
    top = F.min(F.when(F.col("cat_desc").isNotNull(), F.struct((-F.col("v")).alias("v"), "cat_desc")))
    totals = by_category.groupBy("id_pessoa").agg(
        F.sum("orders").alias("n_orders"), F.sum("n").alias("n_lines"), F.sum("v").cast("decimal(20,2)").alias("total"),
        F.min("first").alias("first_sale"), F.max("last").alias("last_sale"), top["cat_desc"].alias("top_category"))
    return pessoas.select(F.col("id").alias("id_pessoa"), "nome").join(totals, "id_pessoa").select(
        "id_pessoa", "nome", "n_orders", "n_lines", "total", "first_sale", "last_sale", "top_category")


# Entry functions

def person_purchases_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return person_purchases(*(_t(spark, tables_dir, n) for n in ("pessoas", "pedidos", "itens_pedidos", "produtos", "categorias")))


def person_ages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return person_ages(_t(spark, tables_dir, "pessoas"))


def person_segments_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return person_segments(_t(spark, tables_dir, "pessoas"))


def person_text_fields_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return person_text_fields(_t(spark, tables_dir, "pessoas"))


def people_in_age_range_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people_in_age_range(_t(spark, tables_dir, "pessoas"))


def age_range_gender_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_range_gender_count(_t(spark, tables_dir, "pessoas"))


def drop_incomplete_people_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_incomplete_people(_t(spark, tables_dir, "pessoas"))


def people_without_orders_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people_without_orders(_t(spark, tables_dir, "pessoas"), _t(spark, tables_dir, "pedidos"))


def order_item_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_item_totals(_t(spark, tables_dir, "itens_pedidos"))


def order_total_mismatch_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_total_mismatch(_t(spark, tables_dir, "pedidos"), _t(spark, tables_dir, "itens_pedidos"))


def daily_sales_by_category_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_sales_by_category(*[_t(spark, tables_dir, n) for n in ("pedidos", "itens_pedidos", "produtos", "categorias")])


def top_products_by_revenue_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_by_revenue(_t(spark, tables_dir, "itens_pedidos"), _t(spark, tables_dir, "produtos"))


def sample_products_by_category_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_products_by_category(_t(spark, tables_dir, "produtos"))


def order_stage_latency_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_stage_latency(*[_t(spark, tables_dir, n) for n in ("pedidos", "itens_pedidos", "auditoria_pedidos")])


def changed_on_date_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changed_on_date(_t(spark, tables_dir, "pedidos"))


def new_rows_since_mark_query(spark: SparkSession, tables_dir: str, cut: str = "2025-06-30 00:00:00") -> DataFrame:
    """New people since a target loaded up to ``cut`` (the target here is the people loaded by then)."""
    pessoas = _t(spark, tables_dir, "pessoas")
    return new_rows_since_mark(pessoas, pessoas.where(F.col("updated_at") <= ntz(cut)))


def partition_row_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partition_row_counts(_t(spark, tables_dir, "pedidos"))


def sparse_sale_days_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sparse_sale_days(_t(spark, tables_dir, "pedidos"))


def key_violations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oltp_key_violations({n: _t(spark, tables_dir, n) for n in OLTP_KEYS})


def merge_upsert_orders_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert changed orders into an older copy of the orders table, write it and read it back."""
    _, _, merged = merge_upsert_orders(_t(spark, tables_dir, "pedidos"))
    lake = new_lake(spark, "upsert")
    lake.replace(merged, "silver", "pedidos")
    return lake.read("silver", "pedidos")


def merge_upsert_audit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_upsert_audit(_t(spark, tables_dir, "auditoria_pedidos"))


def merge_evolve_schema_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_evolve_orders(_t(spark, tables_dir, "pedidos"), _t(spark, tables_dir, "itens_pedidos"))


def assign_surrogate_keys_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number people in two loads (before and after 2025), keep the key table, resolve keys on orders."""
    pessoas, pedidos = _t(spark, tables_dir, "pessoas"), _t(spark, tables_dir, "pedidos")
    lake = new_lake(spark, "keys")
    first = new_surrogate_keys(pessoas.where(F.col("created_at") < ntz(DEFAULT_CUT)), "id", None, "sk_pessoa")
    lake.replace(first, "silver", "chaves_pessoas")
    existing = lake.read("silver", "chaves_pessoas")
    lake.append(new_surrogate_keys(pessoas, "id", existing, "sk_pessoa"), "silver", "chaves_pessoas")
    keys = lake.read("silver", "chaves_pessoas")
    return resolve_keys(pedidos.select("id", "id_pessoa"), "id_pessoa", keys, "id", "sk_pessoa") \
        .select("id", "id_pessoa", "sk_pessoa")


# Reference SQL (DuckDB, tables as views under their names).

PERSON_AGES_SQL = """
SELECT id, dt_nasc,
       CAST(year(DATE '2025-12-31') - year(dt_nasc)
            - CASE WHEN (12, 31) < (month(dt_nasc), day(dt_nasc)) THEN 1 ELSE 0 END AS INTEGER) AS age
FROM pessoas
"""

PERSON_SEGMENTS_SQL = """
WITH a AS (""" + PERSON_AGES_SQL + """)
SELECT p.id, p.sexo, a.age,
       CASE WHEN p.sexo IN ('M', 'F') AND a.age IS NOT NULL
            THEN p.sexo || CASE WHEN a.age < 35 THEN '_under_35' ELSE '_35_plus' END END AS segment
FROM pessoas p JOIN a USING (id)
"""

PERSON_TEXT_FIELDS_SQL = """
SELECT id, nome || ' - revisado' AS nome_sufixo,
       split_part(trim(nome), ' ', 1) AS primeiro_nome,
       CASE WHEN length(split_part(trim(nome), ' ', 1)) > 0 THEN right(split_part(trim(nome), ' ', 1), 1) END AS ultima_letra,
       lpad(CAST(id % 1000000000 AS VARCHAR), 9, '0') AS telefone
FROM pessoas
"""

PEOPLE_IN_AGE_RANGE_SQL = """
SELECT id, nome, sexo, dt_nasc FROM pessoas WHERE 2025 - year(dt_nasc) BETWEEN 18 AND 40
"""

AGE_RANGE_GENDER_COUNT_SQL = """
SELECT sexo, count(*) AS n FROM pessoas WHERE 2025 - year(dt_nasc) BETWEEN 18 AND 40 GROUP BY sexo
"""

DROP_INCOMPLETE_PEOPLE_SQL = "SELECT id, nome, sexo, dt_nasc FROM pessoas WHERE nome IS NOT NULL"

PEOPLE_WITHOUT_ORDERS_SQL = """
SELECT p.id, p.nome FROM pessoas p WHERE NOT EXISTS (SELECT 1 FROM pedidos o WHERE o.id_pessoa = p.id)
"""

ORDER_ITEM_TOTALS_SQL = """
SELECT id_pedido, count(*) AS n_lines, CAST(COALESCE(sum(valor_total), 0) AS DECIMAL(20,2)) AS total
FROM itens_pedidos GROUP BY id_pedido
"""

ORDER_TOTAL_MISMATCH_SQL = """
WITH s AS (SELECT id_pedido, CAST(COALESCE(sum(valor_total), 0) AS DECIMAL(20,2)) AS items_total
           FROM itens_pedidos GROUP BY id_pedido)
SELECT o.id, o.id_pessoa, o.valor_total, s.items_total
FROM pedidos o LEFT JOIN s ON s.id_pedido = o.id
WHERE o.valor_total IS NULL OR s.items_total IS NULL OR o.valor_total <> s.items_total
"""

DAILY_SALES_BY_CATEGORY_SQL = """
SELECT CAST(o.dt_venda AS DATE) AS dt_venda, c.descricao AS cat_desc,
       count(DISTINCT i.id_pedido) AS n_orders, count(*) AS n_lines,
       CAST(COALESCE(sum(i.valor_total), 0) AS DECIMAL(20,2)) AS revenue
FROM itens_pedidos i
JOIN pedidos o ON o.id = i.id_pedido
LEFT JOIN produtos p ON p.id = i.id_produto
LEFT JOIN categorias c ON c.id = p.id_categoria
GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH r AS (SELECT id_produto, count(*) AS n_lines, CAST(COALESCE(sum(valor_total), 0) AS DECIMAL(20,2)) AS revenue
           FROM itens_pedidos GROUP BY id_produto),
k AS (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, id_produto) AS INTEGER) AS rank, * FROM r)
SELECT k.rank, k.id_produto, p.descricao, k.n_lines, k.revenue
FROM k LEFT JOIN produtos p ON p.id = k.id_produto WHERE k.rank <= 10
"""

SAMPLE_PRODUCTS_BY_CATEGORY_SQL = """
WITH c AS (SELECT *, md5('42:' || CAST(id AS VARCHAR)) AS h FROM produtos WHERE id_categoria IN (1, 4, 5, 6))
SELECT CAST(row_number() OVER (ORDER BY h, id) AS INTEGER) AS rank, id, id_categoria, descricao, valor_unit
FROM c QUALIFY rank <= 5
"""

CHANGED_ON_DATE_SQL = """
SELECT * FROM pedidos
WHERE CAST(created_at AS DATE) = DATE '2024-07-15' OR CAST(updated_at AS DATE) = DATE '2024-07-15'
"""

NEW_ROWS_SINCE_MARK_SQL = """
SELECT * FROM pessoas
WHERE updated_at > (SELECT COALESCE(max(updated_at), TIMESTAMP '1970-01-01')
                    FROM pessoas WHERE updated_at <= TIMESTAMP '2025-06-30 00:00:00')
"""

PARTITION_ROW_COUNTS_SQL = "SELECT CAST(dt_venda AS DATE) AS dt_venda, count(*) AS n FROM pedidos GROUP BY 1"

SPARSE_SALE_DAYS_SQL = """
WITH c AS (SELECT CAST(dt_venda AS DATE) AS d, count(*) AS n FROM pedidos GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM c)
SELECT days.d AS dt_venda, COALESCE(c.n, 0) AS n FROM days LEFT JOIN c USING (d) WHERE COALESCE(c.n, 0) < 10
"""

KEY_VIOLATIONS_SQL = """
WITH g AS (
  SELECT 'pessoas' AS tabela, id IS NULL AS nk, count(*) AS n FROM pessoas GROUP BY id
  UNION ALL SELECT 'categorias', id IS NULL, count(*) FROM categorias GROUP BY id
  UNION ALL SELECT 'produtos', id IS NULL, count(*) FROM produtos GROUP BY id
  UNION ALL SELECT 'pedidos', id IS NULL, count(*) FROM pedidos GROUP BY id
  UNION ALL SELECT 'itens_pedidos', id_pedido IS NULL OR id_produto IS NULL, count(*) FROM itens_pedidos GROUP BY id_pedido, id_produto
  UNION ALL SELECT 'auditoria_pedidos', id_pedido IS NULL, count(*) FROM auditoria_pedidos GROUP BY id_pedido)
SELECT tabela, sum(n) AS n_rows, COALESCE(sum(CASE WHEN nk THEN n END), 0) AS null_keys,
       count(*) FILTER (WHERE NOT nk AND n > 1) AS duplicated_keys,
       COALESCE(sum(CASE WHEN NOT nk THEN n - 1 END), 0) AS excess_rows
FROM g GROUP BY tabela
"""

MERGE_UPSERT_ORDERS_SQL = """
WITH src AS (SELECT * FROM pedidos WHERE updated_at >= TIMESTAMP '2025-01-01' OR created_at >= TIMESTAMP '2025-01-01'),
tgt AS (SELECT id_pessoa, id, dt_venda, CAST(NULL AS DECIMAL(10,2)) AS valor_total, created_at, created_at AS updated_at
        FROM pedidos WHERE created_at < TIMESTAMP '2025-01-01')
SELECT * FROM tgt WHERE id NOT IN (SELECT id FROM src)
UNION ALL SELECT * FROM src
"""

MERGE_UPSERT_AUDIT_SQL = """
WITH t AS (SELECT * FROM auditoria_pedidos WHERE created_at < TIMESTAMP '2025-01-01'
           QUALIFY row_number() OVER (PARTITION BY id_pedido
                   ORDER BY created_at, dispositivo NULLS FIRST, geohash NULLS FIRST, telefone NULLS FIRST, updated_at NULLS FIRST) = 1),
s AS (SELECT * FROM auditoria_pedidos WHERE created_at >= TIMESTAMP '2025-01-01'
      QUALIFY row_number() OVER (PARTITION BY id_pedido
              ORDER BY created_at DESC, dispositivo DESC NULLS LAST, geohash DESC NULLS LAST, telefone DESC NULLS LAST, updated_at DESC NULLS LAST) = 1)
SELECT * FROM t WHERE id_pedido NOT IN (SELECT id_pedido FROM s)
UNION ALL SELECT * FROM s
"""

MERGE_EVOLVE_SCHEMA_SQL = """
WITH n AS (SELECT id_pedido, count(*) AS c FROM itens_pedidos GROUP BY id_pedido),
src AS (SELECT o.*, CAST(COALESCE(n.c, 0) AS BIGINT) AS n_itens FROM pedidos o LEFT JOIN n ON n.id_pedido = o.id
        WHERE o.created_at >= TIMESTAMP '2025-01-01')
SELECT *, CAST(NULL AS BIGINT) AS n_itens FROM pedidos
WHERE created_at < TIMESTAMP '2025-01-01' AND id NOT IN (SELECT id FROM src)
UNION ALL SELECT * FROM src
"""

PERSON_PURCHASES_SQL = """
WITH l AS (SELECT o.id_pessoa, o.id AS id_pedido, CAST(o.dt_venda AS DATE) AS day, COALESCE(i.valor_total, 0) AS v, c.descricao AS cat
           FROM itens_pedidos i JOIN pedidos o ON o.id = i.id_pedido
           LEFT JOIN produtos p ON p.id = i.id_produto LEFT JOIN categorias c ON c.id = p.id_categoria),
t AS (SELECT id_pessoa, cat, sum(v) AS v FROM l WHERE cat IS NOT NULL GROUP BY ALL),
b AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY id_pessoa ORDER BY v DESC, cat) = 1)
SELECT l.id_pessoa, pe.nome, count(DISTINCT id_pedido) AS n_orders, count(*) AS n_lines, CAST(sum(l.v) AS DECIMAL(20,2)) AS total,
       min(day) AS first_sale, max(day) AS last_sale, any_value(b.cat) AS top_category
FROM l JOIN pessoas pe ON pe.id = l.id_pessoa LEFT JOIN b ON b.id_pessoa = l.id_pessoa
GROUP BY l.id_pessoa, pe.nome
"""
