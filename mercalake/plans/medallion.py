"""The ten shop models, bronze to gold, with full and incremental refresh.

Bronze copies the six OLTP tables with light typing (sale time cut to a date, missing
amounts as zero). Silver holds the people and product dimensions and the order fact;
gold joins them into items-by-person. Bronze orders, items and audit rows are stored by the
day they were created, the fact and gold tables by sale date. Silver is built from bronze and
gold from silver, so a refresh reads each shop table once.

An incremental refresh keeps, per model, the driving table's rows strictly newer than
the target's high-water mark (its largest ``updated_at``) and upserts them by the
model's key. Only the driving table is watched, by design of the models: a renamed
person does not reach gold rows of old orders until those orders change. Partitioned
targets take in rows with new keys without rewriting any; where stored rows are replaced, only the
partitions touched are rewritten, including the old partition of a row whose sale date moved. Columns that a
source has gained are added to the stored table, where older rows hold NULL.

Joins carry no hints: adaptive execution measures each side at run time, broadcasts what is
small and splits skewed keys (a key account placing many orders, a best-selling product).
"""

from __future__ import annotations

import datetime
import itertools
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercalake.operators.incremental import high_water_filter, latest_per_key, merge_evolve_schema
from mercalake.session import run_folder
from mercalake.sources.lake import Lake
from mercalake.sources.tables import OLTP_TABLES, read_sources


def _zero():
    return F.lit(0).cast("decimal(10,2)")


# Bronze

def bronze_people(pessoas: DataFrame) -> DataFrame:
    return pessoas.select("id", "nome", "sexo", *_birth_date(pessoas), "created_at", "updated_at")


def _birth_date(people: DataFrame) -> list:
    """The birth date as a date, for people tables that have one."""
    return [F.col("dt_nasc").cast("date").alias("dt_nasc")] if "dt_nasc" in people.columns else []


def bronze_categories(categorias: DataFrame) -> DataFrame:
    return categorias.select("id", "descricao", "created_at", "updated_at")


def bronze_products(produtos: DataFrame) -> DataFrame:
    return produtos.select("id_categoria", "id", "descricao",
                           F.coalesce(F.col("valor_unit"), _zero()).cast("decimal(10,2)").alias("valor_unit"),
                           "created_at", "updated_at")


def bronze_orders(pedidos: DataFrame) -> DataFrame:
    return pedidos.select("id_pessoa", "id", F.col("dt_venda").cast("date").alias("dt_venda"),
                          F.coalesce(F.col("valor_total"), _zero()).cast("decimal(10,2)").alias("valor_total"),
                          "created_at", "updated_at")


def bronze_order_items(itens: DataFrame) -> DataFrame:
    return itens.select("id_pedido", "id_produto",
                        F.coalesce(F.col("qtde"), F.lit(0)).cast("int").alias("qtde"),
                        F.coalesce(F.col("valor_total"), _zero()).cast("decimal(10,2)").alias("valor_total"),
                        "created_at", "updated_at")


def bronze_order_audit(auditoria: DataFrame) -> DataFrame:
    return auditoria.select("id_pedido", "dispositivo", "geohash", "telefone", "created_at", "updated_at")


# Silver

def sex_label(sexo) -> F.Column:
    """'Masculino' for exactly 'M', 'Feminino' for exactly 'F', otherwise 'Indefinido'."""
    c = F.col(sexo) if isinstance(sexo, str) else sexo
    return (F.when(c == "M", F.lit("Masculino")).when(c == "F", F.lit("Feminino"))
            .otherwise(F.lit("Indefinido")))


def dim_people(pessoas: DataFrame) -> DataFrame:
    return pessoas.select("id", "nome", sex_label("sexo").alias("sexo"), *_birth_date(pessoas), "created_at", "updated_at")


def dim_products(produtos: DataFrame, categorias: DataFrame) -> DataFrame:
    """Products with their category's description; products without a known category drop out."""
    cats = categorias.select(F.col("id").alias("id_categoria"), F.col("descricao").alias("cat_desc"))
    return produtos.join(cats, "id_categoria", "inner").select(
        "id", "cat_desc", "descricao", "created_at", "updated_at")


FACT_COLUMNS = ("id_pedido", "id_pessoa", "id_produto", "dispositivo", "geohash", "telefone", "dt_venda",
                "qtde", "valor_unit", "valor_total", "created_at", "updated_at")


def fact_orders(pedidos: DataFrame, itens: DataFrame, auditoria: DataFrame) -> DataFrame:
    """One row per order, item row and audit row (inner joins on the order id).

    Both joins use the same key, so each input is shuffled once and the two sort-merge
    joins share the partitioning.
    """
    orders = pedidos.select(F.col("id").alias("id_pedido"), "id_pessoa",
                            F.col("dt_venda").cast("date").alias("dt_venda"),
                            F.coalesce(F.col("valor_total"), _zero()).alias("valor_total"),
                            "created_at", "updated_at")
    items = itens.select("id_pedido", "id_produto",
                         F.coalesce(F.col("qtde"), F.lit(0)).cast("int").alias("qtde"),
                         F.coalesce(F.col("valor_total"), _zero()).cast("decimal(10,2)").alias("valor_unit"))
    audit = auditoria.select("id_pedido", "dispositivo", "geohash", "telefone")
    return orders.join(items, "id_pedido").join(audit, "id_pedido").select(*FACT_COLUMNS)


GOLD_COLUMNS = ("nome", "sexo", "dt_nasc", "cat_desc", "descricao", "id_pedido", "id_pessoa", "id_produto",
                "dt_venda", "dispositivo", "geohash", "total", "updated_at")


def items_by_person(fact: DataFrame, products: DataFrame, people: DataFrame) -> DataFrame:
    """Gold star join: each fact row with its product and person; total is the item amount."""
    prod = products.select(F.col("id").alias("id_produto"), "cat_desc", "descricao")
    pers = people.select(F.col("id").alias("id_pessoa"), "nome", "sexo", "dt_nasc")
    # The catalogue comes last: where it is small it is broadcast, and its texts are not shuffled on the way to the people.
    joined = fact.join(pers, "id_pessoa").join(prod, "id_produto")
    return joined.select(*[F.coalesce(F.col("valor_unit"), _zero()).alias("total") if c == "total" else F.col(c)
                           for c in GOLD_COLUMNS])


def full_gold(t: dict[str, DataFrame]) -> DataFrame:
    """The gold table as the present OLTP tables imply it, without storing any layer."""
    return items_by_person(fact_orders(t["pedidos"], t["itens_pedidos"], t["auditoria_pedidos"]),
                           dim_products(t["produtos"], t["categorias"]), dim_people(t["pessoas"]))


# The pipeline

@dataclass(frozen=True)
class Model:
    """One model: where it lives, how it is built, what drives it and its merge key."""
    layer: str
    name: str
    build: Callable[[dict[str, DataFrame]], DataFrame]
    driving: str
    keys: tuple[str, ...]
    partition_by: tuple[str, ...] = ()


CREATED_DAY = "created_day"


def _bronze(name: str, fn, keys) -> Model:
    return Model("bronze", name, lambda t: fn(t[name]), name, tuple(keys))


def _bronze_by_day(name: str, fn, keys) -> Model:
    return Model("bronze", name, lambda t: fn(t[name]), name, tuple(keys), (CREATED_DAY,))


def _built(model: Model, inputs: dict[str, DataFrame]) -> DataFrame:
    """The model's rows with the column that its table is partitioned by."""
    rows = model.build(inputs)
    return rows.withColumn(CREATED_DAY, F.to_date("created_at")) if CREATED_DAY in model.partition_by else rows


MODELS: tuple[Model, ...] = (
    _bronze("pessoas", bronze_people, ["id"]),
    _bronze("categorias", bronze_categories, ["id"]),
    _bronze("produtos", bronze_products, ["id"]),
    _bronze_by_day("pedidos", bronze_orders, ["id"]),
    _bronze_by_day("itens_pedidos", bronze_order_items, ["id_pedido", "id_produto"]),
    _bronze_by_day("auditoria_pedidos", bronze_order_audit, ["id_pedido"]),
    Model("silver", "dim_pessoas", lambda t: dim_people(t["pessoas"]), "pessoas", ("id",)),
    Model("silver", "dim_produtos", lambda t: dim_products(t["produtos"], t["categorias"]), "produtos", ("id",)),
    Model("silver", "fato_pedidos",
          lambda t: fact_orders(t["pedidos"], t["itens_pedidos"], t["auditoria_pedidos"]),
          "pedidos", ("id_pedido", "id_pessoa", "id_produto"), ("dt_venda",)),
    Model("gold", "itens_by_person",
          lambda t: items_by_person(t["fato_pedidos"], t["dim_produtos"], t["dim_pessoas"]),
          "fato_pedidos", ("id_pedido", "id_pessoa", "id_produto", "dt_venda"), ("dt_venda",)),
)

# What each layer is built from; bronze copies the shop's own tables.
_BUILT_FROM = {"silver": ("bronze", OLTP_TABLES), "gold": ("silver", ("dim_pessoas", "dim_produtos", "fato_pedidos"))}


def _inputs_for(model: Model, lake: Lake, sources: dict[str, DataFrame], mark) -> dict[str, DataFrame]:
    if model.layer == "bronze":
        tables = dict(sources)
    else:
        layer, names = _BUILT_FROM[model.layer]
        tables = {n: lake.read(layer, n) for n in names if lake.exists(layer, n)}
    if mark is not None:
        tables[model.driving] = high_water_filter(tables[model.driving], mark)
    return tables


def refresh_model(model: Model, lake: Lake, sources: dict[str, DataFrame]) -> str:
    """Build a model on first run, else upsert its new rows; returns what was done."""
    if not lake.exists(model.layer, model.name):
        lake.replace(_built(model, _inputs_for(model, lake, sources, None)), model.layer, model.name, model.partition_by)
        return "built"
    target = lake.read(model.layer, model.name)
    # A target without any time starts from the epoch, as an empty one does.
    mark = target.agg(F.max("updated_at").alias("m")).first()["m"] or datetime.datetime(1970, 1, 1)
    fresh = _built(model, _inputs_for(model, lake, sources, mark))
    # The new rows are built once and then read several times.
    fresh = latest_per_key(fresh, model.keys, [c for c in ("updated_at", "created_at") if c in fresh.columns]).checkpoint()
    if fresh.isEmpty():
        return "unchanged"
    if not model.partition_by:
        lake.replace(merge_evolve_schema(target, fresh, model.keys), model.layer, model.name)
        return "merged"
    _upsert_partitions(lake, model, fresh)
    return "merged"


def _upsert_partitions(lake: Lake, model: Model, fresh: DataFrame) -> None:
    """Rewrite only the partitions touched by ``fresh``: its own and those its keys leave.

    Where no stored row has a key of ``fresh``, the new rows are added and nothing is rewritten. The touched values (at most one for each day of the calendar) stand in the plan as literals, so
    no other partition's files are read for the rewrite. A row that moves leaves its old partition in the same
    step that brings it to the new one.
    """
    target, (part,) = lake.read(model.layer, model.name), model.partition_by
    # A row keeps its key when its day changes, so the day itself does not identify it.
    replaced = [k for k in model.keys if k != part]
    changed = fresh.select(*replaced).distinct()
    moved_from = target.select(*replaced, part).join(changed, replaced, "left_semi")
    days = lambda df: {r[0] for r in df.select(part).distinct().collect()}
    leaving = days(moved_from)
    if not leaving:
        lake.append(fresh, model.layer, model.name)
        return
    touched = days(fresh) | leaving
    within = F.col(part).isin([d for d in touched if d is not None]) | (F.col(part).isNull() if None in touched else F.lit(False))
    kept = target.where(within).join(changed, replaced, "left_anti")
    lake.overwrite_partitions(kept.unionByName(fresh, allowMissingColumns=True), model.layer, model.name,
                              emptied=[{part: d} for d in leaving])


def refresh(lake: Lake, sources: dict[str, DataFrame], models: Sequence[Model] = MODELS) -> dict[str, str]:
    """Refresh every model, bronze to gold; returns what happened to each.

    Models of one layer do not read each other. They run side by side, so that the many small files of one
    table are written while another waits for the catalog.
    """
    done = {}
    for layer, group in itertools.groupby(models, key=lambda m: m.layer):
        group = list(group)
        with ThreadPoolExecutor(len(group)) as together:
            done |= zip((f"{layer}.{m.name}" for m in group), together.map(lambda m: refresh_model(m, lake, sources), group))
    return done


# Entry functions over a folder of source tables

def new_lake(spark: SparkSession, job: str) -> Lake:
    """A lake in a fresh run folder, its databases prefixed with the folder's unique tag."""
    root = run_folder(spark, job)
    tag = root.rsplit("-", 1)[-1]
    return Lake(spark, root, namespace=f"{job}_{tag}_")


def medallion_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full build of the ten models into a new lake; returns the gold items-by-person table."""
    lake = new_lake(spark, "medallion")
    refresh(lake, read_sources(spark, tables_dir, OLTP_TABLES))
    return lake.read("gold", "itens_by_person").select(*GOLD_COLUMNS)


def medallion_incremental_refresh(spark: SparkSession, tables_dir: str, cut: str = "2025-01-01 00:00:00") -> DataFrame:
    """Load the sources as they stood at ``cut``, then refresh incrementally with the rest.

    The first load sees only rows whose ``updated_at`` (or ``created_at`` when never
    updated) is before ``cut``; the second run sees everything and merges what is new.
    Returns the gold table after both runs.
    """
    lake = new_lake(spark, "incremental")
    sources = read_sources(spark, tables_dir, OLTP_TABLES)
    seen = F.coalesce(F.col("updated_at"), F.col("created_at")) < F.lit(cut).cast("timestamp_ntz")
    refresh(lake, {n: df.where(seen) for n, df in sources.items()})
    refresh(lake, sources)
    return lake.read("gold", "itens_by_person").select(*GOLD_COLUMNS)


def bronze_people_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze people: birth date as a date, audit timestamps kept, values unchanged."""
    return bronze_people(read_sources(spark, tables_dir, ["pessoas"])["pessoas"])


def bronze_products_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze catalogue: a missing unit price becomes zero."""
    return bronze_products(read_sources(spark, tables_dir, ["produtos"])["produtos"])


def bronze_orders_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze orders: sale time cut to its date, a missing total becomes zero."""
    return bronze_orders(read_sources(spark, tables_dir, ["pedidos"])["pedidos"])


def bronze_order_items_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze order lines: missing quantity and amount become zero; repeated rows kept."""
    return bronze_order_items(read_sources(spark, tables_dir, ["itens_pedidos"])["itens_pedidos"])


def bronze_categories_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze categories: id and description with the audit timestamps."""
    return bronze_categories(read_sources(spark, tables_dir, ["categorias"])["categorias"])


def bronze_order_audit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze audit rows: device, location cell and phone of each order, repeats kept."""
    return bronze_order_audit(read_sources(spark, tables_dir, ["auditoria_pedidos"])["auditoria_pedidos"])


def dim_people_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver people dimension with the sex code spelled out."""
    return dim_people(read_sources(spark, tables_dir, ["pessoas"])["pessoas"])


def dim_products_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver product dimension with the category description."""
    t = read_sources(spark, tables_dir, ["produtos", "categorias"])
    return dim_products(t["produtos"], t["categorias"])


def fact_orders_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver order fact, written partitioned by sale date and read back."""
    t = read_sources(spark, tables_dir, ["pedidos", "itens_pedidos", "auditoria_pedidos"])
    lake = new_lake(spark, "fact")
    lake.replace(fact_orders(t["pedidos"], t["itens_pedidos"], t["auditoria_pedidos"]),
                 "silver", "fato_pedidos", ("dt_venda",))
    return lake.read("silver", "fato_pedidos").select(*FACT_COLUMNS)


# Reference SQL (DuckDB, tables as views under their names).

BRONZE_PEOPLE_SQL = """
SELECT id, nome, sexo, CAST(dt_nasc AS DATE) AS dt_nasc, created_at, updated_at FROM pessoas
"""

BRONZE_PRODUCTS_SQL = """
SELECT id_categoria, id, descricao, COALESCE(valor_unit, 0)::DECIMAL(10,2) AS valor_unit, created_at, updated_at
FROM produtos
"""

BRONZE_ORDERS_SQL = """
SELECT id_pessoa, id, CAST(dt_venda AS DATE) AS dt_venda, COALESCE(valor_total, 0)::DECIMAL(10,2) AS valor_total,
       created_at, updated_at
FROM pedidos
"""

BRONZE_ORDER_ITEMS_SQL = """
SELECT id_pedido, id_produto, COALESCE(qtde, 0)::INTEGER AS qtde, COALESCE(valor_total, 0)::DECIMAL(10,2) AS valor_total,
       created_at, updated_at
FROM itens_pedidos
"""

BRONZE_CATEGORIES_SQL = "SELECT id, descricao, created_at, updated_at FROM categorias"

BRONZE_ORDER_AUDIT_SQL = """
SELECT id_pedido, dispositivo, geohash, telefone, created_at, updated_at FROM auditoria_pedidos
"""

DIM_PEOPLE_SQL = """
SELECT id, nome,
       CASE WHEN sexo = 'M' THEN 'Masculino' WHEN sexo = 'F' THEN 'Feminino' ELSE 'Indefinido' END AS sexo,
       dt_nasc, created_at, updated_at
FROM pessoas
"""

DIM_PRODUCTS_SQL = """
SELECT p.id, c.descricao AS cat_desc, p.descricao, p.created_at, p.updated_at
FROM produtos p JOIN categorias c ON p.id_categoria = c.id
"""

FACT_ORDERS_SQL = """
SELECT o.id AS id_pedido, o.id_pessoa, i.id_produto, a.dispositivo, a.geohash, a.telefone,
       CAST(o.dt_venda AS DATE) AS dt_venda, COALESCE(i.qtde, 0)::INTEGER AS qtde,
       COALESCE(i.valor_total, 0)::DECIMAL(10,2) AS valor_unit, COALESCE(o.valor_total, 0)::DECIMAL(10,2) AS valor_total,
       o.created_at, o.updated_at
FROM pedidos o
JOIN itens_pedidos i ON i.id_pedido = o.id
JOIN auditoria_pedidos a ON a.id_pedido = o.id
"""

ITEMS_BY_PERSON_SQL = """
WITH fact AS (""" + FACT_ORDERS_SQL + """),
dim_produtos AS (""" + DIM_PRODUCTS_SQL + """),
dim_pessoas AS (""" + DIM_PEOPLE_SQL + """)
SELECT pe.nome, pe.sexo, pe.dt_nasc, pr.cat_desc, pr.descricao, f.id_pedido, f.id_pessoa, f.id_produto,
       f.dt_venda, f.dispositivo, f.geohash, COALESCE(f.valor_unit, 0)::DECIMAL(10,2) AS total, f.updated_at
FROM fact f
JOIN dim_produtos pr ON pr.id = f.id_produto
JOIN dim_pessoas pe ON pe.id = f.id_pessoa
"""
