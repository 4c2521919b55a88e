"""Scoring orders for fraud as they stream in, with a model trained on past sales.

The model sees what is known when an order arrives: the order, its basket and person, where and with which
device it was placed, and the person's earlier orders. Of these a small profile is stored for each person: the
last order, the last device and the number of orders. A batch needs no more than the profiles of the people in
it, unless an order arrives late, after later ones of the same person. Then that person's orders are read again
and their labels and scores corrected, so that in the end every label is what the batch rules give.

Profiles, orders and scores are parted by a hash bucket of the person. A batch that runs again finds its
orders in the profiles already, takes them for late ones, and arrives at the same rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercalake.functions.dates import exact_age, ntz
from mercalake.operators.buckets import in_buckets, rebuild, touched_buckets, within
from mercalake.operators.incremental import sort_key
from mercalake.operators.sequence import rows_before
from mercalake.plans.fraud import ALLOWED_STATES, audited_orders, with_device_change, with_location
from mercalake.plans.medallion import new_lake
from mercalake.sources.tables import read_source, stream_source

FEATURES = ("usual_state", "known_cell", "other_device", "known_device", "prior_orders", "n_items", "basket", "age", "known_person")
SCORES, ORDERS, PROFILES = ("gold", "fraude_notas"), ("silver", "pedidos_auditados"), ("silver", "perfis_pessoas")


def seen_orders(pedidos: DataFrame, t: dict[str, DataFrame]) -> DataFrame:
    """Audited orders with what is known of them without other orders. ``t`` holds audit rows, cells, items and people."""
    orders = with_location(audited_orders(pedidos, t["auditoria_pedidos"]), t["celulas"])
    basket = t["itens_pedidos"].groupBy("id_pedido").agg(F.count("*").alias("n_items"), F.sum("valor_total").cast("double").alias("basket"))
    people = t["pessoas"].select(F.col("id").alias("id_pessoa"), "dt_nasc", F.lit(1.0).alias("known_person")).dropDuplicates(["id_pessoa"])
    return orders.join(basket, "id_pedido", "left").join(people, "id_pessoa", "left").select(
        "id_pedido", "id_pessoa", "dt_venda", "sale_day", "device", "location", "n_items", "basket", "known_person",
        F.col("uf").isin(*ALLOWED_STATES).alias("usual_state"), F.col("geohash").isNotNull().alias("known_cell"),
        exact_age("dt_nasc", "sale_day").alias("age"))


def order_features(orders: DataFrame) -> DataFrame:
    """Orders from ``seen_orders`` with ``is_fraud`` and the numeric ``FEATURES``, none of them NULL.

    Of other orders only earlier ones of the same person count. ``orders_before`` adds those that are not in the table.
    """
    before = F.coalesce("orders_before", F.lit(0)) if "orders_before" in orders.columns else F.lit(0)
    rows = rows_before(with_device_change(orders), ["id_pessoa"], "sale_day", ["dt_venda", "id_pedido"], "prior_orders").withColumns({
        "is_fraud": F.col("location") | F.col("device_change"), "other_device": F.col("device_change"),
        "known_device": F.col("device").isNotNull(), "prior_orders": F.col("prior_orders") + before})
    return rows.select("id_pedido", "id_pessoa", "is_fraud", *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES))


def train_and_save(features: DataFrame, path: str) -> None:
    """Fit a logistic regression on the features and save it under ``path``."""
    data = features.withColumn("label", F.col("is_fraud").cast("double"))
    stages = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"), LogisticRegression(regParam=0.001)]
    Pipeline(stages=stages).fit(data).write().save(path)


def profiles_of(orders: DataFrame) -> DataFrame:
    """Per person the last order, the last known device and the number of orders."""
    place = sort_key("dt_venda", "id_pedido")
    return orders.groupBy("id_pessoa").agg(
        F.max_by(F.struct("dt_venda", "id_pedido"), place).alias("last"), F.count("*").alias("n_orders"),
        F.max_by("device", F.when(F.col("device").isNotNull(), place)).alias("last_device"))


def load_past(lake, past: DataFrame, buckets: int) -> None:
    """Store the orders known before the stream begins (from ``seen_orders``), and the profiles they make."""
    if not lake.exists(*ORDERS):
        lake.replace(in_buckets(past.withColumn("scored", F.lit(False)), "id_pessoa", buckets), *ORDERS, ("bucket",))
    if not lake.exists(*PROFILES):
        lake.replace(in_buckets(profiles_of(lake.read(*ORDERS)), "id_pessoa", buckets), *PROFILES, ("bucket",))


def score_batch(lake, model: PipelineModel, arrived: DataFrame, buckets: int) -> None:
    """Score newly arrived orders (from ``seen_orders``) and correct those that late ones among them change."""
    new = in_buckets(arrived.withColumn("scored", F.lit(True)), "id_pessoa", buckets).checkpoint()
    hit, ids = touched_buckets(new), new.select("id_pedido")
    if not hit:
        return
    profiles = within(lake.read(*PROFILES), hit).drop("bucket")
    known = new.join(profiles, "id_pessoa", "left").checkpoint()
    late = known.where(F.struct("dt_venda", "id_pedido") <= F.col("last")).select("id_pessoa").distinct().checkpoint()
    on_time = known.join(late, "id_pessoa", "left_anti")

    # The last order in a profile stands for all earlier ones of the person.
    last = (on_time.where("last is not null").select("id_pessoa", "last", "last_device", "n_orders").distinct()
            .select("id_pessoa", "last.*", F.col("last_device").alias("device"), F.col("last.dt_venda").cast("date").alias("sale_day"),
                    F.lit(False).alias("scored"), F.lit(False).alias("location"), (F.col("n_orders") - 1).alias("orders_before")))
    orders = on_time.drop("last", "last_device").withColumn("orders_before", F.col("n_orders") - 1).drop("n_orders", "bucket") \
        .unionByName(last, allowMissingColumns=True)
    if not late.isEmpty():
        again = within(lake.read(*ORDERS), hit).join(late, "id_pessoa", "left_semi").join(ids, "id_pedido", "left_anti")
        orders = orders.unionByName(again.unionByName(new.join(late, "id_pessoa", "left_semi")).drop("bucket"), allowMissingColumns=True)
    orders = orders.checkpoint()

    features = order_features(orders).join(orders.where("scored").select("id_pedido"), "id_pedido", "left_semi")
    scored = model.transform(features).select("id_pedido", "id_pessoa", "is_fraud", vector_to_array("probability")[1].alias("score"))
    rebuild(lake, SCORES, in_buckets(scored, "id_pessoa", buckets), "id_pedido", scored.select("id_pedido"), hit)
    rebuild(lake, ORDERS, new, "id_pedido", ids, hit)
    counted = profiles_of(orders).join(orders.groupBy("id_pessoa").agg(F.max("orders_before").alias("more")), "id_pessoa") \
        .select("id_pessoa", "last", (F.col("n_orders") + F.coalesce("more", F.lit(0))).alias("n_orders"), "last_device")
    # Profiles come last: until they are stored, the batch counts as not seen.
    rebuild(lake, PROFILES, in_buckets(counted, "id_pessoa", buckets), "id_pessoa", counted.select("id_pessoa"), hit)


def start_scoring(orders: DataFrame, t: dict[str, DataFrame], lake, model_path: str, checkpoint: str, buckets: int = 16,
                  trigger: dict | None = None):
    """Score the orders of a stream with a saved model; ``load_past`` has stored the orders before it.

    ``buckets`` bounds the number of parallel writers and must stay the same when the stream restarts.
    """
    model = PipelineModel.load(model_path)
    return (orders.writeStream.foreachBatch(lambda batch, _: score_batch(lake, model, seen_orders(batch, t), buckets))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def stream_fraud_scores_query(spark: SparkSession, tables_dir: str, cut: str = "2025-01-01 00:00:00") -> DataFrame:
    """Train on orders sold before ``cut``, then score the later ones as a stream."""
    t = {n: read_source(spark, tables_dir, n) for n in ("auditoria_pedidos", "celulas", "itens_pedidos", "pessoas")}
    lake = new_lake(spark, "scores")
    past = seen_orders(read_source(spark, tables_dir, "pedidos").where(F.col("dt_venda") < ntz(cut)), t)
    load_past(lake, past, 16)
    train_and_save(order_features(lake.read(*ORDERS)), f"{lake.root}/model")
    new = stream_source(spark, tables_dir, "pedidos").where(F.col("dt_venda") >= ntz(cut))
    query = start_scoring(new, t, lake, f"{lake.root}/model", f"{lake.root}/_checkpoints")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return lake.read(*SCORES).select("id_pedido", "is_fraud", "score")
