"""Streamed fraud labels and features equal those of a batch job, in whatever order sales arrive."""

from pyspark.sql import functions as F

from compare import assert_same
from conftest import tables_dir
from mercalake.functions.dates import ntz
from mercalake.plans import fraud
from mercalake.plans.medallion import new_lake
from mercalake.session import run_folder
from mercalake.sources.tables import read_source
from mercalake.streaming import fraud_scores as S


def test_labels_scores_and_profiles_equal_the_batch_answer_in_any_order_and_after_a_restart(spark):
    folder, lake, source = tables_dir("sf0.01"), new_lake(spark, "late_sales"), run_folder(spark, "sales")
    t = {n: read_source(spark, folder, n) for n in ("auditoria_pedidos", "celulas", "itens_pedidos", "pessoas")}
    orders = read_source(spark, folder, "pedidos")
    streamed = F.col("dt_venda") >= ntz("2025-01-01")
    S.load_past(lake, S.seen_orders(orders.where(~streamed), t), 4)
    S.train_and_save(S.order_features(lake.read(*S.ORDERS)), f"{lake.root}/model")

    def run(parts, progress):
        for i in parts:
            orders.where(streamed & (F.pmod(F.xxhash64("id"), F.lit(4)) == i)).coalesce(1).write.parquet(f"{source}/part={i}")
        stream = spark.readStream.schema(orders.schema).option("maxFilesPerTrigger", "1").parquet(source + "/*")
        query = S.start_scoring(stream, t, lake, f"{lake.root}/model", progress, buckets=4)
        query.awaitTermination()
        assert query.exception() is None

    run([2, 0], f"{lake.root}/progress")
    run([3, 1], f"{lake.root}/progress")
    labels = fraud.fraud_labels(orders, t["auditoria_pedidos"], t["celulas"]).where(streamed)
    scores = lake.read(*S.SCORES)
    assert labels.where("is_fraud").count() > 50
    assert_same(scores.select("id_pedido", "is_fraud"), labels.select("id_pedido", "is_fraud").toPandas())

    everything = S.seen_orders(orders, t)
    assert_same(lake.read(*S.PROFILES).selectExpr("id_pessoa", "last.id_pedido as id", "last_device", "n_orders"),
                S.profiles_of(everything).selectExpr("id_pessoa", "last.id_pedido as id", "last_device", "n_orders").toPandas())
    model = S.PipelineModel.load(f"{lake.root}/model")
    expected = model.transform(S.order_features(everything)).select("id_pedido", S.vector_to_array("probability")[1].alias("score"))
    assert_same(scores.select("id_pedido", "score"), expected.join(scores.select("id_pedido"), "id_pedido").toPandas())

    # A stream without its progress delivers every order again.
    before = {tuple(r) for r in scores.select("id_pedido", "is_fraud").collect()}
    run([], f"{lake.root}/progress_lost")
    assert {tuple(r) for r in lake.read(*S.SCORES).select("id_pedido", "is_fraud").collect()} == before
