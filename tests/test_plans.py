"""Physical plans: filters reach the scan, no window runs in a single task, lookups broadcast."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import tables_dir
from mercalake.operators.incremental import high_water_filter
from mercalake.plans import explore, fraud
from mercalake.sources.tables import read_source


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_high_water_mark_reaches_the_parquet_scan(spark):
    pessoas = read_source(spark, tables_dir("sf0.001"), "pessoas")
    plan = _plan(high_water_filter(pessoas, dt.datetime(2025, 6, 30)))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThan(updated_at," in plan


def test_projection_is_pruned_at_the_scan(spark):
    pedidos = read_source(spark, tables_dir("sf0.001"), "pedidos")
    plan = _plan(pedidos.select("id", "dt_venda").where(F.col("id") > 10))
    assert "ReadSchema: struct<id:bigint,dt_venda:timestamp_ntz>" in plan


def test_device_rule_has_no_single_task_window(spark):
    folder = tables_dir("sf0.001")
    labels = fraud.fraud_labels(*[read_source(spark, folder, n) for n in ("pedidos", "auditoria_pedidos", "celulas")])
    plan = labels._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "Window" in plan and "sale_day" in plan


def test_cells_are_broadcast(spark):
    folder = tables_dir("sf0.001")
    located = fraud.with_location(fraud.audited_orders(read_source(spark, folder, "pedidos"),
                                                       read_source(spark, folder, "auditoria_pedidos")),
                                  read_source(spark, folder, "celulas"))
    assert "BroadcastHashJoin" in _plan(located)


def test_purchases_read_the_items_once(spark):
    assert _plan(explore.person_purchases_query(spark, tables_dir("sf0.001"))).count("itens_pedidos.parquet") == 1


def test_daily_sales_deal_items_by_order_into_many_shares(spark):
    plan = _plan(explore.daily_sales_by_category_query(spark, tables_dir("sf0.001")))
    assert "hashpartitioning(id_pedido#" in plan and f", {explore.ORDER_SHARES}), REPARTITION_BY_NUM" in plan
    # Counting an order once in each category needs no exchange of its own.
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning(dt_venda" in line and "id_pedido" in line]
