"""Job-level laws: reruns change nothing, layouts hold, reprocessing is idempotent."""

import datetime
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from mercalake.plans import medallion
from mercalake.plans.medallion import new_lake
from mercalake.sources.tables import OLTP_TABLES, read_sources


def test_second_refresh_with_unchanged_input_changes_nothing(spark):
    lake = new_lake(spark, "rerun")
    sources = read_sources(spark, tables_dir("sf0.001"), OLTP_TABLES)
    first = medallion.refresh(lake, sources)
    assert set(first.values()) == {"built"}
    gold_before = lake.read("gold", "itens_by_person").count()
    again = medallion.refresh(lake, sources)
    assert set(again.values()) == {"unchanged"}, again
    assert lake.read("gold", "itens_by_person").count() == gold_before


def test_incremental_refresh_upserts_new_rows(spark):
    lake = new_lake(spark, "incr")
    sources = read_sources(spark, tables_dir("sf0.001"), OLTP_TABLES)
    cut = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    early = {n: df.where(F.coalesce("updated_at", "created_at") < cut) for n, df in sources.items()}
    medallion.refresh(lake, early)
    result = medallion.refresh(lake, sources)
    assert result["bronze.pedidos"] == "merged"
    orders = lake.read("bronze", "pedidos")
    # Every order updated after the first load is present once, with its newest image.
    newer = sources["pedidos"].where(F.col("updated_at") >= cut)
    assert orders.join(newer.select("id", "updated_at"), ["id", "updated_at"]).count() == newer.count()
    assert orders.groupBy("id").count().where("count > 1").count() == 0


def _files(table):
    return {f.split("/")[-2]: f for f in sorted(table.inputFiles())}


def test_incremental_refresh_rewrites_only_touched_partitions_and_moves_orders(spark):
    lake = new_lake(spark, "touch")
    sources = {n: df.checkpoint() for n, df in read_sources(spark, tables_dir("sf0.001"), OLTP_TABLES).items()}
    medallion.refresh(lake, sources)
    before = {t: _files(lake.read(*t)) for t in (("bronze", "pedidos"), ("silver", "fato_pedidos"), ("gold", "itens_by_person"))}
    known = {r[0] for r in lake.read("gold", "itens_by_person").select("id_pedido").distinct().collect()}
    order = sources["pedidos"].where(F.col("id").isin(known)).orderBy("id").first()
    # One order turns out to be sold on another day, far from all others.
    later = F.lit("2030-01-01").cast("timestamp_ntz")
    moved = sources["pedidos"].withColumns({
        c: F.when(F.col("id") == order.id, later).otherwise(F.col(c)) for c in ("dt_venda", "updated_at")})
    result = medallion.refresh(lake, {**sources, "pedidos": moved})
    assert {n for n, done in result.items() if done == "merged"} == {"bronze.pedidos", "silver.fato_pedidos", "gold.itens_by_person"}
    for table, files in before.items():
        now = _files(lake.read(*table))
        assert sum(now.get(part) != f for part, f in files.items()) <= 1
    days = lake.read("gold", "itens_by_person").where(F.col("id_pedido") == order.id).select("dt_venda").distinct().collect()
    assert [str(d[0]) for d in days] == ["2030-01-01"]
    assert set(medallion.refresh(lake, {**sources, "pedidos": moved}).values()) == {"unchanged"}


def test_a_failed_write_leaves_the_old_table(spark):
    lake = new_lake(spark, "failing")
    lake.replace(spark.range(10), "silver", "t")
    with pytest.raises(Exception, match="stop here"):
        lake.replace(spark.range(10).select(F.raise_error(F.lit("stop here")).cast("long").alias("id")), "silver", "t")
    assert lake.read("silver", "t").count() == 10


def test_replaced_data_is_removed_after_its_time_and_current_data_never(spark):
    lake, now = new_lake(spark, "retention"), datetime.datetime.now()
    old, current = (lake.replace(spark.range(n), "silver", "t") for n in (3, 5))
    assert lake.remove_replaced(datetime.timedelta(days=7), now) == []
    assert lake.remove_replaced(datetime.timedelta(days=7), now + datetime.timedelta(days=8)) == [old]
    assert not os.path.exists(old.removeprefix("file:")) and lake.read("silver", "t").count() == 5


def test_a_partition_value_with_most_rows_is_written_by_several_tasks(spark):
    lake, size = new_lake(spark, "hot_value"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    rows = spark.range(300_000).select(F.when(F.col("id") % 10 > 0, 1).otherwise(F.col("id") % 5).alias("p"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        lake.replace(rows, "silver", "t", ("p",))
    finally:
        spark.conf.set(size, before)
    files = [f for f in lake.read("silver", "t").inputFiles() if "/p=1/" in f]
    assert len(files) >= 4 and lake.read("silver", "t").count() == 300_000


def test_new_orders_join_a_stored_day_without_rewriting_it(spark):
    lake, models = new_lake(spark, "added"), [m for m in medallion.MODELS if (m.layer, m.name) == ("bronze", "pedidos")]
    at = lambda day: datetime.datetime(2025, 3, day)
    kind = "id_pessoa long, id long, dt_venda timestamp_ntz, valor_total decimal(10,2), created_at timestamp_ntz, updated_at timestamp_ntz"
    order = lambda key, updated, person=7: (person, key, at(1), None, at(1), at(updated))
    load = lambda *rows: medallion.refresh(lake, {"pedidos": spark.createDataFrame(rows, kind)}, models)
    stored = lambda: sorted(map(tuple, lake.read("bronze", "pedidos").select("id", "id_pessoa").collect()))
    load(order(1, 1), order(2, 1))
    first = set(lake.read("bronze", "pedidos").inputFiles())
    load(order(1, 1), order(2, 1), order(3, 2))
    assert stored() == [(1, 7), (2, 7), (3, 7)]
    assert first < set(lake.read("bronze", "pedidos").inputFiles())
    # A changed order still takes the place of the stored one.
    load(order(1, 3, person=8), order(4, 3))
    assert stored() == [(1, 8), (2, 7), (3, 7), (4, 7)]
