"""Delays between the stages of an order over long periods, answered from small daily summaries.

Each day and stage has one row: number, sum and largest of the delays, and a quantile sketch whose
size has a bound whatever the number of orders. Sketches of several days merge into one for the
whole period, so percentiles of any range of days are found without the orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercalake.plans.explore import stage_delays
from mercalake.plans.medallion import new_lake
from mercalake.sources.lake import Lake
from mercalake.sources.tables import read_source

LAYER, TABLE = "quality", "stage_delays"

# Values kept by a sketch; merged sketches then err by under half a percent of the ranks.
SKETCH_SIZE = 1000


def daily_summaries(delays: DataFrame) -> DataFrame:
    """One row per day and stage for ``delays`` (``stage``, ``created_at``, ``seconds``); missing delays don't count."""
    day = F.to_date("created_at")
    return (delays.where("seconds IS NOT NULL").groupBy(day.alias("day"), "stage")
            .agg(F.count("*").alias("n"), F.sum("seconds").alias("sum_s"), F.max("seconds").alias("max_s"),
                 F.kll_sketch_agg_double("seconds", SKETCH_SIZE).alias("sketch"))
            .withColumn("month", F.trunc("day", "month")))


def store_summaries(lake: Lake, delays: DataFrame) -> None:
    """Store the summaries of the days in ``delays``, which must hold all delays of those days.

    Summaries that these days had are replaced, and those of other days stay as they are. The table
    is parted by month, so that a day costs no file of its own.
    """
    fresh = daily_summaries(delays).checkpoint()
    if not lake.exists(LAYER, TABLE):
        lake.replace(fresh, LAYER, TABLE, partition_by=["month"])
        return
    others = (lake.read(LAYER, TABLE).join(fresh.select("month").distinct(), "month", "left_semi")
              .join(fresh.select("day").distinct(), "day", "left_anti"))
    lake.overwrite_partitions(others.unionByName(fresh), LAYER, TABLE)


def delays_of_periods(summaries: DataFrame, period: Column) -> DataFrame:
    """Number, mean, maximum, median and 95th percentile of each stage's delays per ``period``, a name or expression over ``day``."""
    merged = summaries.groupBy(period, "stage").agg(
        F.sum("n").alias("n"), (F.sum("sum_s") / F.sum("n")).alias("avg_s"), F.max("max_s").alias("max_s"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    at = lambda rank: F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
    return merged.withColumns({"p50_s": at(0.5), "p95_s": at(0.95)}).drop("sketch")


def stage_delay_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delays of every stage per calendar month, from stored daily summaries."""
    lake = new_lake(spark, "stage_delays")
    store_summaries(lake, stage_delays(*(read_source(spark, tables_dir, n) for n in ("pedidos", "itens_pedidos", "auditoria_pedidos"))))
    return delays_of_periods(lake.read(LAYER, TABLE), F.col("month"))
