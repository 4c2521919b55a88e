"""Delays of months from stored daily summaries, against all delays."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from mercalake.plans.delay_history import LAYER, TABLE, delays_of_periods, stage_delay_history_query, store_summaries
from mercalake.plans.explore import stage_delays
from mercalake.plans.medallion import new_lake
from mercalake.sources.tables import read_source


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_months_equal_those_of_all_delays(spark, folder):
    sources = [read_source(spark, tables_dir(folder), n) for n in ("pedidos", "itens_pedidos", "auditoria_pedidos")]
    delays = stage_delays(*sources).toPandas().dropna()
    groups = dict(list(delays.groupby([delays.created_at.dt.to_period("M").dt.start_time, "stage"]).seconds))
    found = stage_delay_history_query(spark, tables_dir(folder)).collect()
    assert len(found) == len(groups)
    for r in found:
        own = np.sort(groups[pd.Timestamp(r.month), r.stage].to_numpy())
        assert r.n == own.size and r.max_s == own[-1] and np.isclose(r.avg_s, own.mean(), rtol=1e-6)
        for value, rank in ((r.p50_s, 0.5 * r.n), (r.p95_s, 0.95 * r.n)):
            low, high = np.searchsorted(own, value) + 1, np.searchsorted(own, value, "right")
            assert low <= high and low - max(1, r.n / 100) <= rank <= high + max(1, r.n / 100)


def test_a_day_summarised_again_replaces_only_itself(spark):
    lake = new_lake(spark, "delays_again")
    rows = lambda *values: spark.createDataFrame(values, "stage string, created_at string, seconds double").withColumn("created_at", F.to_timestamp_ntz("created_at"))
    store_summaries(lake, rows(("a", "2024-01-01", 1.0), ("b", "2024-01-01", 5.0), ("a", "2024-01-02", 2.0), ("a", "2024-02-01", None), ("a", "2024-03-01", 3.0)))
    store_summaries(lake, rows(("a", "2024-01-01", 7.0), ("a", "2024-01-01", 9.0), ("a", "2024-04-01", 4.0)))
    days = delays_of_periods(lake.read(LAYER, TABLE), F.col("day")).collect()
    assert {(str(r.day), r.stage, r.n, r.avg_s) for r in days} == {
        ("2024-01-01", "a", 2, 8.0), ("2024-01-02", "a", 1, 2.0), ("2024-03-01", "a", 1, 3.0), ("2024-04-01", "a", 1, 4.0)}
