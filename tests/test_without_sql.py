"""Jobs whose result no SQL states exactly: checked against brute force, round trips and held-out accuracy."""

import datetime

import numpy as np
from pyspark.sql import functions as F

from conftest import tables_dir
from mercalake.plans import explore, fraud
from mercalake.sources.tables import read_source
from mercalake.streaming import fraud_scores


def test_classifier_ranks_held_out_frauds_above_other_orders(spark):
    scored = fraud.fraud_classifier_query(spark, tables_dir("sf0.1")).where("split = 'test'").toPandas()
    ranks, bad = scored.fraud_probability.rank(), scored.is_fraud
    assert bad.sum() >= 50 and scored.fraud_probability.between(0, 1).all()
    # Share of pairs in which the fraud has the higher score; a constant model reaches one half.
    pairs_won = (ranks[bad].sum() - bad.sum() * (bad.sum() + 1) / 2) / (bad.sum() * (~bad).sum())
    assert pairs_won > 0.7


def test_streamed_scores_rank_frauds_above_other_orders(spark):
    folder = tables_dir("sf0.01")
    scored = fraud_scores.stream_fraud_scores_query(spark, folder).toPandas()
    labels = fraud.fraud_labels(*[read_source(spark, folder, n) for n in ("pedidos", "auditoria_pedidos", "celulas")])
    later = labels.where("dt_venda >= timestamp_ntz'2025-01-01'").select("id_pedido", "is_fraud").toPandas()
    assert scored.set_index("id_pedido").is_fraud.sort_index().equals(later.set_index("id_pedido").is_fraud.sort_index())
    ranks, bad = scored.score.rank(), scored.is_fraud
    assert (ranks[bad].sum() - bad.sum() * (bad.sum() + 1) / 2) / (bad.sum() * (~bad).sum()) > 0.75


def test_stage_latency_against_brute_force(spark):
    folder = tables_dir("sf0.001")
    got = {r.stage: r for r in explore.order_stage_latency_query(spark, folder).collect()}
    orders = read_source(spark, folder, "pedidos").toPandas()
    sale = (orders.created_at - orders.dt_venda).dt.total_seconds().dropna().to_numpy()
    assert got["sale_to_order"].n == len(sale)
    assert np.isclose(got["sale_to_order"].avg_s, sale.mean(), rtol=1e-6)
    assert np.isclose(got["sale_to_order"].max_s, sale.max())
    ranks = np.sort(sale)
    for q, col in ((0.5, "p50_s"), (0.95, "p95_s")):
        position = np.searchsorted(ranks, getattr(got["sale_to_order"], col))
        assert abs(position - q * len(ranks)) <= 0.01 * len(ranks) + 1
    audit = read_source(spark, folder, "auditoria_pedidos").toPandas().groupby("id_pedido").created_at.min()
    joined = orders.set_index("id").join(audit.rename("t"), how="inner")
    assert got["order_to_audit"].n == len(joined)


def test_surrogate_keys_are_stable_and_distinct(spark):
    folder = tables_dir("odd")
    keys = explore.assign_surrogate_keys_query(spark, folder).toPandas()
    people = set(read_source(spark, folder, "pessoas").toPandas().id)
    known = keys[keys.id_pessoa.isin(people)]
    assert known.sk_pessoa.notna().all() and (known.sk_pessoa > 0).all()
    assert (known.groupby("id_pessoa").sk_pessoa.nunique() == 1).all()
    assert known.groupby("sk_pessoa").id_pessoa.nunique().max() == 1
    assert keys[~keys.id_pessoa.isin(people)].sk_pessoa.isna().all()
