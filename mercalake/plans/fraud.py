"""Fraud rules over audited orders: location outside the usual states and device changes.

An audited order is a ``pedidos`` row with at least one audit row; it uses its earliest
audit row (ties: smallest device, NULL lowest). Two rules flag it:

* location: the geohash is not NULL and its cell (first four characters, trimmed and
  lower-cased) maps to no state, or to a state other than SP, MG and RJ;
* device: the device (trimmed, lower-cased) is not NULL and differs from the person's
  latest earlier non-NULL device, orders ordered by sale time then id ("change"); or,
  in the other wording, the person never used it before although they used some
  device earlier ("new").

The device-change rule needs each person's previous device. People are not uniform:
a key account may place a large share of all orders, so the rule uses the chunked
sequence operator (window within person and sale day, carry across days) rather
than one window per person. The new-device rule uses aggregates per (person,
device) whose flags join back on the order id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercalake.functions.dates import exact_age
from mercalake.functions.text import geohash_cell, normalized_device
from mercalake.operators.incremental import latest_per_key, sort_key
from mercalake.operators.sampling import top_k_per_group
from mercalake.operators.sequence import previous_non_null, previous_row, rows_before
from mercalake.plans.medallion import new_lake
from mercalake.sources.tables import read_source

ALLOWED_STATES = ("SP", "MG", "RJ")


def audited_orders(pedidos: DataFrame, auditoria: DataFrame) -> DataFrame:
    """Orders with their earliest audit row: id_pedido, id_pessoa, dt_venda, device and location columns."""
    audit = auditoria.select("id_pedido", "created_at", "dispositivo", "geohash", "telefone", "updated_at")
    first = latest_per_key(audit, ["id_pedido"], ["created_at", "dispositivo"], earliest=True)
    orders = pedidos.select(F.col("id").alias("id_pedido"), "id_pessoa", "dt_venda")
    return orders.join(first.select("id_pedido", "dispositivo", "geohash", "telefone"), "id_pedido") \
        .withColumn("device", normalized_device("dispositivo")) \
        .withColumn("cell", geohash_cell("geohash")) \
        .withColumn("sale_day", F.col("dt_venda").cast("date"))


def with_location(orders: DataFrame, celulas: DataFrame, allowed=ALLOWED_STATES) -> DataFrame:
    """Add ``uf`` (state of the cell, NULL when unlisted) and ``location`` (the location flag)."""
    cells = celulas.select(F.col("geohash").alias("cell"), "uf")
    located = orders.join(cells, "cell", "left")
    flag = F.col("geohash").isNotNull() & (F.col("uf").isNull() | ~F.col("uf").isin(list(allowed)))
    return located.withColumn("location", flag)


def with_device_change(orders: DataFrame) -> DataFrame:
    """Add ``previous_device`` and ``device_change``."""
    prev = previous_non_null(orders, ["id_pessoa"], "sale_day", ["dt_venda", "id_pedido"], ["device"], prefix="previous_")
    changed = F.col("device").isNotNull() & F.col("previous_device").isNotNull() & (F.col("device") != F.col("previous_device"))
    return prev.withColumn("device_change", changed)


def with_new_device(orders: DataFrame) -> DataFrame:
    """Add ``new_device``: first use of a device by a person who used another one before."""
    used = orders.where(F.col("device").isNotNull())
    order_key = sort_key("dt_venda", "id_pedido")
    first_use = used.groupBy("id_pessoa", "device").agg(F.min_by("id_pedido", order_key).alias("id_pedido"),
                                                        F.min(order_key).alias("k"))
    first_any = used.groupBy("id_pessoa").agg(F.min(order_key).alias("k0"))
    flagged = first_use.join(first_any, "id_pessoa").where(F.col("k") > F.col("k0")) \
        .select("id_pedido", F.lit(True).alias("new_device"))
    return orders.join(flagged, "id_pedido", "left").withColumn("new_device", F.coalesce("new_device", F.lit(False)))


def labelled_orders(pedidos: DataFrame, auditoria: DataFrame, celulas: DataFrame, device_rule: str = "change") -> DataFrame:
    """Audited orders with both rules, ``is_fraud`` and ``reason``."""
    orders = with_location(audited_orders(pedidos, auditoria), celulas)
    if device_rule == "change":
        orders = with_device_change(orders).withColumn("device_flag", F.col("device_change"))
    elif device_rule == "new":
        orders = with_new_device(orders).withColumn("device_flag", F.col("new_device"))
    else:
        raise ValueError(f"device_rule must be 'change' or 'new', not {device_rule!r}")
    fraud = F.col("location") | F.col("device_flag")
    reason = F.when(fraud, F.concat_ws(",", F.when(F.col("location"), F.lit("location")),
                                       F.when(F.col("device_flag"), F.lit("device"))))
    return orders.withColumn("is_fraud", fraud).withColumn("reason", reason)


def fraud_labels(pedidos, auditoria, celulas, device_rule: str = "change") -> DataFrame:
    return labelled_orders(pedidos, auditoria, celulas, device_rule).select(
        "id_pedido", "id_pessoa", "dt_venda", "uf", "is_fraud", "reason")


def fraud_rate_by_state(labels: DataFrame) -> DataFrame:
    """Orders, frauds and fraud percentage per state (NULL state as one group)."""
    return labels.groupBy("uf").agg(F.count(F.lit(1)).alias("orders"), F.count_if("is_fraud").alias("frauds")) \
        .withColumn("pct", F.lit(100.0) * F.col("frauds") / F.col("orders"))


def fraud_examples(labelled: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` flagged orders of each rule by sale time then id."""
    fired = F.array(F.when(F.col("location"), F.lit("location")), F.when(F.col("device_flag"), F.lit("device")))
    both = labelled.withColumn("rule", F.explode(F.array_compact(fired)))
    ranked = top_k_per_group(both, "rule", k, [F.col("dt_venda").asc(), F.col("id_pedido").asc()])
    return ranked.select("rule", "rank", "id_pedido", "id_pessoa", "dt_venda", "dispositivo", "geohash")


def check_fraud_rate(labels: DataFrame, expected: float = 0.01, tolerance: float = 0.01) -> DataFrame:
    """One row comparing the fraud share with its expected level."""
    return labels.agg(F.count(F.lit(1)).alias("orders"), F.count_if("is_fraud").alias("frauds")) \
        .withColumn("rate", F.col("frauds") / F.col("orders")) \
        .withColumn("expected", F.lit(float(expected))).withColumn("tolerance", F.lit(float(tolerance))) \
        .withColumn("passed", F.abs(F.col("rate") - F.col("expected")) <= F.col("tolerance"))


def device_history(orders: DataFrame) -> DataFrame:
    """Per person and device: orders, first and last of them, and how many changed to the device.

    Orders without a device are left out, so a change is always one between two known devices.
    """
    before = previous_row(orders.where(F.col("device").isNotNull()), ["id_pessoa"], "sale_day", ["dt_venda", "id_pedido"], ["device"])
    place = F.struct("dt_venda", "id_pedido")
    history = before.groupBy("id_pessoa", "device").agg(
        F.count("*").alias("n_orders"), F.min(place).alias("a"), F.max(place).alias("z"),
        F.count_if(F.col("has_prev") & (F.col("device") != F.col("prev_device"))).alias("n_flagged"))
    return history.select("id_pessoa", "device", "n_orders", F.col("a.id_pedido").alias("first_order"), F.col("a.dt_venda").alias("first_sale"),
                          F.col("z.id_pedido").alias("last_order"), F.col("z.dt_venda").alias("last_sale"), "n_flagged")


def fraud_training_set(pessoas, pedidos, itens, auditoria, celulas) -> DataFrame:
    """One labelled row per audited order with demographics, basket, device, cell and history."""
    labelled = labelled_orders(pedidos, auditoria, celulas)
    basket = itens.groupBy("id_pedido").agg(F.count(F.lit(1)).alias("n_items"),
                                            F.sum("valor_total").alias("basket_value"))
    people = pessoas.select(F.col("id").alias("id_pessoa"), "sexo", "dt_nasc")
    history = rows_before(labelled, ["id_pessoa"], "sale_day", ["dt_venda", "id_pedido"], "prior_orders")
    rows = history.join(basket, "id_pedido", "left").join(people, "id_pessoa", "left")
    return rows.select(
        "id_pedido", "sexo", exact_age("dt_nasc", F.col("dt_venda").cast("date")).alias("age"),
        F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("basket_value", F.lit(0)).cast("decimal(20,2)").alias("basket_value"),
        "device", "cell", "prior_orders", "is_fraud")


def train_fraud_classifier(training: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Fit a logistic regression on the training rows and score every order.

    Orders are split by a hash of their id, so the split is repeatable. Output: one row
    per order with ``split``, the label, the fraud probability and the predicted label.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    data = training.select(
        "id_pedido", F.col("is_fraud").cast("double").alias("label"),
        F.concat(F.lit("s:"), F.coalesce(F.col("sexo"), F.lit("?"))).alias("sexo_k"),
        F.concat(F.lit("d:"), F.coalesce(F.col("device"), F.lit("?"))).alias("device_k"),
        F.concat(F.lit("c:"), F.coalesce(F.col("cell"), F.lit("?"))).alias("cell_k"),
        F.coalesce(F.col("age"), F.lit(-1)).cast("double").alias("age_f"),
        F.col("n_items").cast("double").alias("n_items_f"),
        F.col("basket_value").cast("double").alias("basket_f"),
        F.col("prior_orders").cast("double").alias("prior_f"),
    ).withColumn("split", F.when(F.pmod(F.xxhash64("id_pedido", F.lit(seed)), F.lit(1000)) < int(test_share * 1000),
                                 F.lit("test")).otherwise(F.lit("train")))
    cats = ["sexo_k", "device_k", "cell_k"]
    stages = [StringIndexer(inputCols=cats, outputCols=[c + "_i" for c in cats], handleInvalid="keep"),
              OneHotEncoder(inputCols=[c + "_i" for c in cats], outputCols=[c + "_v" for c in cats], handleInvalid="keep"),
              VectorAssembler(inputCols=[c + "_v" for c in cats] + ["age_f", "n_items_f", "basket_f", "prior_f"],
                              outputCol="features"),
              LogisticRegression(maxIter=50, regParam=0.01)]
    model = Pipeline(stages=stages).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select("id_pedido", "split", F.col("label").cast("boolean").alias("is_fraud"),
                         vector_to_array("probability")[1].alias("fraud_probability"),
                         (F.col("prediction") > 0.5).alias("predicted_fraud"))


# Entry functions

def _tables(spark, tables_dir, *names):
    return [read_source(spark, tables_dir, n) for n in names]


def fraud_location_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    pedidos, auditoria, celulas = _tables(spark, tables_dir, "pedidos", "auditoria_pedidos", "celulas")
    located = with_location(audited_orders(pedidos, auditoria), celulas)
    return located.select("id_pedido", "id_pessoa", "cell", "uf", F.col("location").alias("flagged"))


def fraud_device_change_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    pedidos, auditoria = _tables(spark, tables_dir, "pedidos", "auditoria_pedidos")
    return with_device_change(audited_orders(pedidos, auditoria)).select(
        "id_pedido", "id_pessoa", "dt_venda", "device", "previous_device", F.col("device_change").alias("flagged"))


def fraud_new_device_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    pedidos, auditoria = _tables(spark, tables_dir, "pedidos", "auditoria_pedidos")
    return with_new_device(audited_orders(pedidos, auditoria)).select(
        "id_pedido", "id_pessoa", "dt_venda", "device", F.col("new_device").alias("flagged"))


def device_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_history(audited_orders(*_tables(spark, tables_dir, "pedidos", "auditoria_pedidos")))


def fraud_labels_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every audited order, write the label table and read it back."""
    labels = fraud_labels(*_tables(spark, tables_dir, "pedidos", "auditoria_pedidos", "celulas"))
    lake = new_lake(spark, "fraud")
    lake.replace(labels, "gold", "fraude_pedidos")
    return lake.read("gold", "fraude_pedidos")


def fraud_rate_by_state_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_rate_by_state(fraud_labels(*_tables(spark, tables_dir, "pedidos", "auditoria_pedidos", "celulas")))


def fraud_examples_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_examples(labelled_orders(*_tables(spark, tables_dir, "pedidos", "auditoria_pedidos", "celulas")))


def check_fraud_rate_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_fraud_rate(fraud_labels(*_tables(spark, tables_dir, "pedidos", "auditoria_pedidos", "celulas")))


def fraud_training_set_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_training_set(*_tables(spark, tables_dir, "pessoas", "pedidos", "itens_pedidos",
                                       "auditoria_pedidos", "celulas"))


def fraud_classifier_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every order with a model trained on most of them; the training set is stored once."""
    lake = new_lake(spark, "classifier")
    lake.replace(fraud_training_set_query(spark, tables_dir), "gold", "fraude_treino")
    return train_fraud_classifier(lake.read("gold", "fraude_treino"))


# Reference SQL (DuckDB, tables as views under their names).

AUDITED_ORDERS_SQL = """
WITH a AS (SELECT * FROM auditoria_pedidos
           QUALIFY row_number() OVER (PARTITION BY id_pedido ORDER BY created_at, dispositivo NULLS FIRST,
                   geohash NULLS FIRST, telefone NULLS FIRST, updated_at NULLS FIRST) = 1)
SELECT o.id AS id_pedido, o.id_pessoa, o.dt_venda, a.dispositivo, a.geohash,
       lower(trim(a.dispositivo)) AS device, substr(lower(trim(a.geohash)), 1, 4) AS cell
FROM pedidos o JOIN a ON a.id_pedido = o.id
"""

DEVICE_HISTORY_SQL = """
WITH o AS (""" + AUDITED_ORDERS_SQL + """),
d AS (SELECT *, lag(device) OVER (PARTITION BY id_pessoa ORDER BY dt_venda, id_pedido) AS before FROM o WHERE device IS NOT NULL)
SELECT id_pessoa, device, count(*) AS n_orders, arg_min(id_pedido, (dt_venda, id_pedido)) AS first_order, min(dt_venda) AS first_sale,
       arg_max(id_pedido, (dt_venda, id_pedido)) AS last_order, max(dt_venda) AS last_sale,
       count(*) FILTER (before <> device) AS n_flagged
FROM d GROUP BY ALL
"""

LABELLED_SQL = """
WITH o AS (""" + AUDITED_ORDERS_SQL + """),
l AS (SELECT o.*, c.uf,
             o.geohash IS NOT NULL AND (c.uf IS NULL OR c.uf NOT IN ('SP', 'MG', 'RJ')) AS location,
             last_value(o.device IGNORE NULLS) OVER (PARTITION BY o.id_pessoa ORDER BY o.dt_venda, o.id_pedido
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_device
      FROM o LEFT JOIN celulas c ON c.geohash = o.cell)
SELECT *, COALESCE(device <> previous_device, false) AS device_change,
       location OR COALESCE(device <> previous_device, false) AS is_fraud
FROM l
"""

FRAUD_LOCATION_SQL = "SELECT id_pedido, id_pessoa, cell, uf, location AS flagged FROM (" + LABELLED_SQL + ")"

FRAUD_DEVICE_CHANGE_SQL = """
SELECT id_pedido, id_pessoa, dt_venda, device, previous_device, device_change AS flagged FROM (""" + LABELLED_SQL + ")"

FRAUD_NEW_DEVICE_SQL = """
WITH o AS (""" + AUDITED_ORDERS_SQL + """)
SELECT a.id_pedido, a.id_pessoa, a.dt_venda, a.device,
       a.device IS NOT NULL
       AND EXISTS (SELECT 1 FROM o b WHERE b.id_pessoa = a.id_pessoa AND b.device IS NOT NULL
                   AND (b.dt_venda, b.id_pedido) < (a.dt_venda, a.id_pedido))
       AND NOT EXISTS (SELECT 1 FROM o b WHERE b.id_pessoa = a.id_pessoa AND b.device = a.device
                   AND (b.dt_venda, b.id_pedido) < (a.dt_venda, a.id_pedido)) AS flagged
FROM o a
"""

FRAUD_LABELS_SQL = """
SELECT id_pedido, id_pessoa, dt_venda, uf, is_fraud,
       CASE WHEN is_fraud THEN concat_ws(',', CASE WHEN location THEN 'location' END,
                                         CASE WHEN device_change THEN 'device' END) END AS reason
FROM (""" + LABELLED_SQL + ")"

FRAUD_RATE_BY_STATE_SQL = """
SELECT uf, count(*) AS orders, count(*) FILTER (WHERE is_fraud) AS frauds,
       100.0 * count(*) FILTER (WHERE is_fraud) / count(*) AS pct
FROM (""" + LABELLED_SQL + ") GROUP BY uf"

CHECK_FRAUD_RATE_SQL = """
SELECT count(*) AS orders, count(*) FILTER (WHERE is_fraud) AS frauds,
       count(*) FILTER (WHERE is_fraud) / count(*) AS rate, 0.01 AS expected, 0.01 AS tolerance,
       abs(count(*) FILTER (WHERE is_fraud) / count(*) - 0.01) <= 0.01 AS passed
FROM (""" + LABELLED_SQL + ")"

FRAUD_EXAMPLES_SQL = """
WITH l AS (""" + LABELLED_SQL + """),
r AS (SELECT 'location' AS rule, * FROM l WHERE location
      UNION ALL SELECT 'device' AS rule, * FROM l WHERE device_change)
SELECT rule, CAST(row_number() OVER (PARTITION BY rule ORDER BY dt_venda, id_pedido) AS INTEGER) AS rank,
       id_pedido, id_pessoa, dt_venda, dispositivo, geohash
FROM r QUALIFY rank <= 5
"""

FRAUD_TRAINING_SET_SQL = """
WITH l AS (""" + LABELLED_SQL + """),
b AS (SELECT id_pedido, count(*) AS n, sum(valor_total) AS v FROM itens_pedidos GROUP BY id_pedido)
SELECT l.id_pedido, p.sexo,
       CAST(year(l.dt_venda) - year(p.dt_nasc)
            - CASE WHEN (month(l.dt_venda), day(l.dt_venda)) < (month(p.dt_nasc), day(p.dt_nasc)) THEN 1 ELSE 0 END
            AS INTEGER) AS age,
       COALESCE(b.n, 0) AS n_items, CAST(COALESCE(b.v, 0) AS DECIMAL(20,2)) AS basket_value,
       l.device, l.cell,
       count(*) OVER (PARTITION BY l.id_pessoa ORDER BY l.dt_venda, l.id_pedido
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_orders,
       l.is_fraud
FROM l LEFT JOIN b ON b.id_pedido = l.id_pedido LEFT JOIN pessoas p ON p.id = l.id_pessoa
"""
