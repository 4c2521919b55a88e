"""How soon buyers come back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercalake.sources.tables import read_source

RETURN_DAYS = (30, 90, 365)


def customer_return_rate(orders: DataFrame, within: Sequence[int] = RETURN_DAYS) -> DataFrame:
    """Per month of first sale, the number of buyers and the share who order again within some days.

    A second order on the day of the first counts as a return; rows that repeat an order's id do not.
    A rate is NULL where some buyers of the month have not had that many days by the latest sale. Orders without a buyer or
    a date make no buyer. Orders are first counted by buyer and day, so that the window over a
    buyer holds at most one row for each day.
    """
    sold = orders.groupBy("id_pessoa", "id").agg(F.to_date(F.min("dt_venda")).alias("day")).where("day IS NOT NULL")
    days = sold.groupBy("id_pessoa", "day").agg(F.count("*").alias("n"))
    buyer = Window.partitionBy("id_pessoa").orderBy("day")
    later = F.datediff(F.lead("day").over(buyer), "day")
    firsts = (days.withColumn("wait", F.when(F.col("n") > 1, 0).otherwise(later)).withColumn("nth", F.row_number().over(buyer))
              .withColumn("last", F.max("day").over(Window.partitionBy("id_pessoa"))).where("nth = 1"))
    is_buyer = F.col("id_pessoa").isNotNull()
    back = lambda n: F.count_if(is_buyer & (F.col("wait") <= n))
    months = firsts.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.count_if(is_buyer).alias("n_buyers"), F.max("last").alias("last"), *(back(n).alias(f"back_{n}") for n in within))
    # One row for each month: small enough for a single window.
    latest = F.max("last").over(Window.partitionBy())
    rate = lambda n: F.when(F.date_add(F.last_day("month"), n) <= F.col("latest"), F.col(f"back_{n}") / F.col("n_buyers"))
    return months.withColumn("latest", latest).where("n_buyers > 0").select("month", "n_buyers", *(rate(n).alias(f"rate_{n}") for n in within))


def customer_return_rate_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_return_rate(read_source(spark, tables_dir, "pedidos"))


CUSTOMER_RETURN_RATE_SQL = """
WITH o AS (SELECT id_pessoa, id, CAST(min(dt_venda) AS DATE) AS d FROM pedidos WHERE dt_venda IS NOT NULL GROUP BY ALL),
f AS (SELECT id_pessoa, min(struct_pack(d := d, id := id)) AS a FROM o WHERE id_pessoa IS NOT NULL GROUP BY 1),
w AS (SELECT f.id_pessoa, f.a.d AS d, min(o.d - f.a.d) AS wait
      FROM f LEFT JOIN o ON o.id_pessoa = f.id_pessoa AND o.id IS DISTINCT FROM f.a.id GROUP BY ALL),
m AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS n_buyers, count(*) FILTER (wait <= 30) AS b30,
             count(*) FILTER (wait <= 90) AS b90, count(*) FILTER (wait <= 365) AS b365 FROM w GROUP BY 1),
l AS (SELECT max(d) AS latest FROM o)
SELECT month, n_buyers, CASE WHEN last_day(month) + 30 <= latest THEN b30 / n_buyers END AS rate_30,
       CASE WHEN last_day(month) + 90 <= latest THEN b90 / n_buyers END AS rate_90,
       CASE WHEN last_day(month) + 365 <= latest THEN b365 / n_buyers END AS rate_365
FROM m, l
"""
