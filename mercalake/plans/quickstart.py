"""Counts over the raw lines of the people export files.

``export_gender_count`` counts people by the fourth ';' field the way a map-reduce job
splitting lines does (trailing empty fields dropped first); ``letter_match_count``
counts every capital M and F anywhere in the lines, names and header included, which
is what a text search would report. ``export_line_regex_parse`` turns lines into
columns with one regular expression. All are column expressions plus a grouping with
a map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercalake.functions.text import regex_columns
from mercalake.sources.delimited import strip_cr
from mercalake.sources.tables import read_source

LINE_PATTERN = r"^(\d+);(\d{11});([^;]*);([^;]*);(\d{4}-\d{2}-\d{2})?;([^;]*);([^;]*);?\z"


def gender_count(lines: DataFrame, text: str = "texto") -> DataFrame:
    """Lines with more than four fields whose fourth is exactly M or F, counted per letter."""
    fields = F.split(F.regexp_replace(F.col(text), ";+$", ""), ";", -1)
    fourth = F.get(fields, 3)
    return lines.select(fourth.alias("sexo"), F.size(fields).alias("n_fields")) \
        .where((F.col("n_fields") > 4) & F.col("sexo").isin("M", "F")) \
        .groupBy("sexo").agg(F.count(F.lit(1)).alias("n"))


def letter_count(lines: DataFrame, letters=("M", "F"), text: str = "texto") -> DataFrame:
    """Occurrences of each letter anywhere in the lines (case kept); letters never found are left out.

    A single-character pattern has non-overlapping matches equal to its occurrences, so the
    count is the length lost by removing the letter; no row is exploded per match.
    """
    sums = [F.sum(F.length(F.col(text)) - F.length(F.replace(F.col(text), F.lit(x), F.lit("")))).alias(x)
            for x in letters]
    totals = lines.agg(*sums)
    stacked = totals.select(F.explode(F.array(*[F.struct(F.lit(x).alias("letter"), F.col(x).cast("long").alias("n"))
                                                 for x in letters])).alias("r")).select("r.*")
    return stacked.where(F.col("n") > 0)


def regex_parse(lines: DataFrame, text: str = "texto") -> DataFrame:
    """Lines matching the export pattern, as columns; dt_nasc NULL when absent or not a real date."""
    t = strip_cr(F.col(text))
    names = ("sk_pessoa", "id", "nome", "sexo", "dt_nasc", "created_at", "updated_at")
    rows = lines.select(t.alias("_t")).where(F.col("_t").rlike(LINE_PATTERN)) \
        .select(*regex_columns("_t", LINE_PATTERN, names))
    return rows.select(F.col("sk_pessoa").try_cast("bigint"), F.col("id").try_cast("bigint"), "nome", "sexo",
                       F.col("dt_nasc").try_cast("date"), "created_at", "updated_at")


def export_gender_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gender_count(read_source(spark, tables_dir, "pessoas_linhas"))


def letter_match_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return letter_count(read_source(spark, tables_dir, "pessoas_linhas"))


def export_line_regex_parse_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regex_parse(read_source(spark, tables_dir, "pessoas_linhas"))


# Reference SQL (DuckDB, tables as views under their names).

EXPORT_GENDER_COUNT_SQL = """
WITH f AS (SELECT string_split(regexp_replace(texto, ';+$', ''), ';') AS p FROM pessoas_linhas)
SELECT p[4] AS sexo, count(*) AS n FROM f WHERE len(p) > 4 AND p[4] IN ('M', 'F') GROUP BY 1
"""

LETTER_MATCH_COUNT_SQL = """
SELECT letter, n FROM (
  SELECT 'M' AS letter, sum(length(texto) - length(replace(texto, 'M', ''))) AS n FROM pessoas_linhas
  UNION ALL SELECT 'F', sum(length(texto) - length(replace(texto, 'F', ''))) FROM pessoas_linhas)
WHERE n > 0
"""

EXPORT_LINE_REGEX_PARSE_SQL = """
WITH l AS (SELECT regexp_replace(texto, '\\r$', '') AS t FROM pessoas_linhas),
m AS (SELECT regexp_extract(t, '^(\\d+);(\\d{11});([^;]*);([^;]*);(\\d{4}-\\d{2}-\\d{2})?;([^;]*);([^;]*);?$',
             ['a', 'b', 'c', 'd', 'e', 'f', 'g']) AS g
      FROM l WHERE regexp_full_match(t, '(\\d+);(\\d{11});([^;]*);([^;]*);(\\d{4}-\\d{2}-\\d{2})?;([^;]*);([^;]*);?'))
SELECT TRY_CAST(g.a AS BIGINT) AS sk_pessoa, TRY_CAST(g.b AS BIGINT) AS id, g.c AS nome, g.d AS sexo,
       TRY_CAST(NULLIF(g.e, '') AS DATE) AS dt_nasc, g.f AS created_at, g.g AS updated_at
FROM m
"""
