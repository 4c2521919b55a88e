"""From raw documents to training sequences, in five stages.

1. Quality rules cut the lines that many documents of a source share and drop documents that are
   empty, repetitive or mostly such lines.
2. SimHash near-duplicate removal keeps one document of each group of near copies.
3. Decontamination drops documents that hold passages of the benchmark.
4. Personal data in the texts is masked.
5. The documents are packed into sequences of at most 4,096 tokens.

``STAGES`` lists the stages as (name, function of (spark, docs, tables_dir)). All but the last return
documents with the columns they were given. ``run`` writes what each stage returns and hands the
written table to the next, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercalake.llm.decontaminate import without_contaminated
from mercalake.llm.line_quality import clean_documents
from mercalake.llm.packing import pack_documents
from mercalake.llm.personal_data import mask_personal_data
from mercalake.llm.simhash import one_of_each_group
from mercalake.session import run_folder
from mercalake.sources.tables import read_source


def with_length(docs: DataFrame) -> DataFrame:
    """Documents whose ``n_chars``, if they have it, is the length of their present text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return with_length(clean_documents(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    benchmark = read_source(spark, tables_dir, "benchmark")
    return without_contaminated(docs, benchmark, run_folder(spark, "benchmark-index"))


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return with_length(mask_personal_data(docs))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``; returns the packed pieces."""
    folder = run_folder(spark, "corpus")
    docs = read_source(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
