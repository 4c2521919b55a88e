"""Benchmark passages in documents, found through a distributed positional index.

A benchmark item is a set of windows of ten consecutive words. Each window is looked up by its two
rarest words, as counted over all documents. The index holds the postings of all such words. The
two lists are intersected by document and adjusted position; where they meet, the whole phrase is
compared with the words that the rarest word's posting carries. Windows whose two rarest words only
stand near each other are reported as proximity matches.

Everything is DataFrame code. Only postings of rare words leave the pass over the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercalake.llm.word_index import count_terms, count_words, intersect, postings, sent_if_small, split_words
from mercalake.session import run_folder
from mercalake.sources.tables import read_source

WINDOW_WORDS = 10


def item_windows(benchmark: DataFrame, key: str = "item_id", text: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """``window`` (array of words) and ``items``, the keys of the items that hold it.

    An item of fewer words is one window; an item without words, or NULL, has none.
    """
    words = benchmark.select(F.col(key).cast("string").alias("item"), F.array_remove(split_words(F.col(text)), "").alias("words"))
    words = words.where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    return (words.select("item", "words", F.explode(starts).alias("at"))
            .select("item", F.slice("words", F.col("at"), F.lit(window_words)).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items")))


def rarest_terms(windows: DataFrame, documents: DataFrame, text: str = "text") -> DataFrame:
    """``windows`` with the rarest word (``term``, ``place``) and the second (``term2``, ``place2``).

    A word that is repeated counts at its first place, and a tie goes to the earlier place. In a
    window of one word, or of one word repeated, that word is also the second.
    """
    placed = windows.select("window", F.posexplode("window").alias("place", "term"))
    placed = placed.groupBy("window", "term").agg(F.min("place").alias("place"))
    counts = count_terms(documents, placed.select("term").distinct().checkpoint(), text)
    ranked = placed.join(counts, "term").groupBy("window").agg(
        F.array_sort(F.collect_list(F.struct("n", "place", "term"))).alias("r"))
    first, second = F.get("r", F.lit(0)), F.coalesce(F.get("r", F.lit(1)), F.get("r", F.lit(0)))
    return windows.join(ranked, "window").select(
        "window", "items", first["term"].alias("term"), first["place"].alias("place"),
        second["term"].alias("term2"), second["place"].alias("place2"))


def find_passages(documents: DataFrame, benchmark: DataFrame, folder: str, text: str = "text", item_key: str = "item_id",
                  item_text: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """Windows of benchmark items in documents.

    Returns the columns of ``documents`` other than the text with ``items``, ``start`` (position of
    the window's first word), ``length`` and ``exact``: true for the phrase itself, false where its two
    rarest words stand less than a window's length from their places to each other. The index is
    stored under ``folder``.
    """
    spark = documents.sparkSession
    gap = (F.col("place2") - F.col("place")).alias("gap")
    windows = rarest_terms(item_windows(benchmark, item_key, item_text, window_words), documents, text).withColumn("gap", gap).checkpoint()
    # Neighbouring windows mostly share their two words, which are then looked up once.
    pairs = windows.select("term", "term2", "gap").distinct().withColumn("pair", F.monotonically_increasing_id()).checkpoint()
    around = windows.select("term", F.col("place").alias("before"), (F.size("window") - 1 - F.col("place")).alias("after"))
    terms = (around.unionByName(windows.select(F.col("term2").alias("term")), allowMissingColumns=True)
             .groupBy("term").agg(F.max("before").alias("before"), F.max("after").alias("after")).checkpoint())
    named = documents.select(F.struct(*(c for c in documents.columns if c != text)).alias("doc"), F.col(text).alias("text"))
    postings(named, terms).write.parquet(f"{folder}/postings")
    looked_up = windows.join(pairs, ["term", "term2", "gap"]).select("pair", "window", "items", "place", (F.col("term") != F.col("term2")).alias("two")).checkpoint()
    found = intersect(spark.read.parquet(f"{folder}/postings"), pairs, window_words - 1).join(sent_if_small(looked_up), "pair")
    # Where the window starts in the words around the posting.
    within = F.col("ahead") - F.col("place")
    phrase = F.slice("around", F.greatest(within, F.lit(0)) + 1, F.size("window")) == F.col("window")
    return (found.withColumn("exact", F.col("meets") & (within >= 0) & phrase).where("exact OR two")
            .select("doc.*", "items", (F.col("position") - F.col("place")).alias("start"), F.size("window").alias("length"), "exact"))


def contamination(documents: DataFrame, benchmark: DataFrame, folder: str, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document: ``key``, ``text_hash``, ``n_words``, ``n_hit`` (words inside benchmark
    windows), ``items`` (sorted keys of the items found), ``n_near`` (proximity matches).

    NULL and empty texts have no words and no hits. Rows that share a key are told apart by their
    texts; equal rows get equal results. With no benchmark items nothing is hit.
    """
    named = documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    matches = find_passages(named, benchmark, folder, "text", item_key, item_text)
    if_exact = lambda value: F.when(F.col("exact"), value)
    hits = matches.groupBy("key", "text_hash").agg(
        F.collect_set(if_exact(F.struct("start", "length"))).alias("places"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(if_exact(F.col("items")))))).alias("items"),
        F.size(F.collect_set(F.when(~F.col("exact"), F.struct("start", "items")))).cast("long").alias("n_near"))
    # Positions inside any window, each once.
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1))))
    hits = hits.select(F.col("key").alias("_key"), F.col("text_hash").alias("_hash"),
                       F.size(covered).cast("long").alias("n_hit"), "items", "n_near")
    words = named.select("key", "text_hash", count_words(F.col("text")).alias("n_words"))
    return words.join(hits, F.col("key").eqNullSafe(F.col("_key")) & (F.col("text_hash") == F.col("_hash")), "left").select(
        F.col("key").alias(key), "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.coalesce("n_near", F.lit(0)).alias("n_near"))


def without_contaminated(documents: DataFrame, benchmark: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` less those that hold a benchmark phrase; all columns are returned."""
    named = documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    bad = find_passages(named, benchmark, folder).where("exact").select("key", "text_hash").distinct()
    return documents.join(bad, documents[key].eqNullSafe(bad["key"]) & (F.xxhash64(documents[text]) == bad["text_hash"]), "left_anti")


def decontamination_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark contamination of every document."""
    found = contamination(read_source(spark, tables_dir, "documents"), read_source(spark, tables_dir, "benchmark"),
                          run_folder(spark, "benchmark-index"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "n_near")
