"""A positional index of chosen words over documents, in DataFrame operations only.

Texts are split into words, and a word is kept only if it is one of the terms asked for. A
posting holds the document and the word's position. A phrase is looked up by two of its words: their
posting lists are intersected after the second has been moved by the distance between the two.
Postings of the first word also carry the words around it, so that the whole phrase can then be
compared without fetching the document again.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Words are runs of ASCII letters and digits and of any characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Tables of up to this many bytes, written as JSON, are sent to every executor; larger ones are
# joined by shuffle.
MAX_BROADCAST_BYTES = 64 << 20


def lower_ascii(text: Column) -> Column:
    """A to Z in lower case, all other characters as they are."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column) -> Column:
    """The words of a text in order and in lower case, with an empty string ahead of them if the text
    starts between words, and one behind if it ends there."""
    return F.split(lower_ascii(text), BETWEEN_WORDS)


def words_ahead(words: Column) -> Column:
    """1 if the split text has an empty string ahead of its words, else 0."""
    return (F.get(words, F.lit(0)) == "").cast("int")


def count_words(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    words = split_words(text)
    behind = ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int")
    return F.coalesce(F.size(words) - words_ahead(words) - behind, F.lit(0)).cast("long")


def is_small(table: DataFrame) -> bool:
    """Whether a stored table may be sent to every executor."""
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size or 0) <= MAX_BROADCAST_BYTES


def sent_if_small(table: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast if it is small enough."""
    return F.broadcast(table) if is_small(table) else table


def count_terms(documents: DataFrame, terms: DataFrame, text: str = "text") -> DataFrame:
    """``term`` and ``n``, its occurrences in all documents, for the stored ``terms``; 0 if there are none."""
    words = documents.select(F.explode(split_words(F.col(text))).alias("term"))
    counts = words.join(sent_if_small(terms), "term").groupBy("term").agg(F.count("*").alias("n"))
    return terms.join(counts, "term", "left").select("term", F.coalesce("n", F.lit(0)).alias("n"))


def postings(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Every occurrence of the stored ``terms`` (``term``, ``before``, ``after``) in ``documents`` (``doc``, ``text``).

    Returns ``doc``, ``term``, its ``position`` (from 0), ``around`` (the words from ``before`` places ahead of it
    to ``after`` places behind, as far as the document has them) and ``ahead``, how many of them come
    first. The last two are NULL for terms without ``before``.
    """
    words = documents.select("doc", split_words(F.col("text")).alias("words"))
    words = words.withColumn("first", words_ahead(F.col("words")))
    found = words.select("doc", "words", "first", F.posexplode("words").alias("at", "term"))
    at, before = F.col("at"), F.col("before")
    if is_small(terms):
        found = found.join(F.broadcast(terms), "term")
    else:
        # A word takes only its surroundings through the shuffle, never the whole document.
        most = terms.agg(F.max("before"), F.max("after")).first()
        start = F.greatest(at - most[0], F.col("first"))
        found = found.select("doc", "term", "first", "at", F.slice("words", start + 1, sum(most) + 1).alias("words"),
                             start.alias("start")).join(terms, "term")
    position = at - F.col("first")
    ahead = F.when(before.isNotNull(), F.least(before, position))
    index = at - (F.col("start") if "start" in found.columns else 0)
    around = F.slice("words", index - ahead + 1, ahead + F.col("after") + 1)
    return found.select("doc", "term", position.alias("position"), ahead.alias("ahead"), around.alias("around"))


def intersect(index: DataFrame, pairs: DataFrame, reach: int = 0) -> DataFrame:
    """Postings of the first word of each pair near which the second stands.

    ``pairs`` has a number ``pair``, the words ``term`` and ``term2``, and ``gap``, how many places the second
    comes behind the first. Its list is moved back by that many places; then both are merged in order of
    position. Returned are ``doc``, ``pair``, ``position``, ``ahead`` and ``around`` of the first word where the second is at
    most ``reach`` places from where it belongs, and ``meets``: whether it stands right there.
    """
    second = pairs.select("pair", "gap", F.col("term2").alias("term"))
    own = index.join(sent_if_small(pairs.select("pair", "term")), "term").select("doc", "pair", "position", "ahead", "around")
    moved = index.join(sent_if_small(second), "term").select("doc", "pair", (F.col("position") - F.col("gap")).alias("position"))
    merged = Window.partitionBy("doc", "pair").orderBy("position")
    has_second = lambda places: F.max(F.col("ahead").isNull()).over(merged.rangeBetween(-places, places))
    return (own.unionByName(moved, allowMissingColumns=True).withColumn("meets", has_second(0))
            .withColumn("near", has_second(reach)).where("ahead IS NOT NULL AND near").drop("near"))
