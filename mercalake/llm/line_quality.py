"""Quality rules for documents, led by the lines that many documents of a host share.

Menus, notices and other boilerplate repeat across the documents of a host. Every normalised
line is hashed; Spark counts the distinct documents of the host that hold it and removes the
lines above the limits. A document is rejected if little is left of it, if it has hardly any
words, or if it mostly repeats itself. Of documents that are nearly the same, one always stays.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from mercalake.llm.rows import map_rows
from mercalake.sources.tables import read_source

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# A line goes if more documents of its host than this hold it, however large the host is.
MAX_DOCUMENTS = 10
# Shorter lines also recur by chance, the more often the larger the host: they go only if more than
# this share of the host holds them too.
MIN_LINE_CHARS = 20
MAX_HOST_SHARE = 0.1
# A document goes if a smaller share of its words is left.
MIN_LEFT_SHARE = 0.3


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside any run of ``window`` (a power of two) words that occurs twice or more.

    Runs get numbers such that equal runs have equal ones: those of 2k words from the pair of
    numbers of their halves.
    """
    n = len(words)
    if n <= window:
        return 0
    numbers: dict[bytes, int] = {}
    run = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), "i8", n)
    if len(numbers) == n:
        return 0
    width = 1
    while width < window:
        _, run, counts = np.unique(run[:-width] * n + run[width:], return_inverse=True, return_counts=True)
        if counts.max() == 1:
            return 0
        width *= 2
    again = np.flatnonzero(counts[run] > 1)
    edges = np.zeros(n + 1, "i8")
    np.add.at(edges, again, 1)
    np.add.at(edges, again + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def normalised(line: str) -> str:
    """A line in lower case with single spaces."""
    return " ".join(line.lower().split())


def line_key(line: str) -> int | None:
    """Hash of a normalised line as a signed long; None for a blank line."""
    if not line:
        return None
    number = xxhash.xxh64_intdigest(line)
    return number - (1 << 64) if number >> 63 else number


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def describe(text: str | None) -> tuple:
    """The counts of ``COUNTS``, then hash, words and normalised length of each distinct line."""
    if not text:
        return 0, 0, 0, 0, 0, [], [], []
    seen, repeats, lines, chars = set(), 0, {}, {}
    for line in text.split("\n"):
        if not line.strip(SPACE):
            continue
        repeats += line in seen
        seen.add(line)
        plain = normalised(line)
        key = line_key(plain)
        if key is not None:
            lines[key] = lines.get(key, 0) + len(line.encode().split())
            chars[key] = len(plain)
    words = text.encode().split()
    return (len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)), repeats,
            repeated_words(words), list(lines), list(lines.values()), list(chars.values()))


def judge_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
                    max_documents: int = MAX_DOCUMENTS, min_line_chars: int = MIN_LINE_CHARS,
                    max_host_share: float = MAX_HOST_SHARE, min_left_share: float = MIN_LEFT_SHARE) -> DataFrame:
    """Counts and verdict for each row of ``documents``.

    Returns ``key``, ``host``, ``text_hash``, the counts, ``removed_lines`` (hashes of the lines to
    remove), ``n_removed_words``, ``base_failed`` and ``kept``. Copies of a text within a host
    count as one document, so copying a page does not turn it into boilerplate; of near copies that lose
    the same lines, one text is kept whole. NULL and empty
    texts have no words and fail. Documents without a host form one host. Rows that share a key
    are judged by their own texts. An empty table gives an empty result.
    """
    fields = [documents.schema[key], StructField("host", StringType()), StructField("text_hash", LongType())]
    schema = StructType([*(StructField(f.name if i else "key", f.dataType) for i, f in enumerate(fields)),
                         *(StructField(c, LongType()) for c in COUNTS),
                         *(StructField(c, ArrayType(LongType())) for c in ("lines", "line_words", "line_chars"))])
    rows = documents.select(text, F.col(key).alias("key"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                            F.xxhash64(text).alias("text_hash"))
    described = map_rows(rows, lambda: lambda value, *names: (*names, *describe(value)), schema).checkpoint()

    distinct = described.dropDuplicates(["host", "text_hash"])
    hosts = distinct.groupBy("host").agg(F.count("*").alias("n_host"))
    common = (distinct.select("host", F.inline(F.arrays_zip("lines", "line_chars"))).groupBy("host", F.col("lines").alias("line"))
              .agg(F.count("*").alias("n_with_line"), F.max("line_chars").alias("chars")).where(F.col("n_with_line") > max_documents)
              .join(hosts, "host").where((F.col("chars") >= min_line_chars) | (F.col("n_with_line") > max_host_share * F.col("n_host")))
              .select("host", "line", "n_with_line")).checkpoint()
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    enough_left = F.col("n_words") - F.col("n_removed_words") >= min_left_share * F.col("n_words")
    removed = (distinct.select("host", "text_hash", "n_words", base_failed.alias("base_failed"), F.explode(F.arrays_zip("lines", "line_words")).alias("l"))
               .select("host", "text_hash", "n_words", "base_failed", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words"))
               .join(common, ["host", "line"]).groupBy("host", "text_hash", "n_words", "base_failed")
               .agg(F.collect_list("line").alias("removed_lines"), F.sum("words").alias("n_removed_words"))).checkpoint()
    # Near copies make each other's lines look like boilerplate. A line is theirs if most texts that hold it have
    # little else; of the texts that share such lines, one stays whole.
    depleted = removed.where(~F.col("base_failed") & ~enough_left).select("host", "text_hash", F.explode("removed_lines").alias("line"))
    copied = (depleted.groupBy("host", "line").agg(F.count("*").alias("n_depleted")).join(common, ["host", "line"])
              .where(2 * F.col("n_depleted") > F.col("n_with_line")).select("host", "line"))
    spared = (depleted.join(copied, ["host", "line"]).groupBy("host", "text_hash").agg(F.min("line").alias("line"))
              .groupBy("host", "line").agg(F.min("text_hash").alias("text_hash")).select("host", "text_hash"))
    removed = removed.join(spared, ["host", "text_hash"], "left_anti").drop("n_words", "base_failed")
    return (described.join(removed, ["host", "text_hash"], "left")
            .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0)))
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & enough_left)
            .select(F.col("key").alias(key), "host", "text_hash", *COUNTS, "removed_lines", "n_removed_words",
                    "base_failed", "kept"))


def without_lines(text: str | None, removed: list[int] | None) -> str | None:
    """A text less the lines with these hashes."""
    if not text or not removed:
        return text
    gone = set(removed)
    return "\n".join(line for line in text.split("\n") if line_key(normalised(line)) not in gone)


def clean_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """The documents that ``judge_documents`` keeps, without the lines it removes.

    All columns are returned; those called ``key`` and the like may exist beside them. Repeated
    rows stay repeated.
    """
    verdicts = (judge_documents(documents, key, text, host).where("kept").select("host", "text_hash", "removed_lines")
                .dropDuplicates(["host", "text_hash"]).toDF("_host", "_text_hash", "_removed"))
    kept = documents.join(verdicts, (F.coalesce(documents[host].cast("string"), F.lit("")) == F.col("_host"))
                          & (F.xxhash64(documents[text]) == F.col("_text_hash")))
    names = documents.columns
    at = names.index(text)
    return map_rows(kept.select(verdicts["_removed"], *(documents[c] for c in names)),
                    lambda: lambda removed, *values: (*values[:at], without_lines(values[at], removed), *values[at + 1:]),
                    documents.schema)


def line_quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = judge_documents(read_source(spark, tables_dir, "documents"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "n_removed_words")
