"""Near copies of documents: SimHash fingerprints that differ in a few bits.

Two fingerprints within three bits have a value between them that is at most one bit from one
and two from the other. To meet with one flipped bit on each side, the odd bit is taken out
first: the 64 bits form three blocks, and each block in turn is left out. Whatever the three
bits are, leaving out a block that holds one of them leaves at most two, so the fingerprints
share a variant with at most one bit flipped. Every different fingerprint emits its 131 variants;
the shuffle brings equal variants together, and the full distance is checked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mercalake.llm.components import connected_components
from mercalake.llm.rows import flat_map_rows, map_batches, map_rows
from mercalake.sources.tables import read_source

SHINGLE_WORDS, MAX_BITS, HASH_SEED = 3, 3, 42
# Documents are hashed this many shingles at a time.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed long; 0 for a text without words.

    Letters A to Z count as lower case. A text of fewer words is one shingle.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1)
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = np.concatenate(([0], ends[:-1]))[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(64, "i8")
    for at in range(0, n, SHINGLES_AT_ONCE):
        spans = zip(starts[at:at + SHINGLES_AT_ONCE], ends[at:at + SHINGLES_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], HASH_SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def flips(blocks: int = 3) -> list[tuple[int, np.ndarray]]:
    """For each block: the bits outside it, and what to flip there (nothing, or one bit)."""
    bits = np.left_shift(np.uint64(1), np.arange(64, dtype="u8"))
    out = []
    for block in np.array_split(bits, blocks):
        outside = np.setdiff1d(bits, block)
        out.append((np.bitwise_or.reduce(outside), np.concatenate((np.zeros(1, "u8"), outside))))
    return out


def _variants(batches):
    masks = flips()
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            own = batch.column(0).slice(start, 4096).to_numpy().view("u8")
            for block, (mask, changes) in enumerate(masks):
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(own.size * changes.size, block, "i4")),
                    pa.array(((own & mask)[:, None] ^ changes).ravel().view("i8")),
                    pa.array(np.repeat(own, changes.size).view("i8"))], names=["block", "variant", "fingerprint"])


def links(fingerprints: np.ndarray, max_bits: int = MAX_BITS):
    """Pairs within ``max_bits`` that connect all fingerprints that such pairs can connect.

    A fingerprint leaves the pool when it is first reached, so a group of g gives under g pairs.
    """
    pool = fingerprints
    while pool.size:
        reached, pool = [pool[0]], pool[1:]
        while reached and pool.size:
            one = reached.pop()
            near = np.bitwise_count(pool ^ one) <= max_bits
            for other in pool[near]:
                reached.append(other)
                yield one, other
            pool = pool[~near]


def _group_links(members: list[int]):
    found = np.array(members, "i8")
    for one, other in links(found.view("u8")):
        yield int(one.view("i8")), int(other.view("i8"))


def near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text",
                shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Groups of near copies: ``key``, ``text_hash``, ``fingerprint`` (long), ``group`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most three bits; groups are what
    such links connect. ``component_id`` is the smallest key of the group (NULL if none has one),
    ``group`` its smallest fingerprint. NULL, empty and blank texts have fingerprint zero and are
    linked like any other. Repeated rows and rows that share a key are documents of their own.
    An empty table gives an empty result.
    """
    schema = StructType([StructField("key", documents.schema[key].dataType), StructField("text_hash", LongType()),
                         StructField("fingerprint", LongType())])
    prints = map_rows(documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), text),
                      lambda: lambda name, text_hash, value: (name, text_hash, fingerprint(value, shingle_words)), schema).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("key").alias("first")).checkpoint()

    # Fingerprints are small, so few tasks could hold them; their variants need all tasks.
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = (map_batches(distinct.select("fingerprint").repartition(tasks), _variants, "block int, variant long, fingerprint long")
                .groupBy("block", "variant").agg(F.collect_list("fingerprint").alias("members"))
                .where(F.size("members") > 1).select("members"))
    edge = StructType([StructField("a", LongType()), StructField("b", LongType())])
    roots = connected_components(flat_map_rows(together, lambda: _group_links, edge))

    grouped = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "group").select("fingerprint", "group", "component_id")
    return prints.join(named, "fingerprint").select(F.col("key").alias(key), "text_hash", "fingerprint", "group", "component_id")


def one_of_each_group(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row of each group of near copies: the one with the smallest key.

    A NULL key comes last; among rows with the same key, the text's hash decides. Of equal rows
    one stays. All columns are returned.
    """
    # Two hashes of key and text name a row across the join.
    names = lambda k, t: (F.xxhash64(k, t).alias("_one"), F.xxhash64(t, k, F.lit(1)).alias("_two"))
    first = F.min(F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("k"), F.col("text_hash").alias("t")))
    chosen = (near_copies(documents, key, text).groupBy("group").agg(first.alias("first"))
              .select(*names(F.col("first.k"), F.col("first.t"))))
    rows = documents.select(F.struct("*").alias("row"), *names(F.col(key), F.xxhash64(text)))
    return rows.join(chosen, ["_one", "_two"], "left_semi").dropDuplicates(["_one", "_two"]).select("row.*")


def simhash_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return near_copies(read_source(spark, tables_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
