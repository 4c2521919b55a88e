"""Packing documents into training sequences of a fixed number of tokens.

Minimum bin slack over lengths: for each sequence, a bitset of reachable sums finds the fullest
combination of the lengths that are left around the longest of them. The combination is used as
often as the counts allow, so the work depends on the number of different lengths (at most the
sequence size), not on the number of documents. Spark then looks up each piece's place by its
length and its rank among the pieces of that length.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from mercalake.llm.encoding import shared_encoder, tokenizer_definition
from mercalake.llm.rows import flat_map_rows, map_batches
from mercalake.sources.tables import read_source


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """Copies of each length whose sum comes closest to ``room`` without exceeding it.

    ``counts`` holds the copies that are left, longest length first. Bit s of ``sums`` says that
    the lengths seen so far can add up to s.
    """
    sums, limit, steps = 1, (1 << (room + 1)) - 1, []
    for length, left in counts.items():
        left, group = min(left, room // length), 1
        while left > 0 and not sums >> room & 1:
            group = min(group, left)
            steps.append((length, group, sums))
            sums |= sums << length * group & limit
            left, group = left - group, group * 2
        if sums >> room & 1:
            break
    total, taken = sums.bit_length() - 1, {}
    for length, group, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + group
            total -= length * group
    return taken


def pack_lengths(counts: dict[int, int], size: int) -> list[tuple[int, dict[int, int]]]:
    """How to fill sequences of ``size``: (number of sequences, copies of each length in one)."""
    left = {length: n for length, n in sorted(counts.items(), reverse=True) if n}
    plan = []
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        taken = fullest(left, size - longest)
        left[longest] += 1
        taken[longest] = taken.get(longest, 0) + 1
        times = min(left[length] // copies for length, copies in taken.items())
        plan.append((times, taken))
        for length, copies in taken.items():
            left[length] -= times * copies
            if not left[length]:
                del left[length]
    return plan


class Places:
    """Sequence and offset of the piece with a given length and rank, by a packing plan."""

    RANKS = 1 << 48

    def __init__(self, plan: list[tuple[int, dict[int, int]]]):
        slots, used, sequence = [], {}, 0
        for times, taken in plan:
            offset = 0
            for length, copies in taken.items():
                first = used.get(length, 0)
                slots.append((length * self.RANKS + first, copies, sequence, offset))
                used[length] = first + times * copies
                offset += length * copies
            sequence += times
        self.first, self.copies, self.sequence, self.offset = np.array(sorted(slots), "i8").reshape(-1, 4).T

    def __call__(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = length * self.RANKS + rank
        slot = np.searchsorted(self.first, key, side="right") - 1
        turn, place = np.divmod(key - self.first[slot], self.copies[slot])
        return self.sequence[slot] + turn, self.offset[slot] + place * length


PIECE = StructType([StructField("piece", IntegerType()), StructField("start", LongType()),
                    StructField("length", LongType()), StructField("ids_crc32", LongType())])


def token_pieces(documents: DataFrame, size: int = 4096, key: str = "doc_id", text: str = "text",
                 tokenizer: str | None = None, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Documents as pieces of at most ``size`` tokens; only longer documents are cut."""
    shipped = documents.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))
    end = struct.pack("<I", end_id)
    extra = [StructField("ids", BinaryType())] if with_ids else []

    def cutter():
        encoder = shared_encoder(shipped.value)

        def pieces(key_value, value):
            ids = encoder.encode(value) + end
            for n, at in enumerate(range(0, len(ids), 4 * size)):
                part = ids[at:at + 4 * size]
                yield (key_value, n, n * size, len(part) // 4, zlib.crc32(part), *([part] if with_ids else []))
        return pieces

    schema = StructType([StructField(key, documents.schema[key].dataType), *PIECE, *extra])
    return flat_map_rows(documents.select(key, text), cutter, schema)


def pack_documents(documents: DataFrame, size: int = 4096, key: str = "doc_id", text: str = "text",
                   tokenizer: str | None = None, end_id: int = 1, with_ids: bool = False,
                   chunks: int = 1024) -> DataFrame:
    """Pack every document into sequences of at most ``size`` tokens.

    Returns a row for each piece: the document's ``key``, ``piece`` (from 0), ``start`` in the
    document, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence; with
    ``with_ids`` also the ids (little-endian unsigned 32-bit integers). A NULL or empty text is
    the end id alone. Rows that share a key, or have none, are separate documents. Other columns
    are not read. An empty table gives an empty result.

    Pieces of one length are ranked in ``chunks`` groups, so a length that most pieces have is
    spread over many tasks.
    """
    pieces = token_pieces(documents, size, key, text, tokenizer, end_id, with_ids).checkpoint()
    columns = pieces.columns
    pieces = pieces.withColumn("_chunk", F.pmod(F.xxhash64(key, "piece", "ids_crc32"), F.lit(chunks)))
    counts = pieces.groupBy("length", "_chunk").agg(F.count("*").alias("_n"))
    before = counts.select("length", "_chunk", F.coalesce(F.sum("_n").over(
        Window.partitionBy("length").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_before"))
    # At most ``size`` lengths reach the driver, and the plan has at most as many entries.
    plan = pack_lengths({r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}, size)
    places = pieces.sparkSession.sparkContext.broadcast(Places(plan))
    order = Window.partitionBy("length", "_chunk").orderBy(key, "piece", "start", "ids_crc32")
    ranked = (pieces.withColumn("_rank", F.row_number().over(order) - 1).join(before, ["length", "_chunk"])
              .select(*columns, (F.col("_before") + F.col("_rank")).alias("_rank")))

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            sequence, offset = places.value(length, rank)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                names=[*columns, "sequence_id", "offset"])

    schema = StructType([*pieces.select(*columns).schema, StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])
    return map_batches(ranked, place, schema)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The sequences themselves, from ``pack_documents(..., with_ids=True)``: ``sequence_id``, ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"])).alias("ids"))


def packing_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 4,096 tokens."""
    return pack_documents(read_source(spark, tables_dir, "documents"))
