"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Vectors are stored in blocks by column, one column for each dimension. For an anchor, a block is read
column after column, from the anchor's largest component to its smallest (a vertical scan). What the unread columns
can still add lies between two bounds, given by the smallest and largest value of each. Rows whose bounds rule
them out leave the candidates early, and only the few that remain are scored in full. A first pass finds each
anchor's best rows of its own label; their scores set the windows in which the second pass looks for negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercalake.llm.rows import map_batches

BLOCK_ROWS = 16_384
ANCHORS_TOGETHER = 256
# Candidates are thinned out after so many columns.
COLUMNS_READ = 8

N_POSITIVES = 5
N_NEGATIVES = 10
# Negatives score between these percentages of the positive.
MIN_PERCENT, MAX_PERCENT = 30, 90


def packed(rows: DataFrame, size: int, name: str) -> DataFrame:
    """``rows`` with up to ``size`` of them in one, as Arrow data in the column ``name``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            while batch.num_rows:
                room = size - sum(b.num_rows for b in held)
                held.append(batch.slice(0, room))
                batch = batch.slice(room)
                if len(held[-1]) == room:
                    yield as_row(held)
                    held = []
        if held:
            yield as_row(held)

    def as_row(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table, sink = pa.Table.from_batches(held).combine_chunks(), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(table)
        return pa.record_batch([pa.array([sink.getvalue().to_pybytes()])], names=[name])

    return map_batches(rows, pack, f"{name} binary")


def unpacked(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all().combine_chunks()


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as the columns of a matrix, a row for each dimension; short vectors end in zeros."""
    lists = vectors.combine_chunks()
    lengths, values = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
    out = np.zeros((max(lengths, default=0), len(lists)), "i8")
    row = np.repeat(np.arange(len(lists)), lengths)
    out[np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths), row] = values
    return out


def vertical_scan(columns: np.ndarray, anchor: np.ndarray, candidates: np.ndarray,
                  keep: Callable[[np.ndarray, int, int], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The candidates that ``keep`` never drops, with their inner products with ``anchor``.

    ``keep`` gets the sums so far and the least and most that unread columns can add, and says which
    rows may still count.
    """
    dims = min(len(columns), len(anchor))
    order = np.argsort(-np.abs(anchor[:dims]), kind="stable")
    order = order[anchor[order] != 0]
    ends = np.stack([columns[order].min(1), columns[order].max(1)]) * anchor[order] if len(order) else np.zeros((2, 0), "i8")
    # What is left to add after each number of columns read.
    least, most = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (ends.min(0), ends.max(0)))
    sums = np.zeros(len(candidates), "i8")
    for read in range(0, len(order), COLUMNS_READ):
        for d in order[read:read + COLUMNS_READ]:
            sums += anchor[d] * columns[d][candidates]
        now = min(read + COLUMNS_READ, len(order))
        kept = keep(sums, least[now], most[now])
        candidates, sums = candidates[kept], sums[kept]
    return candidates, sums


def best(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, smaller ids first among equal ones."""
    return np.lexsort((ids, -scores))[:n]


def reaching(sums: np.ndarray, least: int, most: int, n: int) -> np.ndarray:
    """Rows that may still be among the ``n`` highest."""
    if len(sums) <= n:
        return np.ones(len(sums), bool)
    return sums + most >= np.partition(sums, -n)[-n] + least


def window(positive_score: int) -> tuple[int, int]:
    """The lowest and highest score of a negative beside a positive of this score."""
    return -(-MIN_PERCENT * positive_score // 100), MAX_PERCENT * positive_score // 100


def within_windows(windows: list[tuple[int, int]], n: int) -> Callable[[np.ndarray, int, int], np.ndarray]:
    """Rows that may still be among the ``n`` highest of one of the windows."""
    def keep(sums: np.ndarray, least: int, most: int) -> np.ndarray:
        kept = np.zeros(len(sums), bool)
        for low, high in windows:
            may = (sums + most >= low) & (sums + least <= high)
            certain = sums[(sums + least >= low) & (sums + most <= high)]
            if len(certain) >= n:
                may &= sums + most >= np.partition(certain, -n)[-n] + least
            kept |= may
        return kept
    return keep


def scan_blocks(blocks: DataFrame, anchors: DataFrame, lanes: int, find: Callable, schema: str) -> DataFrame:
    """``find(ids, labels, columns, anchor row)`` for every anchor and every block.

    Blocks are dealt to lanes, and every lane gets all anchors, in groups: each stored vector moves once and each
    anchor once for each lane.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, rows = None, None
        for batch in batches:
            for block, group in zip(*(c.to_pylist() for c in batch.columns)):
                if block != last:
                    table = unpacked(block)
                    last, rows = block, (table["id"].to_numpy(), table["label"].to_numpy(), matrix(table["vector"]))
                found = [row for anchor in unpacked(group).to_pylist() for row in find(*rows, anchor)]
                if found:
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], names=names)

    dealt = blocks.withColumn("lane", F.pmod(F.xxhash64("block"), F.lit(lanes)).cast("int"))
    copied = packed(anchors, ANCHORS_TOGETHER, "anchors").withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    return map_batches(dealt.join(copied, "lane").select("block", "anchors"), run, schema)


def first_rows(found: DataFrame, groups: list[str], score: str, key: str, n: int) -> DataFrame:
    """The ``n`` rows of each group with the highest score, with their ``rank``; of equal scores the smaller ``key`` first."""
    order = Window.partitionBy(*groups).orderBy(F.desc(score), F.asc(key))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   lanes: int | None = None) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    Components are floored to 1/256 and scores are exact inner products of these integers, which must fit 64
    bits. An anchor's positives are its ``N_POSITIVES`` best other rows of the same label; for each,
    the ``N_NEGATIVES`` best rows of other labels that score ``MIN_PERCENT`` to ``MAX_PERCENT`` of it are returned:
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows without key, label or vector, or with a component that is NULL or not finite, take no part. Rows that repeat a key
    count once. A short vector counts as ending in zeros. Anchors without positives or negatives have no rows.
    ``lanes`` is the number of parts that are scanned side by side, by default the session's shuffle partitions.
    """
    lanes = lanes or int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * 256).cast("long"))
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
            .select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("is_anchor"))
            .groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("r")).select("id", "r.*").checkpoint())
    blocks = packed(rows.drop("is_anchor"), BLOCK_ROWS, "block").checkpoint()
    anchors = rows.where("is_anchor").drop("is_anchor")

    def positives_in(ids, labels, columns, anchor):
        same = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))
        at, scores = vertical_scan(columns, np.array(anchor["vector"], "i8"), same, lambda *bounds: reaching(*bounds, N_POSITIVES))
        return [(anchor["id"], int(ids[at[i]]), int(scores[i])) for i in best(ids[at], scores, N_POSITIVES)]

    positives = first_rows(scan_blocks(blocks, anchors, lanes, positives_in, "id long, positive_id long, positive_score long"),
                           ["id"], "positive_score", "positive_id", N_POSITIVES)
    wanted = positives.groupBy("id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    def negatives_in(ids, labels, columns, anchor):
        windows = [window(p["positive_score"]) for p in anchor["positives"]]
        at, scores = vertical_scan(columns, np.array(anchor["vector"], "i8"), np.flatnonzero(labels != anchor["label"]), within_windows(windows, N_NEGATIVES))
        for positive, (low, high) in zip(anchor["positives"], windows):
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            for i in inside[best(ids[at[inside]], scores[inside], N_NEGATIVES)]:
                yield anchor["id"], positive["positive_id"], int(ids[at[i]]), positive["positive_score"], int(scores[i])

    found = scan_blocks(blocks, anchors.join(wanted, "id"), lanes, negatives_in,
                        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return first_rows(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", N_NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
