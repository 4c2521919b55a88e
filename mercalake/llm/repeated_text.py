"""Removal of long strings that occur earlier in a corpus, exact to the byte.

The method is bucket-pointer refinement over a sparse suffix array. Positions first fall into
buckets by the q-gram that starts there; a bucket is then refined by the bucket of the position a
little further on, and the refined buckets are used again for the next, longer step, until
positions share a bucket only if the following 100 bytes are equal.

Sorting every position of a corpus would take many times its size. So each 100-byte window is
represented by the smallest 32-byte bucket inside it. Equal windows have the same one at the same
place, and about 35 neighbouring windows share it. Such a run of windows is one row: Spark sorts
the runs by bucket, then by the refined bucket of their whole text, then by place. A run whose text
came earlier is removed whole. Runs that differ although they share a bucket, as at the edges of a
repeated passage, are compared window by window, and only on the side where they also agree on the 34
bytes ahead of the common 32, or on the 34 behind: a common window of 100 bytes holds one or the other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from mercalake.llm.rows import map_batches, map_rows
from mercalake.sources.tables import read_source

WINDOW_BYTES = 100
ANCHOR_BYTES = 32
ANCHORS = WINDOW_BYTES - ANCHOR_BYTES + 1
SIDE_BYTES = (WINDOW_BYTES - ANCHOR_BYTES) // 2
# Texts are taken in slices of about this many bytes; neighbouring slices share a window less a byte.
SLICE_BYTES = 1 << 22


def refined(bucket: np.ndarray, ahead: int) -> np.ndarray:
    """Bucket of each position, split by the bucket ``ahead`` bytes later."""
    out = bucket[:-ahead] * np.uint64(0x9E3779B97F4A7C15)
    out += bucket[ahead:]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    return out


def buckets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all positions by the next 32 bytes and by the next 100 (at least 100 are needed)."""
    gram = np.frombuffer(text, "u1").astype("u8")
    for width in (1, 2, 4):
        gram = gram[:-width] | gram[width:] << np.uint64(8 * width)
    by_32 = refined(refined(gram, 8), 16)
    return by_32, refined(refined(by_32, 32), WINDOW_BYTES - 64)


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the first smallest value in each run of ``width`` values."""
    low, at, have = values, np.arange(values.size), 1
    while have < width:
        step = min(have, width - have)
        later = low[step:] < low[:-step]
        low = np.where(later, low[step:], low[:-step])
        at = np.where(later, at[step:], at[:-step])
        have += step
    return at


def slices(text: bytes):
    """Offset and bytes of overlapping slices that hold every window once."""
    for at in range(0, max(0, len(text) - WINDOW_BYTES + 1), SLICE_BYTES):
        yield at, text[at:at + SLICE_BYTES + WINDOW_BYTES - 1]


def side_buckets(by_32: np.ndarray, anchor: np.ndarray, content: np.ndarray) -> list[np.ndarray]:
    """Buckets of the anchors with the bytes ahead and with those behind them, in 12 bits.

    Where the text has too few bytes on a side, no common window lies there; the bucket is then
    taken from the run's own text.
    """
    out = []
    for first, second in ((anchor - SIDE_BYTES, anchor), (anchor, anchor + SIDE_BYTES)):
        inside = (first >= 0) & (second < by_32.size)
        pairs = np.stack((by_32[np.where(inside, first, 0)], by_32[np.where(inside, second, 0)]), axis=1).ravel()
        out.append(np.where(inside, refined(pairs, 1)[::2], content) & np.uint64(0xFFF))
    return out


def window_runs(text: bytes) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with the same smallest bucket: that bucket, the refined bucket of
    the run's text, its first window and number of windows, and the buckets of both sides."""
    out = []
    for at, part in slices(text):
        by_32, by_100 = buckets(part)
        smallest = smallest_within(by_32, ANCHORS)
        first = np.concatenate(([0], np.flatnonzero(np.diff(smallest)) + 1))
        count = np.diff(np.append(first, smallest.size))
        # A run is under 200 bytes long, so its first and last windows cover it.
        ends = np.stack((by_100[first], by_100[first + count - 1] + count.astype("u8")), axis=1).ravel()
        content, anchor = refined(ends, 1)[::2], smallest[first]
        out.append((by_32[anchor], content, first + at, count, *side_buckets(by_32, anchor, content)))
    return tuple(map(np.concatenate, zip(*out))) if out else tuple(np.zeros(0, t) for t in ("u8", "u8", "i8", "i8", "u8", "u8"))


# ``at`` holds a run's first window and, in its last three bytes, the number of windows. ``sides`` holds 40
# bits of the run's bucket, then those of both sides. A run without ``content`` is known to repeat.
WINDOW = "content long, doc long, twin int, at long"
RUN = WINDOW + ", sides long"
COUNT_BITS = 24
SIDE_BITS = 12


def _runs_of(batches):
    """Each different run of a text once, and the stretches of runs that repeat one of them.

    Text that goes round in circles thus gives few rows, however long it is.
    """
    for batch in batches:
        for doc, twin, text in zip(*batch.columns):
            bucket, content, first, count, ahead, behind = window_runs((text.as_py() or "").encode())
            if not first.size:
                continue
            again = np.ones(first.size, bool)
            again[np.unique(bucket * np.uint64(0x9E3779B97F4A7C15) + content, return_index=True)[1]] = False
            # Stretches end where slices do, so that their number of windows fits into its bits.
            part = np.where(again, first // SLICE_BYTES + 1, 0)
            cuts = np.flatnonzero(np.diff(part, prepend=0, append=0))
            edges = np.stack((cuts[:-1], cuts[1:]), axis=1)[part[cuts[:-1]] > 0]
            start, end = first[edges[:, 0]], (first + count)[edges[:, 1] - 1]
            packed = bucket >> np.uint64(2 * SIDE_BITS) << np.uint64(2 * SIDE_BITS) | ahead << np.uint64(SIDE_BITS) | behind
            # Stretches take no part in the comparison; their text's hash spreads them over the tasks.
            known = np.concatenate((np.zeros(first.size - again.sum(), bool), np.ones(start.size, bool)))
            join = lambda own, stretch: np.concatenate((own[~again], stretch))
            yield _table(pa.array(join(content, content[edges[:, 0]]).view("i8"), mask=known), doc, twin,
                         join(first << COUNT_BITS | count, start << COUNT_BITS | end - start),
                         join(packed, content[edges[:, 0]] + start.astype("u8")).view("i8"))


def _table(content, doc, twin, at, *sides):
    same = lambda value: pa.repeat(value, at.size)
    columns = [content, same(doc), same(twin), pa.array(at), *map(pa.array, sides)]
    return pa.RecordBatch.from_arrays(columns, names=["content", "doc", "twin", "at", "sides"][:len(columns)])


def _windows_of(batches):
    """The single windows of the runs listed with each text, on the sides where others agree."""
    for batch in batches:
        for doc, twin, text, runs in zip(*batch.columns):
            text = text.as_py().encode()
            for run in runs.as_py():
                first, count = run["at"] >> COUNT_BITS, run["at"] & (1 << COUNT_BITS) - 1
                by_32, by_100 = buckets(text[first:first + count + WINDOW_BYTES - 1])
                # A window that starts 34 bytes ahead of the anchor holds both sides.
                both = smallest_within(by_32, ANCHORS)[0] - SIDE_BYTES
                at = np.arange(count)
                shared = ((at > both) | run["ahead"]) & ((at < both) | run["behind"])
                if shared.any():
                    yield _table(pa.array(by_100[shared].view("i8")), doc, twin, (first + at[shared]) << COUNT_BITS | 1)


def covered(length: int, runs: list[int]) -> np.ndarray:
    """Start and end of the maximal stretches that runs of windows cover in a text of ``length`` bytes."""
    at = np.array(runs, "i8")
    edges = np.zeros(length + 1, "i4")
    first = at >> COUNT_BITS
    np.add.at(edges, first, 1)
    np.add.at(edges, first + (at & (1 << COUNT_BITS) - 1) + WINDOW_BYTES - 1, -1)
    inside = np.concatenate(([False], np.cumsum(edges)[:-1] > 0, [False]))
    return np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)


def _same_text() -> Column:
    """Whether two tables' rows name the same text; keys may be missing."""
    return F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("twin") == F.col("_twin"))


def repeated_runs(named: DataFrame) -> DataFrame:
    """Runs of windows (``doc``, ``twin``, ``runs``) that occur earlier, for texts named by ``doc`` and ``twin``."""
    place = ("doc", "twin", "at")
    earlier = lambda *equal: F.row_number().over(Window.partitionBy(*equal).orderBy(*place)) - 1
    several = lambda *columns: (lambda w: F.min("content").over(w) != F.max("content").over(w))(Window.partitionBy("bucket", *columns))
    side = lambda shift: F.shiftright("sides", shift).bitwiseAND((1 << SIDE_BITS) - 1)
    # Only the packed column is shuffled; its first part decides where a row goes.
    bucket = F.shiftright("sides", 2 * SIDE_BITS)
    runs = map_batches(named, _runs_of, RUN).repartition(bucket).withColumn("bucket", bucket)
    sorted_runs = (runs.withColumn("earlier", F.when(F.col("content").isNull(), 1).otherwise(earlier("bucket", "content")))
                   .withColumn("mixed", several()).where("earlier > 0 or mixed")
                   .withColumn("side_ahead", side(SIDE_BITS)).withColumn("side_behind", side(0))
                   .withColumn("ahead", several("side_ahead")).withColumn("behind", several("side_behind"))
                   .where("earlier > 0 or ahead or behind").select(*place, "earlier", "ahead", "behind").checkpoint())
    # The first run of each text may still share single windows with others.
    open_runs = (sorted_runs.where("earlier = 0").groupBy("doc", "twin")
                 .agg(F.collect_list(F.struct("at", "ahead", "behind")).alias("runs"))
                 .withColumnsRenamed({"doc": "_doc", "twin": "_twin"}))
    texts = named.join(open_runs, _same_text()).select("doc", "twin", "text", "runs")
    windows = map_batches(texts, _windows_of, WINDOW).withColumn("earlier", earlier("content")).where("earlier > 0")
    return (sorted_runs.where("earlier > 0").select(*place).union(windows.select(*place))
            .groupBy("doc", "twin").agg(F.collect_list("at").alias("runs")))


def remove_repeated_text(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every byte inside a 100-byte string that also starts earlier.

    Earlier means in a document with a smaller key, or further ahead in the same one; documents
    without a key come first, and different texts under one key are ordered by hash. Strings are
    judged on the input. Returns ``key``, ``n_bytes``, ``kept`` (the remaining bytes), ``n_removed`` and
    ``n_spans``, the number of stretches cut. NULL counts as empty; texts under 100 bytes stay. Equal
    rows are one document and get equal results.
    """
    # Texts are only hashed into the rows' names where a key is repeated.
    repeated = not documents.groupBy(key).count().where("count > 1").isEmpty()
    twin = F.hash(text) if repeated else F.lit(0)
    named = documents.select(F.col(key).cast("long").alias("doc"), twin.alias("twin"), F.col(text).alias("text"))
    once = named.dropDuplicates(["doc", "twin"]) if repeated else named
    runs = repeated_runs(once).withColumnsRenamed({"doc": "_doc", "twin": "_twin"})
    rows = named.join(runs, _same_text(), "left").select("doc", "text", "runs")

    def cut(doc, value, found):
        content = (value or "").encode()
        if not found:
            return doc, len(content), content, 0, 0
        spans = covered(len(content), found)
        edges = [0, *spans.ravel().tolist(), len(content)]
        kept = b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2]))
        return doc, len(content), kept, len(content) - len(kept), len(spans)

    schema = StructType([StructField(key, LongType()), StructField("n_bytes", LongType()), StructField("kept", BinaryType()),
                         StructField("n_removed", LongType()), StructField("n_spans", LongType())])
    return map_rows(rows, lambda: cut, schema)


def repeated_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated strings take out of every document."""
    return remove_repeated_text(read_source(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
