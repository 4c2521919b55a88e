"""Token ids of documents in seekable zstandard files.

A file holds one independent zstandard frame for each document, in ascending key order, then a
skippable frame with the documents' keys, then the seek table of the zstandard seekable format:
compressed size, plain size and checksum of every frame. A reader fetches the two tables from
the end of the file and decompresses only the documents it wants; any zstandard tool can
decompress the whole file.
"""

from __future__ import annotations

import struct
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from mercalake.llm.encoding import shared_encoder, tokenizer_definition
from mercalake.llm.files import create_file, open_file
from mercalake.llm.rows import flat_map_rows, map_batches
from mercalake.session import run_folder
from mercalake.sources.tables import read_source

# Magic numbers of the zstandard formats: a skippable frame, the seek table's frame, its footer.
KEYS_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80

READ_SCHEMA = StructType([StructField("part", LongType()), StructField("key", LongType()),
                          StructField("start", LongType()), StructField("ids", BinaryType())])


class TokenFileWriter:
    """Appends documents in key order; ``close`` adds the two tables."""

    def __init__(self, stream):
        self.stream, self.compressor = stream, zstandard.ZstdCompressor(level=3)
        self.keys, self.missing = array("q"), bytearray()
        self.frames, self.n_tokens = array("I"), 0

    def add(self, key: int | None, ids: bytes) -> None:
        """``ids``: little-endian unsigned 32-bit integers."""
        frame = self.compressor.compress(ids)
        self.stream.write(frame)
        self.frames.extend((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.keys.append(key or 0)
        self.missing.append(key is None)
        self.n_tokens += len(ids) // 4

    def close(self) -> None:
        keys = self.keys.tobytes() + bytes(self.missing)
        table = self.frames.tobytes() + struct.pack("<IBI", len(self.keys), HAS_CHECKSUMS, FOOTER_MAGIC)
        for magic, content in ((KEYS_MAGIC, keys), (TABLE_MAGIC, table)):
            self.stream.write(struct.pack("<II", magic, len(content)) + content)
        self.stream.close()


class TokenFileReader:
    """Reads single documents, or all, from a file that is open for random access."""

    def __init__(self, stream):
        self.stream = stream
        size = stream.size()
        n, flags, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != FOOTER_MAGIC or not flags & HAS_CHECKSUMS:
            raise ValueError("not a seekable token file")
        at = size - 9 - 12 * n
        self.frames = np.frombuffer(self._at(at, 12 * n), "<u4").reshape(n, 3)
        content = self._at(at - 8 - 9 * n, 9 * n)
        missing = content[8 * n:]
        self.keys = [None if m else k for k, m in zip(np.frombuffer(content[:8 * n], "<i8").tolist(), missing)]
        self.n_missing = sum(missing)
        self.starts = np.concatenate(([0], np.cumsum(self.frames[:, 0], dtype="i8")))
        self.decompressor = zstandard.ZstdDecompressor()

    def _at(self, start: int, length: int) -> bytes:
        self.stream.seek(start)
        return self.stream.read(length)

    def ids(self, index: int) -> bytes:
        """Ids of the document at ``index``, checked against the seek table."""
        size, plain, checksum = self.frames[index].tolist()
        ids = self.decompressor.decompress(self._at(int(self.starts[index]), size), max_output_size=plain)
        if len(ids) != plain or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
            raise ValueError(f"damaged frame {index}")
        return ids

    def find(self, key: int) -> Iterator[bytes]:
        """Ids of every document with this key; only their frames are read."""
        index = bisect_left(self.keys, key, lo=self.n_missing)
        while index < len(self.keys) and self.keys[index] == key:
            yield self.ids(index)
            index += 1


def write_token_files(documents: DataFrame, folder: str, key: str = "doc_id", text: str = "text",
                      tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Encode every text, append ``end_id`` to each, and write the ids under ``folder``.

    Returns the manifest: ``part`` (files in ascending key order), ``path``, ``n_documents`` and
    ``n_tokens``. A NULL or empty text is the end id alone. Rows with a NULL key come first;
    rows that share a key are separate documents, in the order of their texts' hashes, so one key
    can fill several files. Other columns are not read. An empty table gives no files.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))
    end = struct.pack("<I", end_id)
    order = [F.col("key").asc_nulls_first(), F.xxhash64("text")]
    ordered = (documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
               .repartitionByRange(*order).sortWithinPartitions(*order))

    def write(batches):
        encoder, writer = shared_encoder(shipped.value), None
        for batch in batches:
            for key_value, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    part = TaskContext.get().partitionId()
                    path, stream = create_file(folder, f"tokens-{part:06d}", ".zst")
                    writer = TokenFileWriter(stream)
                writer.add(key_value, encoder.encode(value.as_py()) + end)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_documents": len(writer.keys),
                                               "n_tokens": writer.n_tokens}])

    manifest = map_batches(ordered, write, "part long, path string, n_documents long, n_tokens long")
    # The manifest is kept, so that a lost executor never leads to a second set of files.
    return manifest.checkpoint()


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files: ``key``, ``start`` (ids of all documents before it), ``ids``
    (little-endian unsigned 32-bit integers)."""
    # One row of two numbers for each file, whatever the files hold.
    starts = manifest.select("part", F.coalesce(F.sum("n_tokens").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("file_start"))

    def documents_of():
        def rows(part: int, path: str) -> Iterable[tuple]:
            with open_file(path) as stream:
                reader, start = TokenFileReader(stream), 0
                for index, key in enumerate(reader.keys):
                    ids = reader.ids(index)
                    yield part, key, start, ids
                    start += len(ids) // 4
        return rows

    found = flat_map_rows(manifest.select("part", "path"), documents_of, READ_SCHEMA)
    return found.join(F.broadcast(starts), "part").select("key", (F.col("file_start") + F.col("start")).alias("start"), "ids")


def token_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token files of all documents, read them back, and describe each document's ids."""
    manifest = write_token_files(read_source(spark, tables_dir, "documents"), run_folder(spark, "token-files"))
    return read_token_files(manifest).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
