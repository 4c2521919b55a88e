"""WARC archives of web pages with one zstandard frame for each record.

An archive starts with a skippable frame that holds the compression dictionary; each record then
is a frame of its own, so readers can start at any record. Pages with equal content are stored
once: the page with the smallest key gets a response record, the others revisit it. The reader
loads the dictionary, decodes frame by frame, and checks versions, header fields, lengths and
digests.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from mercalake.llm.files import create_file, open_file
from mercalake.llm.rows import flat_map_rows, map_batches
from mercalake.session import run_folder
from mercalake.sources.tables import read_source

DICTIONARY_MAGIC = 0x184D2A5D
VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A dictionary is trained on an archive's first pages: at most this many, of this many bytes each.
TRAINING_PAGES, TRAINING_PAGE_BYTES, DICTIONARY_BYTES = 200, 1 << 14, 1 << 15
READ_BYTES = 1 << 20


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record with the payload, or a revisit record that names the page to look up.

    A revisit has an empty block; its payload's length and digest stay in the header.
    """
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
              "WARC-Date": date, "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
              "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Payload-Length": len(payload)}
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
        payload = b""
    fields |= {"Content-Type": "text/html", "Content-Length": len(payload)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode()
    return VERSION + b"\r\n" + head + b"\r\n" + payload + b"\r\n\r\n"


class ArchiveWriter:
    """Writes the dictionary frame, then a frame for each record."""

    def __init__(self, stream, samples: list[bytes]):
        self.stream = stream
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples)
        except zstandard.ZstdError:
            dictionary = None  # too few or too similar pages to learn from
        if dictionary is not None:
            content = dictionary.as_bytes()
            stream.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=True, write_checksum=True)

    def add(self, record: bytes) -> None:
        self.stream.write(self.compressor.compress(record))


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an open archive; raises ValueError if one is damaged."""
    start, dictionary = stream.read(8), None
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_MAGIC:
        content = stream.read(struct.unpack("<II", start)[1])
        # The dictionary may itself be compressed.
        if content[:4] == zstandard.FRAME_HEADER:
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary, start = zstandard.ZstdCompressionDict(content), b""
    decompressor, waiting = zstandard.ZstdDecompressor(dict_data=dictionary), start
    while waiting or (waiting := stream.read(READ_BYTES)):
        frame, record = decompressor.decompressobj(), io.BytesIO()
        while not frame.eof:
            if not waiting and not (waiting := stream.read(READ_BYTES)):
                raise ValueError("archive ends inside a record")
            record.write(frame.decompress(waiting))
            waiting = b""
        waiting = frame.unused_data
        yield parse_record(record.getvalue())


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and block of one record, checked for version, mandatory fields, length and digest."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    fields = {name.decode(): value.decode() for name, _, value in (line.partition(b": ") for line in lines)}
    if version != VERSION or not gap or not {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= fields.keys():
        raise ValueError("not a WARC record")
    length = int(fields["Content-Length"])
    block = rest[:length]
    if rest[length:] != b"\r\n\r\n":
        raise ValueError(f"wrong length in {fields['WARC-Record-ID']}")
    if fields["WARC-Type"] == "response" and fields["WARC-Payload-Digest"] != f"sha1:{digest(block)}":
        raise ValueError(f"wrong digest in {fields['WARC-Record-ID']}")
    return fields, block


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "2024-01-01T00:00:00Z", min_bytes: int = 0) -> DataFrame:
    """Write a record for each page under ``folder``; returns the archives (``path``, ``n_records``).

    Of pages with equal content of at least ``min_bytes`` bytes, the one with the smallest key is a
    response and the rest revisit it; smaller pages are all responses. A NULL page is empty. Pages
    without a key are responses. If the smallest key is repeated, each of its rows is a response.
    """
    content = F.coalesce(F.col(html), F.lit(""))
    named = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), content.alias("html"),
                         F.sha1(content.cast("binary")).alias("sha1"))
    first = (named.groupBy("sha1").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").select("sha1", "first"))
    refers_to = F.when((F.col("key") > F.col("first")) & (F.octet_length("html") >= min_bytes), F.col("first"))
    rows = named.join(first, "sha1", "left").select("key", "url", "html", refers_to.alias("refers_to"))

    def write(batches):
        waiting, writer, n = [], None, 0

        def flush():
            for row in waiting:
                writer.add(page_record(*row, date))
            waiting.clear()

        for batch in batches:
            for page_id, address, text, target in zip(*(c.to_pylist() for c in batch.columns)):
                waiting.append((page_id, address, text.encode(), target))
                n += 1
                if writer is None and n == TRAINING_PAGES:
                    path, stream = create_file(folder, "pages", ".warc.zst")
                    writer = ArchiveWriter(stream, [row[2][:TRAINING_PAGE_BYTES] for row in waiting])
                if writer is not None:
                    flush()
        if n:
            if writer is None:
                path, stream = create_file(folder, "pages", ".warc.zst")
                writer = ArchiveWriter(stream, [row[2][:TRAINING_PAGE_BYTES] for row in waiting])
                flush()
            stream.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "n_records": n}])

    return map_batches(rows, write, "path string, n_records long").checkpoint()


RECORD = StructType([StructField("page_id", LongType()), StructField("url", StringType()), StructField("record_type", StringType()),
                     StructField("payload_bytes", LongType()), StructField("payload_digest", StringType()),
                     StructField("refers_to", LongType()), StructField("html", BinaryType())])


def read_archives(archives: DataFrame, with_html: bool = True) -> DataFrame:
    """The records of the archives; ``html`` is NULL for revisits, or for all without ``with_html``."""
    page = lambda address: int(address[10:-1]) if address and address != "<urn:page:>" else None

    def records_of():
        def rows(path: str):
            with open_file(path) as stream:
                for fields, block in read_records(stream):
                    response = fields["WARC-Type"] == "response"
                    yield (page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"],
                           len(block) if response else int(fields["Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                           page(fields.get("WARC-Refers-To")), block if response and with_html else None)
        return rows

    return flat_map_rows(archives.select("path"), records_of, RECORD)


def archive_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe each record."""
    archives = write_archives(read_source(spark, tables_dir, "pages"), run_folder(spark, "archives"))
    return read_archives(archives, with_html=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
