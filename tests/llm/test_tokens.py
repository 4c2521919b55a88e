"""Token ids, counts, files and sequences against the tokenizers library."""

import io
import random
import zlib

import numpy as np
import pytest
import zstandard

from corpus_fixtures import library, odd_documents, texts
from mercalake.llm.encoding import TextEncoder, tokenizer_definition
from mercalake.llm.packing import pack_documents, pack_lengths, packed_sequences
from mercalake.llm.token_counts import MergeCounter, count_tokens
from mercalake.llm.token_files import TokenFileReader, TokenFileWriter, read_token_files, write_token_files
from mercalake.session import run_folder


def random_texts():
    """Invented texts that mix scripts, marks, digits, white space and special strings."""
    rng = random.Random(5)
    latin = ["".join(chr(rng.choice([rng.randrange(256), rng.randrange(32, 127), 39, 32])) for _ in range(60)) for _ in range(400)]
    others = ["".join(chr(rng.choice([rng.randrange(32, 0x3000), rng.randrange(32, 127), 0x3A3, 0x130])) for _ in range(40)) for _ in range(400)]
    return latin + others + ["<|endoftext|>", "a<|startoftext|>b <|endoftext|", "x" * 5000, "'s 't I'll don't", "", " \n"]


def test_ids_and_counts_equal_the_library(texts, library):
    all_texts = [t or "" for t in texts] + random_texts()
    expected = [e.ids for e in library.encode_batch(all_texts, add_special_tokens=False)]
    encoder, counter = TextEncoder(tokenizer_definition(), max_words=2000), MergeCounter(tokenizer_definition(), max_words=2000)
    assert [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in all_texts] == expected
    assert [counter.count(t) for t in all_texts] == [len(ids) for ids in expected]


def test_count_tokens_on_odd_rows(odd_documents, library):
    counted = count_tokens(odd_documents)
    rows = counted.collect()
    assert len(rows) == 10 and counted.columns.count("n_tokens") == 1
    expected = {r["key"]: len(library.encode(r["text"] or "").ids) for r in odd_documents.collect()}
    assert {r["key"]: r["n_tokens"] for r in rows} == expected
    assert count_tokens(odd_documents.limit(0)).count() == 0


class Buffer(io.BytesIO):
    def close(self):
        """Stay open, so that the content can be read."""

    def size(self):
        return len(self.getvalue())


def test_token_file_gives_single_documents_and_notices_damage():
    buffer, ids = Buffer(), [np.arange(n, dtype="<u4").tobytes() for n in (3, 0, 1000, 7)]
    writer = TokenFileWriter(buffer)
    for key, value in zip((None, 4, 4, 9), ids):
        writer.add(key, value)
    writer.close()
    reader = TokenFileReader(buffer)
    assert reader.keys == [None, 4, 4, 9]
    assert list(reader.find(4)) == ids[1:3] and list(reader.find(9)) == ids[3:] and not list(reader.find(5))
    # Any zstandard tool reads the frames in a row and skips the tables.
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(buffer.getvalue()), read_across_frames=True).read()
    assert plain == b"".join(ids)
    # Made-up damage: one flipped bit in the third document.
    damaged = bytearray(buffer.getvalue())
    damaged[int(reader.starts[2]) + 20] ^= 1
    with pytest.raises((ValueError, zstandard.ZstdError)):
        TokenFileReader(Buffer(damaged)).ids(2)


def test_token_files_round_trip(spark, odd_documents, library):
    manifest = write_token_files(odd_documents, run_folder(spark, "tokens"))
    rows = read_token_files(manifest).orderBy("start").collect()
    keys = [r["key"] for r in rows]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0)) and len(keys) == 10
    assert [r["start"] for r in rows] == np.cumsum([0] + [len(r["ids"]) // 4 for r in rows])[:-1].tolist()
    expected = sorted(library.encode(r["text"] or "").ids + [1] for r in odd_documents.collect())
    assert sorted(np.frombuffer(r["ids"], "<u4").tolist() for r in rows) == expected
    assert read_token_files(write_token_files(odd_documents.limit(0), run_folder(spark, "tokens"))).count() == 0


def test_packing_plan_uses_every_length_and_few_sequences():
    rng = np.random.default_rng(2)
    for n in (1, 7, 300, 5000):
        lengths, counts = np.unique(np.minimum(512, rng.lognormal(4.5, 1.2, n).astype(int) + 1), return_counts=True)
        counts = dict(zip(lengths.tolist(), counts.tolist()))
        plan, used = pack_lengths(counts, 512), {}
        for times, taken in plan:
            assert sum(length * copies for length, copies in taken.items()) <= 512
            for length, copies in taken.items():
                used[length] = used.get(length, 0) + times * copies
        assert used == counts
        least = -(-sum(length * c for length, c in counts.items()) // 512)
        assert sum(times for times, _ in plan) <= least * 1.02 + 1


def test_packed_documents_fill_sequences_without_gaps(spark, odd_documents, library):
    rows = pack_documents(odd_documents, size=256, with_ids=True, chunks=3)
    sequences = {r["sequence_id"]: r["ids"] for r in packed_sequences(rows).collect()}
    placed, texts = rows.collect(), {}
    for r in placed:
        assert sequences[r["sequence_id"]][4 * r["offset"]:4 * (r["offset"] + r["length"])] == r["ids"]
        assert r["ids_crc32"] == zlib.crc32(r["ids"]) and r["start"] == 256 * r["piece"]
    assert sum(map(len, sequences.values())) == 4 * sum(r["length"] for r in placed)
    assert max(map(len, sequences.values())) <= 4 * 256
    assert sum(r["length"] for r in placed) == sum(len(library.encode(r["text"] or "").ids) + 1 for r in odd_documents.collect())
    assert pack_documents(odd_documents.limit(0)).count() == 0
