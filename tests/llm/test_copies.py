"""Near copies, repeated text, archives and the whole pipeline against plain Python versions."""

import base64
import hashlib
import io
import os
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

import corpus_pipeline
from corpus_fixtures import odd_documents, texts
from mercalake.llm.components import connected_components
from mercalake.llm.repeated_text import _runs_of, covered, remove_repeated_text, window_runs
from mercalake.llm.simhash import fingerprint, links, near_copies, one_of_each_group
from mercalake.llm.warc import ArchiveWriter, page_record, read_archives, read_records, write_archives
from mercalake.session import run_folder


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def test_fingerprints_equal_plain_version(texts):
    for text in [*texts[:200], None, "", " \n", "One", "one two", "One two three", "É é a b"]:
        assert fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 240)] + [(300 + i, 300 + (i + 1) % 9) for i in range(9)]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(200)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    assert {r["node"]: r["root"] for r in found.collect()} == plain_components(nodes, edges)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(6)
    base = rng.integers(0, 1 << 63, 3, dtype="u8")
    found = np.unique(np.concatenate([base ^ (np.uint64(1) << rng.integers(0, 12, 3, dtype="u8")) for _ in range(40)]))
    pairs = [(a, b) for a, b in combinations(found.tolist(), 2) if (a ^ b).bit_count() <= 3]
    few = [(int(a), int(b)) for a, b in links(found)]
    assert set(few) | {(b, a) for a, b in few} <= set(pairs) | {(b, a) for a, b in pairs} and len(few) < found.size
    assert plain_components(found.tolist(), few) == plain_components(found.tolist(), pairs)


def test_near_copies_equal_all_pairs(spark):
    rng = random.Random(8)
    # Made-up documents: copies of a few texts with zero to four words exchanged, some without words.
    originals = [[f"w{rng.randrange(500)}" for _ in range(rng.choice([4, 60, 200]))] for _ in range(12)]
    rows = []
    for key in range(250):
        words = list(rng.choice(originals))
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(500)}"
        rows.append((key, " ".join(words)))
    rows += [(900, None), (901, ""), (902, " "), (None, rows[0][1]), (7, "another text under a known key")]
    prints = [plain_fingerprint(text) for _, text in rows]
    linked = [(i, j) for i, j in combinations(range(len(rows)), 2) if (prints[i] ^ prints[j]).bit_count() <= 3]
    groups = {}
    for row, root in plain_components(range(len(rows)), linked).items():
        groups.setdefault(root, []).append(row)
    smallest = {i: min((rows[j][0] for j in g if rows[j][0] is not None), default=None) for g in groups.values() for i in g}
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r["doc_id"], r["fingerprint"] % (1 << 64), r["component_id"]) for r in near_copies(documents).collect()), key=str)
    assert found == sorted(((rows[i][0], prints[i], smallest[i]) for i in range(len(rows))), key=str)
    kept = one_of_each_group(documents).collect()
    assert len(kept) == len(groups)
    assert sorted(r["doc_id"] for r in kept) == sorted(smallest[g[0]] for g in groups.values())


def test_near_copies_on_odd_rows(odd_documents):
    assert near_copies(odd_documents).count() == 10
    kept = one_of_each_group(odd_documents)
    # Three texts without words are one group, and so are the two equal rows.
    assert kept.columns == odd_documents.columns and kept.count() == 6
    assert near_copies(odd_documents.limit(0)).count() == 0 and one_of_each_group(odd_documents.limit(0)).count() == 0


def plain_removal(texts):
    seen, out = set(), []
    for text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - 99):
            window = text[at:at + 100]
            if window in seen:
                gone[at:at + 100] = True
            seen.add(window)
        out.append((bytes(b for b, g in zip(text, gone) if not g), int(gone.sum()), int((np.diff(np.append(False, gone).astype(int)) > 0).sum())))
    return out


@pytest.mark.parametrize("letters", ["ab", "abcdefgh ", "é"])
def test_removal_of_repeated_text_equals_plain_version(spark, letters):
    rng = random.Random(len(letters))
    made = lambda n: "".join(rng.choice(letters) for _ in range(n))
    pool = [made(n) for n in (90, 100, 101, 150, 700)]
    rows = [(key, "".join(rng.choice([rng.choice(pool), made(rng.randrange(60))]) for _ in range(rng.randrange(6)))) for key in range(60)]
    rows += [(100, None), (101, ""), (102, "x" * 99), (103, "x" * 2000), (None, pool[4])]
    found = {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in remove_repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert found == dict(zip((k for k, _ in ordered), plain_removal([(t or "").encode() for _, t in ordered])))


def test_long_texts_are_cut_into_runs_that_cover_each_window_once(monkeypatch):
    text = random.Random(1).randbytes(5000)
    whole = window_runs(text)
    monkeypatch.setattr("mercalake.llm.repeated_text.SLICE_BYTES", 700)
    _, _, first, count, *_ = window_runs(text)
    assert np.concatenate([np.arange(a, a + n) for a, n in zip(first, count)]).tolist() == list(range(4901))
    assert whole[3].sum() == 4901


def test_stretches_of_any_length_are_covered():
    length = (1 << 24) + 1000
    batch = pa.RecordBatch.from_pydict({"doc": [1], "twin": [0], "text": ["x" * length]})
    known = [at for out in _runs_of([batch]) for at, content in zip(out["at"].to_pylist(), out["content"].to_pylist()) if content is None]
    assert covered(length, known).tolist() == [[1, length]]


def test_repeated_text_on_odd_rows(odd_documents):
    rows = remove_repeated_text(odd_documents).collect()
    assert len(rows) == 10 and {r["n_removed"] for r in rows if r["doc_id"] == 5} == {49_999}
    assert remove_repeated_text(odd_documents.limit(0)).count() == 0


def test_archives_round_trip(spark):
    rng = random.Random(2)
    # Made-up pages, some of them equal, with an address that needs escaping.
    pages = [(n, f"http://a.example/{n}?q=é x\n", f"<html>{rng.choice('abc') * 30} {n % 40}</html>") for n in range(300)]
    pages += [(400, None, None), (401, "u", ""), (None, "u", pages[0][2]), (5, "u", pages[5][2])]
    found = read_archives(write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), run_folder(spark, "warc"))).collect()
    assert len(found) == len(pages)
    first = {}
    for key, _, html in pages:
        if key is not None:
            first[html or ""] = min(key, first.get(html or "", key))
    html_of = {key: (html or "").encode() for key, _, html in pages if key is not None}
    for r in found:
        html = html_of[r["page_id"]] if r["page_id"] is not None else pages[0][2].encode()
        assert r["payload_bytes"] == len(html) and r["payload_digest"] == base64.b32encode(hashlib.sha1(html).digest()).decode()
        target = first[html.decode()]
        again = r["page_id"] is not None and r["page_id"] != target
        assert (r["record_type"], r["refers_to"]) == (("revisit", target) if again else ("response", None))
        assert r["html"] == (None if again else html)
    assert read_archives(write_archives(spark.createDataFrame([], "page_id long, url string, html string"), run_folder(spark, "warc"))).count() == 0


def test_damaged_archives_are_noticed():
    pages = [f"<p>{n} {'text ' * 20}</p>".encode() for n in range(60)]
    stream = io.BytesIO()
    writer = ArchiveWriter(stream, pages)
    for n, page in enumerate(pages):
        writer.add(page_record(n, "u", page, None, "2024-01-01T00:00:00Z"))
    assert [block for _, block in read_records(io.BytesIO(stream.getvalue()))] == pages
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(stream.getvalue()[:-3])))
    # A made-up record whose length does not fit its block.
    wrong = io.BytesIO()
    ArchiveWriter(wrong, []).add(page_record(1, "u", b"abc", None, "d").replace(b"Content-Length: 3", b"Content-Length: 2"))
    with pytest.raises(ValueError, match="length"):
        list(read_records(io.BytesIO(wrong.getvalue())))


def test_pipeline_keeps_clean_documents_once(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    pieces = corpus_pipeline.run(spark, folder)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    stages = [name for name, _ in corpus_pipeline.STAGES]
    assert stages == ["quality rules", "near duplicates", "decontamination", "personal data", "packing"]
    kept = pieces.select("doc_id").distinct().count()
    assert documents.count() * 0.6 < kept < documents.count()
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.schema.names == documents.schema.names, name
    assert docs.where("text rlike '[a-z]@[a-z0-9]+[.]'").count() == 0


def test_pipeline_takes_an_empty_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
