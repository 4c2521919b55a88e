"""Collocations and language-model scores against plain Python versions."""

import re
import zlib
from collections import Counter
from fractions import Fraction
from math import exp, isclose, log, log10

import pytest
from pyspark.sql import functions as F

from corpus_fixtures import odd_documents
from mercalake.llm.collocations import collocations, phrase_counts
from mercalake.llm.word_lattice import arcs, expected_pieces, forward, score_documents, starting_weights, word_lattice_query
from mercalake.session import run_folder

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, least, inside=80, top=2000):
    """Counts every phrase in a dictionary and compares every pair of phrases."""
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    out = []
    for (lang, words), a in found.items():
        n, cuts = len(words), []
        for k in range(1, n):
            l, r = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((int(Fraction(2_000_000 * a, l + r)), k, l, r))
        score, _, l, r = min(cuts)
        around = [b for (other, longer), b in found.items() if other == lang and len(longer) > n
                  and any(longer[i:i + n] == words for i in range(len(longer) - n + 1))]
        if not any(100 * b >= inside * a for b in around):
            out.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranked, seen = [], Counter()
    for lang, score, a, phrase, l, r in sorted(out):
        seen[lang] += 1
        if seen[lang] <= top:
            ranked.append((lang, seen[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return ranked


@pytest.fixture(scope="module")
def phrase_rows():
    """Made-up texts of few words, so that phrases repeat within pieces, across them and in several languages."""
    import random
    pick = random.Random(5)
    words = ["New", "york", "city", "é", "a", "b", "the x", "of"]
    join = lambda: pick.choice([" ", " ", " ", " ", "\t", ", ", ".\n", "! ? ", "\r"])
    texts = ["".join(pick.choice(words) + join() for _ in range(pick.randrange(60))) for _ in range(300)]
    return [(t, pick.choice(["en", "en", None, "und", "fr"])) for t in texts] + [(None, "en"), ("", None), (" . ", "de"), ("x" * 30_000, "en")]


@pytest.mark.parametrize("least,top", [(5, 2000), (12, 3)])
def test_collocations_equal_those_of_a_plain_count(spark, phrase_rows, least, top):
    # The columns are named like some that the operator adds.
    documents = spark.createDataFrame(phrase_rows, "phrase string, n string").repartition(3)
    found = collocations(documents, "phrase", "n", min_count=least, per_language=top, n_ranges=5)
    assert sorted(map(tuple, found.collect())) == plain_collocations(phrase_rows, least, top=top)


def test_overlapping_occurrences_count(spark):
    documents = spark.createDataFrame([("go go go go", "en")] * 2, "text string, lang string")
    counts = {r.phrase: r.n for r in phrase_counts(documents, min_count=1, n_ranges=3).collect()}
    assert counts == {"": 8, "go": 8, "go go": 6, "go go go": 4, "go go go go": 2}


def test_collocations_of_odd_and_empty_tables(spark, odd_documents):
    assert collocations(odd_documents, lang="source", min_count=2).count() >= 1
    assert collocations(odd_documents.limit(0), lang="source").collect() == []


def segmentations(word, weights):
    """Every way to write a word as pieces."""
    if not word:
        yield ()
    for end in range(1, len(word) + 1):
        if word[:end] in weights:
            yield from ((word[:end], *rest) for rest in segmentations(word[end:], weights))


def test_forward_recursion_sums_over_all_segmentations():
    weights = {p: log(w) for p, w in [(b"a", .2), (b"b", .1), (b"ab", .3), (b"ba", .1), (b"aba", .05), (b" ", .05), (b" a", .2)]}
    for word in (b" a", b" abab", b" babaab", b"aaaa"):
        ways = [(s, exp(sum(weights[p] for p in s))) for s in segmentations(word, weights)]
        total = sum(w for _, w in ways)
        assert isclose(exp(forward(arcs(word, weights, 3))[-1]), total)
        plain, found = Counter(), Counter()
        for pieces, share in ways:
            for p in pieces:
                plain[p] += share / total
        for piece, share in expected_pieces(word, weights, 3):
            found[piece] += share
        assert plain.keys() == found.keys() and all(isclose(plain[p], found[p]) for p in plain)


def test_starting_weights_are_probabilities_and_reach_every_byte():
    weights = starting_weights()
    assert isclose(sum(map(exp, weights.values())), 1) and all(bytes([b]) in weights for b in range(256))
    assert weights[b" the"] > weights[b" these"] > weights[b"\xff"]


def plain_scores(rows):
    """Base columns of each document, from counts in a dictionary."""
    tokens = [(k, [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), None]) for k, t in rows]
    held = [k is not None and zlib.crc32(str(k).encode()) % 7 == 2 for k, _ in rows]
    counts = Counter(w for (_, ws), h in zip(tokens, held) if not h for w in ws)
    n, v = sum(counts.values()), len(counts)
    return [(k, h, len(ws), sum(counts[w] > 0 for w in ws), n, round(sum(log10((counts[w] + 1) / (n + v + 1)) for w in ws), 6))
            for (k, ws), h in zip(tokens, held)]


def test_base_scores_equal_those_of_a_plain_count(spark, odd_documents, monkeypatch):
    monkeypatch.setattr("mercalake.llm.word_lattice.BLOCK_BYTES", 2000)
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()] + [(n, f"word number {n} and the word before it {n - 1}") for n in range(10, 200)]
    folder = run_folder(spark, "made_up")
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = [(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in word_lattice_query(spark, folder).collect()]
    assert sorted(found, key=repr) == sorted(plain_scores(rows), key=repr)


def test_scores_are_probabilities_of_words_and_prefer_the_language_learnt(spark, odd_documents):
    train = [(n, "the cat sat on the mat and the dog sat on the cat", False) for n in range(20)]
    ask = [(100, "the dog sat on the mat", True), (101, "mat the on sat zyx qqj", True), (102, None, True), (103, "x" * 100_000, True)]
    found = {r.doc_id: r for r in score_documents(spark.createDataFrame(train + ask, "doc_id long, text string, held boolean"), held_out=F.col("held")).collect()}
    assert found[101].score < found[100].score < found[102].score < 0 and found[103].score < -1000
    # Nothing was learnt from what was held out.
    assert found[100].train_tokens == 20 * 14
    odd = score_documents(odd_documents)
    assert odd.count() == odd_documents.count() and odd.where("score is null or score > 0").count() == 0
    assert score_documents(odd_documents, held_out=F.lit(True)).where("n_known > 0 or train_tokens > 0").count() == 0
    assert score_documents(odd_documents.limit(0)).collect() == []
