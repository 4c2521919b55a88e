"""Line quality, personal data, licences and benchmark passages against plain Python versions."""

import random
import re
from collections import Counter

import pytest

from corpus_fixtures import odd_documents, texts
from mercalake.llm import word_index
from mercalake.llm.decontaminate import contamination, find_passages, without_contaminated
from mercalake.llm.licenses import scan_licenses
from mercalake.llm.line_quality import clean_documents, describe, judge_documents, repeated_words
from mercalake.llm.personal_data import find_personal_data, find_spans, mask_personal_data, masked, mod97
from mercalake.session import run_folder

SPACES = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = SPACES.findall(text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen, again, lines = Counter(runs), set(), [line for line in text.split("\n") if SPACES.search(line)]
    for i, run in enumerate(runs):
        if seen[run] > 1:
            again.update(range(i, i + 8))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_line_counts_equal_plain_version(texts):
    rng = random.Random(1)
    # Invented texts of few different words repeat runs in every way.
    made_up = [" ".join(rng.choice("abc") for _ in range(rng.randrange(60))) for _ in range(200)]
    for text in [t or "" for t in texts] + made_up + ["a\x1cb\xa0c d", "x\n x\nx\n\n \nx"]:
        assert describe(text)[:5] == plain_counts(text)
    assert repeated_words([b"a"] * 9) == 9 and repeated_words([b"a"] * 8) == 0


def test_common_lines_are_removed_and_depleted_documents_rejected(spark):
    own = lambda n: " ".join(f"w{n}x{i}" for i in range(30))
    menu = "home news about contact and the rest of the menu"
    footer = "all rights are reserved by the people who wrote this page first"
    rows = [(n, f"{menu}\n{own(n)}\n{footer}", "s") for n in range(40)]
    rows += [(100, f"{menu}\none two three four five six seven eight\n{footer}", "s")]  # little of its own
    rows += [(200 + n, own(999), "s") for n in range(60)]                           # copies of one page
    rows += [(300, f"{menu}\n{own(300)}", "t")]                                     # the line is rare on this host
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    verdict = {r["doc_id"]: r for r in judge_documents(documents).collect()}
    assert verdict[0]["kept"] and verdict[0]["n_removed_words"] == 22
    assert not verdict[100]["kept"] and not verdict[100]["base_failed"]
    assert all(verdict[200 + n]["kept"] and not verdict[200 + n]["n_removed_words"] for n in range(60))
    cleaned = {r["doc_id"]: r["text"] for r in clean_documents(documents).collect()}
    assert cleaned[5] == own(5) and cleaned[300] == f"{menu}\n{own(300)}" and len(cleaned) == 101


def test_common_lines_are_removed_however_large_the_source_is(spark):
    own = lambda n: " ".join(f"w{n}x{i}" for i in range(30))
    notice = "this notice stands in only a few documents of a large source and says the same to everyone who reads one of them"
    rows = [(n, own(n) + (f"\n{notice}\nsee below" if n < 11 else ""), "s") for n in range(200)]
    rows += [(500, f"{notice}\none two three", "s")]  # little of its own
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cleaned = {r["doc_id"]: r["text"] for r in clean_documents(documents).collect()}
    # Short lines may recur by chance and stay.
    assert cleaned[5] == own(5) + "\nsee below" and 500 not in cleaned and len(cleaned) == 200


def test_one_of_many_near_copies_stays_whole(spark):
    # Made-up articles of twelve lines; each copy differs in one word of one line.
    lines = [" ".join(f"story{n}part{i}" for i in range(10)) + " town" for n in range(12)]
    copies = ["\n".join(line.replace("town", f"town{i}") if n == i else line for n, line in enumerate(lines)) for i in range(12)]
    others = [f"page {i} has a text of its own with quite a few words that nobody else has written so far\n" + "about us | contact | imprint | privacy" for i in range(20)]
    rows = [(n, t, "host") for n, t in enumerate(copies + copies[:2] + others)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cleaned = {r.doc_id: r.text for r in clean_documents(documents).collect()}
    kept = {t for n, t in cleaned.items() if n < 14}
    assert 1 <= len(kept) <= 2 and kept <= set(copies)
    assert {n for n in cleaned if n >= 14} == set(range(14, 34)) and not any("imprint" in cleaned[n] for n in range(14, 34))


def test_line_quality_on_odd_rows(odd_documents):
    rows = judge_documents(odd_documents).collect()
    assert len(rows) == 10 and not any(r["kept"] for r in rows)
    assert clean_documents(odd_documents).columns == odd_documents.columns and clean_documents(odd_documents).count() == 0
    assert judge_documents(odd_documents.limit(0)).count() == 0


def luhn(digits):
    doubled = [int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def plain_spans(text):
    out, digits = [], lambda s: re.sub("[^0-9]", "", s)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) < 256 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15)]
    for order, (kind, pattern, valid) in enumerate(rules):
        out += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text) if valid(m[0])]
    return [(start, kind, end) for start, _, kind, end in sorted(out)]


def test_personal_data_equals_plain_patterns(texts):
    rng = random.Random(9)
    # Invented strings over the characters that the patterns care about.
    made_up = ["".join(rng.choice("0123456789a@.+- ()%é") for _ in range(80)) for _ in range(3000)]
    made_up += ["a@b.co@c.de", "x" * 200 + "@y.zz", "4111 1111 1111 1111", "1.2.3.4.5.6.7.8", "+1 (555) 010-9999 4111111111111111"]
    for text in [t or "" for t in texts] + made_up:
        found = [(s.start, s.kind, s.end) for s in find_spans(text) if s.kind in ("email", "ip", "card", "phone")]
        assert found == plain_spans(text), text


def test_checksums_and_context_decide():
    # Published sample account numbers and a made-up national id.
    assert mod97("GB82WEST12345698765432") and not mod97("GB83WEST12345698765432")
    kinds = lambda text: [s.kind for s in find_spans(text)]
    assert kinds("pay to GB82 WEST 1234 5698 7654 32 NOW") == ["iban"] and kinds("GB83 WEST 1234 5698 7654 32") == []
    assert kinds("SSN 078-05-1120") == ["national_id"] and kinds("part 078-05-1120") == []
    text = "mail a@b.co or +1 555 010 9999."
    assert masked(text, find_spans(text)) == "mail [EMAIL] or [PHONE]."


def test_account_numbers_side_by_side_are_all_found():
    # Published sample account numbers.
    first, second = "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00"
    for text in (f"{first} {second}", f"ID12 {first} {second}", f"GB83 WEST {second} {first}"):
        assert sorted(text[s.start:s.end] for s in find_spans(text) if s.kind == "iban") == [second, first]
    text = f"{first} {second}."
    assert masked(text, [s for s in find_spans(text) if s.kind == "iban"]) == "[IBAN] [IBAN]."


@pytest.mark.parametrize("text", ["1" * 300_000, "a" * 300_000, "1 " * 150_000, "+1(" * 100_000, "a@a." * 75_000, "1." * 150_000, "GB82 " * 60_000])
def test_personal_data_takes_linear_time(text):
    find_spans(text)


def test_personal_data_on_odd_rows(odd_documents):
    assert find_personal_data(odd_documents).count() == 10
    assert sorted(map(str, mask_personal_data(odd_documents).collect())) == sorted(map(str, odd_documents.collect()))
    assert find_personal_data(odd_documents.limit(0)).count() == 0


WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_contamination(documents, benchmark):
    windows = {}
    for item, text in benchmark:
        words = words_of(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(str(item))
    out = []
    for key, text in documents:
        words, hit, items = words_of(text), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(words) - length + 1):
                if found := windows.get(tuple(words[i:i + length])):
                    hit.update(range(i, i + length))
                    items |= found
        out.append((key, len(words), len(hit), sorted(items)))
    return sorted(out, key=str)


def test_contamination_equals_plain_version(spark):
    rng = random.Random(4)
    # Invented texts over few words, so that windows overlap, repeat and end at either end of a text.
    text = lambda n: " ".join(rng.choice(["The", "of", "É", "x1", "y-z", "Rare"]) for _ in range(n))
    items = [(n, text(rng.choice([0, 1, 5, 12, 25]))) for n in range(12)] + [(50, None), (51, "...")]
    documents = [(n, " ".join(filter(None, (text(rng.randrange(20)), rng.choice(items)[1], text(rng.randrange(20)))))) for n in range(60)]
    documents += [(100, None), (101, ""), (None, items[3][1]), (5, "again"), (5, documents[5][1]), (6, documents[6][1])]
    df = spark.createDataFrame(documents, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination(df, benchmark, run_folder(spark, "index"))
    got = sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in found.collect()), key=str)
    assert got == plain_contamination(documents, items)
    clean = without_contaminated(df, benchmark, run_folder(spark, "index")).collect()
    assert len(clean) == sum(not hits for _, _, hits, _ in got)
    assert contamination(df.limit(0), benchmark, run_folder(spark, "index")).count() == 0
    assert {r["n_hit"] for r in contamination(df, benchmark.limit(0), run_folder(spark, "index")).collect()} == {0}


def test_phrases_and_their_words_nearby(spark, monkeypatch):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    rare = " ".join(item.split()[2:])  # "beta" is the rarest word, then "alpha"
    texts = ["so " + item, "alpha or beta", "beta alpha", "alpha" + " x" * 10 + " beta", "alpha" + " x" * 9 + " beta", "alpha", rare, rare, rare, rare, rare]
    documents = spark.createDataFrame([(n, t, "clash", "clash") for n, t in enumerate(texts)], "doc_id long, text string, term string, pair string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    # Also with tables that are joined by shuffle.
    for size in (word_index.MAX_BROADCAST_BYTES, 0):
        monkeypatch.setattr(word_index, "MAX_BROADCAST_BYTES", size)
        found = find_passages(documents, benchmark, run_folder(spark, "index")).collect()
        assert {(r["doc_id"], r["start"], r["exact"]) for r in found} == {(0, 1, True), (1, 1, False), (2, -1, False), (4, 9, False)}


def test_contamination_of_a_long_text_of_many_words(spark):
    item = " ".join(f"w{i}" for i in range(12))
    text = " ".join([item] * 20_000 + ["w3 w4"] * 20_000)
    found = contamination(spark.createDataFrame([(1, text)], "doc_id long, text string"),
                          spark.createDataFrame([(1, item)], "item_id long, text string"), run_folder(spark, "index")).first()
    assert (found["n_words"], found["n_hit"]) == (280_000, 240_000)


PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def test_license_phrases_equal_plain_version(spark, texts, odd_documents):
    # Notices as projects write them, and phrases at the ends of made-up texts.
    notices = ["CC BY", "by cc by-cc", "The MIT License; MIT-license", "GNU General Public License, Apache License", "É MIT Licensé"]
    rows = list(enumerate([*texts, *notices]))
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    for r in found:
        words = words_of(rows[r["doc_id"]][1])
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), sorted({label for _, label in places}))
        assert set(r["base_labels"]) <= set(r["labels"]) and 0 <= r["score"] <= 1
    assert scan_licenses(odd_documents).count() == 10 and scan_licenses(odd_documents.limit(0)).count() == 0


def test_license_templates_allow_small_changes(spark):
    text = ("Permission is hereby granted, free of charge, to any person obtaining one copy of this software "
            "and associated documentation files")
    broken = text.replace("free of", "without")
    found = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame([(1, text), (2, broken)], "doc_id long, text string")).collect()}
    assert found[1]["labels"] == ["mit"] and found[1]["n_base"] == 0 and found[2]["labels"] == []


def test_license_notices_are_found_whichever_other_words_differ(spark):
    text = ("Permission is hereby granted, free of charge, to any person getting a copy of this software "
            "and related manual files")
    # The words that the notice lacks are the rarest here.
    rows = [(1, text), (2, text), (3, "obtaining associated documentation")]
    found = {r["doc_id"]: r["labels"] for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["mit"], 2: ["mit"], 3: []}
