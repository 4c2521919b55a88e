"""Personal data in texts: found by pattern, confirmed by checksum, weighed by context, masked.

Regular expressions propose spans. Validators confirm them: Luhn for cards, mod 97 for bank
account numbers, digit counts and ranges for the rest. Each span gets a score for its kind,
raised when a word that goes with the kind stands nearby. Kinds whose pattern alone proves
little (national id numbers) need such a word.
"""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from mercalake.llm.rows import map_rows
from mercalake.sources.tables import read_source

# Every pattern runs in time proportional to the text: it starts only where a run of its first
# characters starts, and repeats possessively where giving characters back cannot help.
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]*+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){10,30}")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# Length of a bank account number (IBAN) in each country that issues them.
IBAN_LENGTHS = {c[:2]: int(c[2:]) for c in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 "
    "ES24 FI18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 "
    "LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 "
    "QA29 RO24 RS22 SA24 SC31 SE24 SI19 SK24 SM27 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20").split()}

# Score of a confirmed span by itself, and the words nearby that raise it.
KINDS = {
    "email": (0.9, "mail email e-mail contact"),
    "ip": (0.6, "ip address host server"),
    "card": (0.8, "card credit visa mastercard amex payment"),
    "phone": (0.7, "phone tel call mobile fax whatsapp"),
    "iban": (0.8, "iban account bank transfer konto"),
    "national_id": (0.3, "ssn social security national id"),
}
BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_BONUS, CONTEXT_CHARS, MIN_SCORE = 0.3, 60, 0.5
CONTEXT = {kind: re.compile(r"\b(?:" + "|".join(words.split()) + r")\b", re.IGNORECASE) for kind, (_, words) in KINDS.items()}


class Span(NamedTuple):
    start: int
    kind: str
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether a card number's last digit fits the others."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number's check digits fit: letters count from 10, the first four go last."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str):
    end = 0
    for found in EMAIL_DOMAIN.finditer(text):
        # The name is the run of its characters before the @ that no earlier address took.
        start, step = found.start(), 64
        while True:
            low = max(end, start - step)
            name = EMAIL_NAME.match(text[low:start][::-1]).end()
            if name < start - low or low == end:
                break
            step *= 2
        if name:
            end = found.end()
            yield start - name, end


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _ips(text: str):
    for found in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in found[0].split(".")):
            yield found.span()


def _cards(text: str):
    for found in CARD.finditer(text):
        if found.end() - found.start() >= 14 and 14 <= len(digits := _digits(found[0])) <= 19 and luhn(digits):
            yield found.span()


def _phones(text: str):
    for found in PHONE.finditer(text):
        if 10 <= len(_digits(found[0])) <= 15:
            yield found.span()


def _ibans(text: str):
    resume = 0
    while found := IBAN.search(text, resume):
        # The pattern may run on into the next number, so the search goes on behind this one's own end.
        resume = found.start() + 1
        length, at = IBAN_LENGTHS.get(found[0][:2], 99), 0
        for end, char in enumerate(found[0], 1):
            at += char != " "
            if at == length:
                if mod97(found[0][:end].replace(" ", "")):
                    resume = found.start() + end
                    yield found.start(), resume
                break


def _national_ids(text: str):
    return (found.span() for found in NATIONAL_ID.finditer(text))


FINDERS = dict(zip(KINDS, (_emails, _ips, _cards, _phones, _ibans, _national_ids)))
HAS_DIGIT = re.compile("[0-9]")


def find_spans(text: str | None) -> list[Span]:
    """All spans of a text by start, then kind in the order of ``KINDS``; none for NULL.

    Spans of different kinds may overlap. Positions count code points.
    """
    if not text:
        return []
    spans, digits = [], HAS_DIGIT.search(text)
    for order, (kind, finder) in enumerate(FINDERS.items()):
        if kind != "email" and not digits:
            continue
        for start, end in finder(text):
            near = text[max(0, start - CONTEXT_CHARS):start] + "\n" + text[end:end + CONTEXT_CHARS // 2]
            score = min(1.0, KINDS[kind][0] + (CONTEXT_BONUS if CONTEXT[kind].search(near) else 0))
            if kind in BASE_KINDS or score >= MIN_SCORE:
                spans.append((start, order, Span(start, kind, end, score)))
    return [span for _, _, span in sorted(spans)]


def masked(text: str | None, spans: list[Span]) -> str | None:
    """The text with each span replaced by its kind in brackets; overlapping spans by the first's."""
    if not spans:
        return text
    out, at, until = [], 0, 0
    for span in spans:
        if span.start >= until:
            out += text[at:span.start], f"[{span.kind.upper()}]"
        at = until = max(until, span.end)
    return "".join(out) + text[at:]


SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("kind", StringType()),
                              StructField("end", IntegerType()), StructField("score", DoubleType())]))


def find_personal_data(documents: DataFrame, text: str = "text", name: str = "spans") -> DataFrame:
    """``documents`` with the array ``name`` (start, kind, end, score) in place of the text.

    NULL and empty texts have no spans. Rows are judged one by one, so repeated rows, NULL keys
    and empty tables need no special care. A column called ``name`` is replaced.
    """
    kept = [c for c in documents.columns if c not in (text, name)]
    schema = StructType([documents.schema[c] for c in kept] + [StructField(name, SPANS)])
    found = lambda value, *others: (*others, [span._asdict() for span in find_spans(value)])
    return map_rows(documents.select(text, *kept), lambda: found, schema)


def mask_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with personal data in the text masked; all columns are returned."""
    at = documents.columns.index(text)
    return map_rows(documents, lambda: lambda *values: (
        *values[:at], masked(values[at], find_spans(values[at])), *values[at + 1:]), documents.schema)



def personal_data_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = find_personal_data(read_source(spark, tables_dir, "documents").select("doc_id", "text"))
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(as_text(base), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"),
        F.array_min(F.transform("spans", lambda s: s["score"])).alias("lowest_score"))
