"""Personal data in text: patterns propose, checksums confirm, context words decide the rest.

Each kind has a pattern. Candidates of most kinds must pass a check of their own (Luhn for card
numbers, mod 97 for bank accounts, entropy for secrets, ranges and digit counts). A candidate's score says how sure
the pattern and check make it, plus a bonus when a word that goes with its kind stands nearby.
E-mail addresses, IP addresses, card numbers and international phone numbers are certain enough
on their own; the other kinds are reported only with a score of at least ``MIN_SCORE``.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which they are reported; the first four need no context.
CERTAIN = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN, "iban", "local_phone", "national_id", "secret")
MIN_SCORE = 0.6
CONTEXT_BONUS = 0.35
CONTEXT_CHARS = 40
# Bits per character that a secret has at least: random hexadecimal digits have close to 4.
SECRET_ENTROPY = 3.0
# Words that, near a candidate, make its kind more likely.
CONTEXT = {
    "email": ("mail", "email", "contact", "write"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment", "karte", "carte", "tarjeta"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "telefon", "teléfono", "téléphone"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "local_phone": ("phone", "call", "tel", "mobile", "fax", "telefon", "teléfono", "téléphone"),
    "national_id": ("ssn", "social", "security", "passport", "identity"),
    "secret": ("token", "secret", "password", "passwd", "api[_ -]?key", "access[_ -]?key", "secret[_ -]?key",
               "access[_ -]?token", "auth[_ -]?token", "bearer", "credentials?"),
}
_CONTEXT = {kind: re.compile(r"(?i)(?<!\w)(?:" + "|".join(words) + r")(?!\w)")
            for kind, words in CONTEXT.items()}

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
# The look-behind starts a match at the first digit of a run only, so a run is read once.
_IP = re.compile(r"[0-9](?<![0-9].)[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Only a look-ahead, so that an account number is also found inside a longer run of capitals.
_IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}))")
_WORD_END = re.compile(r"(?<!\x20)(?![A-Za-z0-9])")
# Characters of an account number by country; for other countries every length is tried.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU"}.items() for country in countries.split()}
_LOCAL_PHONE = re.compile(r"(?<![\w+])(?:\([0-9]{2,5}\)|0[0-9]{1,4})[\x20./-]?[0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![\w])")
_NATIONAL_ID = re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])")
# Keys and tokens: long runs without a space. The run is read once, whatever its length.
_SECRET = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}+")


class Span(NamedTuple):
    """A finding in code points, end exclusive."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """True when the last digit is the Luhn check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """True when an international account number has the remainder 1 that its check digits give."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def entropy(text: str) -> float:
    """Bits per character by how often each character occurs in ``text``."""
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # From each @ backwards: a pattern that starts with the local part would read long words again
    # and again.
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    # The words after an account number can look like more of it, so each word end is tried.
    done = 0
    for m in _IBAN.finditer(text):
        if m.start() < done:
            continue
        for end in range(m.end(1), m.start() + 14, -1):
            account = text[m.start():end].replace(" ", "")
            if (_WORD_END.match(text, end) and len(account) >= 15
                    and len(account) == IBAN_LENGTHS.get(account[:2], len(account)) and mod97(account)):
                yield m.start(), end
                done = end
                break


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _candidates(text: str) -> Iterator[tuple[str, int, int, float]]:
    """Candidates that pass their kind's check, with the score of pattern and check."""
    for start, end in _emails(text):
        yield "email", start, end, 0.9
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span(), 0.7
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span(), 0.8
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span(), 0.7
    for start, end in _ibans(text):
        yield "iban", start, end, 0.9
    for m in _LOCAL_PHONE.finditer(text):
        if 7 <= len(_digits(m[0])) <= 12:
            yield "local_phone", *m.span(), 0.3
    for m in _NATIONAL_ID.finditer(text):
        yield "national_id", *m.span(), 0.4
    for m in _SECRET.finditer(text):
        if _DIGIT.search(m[0]) and not m[0].isdigit() and entropy(m[0]) >= SECRET_ENTROPY:
            yield "secret", *m.span(), 0.3


def find_spans(text: str | None) -> list[Span]:
    """All findings in one text, by kind in the order of ``KINDS``, then by start."""
    if not text:
        return []
    found: list[Span] = []
    for kind, start, end, score in _candidates(text):
        # Words around the finding, not the finding itself.
        near = text[max(0, start - CONTEXT_CHARS):start] + " | " + text[end:end + CONTEXT_CHARS]
        if _CONTEXT[kind].search(near):
            score = min(1.0, score + CONTEXT_BONUS)
        # A secret may hold what looks like a card number; the whole of it must go.
        overlaps = kind not in CERTAIN and any(s.start < end and start < s.end for s in found
                                               if kind != "secret" or s.kind not in CERTAIN)
        if kind in CERTAIN or (score >= MIN_SCORE and not overlaps):
            found.append(Span(kind, start, end, round(score, 2)))
    return found


def redact_text(text: str | None) -> str | None:
    """The text with each finding replaced by its kind, such as ``[EMAIL]``."""
    spans = find_spans(text)
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.end <= done:
            continue
        out += [text[done:max(done, span.start)], f"[{span.kind.upper()}]"]
        done = span.end
    return text if not spans else "".join(out) + text[done:]


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                            ("score", pa.float64())]))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, spans)`` for every whole text; ``spans`` is an array of :class:`Span`.

    NULL and empty texts have no spans; repeated rows are each reported; an empty table gives an
    empty result; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[s._asdict() for s in find_spans(t.as_py())] for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(spans, SPANS)], ["doc_id", "spans"])

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id bigint, spans array<struct<kind:string,start:int,end:int,score:double>>"))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced; rows and other columns stay.

    NULL and empty texts stay as they are, and an empty table gives an empty result.
    """
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = pa.array([redact_text(t.as_py()) for t in batch.column(place)], pa.string())
            columns = [clean if i == place else c for i, c in enumerate(batch.columns)]
            yield pa.record_batch(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
