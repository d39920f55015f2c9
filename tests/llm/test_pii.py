"""Personal data against plain patterns on made-up texts."""

import random
import re

from dramatis.llm import pii

# The patterns as a reader would write them; slow on long texts, but plain.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(digits[::-1]))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_certain_kinds_match_plain_patterns():
    rng = random.Random(6)
    parts = ["a.b", "@", "x@y.org", ".", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (212) 555-0100",
             "+", " ", "-", "007", "é", "\n", "@@", "b@c", "_d@e-f.g.h_", "0000255.1.1.1", "phone", "12345678"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        want = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if passes(k, m[0])]
        got = [s[:3] for s in pii.find_spans(text) if s.kind in pii.CERTAIN]
        assert got == want, text


def test_checksums_and_context_decide_the_other_kinds():
    kinds = lambda text: [s.kind for s in pii.find_spans(text)]
    assert kinds("pay to GB82 WEST 1234 5698 7654 32 today") == ["iban"]
    assert kinds("pay to GB83 WEST 1234 5698 7654 32 today") == []
    assert kinds("call (030) 555-0199 now") == ["local_phone"]
    assert kinds("part (030) 555-0199 now") == []
    assert kinds("SSN 078-05-1120") == ["national_id"] and kinds("item 078-05-1120") == []


def test_account_numbers_end_where_the_next_word_begins():
    # Well-known sample numbers, in sentences made up for this test.
    german, british = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"
    found = lambda text: [text[s.start:s.end] for s in pii.find_spans(text) if s.kind == "iban"]
    for number in (german, british):
        for after in ("", " BIC COBADEFFXXX", " I paid", " 2024", " A", ", BIC", " Bank", "\n2024"):
            assert found(f"to {number}{after}") == [number], after
            assert found(f"REF AB12 {number}{after}") == [number], after
    assert found(f"{german} {british} {german}") == [german, british, german]
    assert found(german + "X") == found(german + "x") == found("X" + german) == []
    assert pii.redact_text(f"{german} BIC X") == "[IBAN] BIC X"


def test_secrets_need_entropy_and_context():
    # Made-up keys; the second one holds a valid card number.
    for key in ("9f86d081884c7d659a2feaa0c55ad015a3bf4f1b", "ab4539578763621486cdef0123456789", "wJalrXUtnFEMI/K7MDENG/bPxRfiCY" + "0" * 3):
        assert pii.redact_text(f'x token = "{key}" y') == 'x token = "[SECRET]" y'
        assert pii.redact_text(f"API_KEY={key}") == "API_KEY=[SECRET]"
        assert "secret" not in [s.kind for s in pii.find_spans(f"commit {key} y")]
    for plain in ("a1" * 20, "internationalisation-and-localisation", "12345678901234567890123"):
        assert "secret" not in [s.kind for s in pii.find_spans(f"the token {plain} y")]
    assert pii.entropy("aaaa") == 0 and pii.entropy("abcd") == 2


def test_long_texts_take_linear_time():
    assert pii.find_spans("a" * 2_000_000 + "@" + "1" * 2_000_000) == []


def test_report_and_redaction(spark):
    rows = [(1, "x a@b.org, 10.0.0.1", "k"), (2, None, "k"), (2, "", None), (None, "nothing here", "k")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, spans string")
    got = {(r.doc_id, len(r.spans)) for r in pii.personal_data(docs).collect()}
    assert got == {(1, 2), (2, 0), (None, 0)}
    clean = pii.redact(docs)
    assert clean.schema == docs.schema
    assert sorted(map(tuple, clean.collect()), key=repr) == sorted([(1, "x [EMAIL], [IP]", "k"), *rows[1:]], key=repr)
    assert pii.personal_data(docs.limit(0)).collect() == []
