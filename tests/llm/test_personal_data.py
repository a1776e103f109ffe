"""Personal data. All addresses, numbers and accounts here are made up for the tests."""

import hashlib
import random
import re

from tablelens.llm.personal_data import KINDS, document_personal_data, find_spans, luhn, mask, mask_personal_data, mod97, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """The strict kinds by their patterns as they are written."""
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if fits:
                out.append((kind, *m.span()))
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


def strict(text):
    return [s[:3] for s in find_spans(text) if s[0] in PATTERNS]


def test_strict_kinds_match_their_patterns():
    pick = random.Random(5)
    parts = ["a.b", "x@y.zz", "@", ".", "-", "+1", " ", "(", ")", "12", "255", "256", "0", "é", "_", "%", "4111 1111 1111 1111", "378282246310005", "\n", "1.2.3.4", "555", "007"]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 14)))
        assert strict(text) == plain_spans(text), repr(text)


def test_long_texts_take_linear_time():
    for text in ("a" * 200_000, "1" * 200_000, "1." * 100_000, "a@" * 100_000, "+1(" * 50_000, "A1 " * 60_000):
        find_spans(text)


def test_checksums_and_context():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("DE89370400440532013000") and not mod97("DE88370400440532013000")
    spans = find_spans("Bank account DE89 3704 0044 0532 0130 00, SSN 123-45-6789")
    assert [s[0] for s in spans if s[0] not in PATTERNS] == ["iban", "national_id"]
    assert find_spans("part number 123-45-6789") == []
    near, far = (find_spans(f"{word} 4111111111111111")[0][3] for word in ("card", "word"))
    assert near > far
    text = "é mail a@b.cc or +1 (555) 010-9999!"
    assert mask(text, find_spans(text)) == "é mail <EMAIL> or <PHONE>!"


def test_accounts_end_where_their_country_says():
    german, british, french = "DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19", "FR1420041010050500013M02606"
    for account in (german, british, french):
        for after in ("", " BIC COBADEFFXXX", " 500 EUR", " I paid", "500", f" {german}"):
            text = f"Konto {account}{after}"
            spans = [text[a:b] for kind, a, b, _ in find_spans(text) if kind == "iban"]
            assert spans == [account, *([german] if german in after else [])], text
    text = f"XY12 {german} 500 EUR"
    assert mask(text, [s for s in find_spans(text) if s[0] == "iban"]) == "XY12 <IBAN> 500 EUR"


def test_odd_rows(spark):
    rows = [(1, None, 3), (None, "a@b.cc", None), (2, "", 0), (2, "x a@b.cc", 8), (2, "x a@b.cc", 8)]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, n_chars long, spans string")
    got = [(r["id"], len(r["spans"])) for r in personal_data(docs, "doc_id", "text").collect()]
    assert sorted(got, key=str) == sorted([(1, 0), (None, 1), (2, 0), (2, 1), (2, 1)], key=str)
    masked = mask_personal_data(spark, docs, "")
    assert masked.columns == docs.columns
    assert sorted(map(tuple, masked.collect()), key=str) == sorted(
        [(1, None, None, "s"), (None, "<EMAIL>", None, "s"), (2, "", 0, "s"), (2, "x <EMAIL>", 9, "s"), (2, "x <EMAIL>", 9, "s")], key=str
    )
    assert personal_data(docs.where("false"), "doc_id", "text").count() == 0


def test_query_over_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in document_personal_data(spark, sf001).collect():
        spans = plain_spans(texts[r["doc_id"]])
        assert [r[f"n_{kind}"] for kind in KINDS[:4]] == [sum(s[0] == kind for s in spans) for kind in KINDS[:4]]
        joined = ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)
        assert r["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert set(filter(None, joined.split(","))) <= set(r["spans"].split(","))
