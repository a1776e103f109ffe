"""Personal data in texts: proposed by patterns, confirmed by checksums, scored by context.

Patterns propose spans. Payment cards must pass the Luhn sum and bank accounts (IBAN) the
remainder by 97; phone numbers and network addresses have limits of their own. Words nearby
that name the kind of data raise a span's score. Kinds with a strict form are always
reported; national identity numbers look like many other numbers, so they also need a
naming word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tablelens.sources.feeds import read_table

#: Kinds in the order that ranks spans with one start.
KINDS = ["email", "ip", "card", "phone", "iban", "national_id"]
#: Words that name a kind, looked for this many characters around a span.
CONTEXT_CHARS = 48
CONTEXT = {
    "email": r"e-?mail|contact|correo|courriel",
    "ip": r"\bip\b|address|host|server|adresse",
    "card": r"card|visa|master|credit|debit|carte|tarjeta|karte",
    "phone": r"phone|call|mobile|\btel|fax|tel[ée]fono|telefon|t[ée]l[ée]phone",
    "iban": r"iban|account|bank|konto|compte|cuenta",
    "national_id": r"\bssn\b|social security|national id|tax id|identity",
}
_NAMED = {kind: re.compile(pattern, re.IGNORECASE) for kind, pattern in CONTEXT.items()}
#: Score of a proposed span, what a passed checksum and a naming word add, and the least
#: score of a span that is reported.
PROPOSED = {"email": 0.7, "ip": 0.6, "card": 0.4, "phone": 0.6, "iban": 0.3, "national_id": 0.3}
CHECKED, NAMED, LEAST = 0.4, 0.3, 0.6

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN_HEAD = re.compile(r"\b[A-Z]{2}[0-9]{2}(?=\x20?[A-Z0-9])")
#: Countries by the length of their account numbers (IBAN).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT BL",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN = {
    country: re.compile(rf"[A-Z0-9](?:\x20?[A-Z0-9]){{{length - 1}}}")
    for length, countries in _IBAN_COUNTRIES.items()
    for country in countries.split()
}
#: For other countries: all capitals and digits that follow.
_OTHER_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}\b")
_NATIONAL = re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])")
_NO_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the digits pass the check sum of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN leaves the remainder 1."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their @ signs."""
    free, at = 0, text.find("@")
    while at >= 0:
        low = at
        while low > free and (text[low - 1].isascii() and (text[low - 1].isalnum() or text[low - 1] in "._%+-")):
            low -= 1
        domain = _DOMAIN.match(text, at + 1) if low < at else None
        if domain:
            free = domain.end()
            yield low, free
        at = text.find("@", at + 1)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers (IBAN) that pass their checksum, from left to right.

    The country says where a number ends, whatever capitals or digits come after it.
    """
    free = 0
    for head in _IBAN_HEAD.finditer(text):
        m = _IBAN.get(head[0][:2], _OTHER_IBAN).match(text, head.start())
        if m and m.start() >= free and mod97(m[0].replace(" ", "")):
            free = m.end()
            yield m.span()


def _proposed(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Kind, start, end and whether a checksum confirmed the span."""
    for start, end in _emails(text):
        yield "email", start, end, False
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span(), False
    for m in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span(), True
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
                yield "phone", *m.span(), False
    for start, end in _accounts(text):
        yield "iban", start, end, True
    for m in _NATIONAL.finditer(text):
        yield "national_id", *m.span(), False


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (exclusive, in code points) and score of each span, in order."""
    found = []
    for kind, start, end, checked in _proposed(text or ""):
        near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
        score = PROPOSED[kind] + CHECKED * checked + NAMED * bool(_NAMED[kind].search(near))
        if score >= LEAST:
            found.append((kind, start, end, round(min(score, 1.0), 2)))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def mask(text: str | None, spans: list[tuple[str, int, int, float]]) -> str | None:
    """``text`` with each span, or run of overlapping ones, replaced by its kind in brackets."""
    if not spans:
        return text
    out, at = [], 0
    for kind, start, end, _ in spans:
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


_SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def _scan(batches: Iterator[pa.RecordBatch], schema: pa.Schema, text_at: int, masked: bool) -> Iterator[pa.RecordBatch]:
    names = ("kind", "start", "end", "score")
    for batch in batches:
        texts = batch.column(text_at)
        spans = [find_spans(t.as_py()) for t in texts]
        columns = batch.columns
        if masked:
            columns[text_at] = pa.array([mask(t.as_py(), s) for t, s in zip(texts, spans)], schema.types[text_at])
        else:
            columns[text_at] = pa.array([[dict(zip(names, s)) for s in own] for own in spans], schema.types[text_at])
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def personal_data(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``spans`` (kind, start, end, score) of every row of ``docs``.

    A null or empty text has no spans; repeated rows have equal ones.
    """
    out = StructType([StructField("id", docs.schema[id_col].dataType), *StructType.fromDDL(f"spans {_SPANS}")])

    def scan(batches):
        return _scan(batches, to_arrow_schema(out), text_at=1, masked=False)

    return docs.select(id_col, text_col).mapInArrow(scan, out)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with personal data in ``text`` masked and ``n_chars`` counted anew."""
    schema, at = docs.schema, docs.columns.index("text")

    def scan(batches):
        return _scan(batches, to_arrow_schema(schema), text_at=at, masked=True)

    masked = docs.mapInArrow(scan, schema)
    if "n_chars" not in docs.columns:
        return masked
    counted = F.char_length("text").cast(schema["n_chars"].dataType)
    return masked.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), counted))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the strict kinds, and all spans."""
    found = personal_data(read_table(spark, data_dir, "documents"), "doc_id", "text")
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        F.col("id").alias("doc_id"),
        *[F.expr(f"bigint(size(filter(spans, s -> s.kind = '{kind}')))").alias(f"n_{kind}") for kind in KINDS[:4]],
        F.sha2(F.expr(listed.format("filter(spans, s -> s.kind IN ('email', 'ip', 'card', 'phone'))")), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"),
    )
