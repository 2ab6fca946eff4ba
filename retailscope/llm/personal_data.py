"""Personal data in whole texts, found by anchor expansion.

One Aho-Corasick pass finds the anchors: at-signs, digits, plus signs, URL
schemes and cues such as ``token`` or ``password``. Around each anchor a small
deterministic parser expands and checks the span. Every parser moves forward
only, so a text costs linear time however long its runs are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.sources.tables import read_table

# Kinds in output order. The first four are the base kinds.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = BASE_KINDS + ("account", "secret", "login_url")

SCHEMES = ("http://", "https://", "ftp://", "ssh://")
SECRET_CUES = ("token", "secret", "password", "passwd", "api_key", "apikey", "api-key",
               "access_key", "private_key")
ACCOUNT_CUES = ("iban", "account", "acct", "ssn", "passport")

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMERIC = re.compile(r"[0-9 ().+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"['\"]?\s{0,3}[:=]\s{0,3}['\"]?([A-Za-z0-9_+/=.~-]{12,})")
_ACCOUNT = re.compile(r"(?:\s{0,3}(?:number|no\.?|nr\.?|#))?\s{0,3}[:=#]?\s{0,3}"
                      r"([A-Za-z]{0,4}[0-9](?:[ -]?[A-Za-z0-9]){5,33})(?![A-Za-z0-9])")
_LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+@[A-Za-z0-9.-]+")

Span = tuple[str, int, int]


def automaton() -> ahocorasick.Automaton:
    """Anchors to (group, length). Cues are matched on lower-cased text."""
    found = ahocorasick.Automaton()
    for group, keys in (("at", ("@",)), ("digit", "0123456789"), ("scheme", SCHEMES),
                        ("secret", SECRET_CUES), ("account", ACCOUNT_CUES)):
        for key in keys:
            found.add_word(key, (group, len(key)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn check."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = ord(c) - 48
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def _lower(text: str) -> str:
    """``text`` in lower case with the same positions: only a dotted capital I
    would become two characters, so it is replaced first."""
    return text.replace("\u0130", "i").lower()


def _email(text: str, at: int, after: int) -> tuple[int, int] | None:
    """Expand an at-sign: the local part back to ``after`` at most, then the domain."""
    start = at
    while start > after and _is_local(text[start - 1]):
        start -= 1
    domain = _DOMAIN.match(text, at + 1)
    return (start, domain.end()) if start < at and domain else None


def _is_local(c: str) -> bool:
    return c in "._%+-" or (c.isascii() and c.isalnum())


def _numbers(text: str, start: int, end: int) -> Iterator[Span]:
    """Addresses, cards and phones in a run of digits and their separators."""
    for m in _IP.finditer(text, start, end):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text, start, end):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield "card", m.start(), m.end()
    for m in _PHONE.finditer(text, start, end):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield "phone", m.start(), m.end()


def find(text: str | None, anchors: ahocorasick.Automaton) -> list[Span]:
    """All spans (kind, start, end) by kind as in ``KINDS``, then start; positions
    are code points, ends exclusive. Null is treated as empty."""
    if not text:
        return []
    spans: list[Span] = []
    numbers_to = email_to = secret_to = account_to = 0
    for last, (group, size) in anchors.iter(_lower(text)):
        start, end = last - size + 1, last + 1
        if group == "digit":
            if last >= numbers_to:
                while start > numbers_to and text[start - 1] in " ().+-":
                    start -= 1
                numbers_to = _NUMERIC.match(text, end).end()
                spans += _numbers(text, start, numbers_to)
        elif group == "at":
            if start >= email_to and (found := _email(text, start, email_to)):
                spans.append(("email", *found))
                email_to = found[1]
        elif group == "scheme":
            if m := _LOGIN.match(text, end):
                spans.append(("login_url", start, m.end()))
        elif group == "secret":
            if end > secret_to and (m := _SECRET.match(text, end)):
                spans.append(("secret", *m.span(1)))
                secret_to = m.end()
        elif end > account_to and (m := _ACCOUNT.match(text, end)):
            spans.append(("account", *m.span(1)))
            account_to = m.end()
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def written_form(spans: list[Span]) -> str:
    """Spans as comma-joined ``kind:start:end``."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def mask(text: str | None, spans: list[Span]) -> str | None:
    """``text`` with every span replaced by its kind in angle brackets."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return None if text is None else "".join(out) + text[at:]


def scan(documents: DataFrame) -> DataFrame:
    """``doc_id`` and all ``spans`` (array of kind, start, end) of each document.

    Null and empty texts have no span; repeated rows give repeated results;
    other columns are ignored.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = automaton()
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find(t.as_py(), anchors)]
                     for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(kind))],
                                             names=["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, and all spans."""
    found = scan(read_table(spark, root, "documents"))
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(joined(of(*BASE_KINDS)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
