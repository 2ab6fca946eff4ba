"""Spans of personal data against plain pattern search. All data is made up."""

from __future__ import annotations

import random
import re

from retailscope.llm import personal_data as pd

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def slow_spans(text: str) -> list[tuple[str, int, int]]:
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and max(map(int, m[0].split("."))) > 255
                    or kind == "card" and not (13 <= len(digits) <= 19 and pd.luhn(digits))
                    or kind == "phone" and not 9 <= len(digits) <= 15):
                continue
            out.append((kind, m.start(), m.end()))
    return out


def test_base_spans_match_plain_search():
    anchors, rng = pd.automaton(), random.Random(2)
    pieces = ["a@b.co", "@", ".", "..", "1", "25", "255", "300", "+", "-", " ", "  ", "(", ")", "x", "\u00e9", "\u0130",
              "4111 1111 1111 1111", "4111-1111-1111-1112", "1.2.3.4", "+49 (30) 123-4567", "a.b%c@d-e.f.g", "0",
              "\n", "\u0663", "user@host", "@x.y", "token = ", "\t"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
        found = [s for s in pd.find(text, anchors) if s[0] in pd.BASE_KINDS]
        assert found == slow_spans(text), repr(text)


def test_added_kinds_and_mask():
    text = "token = 'abcd1234efgh5678' IBAN: DE89 3704 0044 0532 0130 00 at ftp://joe:pw@files.example.org/x"
    spans = pd.find(text, pd.automaton())
    kinds = {k: text[a:b] for k, a, b in spans}
    assert kinds["secret"] == "abcd1234efgh5678"
    assert kinds["account"].startswith("DE89 3704")
    assert kinds["login_url"] == "ftp://joe:pw@files.example.org"
    assert "pw@" not in pd.mask(text, spans) and pd.mask(None, []) is None


def test_long_runs_take_linear_time():
    anchors = pd.automaton()
    for text in ("a" * 300_000 + "@ ", "1" * 300_000, "1." * 150_000, "+1" + " " * 300_000, "a@" * 100_000):
        assert isinstance(pd.find(text, anchors), list)


def test_scan_of_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 1), (3, "mail a@b.co", 1), (3, "mail a@b.co", 1)]
    found = pd.scan(spark.createDataFrame(rows, "doc_id long, text string, spans int")).collect()
    assert sorted((r.doc_id, [tuple(s) for s in r.spans]) for r in found) == [
        (1, []), (2, []), (3, [("email", 5, 11)]), (3, [("email", 5, 11)])]
