"""Spelling variants against brute force on small made-up texts."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from retailscope.llm import spelling


def slow_words(rows) -> Counter:
    found = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            check = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if check % 199 == 0:
                run = run[:check % len(run)] + run[check % len(run) + 1:]
            found[run] += 1
    return Counter({w: n for w, n in found.items() if len(w) >= 6 and n >= 5})


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def slow_groups(words: Counter) -> dict:
    rows = {}
    for w, n in words.items():
        near = [v for v in words if one_edit(w, v)]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        rows[w] = [best if best and words[best] >= 5 * n else None, None, n, len(near)]
    for w, row in rows.items():
        last = w
        while rows[last][0]:
            last = rows[last][0]
        row[1] = last
        row.append(words[row[0]] if row[0] else None)
    return {w: tuple(r) for w, r in rows.items()}


def made_up_texts(seed: int) -> list[tuple[int | None, str | None]]:
    rng = random.Random(seed)
    words = ["aaaaaa", "aaaaaaa", "aaaaaaaa", "aaaaaaaaaa", "abcdef", "abcdeg", "ABCDEF", "Étation", "étation",
             "short", "a" * 3000, "a" * 3001, "Āletters", "won't-matter"]
    for _ in range(40):
        word = "".join(rng.choice("abé÷") for _ in range(rng.randrange(5, 10)))
        words += [word] * rng.choice([1, 1, 6, 40])
    rows = [(i, " ".join(rng.choice(words) + rng.choice(["", ".", "1", "\n", "€"]) for _ in range(60))) for i in range(150)]
    return [*rows, rows[0], (None, rows[1][1]), (900, None), (901, ""), (902, " . ")]


def test_matches_brute_force(spark):
    for seed in range(2):
        rows = made_up_texts(seed)
        found = spelling.group_variants(spark, spark.createDataFrame(
            [(*r, "x") for r in rows], "doc_id long, text string, word string"))
        assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        result = found.collect()
        assert {r.word: tuple(r)[1:] for r in result} == slow_groups(slow_words(rows))
        assert len({r.word for r in result}) == len(result)


def test_large_groups_are_split_exactly(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("ab") for _ in range(rng.randrange(6, 12))): rng.randrange(5, 9) for _ in range(900)}
    found = spelling.near_words(spark.createDataFrame(list(words.items()), "word string, n long"), group_size=20)
    slow = {w: [v for v in words if one_edit(w, v)] for w in words}
    want = {w: (len(v), min(v, key=lambda x: (-words[x], x))) for w, v in slow.items() if v}
    assert {r.word: (r.n_near, r.near) for r in found.collect()} == want


def test_no_documents(spark):
    assert spelling.group_variants(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
