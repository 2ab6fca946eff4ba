"""SimHash fingerprints and components against brute force."""

from __future__ import annotations

import random
import re

import xxhash

from retailscope.llm import simhash
from retailscope.llm.components import components


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(ids: list[int], linked) -> dict[int, int]:
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def test_documents_match_brute_force(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("The of AND \u00c9t\u00e9 cat sat mat ran far low".split()) for _ in range(400))
            for _ in range(4)]
    texts = [None, "", " \n", "One", "one", "Two words", "a\u00a0b c\u2003d"] + base
    for text in base * 8:
        words = text.split(" ")
        words[rng.randrange(400)] = "changed"
        texts.append(" ".join(words))
    documents = spark.createDataFrame([(3 * i, t, "x") for i, t in enumerate(texts)],
                                      "doc_id long, text string, fp string")
    prints = {3 * i: slow_fingerprint(t) for i, t in enumerate(texts)}
    expected = slow_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = simhash.near_duplicates(spark, documents).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{prints[i]:016x}", expected[i]) for i in prints}
    assert len(set(expected.values())) < len(texts) - 10
    kept = simhash.drop_near_duplicates(spark, documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_links_connect_every_pair_within_two_bits(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(20)}
    for v in list(values):
        values |= {v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(5)}
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    edges = simhash.links(spark.createDataFrame([(v,) for v in signed], "fp long"))
    found = {r.u: r.v for r in components(spark, edges).collect()}
    near = lambda a, b: ((a ^ b) & 2**64 - 1).bit_count() <= 2
    assert {v: found.get(v, v) for v in signed} == slow_components(signed, near)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 500)], "u long, v long")
    assert {tuple(r) for r in components(spark, edges).collect()} == {(i, 0) for i in range(1, 201)}


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(spark, documents).count() == 0


def test_repeated_rows_and_ids_lose_no_text(spark):
    a, b = "first made up text of some words", "another invented sentence that differs"
    rows = [(1, a, 0), (1, a, 0), (2, a, 0), (3, a, 0), (3, b, 0), (None, b, 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n int")
    kept = [tuple(r) for r in simhash.drop_near_duplicates(spark, documents).collect()]
    assert sorted(kept, key=str) == sorted([(1, a, 0), (3, a, 0), (3, b, 0), (None, b, 0)], key=str)
