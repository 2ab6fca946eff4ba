"""URL parts, rules and the trained filter. All addresses are made up."""

from __future__ import annotations

import random

from retailscope.llm import url_filter as uf


def test_parts_and_longest_rule(spark):
    cases = {
        "https://a.Example.ORG/es/x?q": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://badexample.org/en/12#/x": ("badexample.org", "/en/12", "org/", "allow"),
        "http://x.org": ("x.org", "", None, None), "http://x.com?a://b/de/": ("x.com", "", None, None),
        "//x.org/": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None),
        "a\nb://Q.com/de/\n1": ("q.com", "/de/\n1", "com/de/", "block"),
    }
    urls = uf.with_parts(spark.createDataFrame([(u,) for u in cases], "url string"))
    rule, verdict = uf.rule_columns(uf.RULES)
    for r in urls.select("url", "host", "path", rule.alias("r"), verdict.alias("v")).collect():
        assert tuple(r)[1:] == cases[r.url], r.url


def test_trees_learn_lexical_signs(spark):
    rng = random.Random(1)
    word = lambda n, letters: "".join(rng.choice(letters) for _ in range(n))

    def url(blocked: bool) -> str:
        if blocked:
            return f"http://{word(9, 'abc123-')}.{word(3, 'xyz')}.biz/{word(20, 'ab0123456789')}?u={word(9, '0123')}&v=1"
        return f"https://www.{word(7, 'abcdefghij')}.org/{word(6, 'abcdefghij')}/{word(5, 'klmnop')}.html"

    rows = [(url(i % 3 == 0), int(i % 3 == 0)) for i in range(900)]
    urls = uf.with_parts(spark.createDataFrame(rows, "url string, blocked int"))
    model = uf.train(urls.limit(600))
    judged = uf.judge(urls, model).collect()
    assert sum((r.verdict == "block") == bool(r.blocked) for r in judged) / len(judged) > 0.97
    clash = urls.limit(9).selectExpr("*", "1 AS features", "2 AS depth", "3 AS probability", "'x' AS rule")
    again = uf.judge(clash, model)
    assert again.columns == [*clash.columns[:-1], "rule", "blocked_score", "verdict"]
    assert {(r.features, r.depth, r.probability, r.rule) for r in again.collect()} == {(1, 2, 3, None)}
    assert uf.judge(clash.limit(0), model).count() == 0


def test_labels_of_one_kind_and_none(spark):
    urls = uf.with_parts(spark.createDataFrame([("http://a.org/", 0), (None, 0)], "url string, blocked int"))
    for labelled in (urls, urls.limit(0)):
        assert {r.verdict for r in uf.judge(urls, uf.train(labelled)).collect()} == {"allow"}


def test_pages_without_a_rule_are_judged_by_their_likeness(spark, tmp_path):
    """Long addresses full of digits are blocked by rule, short ones allowed; the
    addresses of example.net have no rule."""
    long = lambda i: f"{i * 7919 % 10**6:06d}/{i * 104729 % 10**8:08d}?id={i * 31337}&v=2"
    rows = [f"https://site{i % 9}.com/de/{long(i)}" for i in range(150)]
    rows += [f"https://site{i % 9}.com/fr/{'abcdefghij'[i % 10] * 3}" for i in range(150)]
    free = [f"https://example.net/xx/{long(i)}" for i in range(150)]
    free += [f"https://example.net/xx/{'abcdefghij'[i % 10] * 3}" for i in range(150)]
    spark.createDataFrame(list(enumerate(rows + free)), "page_id long, url string") \
        .write.parquet(str(tmp_path / "pages.parquet"))
    judged = {r.page_id: r for r in uf.page_verdicts(spark, str(tmp_path)).collect()}
    assert len(judged) == 600 and all(judged[i].rule is None for i in range(300, 600))
    assert [judged[i].verdict for i in range(300, 600)] == ["block"] * 150 + ["allow"] * 150


def test_suffix_shares_count_every_labelled_url(spark):
    """Sites differ in nothing but how often they are blocked; few of their URLs are sampled."""
    rows = [(f"http://s{site}.org/{i:03d}", int(site % 2)) for site in range(100, 160) for i in range(50)]
    urls = uf.with_parts(spark.createDataFrame(rows, "url string, blocked int"))
    judged = uf.judge(urls, uf.train(urls, max_urls=60)).collect()
    assert all((r.verdict == "block") == bool(r.blocked) for r in judged)
