"""URL allow and block decisions: explicit rules first, boosted trees for the rest.

A rule names a host and a path prefix; it covers the host and its subdomains,
and the longest rule that fits decides. URLs that no rule covers are judged by
gradient-boosted trees over lexical features of the URL alone: length, depth,
digit ratio, character entropy, parameter count and how often URLs with the
same host suffix are blocked. The trees are trained from labelled URLs; the
suffix shares are counted over all of these.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.components import written
from retailscope.sources.tables import read_table

# Most labelled URLs the trees are trained on, taken by a hash of the URL.
TRAIN_URLS = 20_000
# Host suffixes whose blocked share is a feature, by their number of labels.
SUFFIXES = {"top_suffix": 1, "site_suffix": 2}
FEATURES = ["url_length", "host_length", "host_labels", "path_length", "depth", "digit_ratio",
            "hyphens", "parameters", "entropy", "top_suffix_rate", "site_suffix_rate"]


class Rule(NamedTuple):
    """Covers ``host``, its subdomains and paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def with_parts(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return urls.withColumns({"host": F.translate(part(1), upper, upper.lower()), "path": part(2)})


def rule_columns(rules: tuple[Rule, ...] | list[Rule]) -> tuple[Column, Column]:
    """The longest fitting rule as text and its verdict, from ``host`` and ``path``.

    The rules become one expression; keep the list to some hundreds.
    """
    ordered = sorted(rules, key=lambda r: (-len(str(r)), str(r)))
    host, path = F.col("host"), F.col("path")
    fits = [((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path) for r in ordered]
    pick = lambda value: F.coalesce(*[F.when(f, F.lit(value(r))) for f, r in zip(fits, ordered)],
                                    F.lit(None).cast("string"))
    return pick(str), pick(lambda r: r.verdict)


def _suffix(name: str) -> Column:
    """The host's last labels, as many as suffix ``name`` has."""
    return F.substring_index("host", ".", -SUFFIXES[name]).alias(name)


def _entropy(text: Column) -> Column:
    """Bits per character."""
    length = F.greatest(F.length(text), F.lit(1))
    share = lambda c: (F.length(text) - F.length(F.replace(text, c))) / length
    letters = F.filter(F.array_distinct(F.split(text, "")), lambda c: c != "")
    return F.aggregate(letters, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))


def suffix_rates(labelled: DataFrame, name: str, prior: float) -> DataFrame:
    """Blocked share of every host suffix of ``labelled``, drawn towards ``prior`` where URLs are few."""
    return labelled.groupBy(_suffix(name)).agg(
        ((F.sum("blocked") + 10 * prior) / (F.count("*") + 10)).alias(f"{name}_rate"))


def lexical_features(urls: DataFrame, rates: dict[str, DataFrame], prior: float, url: str = "url") -> DataFrame:
    """Add the columns of ``FEATURES`` to rows with ``url``, ``host`` and ``path``.

    ``rates`` has the blocked share by host suffix; suffixes it lacks get ``prior``.
    """
    text = F.coalesce(F.col(url), F.lit(""))
    columns = {
        "url_length": F.length(text), "host_length": F.length("host"),
        "host_labels": F.size(F.split("host", r"\.")), "path_length": F.length("path"),
        "depth": F.regexp_count("path", F.lit("/+[^/]")),
        "digit_ratio": F.regexp_count(text, F.lit("[0-9]")) / F.greatest(F.length(text), F.lit(1)),
        "hyphens": F.regexp_count("host", F.lit("-")),
        "parameters": F.regexp_count(text, F.lit("[?&][^=&#]+=")), "entropy": _entropy(text),
    }
    for name, table in rates.items():
        urls = urls.withColumn(name, _suffix(name)).join(table, name, "left").drop(name)
        columns[f"{name}_rate"] = F.coalesce(f"{name}_rate", F.lit(prior))
    return urls.withColumns({k: c.cast("double") for k, c in columns.items()})


class UrlModel(NamedTuple):
    """Trees and blocked shares by host suffix; without trees every URL gets ``prior``."""

    trees: GBTClassificationModel | None
    rates: dict[str, DataFrame]
    prior: float


def train(labelled: DataFrame, max_urls: int = TRAIN_URLS) -> UrlModel:
    """Fit on the rows of ``labelled`` (``url``, ``host``, ``path``, ``blocked``)
    whose ``blocked`` is 0 or 1, not null. All of them count for the suffix
    shares, at most ``max_urls`` for the trees. Labels of one kind, or none,
    give a model that answers their share."""
    rows = labelled.select("url", "host", "path", F.col("blocked").cast("double")).where("blocked IS NOT NULL")
    n, blocked = rows.agg(F.count("*"), F.coalesce(F.sum("blocked"), F.lit(0.0))).first()
    prior = blocked / n if n else 0.0
    if blocked in (0, n):
        return UrlModel(None, {}, prior)
    rates = {name: written(rows.sparkSession, suffix_rates(rows, name, prior), name) for name in SUFFIXES}
    sample = rows.orderBy(F.xxhash64("url"), "url").limit(max_urls).coalesce(1).persist()
    try:
        table = VectorAssembler(inputCols=FEATURES, outputCol="features") \
            .transform(lexical_features(sample, rates, prior)).select("features", "blocked")
        trees = GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=4, stepSize=0.3, seed=1)
        return UrlModel(trees.fit(table), rates, prior)
    finally:
        sample.unpersist()


def judge(urls: DataFrame, model: UrlModel, rules: tuple[Rule, ...] | list[Rule] = ()) -> DataFrame:
    """Add ``rule``, ``blocked_score`` and ``verdict`` to rows with ``url``, ``host``, ``path``.

    A null URL, or one without a scheme, has an empty host and path and is judged
    by the trees. A tie between trees (score 0.5) allows. Other columns stay, whatever
    their names, but for the three added ones, which are replaced; repeated rows give
    repeated results and an empty table an empty one.
    """
    rule, verdict = rule_columns(rules)
    kept = [F.col("row")[c].alias(c) for c in urls.columns if c not in ("rule", "blocked_score", "verdict")]
    urls = urls.select("url", "host", "path", F.struct("*").alias("row"))
    if model.trees is None:
        scored = urls.withColumn("blocked_score", F.lit(model.prior))
    else:
        assembled = VectorAssembler(inputCols=FEATURES, outputCol="features") \
            .transform(lexical_features(urls, model.rates, model.prior))
        scored = model.trees.transform(assembled) \
            .withColumn("blocked_score", vector_to_array("probability")[1])
    return scored.select(*kept, rule.alias("rule"), "blocked_score", F.coalesce(
        verdict, F.when(F.col("blocked_score") > 0.5, "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict. The trees learn from the
    URLs that a rule allows or blocks, and judge those that no rule covers."""
    pages = with_parts(read_table(spark, root, "pages").select("page_id", "url"))
    _, verdict = rule_columns(RULES)
    model = train(pages.withColumn("blocked", (verdict == "block").cast("double")))
    return judge(pages, model, RULES).select("page_id", "host", "path", "rule", "verdict", "blocked_score")
