"""Verdicts on URLs: listed rules first, then gradient-boosted trees.

A rule such as ``example.net/en/`` covers a host, its subdomains and all paths
that begin with the rule's.  URLs that a rule covers are labelled examples; the
trees learn from lexical features of a bounded sample of them and judge the rest.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.common import hashed_sample, let, lower_ascii, stored

FEATURES = ["url_length", "host_length", "depth", "labels", "digit_share", "hyphens", "parameters", "entropy",
            "suffix_share", "domain_share", "folder_share"]
_PARTS = r"://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> list[Column]:
    """``host`` (A-Z lower-cased) and ``path``; both empty without a ``://``."""
    url = F.coalesce(url, F.lit(""))
    return [lower_ascii(F.regexp_extract(url, _PARTS, 1)).alias("host"), F.regexp_extract(url, _PARTS, 2).alias("path")]


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that covers the URL, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rule_path = rule.partition("/")
        covers = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(covers, F.lit(rule)).otherwise(found)
    return found


def _share(text: Column, kept: str) -> Column:
    return F.char_length(F.regexp_replace(text, kept, "")) / F.greatest(F.char_length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, from one pass over the sorted text."""
    def of(chars: Column) -> Column:
        n = F.greatest(F.size(chars), F.lit(1))
        counts = F.transform(F.array_distinct(chars), lambda c: F.size(F.filter(chars, lambda d: d == c)))
        return F.aggregate(counts, F.lit(0.0), lambda total, k: total - k / n * F.log2(k / n))

    return let(F.filter(F.split(text, ""), lambda c: c != ""), of)


def _lexical(urls: DataFrame) -> DataFrame:
    """``urls`` (``url``, ``host``, ``path`` and more) with features and group keys."""
    url = F.coalesce("url", F.lit(""))
    labels = F.split("host", r"\.")
    return urls.withColumns({
        "url_length": F.char_length(url).cast("double"),
        "host_length": F.char_length("host").cast("double"),
        "depth": (F.size(F.split("path", "/")) - 1).cast("double"),
        "labels": F.size(labels).cast("double"),
        "digit_share": _share(url, "[^0-9]"),
        "hyphens": (F.size(F.split(url, "-")) - 1).cast("double"),
        "parameters": F.size(F.array_remove(F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "&"), "")).cast("double"),
        "entropy": _entropy(url),
        "suffix": F.element_at(labels, -1),
        "domain": F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), "."),
        "folder": F.coalesce(F.get(F.split("path", "/"), F.lit(1)), F.lit("")),
    })


class UrlModel:
    """Trees fitted on labelled URLs (``url``, ``host``, ``path``, ``blocked``).

    At most ``max_rows`` distinct URLs, the first by a hash, are fitted on.  Statistics of
    suffixes, domains and first folders are shares of blocked labelled URLs,
    drawn towards the overall share where they are rare.  If all labelled URLs
    carry one verdict, so does every URL; without any, nothing is blocked.
    """

    def __init__(self, labelled: DataFrame, max_rows: int = 20_000, trees: int = 10, depth: int = 4):
        sample = stored(_lexical(hashed_sample(labelled, max_rows)), "labelled-urls")
        self.rows, self.share = sample.agg(F.count("*"), F.avg(F.col("blocked").cast("double"))).first()
        self.share = self.share or 0.0
        self.statistics = {key: stored(
            sample.groupBy(key).agg(((F.sum(F.col("blocked").cast("double")) + 10 * self.share) / (F.count("*") + 10))
                                    .alias(f"{key}_share")), f"url-{key}") for key in ("suffix", "domain", "folder")}
        self.model = None
        if 0 < self.share < 1:
            self.model = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=depth, seed=1).fit(
                self._assembled(sample).withColumn("label", F.col("blocked").cast("double")).select("features", "label"))

    def _assembled(self, urls: DataFrame) -> DataFrame:
        for key, shares in self.statistics.items():  # at most max_rows keys each
            urls = urls.join(F.broadcast(shares), key, "left").fillna({f"{key}_share": self.share})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(urls)

    def score(self, urls: DataFrame) -> DataFrame:
        """``urls`` (``url``, ``host``, ``path`` and more) with ``blocked_share``."""
        columns = [F.col(c) for c in urls.columns]
        if self.model is None:
            return urls.withColumn("blocked_share", F.lit(float(self.share)))
        return self.model.transform(self._assembled(_lexical(urls))) \
            .select(*columns, vector_to_array("probability")[1].alias("blocked_share"))


def url_verdicts(pages: DataFrame, rules: dict[str, str], url_col: str = "url") -> DataFrame:
    """Judge every URL: by its longest rule (``rules`` maps a rule to ``allow`` or
    ``block``), else by the trees.

    Returns ``row`` (the input row), ``host``, ``path``, ``rule``, ``verdict`` and
    ``blocked_share``, the trees' estimate.  Null URLs count as empty.
    """
    urls = pages.select(F.struct("*").alias("row"), F.col(url_col).alias("url"), *host_and_path(F.col(url_col))) \
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocking = [rule for rule, verdict in rules.items() if verdict == "block"]
    labelled = urls.where(F.col("rule").isNotNull()).select("url", "host", "path", F.col("rule").isin(blocking).alias("blocked"))
    by_trees = F.when(F.col("blocked_share") >= 0.5, "block").otherwise("allow")
    return UrlModel(labelled).score(urls) \
        .select("row", "host", "path", "rule", F.when(F.col("rule").isNull(), by_trees)
                .when(F.col("rule").isin(blocking), "block").otherwise("allow").alias("verdict"), "blocked_share")
