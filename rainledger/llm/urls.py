"""URL filtering using rules and gradient-boosted trees over lexical features.

Spark ML fits the trees on a bounded sample of labelled URLs. The trees are then compiled to one SQL expression, so
inference is a projection plus two lookup joins for suffix statistics: no data leaves the JVM, and no model is invoked.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.functions.costly import evaluate_once
from rainledger.llm.samples import hash_sample
from rainledger.operators.rows import alias_columns
from rainledger.sources.storage import staged

ALLOW, BLOCK = "allow", "block"

_SUFFIXES = ("host_suffix", "path_suffix")
_SUFFIX_FEATURES = [
    f"{suffix}_{statistic}"
    for suffix in _SUFFIXES
    for statistic in ("urls", "block_rate")
]
# Pseudocount of URLs used to smooth each suffix's block rate towards the overall rate.
_PRIOR_URLS = 20
_ROWS_PER_FITTING_TASK = 10_000
_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlFilter:
    """A fitted URL classifier: a SQL expression for the log-odds of blocking, and suffix statistics of labelled URLs."""

    log_odds_sql: str
    suffix_counts: dict[str, DataFrame]
    block_rate: float

    @classmethod
    def fit(
        cls,
        labelled_urls: DataFrame,
        max_labels: int = 100_000,
        n_trees: int = 16,
        max_depth: int = 4,
        step_size: float = 0.3,
    ) -> UrlFilter:
        """Fit a filter on the columns `url` and `label` (1 to block, 0 to allow).

        Suffix statistics use all labelled URLs; the trees are trained on a sample of at most `max_labels`. Rows are
        deduplicated, and other label values and null URLs are ignored. With only one class, every URL is assigned
        that class; with no labels, every URL is allowed.
        """
        valid_rows = labelled_urls.filter(
            F.col("label").isin(0, 1) & F.isnotnull("url")
        )
        examples = staged(
            valid_rows.select("url", F.col("label").cast("int")).distinct()
        )
        counts = {
            suffix: staged(_suffix_counts(_with_url_parts(examples), suffix))
            for suffix in _SUFFIXES
        }
        n_urls, block_rate = examples.agg(
            F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))
        ).first()
        if block_rate in (0.0, 1.0):
            return cls("10D" if block_rate else "-10D", counts, block_rate)
        n_partitions = -(-min(n_urls, max_labels) // _ROWS_PER_FITTING_TASK)
        sample = _with_features(hash_sample(examples, max_labels), counts, block_rate)
        feature_names = [*_lexical_features(), *_SUFFIX_FEATURES]
        training_data = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(_repartition_deterministically(sample, n_partitions))
        model = GBTClassifier(
            maxIter=n_trees, maxDepth=max_depth, stepSize=step_size, seed=42
        ).fit(training_data)
        tree_exprs = [
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), feature_names)
            for tree in model.trees
        ]
        terms = [
            f"{2 * weight!r}D * {tree}"
            for weight, tree in zip(model.treeWeights, tree_exprs, strict=True)
        ]
        return cls(" + ".join(terms), counts, block_rate)

    def judge(
        self, pages: DataFrame, rules: Sequence[UrlRule] = (), min_score: float = 0.5
    ) -> DataFrame:
        """Classify each row of `pages`, returning `page_id`, `host`, `path`, `rule`, `verdict` and the model's `score`.

        The longest matching rule takes precedence, with ties broken by rule order. If none matches, `rule` is null and
        the `url` is blocked if its score is at least `min_score`. The host follows the first `://` and has A-Z
        lowercased. A URL without `://` has an empty host and path, and a null URL is treated as empty. URLs are never
        truncated, ids are passed through, other columns are ignored, and empty input returns no rows.
        """
        features = _with_features(
            pages.select("page_id", "url"), self.suffix_counts, self.block_rate
        )
        scored = features.withColumn(
            "score", 1 / (1 + F.exp(-F.expr(self.log_odds_sql)))
        )
        rule_decisions = [
            F.when(
                rule.fits(F.col("host"), F.col("path")),
                F.lit([rule.name, rule.verdict]),
            )
            for rule in sorted(rules, key=lambda rule: -len(rule.name))
        ]
        model_verdict = F.when(F.col("score") >= min_score, BLOCK).otherwise(ALLOW)
        decision = F.coalesce(*rule_decisions, F.array(F.lit(None), model_verdict))
        return scored.select(
            "page_id",
            "host",
            "path",
            decision[0].alias("rule"),
            decision[1].alias("verdict"),
            "score",
        )


def _with_url_parts(urls: DataFrame) -> DataFrame:
    """Add `host`, `path`, `query`, and the suffixes: the host's last label and the path's file extension."""
    host, path = (
        F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parts = {
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
        "query": F.regexp_extract("url", r"^[^?#]*\?([^#]*)", 1),
    }
    suffixes = {
        "host_suffix": F.substring_index(F.substring_index("host", ".", -1), ":", 1),
        "path_suffix": F.lower(F.regexp_extract("path", r"\.([A-Za-z0-9]{1,8})$", 1)),
    }
    parsed = urls.withColumn("url", F.coalesce("url", F.lit(""))).withColumn(
        "parts", evaluate_once(F.struct(*alias_columns(parts)))
    )
    return parsed.select(*urls.columns, "parts.*").withColumns(suffixes)


def _lexical_features() -> dict[str, Column]:
    url, host, path, query = map(F.col, ("url", "host", "path", "query"))
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": _count_matches(host, r"[^.]+"),
        "path_depth": _count_matches(path, "[^/]+"),
        "digit_ratio": _count_matches(url, "[0-9]")
        / F.greatest(F.length(url), F.lit(1)),
        "host_digit_ratio": _count_matches(host, "[0-9]")
        / F.greatest(F.length(host), F.lit(1)),
        "host_hyphens": _count_matches(host, "-"),
        "escapes": _count_matches(url, "%[0-9A-Fa-f]{2}"),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": _count_matches(query, "[^&]+"),
        "parameters_with_value": _count_matches(query, "=[^&]+"),
        **{f"{suffix}_length": F.length(suffix) for suffix in _SUFFIXES},
    }


def entropy(text: Column) -> Column:
    """Return the Shannon entropy of a text's characters in bits, or 0 for an empty text."""

    def char_probability(character: Column) -> Column:
        return 1 - F.length(F.replace(text, character)) / F.length(text)

    probabilities = F.transform(
        F.array_remove(F.array_distinct(F.split(text, "")), ""), char_probability
    )
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _suffix_counts(examples: DataFrame, suffix: str) -> DataFrame:
    return examples.groupBy(suffix).agg(
        F.count("*").alias(f"{suffix}_urls"), F.sum("label").alias(f"{suffix}_blocked")
    )


def _with_features(
    urls: DataFrame, suffix_counts: dict[str, DataFrame], block_rate: float
) -> DataFrame:
    """Add URL parts, suffix statistics and lexical features.

    The counts are materialised tables, so Spark broadcasts them if they are small and otherwise splits skewed partitions.
    """
    features = _with_url_parts(urls)
    for suffix, counts in suffix_counts.items():
        n_urls, n_blocked = (
            F.coalesce(f"{suffix}_{name}", F.lit(0)) for name in ("urls", "blocked")
        )
        smoothed_rate = (n_blocked + _PRIOR_URLS * block_rate) / (n_urls + _PRIOR_URLS)
        statistics = {f"{suffix}_urls": n_urls, f"{suffix}_block_rate": smoothed_rate}
        features = features.join(counts, suffix, "left").withColumns(statistics)
    return features.withColumns(_lexical_features())


def _repartition_deterministically(sample: DataFrame, n_partitions: int) -> DataFrame:
    """Partition and sort the bounded sample by row values alone, so that training is reproducible."""
    return (
        sample.repartition(n_partitions, "url")
        .sortWithinPartitions("url", "label")
        .coalesce(n_partitions)
    )


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert the lines of a Spark ML tree's debug string to nested CASE expressions."""
    line = next(lines).strip()
    split = _SPLIT_PATTERN.fullmatch(line)
    if split is None:
        return f"{float(line.removeprefix('Predict: '))!r}D"
    left_sql = _tree_to_sql(lines, feature_names)
    _ = next(lines)
    right_sql = _tree_to_sql(lines, feature_names)
    return f"CASE WHEN {feature_names[int(split[1])]} <= {float(split[2])!r}D THEN {left_sql} ELSE {right_sql} END"
