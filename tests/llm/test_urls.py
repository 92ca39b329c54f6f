"""All URLs in this module are synthetic test data."""

import random
import re

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from rainledger.llm.urls import ALLOW, BLOCK, UrlRule, UrlFilter, entropy
from tests.llm.corpus import (
    index_column_by_id,
    get_physical_plan,
    rows,
    with_conflicting_columns,
    words,
)
from tests.support import disable_coalescing_and_broadcast, to_sorted_tuples

RULES = [
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(ALLOW, "net", "/"),
]


def labelled_url(seed):
    """Return a (url, label) pair. Blocked URLs have a random host, many query parameters, or a bad TLD or extension."""
    rng, (domain, page) = random.Random(seed), words(seed, 2)
    variants = [
        (f"https://{domain}.example/{page}", 0),
        (f"https://www.{domain}.example/news/{page}.html?page=2", 0),
        (f"https://{domain}.example/{page}.pdf", 0),
        (f"https://{rng.getrandbits(48):012x}.example/{page}", 1),
        (f"https://{domain}.example/{page}?a=1&b=2&c=3&d=4", 1),
        (f"https://{domain}.invalid/{page}", 1),
        (f"https://{domain}.example/{page}.exe", 1),
    ]
    return variants[seed % len(variants)]


def make_labelled_urls_df(spark, records):
    return rows(spark, "url STRING, label INT", records)


def make_pages_df(spark, records):
    return rows(spark, "page_id LONG, url STRING", records)


@pytest.fixture(scope="module")
def fitted(spark):
    """Return a fitted UrlFilter and the underlying Spark ML model's scores for its training URLs."""
    original_fit = GBTClassifier.fit
    spark_ml_scores = {}

    def fit_and_score(estimator, train_df):
        model = original_fit(estimator, train_df)
        spark_ml_scores.update(
            model.transform(train_df)
            .select("url", vector_to_array(F.col("probability"))[1])
            .collect()
        )
        return model

    records = [
        *map(labelled_url, range(700)),
        labelled_url(0),
        (None, 1),
        ("https://a.example/", None),
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(GBTClassifier, "fit", fit_and_score)
        return (
            UrlFilter.fit(
                with_conflicting_columns(
                    make_labelled_urls_df(spark, records), "host features"
                ),
                max_labels=500,
            ),
            spark_ml_scores,
        )


def test_sql_tree_scores_match_spark_ml(spark, fitted):
    url_filter, expected = fitted
    scores = index_column_by_id(
        url_filter.judge(make_pages_df(spark, enumerate(expected))), "score", "page_id"
    )
    assert len(expected) == 500
    assert [scores[page_id] for page_id in range(500)] == pytest.approx(
        list(expected.values()), abs=1e-12
    )


def test_classifies_unseen_urls_accurately_without_udfs(spark, fitted):
    unseen = {seed: labelled_url(seed) for seed in range(1000, 1350)}
    with disable_coalescing_and_broadcast(spark):
        classified_df = fitted[0].judge(
            make_pages_df(spark, [(seed, url) for seed, (url, _) in unseen.items()])
        )
        verdicts = index_column_by_id(classified_df, "verdict", "page_id")
        assert not re.search(
            "Python|Pandas|Arrow|UDF|Broadcast", get_physical_plan(classified_df)
        )
    assert (
        np.mean(
            [(verdicts[seed] == BLOCK) == label for seed, (_, label) in unseen.items()]
        )
        > 0.97
    )


def test_longest_matching_rule_takes_precedence(spark, fitted):
    cases = {
        "http://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "x://net/\nline#/en/": ("net", "/\nline", "net/"),
        "http://example.net": ("example.net", "", None),
        "http://example.net?to=http://b.net/": ("example.net", "", None),
        "http://example.net:80/en/": ("example.net:80", "/en/", None),
        "http://É.internet/": ("É.internet", "/", None),
        "example.net/en/": ("", "", None),
    }
    results = sorted(
        fitted[0].judge(make_pages_df(spark, enumerate(cases)), RULES).collect()
    )
    assert [row[1:4] for row in results] == list(cases.values())
    assert [row.verdict for row in results[:4]] == [ALLOW, BLOCK, BLOCK, BLOCK]
    assert all(
        row.verdict == (BLOCK if row.score >= 0.5 else ALLOW) for row in results[4:]
    )


def test_handles_edge_case_rows(spark, fitted):
    long_path = "/a.b" * 100_000
    records = [
        (1, None),
        (2, ""),
        (3, "://"),
        (4, "x://a.net/"),
        (4, "x://a.net/"),
        (None, f"x://b{long_path}"),
    ]
    results = to_sorted_tuples(
        fitted[0].judge(
            with_conflicting_columns(
                make_pages_df(spark, records), "host path rule score parts"
            ),
            RULES,
        )
    )
    expected = [
        *[(page_id, "", "", None) for page_id in (1, 2, 3)],
        *[(4, "a.net", "/", "net/")] * 2,
    ]
    assert [row[:4] for row in results] == [*expected, (None, "b", long_path, None)]
    assert results[0][4:] == results[1][4:]
    assert all(
        verdict in (ALLOW, BLOCK) and 0 <= score <= 1 for *_, verdict, score in results
    )
    assert fitted[0].judge(make_pages_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("records", "verdict"),
    [([], ALLOW), ([("x://a", 0)], ALLOW), ([("x://a", 1)], BLOCK)],
)
def test_fit_handles_fewer_than_two_classes(spark, records, verdict):
    assert (
        UrlFilter.fit(make_labelled_urls_df(spark, records))
        .judge(make_pages_df(spark, [(1, "x://b")]))
        .first()
        .verdict
        == verdict
    )


def test_entropy_counts_code_points(spark):
    texts_df = rows(spark, "text STRING", zip(["", "aaaa", "abab", "aab\U0001f327"]))
    assert [
        row[0] for row in texts_df.select(entropy(F.col("text"))).collect()
    ] == pytest.approx([0, 0, 1, 1.5])
