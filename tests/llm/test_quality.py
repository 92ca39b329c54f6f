import zlib

import numpy as np
import pytest

from rainledger.llm.quality import (
    STATISTICS,
    QualityModel,
    fit_regularized_gaussians,
    text_statistics,
)
from rainledger.llm.queries import quality_scores
from tests.llm.corpus import (
    index_column_by_id,
    documents,
    labels,
    get_physical_plan,
    prose,
    read_sample_table,
    with_conflicting_columns,
    words,
)
from tests.support import get_sample_dir


def junk(seed, n_words):
    """Generate low-quality text: symbol-heavy, all caps or repetitive, depending on the seed."""
    tokens = words(seed, n_words)
    return [
        " >> ".join(tokens),
        "! ".join(tokens).upper(),
        " ".join(tokens[:1] * n_words),
    ][seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    texts = [(prose if seed % 2 else junk)(seed, 20 + 7 * seed) for seed in range(120)]
    docs_df = with_conflicting_columns(
        documents(spark, enumerate([*texts, None, " "])), "label statistics"
    )
    return QualityModel.fit(
        docs_df,
        labels(
            spark, [*[(n, n % 2) for n in range(200)], (1, None), (None, 0), (3, 1)]
        ),
    )


def test_text_statistics_match_hand_computed_values():
    text = "Go go GO go 42!\n# now."
    stats = dict(
        zip(STATISTICS, text_statistics(["go go go", text, "", "now."])[1], strict=True)
    )
    assert (
        np.exp(stats.pop("words")),
        np.exp(stats.pop("word_length")),
    ) == pytest.approx((17, 66 / 17))
    char_counts = {
        "capitals": 3,
        "digits": 2,
        "punctuation": 1,
        "exclamations": 1,
        "symbols": 1,
    }
    expected = {name: count / 66 for name, count in char_counts.items()}
    expected |= {
        "lines": 2 / 19,
        "echoed_words": 3 / 17,
        "repeated_words": 3 / 17,
        "repeated_trigrams": 1 / 17,
    }
    assert {name: np.sin(value) ** 2 for name, value in stats.items()} == pytest.approx(
        expected
    )


def test_cholesky_log_density_matches_direct_formula():
    rng = np.random.default_rng(1)
    classes = [
        rng.standard_normal((count, 3)) @ rng.standard_normal((3, 3)) + count / 30
        for count in (30, 90)
    ]
    covariances = [np.cov(points.T, bias=True) for points in classes]
    pooled_cov = 0.25 * covariances[0] + 0.75 * covariances[1]
    test_points = rng.standard_normal((5, 3))
    for points, cov, gaussian in zip(
        classes, covariances, fit_regularized_gaussians(classes, 0.3, 0.1), strict=True
    ):
        shrunk_cov = 0.9 * (0.7 * cov + 0.3 * pooled_cov) + 0.1 * np.trace(
            pooled_cov
        ) / 3 * np.eye(3)
        distances = [
            delta @ np.linalg.inv(shrunk_cov) @ delta
            for delta in test_points - points.mean(axis=0)
        ]
        expected = (
            np.log(len(points) / 120)
            - (np.log(np.linalg.det(shrunk_cov)) + np.array(distances)) / 2
        )
        assert gaussian.log_density(test_points) == pytest.approx(expected)


def test_separates_unseen_prose_from_low_quality_text(model):
    assert (
        model.probabilities([prose(seed, 80) for seed in range(500, 530)]).min() > 0.9
    )
    assert model.probabilities([junk(seed, 80) for seed in range(500, 530)]).max() < 0.1


def test_handles_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        " \n",
        prose(1, 60),
        prose(1, 60),
        f"{prose(2, 2000)} {junk(2, 300_000)}",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, zip([1, 2, 3, None, None, 5], texts, strict=True)),
        "score statistics",
    )
    scored_df = model.score(docs_df)
    assert (
        get_physical_plan(scored_df).count("ArrowEvalPython"),
        get_physical_plan(scored_df).count("Exchange"),
    ) == (1, 0)
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [0, 0, 0, 1, 1, 0], abs=0.05
    )
    assert (
        model.keep_good(docs_df).collect() == [(None, texts[3], "clash", "clash")] * 2
    )
    assert model.keep_good(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("given_labels", "expected"),
    [([], [1, 1, 0]), ([(1, 0), (2, 0)], [1, 1, 0]), ([(1, 1), (2, 0)], [1, 0, 0])],
)
def test_fit_handles_few_or_no_labels(spark, given_labels, expected):
    docs_df = documents(spark, [(1, prose(1, 50)), (2, junk(1, 50)), (3, None)])
    scored_df = QualityModel.fit(docs_df, labels(spark, given_labels)).score(docs_df)
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        expected, abs=1e-6
    )


def test_query_is_accurate_on_held_out_documents(spark):
    true_labels = index_column_by_id(read_sample_table("labels"), "quality")
    results = quality_scores(spark, get_sample_dir("sf0.01")).collect()
    assert len(results) == read_sample_table("documents").num_rows
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in results
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in results
    )
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in results
                if row.held_out and row.doc_id in true_labels
            ]
        )
        > 0.97
    )
