"""The insults in this module and their obfuscated spellings are synthetic test data."""

import math
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rainledger.llm.lexicon import TermMatcher, fold
from rainledger.llm.queries import toxicity_scores
from rainledger.llm.toxicity import ToxicityLexicon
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

MANUAL_LEXICON = ToxicityLexicon.of(
    {"dolt*": 4.0, "ass": 4.0, "shut up": 2.0}, exceptions=["wild ass"], bias=-3.0
)


def scores(spark, lexicon, *texts):
    return [
        row.score for row in lexicon.score(documents(spark, enumerate(texts))).collect()
    ]


@pytest.mark.parametrize(
    "disguised",
    [
        "DOLTS",
        "d0l75",
        "do1ts",
        "ԁоltѕ",
        "ｄｏｌｔｓ",
        "do\u200bl\u0336ts",
        "𝐝𝐨𝐥𝐭𝐬",
        "(dolts!)",
    ],
)
def test_fold_normalizes_obfuscated_spellings(disguised):
    assert fold([disguised]) == fold(["dolts"])


def test_fold_maps_symbols_to_letters_only_within_words():
    assert fold(["a$$, ba$$ed w!t $ money$$$ now!! @ home"]) == [
        " ass bassed wit money now home "
    ]


def test_fold_preserves_text_and_word_boundaries():
    assert fold(["", "b@d,\n\n$cum é!", "\n", "x"]) == [" ", " bad scum é ", " ", " x "]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab ", min_size=1, max_size=4), unique=True, max_size=6),
    st.text("ab ", max_size=30),
)
def test_term_matcher_finds_every_occurrence(terms, text):
    starts = [
        (i, match.start())
        for i, term in enumerate(terms)
        for match in re.finditer(f"(?={term})", text)
    ]
    assert sorted(TermMatcher(terms).matches(text)) == [
        (i, start, start + len(terms[i])) for i, start in starts
    ]


def test_score_sums_weights_outside_exceptions_and_normalizes_by_length(spark):
    cases = {
        "a classic assessment": (0, 3),
        "The wild  ass grazes.": (0, 4),
        "wild ass, you a55": (4, 4),
        "Shut up, d0ltish dolts!": (10, 4),
        "dolt " + "word " * 349: (4, 350),
    }
    expected = [
        1 / (1 + math.exp(3 - weight * 10 / math.sqrt(n_words + 50)))
        for weight, n_words in cases.values()
    ]
    assert scores(spark, MANUAL_LEXICON, *cases) == pytest.approx(expected)


def test_fit_learns_terms_stems_and_exceptions(spark):
    toxic = [
        f"{prose(n, 30)} {'zorg' if n % 2 else 'quaz' + 'xyzwv'[n % 5]} {prose(n + 99, 9)}"
        for n in range(40)
    ]
    clean = [prose(n, 40) + " mount zorg" * (n % 100 == 0) for n in range(200, 600)]
    texts = [*toxic, *clean, None, ""]
    labels_df = labels(
        spark, [*[(n, int(n < 40)) for n in range(len(texts))], (0, None), (None, 1)]
    )
    lexicon = ToxicityLexicon.fit(
        with_conflicting_columns(documents(spark, enumerate(texts)), "label term"),
        labels_df,
    )
    unseen = [
        f"{prose(1000, 30)} {suffix}"
        for suffix in ("Z0RG", "quazzing", "mount zorg", "")
    ]
    assert [score > 0.5 for score in scores(spark, lexicon, *unseen)] == [
        True,
        True,
        False,
        False,
    ]


def test_fit_learns_stem_despite_incidental_matches_in_long_clean_texts(spark):
    def make_insults(seed, count):
        return "".join(f" quaz{suffix}" for suffix in words(seed, count))

    toxic = [prose(n, 40) + make_insults(n, 4) for n in range(20)]
    clean = [
        prose(n, 2000) + make_insults(n, 1) if n % 4 == 0 else prose(n, 40)
        for n in range(100, 300)
    ]
    labels_df = labels(spark, [(n, int(n < 20)) for n in range(220)])
    lexicon = ToxicityLexicon.fit(documents(spark, enumerate(toxic + clean)), labels_df)
    unseen = [prose(1000, 40) + " quazx quazy quazw", prose(1001, 2000) + " quazx"]
    assert [score > 0.5 for score in scores(spark, lexicon, *unseen)] == [True, False]


def test_fit_does_not_learn_prefix_of_single_toxic_word(spark):
    texts = [
        prose(n, 40) + " zorgon" * 2 * (0 < n < 20) + " zorro" * (n == 0)
        for n in range(200)
    ]
    labels_df = labels(spark, [(n, int(n < 20)) for n in range(200)])
    lexicon = ToxicityLexicon.fit(documents(spark, enumerate(texts)), labels_df)
    assert [term for term in lexicon.weights if term.startswith(" zor")] == [" zorgon "]


def test_handles_edge_case_rows(spark):
    texts = [None, "", "dolt", "dolt", prose(1, 250_000) + " dolt" * 100]
    docs_df = with_conflicting_columns(
        documents(spark, zip([1, 2, 3, 3, None], texts, strict=True)),
        "score terms label",
    )
    scored_df = MANUAL_LEXICON.score(docs_df)
    assert scored_df.columns == docs_df.columns
    assert (
        get_physical_plan(scored_df).count("ArrowEvalPython"),
        get_physical_plan(scored_df).count("Exchange"),
    ) == (1, 0)
    assert [(row.score > 0.5, len(row.terms)) for row in scored_df.collect()] == [
        (False, 0)
    ] * 2 + [(True, 1)] * 3
    assert MANUAL_LEXICON.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("given_labels", [[], [(1, 1), (2, 1)], [(1, 1), (2, 0)]])
def test_predicts_non_toxic_with_too_few_labels(spark, given_labels):
    lexicon = ToxicityLexicon.fit(
        documents(spark, [(1, "dolt"), (2, "you dolt")]), labels(spark, given_labels)
    )
    assert 0 < scores(spark, lexicon, "dolt")[0] < 0.5


def test_query_is_accurate_on_held_out_documents(spark):
    true_labels = index_column_by_id(read_sample_table("labels", "sf0.1"), "toxic")
    results = toxicity_scores(spark, get_sample_dir("sf0.1")).collect()
    assert len(results) == read_sample_table("documents", "sf0.1").num_rows
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in results
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in results
    )
    held_out = [row for row in results if row.held_out]
    assert (
        np.mean([row.predicted for row in held_out if true_labels.get(row.doc_id) == 1])
        > 0.9
    )
    assert (
        np.mean([row.predicted for row in held_out if true_labels.get(row.doc_id) == 0])
        < 0.01
    )
