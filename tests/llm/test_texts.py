import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rainledger.llm.samples import (
    hash_sample,
    sample_labelled_texts,
    take_smallest_hashes,
)
from rainledger.llm.texts import Characters, Words, map_texts, iter_text_slices
from tests.llm.corpus import documents, labels
from tests.support import to_sorted_tuples


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abAB éÉ\n\x00.漢\U0001d400", max_size=12), min_size=1, max_size=5)
)
def test_word_spans_match_regex_and_hashes_identify_lowercased_tokens(texts):
    characters = Characters(texts)
    words = Words(characters, r"\p{L}", alone=r"\p{Han}")
    pattern = regex.compile(r"\p{Han}|[^\P{L}\p{Han}]+")
    expected = [
        (i, match) for i, text in enumerate(texts) for match in pattern.finditer(text)
    ]
    text_offsets = characters.offsets[words.text_numbers]
    spans = zip(
        words.text_numbers,
        words.starts - text_offsets,
        words.ends - text_offsets,
        strict=True,
    )
    assert list(spans) == [(i, *match.span()) for i, match in expected]
    tokens = [match[0].lower() for _, match in expected]
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes, strict=True)))
    )


def test_slices_contain_each_text_intact_exactly_once():
    texts = ["", "x" * 3_000_000, *["y" * 300_000] * 9, ""]
    batches = list(iter_text_slices(pa.array(texts)))
    assert len(batches) > 3
    assert [text for _, batch in batches for text in batch] == texts
    assert all(
        texts[offset : offset + len(batch)] == batch for offset, batch in batches
    )


def test_map_texts_treats_null_as_empty_and_replaces_invalid_utf8(spark):
    # The second text is deliberately invalid UTF-8.
    docs_df = spark.range(2).select(
        F.when(F.col("id") == 1, F.unhex(F.lit("61ff62")).cast("string")).alias("text")
    )
    assert to_sorted_tuples(docs_df.select(map_texts(docs_df, pa.array, "STRING"))) == [
        ("",),
        ("a\ufffdb",),
    ]


def test_hash_range_prefilter_does_not_change_sample(spark):
    for n_rows in (0, 30, 50_000):
        assert (
            hash_sample(spark.range(n_rows), 200).collect()
            == take_smallest_hashes(spark.range(n_rows), 200).collect()
        )


def test_labelled_sample_is_bounded_deterministic_and_drops_invalid_or_duplicate_rows(
    spark,
):
    docs_df = documents(
        spark, [*[(i, f"text {i % 40}") for i in range(50)], (None, "unnamed")]
    )
    labels_df = labels(
        spark, [*[(i, 1) for i in range(500)], (1, None), (2, 7), (None, 0), (3, 1)]
    )
    assert to_sorted_tuples(sample_labelled_texts(docs_df, labels_df, 100)) == sorted(
        (f"text {i}", 1) for i in range(40)
    )
    sample = to_sorted_tuples(sample_labelled_texts(docs_df, labels_df, 10))
    assert 5 <= len(sample) <= 10
    assert sample == to_sorted_tuples(
        sample_labelled_texts(docs_df.repartition(3), labels_df.repartition(5), 10)
    )
