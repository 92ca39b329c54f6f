import random
import re
from itertools import combinations, pairwise

import pytest

from rainledger.llm import decontamination
from rainledger.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from rainledger.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    index_column_by_id,
    documents,
    prose,
    rows,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import (
    disable_coalescing_and_broadcast,
    get_sample_dir,
    to_sorted_tuples,
)

BENCHMARK_TOKENS = [f"item{i}" for i in range(20)]
BENCHMARK_PASSAGE = " ".join(BENCHMARK_TOKENS)


def benchmark(spark, records):
    return rows(spark, "item_id LONG, text STRING", records)


def has_overlap_reference(doc, item, window=13, min_matches=11):
    for shift in range(-len(item), len(doc)):
        matches = [
            0 <= i + shift < len(doc) and doc[i + shift] == word
            for i, word in enumerate(item)
        ]
        if len(item) >= 8 and any(
            sum(matches[i : i + window]) >= min(min_matches, len(item))
            for i in range(len(item))
        ):
            return True
    return False


@pytest.mark.parametrize("filter_bits", [1 << 30, 64])
def test_overlaps_match_brute_force_even_with_saturated_bloom_filter(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination._BloomFilter, "_MAX_BITS", filter_bits)
    rng = random.Random(1)
    items = [rng.choices("abc", k=rng.randint(6, 22)) for _ in range(14)]
    docs = [rng.choices("abc", k=rng.randint(0, 70)) for _ in range(150)]
    expected = {
        (d, i)
        for d in range(len(docs))
        for i in range(len(items))
        if has_overlap_reference(docs[d], items[i])
    }
    overlaps_df = find_overlaps(
        documents(spark, enumerate(map(" ".join, docs))),
        benchmark(spark, enumerate(map(" ".join, items))),
    )
    assert 20 < len(expected) < 300
    assert set(to_sorted_tuples(overlaps_df.select("doc_id", "item_id"))) == expected


def test_overlap_allows_two_substitutions_but_not_three(spark):
    patterns = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("other" if i in pattern else BENCHMARK_TOKENS[i] for i in range(13))
        for pattern in patterns
    ]
    flagged_df = flag_contaminated(
        documents(spark, enumerate(texts)), benchmark(spark, [(0, BENCHMARK_PASSAGE)])
    )
    assert index_column_by_id(flagged_df, "contaminated") == {
        doc_id: len(pattern) == 2 for doc_id, pattern in enumerate(patterns)
    }


def test_spans_count_code_points_and_ignore_case_and_punctuation(spark):
    obfuscated = ", ".join(
        [*BENCHMARK_TOKENS[:9], "swapped", *BENCHMARK_TOKENS[10:]]
    ).upper()
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E14)))
    docs_df = documents(
        spark, [(1, f"\U0001f327 é {obfuscated}! And more."), (2, f"前{cjk_text}後")]
    )
    overlaps_df = find_overlaps(
        docs_df, benchmark(spark, [(7, BENCHMARK_PASSAGE), (8, cjk_text)])
    )
    assert to_sorted_tuples(overlaps_df) == [
        (1, 7, 4, 4 + len(obfuscated), 19, 1),
        (2, 8, 1, 21, 20, 0),
    ]


def test_overlaps_do_not_cross_document_boundaries(spark):
    docs_df = documents(
        spark,
        [(1, " ".join(BENCHMARK_TOKENS[:10])), (2, " ".join(BENCHMARK_TOKENS[10:]))],
    ).coalesce(1)
    assert find_overlaps(docs_df, benchmark(spark, [(0, BENCHMARK_PASSAGE)])).isEmpty()


def test_long_passage_is_split_into_overlapping_spans(spark):
    text = prose(1, 3000)
    spans = (
        find_overlaps(documents(spark, [(1, text)]), benchmark(spark, [(0, text)]))
        .orderBy("start")
        .collect()
    )
    assert (len(spans), spans[0].start, spans[-1].end) == (3, 0, len(text) - 1)
    assert all(current.start < previous.end for previous, current in pairwise(spans))


def test_handles_edge_case_rows(spark):
    long_text = f"{prose(1, 300_000)} {BENCHMARK_PASSAGE}"
    clean_records = [
        (1, None),
        (2, ""),
        (3, "harmless"),
        (3, "harmless"),
        (None, "harmless"),
        (5, "harmless"),
    ]
    docs_df = documents(
        spark,
        [
            *clean_records,
            (4, long_text),
            (5, BENCHMARK_PASSAGE),
            (6, BENCHMARK_PASSAGE),
            (6, BENCHMARK_PASSAGE),
            (None, BENCHMARK_PASSAGE),
        ],
    )
    docs_df = with_conflicting_columns(
        docs_df, "key row seeds words item_id contaminated document"
    )
    items_df = benchmark(
        spark,
        [
            (9, BENCHMARK_PASSAGE),
            (8, BENCHMARK_PASSAGE),
            (None, BENCHMARK_PASSAGE),
            (1, None),
            (2, ""),
            (3, "harmless"),
        ],
    )
    items_df = with_conflicting_columns(items_df, "doc_id item words")

    with disable_coalescing_and_broadcast(spark):
        flagged = to_sorted_tuples(
            flag_contaminated(docs_df, items_df).select(
                "doc_id", "n_items", "item_id", "matched_words"
            )
        )
    assert flagged == [(doc_id, 0, None, 0) for doc_id in (1, 2, 3, 3)] + [
        (doc_id, 1, 8, 20) for doc_id in (4, 5, 5, 6, 6, None, None)
    ]
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert to_sorted_tuples(clean_df.select("doc_id", "text")) == to_sorted_tuples(
        documents(spark, clean_records)
    )


def test_handles_empty_input(spark):
    assert flag_contaminated(
        documents(spark, []), benchmark(spark, [(0, BENCHMARK_PASSAGE)])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_PASSAGE)]), benchmark(spark, [])
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    "change", [{"masks": ("#######",)}, {"max_substitutions": 3}, {"min_item_words": 5}]
)
def test_rejects_masks_that_could_miss_overlaps(change):
    with pytest.raises(ValueError, match="mask"):
        OverlapRule(**change)


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text) for text in read_sample_table("benchmark")["text"].to_pylist()
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in index_column_by_id(
            read_sample_table("documents"), "text"
        ).items()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        index_column_by_id(
            benchmark_contamination(spark, get_sample_dir("sf0.01")), "contaminated"
        )
        == expected
    )
