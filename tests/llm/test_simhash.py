import random
import re
import string

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from rainledger.llm.bktree import build_trees, search_trees
from rainledger.llm.queries import simhash_components
from rainledger.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    fingerprint_links,
    choose_key_blocks,
    near_duplicate_groups,
)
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


def compute_reference_simhash(text):
    lowered = text.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_hamming_radius(values, radius):
    return [
        (left, right)
        for left in values
        for right in values
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def generate_near_duplicate_fingerprints(seed, count):
    """Generate long chains and a dense cluster by flipping a few bits of the previous or first fingerprint."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64)]
    while len(values) < count:
        base, bits = rng.choice([(values[-1], range(64)), (values[0], range(0, 30, 3))])
        values.append(
            base ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 4)))
        )
    return np.array(list(dict.fromkeys(values)), np.uint64)


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("aAbÉé \t\n\x0b\x0c\r\x1c\x85\xa0\U0001f327", max_size=24))
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint(text) % 2**64 == compute_reference_simhash(text)


def test_fingerprint_uses_all_shingles_of_long_text():
    assert fingerprint("early " * 70_000 + "late " * 140_000) == fingerprint(
        "late late late"
    )


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bktree_radius_search_matches_brute_force(radius):
    values = generate_near_duplicate_fingerprints(radius, 400)
    offsets = np.array([0, 1, 100, len(values)])
    batches = search_trees(
        values, build_trees(values, offsets), offsets, values, offsets, radius
    )
    tree_ids = np.repeat(range(3), np.diff(offsets))
    expected = (np.bitwise_count(values[:, None] ^ values) <= radius) & (
        tree_ids[:, None] == tree_ids
    )
    assert (
        sorted(pair for batch in batches for pair in np.column_stack(batch).tolist())
        == np.argwhere(expected).tolist()
    )


def test_bktree_children_are_keyed_by_distance_to_parent():
    values = generate_near_duplicate_fingerprints(1, 200)
    root, *edges = build_trees(values, np.array([0, len(values)]))
    assert root == -1 and len(set(edges)) == len(edges)
    parents, distances = np.divmod(edges, 65)
    assert np.array_equal(np.bitwise_count(values[1:] ^ values[parents]), distances)


@pytest.mark.parametrize(
    ("radius", "key_blocks", "shard_size"),
    [(2, 1, 4096), (2, 1, 8), (2, 2, 8), (3, 2, 16)],
)
def test_connected_components_match_brute_force_regardless_of_sharding(
    spark, radius, key_blocks, shard_size
):
    values = generate_near_duplicate_fingerprints(7, 500).view(np.int64).tolist()
    fingerprints_df = rows(spark, "fingerprint LONG", zip(values * 2))
    with disable_coalescing_and_broadcast(spark):
        edges = to_sorted_tuples(
            fingerprint_links(fingerprints_df, radius, key_blocks, shard_size)
        )
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_within_hamming_radius(values, radius)
    )


def test_key_block_count_grows_with_corpus_size():
    assert [
        choose_key_blocks(n_documents, 2)
        for n_documents in (0, 10**8, 10**9, 10**11, 10**12)
    ] == [1, 1, 2, 2, 3]
    assert choose_key_blocks(10**12, 0) == 1


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 200_000)
    records = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "twice"),
        (4, "twice"),
        (None, "TWICE"),
        (None, "unnamed"),
    ]
    records += [
        (6, long_text),
        (5, f"{long_text} more"),
        (7, "one text"),
        (7, "another text"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, records), "fingerprint root component_id key row rank winner"
    )

    groups_df = near_duplicate_groups(docs_df).select(
        "doc_id", "component_id", "component_size"
    )
    expected = [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 3),
        (4, 4, 3),
        (5, 5, 2),
        (6, 5, 2),
        (7, 7, 1),
        (7, 7, 1),
    ]
    assert to_sorted_tuples(groups_df) == [*expected, (None, 4, 3), (None, None, 1)]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        records[i] for i in (0, 3, 8, 10, 9, 6)
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark):
    hashes = {
        i: compute_reference_simhash(text)
        for i, text in index_column_by_id(
            read_sample_table("documents", "sf0.001"), "text"
        ).items()
    }
    components = find_connected_components(
        hashes.values(), find_pairs_within_hamming_radius(hashes.values(), 2)
    )
    component_ids = {
        i: min(j for j in hashes if hashes[j] in components[value])
        for i, value in hashes.items()
    }
    results = simhash_components(spark, get_sample_dir("sf0.001")).collect()
    assert len(set(component_ids.values())) < len(component_ids)
    assert sorted(row[:3] for row in results) == sorted(
        (i, f"{hashes[i]:016x}", component_ids[i]) for i in hashes
    )
