import math
from itertools import product

import numpy as np
import pytest

from rainledger.llm import neighbours
from rainledger.llm.hilbert import hilbert_keys
from rainledger.llm.neighbours import CurveSearchConfig, nearest_neighbours
from rainledger.llm.queries import nearest_embeddings
from rainledger.llm.vector_codes import DecodedVectors, encode
from tests.llm.corpus import (
    index_column_by_id,
    rows,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import disable_coalescing_and_broadcast, get_sample_dir


def make_embeddings_df(spark, records):
    return rows(spark, "vec_id LONG, embedding ARRAY<DOUBLE>", records)


def validate_and_compute_recall(results, embeddings, query_ids, k=5):
    """Assert that ranks and scores are correct, then return recall@k against brute-force search."""
    ids = np.array(list(embeddings))
    matrix = np.array(list(embeddings.values()))
    n_hits = 0
    assert len(results) == k * len(query_ids)
    for query_id in query_ids:
        query = np.array(embeddings[query_id])
        cosines = dict(
            zip(
                ids,
                matrix @ query / np.linalg.norm(matrix, axis=1) / np.linalg.norm(query),
                strict=True,
            )
        )
        del cosines[query_id]
        top_k = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in top_k] == list(range(1, k + 1))
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in top_k] == pytest.approx(
            [cosines[row.vec_id] for row in top_k], abs=1e-14
        )
        n_hits += len(
            {row.vec_id for row in top_k} & set(sorted(cosines, key=cosines.get)[-k:])
        )
    return n_hits / len(results)


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 8), (2, 4), (3, 3), (5, 2)])
def test_hilbert_keys_are_unique_and_consecutive_cells_are_adjacent(n_axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=n_axes)))
    keys = list(map(bytes, hilbert_keys(cells, bits)))
    sorted_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()


def test_clustered_search_uses_narrow_window_and_is_independent_of_cell_size(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((150, 32))[rng.integers(150, size=3000)] + rng.normal(
        0, 0.1, (3000, 32)
    )
    embeddings = dict(enumerate((points + 2).tolist()))
    df = make_embeddings_df(spark, embeddings.items())
    windows, original_cells = [], neighbours._cells
    monkeypatch.setattr(
        neighbours,
        "_cells",
        lambda *args: windows.append(args[1]) or original_cells(*args),
    )

    def search(cell_rows):
        config = CurveSearchConfig(probe_queries=60, cell_rows=cell_rows)
        return sorted(
            nearest_neighbours(df, df.filter("vec_id % 10 = 0"), 5, config).collect()
        )

    results = search(2048)
    assert validate_and_compute_recall(results, embeddings, range(0, 3000, 10)) >= 0.9
    assert windows[0] < 60
    with disable_coalescing_and_broadcast(spark):
        assert search(100) == results


@pytest.mark.parametrize("dimension", [1, 3, 768])
def test_quantized_vectors_give_tight_distance_bounds(dimension):
    rng = np.random.default_rng(dimension)
    points = rng.standard_normal((60, dimension)) / math.sqrt(dimension)
    points = np.concatenate(
        [points, points[:5] + 1e-9, points[:5] * 1e-12, np.zeros((1, dimension))]
    )
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    decoded = DecodedVectors(encode(points))
    lower_bounds, upper_bounds = decoded.distance_bounds(decoded)
    assert (lower_bounds < distances).all() and (distances < upper_bounds).all()
    assert (upper_bounds - lower_bounds).max() < 0.05


def test_quantization_preserves_results_for_near_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((1500, 16))
    points[:500] = points[0] + rng.normal(0, 1e-4, (500, 16))
    embeddings = dict(enumerate(points.tolist()))
    df = make_embeddings_df(spark, embeddings.items())

    def search(**overrides):
        result_df = nearest_neighbours(
            df,
            df.filter("vec_id % 10 = 0"),
            5,
            CurveSearchConfig(cell_rows=256, **overrides),
        )
        return sorted(result_df.collect())

    results = search()
    assert results == search(max_contenders=0)
    assert validate_and_compute_recall(results, embeddings, range(0, 1500, 10)) >= 0.9


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    records = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        *[(vec_id, [2.0, 0.0]) for vec_id in range(100, 400)],
    ]
    records += [
        (20, [0.0, 1e200]),
        (20, [0.0, 1e200]),
        (21, [3.0, 4.0]),
        (21, [9.0, 9.0]),
    ]
    df = with_conflicting_columns(
        make_embeddings_df(spark, records),
        "score rank query_id position curve is_query",
    )

    results = sorted(
        nearest_neighbours(
            df, df.filter("vec_id <= 20 OR vec_id IN (100, 399)"), k=2
        ).collect()
    )

    expected = [
        (20, 21, 0.8),
        (20, 100, 0.0),
        (100, 101, 1.0),
        (100, 102, 1.0),
        (399, 100, 1.0),
        (399, 101, 1.0),
    ]
    assert [
        (row.query_id, row.vec_id, pytest.approx(row.score)) for row in results
    ] == expected


def test_handles_small_or_empty_input(spark):
    pair_df = make_embeddings_df(spark, [(1, [1.0]), (2, [-3.0])])
    empty_df = make_embeddings_df(spark, [])
    assert sorted(nearest_neighbours(pair_df, pair_df).collect()) == [
        (1, 1, 2, -1.0),
        (2, 1, 1, -1.0),
    ]
    for result_df in (
        nearest_neighbours(empty_df, pair_df),
        nearest_neighbours(pair_df, empty_df),
    ):
        assert result_df.dtypes == [
            ("query_id", "bigint"),
            ("rank", "int"),
            ("vec_id", "bigint"),
            ("score", "double"),
        ]
        assert result_df.isEmpty()


def test_query_meets_recall_target_against_brute_force(spark):
    embeddings = index_column_by_id(
        read_sample_table("embeddings", "sf0.1"), "embedding", "vec_id"
    )
    results = nearest_embeddings(spark, get_sample_dir("sf0.1")).collect()
    assert (
        validate_and_compute_recall(
            results, embeddings, [vec_id for vec_id in embeddings if vec_id % 50 == 0]
        )
        >= 0.9
    )
