"""Approximate nearest neighbour search by cosine similarity, using shifted space-filling curves.

Vectors are sorted along several Hilbert curves; Spark range-partitions the keys to assign every vector a position on
each curve. A query is compared with the vectors in a window around its own position, and the candidates from all
curves are merged and ranked by exact cosine similarity.

The window is calibrated from the data. The true neighbours of a bounded sample of queries are found by brute force,
and the window is made just wide enough to reach the target recall: narrow for clustered vectors, wide for
unstructured ones. Work is partitioned by position rather than by key, so key skew cannot overload a task.

Vectors are shuffled as quantised codes of one byte per component, whose distance bounds prune most candidates.
Full-precision vectors are joined only for the remaining candidates, and for cells whose codes are too similar to
prune. Quantisation does not affect the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainledger.llm.hilbert import Curve
from rainledger.llm.samples import hash_sample
from rainledger.llm.vector_codes import DecodedVectors, encode
from rainledger.operators.ranking import add_running_totals
from rainledger.session import ship_library
from rainledger.sources.storage import staged

_PAIRS = "query_id LONG, vec_id LONG, score DOUBLE"
_PAIR_COLUMNS = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_MEETING = ["curve", "cell", "block"]
_CONTENDERS = "query_id LONG, vec_id LONG, at_least DOUBLE, at_most DOUBLE, curve LONG, cell LONG, block LONG"
_BOUND_COLUMNS = pa.schema(
    {"query_id": "int64", "vec_id": "int64", "at_least": "double", "at_most": "double"}
)
_CONTENDER_COLUMNS = pa.schema(
    [*_BOUND_COLUMNS, *[(name, pa.int64()) for name in _MEETING]]
)
_QUERIES_AT_ONCE = 128
# A matrix product may round equal cosines differently, so scores within this tolerance of the top k are recomputed.
_ROUNDING = 1e-12


@dataclass(frozen=True)
class CurveSearchConfig:
    """Configuration for the nearest neighbour search.

    At most `fit_rows` sampled vectors are used to centre the curves, and at most `probe_queries` sampled queries to
    calibrate the window for `target_recall`. A task compares at most `cell_rows` queries with as many vectors at a
    time. If quantised pruning leaves more than `max_contenders` candidates per query, it falls back to full precision.
    """

    n_curves: int = 8
    target_recall: float = 0.97
    min_window: int = 32
    fit_rows: int = 4096
    probe_queries: int = 200
    cell_rows: int = 2048
    max_contenders: int = 64


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    config: CurveSearchConfig = CurveSearchConfig(),
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours: `query_id`, 1-based `rank`, `vec_id` and cosine `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its own id, ties go
    to the smaller id, and all candidates are returned if there are fewer than `k`. A row is dropped if its id is
    null, or its vector is null, zero, contains a null or non-finite value, or differs from the most common dimension.
    Rows are deduplicated by id, keeping the smallest vector. If either input is empty, the result is empty.
    """
    ship_library(vectors.sparkSession)
    length_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return _select_top_k(
            vectors.sparkSession.createDataFrame(_PAIR_COLUMNS.empty_table()), k
        )
    indexed = staged(
        _limit_duplicate_vectors(_deduplicate_by_id(vectors, most_common.length), k + 1)
    )
    queries = staged(_deduplicate_by_id(queries, most_common.length))
    points = indexed.withColumn("is_query", F.lit(False)).unionByName(
        queries.withColumn("is_query", F.lit(True))
    )
    sample = _to_unit_vectors(hash_sample(indexed, config.fit_rows).toArrow())
    positions = staged(_compute_curve_positions(points, sample, config.n_curves))
    window = max(
        _calibrate_window(indexed, queries, positions, k, config),
        config.min_window,
        k + 1,
    )
    cells = _cells(positions, window, config.cell_rows)

    def find_cell_candidates(cell: pa.Table) -> pa.Table:
        tables = _find_candidate_pairs(
            *_split_queries_and_vectors(cell), k, window, config.max_contenders
        )
        return pa.concat_tables(
            [_CONTENDER_COLUMNS.empty_table(), *tables], promote_options="default"
        )

    def search_cell(cell: pa.Table) -> pa.Table:
        return _find_k_nearest(*_split_queries_and_vectors(cell), k, window)

    quantised = cells.join(_codes(points, sample.mean(axis=0)), ["vec_id", "is_query"])
    candidates = staged(
        quantised.groupBy(*_MEETING).applyInArrow(find_cell_candidates, _CONTENDERS)
    )
    pairs = _score_pairs(
        _prune_candidates(candidates.filter(F.isnotnull("query_id")), k),
        indexed,
        queries,
    )
    fallback_keys = candidates.filter(F.isnull("query_id")).select(*_MEETING)
    if not fallback_keys.isEmpty():
        full_precision = cells.join(fallback_keys, _MEETING, "left_semi").join(
            points, ["vec_id", "is_query"]
        )
        pairs = pairs.unionByName(
            full_precision.groupBy(*_MEETING).applyInArrow(search_cell, _PAIRS)
        ).distinct()
    return _select_top_k(pairs, k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(is_valid)


def _deduplicate_by_id(vectors: DataFrame, length: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(vectors).filter(F.size("embedding") == length)
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the `max_copies` smallest ids per distinct vector. Further duplicates would lose every tie-break."""
    digest = F.struct(
        *[F.xxhash64(F.lit(salt), "embedding") for salt in range(2)]
    ).alias("digest")
    copy_no = F.row_number().over(Window.partitionBy("digest").orderBy("vec_id"))
    retained = (
        vectors.select("vec_id", digest)
        .withColumn("copy_no", copy_no)
        .filter(F.col("copy_no") <= max_copies)
    )
    return vectors.join(retained, "vec_id", "left_semi")


def _compute_curve_positions(
    points: DataFrame, sample: np.ndarray, n_curves: int
) -> DataFrame:
    """Return inclusive running counts of indexed vectors (`position`) and queries (`query_no`) along each `curve`."""
    centre = sample.mean(axis=0)
    scale = (sample - centre).std() or 1.0
    curves = [Curve.random(len(centre), seed) for seed in range(n_curves)]

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            standardised = (_to_unit_vectors(batch) - centre) / scale
            for curve_id, curve in enumerate(curves):
                keys = pa.array(map(bytes, curve.keys(standardised)), pa.binary())
                keyed_batch = batch.select(["vec_id", "is_query"]).append_column(
                    "key", keys
                )
                yield keyed_batch.append_column(
                    "curve", pa.repeat(curve_id, len(batch))
                )

    keyed = points.mapInArrow(
        compute_keys, "vec_id LONG, is_query BOOLEAN, key BINARY, curve LONG"
    ).select(
        "curve",
        F.struct(
            "key", F.hash("vec_id", "curve").alias("tie_break"), "vec_id", "is_query"
        ).alias("place"),
        (~F.col("is_query")).cast("int").alias("indexed"),
        F.col("is_query").cast("int").alias("queries"),
    )
    return add_running_totals(keyed, "curve", "place", ["indexed", "queries"]).select(
        "place.vec_id",
        "place.is_query",
        "curve",
        F.col("indexed_so_far").alias("position"),
        F.col("queries_so_far").alias("query_no"),
    )


def _calibrate_window(
    indexed: DataFrame,
    queries: DataFrame,
    positions: DataFrame,
    k: int,
    config: CurveSearchConfig,
) -> int:
    """Return the smallest window that reaches the target recall on probe queries, using each pair's closest curve."""
    probes = hash_sample(queries, config.probe_queries).toArrow()

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_k_nearest(probes, batch, k).to_batches()

    true_pairs = _select_top_k(indexed.mapInArrow(search_brute_force, _PAIRS), k)
    origins = (
        positions.filter("is_query")
        .select("vec_id", "curve", "position")
        .toDF("query_id", "curve", "origin")
    )
    joined = true_pairs.join(positions.filter("NOT is_query"), "vec_id").join(
        origins, ["query_id", "curve"]
    )
    gaps = joined.groupBy("query_id", "vec_id").agg(
        F.min(F.abs(F.col("position") - F.col("origin"))).alias("gap")
    )
    gap_values = [row.gap for row in gaps.collect()]
    return (
        int(np.quantile(gap_values, config.target_recall, method="higher"))
        if gap_values
        else 0
    )


def _cells(positions: DataFrame, window: int, cell_rows: int) -> DataFrame:
    """Assign points to groups that pair one `cell` of a curve's vectors with one `block` of the queries in range."""
    position = F.col("position")
    cell_range = F.sequence(
        F.floor((position - window) / cell_rows),
        F.floor((position + window) / cell_rows),
    )
    queries = positions.filter("is_query").withColumn("cell", F.explode(cell_range))
    queries = queries.withColumn("block", F.floor(F.col("query_no") / cell_rows))
    indexed = positions.filter("NOT is_query").withColumn(
        "cell", F.floor(position / cell_rows)
    )
    replicated = indexed.join(
        queries.select("curve", "cell", "block").distinct(), ["curve", "cell"]
    )
    return replicated.unionByName(queries).drop("query_no")


def _codes(points: DataFrame, centre: np.ndarray) -> DataFrame:
    """Quantise each point's unit vector into `code`. For unit vectors, the smallest distance is the largest cosine."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["vec_id", "is_query"]).append_column(
                "code", encode(_to_unit_vectors(batch) - centre)
            )

    return points.mapInArrow(
        encode_batches, "vec_id LONG, is_query BOOLEAN, code BINARY"
    )


def _split_queries_and_vectors(cell: pa.Table) -> tuple[pa.Table, pa.Table]:
    return cell.filter(cell["is_query"]), cell.filter(pc.invert(cell["is_query"]))


def _find_candidate_pairs(
    queries: pa.Table, vectors: pa.Table, k: int, window: int, max_per_query: int
) -> list[pa.Table]:
    """Return the pairs left by quantised pruning with their distance bounds, or just the group key if too many remain."""
    if not len(vectors):
        return []
    decoded = DecodedVectors(vectors["code"])
    results = []
    for batch in queries.combine_chunks().to_batches(_QUERIES_AT_ONCE):
        eligible = _eligible_pair_mask(batch, vectors, window)
        lower_bounds, upper_bounds = DecodedVectors(batch["code"]).distance_bounds(
            decoded
        )
        pair_indices = np.nonzero(
            eligible
            & (
                lower_bounds
                <= _kth_smallest(np.where(eligible, upper_bounds, np.inf), k)
            )
        )
        if len(pair_indices[0]) > max_per_query * len(batch):
            return [queries.select(_MEETING).slice(0, 1)]
        ids = [
            batch["vec_id"].take(pair_indices[0]),
            vectors["vec_id"].take(pair_indices[1]),
        ]
        results.append(
            pa.table(
                [*ids, lower_bounds[pair_indices], upper_bounds[pair_indices]],
                schema=_BOUND_COLUMNS,
            )
        )
    return results


def _prune_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Deduplicate candidate pairs across curves and drop those whose query has `k` provably closer vectors."""
    bounds = [F.max("at_least").alias("at_least"), F.min("at_most").alias("at_most")]
    merged = (
        candidates.repartition("query_id").groupBy("query_id", "vec_id").agg(*bounds)
    )
    window_spec = (
        Window.partitionBy("query_id")
        .orderBy("at_most", "vec_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    threshold = F.coalesce(F.nth_value("at_most", k).over(window_spec), "at_most")
    return (
        merged.withColumn("reach", threshold)
        .filter("at_least <= reach")
        .select("query_id", "vec_id")
    )


def _score_pairs(pairs: DataFrame, indexed: DataFrame, queries: DataFrame) -> DataFrame:
    """Score each pair by the cosine similarity of its full-precision vectors."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _cosine_similarities(
                _to_unit_vectors(batch), _to_unit_vectors(batch, "query")
            )
            yield batch.select(["query_id", "vec_id"]).append_column(
                "score", pa.array(scores)
            )

    return (
        pairs.join(indexed, "vec_id")
        .join(queries.toDF("query_id", "query"), "query_id")
        .mapInArrow(score, _PAIRS)
    )


def _find_k_nearest(
    queries: pa.Table,
    vectors: pa.Table | pa.RecordBatch,
    k: int,
    window: int | None = None,
) -> pa.Table:
    """Return each query's exact `k` nearest vectors, optionally restricted to those within `window` positions."""
    if not len(queries) or not len(vectors):
        return _PAIR_COLUMNS.empty_table()
    unit_vectors = _to_unit_vectors(vectors)
    ids = vectors["vec_id"].to_numpy()
    results = []
    for batch in queries.combine_chunks().to_batches(_QUERIES_AT_ONCE):
        query_vectors = _to_unit_vectors(batch)
        query_ids = batch["vec_id"].to_numpy()
        eligible = _eligible_pair_mask(batch, vectors, window)
        negated_scores = np.where(eligible, -query_vectors @ unit_vectors.T, np.inf)
        candidate_masks = eligible & (
            negated_scores <= _kth_smallest(negated_scores, k) + _ROUNDING
        )
        for query_id, query, mask in zip(
            query_ids, query_vectors, candidate_masks, strict=True
        ):
            scores = _cosine_similarities(unit_vectors[mask], query)
            top_k = np.lexsort((ids[mask], -scores))[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[mask][top_k], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results, strict=True))), schema=_PAIR_COLUMNS
    )


def _eligible_pair_mask(
    queries: pa.RecordBatch, vectors: pa.Table | pa.RecordBatch, window: int | None
) -> np.ndarray:
    """Return a query-by-vector mask of the pairs that have different ids and are within `window`, if given."""
    eligible = queries["vec_id"].to_numpy()[:, None] != vectors["vec_id"].to_numpy()
    if window is not None:
        origins = queries["position"].to_numpy()[:, None]
        positions = vectors["position"].to_numpy()
        eligible &= (origins - window <= positions) & (positions <= origins + window)
    return eligible


def _kth_smallest(values: np.ndarray, k: int) -> np.ndarray:
    """Return a column vector of each row's `k`-th smallest value, or its maximum if it has fewer than `k` values."""
    kth_index = min(k, values.shape[1]) - 1
    return np.partition(values, kth_index, axis=1)[:, kth_index, None]


def _cosine_similarities(
    unit_vectors: np.ndarray, other_unit_vectors: np.ndarray
) -> np.ndarray:
    return np.clip((unit_vectors * other_unit_vectors).sum(axis=1), -1.0, 1.0)


def _to_unit_vectors(
    table: pa.Table | pa.RecordBatch, column: str = "embedding"
) -> np.ndarray:
    """L2-normalise the embeddings in double precision. Dividing by the largest magnitude first avoids overflow."""
    vectors = (
        pc.list_flatten(table[column])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
