"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Fingerprints are deduplicated first. Fingerprints within the Hamming radius of each other match on some bit blocks,
so they share a bucket keyed by those blocks. Each bucket is split into shards of bounded size, a BK-tree is built
per shard, and each tree is replicated to the bucket's shards for searching. Trees are shuffled between executors as
rows, because a broadcast variable would route every fingerprint through the driver. The search has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from rainledger.llm.arrays import flat, to_list_array
from rainledger.llm.bktree import build_trees, search_trees
from rainledger.llm.identity import with_row_key, row_key
from rainledger.llm.texts import map_texts
from rainledger.operators.components import connected_components
from rainledger.operators.rows import join_skewed_lookup
from rainledger.session import ship_library
from rainledger.sources.storage import staged

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max
# Searching a bucket with more unrelated fingerprints than this costs more than shuffling them under additional keys.
_UNRELATED_PER_BUCKET = 128


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Return the text's signed 64-bit SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle is counted.
    A text shorter than `shingle_words` forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[words[offset:] for offset in range(width)], strict=False)
    )
    digests = map(xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(),
        "big",
        signed=True,
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_size` for each row of `docs`.

    Fingerprints are linked if their Hamming distance is at most `max_distance`, and `component_id` is the minimum
    id in the connected component. Null and empty texts have fingerprint 0 and are linked as usual; long texts are
    not truncated. Ids are passed through: a null id is ignored when choosing `component_id`, and duplicate rows are
    each counted. Other columns are ignored, and empty input returns no rows.
    """

    def compute_fingerprints(texts: list[str]) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    fingerprints = staged(
        docs.select(
            "doc_id", map_texts(docs, compute_fingerprints, "LONG").alias("fingerprint")
        )
    )
    roots = connected_components(
        fingerprint_links(
            fingerprints,
            max_distance,
            choose_key_blocks(fingerprints.count(), max_distance),
        )
    )
    with_roots = fingerprints.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    components = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return join_skewed_lookup(with_roots, components, ["root"]).select(
        "doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unchanged row per component: the one with the minimum id, or else one with a null id.

    Ties between rows with the same id are broken by hashing their values, so the result is deterministic.
    A single aggregation both deduplicates rows and applies the drop list, so texts are shuffled only once.
    """
    groups = near_duplicate_groups(
        docs.select(row_key().alias("doc_id"), "text"), shingle_words, max_distance
    )
    keys_to_drop = groups.filter(F.col("doc_id") != F.col("component_id")).select(
        F.col("doc_id").alias("key")
    )
    canonical_row = F.min_by(
        "row", F.xxhash64(F.col("row").dropFields("text").cast("string"))
    )
    by_key = (
        with_row_key(docs)
        .unionByName(keys_to_drop, allowMissingColumns=True)
        .groupBy("key")
    )
    return (
        by_key.agg(
            canonical_row.alias("row"), F.every(F.isnotnull("row")).alias("stays")
        )
        .filter("stays")
        .select("row.*")
    )


def fingerprint_links(
    fingerprints: DataFrame,
    max_distance: int,
    key_blocks: int = 1,
    shard_size: int = 4096,
) -> DataFrame:
    """Return `fingerprint` pairs that form the same connected components as all pairs within `max_distance`.

    A bucket key uses `key_blocks` out of `max_distance + key_blocks` bit blocks. Higher values produce more, smaller
    buckets; see `choose_key_blocks`. Each tree holds at most about `shard_size` fingerprints. Neither setting affects
    the resulting components.
    """
    ship_library(fingerprints.sparkSession)

    def build_shard_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, offsets = flat(batch["members"])
            yield batch.append_column(
                "edges",
                to_list_array(build_trees(members.view(np.uint64), offsets), offsets),
            )

    def search_shard_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_find_spanning_links(batch, max_distance) for batch in batches)

    shards = _build_bucket_shards(
        fingerprints.select("fingerprint").distinct(),
        _key_masks(max_distance, key_blocks),
        shard_size,
    )
    trees = staged(
        shards.mapInArrow(
            build_shard_trees,
            "bucket LONG, shard INT, members ARRAY<LONG>, edges ARRAY<INT>",
        )
    )
    # Links are symmetric, so each tree only needs to be replicated to its own shard and lower-numbered ones.
    replicated_trees = trees.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), "shard"))
    )
    shard_pairs = replicated_trees.join(
        trees.select("bucket", "shard", F.col("members").alias("probes")),
        ["bucket", "shard"],
    )
    return shard_pairs.select("members", "edges", "probes").mapInArrow(
        search_shard_trees, "one LONG, other LONG"
    )


def choose_key_blocks(n_fingerprints: int, max_distance: int) -> int:
    """Return the fewest blocks per key that keep buckets small, so the search is not quadratic in corpus size."""
    n_buckets = n_fingerprints / _UNRELATED_PER_BUCKET
    return next(
        blocks
        for blocks in count(1)
        if 2 ** (64 * blocks // (max_distance + blocks)) >= n_buckets
    )


def _key_masks(max_distance: int, key_blocks: int) -> list[int]:
    """Return signed bitmasks such that any two fingerprints within `max_distance` are equal under at least one."""
    n_blocks = max_distance + key_blocks
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(block_masks, key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _build_bucket_shards(
    distinct_fingerprints: DataFrame, masks: list[int], shard_size: int
) -> DataFrame:
    """Return the sorted `members` per `bucket` and `shard`, skipping buckets with a single fingerprint."""
    bucket_keys = F.array(
        *[
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        ]
    )
    entries = distinct_fingerprints.withColumn("bucket", F.explode(bucket_keys))
    bucket_sizes = entries.groupBy("bucket").count().filter(F.col("count") > 1)
    shard = (
        F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("count") / shard_size))
        .cast("int")
        .alias("shard")
    )
    members = F.sort_array(F.collect_list("fingerprint")).alias("members")
    return (
        join_skewed_lookup(entries, bucket_sizes, ["bucket"])
        .groupBy("bucket", shard)
        .agg(members)
    )


def _find_spanning_links(shard_pairs: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Search the trees and merge matches with union-find, so a dense group yields one link per member, not all pairs."""
    (members, offsets), (probes, probe_offsets) = flat(shard_pairs["members"]), flat(
        shard_pairs["probes"]
    )
    values, value_indices = np.unique(
        np.concatenate([members, probes]), return_inverse=True
    )
    roots = np.arange(len(values))
    edges = flat(shard_pairs["edges"])[0]
    matches = search_trees(
        members.view(np.uint64),
        edges,
        offsets,
        probes.view(np.uint64),
        probe_offsets,
        radius,
    )
    for probe, node in matches:
        _union_sets(roots, value_indices[len(members) + probe], value_indices[node])
    non_roots = np.flatnonzero(roots != np.arange(len(values)))
    return pa.record_batch(
        {"one": values[non_roots], "other": values[roots[non_roots]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in place. On entry and exit, `roots` maps each element to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots[:] = compressed
