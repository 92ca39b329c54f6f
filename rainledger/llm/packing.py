"""Order-preserving packing of documents into fixed-length training sequences.

The corpus is split into shards of consecutive documents by a running total of their sizes. In each shard, dynamic
programming chooses the cut points that minimise padding plus the penalties for splitting documents and sentences.
Texts are shuffled once, and the result is deterministic regardless of partitioning or retries.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.llm.texts import sanitized_text
from rainledger.llm.tokens import ID_TYPE, TokenStream, tokenize_texts
from rainledger.operators.ranking import add_running_totals
from rainledger.session import ship_library

_PIECES_SCHEMA = "doc_id LONG, start LONG, length LONG, ids BINARY, doc_tokens LONG, sequence_id LONG, offset LONG"
# Beyond this count the shard size grows instead, which caps the array of shard bounds at 32 MB.
_MAX_SHARDS = 1 << 22
# Per-row overhead added to the text size, so that a shard of empty texts is also bounded.
_ROW_BYTES = 64
_SEQUENCES_PER_SHARD = 1 << 32
_NO_CUT = -1


@dataclass(frozen=True)
class CutCosts:
    """Penalties for cutting inside a document, in padding tokens. Cuts between documents have no penalty.

    A sentence may be split only if it is longer than a sequence, and then only at every `stride`-th token.
    """

    between_sentences: int = 24
    inside_sentence: int = 128
    stride: int = 16


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_tokens: int = 2048,
    costs: CutCosts = CutCosts(),
    shard_bytes: int = 1 << 22,
) -> DataFrame:
    """Pack `docs` (`doc_id`, `text`) in id order and return one row per document piece.

    Each document is tokenized and terminated with `eos_id`, giving `doc_tokens` tokens. A piece covers `length`
    tokens from `start`, stored in `ids` as little-endian uint32 values, and is placed at `offset` in sequence
    `sequence_id`. Sequence ids increase in document order, with a gap after each shard.

    A null or empty text yields only `eos_id`, and long texts are never truncated. Every row is packed, including
    duplicates: null ids sort first, and rows with the same id are adjacent. Other columns are ignored,
    and empty input gives an empty result.
    """
    ship_library(docs.sparkSession)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())

    def pack_shard(shard: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            shard,
            [("doc_id", "ascending"), ("text", "ascending")],
            null_placement="at_start",
        )
        shard = shard.take(
            np.repeat(order.to_numpy(), shard["copies"].take(order).to_numpy())
        )
        stream = tokenize_texts(shard["text"].to_pylist(), tokenizer_json, eos_id)
        cuts = find_optimal_cuts(
            *_find_candidate_cuts(stream, max_tokens, costs), max_tokens
        )
        return _build_pieces(
            shard["doc_id"],
            stream,
            np.array(cuts),
            shard["shard"][0].as_py() * _SEQUENCES_PER_SHARD,
        )

    return (
        _assign_shards(texts, _shard_bounds(texts, shard_bytes))
        .groupBy("shard")
        .applyInArrow(pack_shard, _PIECES_SCHEMA)
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, max_tokens: int = 2048
) -> DataFrame:
    """Concatenate the pieces from `pack` into one row per `sequence_id`: padded `ids`, `n_tokens` and piece `offsets`."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(
        ids, max_tokens * ID_TYPE.itemsize, F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], max_tokens: int
) -> list[int]:
    """Return the ascending cut positions, including the first and last, that minimise padding plus penalties.

    The cost of a cut is its penalty plus the minimum, over earlier cuts within `max_tokens`, of their cost plus
    the padding between the two. A monotonic queue gives this sliding-window minimum in amortised constant time.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], 0)])
    for index in range(1, len(positions)):
        while positions[index] - positions[queue[0][1]] > max_tokens:
            queue.popleft()
        window_min, predecessors[index] = queue[0]
        cost_plus_position = window_min + max_tokens + penalties[index]
        while queue and queue[-1][0] >= cost_plus_position:
            queue.pop()
        queue.append((cost_plus_position, index))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


def _find_candidate_cuts(
    stream: TokenStream, max_tokens: int, costs: CutCosts
) -> tuple[list[int], list[int]]:
    """Return the allowed cut positions and their penalties. A document's EOS token is part of its last sentence."""
    penalties = np.full(len(stream.ids) + 1, _NO_CUT, np.int32)
    penalties[stream.sentence_ends] = costs.between_sentences
    penalties[stream.text_ends - 1] = _NO_CUT
    penalties[np.append(0, stream.text_ends)] = 0
    boundaries = np.flatnonzero(penalties != _NO_CUT)
    stride = min(costs.stride, max_tokens)
    for index in np.flatnonzero(np.diff(boundaries) > max_tokens):
        penalties[boundaries[index] + stride : boundaries[index + 1] : stride] = (
            costs.inside_sentence
        )
    positions = np.flatnonzero(penalties != _NO_CUT)
    return positions.tolist(), penalties[positions].tolist()


def _build_pieces(
    doc_ids: pa.ChunkedArray,
    stream: TokenStream,
    cuts: np.ndarray,
    first_sequence_id: int,
) -> pa.Table:
    doc_offsets = np.append(0, stream.text_ends)
    piece_offsets = np.union1d(cuts, doc_offsets)
    starts = piece_offsets[:-1]
    doc_index, sequence_index = (
        np.searchsorted(bounds, starts, side="right") - 1
        for bounds in (doc_offsets, cuts)
    )
    buffers = [
        None,
        pa.py_buffer((piece_offsets * ID_TYPE.itemsize).astype(np.int32)),
        pa.py_buffer(stream.ids),
    ]
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_index),
            "start": starts - doc_offsets[doc_index],
            "length": np.diff(piece_offsets),
            "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
            "doc_tokens": np.diff(doc_offsets)[doc_index],
            "sequence_id": first_sequence_id + sequence_index,
            "offset": starts - cuts[sequence_index],
        }
    )


def _doc_sort_key() -> Column:
    return F.coalesce("doc_id", F.lit(-(1 << 63)))


def _shard_bounds(docs: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the shards' upper-bound ids in ascending order. An id whose rows fill several shards appears once for each."""
    sizes = docs.groupBy(_doc_sort_key().alias("id")).agg(
        F.sum(F.octet_length("text") + _ROW_BYTES).alias("size")
    )
    totals = add_running_totals(
        sizes.withColumn("corpus", F.lit(0)), "corpus", "id", ["size"]
    )
    shard_size = F.greatest(
        F.lit(shard_bytes), F.ceil(F.col("size_total") / _MAX_SHARDS)
    )
    n_bounds = F.floor(F.col("size_so_far") / shard_size) - F.floor(
        (F.col("size_so_far") - F.col("size")) / shard_size
    )
    boundary_ids = totals.select(F.explode(F.array_repeat("id", n_bounds.cast("int"))))
    return np.sort(boundary_ids.toArrow().column(0).to_numpy())


def _assign_shards(docs: DataFrame, bounds: np.ndarray) -> DataFrame:
    """Assign each row a `shard` and the number of `copies` it represents in that shard.

    An id that spans several shards is distributed across them by text hash. Its duplicate rows are counted
    before the shuffle, and each count is split evenly across the shards, so duplicates cannot cause skew either.
    """

    @F.arrow_udf("first LONG, count LONG")
    def find_shard_range(ids: pa.Array) -> pa.Array:
        first, last = (
            np.searchsorted(bounds, ids.to_numpy(), side=side)
            for side in ("left", "right")
        )
        return pa.StructArray.from_arrays([first, last - first + 1], ["first", "count"])

    with_ranges = docs.withColumn("shards", find_shard_range(_doc_sort_key()))
    n_shards = F.col("shards.count")
    salted = with_ranges.withColumns({"share_no": F.lit(0), "copies": F.lit(1)})
    if (bounds[1:] == bounds[:-1]).any():
        skewed = (
            with_ranges.filter(n_shards > 2)
            .groupBy(*with_ranges.columns)
            .agg(F.count("*").alias("copies"))
        )
        exploded = skewed.withColumn(
            "share_no", F.explode(F.sequence(F.lit(0), F.least("copies", n_shards) - 1))
        )
        copies_per_shard = F.ceil((F.col("copies") - F.col("share_no")) / n_shards)
        salted = salted.filter(n_shards <= 2).unionByName(
            exploded.withColumn("copies", copies_per_shard)
        )
    shard = (
        F.col("shards.first")
        + (F.pmod(F.xxhash64("text"), n_shards) + F.col("share_no")) % n_shards
    )
    return salted.select("doc_id", "text", "copies", shard.alias("shard"))
