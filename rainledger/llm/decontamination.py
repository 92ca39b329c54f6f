"""Detect benchmark contamination in training documents using spaced-seed hashing.

A seed is the hash of the words selected by a mask. Masks skip positions, so a substituted word changes only some
of the seeds around it. Document seeds are joined to benchmark seeds, and each candidate match is then verified
word by word.

Documents are never shuffled. A Bloom filter of the benchmark seeds limits the scan output to candidate excerpts,
and excerpts with the same seeds, such as a passage shared by many documents, are deduplicated before the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.functions.costly import evaluate_once
from rainledger.llm.arrays import (
    GOLDEN_RATIO,
    expand_ranges,
    to_list_array,
    lengths_to_offsets,
)
from rainledger.llm.identity import with_row_key, row_key
from rainledger.llm.texts import (
    Characters,
    Words,
    map_texts,
    iter_text_slices,
    sanitized_text,
)
from rainledger.operators.rows import join_skewed_lookup
from rainledger.sources.storage import staged

_WORD_CHARACTERS = r"[\p{L}\p{M}\p{N}]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
_SEEDS_TYPE = "ARRAY<STRUCT<seed: LONG, at: INT>>"
_EXCERPT_SCHEMA = f"seeds {_SEEDS_TYPE}, lead INT, words ARRAY<LONG>, starts ARRAY<INT>, ends ARRAY<INT>"
# Longer candidate spans are split into overlapping excerpts to bound row size and the work on repetitive text.
_EXCERPT_WORDS = 1024


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria: `window` consecutive words must match with at most `max_substitutions` substitutions.

    Words are case-insensitive runs of letters and digits. A position past the end of either text counts as a
    substitution. A benchmark item too short for this rule must match in full, and items with fewer than
    `min_item_words` words are ignored as insufficient evidence of leakage. In a mask, `#` includes a word and
    `.` skips it.
    """

    window: int = 13
    max_substitutions: int = 2
    min_item_words: int = 8
    masks: tuple[str, ...] = ("#######", "###.#.###", "###.#....###")

    def __post_init__(self) -> None:
        placements = [
            {start + position for position in positions}
            for positions in self.read_places
            for start in range(self.window - positions[-1])
        ]
        for substituted in combinations(range(self.window), self.max_substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap whose words {substituted} are substituted"
                )
        if min(map(len, self.masks)) > self.min_item_words:
            raise ValueError(f"no mask fits an item of {self.min_item_words} words")

    @property
    def read_places(self) -> list[list[int]]:
        return [
            [position for position, char in enumerate(mask.strip(".")) if char == "#"]
            for mask in self.masks
        ]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find every passage shared by `docs` (`doc_id`, `text`) and `benchmark` (`item_id`, `text`).

    Each row has `doc_id`, `item_id`, the passage's `start` and exclusive `end` as code point offsets into the
    document, and the `matched_words` and `substituted_words` counts. There are no false negatives. Duplicate
    items use their smallest id, and passages over a thousand words are split into overlapping rows.

    Null and empty texts never match, and long texts are not truncated. Ids are only passed through, so they
    may be null or duplicated. Other columns are ignored. If either input is empty, the result is empty.
    """
    items = _prepare_benchmark_items(benchmark, rule)
    item_seeds = items.select("item", F.inline("seeds")).withColumnRenamed(
        "at", "item_at"
    )
    excerpts = staged(
        _extract_candidate_excerpts(docs, _BloomFilter(item_seeds), rule).withColumn(
            "signature", F.xxhash64("seeds")
        )
    )
    excerpt_seeds = (
        excerpts.select("signature", "seeds")
        .distinct()
        .select("signature", F.inline("seeds"))
    )
    shift = (F.col("item_at") - F.col("at")).alias("shift")
    alignments = (
        excerpt_seeds.join(item_seeds, "seed")
        .select("signature", "item", shift)
        .distinct()
    )
    aligned_items = alignments.join(
        items.select("item", "item_id", F.col("words").alias("item_words")), "item"
    )
    return _verify_candidates(
        excerpts.drop("seeds").join(aligned_items, "signature"), rule
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the matching item count (`n_items`) for each row of `docs`.

    `item_id`, `start`, `end` and `matched_words` describe the longest overlap, with ties broken by smallest item
    id and then earliest position. Clean documents have nulls and 0 in these columns. Rows with the same id,
    including null, are treated as one document.
    """
    longest_overlap = F.min(
        F.struct(
            (-F.col("matched_words")).alias("rank"),
            "item_id",
            "start",
            "end",
            "matched_words",
        )
    )
    doc_key = F.struct("doc_id").alias("document")
    overlap_stats = (
        find_overlaps(docs, benchmark, rule)
        .groupBy(doc_key)
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            longest_overlap.alias("longest"),
        )
    )
    return join_skewed_lookup(
        docs.select(doc_key), overlap_stats, ["document"], "left"
    ).select(
        "document.doc_id",
        F.isnotnull("longest").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "longest.item_id",
        "longest.start",
        "longest.end",
        F.coalesce("longest.matched_words", F.lit(0)).alias("matched_words"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows whose own text overlaps a benchmark item, regardless of id. Other rows are returned unchanged."""
    overlaps = find_overlaps(
        docs.select(row_key().alias("doc_id"), "text"), benchmark, rule
    )
    contaminated_keys = staged(overlaps.select(F.col("doc_id").alias("key")).distinct())
    return (
        with_row_key(docs).join(contaminated_keys, "key", "left_anti").select("row.*")
    )


class _BloomFilter:
    """Bloom filter of seeds, capped at 128 MB. False positives cost time but do not affect results."""

    _BITS_PER_SEED, _MAX_BITS, _PROBES = 256, 1 << 30, 4

    def __init__(self, seeds: DataFrame) -> None:
        n_bits = min(
            1 << (self._BITS_PER_SEED * (seeds.count() + 1)).bit_length(),
            self._MAX_BITS,
        )
        self._mask = n_bits - 1
        base_hash = F.shiftrightunsigned("seed", 32)
        step = F.col("seed").bitwiseAND(0xFFFFFFFF)
        probes = F.array(
            *[
                (base_hash + probe * step).bitwiseAND(self._mask)
                for probe in range(self._PROBES)
            ]
        )
        set_bits = seeds.select(F.explode(probes).alias("bit"))
        bitmap_words = (
            set_bits.groupBy(F.shiftright("bit", 6))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
            .toArrow()
        )
        bitmap = np.zeros(n_bits // 64, "<i8")
        bitmap[bitmap_words.column(0).to_numpy()] = bitmap_words.column(1).to_numpy()
        self._bytes = bitmap.view(np.uint8)

    def admitted(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indexes of the seeds that may be in the set."""
        indexes = np.flatnonzero(self._is_set(seeds >> 32))
        for probe in range(1, self._PROBES):
            remaining = seeds[indexes]
            indexes = indexes[
                self._is_set((remaining >> 32) + probe * (remaining & 0xFFFFFFFF))
            ]
        return indexes

    def _is_set(self, bits: np.ndarray) -> np.ndarray:
        bits = (bits & self._mask).view(np.int64)
        return (self._bytes.take(bits >> 3) >> (bits.astype(np.uint8) & 7) & 1).view(
            bool
        )


def _prepare_benchmark_items(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return an `item` key, `item_id`, hashed `words` and `seeds` for each distinct text that is long enough."""

    def compute_words_and_seeds(texts: list[str]) -> pa.Array:
        words = Words(Characters(texts), _WORD_CHARACTERS, _UNSPACED_SCRIPTS)
        seeds, positions = _compute_seeds(words, rule)
        word_lists = to_list_array(words.hashes.view(np.int64), words.offsets)
        seed_lists = _build_seed_lists(
            seeds,
            positions,
            np.searchsorted(positions, words.offsets),
            words.offsets[:-1],
        )
        return pa.StructArray.from_arrays([word_lists, seed_lists], ["words", "seeds"])

    deduplicated = benchmark.groupBy(sanitized_text()).agg(
        F.min("item_id").alias("item_id")
    )
    hashed = map_texts(
        deduplicated, compute_words_and_seeds, f"words ARRAY<LONG>, seeds {_SEEDS_TYPE}"
    ).alias("hashed")
    items = deduplicated.select(F.unhex(F.md5("text")).alias("item"), "item_id", hashed)
    return staged(items.select("item", "item_id", "hashed.*")).filter(
        F.size("words") >= rule.min_item_words
    )


def _extract_candidate_excerpts(
    docs: DataFrame, bloom_filter: _BloomFilter, rule: OverlapRule
) -> DataFrame:
    """Extract the words around each cluster of Bloom filter hits. `lead` counts the words before the first seed."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start_row, texts in iter_text_slices(batch["text"]):
                characters = Characters(texts)
                words = Words(characters, _WORD_CHARACTERS, _UNSPACED_SCRIPTS)
                seeds, positions = _compute_seeds(words, rule, bloom_filter)
                if len(seeds):
                    yield _build_excerpt_batch(
                        seeds,
                        positions,
                        words,
                        characters,
                        batch["doc_id"][start_row:],
                        rule.window,
                    )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", sanitized_text()).mapInArrow(
        scan_batches, f"doc_id {id_type}, {_EXCERPT_SCHEMA}"
    )


def _compute_seeds(
    words: Words, rule: OverlapRule, bloom_filter: _BloomFilter | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seeds of all masks and their first-word indexes in index order, applying `bloom_filter` if given."""
    seeds_per_mask, positions_per_mask = [], []
    for mask_index, positions in enumerate(rule.read_places):
        n_seeds = max(len(words.hashes) - positions[-1], 0)
        seeds = np.full(n_seeds, mask_index, np.uint64)
        for position in positions:
            seeds *= GOLDEN_RATIO
            seeds += words.hashes[position : position + n_seeds]
        starts = (
            np.arange(n_seeds) if bloom_filter is None else bloom_filter.admitted(seeds)
        )
        starts = starts[
            words.text_numbers[starts] == words.text_numbers[starts + positions[-1]]
        ]
        seeds_per_mask.append(seeds[starts])
        positions_per_mask.append(starts)
    seeds = np.concatenate(seeds_per_mask)
    positions = np.concatenate(positions_per_mask)
    order = np.argsort(positions, kind="stable")
    return seeds[order].view(np.int64), positions[order]


def _build_seed_lists(
    seeds: np.ndarray, positions: np.ndarray, offsets: np.ndarray, origins: np.ndarray
) -> pa.ListArray:
    """Split the seeds into lists at `offsets`, with positions relative to each list's origin."""
    relative_positions = (positions - np.repeat(origins, np.diff(offsets))).astype(
        np.int32
    )
    return to_list_array(
        pa.StructArray.from_arrays([seeds, relative_positions], ["seed", "at"]), offsets
    )


def _build_excerpt_batch(
    seeds: np.ndarray,
    positions: np.ndarray,
    words: Words,
    characters: Characters,
    doc_ids: pa.Array,
    window: int,
) -> pa.RecordBatch:
    is_boundary = (np.diff(positions) > 2 * window) | (
        np.diff(words.text_numbers[positions]) > 0
    )
    span_starts = np.maximum.accumulate(
        np.where(np.append(True, is_boundary), positions, 0)
    )
    is_boundary |= np.diff((positions - span_starts) // _EXCERPT_WORDS) > 0
    cluster_offsets = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
    first_seed_pos = positions[cluster_offsets[:-1]]
    last_seed_pos = positions[cluster_offsets[1:] - 1]
    text_indexes = words.text_numbers[first_seed_pos]
    starts = np.maximum(first_seed_pos - window, words.offsets[text_indexes])
    ends = np.minimum(last_seed_pos + window, words.offsets[text_indexes + 1])
    cluster_indexes, word_indexes = expand_ranges(starts, ends)
    offsets = lengths_to_offsets(ends - starts)
    text_starts = characters.offsets[text_indexes[cluster_indexes]]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(text_indexes),
            "seeds": _build_seed_lists(
                seeds, positions, cluster_offsets, first_seed_pos
            ),
            "lead": (first_seed_pos - starts).astype(np.int32),
            "words": to_list_array(words.hashes[word_indexes].view(np.int64), offsets),
            "starts": to_list_array(
                (words.starts[word_indexes] - text_starts).astype(np.int32), offsets
            ),
            "ends": to_list_array(
                (words.ends[word_indexes] - text_starts).astype(np.int32), offsets
            ),
        }
    )


def _verify_candidates(candidates: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep the excerpt-item alignments that have enough matching words within one window."""
    item_offset = F.col("shift") - F.col("lead")
    match_positions = F.transform(
        "words",
        lambda word, pos: F.when(word == F.get("item_words", item_offset + pos), pos),
    )
    n_extra_matches = (
        F.least(F.lit(rule.window - rule.max_substitutions), F.size("item_words")) - 1
    )
    window_starts = F.transform(
        "agreeing",
        lambda pos, i: F.when(
            F.get("agreeing", i + n_extra_matches) - pos < rule.window, i
        ),
    )
    first_match = F.array_min("opening")
    last_match = F.array_max("opening") + n_extra_matches
    first_word = F.get("agreeing", first_match)
    last_word = F.get("agreeing", last_match)
    return (
        candidates.withColumn(
            "agreeing", evaluate_once(F.array_compact(match_positions))
        )
        .withColumn("opening", evaluate_once(window_starts))
        .filter(first_match.isNotNull())
        .select(
            "doc_id",
            "item_id",
            F.get("starts", first_word).alias("start"),
            F.get("ends", last_word).alias("end"),
            (last_match - first_match + 1).alias("matched_words"),
            (last_word - first_word - (last_match - first_match)).alias(
                "substituted_words"
            ),
        )
    )
