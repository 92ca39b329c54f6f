"""Compute token ids and sentence boundaries for whole texts, using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

# Sentinel ids outside any vocabulary that mark sentence and text boundaries while a stream is assembled.
_SENTENCE_MARK = 0xFFFFFFFE
_TEXT_MARK = 0xFFFFFFFF
# Placeholder word for a newline; this byte never occurs in UTF-8.
_SENTENCE_MARKER = b"\xff"
_SENTENCE_END = re.compile(r"""[.!?…]["'”’)\]]*(?!\S)|[。！？]|\n""")
# Latin-1 letters followed by simple punctuation, which matches nearly every word in Latin-1 languages.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)")
_PROBE_TEXT = " The Élan\tof  it's\nSTRAßE, (42)?! Done...\r\nend#*; "
_CACHED_WORDS, _CACHED_STEMS = 250_000, 450_000


class TokenStream(NamedTuple):
    """Concatenated token ids of consecutive texts, with the exclusive end offset of each text and sentence."""

    ids: np.ndarray
    text_ends: np.ndarray
    sentence_ends: np.ndarray


def tokenize_texts(
    texts: Iterable[str], tokenizer_json: str, eos_id: int
) -> TokenStream:
    """Tokenize each text without truncation or special tokens, then append `eos_id` to it."""
    encode = _get_encoder(tokenizer_json)
    terminator = _pack_ids([eos_id, _TEXT_MARK])
    marked_ids = np.frombuffer(
        b"".join([encode(text) + terminator for text in texts]), ID_TYPE
    )
    is_sentinel = marked_ids >= _SENTENCE_MARK
    sentinel_indices = np.flatnonzero(is_sentinel)
    ends = sentinel_indices - np.arange(len(sentinel_indices))
    is_text_end = marked_ids[sentinel_indices] == _TEXT_MARK
    return TokenStream(marked_ids[~is_sentinel], ends[is_text_end], ends[~is_text_end])


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """Return the worker's cached encoder, which encodes per word if that matches the tokenizer on a probe text."""
    encoder = _Encoder(Tokenizer.from_str(tokenizer_json))
    per_word_ids = np.frombuffer(encoder.word_by_word(_PROBE_TEXT), ID_TYPE)
    ids_match = per_word_ids[
        per_word_ids != _SENTENCE_MARK
    ].tobytes() == encoder.unmarked(_PROBE_TEXT)
    return encoder.word_by_word if ids_match else encoder.at_once


class _Encoder:
    """Encodes a text as packed token ids with a sentinel after each sentence.

    If a tokenizer discards whitespace and case and splits letters from punctuation, a word's ids do not depend
    on its context. Caching them is many times faster than tokenizing every occurrence.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spellings = _BoundedCache(self._spelling, 256)
        self._words = _BoundedCache(self._word, _CACHED_WORDS)
        self._stems = _BoundedCache(self._stem, _CACHED_STEMS)

    def unmarked(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def at_once(self, text: str) -> bytes:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        token_starts = [start for start, _ in encoding.offsets]
        sentence_ends = np.searchsorted(
            token_starts, [match.end() for match in _SENTENCE_END.finditer(text)]
        )
        return np.insert(
            np.array(encoding.ids, ID_TYPE), sentence_ends, _SENTENCE_MARK
        ).tobytes()

    def word_by_word(self, text: str) -> bytes:
        words = text.encode().replace(b"\n", b" " + _SENTENCE_MARKER + b" ").split()
        return b"".join(map(self._words.__getitem__, words))

    def _word(self, word_bytes: bytes) -> bytes:
        if word_bytes == _SENTENCE_MARKER:
            return _pack_ids([_SENTENCE_MARK])
        word = word_bytes.decode()
        plain_match = _PLAIN_WORD.fullmatch(word)
        if plain_match is None:
            return self.at_once(word)
        letters, punctuation = plain_match.groups()
        return self._stems[letters.lower()] + self._words[punctuation.encode()]

    def _stem(self, letters: str) -> bytes:
        """Tokenize lowercase letters directly with the model, since they need no normalisation or splitting."""
        model_input = (
            letters
            if letters.isascii()
            else "".join(map(self._spellings.__getitem__, letters))
        )
        return _pack_ids([token.id for token in self._model.tokenize(model_input)])

    def _spelling(self, letter: str) -> str:
        """Map a letter to the model's alphabet, which may be byte-level."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            letter
            if pre_tokenizer is None
            else pre_tokenizer.pre_tokenize_str(letter)[0][0]
        )


class _BoundedCache(dict):
    """Computes values on a cache miss and stores them unless the key is too long or the cache is full.

    Frequent keys tend to appear early, so a full cache keeps serving them. It is cleared only after many rejected inserts.
    """

    _LONGEST_KEY, _REFUSALS_PER_PLACE = 40, 10

    def __init__(self, compute: Callable, capacity: int) -> None:
        self._compute = compute
        self._capacity = capacity
        self._n_refused = 0

    def __missing__(self, key: str | bytes) -> str | bytes:
        value = self._compute(key)
        if len(self) < self._capacity and len(key) <= self._LONGEST_KEY:
            self[key] = value
        elif self._n_refused < self._REFUSALS_PER_PLACE * self._capacity:
            self._n_refused += 1
        else:
            self.clear()
            self._n_refused = 0
        return value


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
