"""Multi-pattern term matching for text with potentially obfuscated spelling."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache

import ahocorasick
import numpy as np

from rainledger.llm.texts import Characters, code_points_of

# Maps each Latin letter to the digits and Latin, Cyrillic and Greek letters that resemble it in either case.
# The digit 1 can represent i or l, so both letters are normalized to i.
_HOMOGLYPHS = {
    "a": "4аα",
    "b": "8вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "3еε",
    "g": "9ɡ",
    "h": "һнη",
    "i": "1lıіιӏ",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "ν",
    "o": "0оο",
    "p": "рρ",
    "s": "5ѕ",
    "t": "7тτ",
    "u": "υ",
    "w": "ԝ",
    "x": "хχ",
    "y": "у",
    "z": "ζ",
}
# Leetspeak symbols are read as letters when one or two precede a letter or, except for "!", end a word.
_SYMBOL_TO_LETTER = str.maketrans({"@": "a", "$": "s", "!": "i"})
_SYMBOLS_IN_WORDS = re.compile(
    r"[@$!](?<![@$!].)(?:[@$!]?(?=\w)|(?<=\w[@$])[@$]?(?![@$]))"
)
_SPACE, _INVISIBLE, _END = ord(" "), 0, ord("\n")


def fold(texts: Sequence[str]) -> list[str]:
    """Normalize each text to lower-case words with homoglyphs replaced and one space before and after each word.

    Compatibility forms become plain letters, invisible characters are removed, and accents are preserved.
    """
    characters = Characters([_normalize_symbols(text) + " " for text in texts])
    codes = _build_fold_table().take(characters.codes)
    codes[characters.offsets[1:] - 1] = _END
    codes = codes[codes != _INVISIBLE]
    codes = codes[(codes != _SPACE) | np.append(False, codes[:-1] > _SPACE)]
    return [f" {text}" for text in codes.tobytes().decode("utf-32-le").split("\n")[:-1]]


class TermMatcher:
    """Aho-Corasick matcher for folded `terms` that ignores matches inside the folded phrases in `exceptions`."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str] = ()) -> None:
        self._automaton = ahocorasick.Automaton()
        for term_index, term in enumerate(terms):
            self._automaton.add_word(term, (term_index, len(term)))
        for phrase in exceptions:
            self._automaton.add_word(phrase, (None, len(phrase)))
        self._automaton.make_automaton()

    def matches(self, folded_text: str) -> Iterator[tuple[int, int, int]]:
        """Yield `(term_index, start, end)` for each match, scanning the text once."""
        hits = list(self._automaton.iter(folded_text)) if len(self._automaton) else []
        exempt_positions = {
            last_pos - offset
            for last_pos, (term_index, length) in hits
            if term_index is None
            for offset in range(length)
        }
        for last_pos, (term_index, length) in hits:
            if term_index is not None and not exempt_positions.issuperset(
                range(last_pos + 1 - length, last_pos + 1)
            ):
                yield term_index, last_pos + 1 - length, last_pos + 1

    def counts(self, folded_text: str) -> Counter[int]:
        """Count matches by term index."""
        return Counter(term_index for term_index, _, _ in self.matches(folded_text))


def _normalize_symbols(text: str) -> str:
    return _SYMBOLS_IN_WORDS.sub(
        lambda match: match[0].translate(_SYMBOL_TO_LETTER),
        unicodedata.normalize("NFKC", text),
    )


@cache
def _build_fold_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, _SPACE, "<u4")
    word_codes = code_points_of(r"[\p{L}\p{M}\p{N}]")
    table[word_codes] = word_codes
    for letter, homoglyphs in _HOMOGLYPHS.items():
        table[list(map(ord, homoglyphs))] = ord(letter)
    for upper_code in code_points_of(r"[\p{Lu}\p{Lt}]"):
        table[upper_code] = table[ord(chr(upper_code).lower()[0])]
    table[code_points_of(r"[\p{Cf}\p{InCombiningDiacriticalMarks}]")] = _INVISIBLE
    return table
