"""Detection and redaction of personally identifiable information (PII).

A regular expression finds candidate spans, a validator checks their checksum or structure, and context words
raise or lower their score. Each text is processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.llm.texts import map_texts

_CONTEXT_CHARACTERS = 48
_SUPPORT, _DOUBT = 0.3, 0.2
_LETTERS = re.compile(r"[^\W\d_]+")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
        }
    )
)


class Span(NamedTuple):
    """A PII match covering code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """A pattern-based detector for one kind of PII.

    Matches of `pattern` are leftmost and non-overlapping; if `confirms` rejects a match, its substrings are not
    retried. The base `score` is raised by a `supporting` context word and lowered by a `doubting` one.
    Texts that contain none of the characters in `needs` are skipped.
    """

    kind: str
    pattern: regex.Pattern
    confirms: Callable[[str], bool]
    score: float
    supporting: str
    doubting: str = ""
    needs: str = "0123456789"

    def spans(self, text: str) -> Iterator[Span]:
        if any(character in text for character in self.needs):
            for match in self.pattern.finditer(text):
                if self.confirms(match[0]):
                    yield Span(
                        self.kind, *match.span(), self._score(text, *match.span())
                    )

    def _score(self, text: str, start: int, end: int) -> float:
        before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
        after = text[end : end + _CONTEXT_CHARACTERS]
        context = set(_LETTERS.findall(f"{before} {after}".lower()))
        has_positive, has_negative = (
            not context.isdisjoint(words.split())
            for words in (self.supporting, self.doubting)
        )
        return round(
            min(
                max(self.score + _SUPPORT * has_positive - _DOUBT * has_negative, 0.0),
                1.0,
            ),
            2,
        )


def passes_luhn(digits: str) -> bool:
    """Check the Luhn checksum: with every second digit from the right doubled, the digit sum is a multiple of ten."""
    return (
        sum(
            sum(divmod(int(digit) << (index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def passes_mod_97(account: str) -> bool:
    """Check the ISO 13616 checksum: with the first four characters moved to the end and A as 10, mod 97 gives 1."""
    return (
        int("".join(str(int(character, 36)) for character in account[4:] + account[:4]))
        % 97
        == 1
    )


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = _NOT_DIGITS.sub("", found)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 9 <= len(_NOT_DIGITS.sub("", found)) <= 15


def _is_iban(found: str) -> bool:
    account = found.replace(" ", "")
    return 15 <= len(account) <= 34 and passes_mod_97(account)


def _is_routing_number(found: str) -> bool:
    return (
        sum(
            weight * int(digit)
            for weight, digit in zip((3, 7, 1) * 3, found, strict=True)
        )
        % 10
        == 0
    )


def _is_social_security_number(found: str) -> bool:
    area, group, serial = map(int, found.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_ipv6(found: str) -> bool:
    try:
        ipaddress.IPv6Address(found)
    except ValueError:
        return False
    return True


_PHONE_CONTEXT_WORDS = (
    "phone telephone tel mobile cell call fax telefon téléphone teléfono"
)
_SERIAL_CONTEXT_WORDS = "order invoice isbn serial tracking part"
_NETWORK_CONTEXT_WORDS = "ip address host server client login"

# These recognizers score at least 0.5 in any context. The lookbehinds do not affect the matches: they stop a pattern
# from being retried inside a run where it has just failed, which would take quadratic time.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        confirms=bool,
        score=0.9,
        supporting="email mail contact write correo courriel",
        needs="@",
    ),
    Recognizer(
        "ip",
        regex.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
        confirms=_is_ip,
        score=0.7,
        supporting=_NETWORK_CONTEXT_WORDS,
        doubting="version release build section",
    ),
    Recognizer(
        "card",
        regex.compile(r"[0-9](?:[ -]?[0-9]++)++"),
        confirms=_is_card,
        score=0.7,
        supporting="card credit debit visa mastercard amex payment karte carte tarjeta",
        doubting=_SERIAL_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        confirms=_is_phone,
        score=0.7,
        supporting=_PHONE_CONTEXT_WORDS,
        doubting=_SERIAL_CONTEXT_WORDS,
        needs="+",
    ),
)
# Patterns with a base score below 0.5 are prone to false positives and need a supporting context word to count.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        regex.compile(
            r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b"
        ),
        confirms=_is_iban,
        score=0.8,
        supporting="iban account bank transfer konto compte cuenta",
    ),
    Recognizer(
        "ipv6",
        regex.compile(
            r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}(?![\w:])"
        ),
        confirms=_is_ipv6,
        score=0.6,
        supporting=_NETWORK_CONTEXT_WORDS,
        needs=":",
    ),
    Recognizer(
        "routing_number",
        regex.compile(r"(?<![\w.-])[0-9]{9}(?![\w-])"),
        confirms=_is_routing_number,
        score=0.3,
        supporting="routing aba rtn bank",
        doubting=_SERIAL_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        regex.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        confirms=_is_social_security_number,
        score=0.35,
        supporting="ssn social security taxpayer",
        doubting=_SERIAL_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        regex.compile(
            r"(?<![\w(.+-]|\+[0-9]{1,3} )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"
        ),
        confirms=_is_phone,
        score=0.35,
        supporting=_PHONE_CONTEXT_WORDS,
        doubting=_SERIAL_CONTEXT_WORDS,
    ),
)


def detect_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add `spans`: every `Span` in `text` that scores at least `min_score`, ordered by start and then by recognizer.

    Spans of different kinds may overlap, and a null or empty text has none. Each row is processed independently, in
    time linear in its length. An existing `spans` column is replaced, and all other columns are preserved.
    """

    def detect_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            [find_spans(text, min_score, recognizers) for text in texts], _SPANS_TYPE
        )

    spans = map_texts(
        docs,
        detect_batch,
        "ARRAY<STRUCT<kind STRING, start INT, end INT, score DOUBLE>>",
    )
    return docs.withColumn("spans", spans)


def redact(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `<EMAIL>`, merging overlapping spans into the first.

    Texts without spans, including nulls, are left unchanged. All rows and other columns are preserved.
    """

    def redact_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            [
                _redact_text(text, find_spans(text, min_score, recognizers))
                for text in texts
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text", F.coalesce(map_texts(docs, redact_batch, "STRING"), "text")
    )


def find_spans(
    text: str, min_score: float = 0.5, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> list[Span]:
    """Return the PII spans in `text` that score at least `min_score`, sorted by start offset."""
    found = [
        span
        for recognizer in recognizers
        for span in recognizer.spans(text)
        if span.score >= min_score
    ]
    return sorted(found, key=lambda span: span.start)


def _redact_text(text: str, spans: Sequence[Span]) -> str | None:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if spans else None
