"""Find candidate credentials in text and extract their lexical features."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise
from statistics import fmean
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

# Published credential formats, followed by generic patterns. The capture group is the candidate, and earlier
# patterns take precedence when matches overlap. Patterns must be compatible with both Python and RE2.
PATTERNS = {
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*([A-Za-z0-9+/][A-Za-z0-9+/=\r\n]{38,}[A-Za-z0-9+/=])",
    "aws_access_key": r"\b((?:AKIA|ASIA)[A-Z0-9]{16})\b",
    "github_token": r"\b(gh[pousr]_[A-Za-z0-9]{30,})",
    "slack_token": r"\b(xox[abprs]-[A-Za-z0-9-]{10,})",
    "json_web_token": r"\b(eyJ[\w-]{8,200}\.[\w-]{8,}\.[\w-]{8,})",
    "url_password": r"://[\w.%-]+:([^\s/@]{4,})@",
    "assignment": r"""(?i:passw(?:or)?d|pwd|secret|token|key)["']? {0,3}[:=] {0,3}["']?([^\s"',;]{6,})""",
    "opaque": r"([A-Za-z0-9+/_-]{20,}={0,2})",
}
CONTEXT_CHARS = 60
WORD_LENGTHS = range(12, 3, -1)
CANDIDATE_TYPE = "struct<start: int, end: int, kind: string, value: string, before: string, after: string>"

_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in PATTERNS.items()
}
_CHAR_CLASS_PREDICATES = (str.isupper, str.islower, str.isdigit)


class Candidate(NamedTuple):
    """A potential secret at the zero-based character span ``[start, end)``, with its surrounding context."""

    start: int
    end: int
    kind: str
    value: str
    before: str
    after: str


def find_candidates(texts: pa.Array) -> list[list[Candidate]]:
    """Return the non-overlapping candidates in each text, sorted by position."""
    match_mask = pc.match_substring_regex(
        texts, "|".join(PATTERNS.values())
    ).to_pylist()
    return [
        _find_candidates_in_text(text.as_py()) if has_match else []
        for text, has_match in zip(texts, match_mask)
    ]


def _find_candidates_in_text(text: str) -> list[Candidate]:
    candidates = []
    covered_mask = bytearray(len(text))
    for kind, pattern in _COMPILED_PATTERNS.items():
        for match in pattern.finditer(text):
            (start, end), value = match.span(1), match[1]
            if any(covered_mask[start:end]) or (
                kind == "opaque" and value.isalpha() and value[1:].islower()
            ):
                continue
            covered_mask[start:end] = b"\1" * len(value)
            before = text[max(start - CONTEXT_CHARS, 0) : start]
            after = text[end : end + CONTEXT_CHARS]
            candidates.append(Candidate(start, end, kind, value, before, after))
    return sorted(candidates)


@dataclass(frozen=True)
class SpellingModel:
    """A word dictionary and its character bigram counts."""

    words: frozenset[str]
    letter_pairs: Counter[tuple[str, str]]

    @classmethod
    def of(cls, words: Iterable[str]) -> SpellingModel:
        valid_words = frozenset(
            word.lower()
            for word in words
            if word.isalpha() and len(word) in WORD_LENGTHS
        )
        return cls(
            valid_words,
            Counter(bigram for word in valid_words for bigram in pairwise(word)),
        )

    def coverage(self, value: str) -> float:
        """Return the fraction of characters covered by dictionary words, using greedy longest matching."""
        lowered, pos, covered = value.lower(), 0, 0
        while pos < len(lowered):
            substrings = (lowered[pos : pos + length] for length in WORD_LENGTHS)
            word = next(filter(self.words.__contains__, substrings), "")
            covered, pos = covered + len(word), pos + max(len(word), 1)
        return covered / max(len(lowered), 1)

    def features(self, value: str) -> list[float]:
        """Return the length, dictionary coverage, entropy, character class ratios and five bigram statistics."""
        padded = value.ljust(2)
        bigrams = list(pairwise(padded.lower()))
        char_classes = [
            tuple(predicate(char) for predicate in _CHAR_CLASS_PREDICATES)
            for char in padded
        ]
        return [
            len(value),
            self.coverage(value),
            sum(
                count / len(padded) * math.log2(len(padded) / count)
                for count in Counter(padded).values()
            ),
            *map(fmean, zip(*char_classes)),
            fmean(not any(flags) for flags in char_classes),
            fmean(left != right for left, right in pairwise(char_classes)),
            fmean(left == right for left, right in bigrams),
            fmean(ord(right) - ord(left) == 1 for left, right in bigrams),
            fmean(math.log1p(self.letter_pairs[bigram]) for bigram in bigrams),
            len(set(bigrams)) / len(bigrams),
        ]
