"""Hash sliding windows of tokens, both verbatim and as templates with placeholders for numbers, names and units.

Case and punctuation are ignored, except that a capitalised word is treated as a name unless it is a common English
word. This heuristic also matches sentence-initial words, but it does so on both sides of a comparison.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from quotemill.llm.texts import iter_text_chunks, concat_ranges

# A token code is a hash of the normalised token, with its kind in the lowest bits. FORENAME is a name followed by
# another name, as in "Mary Ann". Templates omit it so that names of any length fill a single slot. NUMERAL is a
# number word. OPEN_NUMERAL is one followed by a space or hyphen, so the number may continue, as in "twenty-five".
WORD, PRONOUN, FORENAME, NAME, NUMBER, UNIT, NUMERAL, OPEN_NUMERAL = range(8)
KIND_MASK = 7
SLOT_KINDS = (NAME, NUMBER, UNIT)
MAX_WIDTH = 64

# English numerals.
NUMBER_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
    "ten",
    "eleven",
    "twelve",
    "thirteen",
    "fourteen",
    "fifteen",
    "sixteen",
    "seventeen",
    "eighteen",
    "nineteen",
    "twenty",
    "thirty",
    "forty",
    "fifty",
    "sixty",
    "seventy",
    "eighty",
    "ninety",
    "hundred",
    "thousand",
    "million",
    "billion",
    "dozen",
)
# Units of length, mass, volume, time and currency: names with a regular plural, then symbols and irregular forms.
UNIT_NAMES = (
    "millimeter",
    "millimetre",
    "centimeter",
    "centimetre",
    "meter",
    "metre",
    "kilometer",
    "kilometre",
    "yard",
    "mile",
    "milligram",
    "gram",
    "kilogram",
    "ton",
    "tonne",
    "ounce",
    "pound",
    "milliliter",
    "millilitre",
    "liter",
    "litre",
    "cup",
    "pint",
    "quart",
    "gallon",
    "second",
    "minute",
    "hour",
    "day",
    "week",
    "month",
    "year",
    "cent",
    "dollar",
    "euro",
    "peso",
    "rupee",
)
UNIT_SYMBOLS = (
    "mm",
    "cm",
    "m",
    "km",
    "inch",
    "inches",
    "foot",
    "feet",
    "ft",
    "mi",
    "mg",
    "g",
    "kg",
    "oz",
    "lb",
    "lbs",
    "ml",
    "l",
    "sec",
    "min",
    "h",
    "hr",
    "hrs",
    "mph",
    "kph",
    "usd",
    "eur",
    "gbp",
    "yen",
    "pence",
)
# Pronouns that may change when a name is substituted.
PRONOUNS = (
    "he",
    "she",
    "they",
    "him",
    "her",
    "them",
    "his",
    "hers",
    "their",
    "himself",
    "herself",
    "themselves",
)
# English words that often begin a sentence or question and are never classified as names.
COMMON_WORDS = (
    "a",
    "after",
    "all",
    "an",
    "and",
    "answer",
    "are",
    "as",
    "at",
    "before",
    "but",
    "by",
    "calculate",
    "can",
    "did",
    "do",
    "does",
    "each",
    "every",
    "find",
    "for",
    "from",
    "how",
    "i",
    "if",
    "in",
    "is",
    "it",
    "let",
    "of",
    "on",
    "question",
    "so",
    "solve",
    "that",
    "the",
    "then",
    "there",
    "these",
    "this",
    "to",
    "we",
    "what",
    "when",
    "where",
    "which",
    "while",
    "who",
    "why",
    "with",
    "you",
)

_KINDS = (
    dict.fromkeys(COMMON_WORDS, WORD)
    | dict.fromkeys(PRONOUNS, PRONOUN)
    | dict.fromkeys(NUMBER_WORDS, NUMERAL)
    | dict.fromkeys(
        [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *UNIT_SYMBOLS], UNIT
    )
)
# Thai, kana and Han are written without spaces, so each character is a token.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff"
_TOKEN = re.compile(
    rf"[^\W\d_{_UNSPACED_SCRIPT_RANGES}]+|\d+(?:[.,/:]\d+)*+|[{_UNSPACED_SCRIPT_RANGES}]"
)
_TOKEN_AND_NEXT_CHAR = re.compile(rf"({_TOKEN.pattern})(?=(\S?))")
_MULTIPLIERS = np.array(
    [xxh64_intdigest(str(position)) | 1 for position in range(MAX_WIDTH)], np.uint64
)
# A plain word appended to each text in a batch, so that names and numbers cannot span text boundaries.
_SEPARATOR_WORD = "and"

WINDOW_TYPE = "struct<hash: bigint, first: int, last: int, start: int, end: int, slots: array<bigint>>"


class Window(NamedTuple):
    """A hashed window with its first and last token index, character span ``[start, end)`` and slot token codes.

    ``slots`` is None for a verbatim window.
    """

    hash: int
    first: int
    last: int
    start: int
    end: int
    slots: list[int] | None


def _encode_token(token: str, next_char: str) -> bytes:
    """Return the token's 8-byte code. ``next_char`` is the character after the token, or empty for whitespace."""
    normalised = unicodedata.normalize("NFKC", token).casefold()
    kind = NUMBER if token[0].isdecimal() else _KINDS.get(normalised)
    if kind is None:
        kind = (
            WORD
            if not token[0].isupper() or token.isupper()
            else NAME if next_char else FORENAME
        )
    elif kind == NUMERAL and next_char in ("", "-"):
        kind = OPEN_NUMERAL
    return (xxh64_intdigest(normalised.encode()) >> 1 & ~KIND_MASK | kind).to_bytes(
        8, "little"
    )


@lru_cache(maxsize=1 << 18)
def _encode_word(word: str) -> bytes:
    """Return the packed token codes of a short string, usually a single plain word."""
    if word.isascii() and word.isalpha():
        return _encode_token(word, "")
    return b"".join(
        [
            _encode_token(token, next_char)
            for token, next_char in _TOKEN_AND_NEXT_CHAR.findall(word)
        ]
    )


def _encode_text(text: str) -> np.ndarray:
    packed = (
        b"".join(map(_encode_word, chunk.split())) for chunk in iter_text_chunks(text)
    )
    return np.frombuffer(bytearray().join(packed), "<u8")


def _encode_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token codes and the end offset of each text. Each distinct word is encoded once."""
    words = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(texts.cast(pa.string()), _SEPARATOR_WORD, " ")
    )
    encoded = words.flatten().dictionary_encode()
    packed = list(map(_encode_word, encoded.dictionary.to_numpy(zero_copy_only=False)))
    lengths = np.fromiter(map(len, packed), np.intp) // 8
    indices = encoded.indices.to_numpy()
    counts = lengths.take(indices)
    codes = np.frombuffer(b"".join(packed), "<u8").take(
        concat_ranges((np.cumsum(lengths) - lengths).take(indices), counts)
    )
    return codes, np.cumsum(np.add.reduceat(counts, words.offsets.to_numpy()[:-1]))


def _canonicalise(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the verbatim tokens, their template, and the token position of each template symbol.

    Updates ``codes`` in place with the final token kinds.
    """
    kinds = codes.astype(np.uint8) & KIND_MASK
    verbatim = codes - kinds
    next_kinds = np.append(kinds, np.uint8(WORD))[1:]
    last_names = (
        (kinds == FORENAME) & (next_kinds != FORENAME) & (next_kinds != NAME)
    ).nonzero()[0]
    codes[last_names], kinds[last_names] = verbatim[last_names] | NAME, NAME
    _merge_numerals(codes, kinds)
    positions = (kinds != FORENAME).nonzero()[0]
    return verbatim, np.where(kinds == WORD, codes, kinds).take(positions), positions


def _merge_numerals(codes: np.ndarray, kinds: np.ndarray) -> None:
    """Merge each run of numerals into one number, in place. As with names, the last token represents the run."""
    continuation_position, run_hash = None, 0
    for position in (kinds >= NUMERAL).nonzero()[0].tolist():
        if position == continuation_position:
            kinds[position - 1] = FORENAME
        else:
            run_hash = 0
        run_hash = (31 * run_hash + int(codes[position] - kinds[position])) % (1 << 63)
        continuation_position = (
            position + 1 if kinds[position] == OPEN_NUMERAL else None
        )
        codes[position], kinds[position] = run_hash | NUMBER, NUMBER


def count_tokens(text: str) -> int:
    return sum(1 for _ in _TOKEN.finditer(text))


def prefilter_texts(
    texts: pa.Array, widths: Sequence[int], select: Callable[[np.ndarray], np.ndarray]
) -> set[int]:
    """Return the indices of all texts for which ``windows`` would find a match.

    Much cheaper than calling ``windows`` on each text, but may include a few false positives.
    """
    codes, ends = _encode_batch(texts)
    verbatim, template, positions = _canonicalise(codes)
    match_starts = [
        first for width in widths for first, _ in _hash_windows(verbatim, width, select)
    ]
    match_starts += [
        positions[first]
        for width in widths
        for first, _ in _hash_windows(template, width, select)
    ]
    return set(np.searchsorted(ends, match_starts, side="right").tolist())


def windows(
    text: str,
    widths: Sequence[int],
    select: Callable[[np.ndarray], np.ndarray] | None = None,
) -> list[Window]:
    """Return the verbatim and template windows of each width.

    If given, ``select`` takes an array of window hashes and returns the indices of the windows to keep.

    A template window is kept only if it has a placeholder and at least a third of its tokens are plain words.
    Otherwise all tables of numbers would match each other, as would all lists of names.
    """
    codes = _encode_text(text)
    verbatim, template, positions = _canonicalise(codes)
    matches = []
    for width in widths:
        matches += [
            (hash_, first, first + width - 1, None)
            for first, hash_ in _hash_windows(verbatim, width, select)
        ]
        for first, hash_ in _hash_windows(template, width, select):
            token_positions = positions[first : first + width].tolist()
            placeholders = [
                code
                for code in codes[token_positions].tolist()
                if code & KIND_MASK != WORD
            ]
            if 0 < 3 * len(placeholders) <= 2 * width:
                slots = [
                    code for code in placeholders if code & KIND_MASK in SLOT_KINDS
                ]
                matches.append((hash_, token_positions[0], token_positions[-1], slots))
    if not matches:
        return []
    starts, ends = np.fromiter(
        map(re.Match.span, _TOKEN.finditer(text)), np.dtype((np.int32, 2))
    ).T
    return [
        Window(hash_, first, last, starts[first], ends[last], slots)
        for hash_, first, last, slots in matches
    ]


def _hash_windows(
    symbols: np.ndarray, width: int, select: Callable[[np.ndarray], np.ndarray] | None
) -> list[tuple[int, int]]:
    if len(symbols) < width:
        return []
    hashes = np.correlate(symbols, _MULTIPLIERS[:width]).view(np.int64)
    positions = np.arange(len(hashes)) if select is None else select(hashes)
    return list(zip(positions.tolist(), hashes[positions].tolist()))
