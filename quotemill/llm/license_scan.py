"""Licence detection by conditional compression.

A candidate block is the text around a cue, a keyword such as "license". The block is compressed with each template
as a zstandard raw dictionary, and the templates are ranked by bytes saved. The top templates are then diffed against
the block word by word. This distinguishes licences that compress similarly, such as two versions of the same
licence, and reports exactly which words are missing or added.

Case, punctuation and line breaks are ignored. Null text has no findings. Rows are scanned independently, so
duplicate rows produce duplicate findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import Match, SequenceMatcher
from functools import cache, lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, col, inline, lit

from quotemill.functions.columns import as_column
from quotemill.llm.license_templates import RESTRICTED, TEMPLATES, Template
from quotemill.llm.texts import map_texts, sanitize_text

# Every template must contain one of these cues. The pattern must be compatible with both Python and RE2.
CUE_PATTERN = (
    r"licen[cs]e|copyright|rights\W+reserved|permission|redistribut|public\W+domain|creative\W+commons"
    r"|\b(?:cc\W+by|cc0|bsd|gnu|apache)\b"
)
# Words that change a licence's meaning. A match that adds or omits one is never confirmed.
CRITICAL_WORDS = frozenset(
    ("no", "not", "non", "only", "except", "without", "commercial", "lesser", "affero")
)
# Words that can be omitted from a licence name without changing its meaning.
STOP_WORDS = frozenset(("the", "version", "v"))
# Templates with fewer words are treated as names. They use short blocks, so their small savings are detectable.
MAX_NAME_WORDS = 12
# Maximum fraction of a template's words that may differ in a confirmed match and in a reported match, respectively.
CONFIRMED_DIFFERENCES = 0.1
REPORTED_DIFFERENCES = 0.3
# A candidate template must save at least this fraction of the bytes it saves on its own text.
SIZE_REDUCTION_THRESHOLD = 0.25

_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+?(?=[vV]\d)|[^\W\d_]+")
# Matches a negation immediately before a statement, such as "is no longer released under the".
_NEGATION = re.compile(
    r"(?:\b(?:not|cannot|never|no\s+longer)|n['’]t)\s+"
    r"(?:(?:licen[cs]ed|released|distributed|available|covered|subject|be|under|by|to|terms|of|the|an?)\s+)+\Z",
    re.IGNORECASE,
)
_NEGATION_CONTEXT_CHARS = 80
_ZSTD_PARAMETERS = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_LAZY2,
    window_log=17,
    hash_log=12,
    chain_log=12,
    search_log=4,
    min_match=4,
)
# Appended to every block because zstandard stores input uncompressed when the savings are too small.
_COMPRESSION_PADDING = b"\n" * 64
_FINDING_TYPE = """struct<start: int, end: int, license_id: string, category: string, confirmed: boolean,
    saved_bytes: int, matched_words: int, missing_words: array<string>, added_words: array<string>>"""


class Finding(NamedTuple):
    """A licence match spanning ``[start, end)``, as word offsets in a block or character offsets in a text."""

    start: int
    end: int
    license_id: str
    category: str
    confirmed: bool
    saved_bytes: int
    matched_words: int
    missing_words: list[str]
    added_words: list[str]


@dataclass(frozen=True)
class LicenseScan:
    """Scans documents by matching licence templates against the text around each cue."""

    templates: tuple[Template, ...] = TEMPLATES
    cues: str = CUE_PATTERN
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self) -> None:
        if ids_without_cue := [
            tmpl.license_id
            for tmpl in self.templates
            if not re.search(self.cues, tmpl.text, re.I)
        ]:
            raise ValueError(
                f"Templates without a cue would never be found: {ids_without_cue}"
            )

    def findings(self, docs: DataFrame) -> DataFrame:
        """Return one row per statement with its ``[start, end)`` character span, licence and wording differences.

        A statement that is not ``confirmed`` either resembles a template but may differ in meaning, or follows an
        English negation such as "not licensed under".
        """
        findings = map_texts(
            sanitize_text(self.text_column), self._scan, f"array<{_FINDING_TYPE}>"
        )
        findings_df = docs.select(
            as_column(self.id_column).alias("id"), findings.alias("found")
        )
        return findings_df.select(col("id").alias(self.id_column), inline("found"))

    def drop_licensed(
        self, docs: DataFrame, categories: Sequence[str] = (RESTRICTED,)
    ) -> DataFrame:
        """Drop rows with a licence statement in any of ``categories``, whether confirmed or not."""
        findings = map_texts(
            sanitize_text(self.text_column), self._scan, f"array<{_FINDING_TYPE}>"
        )
        return docs.filter(~arrays_overlap(findings["category"], lit(list(categories))))

    def scan_text(self, text: str) -> list[Finding]:
        """Return the findings in one text. For overlaps, such as a name inside a full notice, keep the longer match."""
        cue_offsets = [
            match.start() for match in re.finditer(self.cues, text, re.IGNORECASE)
        ]
        matches = [
            finding
            for matcher in _build_matchers(self.templates)
            for finding in matcher.scan(text, cue_offsets)
        ]
        selected, covered = [], bytearray(len(text))
        for finding in sorted(matches, key=_score_finding, reverse=True):
            if not any(covered[finding.start : finding.end]):
                covered[finding.start : finding.end] = b"\1" * (
                    finding.end - finding.start
                )
                negation = _NEGATION.search(
                    text, max(finding.start - _NEGATION_CONTEXT_CHARS, 0), finding.start
                )
                selected.append(
                    finding._replace(confirmed=False) if negation else finding
                )
        return sorted(selected)

    def _scan(self, texts: pa.Array) -> list[list[Finding]]:
        cue_mask = pc.match_substring_regex(
            texts, self.cues, ignore_case=True
        ).to_pylist()
        return [
            self.scan_text(text.as_py()) if has_cue else []
            for text, has_cue in zip(texts, cue_mask)
        ]


def _score_finding(finding: Finding) -> tuple[int, int]:
    return (
        finding.matched_words - len(finding.missing_words) - len(finding.added_words),
        finding.saved_bytes,
    )


def _tokenize_with_spans(
    text: str, start: int, end: int
) -> tuple[tuple[str, ...], list[tuple[int, int]]]:
    """Return the normalised words in ``text[start:end]`` and their character spans, excluding stop words."""
    tokens = (
        (
            match[0].lower().replace("licence", "license").removesuffix(".0"),
            match.span(),
        )
        for match in _WORD.finditer(text, start, end)
    )
    filtered_tokens = [(word, span) for word, span in tokens if word not in STOP_WORDS]
    return tuple(word for word, _ in filtered_tokens), [
        span for _, span in filtered_tokens
    ]


def _encode_words(words: Sequence[str]) -> bytes:
    """Encode each word in lowercase and uppercase, so that savings on short names are well above rounding noise."""
    return "".join(f" {word} {word.upper()}" for word in words).encode()


class _CompiledTemplate:
    """A tokenised template and a compressor that uses it as a dictionary."""

    def __init__(self, template: Template) -> None:
        self.template, (self.words, _) = template, _tokenize_with_spans(
            template.text, 0, len(template.text)
        )
        zstd_dict = zstandard.ZstdCompressionDict(
            _encode_words(self.words), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=_ZSTD_PARAMETERS
        )

    def size_of(self, block: bytes) -> int:
        return len(self._compressor.compress(block + _COMPRESSION_PADDING))

    def compare(self, block: Sequence[str], saved_bytes: int) -> Finding | None:
        """Return the template's best match in ``block``, or None if it differs too much to report."""
        runs = _select_densest_matches(
            SequenceMatcher(
                None, self.words, block, autojunk=False
            ).get_matching_blocks()
        )
        start, end = runs[0].b, runs[-1].b + runs[-1].size
        alignment = {
            run.a + offset: run.b + offset for run in runs for offset in range(run.size)
        }
        missing = [
            word for index, word in enumerate(self.words) if index not in alignment
        ]
        added = [
            block[index]
            for index in sorted(set(range(start, end)) - set(alignment.values()))
        ]
        diff_ratio = (len(missing) + len(added)) / len(self.words)
        if diff_ratio > REPORTED_DIFFERENCES:
            return None
        same_terms = CRITICAL_WORDS.isdisjoint(missing + added) and not any(
            word[0].isdigit() for word in missing
        )
        confirmed = same_terms and diff_ratio <= CONFIRMED_DIFFERENCES
        license_id = self.template.license_id
        category = self.template.category
        return Finding(
            start,
            end,
            license_id,
            category,
            confirmed,
            saved_bytes,
            len(alignment),
            missing,
            added,
        )


def _select_densest_matches(runs: Sequence[Match]) -> Sequence[Match]:
    """Return the highest-scoring consecutive runs, scoring +1 per matched word and -0.5 per word in a gap."""
    best, start, score = (0.0, 0, 1), 0, 0.0
    for index, run in enumerate(runs[:-1]):
        score -= (run.b - runs[index - 1].b - runs[index - 1].size) / 2 if index else 0
        if score <= 0:
            start, score = index, 0.0
        score += run.size
        best = max(best, (score, start, index + 1))
    return runs[best[1] : best[2]]


class _Matcher:
    """Matches templates of similar length against blocks large enough to contain any of them."""

    def __init__(self, templates: Sequence[_CompiledTemplate]) -> None:
        self._plain = _CompiledTemplate(Template("", "", ""))
        self._needed = {
            tmpl: SIZE_REDUCTION_THRESHOLD * self._own_reduction(tmpl)
            for tmpl in templates
        }
        self._reach = 2 * max(len(tmpl.template.text) for tmpl in templates)
        self._match = lru_cache(maxsize=1024)(self._match_block)

    def _own_reduction(self, template: _CompiledTemplate) -> int:
        return self._plain.size_of(_encode_words(template.words)) - template.size_of(
            _encode_words(template.words)
        )

    def scan(self, text: str, cue_offsets: Sequence[int]) -> Iterator[Finding]:
        """Yield the findings in the blocks around the cues.

        A block covers all cues within half of ``_reach`` after its first cue, plus ``_reach`` characters on each side.
        """
        covered_until = -1
        for offset in cue_offsets:
            if offset > covered_until:
                covered_until = offset + self._reach // 2
                words, spans = _tokenize_with_spans(
                    text, max(offset - self._reach, 0), covered_until + self._reach
                )
                for finding in self._match(words):
                    yield finding._replace(
                        start=spans[finding.start][0], end=spans[finding.end - 1][1]
                    )

    def _match_block(self, words: tuple[str, ...]) -> list[Finding]:
        """Find the best match among the candidate templates, then recurse on the words before and after it."""
        block = _encode_words(words)
        base_size = self._plain.size_of(block)
        ranking = sorted(
            ((base_size - tmpl.size_of(block), tmpl) for tmpl in self._needed),
            key=lambda pair: -pair[0],
        )
        candidates = (
            tmpl.compare(words, savings)
            for savings, tmpl in ranking
            if savings >= self._needed[tmpl]
        )
        best = max(filter(None, candidates), key=_score_finding, default=None)
        if best is None:
            return []
        suffix_matches = self._match(words[best.end :])
        shifted = (
            match._replace(start=match.start + best.end, end=match.end + best.end)
            for match in suffix_matches
        )
        return [*self._match(words[: best.start]), best, *shifted]


@cache
def _build_matchers(templates: tuple[Template, ...]) -> list[_Matcher]:
    compiled_templates = [_CompiledTemplate(template) for template in templates]
    names = [tmpl for tmpl in compiled_templates if len(tmpl.words) < MAX_NAME_WORDS]
    notices = [tmpl for tmpl in compiled_templates if len(tmpl.words) >= MAX_NAME_WORDS]
    return [_Matcher(group) for group in (notices, names) if group]
