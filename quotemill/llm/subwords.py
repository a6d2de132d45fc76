"""Word splitting and subword tokenization with a public byte-level BPE vocabulary.

Texts are lower-cased (A-Z only) and split on ASCII whitespace. An empty word marks the end of each text.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass, replace
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# BPE merging takes quadratic time, so very long words are encoded in chunks.
_PRETOKENIZE_PATTERN = " [^ ]{0,64}|[^ ]{1,64}"


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Read the subwords of a ``.tiktoken`` rank file in token id order. The default file is in ``TOKENIZER_DIR``."""
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    ranked = sorted(
        (int(rank), subword)
        for subword, rank in map(bytes.split, vocab_path.read_bytes().splitlines())
    )
    return [base64.b64decode(subword) for _, subword in ranked]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    ``distinct`` is the dictionary, ``codes`` holds each word's dictionary index, and ``offsets`` marks where each
    text starts in ``codes``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(texts).cast(pa.string()), "", " "
        )
        words = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
        encoded = words.flatten().dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), words.offsets.to_numpy()
        )

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one entry per distinct word, over the words of each text."""
        return np.add.reduceat(values.take(self.codes), self.offsets[:-1])


@dataclass(frozen=True)
class SubwordTokenizer:
    """BPE tokenizer that encodes each word with a leading space. The end-of-text token id is ``len(subwords)``."""

    subwords: list[bytes]

    @property
    def end(self) -> int:
        return len(self.subwords)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {subword: rank for rank, subword in enumerate(self.subwords)}
        return tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @cached_property
    def _starts_word(self) -> np.ndarray:
        return np.array([subword.startswith(b" ") for subword in self.subwords])

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the token count per word."""
        if not len(words):
            return np.zeros(0, np.int32), np.zeros(0, np.intp)
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())), " "
        )[0].as_py()
        ids = np.fromiter(self._encoding.encode_ordinary(f" {joined}"), np.int32)
        starts = np.flatnonzero(self._starts_word[ids])
        ids[starts[pc.binary_length(words).to_numpy() == 0]] = self.end
        return ids, np.diff(starts, append=len(ids))

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Each distinct word is encoded once."""
        ids, lengths = self.encode_words(words.distinct)
        return _gather_token_ids(words, ids, np.cumsum(lengths) - lengths, lengths)


@dataclass(frozen=True)
class Lexicon:
    """Cache of precomputed token ids for common words, so that only the remaining words need encoding."""

    tokenizer: SubwordTokenizer
    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, tokenizer: SubwordTokenizer, common_words: pa.Array) -> Lexicon:
        # Encode with a copy so that the cached lookup tables are not broadcast along with the tokenizer.
        return cls(tokenizer, *replace(tokenizer).encode_words(common_words))

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def encode(
        self, words: Words, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the same result as ``SubwordTokenizer.encode``, using cached token ids where available.

        ``indices`` holds each distinct word's index in the list of common words, or -1 if it is absent.
        """
        hits = np.flatnonzero(indices >= 0)
        misses = np.flatnonzero(indices < 0)
        miss_ids, miss_lengths = self.tokenizer.encode_words(
            words.distinct.take(misses)
        )
        starts, lengths = np.empty((2, len(indices)), np.intp)
        starts[hits], lengths[hits] = self._starts.take(
            indices[hits]
        ), self.lengths.take(indices[hits])
        starts[misses], lengths[misses] = (
            len(self.ids) + np.cumsum(miss_lengths) - miss_lengths,
            miss_lengths,
        )
        return _gather_token_ids(
            words, np.concatenate([self.ids, miss_ids]), starts, lengths
        )


def _gather_token_ids(
    words: Words, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and the token count per text, given each distinct word's range in ``ids``."""
    codes = words.codes.astype(np.intp)
    starts = starts.take(codes)
    lengths = lengths.take(codes)
    ends = np.cumsum(lengths)
    # Delta-encode the indices into ``ids``: they advance by 1 within a word and jump at each word boundary.
    deltas = np.ones(lengths.sum(), np.intp)
    deltas[:1], deltas[ends[:-1]] = (
        starts[:1],
        starts[1:] - starts[:-1] - lengths[:-1] + 1,
    )
    return ids.take(np.cumsum(deltas, out=deltas)), np.diff(
        ends.take(words.offsets[1:] - 1), prepend=0
    )
