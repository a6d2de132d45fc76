"""Cross-parsing: greedily split a text into the longest phrases that occur in a sample text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Pads short texts. This byte never occurs in valid UTF-8.
PADDING = b"\xff"


def _build_transitions(sample: bytes) -> list[dict[int, int]]:
    """Build the suffix automaton of ``sample`` (Blumer et al., 1985).

    The paths from state 0 correspond exactly to the substrings of ``sample``.
    """
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[last] = suffix_links[target] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions


@dataclass(frozen=True)
class CrossParser:
    """Suffix automaton stored as a flat transition table. A byte that cannot extend the match starts a new phrase.

    ``columns`` maps each byte to a table column; bytes absent from the sample share one column. The first rows, one
    per non-padding column, are the states reached after the first byte of a phrase. They are followed by ``idle``,
    the state before a text and during padding, and then by the automaton's own states. Each state is stored as its
    row offset.
    """

    columns: np.ndarray
    table: np.ndarray
    idle: int

    @classmethod
    def of(cls, sample: bytes) -> CrossParser:
        transitions = _build_transitions(sample)
        alphabet = sorted(transitions[0])
        unknown_column = len(alphabet)
        idle = len(alphabet) + 1
        columns = np.full(256, unknown_column, np.int32)
        columns[alphabet] = range(len(alphabet))
        columns[ord(PADDING)] = idle
        rows = [
            *(transitions[transitions[0][byte]] for byte in alphabet),
            {},
            {},
            *transitions[1:],
        ]
        width = idle + 1
        table = np.tile(np.arange(width, dtype=np.int32), (len(rows), 1))
        edges = (
            (row, byte, idle + target)
            for row, outgoing in enumerate(rows)
            for byte, target in outgoing.items()
        )
        sources, input_bytes, targets = np.fromiter(edges, np.dtype((np.int32, 3))).T
        table[sources, columns[input_bytes]] = targets
        return cls(columns, table.ravel() * width, idle * width)

    def count_phrases(self, texts: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a byte matrix. Parsing is vectorised across columns."""
        states = np.full(texts.shape[1], self.idle, np.int32)
        phrase_counts = np.zeros_like(states)
        for input_bytes in texts:
            states = self.table.take(states + self.columns.take(input_bytes))
            phrase_counts += states < self.idle
        return phrase_counts
