r"""Regex-free pre-tokenization: split texts into the pieces that byte-level BPE merges within.

The pieces are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is mapped to a symbol that encodes the limited lookahead the pattern needs. A small
finite-state machine over these symbols detects piece boundaries. Its states are not computed
sequentially: each symbol defines a transition function, and function composition is associative,
so a parallel prefix scan that doubles its stride at each step yields all states at once.
"""

from __future__ import annotations

import itertools

import numpy as np

from seqframe.llm.texts import (
    BLANK,
    LETTER,
    NUMBER,
    OTHER,
    character_classes,
    decode_code_points,
)

# Symbols in addition to the character classes: the last whitespace character before non-whitespace
# (a plain space or any other kind), and an apostrophe starting a one- or two-letter contraction.
_LAST_SPACE, _LAST_BLANK, _QUOTE_1, _QUOTE_2 = range(4, 8)
# States in addition to "inside a run of a character class": after a completed piece, after a
# leading space, and with one or two letters of a contraction remaining.
_CLOSED, _AFTER_SPACE, _OWES_1, _OWES_2 = range(4, 8)
_SYMBOLS = _STATES = range(8)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether the symbol starts a new piece."""
    if state in (_OWES_1, _OWES_2) and symbol == LETTER:
        return _OWES_1 if state == _OWES_2 else _CLOSED, False
    if symbol in (_QUOTE_1, _QUOTE_2):
        if state in (OTHER, _AFTER_SPACE):
            return OTHER, False
        return _OWES_1 if symbol == _QUOTE_1 else _OWES_2, True
    if symbol in (LETTER, NUMBER, OTHER):
        return symbol, state not in (symbol, _AFTER_SPACE)
    if symbol == BLANK:
        return BLANK, state != BLANK
    return _AFTER_SPACE if symbol == _LAST_SPACE else _CLOSED, True


class Pretokenizer:
    """Splits texts using lookup tables for character classes and transition composition."""

    def __init__(self) -> None:
        self.classes = character_classes()
        self.begins = np.array(
            [_transition(*pair)[1] for pair in itertools.product(_STATES, _SYMBOLS)]
        )

        # Index s is the transition function for symbol s; 8 + s is the one at the start of a text.
        transitions = [
            tuple(_transition(state, s)[0] for state in _STATES) for s in _SYMBOLS
        ]
        transitions += [(_transition(_CLOSED, s)[0],) * len(_STATES) for s in _SYMBOLS]
        while unseen := {
            _compose_transitions(f, g) for f in transitions for g in transitions
        } - set(transitions):
            transitions += sorted(unseen)
        composed = [
            transitions.index(_compose_transitions(f, g))
            for f in transitions
            for g in transitions
        ]
        self.composed = np.array(composed, np.uint16)
        self.outcome = np.array(
            [f[0] if len(set(f)) == 1 else -1 for f in transitions], np.int8
        )

    def piece_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of piece boundaries in the UTF-8 texts delimited by `offsets`."""
        code_points, byte_offsets = decode_code_points(data)
        is_text_start = np.zeros(len(code_points) + 2, bool)
        is_text_start[np.searchsorted(byte_offsets, offsets)] = True
        symbols = self._symbols(code_points, is_text_start)

        is_boundary = is_text_start[: len(code_points) + 1]
        states = self._scan(symbols + np.uint16(len(_SYMBOLS)) * is_boundary[:-1])
        is_boundary[1:-1] |= self.begins[states[:-1] * len(_SYMBOLS) + symbols[1:]]
        return byte_offsets[is_boundary]

    def _symbols(
        self, code_points: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        symbols = self.classes[code_points]
        is_blank = symbols == BLANK
        last_blanks = np.flatnonzero(
            is_blank[:-1] & ~is_blank[1:] & ~is_text_start[1 : len(code_points)]
        )
        symbols[last_blanks] = np.where(
            code_points[last_blanks] == ord(" "), _LAST_SPACE, _LAST_BLANK
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for lookahead, letter in enumerate(suffix, 1):
                positions = positions[~is_text_start[positions + lookahead]]
                positions = positions[code_points[positions + lookahead] == ord(letter)]
            symbols[positions] = _QUOTE_1 if len(suffix) == 1 else _QUOTE_2
        return symbols

    def _scan(self, transition_ids: np.ndarray) -> np.ndarray:
        """Return the state after each character, stopping the scan once all states are resolved."""
        stride = 1
        while (states := self.outcome[transition_ids]).min(initial=0) < 0:
            pair_indices = (
                transition_ids[:-stride] * np.uint16(len(self.outcome))
                + transition_ids[stride:]
            )
            transition_ids[stride:] = self.composed[pair_indices]
            stride *= 2
        return states


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)
