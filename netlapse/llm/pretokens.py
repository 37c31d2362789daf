"""Vectorised pre-tokenization for byte-level BPE.

The boundaries match those of the standard split pattern,

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

but the regex is never run. A lookup table maps each code point to a character class, and each class
defines a transition function of a small finite automaton. Function composition is associative, so
a parallel prefix scan computes the state before every code point of a batch at once.
"""

import re
from collections.abc import Collection
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from netlapse.llm.arrays import Ragged, concat_ranges

# Character classes. The last four need lookahead: an apostrophe before a one- or two-letter
# contraction suffix, and the last space or other whitespace character before non-whitespace.
_CLASSES = (
    _OTHER,
    _LETTER,
    _NUMBER,
    _BLANK,
    _QUOTE_1,
    _QUOTE_2,
    _LAST_SPACE,
    _LAST_BLANK,
) = range(8)

# States: pre-token complete; inside a run; after a leading space; contraction letters remaining.
_STATES = _DONE, _OTHERS, _LETTERS, _NUMBERS, _BLANKS, _LEADING, _DUE_1, _DUE_2 = range(
    8
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class PreTokens:
    """The pre-tokens of a batch of texts, covering every input byte.

    Attributes:
        pieces: the bytes of each pre-token.
        per_text: the start byte offsets of each text's pre-tokens, relative to the batch.
    """

    def __init__(self, texts: Ragged, special_tokens: Collection[bytes] = ()):
        """Keep each special token as one pre-token and split the text on either side separately."""
        starts, ends = _find_occurrences(texts, special_tokens)
        boundaries = _find_boundaries(
            texts.values, np.concatenate([texts.offsets, starts, ends])
        )
        if len(starts):
            boundaries = np.setdiff1d(
                boundaries,
                concat_ranges(starts + 1, ends - starts - 1),
                assume_unique=True,
            )
        self.pieces = Ragged(texts.values, np.append(boundaries, len(texts.values)))
        self.per_text = Ragged(boundaries, np.searchsorted(boundaries, texts.offsets))

    def distinct(self, mask: np.ndarray | None = None) -> tuple[list[bytes], pa.Array]:
        """Dictionary-encode the optionally masked pre-tokens into distinct values and indices."""
        pieces = self.pieces.to_binary()
        encoded = (pieces if mask is None else pieces.filter(mask)).dictionary_encode()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            encoded.indices,
        )


def _find_occurrences(texts: Ragged, literals: Collection[bytes]) -> np.ndarray:
    """Return the start and end offsets of the leftmost-longest matches of any of the literals."""
    data, spans = texts.values.tobytes(), []
    if present := sorted(
        (literal for literal in literals if literal in data), key=len, reverse=True
    ):
        pattern = re.compile(b"|".join(map(re.escape, present)))
        for start, end in zip(texts.offsets, texts.offsets[1:]):
            spans += [match.span() for match in pattern.finditer(data, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _find_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return pre-token start offsets in UTF-8 data, starting a new text at each text offset."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    is_text_start = np.zeros(len(code_points) + 2, bool)
    is_text_start[np.searchsorted(byte_offsets, text_offsets)] = True
    symbols = _classify_code_points(code_points, is_text_start) + is_text_start[
        :-2
    ].view(np.uint8) * len(_CLASSES)
    automaton = _get_automaton()
    states = automaton.states_before(symbols)
    return byte_offsets[automaton.splits.take(symbols * len(_STATES) + states)]


def _classify_code_points(
    code_points: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Return each code point's character class. Lookahead never crosses a text boundary."""
    classes = _class_table().take(code_points)
    is_whitespace = classes == _BLANK
    run_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-2]
    )
    classes[run_ends] = np.where(
        code_points[run_ends] == ord(" "), _LAST_SPACE, _LAST_BLANK
    )
    quotes = np.flatnonzero(code_points == ord("'"))
    for suffix in _CONTRACTIONS:
        has_suffix = np.ones(len(quotes), bool)
        for offset, letter in enumerate(suffix, 1):
            has_suffix &= code_points.take(quotes + offset, mode="clip") == ord(letter)
            has_suffix &= ~is_text_start[quotes + offset]
        classes[quotes[has_suffix]] = _QUOTE_1 if len(suffix) == 1 else _QUOTE_2
    return classes


@cache
def _class_table() -> np.ndarray:
    """Build the lookup table from code point to base character class.

    Uses the `tokenizers` library's Unicode data, which is newer than Python's.
    """
    scalars = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)]).astype(
        "<u4"
    )
    table = np.full(0x110000, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_BLANK, r"\s"),
    ):
        class_filter = normalizers.Replace(Regex(f"[^{pattern}]+"), "")
        for chunk in np.array_split(scalars, 32):
            matched = class_filter.normalize_str(chunk.tobytes().decode("utf-32-le"))
            table[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = char_class
    return table


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether a code point of this class starts a pre-token."""
    if state in (_DUE_1, _DUE_2) and char_class == _LETTER:
        return (_DUE_1 if state == _DUE_2 else _DONE), False
    if char_class in (_QUOTE_1, _QUOTE_2) and state not in (_OTHERS, _LEADING):
        return (_DUE_1 if char_class == _QUOTE_1 else _DUE_2), True
    if char_class in (_LAST_SPACE, _LAST_BLANK):
        return (_LEADING if char_class == _LAST_SPACE else _DONE), True
    if char_class == _BLANK:
        return _BLANKS, state != _BLANKS
    run_state = {_LETTER: _LETTERS, _NUMBER: _NUMBERS}.get(char_class, _OTHERS)
    return run_state, state not in (run_state, _LEADING)


class _Automaton:
    """A finite automaton with integer-encoded transition functions and a composition lookup table.

    An input symbol is a character class, offset by eight at a text start, where the state resets.
    """

    def __init__(self):
        transitions = np.array(
            [
                [
                    _transition(_DONE if is_text_start else state, char_class)
                    for state in _STATES
                ]
                for is_text_start in (False, True)
                for char_class in _CLASSES
            ]
        )
        self.splits = transitions[:, :, 1].astype(bool).ravel()
        generators = [tuple(function) for function in transitions[:, :, 0].tolist()]
        functions = list(dict.fromkeys(generators))
        for function in functions:
            compositions = dict.fromkeys(
                self._then(function, generator) for generator in generators
            )
            functions += [
                composed for composed in compositions if composed not in functions
            ]
        function_ids = {function: index for index, function in enumerate(functions)}
        self._of_symbol = np.array(
            [function_ids[function] for function in generators], np.uint8
        )
        self._state_after = np.array(
            [function[_DONE] for function in functions], np.uint8
        )
        self._composed = np.zeros(2**16, np.uint8)
        for first in functions:
            for second in functions:
                pair_key = function_ids[first] | function_ids[second] << 8
                self._composed[pair_key] = function_ids[self._then(first, second)]

    def states_before(self, symbols: np.ndarray) -> np.ndarray:
        return np.roll(
            self._state_after.take(self._scan(self._of_symbol.take(symbols))), 1
        )

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Run an inclusive prefix scan: compose adjacent pairs, recurse, then fill even indices."""
        if len(functions) < 2:
            return functions
        pair_prefixes = self._scan(self._compose(functions[:-1:2], functions[1::2]))
        prefixes = functions.copy()
        prefixes[1::2] = pair_prefixes
        prefixes[2::2] = self._compose(prefixes[1:-1:2], functions[2::2])
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first | second.astype(np.uint16) << 8)

    @staticmethod
    def _then(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(second[state] for state in first)


_get_automaton = cache(_Automaton)
