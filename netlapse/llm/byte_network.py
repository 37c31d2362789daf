"""A small convolutional network that classifies fixed-length windows of bytes.

Bytes are embedded, filters of several widths slide over them, each filter keeps its greatest
response, and a softmax layer reads those. This is the design of Kim, "Convolutional Neural Networks
for Sentence Classification" (2014), on bytes in place of words.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from netlapse.llm.adam import Adam

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)

# The symbol after the end of a text. It is not a byte, so a text may hold any byte.
PADDING = 256

_EMBEDDING_SIZE = 8
_WIDEST = max(FILTER_WIDTHS)
_BATCH_WINDOWS = 64


class ByteNetwork:
    """Windows are arrays of `WINDOW_BYTES` symbols."""

    def __init__(
        self, classes: int, filters_per_width: int, random: np.random.Generator
    ):
        def noise(*shape: int) -> np.ndarray:
            return random.standard_normal(shape, np.float32)

        # All filters share one matrix. A narrow one has zeros for the bytes beyond its width.
        inputs = np.repeat(FILTER_WIDTHS, filters_per_width) * _EMBEDDING_SIZE
        self._in_use = np.arange(_WIDEST * _EMBEDDING_SIZE)[:, None] < inputs
        self.embedding = noise(PADDING + 1, _EMBEDDING_SIZE)
        self.filters = (
            noise(*self._in_use.shape)
            * self._in_use
            / np.sqrt(inputs, dtype=np.float32)
        )
        self.filter_bias = np.zeros(len(inputs), np.float32)
        self.output = 0.01 * noise(len(inputs), classes)
        self.output_bias = np.zeros(classes, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Each window's probability of each class."""
        peaks = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            peaks[batch] = self._responses(windows[batch])[1].max(axis=0)
        return self._read(peaks)[1]

    def fit(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        random: np.random.Generator,
    ) -> None:
        """Train on batches in which all classes are equally likely.

        Half of the windows are cut short at random, so that very short texts are learnt too.
        """
        weights = 1 / np.bincount(labels)[labels]
        batches = random.choice(
            len(labels), (steps, _BATCH_WINDOWS), p=weights / weights.sum()
        )
        optimiser = Adam(self.parameters, rate=0.02, steps=steps)
        for batch in batches:
            lengths = 2 ** random.uniform(
                2, 2 * np.log2(WINDOW_BYTES) - 2, (len(batch), 1)
            )
            shortened = np.where(
                np.arange(WINDOW_BYTES) < lengths, windows[batch], PADDING
            )
            optimiser.step(self.gradients(shortened, labels[batch]))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """The gradient of the mean cross-entropy by each of the `parameters`.

        It flows back only through the position at which each filter peaked.
        """
        patches, responses = self._responses(windows)
        window = np.arange(len(labels))
        at_peaks = responses.argmax(axis=0), window[:, None]
        features, by_logit = self._read(responses.max(axis=0))
        by_logit[window, labels] -= 1
        by_logit /= len(labels)
        by_peak = by_logit @ self.output.T * (features > 0)
        by_symbol = (by_peak[:, :, None] * self.filters.T).reshape(-1, _EMBEDDING_SIZE)
        symbols = self._under_filters(windows)[at_peaks].ravel()
        return [
            np.column_stack(
                [np.bincount(symbols, column, PADDING + 1) for column in by_symbol.T]
            ),
            np.einsum("wfi,wf->if", patches[at_peaks], by_peak) * self._in_use,
            by_peak.sum(axis=0),
            features.T @ by_logit,
            by_logit.sum(axis=0),
        ]

    @staticmethod
    def _under_filters(windows: np.ndarray) -> np.ndarray:
        """The symbols that the widest filter sees, by position and window."""
        return sliding_window_view(windows.T, _WIDEST, axis=0)

    def _responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The filters' embedded inputs and their responses, by position and window.

        One small product per position keeps numpy on one core, which is all that a task has.
        """
        symbols = self._under_filters(windows)
        patches = self.embedding.take(symbols, axis=0).reshape(*symbols.shape[:2], -1)
        return patches, patches @ self.filters

    def _read(self, peaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pooled features, and the class probabilities that follow from them."""
        features = np.maximum(peaks + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, odds / odds.sum(axis=1, keepdims=True)
