"""A byte-level CNN in NumPy, with multiple filter widths, max pooling and a softmax output (Kim, 2014)."""

from collections.abc import Sequence

import numpy as np

# Padding token for window positions past the end of the text.
PADDING = 256

# Sized so that one batch's activations fit in the CPU cache.
_WINDOW_BATCH_SIZE = 64


class ByteCnn:
    """A classifier for fixed-length byte sequences (*windows*).

    A convolution over one-hot bytes reduces to a sum of table lookups: ``kernels[w][k, b]`` is the contribution of
    byte ``b`` at offset ``k`` to each of the ``filters`` of the ``w``-th width.
    """

    def __init__(
        self, classes: int, widths: Sequence[int], filters: int, seed: int = 0
    ):
        self._random = np.random.default_rng(seed)
        self.kernels = [self._noise(width, PADDING + 1, filters) for width in widths]
        self.filter_bias = np.zeros(len(widths) * filters, np.float32)
        self.output = self._noise(len(widths) * filters, classes)
        self.class_bias = np.zeros(classes, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.kernels, self.filter_bias, self.output, self.class_bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.empty((len(windows), len(self.filter_bias)), np.float32)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            inputs = np.ascontiguousarray(windows[batch].T, np.intp)
            pooled[batch] = np.hstack(
                [_convolve(kernel, inputs).max(axis=0) for kernel in self.kernels]
            )
        return self._head(pooled)[1]

    def gradients(self, windows: np.ndarray, classes: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss, in the same order as ``parameters``."""
        inputs = np.ascontiguousarray(windows.T, np.intp)
        row_idx = np.arange(len(windows))
        feature_maps = [_convolve(kernel, inputs) for kernel in self.kernels]
        hidden, logit_grads = self._head(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
        )
        logit_grads[row_idx, classes] -= 1
        logit_grads /= len(windows)
        pool_grads = logit_grads @ self.output.T * (hidden > 0)

        kernel_grads = [np.zeros_like(kernel) for kernel in self.kernels]
        for grad, feature_map, pool_grad in zip(
            kernel_grads, feature_maps, np.hsplit(pool_grads, len(feature_maps))
        ):
            # Max pooling backpropagates the gradient only to each filter's argmax position.
            max_positions = feature_map.argmax(axis=0)
            filter_idx = np.arange(pool_grad.shape[1])
            for offset, offset_grad in enumerate(grad):
                np.add.at(
                    offset_grad,
                    (windows[row_idx[:, None], max_positions + offset], filter_idx),
                    pool_grad,
                )
        return [
            *kernel_grads,
            pool_grads.sum(axis=0),
            hidden.T @ logit_grads,
            logit_grads.sum(axis=0),
        ]

    def train(
        self,
        windows: np.ndarray,
        classes: np.ndarray,
        steps: int,
        batch_size: int = 64,
        lr: float = 0.03,
    ) -> None:
        """Train with Adam and linear learning-rate decay, truncating a third of the windows to simulate short texts."""
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self.parameters] for _ in range(2)
        )
        positions = np.arange(windows.shape[1])
        for step in range(1, steps + 1):
            batch_idx = self._random.integers(len(windows), size=batch_size)
            lengths = self._random.integers(4, 3 * len(positions), size=(batch_size, 1))
            grads = self.gradients(
                np.where(positions < lengths, windows[batch_idx], PADDING),
                classes[batch_idx],
            )
            step_size = (
                lr
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, first_moment, second_moment, grad in zip(
                self.parameters, first_moments, second_moments, grads
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.class_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _noise(self, *shape: int) -> np.ndarray:
        return self._random.normal(0, 0.1, shape).astype(np.float32)


def _convolve(kernel: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return a (position, window, filter) feature map. Position comes first so pooling compares contiguous blocks."""
    n_positions = len(inputs) - len(kernel) + 1
    feature_map = kernel[0].take(inputs[:n_positions], axis=0)
    for offset in range(1, len(kernel)):
        feature_map += kernel[offset].take(
            inputs[offset : offset + n_positions], axis=0
        )
    return feature_map
