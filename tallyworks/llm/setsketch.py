"""SetSketch (Ertl 2021): MinHash values stored as 16-bit logarithms.

Register ``i`` is ``floor(1 - log_b(m))``, clipped to 16 bits, where ``m`` is the minimum over the set of the
``i``-th exponentially distributed hash. The sketch of a union is the element-wise maximum of the registers, and the
probability that two sets match in a register is approximately their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from tallyworks.llm.arrays import RaggedArray, mix64

REGISTER_TYPE = np.uint16
_BASE = 1.001
_RATE = 20.0


def sketch(sets: RaggedArray, n_registers: int) -> np.ndarray:
    """Compute one row of registers per set of well-mixed 64-bit hashes. An empty set produces all zeros."""
    # Multiplying by an odd number permutes the odd 32-bit integers, so each multiplier acts as one hash function.
    elements = (sets.values >> 32).astype(np.uint32) | 1
    multipliers = (
        mix64(np.arange(1, n_registers + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    is_nonempty = sets.lengths > 0
    starts = sets.offsets[:-1][is_nonempty]
    hashes = np.empty_like(elements)
    minima = np.array(
        [
            np.minimum.reduceat(np.multiply(elements, multiplier, out=hashes), starts)
            for multiplier in multipliers
        ]
    )
    # The uniform-to-exponential transform is monotonic, so it only needs to be applied to the minima.
    exp_minima = -np.log1p(minima.T / -(2.0**32)) / _RATE
    registers = np.zeros((len(sets), n_registers), REGISTER_TYPE)
    registers[is_nonempty] = np.floor(1 - np.log(exp_minima) / np.log(_BASE)).clip(
        0, np.iinfo(REGISTER_TYPE).max
    )
    return registers


def band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Hash each LSH band of registers to a signed 64-bit key. Equal values in different bands get different keys."""
    n_bands = registers.shape[1] // band_width
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for offset in range(band_width):
        keys = mix64(keys + registers[:, offset::band_width])
    return keys.view(np.int64)


class JointLikelihood:
    """The likelihood of the Jaccard similarity of pairs of sets, given their sketches and sizes.

    Counts the registers in which each side is greater, which is more informative than counting equal registers alone.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ):
        self._ahead = (left > right).sum(axis=1, dtype=np.int16), (left < right).sum(
            axis=1, dtype=np.int16
        )
        self._equal = left.shape[1] - self._ahead[0] - self._ahead[1]
        self._shares = left_size / (left_size + right_size), right_size / (
            left_size + right_size
        )
        self.highest_possible = np.minimum(left_size, right_size) / np.maximum(
            left_size, right_size
        )

    def peaks_above(self, jaccard: float | np.ndarray) -> np.ndarray:
        """Return whether the maximum-likelihood estimate is at least ``jaccard``.

        The log-likelihood is concave, so it is enough to check the sign of its gradient at ``jaccard``.
        """
        grad, equal_prob, equal_grad = 0.0, 1.0, 0.0
        for n_greater, size_ratio, other_size_ratio in zip(
            self._ahead, self._shares, self._shares[::-1]
        ):
            log_arg = 1 - np.maximum(size_ratio - other_size_ratio * jaccard, 1e-9) * (
                1 - 1 / _BASE
            )
            greater_prob = -np.log(log_arg) / np.log(_BASE)
            greater_grad = (
                -other_size_ratio * (1 - 1 / _BASE) / (log_arg * np.log(_BASE))
            )
            grad = grad + n_greater * greater_grad / greater_prob
            equal_prob = equal_prob - greater_prob
            equal_grad = equal_grad - greater_grad
        grad = grad + self._equal * equal_grad / np.maximum(equal_prob, 1e-12)
        return (grad >= 0) & (jaccard <= self.highest_possible)
