"""SetSketch (Ertl, 2021): a sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash.

Each element is hashed to one exponentially distributed value per register. A register stores the minimum of its values,
quantized to exponentially spaced levels, in 16 bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from riskloom.llm.text import mix64

_MAX_LEVEL = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class SetSketch:
    """A SetSketch with ``size`` registers, levels spaced by a factor of ``base``, and exponential rate ``rate``."""

    size: int
    base: float = 1.001
    rate: float = 20.0

    def registers(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build one sketch per set of 64-bit hashes delimited by ``offsets``. An empty set gets an all-zero sketch."""
        non_empty = offsets[1:] > offsets[:-1]
        starts = offsets[:-1][non_empty]
        values = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        min_hashes = np.empty((self.size, len(starts)), np.uint32)
        buffer = np.empty_like(values)
        for row, multiplier in zip(
            min_hashes, mix64(np.arange(self.size)).astype(np.uint32) | np.uint32(1)
        ):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=buffer), starts, out=row
            )
        # The exponential inverse CDF is increasing, so it only needs to be applied to the minimum uniform value.
        exponential = -np.log1p(-(min_hashes.T + 0.5) / 2**32) / self.rate
        sketches = np.zeros((len(non_empty), self.size), np.uint16)
        sketches[non_empty] = np.clip(
            np.floor(1 - np.log(exponential) / np.log(self.base)), 0, _MAX_LEVEL
        )
        return sketches

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge each pair of sketches into the sketch of their union."""
        return np.maximum(left, right)

    def cardinality(self, sketches: np.ndarray) -> np.ndarray:
        """Estimate set cardinalities, for merged sketches whose exact sizes are unknown."""
        register_sum = (self.base ** -sketches.astype(float)).sum(-1)
        return (
            self.size
            * (1 - 1 / self.base)
            / (self.rate * np.log(self.base) * register_sum)
        )

    def compare(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's maximum-likelihood Jaccard similarity and a log-likelihood ratio against ``threshold``.

        The likelihood models the numbers of greater, smaller and equal registers, given both set sizes. The ratio
        compares the estimate with the most likely similarity at or above the threshold, so larger values are stronger
        evidence that the pair is below it.
        """
        n_greater = (left > right).sum(1)
        n_less = (left < right).sum(1)
        left_share = left_size / (left_size + right_size)

        def log_likelihood(similarity: np.ndarray) -> np.ndarray:
            p_greater, p_less = (
                -np.log1p(
                    -np.maximum(share - other_share * similarity, 1e-12)
                    * (1 - 1 / self.base)
                )
                / np.log(self.base)
                for share, other_share in (
                    (left_share, 1 - left_share),
                    (1 - left_share, left_share),
                )
            )
            n_equal = self.size - n_greater - n_less
            return (
                n_greater * np.log(p_greater)
                + n_less * np.log(p_less)
                + n_equal * np.log1p(-p_greater - p_less)
            )

        low = np.zeros(len(left_share))
        high = np.minimum(left_size / right_size, right_size / left_size)
        for _ in range(24):
            mid_low = (2 * low + high) / 3
            mid_high = (low + 2 * high) / 3
            is_increasing = log_likelihood(mid_low) < log_likelihood(mid_high)
            low = np.where(is_increasing, mid_low, low)
            high = np.where(is_increasing, high, mid_high)
        return high, log_likelihood(high) - log_likelihood(np.maximum(high, threshold))
