"""Prefix filtering with multi-token signatures.

Based on Wang et al., "Local similarity search for unstructured text" (SIGMOD 2016). Every set's
tokens are sorted in one global order, from rare to frequent. A rare token is a signature by
itself. Frequent tokens would generate too many candidate pairs, so their frequency classes use
combinations of 2 or 3 tokens as signatures.

Two sets can share k - 1 tokens of a class of arity k without sharing a signature, so only the
remaining tokens count as guaranteed mismatches. The prefix is extended until these exceed what the
threshold allows, which ensures that similar sets always share a signature. Classes are hash
partitioned in proportion to the set size, to keep the number of combinations linear in that size.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_FACTOR = 0x1F3D5B79A2C4E687
_MODULUS = (1 << 61) - 1


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme for a similarity threshold of `percent`.

    Tokens that occur in more sets than the first of `class_limits` are indexed in pairs, those
    above the second limit in triples, and so on.
    """

    percent: int
    class_limits: tuple[int, ...] = (64, 4096)

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be from 1 to 100 percent")

    def least_overlap(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum overlap with any similar set, which is also that set's minimum size."""
        return -(-size * self.percent // 100)

    def signatures(self, tokens: np.ndarray, frequencies: np.ndarray) -> dict[int, int]:
        """Map each of a set's signatures to its overlap upper bound.

        The bound is the maximum overlap with another set that shares no earlier signature.
        Tokens unique to this set are guaranteed mismatches and need no signature.
        """
        size = len(tokens)
        order = np.lexsort((tokens, frequencies))[np.count_nonzero(frequencies < 2) :]
        arities = np.searchsorted(self.class_limits, frequencies[order]) + 1
        shared_tokens = list(zip(tokens[order].tolist(), arities.tolist(), strict=True))
        # A pair's classes are partitioned by the size of its smaller set, rounded to a power of two.
        scales = range(self.least_overlap(size).bit_length(), size.bit_length() + 1)
        overlap_bounds: dict[int, int] = {}
        for scale in scales:
            for signature, max_overlap in self._walk_prefix(
                shared_tokens, size, self._slack(1 << scale >> 1)
            ):
                overlap_bounds[signature] = max(
                    max_overlap, overlap_bounds.get(signature, 0)
                )
        return overlap_bounds

    def _slack(self, size: int) -> int:
        """Return how many tokens per class may go uncounted while the prefix still fits in the set."""
        min_overlap = self.least_overlap(size)
        return min(
            size - min_overlap + 1, (min_overlap - 1) // max(len(self.class_limits), 1)
        )

    def _walk_prefix(
        self, shared_tokens: Sequence[tuple[int, int]], size: int, slack: int
    ) -> Iterator[tuple[int, int]]:
        max_overlap = len(shared_tokens)
        min_overlap = self.least_overlap(size)
        buckets: dict[tuple[int, int], list[int]] = defaultdict(list)
        for token, arity in shared_tokens:
            if max_overlap < min_overlap:
                return
            n_others = min(arity - 1, slack)
            if n_others == 0:
                yield token % _MODULUS, max_overlap
                max_overlap -= 1
                continue
            bucket = buckets[arity, token % (slack // n_others)]
            for other_tokens in combinations(bucket, n_others):
                yield _combine_tokens(token, other_tokens), max_overlap
            max_overlap -= len(bucket) >= n_others
            bucket.append(token)


def _combine_tokens(token: int, other_tokens: Sequence[int]) -> int:
    for other in other_tokens:
        token = (token * _FACTOR + other) % _MODULUS
    return token
