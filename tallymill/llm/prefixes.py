"""Prefix filtering with token-combination signatures. Any two similar sets share at least one signature.

All sets sort their tokens in the same order, rarest first, and tokens are grouped into frequency classes. In the
``k``-th class a signature is a combination of ``k`` tokens, which is far more selective than any one of them (Wang et
al., "Local Similarity Search for Unstructured Text", 2016).

If two sets share no signature, they share at most ``k - 1`` tokens from each group of combined tokens. The prefix is
extended until these guaranteed mismatches exceed what the threshold allows, so there are no false negatives.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_LOW_63_BITS = 2**63 - 1


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme for finding sets with a Jaccard similarity of at least ``percent``.

    Tokens that occur in up to ``class_limits[0]`` sets are used individually, those up to the next limit in pairs,
    and so on. The limits affect the number of candidates but never the result.
    """

    percent: int = 80
    class_limits: tuple[int, ...] = (16, 1024)

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError(f"percent must be from 1 to 100, not {self.percent}")
        if list(self.class_limits) != sorted(self.class_limits):
            raise ValueError("class_limits must rise")

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of tokens that a set of this size shares with any similar set."""
        return -(-size * self.percent // 100)

    def signatures(
        self, size: int, tokens: np.ndarray, frequencies: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield each signature of a set with an upper bound on the set's overlap with any other set
        for which it is the first shared signature.

        ``tokens`` is the subset of the set's ``size`` tokens that also occur in other sets. The rest can never match.
        """
        order = np.lexsort((tokens, frequencies))
        arities = np.searchsorted(self.class_limits, frequencies[order]) + 1
        sorted_tokens = tokens[order].tolist()
        n_rare = int((arities == 1).sum())
        min_overlap = self.least_overlap(size)
        yield from zip(
            sorted_tokens[:n_rare], range(len(sorted_tokens), min_overlap - 1, -1)
        )
        frequent = list(zip(sorted_tokens[n_rare:], arities[n_rare:].tolist()))
        # Both sets must combine tokens the same way, so they match in the smaller set's size band (power of two).
        for band in range(min_overlap.bit_length() - 1, size.bit_length()):
            yield from self._combinations(frequent, min_overlap, band)

    def _combinations(
        self, frequent: list[tuple[int, int]], min_overlap: int, band: int
    ) -> Iterator[tuple[int, int]]:
        """Hash tokens into buckets and combine them only within a bucket, keeping the signature count linear in size.

        The bucket count is the largest for which the band's smallest set can still complete its prefix. A set that is
        too small for even one bucket falls back to single tokens.
        """
        slack_per_bucket = max(sum(range(len(self.class_limits) + 1)), 1)
        n_buckets = (self.least_overlap(2**band) - 1) // slack_per_bucket
        buckets = defaultdict(list)
        max_overlap = len(frequent)
        for token, arity in frequent:
            if max_overlap < min_overlap:
                return
            bucket, n_others = (
                (buckets[arity, token % n_buckets], arity - 1) if n_buckets else ([], 0)
            )
            for others in combinations(bucket, n_others):
                yield (sum(others) + token + band) & _LOW_63_BITS, max_overlap
            max_overlap -= len(bucket) >= n_others
            bucket.append(token)
