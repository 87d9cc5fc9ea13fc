"""MinHash signatures, with pruning and verification of candidate pairs.

A candidate pair must match on at least one full LSH band. Its signatures are then compared in
batches, and the pair is pruned once the posterior probability of reaching the threshold is
negligible (BayesLSH; Satuluri and Parthasarathy, 2012). The remaining pairs are verified by the
exact Jaccard similarity of their shingle sets.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landfall.llm.batches import sizes_to_offsets, slice_by_bytes
from landfall.llm.words import Words, combine, mix64, window_hashes

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two texts match if the Jaccard similarity of their word shingles is at least ``threshold``.
    Banding misses a pair exactly at the threshold with probability at most ``miss_probability``,
    and more similar pairs far less often. The same error budget is split across the pruning steps.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    band_hashes: int = 6
    batch_hashes: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1"
            )

    @cached_property
    def multipliers(self) -> np.ndarray:
        """One odd multiplier per hash function, with enough bands to meet ``miss_probability``."""
        log_band_miss = math.log1p(-(self.threshold**self.band_hashes))
        n_hashes = self.band_hashes * math.ceil(
            math.log(self.miss_probability) / log_band_miss
        )
        return mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1

    @cached_property
    def pruning_steps(self) -> list[tuple[slice, int]]:
        """Each batch's signature slice and the minimum cumulative matches needed to pass it."""
        n_hashes = len(self.multipliers)
        batches = list(pairwise([*range(0, n_hashes, self.batch_hashes), n_hashes]))
        step_error_budget = self.miss_probability / len(batches)
        return [
            (
                slice(start, end),
                sum(prob < step_error_budget for prob in self.posteriors(end)),
            )
            for start, end in batches
        ]

    def posteriors(self, n_compared: int) -> list[float]:
        """Return P(similarity >= threshold) for each match count from 0 to ``n_compared``.

        Under a uniform prior this is a tail of a beta distribution, which equals a binomial sum.
        """
        n = n_compared + 1
        log_hit = math.log(self.threshold)
        log_miss = math.log1p(-self.threshold)
        terms = (
            math.log(math.comb(n, k)) + k * log_hit + (n - k) * log_miss
            for k in range(n)
        )
        return list(accumulate(map(math.exp, terms)))


class Sketches:
    """Shingle ``sets`` (sorted hashes), MinHash ``signatures`` and LSH ``bands`` for each text."""

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig) -> None:
        self._similarity = similarity
        self._threshold = Fraction(str(similarity.threshold))
        self.sets = [
            shingles
            for chunk in slice_by_bytes(texts)
            for shingles in _build_shingle_sets(texts[chunk], similarity.shingle_words)
        ]
        self.signatures = np.stack(
            [_compute_signature(s, similarity.multipliers) for s in self.sets]
        )
        banded = self.signatures.reshape(len(texts), -1, similarity.band_hashes)
        band_ids = np.arange(banded.shape[1], dtype=np.uint64)
        self.bands = reduce(combine, np.moveaxis(banded, 2, 0), band_ids)

    def survivors(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that share a band with ``query`` and pass every pruning step."""
        candidates = candidates[
            (self.bands[candidates] == self.bands[query]).any(axis=1)
        ]
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in self._similarity.pruning_steps:
            if not len(candidates):
                break
            matches += (
                self.signatures[candidates, batch] == self.signatures[query, batch]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def linked(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return unpruned candidates whose exact similarity to ``query`` meets the threshold."""
        candidates = self.survivors(query, candidates)
        if not len(candidates) or not len(self.sets[query]):
            return candidates[:0]
        encoded_sets, sizes, in_query = self._numbered_sets
        in_query[encoded_sets[query]] = True
        is_shared = in_query[
            np.concatenate([encoded_sets[i] for i in candidates.tolist()])
        ]
        in_query[encoded_sets[query]] = False
        n_common = np.add.reduceat(is_shared, sizes_to_offsets(sizes[candidates])[:-1])
        numer, denom = self._threshold.as_integer_ratio()
        return candidates[
            n_common * denom >= (sizes[query] + sizes[candidates] - n_common) * numer
        ]

    def distance(self, query: int, candidate: int) -> float:
        """Return the exact Jaccard distance between two texts, or 1 if both sets are empty."""
        first = self.sets[query]
        second = self.sets[candidate]
        n_common = len(np.intersect1d(first, second, assume_unique=True))
        return 1 - n_common / max(len(first) + len(second) - n_common, 1)

    @cached_property
    def _numbered_sets(self) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """The dictionary-encoded shingle sets, their sizes, and a reusable membership mask."""
        shingles, inverse = np.unique(np.concatenate(self.sets), return_inverse=True)
        sizes = np.array([len(shingle_set) for shingle_set in self.sets])
        return (
            np.split(inverse, np.cumsum(sizes)[:-1]),
            sizes,
            np.zeros(len(shingles), bool),
        )


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingle_hashes = window_hashes(hashes, width)
    sets = []
    for start, end in pairwise(words.first.tolist()):
        if end - start < width:
            sets.append(window_hashes(hashes[start:end], max(end - start, 1)))
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return sets


def _compute_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature as the minimum product for each multiplier.

    Multiplying by an odd number permutes the odd 32-bit integers.
    """
    odd_hashes = shingles.astype(np.uint32) | 1
    signature = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
        products = (
            multipliers[:, None] * odd_hashes[start : start + _SHINGLE_BATCH_SIZE]
        )
        np.minimum(signature, products.min(axis=1), out=signature)
    return signature
