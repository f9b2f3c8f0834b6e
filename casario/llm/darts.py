"""Weighted MinHash signatures based on Christiani, "DartMinHash" (2020).

Each shingle has its own plane, with weight on one axis and rank on the other, populated with
random points ("darts") by a unit-rate Poisson process. The plane is partitioned into regions that
are one weight unit wide and double in length along the rank axis. A region's hash determines its
number of darts, their positions and the signature coordinate each one maps to, so all texts share
the same darts.

A dart hits a text if it falls below the text's weight for that shingle, and each coordinate keeps
its minimum-rank hit. Two texts agree on a coordinate with probability equal to their weighted
Jaccard similarity. A signature is complete once all k coordinates are hit, which takes about k ln k
darts regardless of text length, whereas standard MinHash needs k hashes per shingle.
"""

from itertools import count

import numpy as np

from casario.llm.arrays import expand_run_lengths, splitmix64
from casario.llm.shingles import ShingleBags

# Length of a shingle's first region along the rank axis.
_INITIAL_SPAN = 0.25

_NO_HIT = np.iinfo(np.uint64).max


def compute_signatures(bags: ShingleBags, size: int) -> np.ndarray:
    """Return a signature of `size` values per text, each identifying a minimum-rank hit."""
    shingle_indices, weight_offsets = expand_run_lengths(
        np.ceil(bags.weights).astype(np.int64)
    )
    strip_hashes = splitmix64(
        bags.shingles[shingle_indices] + weight_offsets.view(np.uint64)
    )
    coverage = np.minimum(bags.weights[shingle_indices] - weight_offsets, 1)
    text_indices = bags.owners()[shingle_indices]

    signatures = np.full((len(bags.offsets) - 1, size), _NO_HIT)
    for level in count():
        if not len(strip_hashes):
            return signatures
        region_hashes = splitmix64(strip_hashes + np.uint64(level))
        region_indices, dart_indices = expand_run_lengths(
            _sample_poisson(region_hashes, _INITIAL_SPAN * 2 ** max(level - 1, 0))
        )
        darts = splitmix64(region_hashes[region_indices] + dart_indices.view(np.uint64))
        is_hit = (darts >> np.uint64(32)) < coverage[region_indices] * 2**32
        darts = darts[is_hit]
        region_indices = region_indices[is_hit]

        coordinates = ((darts.view(np.int64) & 0xFFFFFFFF) * size) >> 32
        ranks = np.uint64(level << 58) | splitmix64(darts) >> np.uint64(6)
        np.minimum.at(
            signatures.ravel(), text_indices[region_indices] * size + coordinates, ranks
        )

        incomplete = (signatures == _NO_HIT).any(axis=1)[text_indices]
        strip_hashes = strip_hashes[incomplete]
        coverage = coverage[incomplete]
        text_indices = text_indices[incomplete]


def _sample_poisson(hashes: np.ndarray, mean: float) -> np.ndarray:
    """Convert uniform hashes to Poisson counts using inverse transform sampling."""
    counts = np.arange(1, mean + 10 * np.sqrt(mean) + 10)
    log_pmf = np.concatenate(([0], np.cumsum(np.log(mean / counts)))) - mean
    cdf_thresholds = (np.cumsum(np.exp(log_pmf)) * 2**40).astype(np.uint64)
    return np.searchsorted(cdf_thresholds, hashes >> np.uint64(24), side="right")
