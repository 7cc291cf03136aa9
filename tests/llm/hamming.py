"""Clustered test fingerprints and a brute-force Hamming distance search."""

import numpy as np


def make_clustered_fingerprints(count: int) -> np.ndarray:
    """Return sorted, distinct fingerprints, each within a few bits of a cluster centre. A third share one centre."""
    rng = np.random.default_rng(count)
    centres = rng.integers(1 << 64, size=count // 4, dtype=np.uint64)
    fingerprints = np.where(
        np.arange(count) % 3, rng.choice(centres, count), centres[0]
    )
    for _ in range(4):
        fingerprints ^= rng.integers(2, size=count, dtype=np.uint64) << rng.integers(
            64, size=count, dtype=np.uint64
        )
    return np.unique(fingerprints.view(np.int64))


def find_pairs_within_radius(
    fingerprints: np.ndarray, radius: int
) -> list[tuple[int, int]]:
    bits = fingerprints.view(np.uint64)
    return [
        (int(fingerprints[i]), neighbour)
        for i in range(len(fingerprints))
        for neighbour in fingerprints[i + 1 :][
            np.bitwise_count(bits[i + 1 :] ^ bits[i]) <= radius
        ].tolist()
    ]
