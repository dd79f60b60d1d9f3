"""Improved consistent weighted sampling.

The probability that two weighted sets produce the same sample is their weighted Jaccard similarity.
See Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (ICDM 2010).
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from shelfcover.llm.arrays import splitmix64

# Each of the three random tables is indexed by a separate 12-bit slice of the element's hash.
_TABLE_BITS = 12
_ELEMENT_BATCH_SIZE = 256


def draw_samples(
    keys: np.ndarray, weights: np.ndarray, num_samples: int, seed: int = 0
) -> np.ndarray:
    """Return `num_samples` sample hashes for distinct uint64 `keys` with positive `weights`."""
    rates, log_scales, shifts = _random_tables(num_samples, seed)
    key_hashes = splitmix64(keys)
    indices = [
        (key_hashes >> _TABLE_BITS * i & 2**_TABLE_BITS - 1).astype(np.intp)
        for i in range(3)
    ]
    log_weights = np.log(weights).astype(np.float32)[:, None]

    sample_ids = np.arange(num_samples)
    min_log_ranks = np.full(num_samples, np.inf, np.float32)
    best_indices = np.zeros(num_samples, np.intp)
    best_steps = np.zeros(num_samples, np.int64)
    for start in range(0, len(keys), _ELEMENT_BATCH_SIZE):
        batch = slice(start, start + _ELEMENT_BATCH_SIZE)
        rate = rates[indices[0][batch]]
        shift = shifts[indices[1][batch]]
        steps = np.floor(log_weights[batch] / rate + shift)
        log_ranks = log_scales[indices[2][batch]] - rate * (steps - shift + 1)
        argmin = log_ranks.argmin(axis=0)
        improved = sample_ids[log_ranks[argmin, sample_ids] < min_log_ranks]
        min_log_ranks[improved] = log_ranks[argmin[improved], improved]
        best_indices[improved], best_steps[improved] = (
            start + argmin[improved],
            steps[argmin[improved], improved],
        )
    return splitmix64(
        key_hashes[best_indices]
        + (best_steps * num_samples + sample_ids).view(np.uint64)
    )


@lru_cache(maxsize=1)
def _random_tables(num_samples: int, seed: int) -> tuple[np.ndarray, ...]:
    rng = np.random.default_rng(seed)
    shape = (2**_TABLE_BITS, num_samples)
    tables = rng.gamma(2, 1, shape), np.log(rng.gamma(2, 1, shape)), rng.random(shape)
    return tuple(table.astype(np.float32) for table in tables)
