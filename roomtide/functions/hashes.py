"""XXH64 of whole arrays of integers, so that tasks can go on with the draws of the ``xxhash64`` column function.

That function hashes its first argument with ``FIRST_SEED``, and each further one with the hash so far as the seed.
"""

from __future__ import annotations

import numpy as np

INITIAL_SEED = np.array([42], np.uint64)
_P1, _P2, _P3, _P4, _P5 = map(
    np.uint64,
    (
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ),
)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits


def _avalanche(state: np.ndarray) -> np.ndarray:
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def hash_ints(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    return _avalanche(
        _rotate_left((seeds + (_P5 + 4)) ^ (values.astype(np.uint32) * _P1), 23) * _P2
        + _P3
    )


def hash_longs(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    lane = _rotate_left(values.astype(np.uint64) * _P2, 31) * _P1
    return _avalanche(_rotate_left((seeds + (_P5 + 8)) ^ lane, 27) * _P1 + _P4)
