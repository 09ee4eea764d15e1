"""Hashes of the words of a text, for whole arrays at a time."""

from __future__ import annotations

import numpy as np


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends; words are divided by the six ASCII blanks."""
    raw = np.frombuffer(b" " + text + b" ", np.uint8)
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return edges[::2], edges[1::2]


def span_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of the spans, which do not overlap and stand in order."""
    raw = np.frombuffer(text, np.uint8).astype(np.uint64)
    # A byte weighs by its place in its span; what lies before the first span counts for none.
    origin = np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(raw)]])))
    place = (np.arange(len(raw)) - origin).astype(np.uint64)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(mixed((place << np.uint64(8)) | raw), out=total[1:])
    return mixed(total[ends] - total[starts])


def word_hashes(text: bytes) -> np.ndarray:
    return span_hashes(text, *word_bounds(text))


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` values in a row; fewer values are one run, none are none."""
    n = max(1, len(values) - length + 1) if len(values) else 0
    run = np.zeros(n, np.uint64)
    for k in range(min(length, len(values))):
        run = run * np.uint64(0x9E3779B97F4A7C15) + values[k : k + n]
    return mixed(run)
