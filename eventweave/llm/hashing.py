"""Hashing many words of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd

_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 20  # characters of text worked on at once; a longer text is a piece of its own
_KEPT = 1 << 19  # powers that are computed only once


def pieces(batch: pd.DataFrame, text: str = "text", most: int = _PIECE) -> Iterator[tuple[pd.DataFrame, list[str]]]:
    """Split a batch into pieces of bounded size: the other columns, and the texts with null as empty."""
    texts = batch[text].fillna("")
    piece = (texts.str.len().cumsum() // most).to_numpy()
    rest = batch.drop(columns=text)
    for k in np.unique(piece):
        yield rest[piece == k], texts[piece == k].tolist()


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_first_powers = cache(lambda base: _powers(base, _KEPT))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of values, all from one running sum."""
    def powers(base: int) -> np.ndarray:
        count = len(values) + 1
        return _first_powers(base)[:count] if count <= _KEPT else _powers(base, count)

    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE)[:-1], out=sums[1:])
    h = (sums[ends] - sums[starts]) * powers(pow(_BASE, -1, 1 << 64))[starts]
    for shift in (33, 29, 32):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(31))


def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    return edges[::2], edges[1::2]
