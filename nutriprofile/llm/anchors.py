"""Cutting byte strings into runs at places that depend only on the bytes around them.

Every string of a given length has an anchor, the least hash among the grams inside it.
Neighbouring strings often share theirs; such a run is described by its anchor's hash.
Equal strings have equal anchors at equal places, wherever they stand.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240607)
#: A random number for each byte, so that sums of powers tell short strings apart.
_BYTES = _RANDOM.integers(0, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Strings worked on at once, which bounds a long text's memory.
PIECE = 1 << 18
#: Bits of a place within a piece.
PLACE = np.uint64(20)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _gram_hashes(data: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of each gram; the running sums and factors that give any string's hash."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _powers(_BASE, len(data)), out=sums[1:])
    inverses = _powers(_INVERSE, len(data) - gram + 1)
    return _mixed((sums[gram:] - sums[:-gram]) * inverses), sums, inverses


def _mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads the strong high bits of such sums over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """The least hash of each window of ``width`` neighbours."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        reach += step
    return hashes


def anchored_runs(data: bytes, gram: int, length: int, step: int = PIECE) -> np.ndarray:
    """Runs of neighbouring strings of ``length`` bytes with the same anchor.

    Rows are anchor hash, hash of all bytes of the run, first and last start of a string,
    and the anchor's place. Equal runs have equal hashes. ``step`` strings are worked on at
    once; a run across their border becomes two with the same anchor and place.
    """
    rows = [np.zeros((5, 0), np.int64)]
    for at in range(0, len(data) - length + 1, step):
        piece = np.frombuffer(data, np.uint8, min(step + length - 1, len(data) - at), at)
        hashes, sums, inverses = _gram_hashes(piece, gram)
        # With the place in the low bits, the first of equal hashes is the least.
        least = _window_minima((hashes >> PLACE << PLACE) | np.arange(len(hashes), dtype=np.uint64), length - gram + 1)
        first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        last = np.r_[first[1:], len(least)] - 1
        place = (least[first] & ((np.uint64(1) << PLACE) - np.uint64(1))).astype(np.int64)
        whole = _mixed((sums[last + length] - sums[first]) * inverses[first])
        whole ^= _mixed(((last - first) * (1 << 32) + place - first).astype(np.uint64))
        rows.append(np.stack([hashes[place].view(np.int64), whole.view(np.int64), first + at, last + at, place + at]))
    return np.concatenate(rows, axis=1)
