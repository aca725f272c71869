"""Vectorised splitting and hashing of UTF-8 texts, many documents at a time.

Documents are joined into blocks of about a megabyte, a blank line between
them, so numpy works on long arrays while memory stays bounded.  A substring's
hash comes from two entries of a running sum, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from wordtally.session import ship_by_value

ship_by_value(__name__)

BLOCK_BYTES = 1 << 20
FACTOR = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}

BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True


def powers(size: int, inverse: bool = False) -> np.ndarray:
    """FACTOR (or its inverse) to the powers 0..size-1, modulo 2**64."""
    name = "inverse" if inverse else "factor"
    known = _POWERS.get(name)
    if known is None or len(known) < size:
        base = pow(FACTOR, -1, 1 << 64) if inverse else FACTOR
        steps = np.full(max(size, BLOCK_BYTES + 4096), base, dtype=np.uint64)
        steps[0] = 1
        known = _POWERS[name] = np.multiply.accumulate(steps)
    return known[:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def running_hash(codes: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` takes the hash of any stretch of ``codes``."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers(len(codes)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches ``[starts, ends)``; equal text, equal hash."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts])


def blocks(texts: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, bytes, starts)``: texts ``first`` to ``last`` (exclusive) joined by line breaks."""
    first, size = 0, 0
    for i, text in enumerate(texts + [b""]):
        if i == len(texts) or (size and size + len(text) > BLOCK_BYTES):
            group = texts[first:i]
            if group:
                starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in group])))
                yield first, i, np.frombuffer(b"\n".join(group) + b"\n", dtype=np.uint8), starts
            first, size = i, 0
        size += len(text) + 1


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of non-blank bytes; ``data`` ends with a blank."""
    edges = np.flatnonzero(np.diff(BLANK[data].astype(np.int8), prepend=1))
    return edges[::2], edges[1::2]
