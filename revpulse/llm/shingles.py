"""Word shingles of texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np

from revpulse.worker_cache import once_per_worker

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
CHUNK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE ** i`` and ``BASE ** -i`` modulo 2**64, for i below ``size``."""
    def series(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return series(BASE), series(pow(BASE, -1, 1 << 64))


def word_hashes(texts: list[bytes], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of ``texts``, and where each text's words end in that array.

    Words are runs without ASCII white space; with ``lower``, A-Z count as a-z.
    Equal words have equal hashes, in any text.
    """
    raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    size = max(CHUNK, 1 << int(len(raw) - 1).bit_length())
    powers, inverse = once_per_worker(("powers", size), lambda: _powers(size)) if size == CHUNK else _powers(size)
    space = SPACE[raw]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, stops = edges[::2], edges[1::2]
    values = raw.astype(np.uint64) + np.uint64(1)
    if lower:
        values[(raw >= 65) & (raw <= 90)] += np.uint64(32)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[: len(raw)], dtype=np.uint64)])
    hashes = mix((sums[stops] - sums[starts]) * inverse[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, text_ends)


def chunks(texts: list[bytes]):
    """Runs of texts of about ``CHUNK`` bytes, as index ranges; a longer text is a run of its own."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) + 1 > CHUNK:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if texts:
        yield start, len(texts)


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` values, in order."""
    total = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n):
        total = mix(total + hashes[k : len(hashes) - n + 1 + k])
    return total


def shingle_sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    """For each text its sorted set of ``n``-word shingles. A shorter text is one shingle; without words, none."""
    sets = []
    for first, last in chunks(texts):
        hashes, ends = word_hashes(texts[first:last])
        runs, start = windows(hashes, n), 0
        for end in ends.tolist():
            if end - start >= n:
                sets.append(np.unique(runs[start : end - n + 1]))
            else:
                sets.append(windows(hashes[start:end], end - start) if end > start else np.empty(0, np.uint64))
            start = end
    return sets
