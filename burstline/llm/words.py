"""Word positions and hashes of many texts at once, on numpy arrays.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D.  Hashes have 64 bits; equal words have equal hashes wherever they occur,
so tasks on different machines agree without sharing a vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_RNG = np.random.default_rng(20)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_PLACE = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_UNSTEP = pow(_STEP, -1, 2**64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; distinct values stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _up_to(n: int) -> list[np.ndarray]:
    """Powers of the place multiplier and of its inverse, n of each at least."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_STEP, _UNSTEP)):
            p = np.full(n, base, np.uint64)
            p[0] = 1
            _powers[k] = np.cumprod(p, dtype=np.uint64)
    return _powers


class Scan:
    """Words of a list of texts: byte range, hash, and the first word of each text."""

    def __init__(self, texts: Sequence[str | None], fold: bool = True):
        raw = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
        self.bytes = np.frombuffer(b"\n" + b"\n".join(raw) + b"\n", np.uint8)
        inside = ~SPACE[self.bytes]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.start, self.end = edges[::2], edges[1::2]
        n = len(self.bytes)
        up, down = _up_to(n)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum((_FOLDED if fold else _BYTE)[self.bytes] * up[:n], out=total[1:])
        self.hash = mix((total[self.end] - total[self.start]) * down[self.start])
        self.offset = np.cumsum([1, *(len(r) + 1 for r in raw)])
        self.first = np.searchsorted(self.start, self.offset)

    def grams(self, k: int) -> np.ndarray:
        """Hash of the k words from each word on; those running over a text's end are meaningless."""
        return join_hashes(self.hash, k)

    def runs(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash for all the words of each range, order included."""
        up, down = _up_to(len(self.hash) + 1)
        total = np.append(np.uint64(0), np.cumsum(self.hash * up[: len(self.hash)], dtype=np.uint64))
        return mix((total[end] - total[begin]) * down[begin])

    def shingles(self, k: int) -> Iterator[np.ndarray]:
        """For each text its k-word shingle hashes in order; a shorter text's whole sequence is its one shingle."""
        grams = self.grams(k)
        for a, b in zip(self.first[:-1].tolist(), self.first[1:].tolist(), strict=True):
            if b - a >= k:
                yield grams[a : b - k + 1]
            elif b > a:
                yield join_hashes(self.hash[a:b], b - a)
            else:
                yield grams[:0]


def join_hashes(h: np.ndarray, k: int) -> np.ndarray:
    """One hash for every k neighbours, order included."""
    n = max(0, len(h) - k + 1)
    out = np.full(n, k, np.uint64)
    for j in range(k):
        out += h[j : j + n] * _PLACE[j]
    return mix(out)


def slices(sizes: Sequence[int], limit: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring rows of about ``limit`` characters, one row at least, to bound memory."""
    at = total = 0
    for i, n in enumerate(sizes):
        if total and total + n > limit:
            yield at, i
            at, total = i, 0
        total += n + 1
    if at < len(sizes):
        yield at, len(sizes)


def text_slices(texts: Sequence[str | None], limit: int = 1 << 19) -> Iterator[tuple[int, list[str | None]]]:
    """The texts in bounded runs, each with the index of its first."""
    for a, b in slices([len(t) if t is not None else 0 for t in texts], limit):
        yield a, list(texts[a:b])


def as_long(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as Spark's signed long."""
    return x.view(np.int64)
