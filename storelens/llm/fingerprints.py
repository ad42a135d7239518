"""64-bit fingerprints of strings and word sequences, worked out for a whole text at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


class _Powers:
    """Powers of the base, and of its inverse, modulo 2**64; the tables grow with the longest text."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                table = np.full(max(n + 1, 1 << 16), base, np.uint64)
                table[0] = 1
                setattr(cls, name, np.multiply.accumulate(table))
        return cls.up, cls.down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each number over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Prefixes:
    """Prefix sums of a text's bytes, from which any of its strings gets a fingerprint."""

    def __init__(self, raw: bytes):
        self.bytes = np.frombuffer(raw, np.uint8)
        up, self.down = _Powers.to(len(raw))
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_LETTERS[self.bytes] * up[: len(raw)], out=self.sums[1:])

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The fingerprint of each string from a start to an end."""
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def every(self, length: int) -> np.ndarray:
        """The fingerprint of the string of this length at each position."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.down[: len(self.sums) - length])


def word_sets(text: str, size: int) -> np.ndarray:
    """Sorted distinct fingerprints of a text's ``size``-word sequences, A-Z in lower case.

    A text of fewer words is one sequence; one without words has none.
    """
    p = Prefixes(text.encode("utf-8", "surrogatepass").translate(_LOWER))
    white = np.ones(len(p.bytes) + 2, bool)
    white[1:-1] = _WHITE[p.bytes]
    edges = np.flatnonzero(white[1:] != white[:-1])
    if not len(edges):
        return np.empty(0, np.uint64)
    words = p.strings(edges[::2], edges[1::2])
    size = min(size, len(words))
    n = len(words) - size + 1
    found = np.sort(mix(sum(words[j : j + n] * np.uint64(pow(_BASE, j + 1, 2**64)) for j in range(size))))
    return found[np.append(True, found[1:] != found[:-1])]
