"""Word and shingle hashing shared by the text operators.

A text is a sequence of words: lower-cased runs without white space.  A
shingle is ``size`` consecutive words; a text with fewer words has one
shingle, all of its words, and a text without words has none.
"""

from __future__ import annotations

import hashlib

import numpy as np

#: Texts are hashed in pieces of so many words, so that the tables of powers stay small.
WORDS_AT_ONCE = 1 << 16
LONG_WORD = 1 << 10

_BASE = 0x9E3779B97F4A7C55 | 1
_U = np.uint64


_BYTE_VALUES = np.random.default_rng(20240611).integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as far as any text needed them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 14)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def words_of(text: str | None) -> list[str]:
    return text.lower().split() if text else []


def _hash_runs(words: list[str], size: int) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode("utf-8", "surrogatepass"), dtype=np.uint8)
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    gaps = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(data)]))
    starts, ends = starts[: len(starts) - size + 1], ends[size - 1 :]
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(words: list[str], size: int = 5) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words, in text order.

    The sums of a polynomial hash over all bytes before each position give
    the hash of any run by one subtraction, so no word is hashed twice.
    """
    if not words:
        return np.empty(0, dtype=np.uint64)
    size = min(size, len(words))
    if len(words) > WORDS_AT_ONCE or max(map(len, words)) > LONG_WORD:
        words = [
            w if len(w) <= LONG_WORD else hashlib.sha256(w.encode("utf-8", "surrogatepass")).hexdigest()
            for w in words
        ]
    return np.concatenate(
        [
            _hash_runs(words[at : at + WORDS_AT_ONCE + size - 1], size)
            for at in range(0, len(words) - size + 1, WORDS_AT_ONCE)
        ]
    )


def signature_factors(count: int, seed: int = 7) -> np.ndarray:
    """Odd factors; each gives another order of the 64-bit hashes for MinHash."""
    return np.random.default_rng(seed).integers(0, 2**63, count, dtype=np.uint64) * _U(2) + _U(1)


def minhash(hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest hash of a set under each order, as 64-bit values (all ones for an empty set)."""
    out = np.full(len(factors), 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(hashes), 1024):
        np.minimum(out, (hashes[at : at + 1024, None] * factors).min(axis=0), out=out)
    return out
