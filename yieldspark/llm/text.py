"""Array scans of many texts at once: word hashes, n-word shingles and hashes of byte ranges.

Texts are UTF-8 bytes. Hashes are polynomials over a table of random byte values, so the hash of any byte range
follows from two running sums. They are taken modulo 2**64 and also modulo a prime: modulo a power of two alone,
some long regular texts of two letters collide with their mirror image whatever the table. Long texts are scanned in blocks cut at
white space, so memory follows the block size and not the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK = 1 << 21
SPACES = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15
_PRIME = np.uint64(2**31 - 1)
_BYTES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES, np.uint8))
_powers: list[np.ndarray] = []


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _rest(x: np.ndarray) -> np.ndarray:
    """x modulo the prime, for x below 2**63."""
    x = (x & _PRIME) + (x >> np.uint64(31))
    x = (x & _PRIME) + (x >> np.uint64(31))
    return np.where(x >= _PRIME, x - _PRIME, x)


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, then modulo the prime, at least n of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK + 1024)
        _powers[:] = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers.append(np.cumprod(table, dtype=np.uint64))
        for base in (_BASE % int(_PRIME), pow(_BASE, -1, int(_PRIME))):
            table = np.ones(1, np.uint64)
            while len(table) < size:
                table = np.concatenate([table, _rest(table * np.uint64(pow(base, len(table), int(_PRIME))))])
            _powers.append(table)
    return _powers


def running_hash(data: np.ndarray) -> np.ndarray:
    """Running sums, a row for each place between bytes, from which range_hash takes the hash of any byte range of data."""
    sums, powers = np.zeros((2, len(data) + 1), np.uint64), _power_tables(len(data) + 1)
    values = _BYTES[data]
    np.cumsum(values * powers[0][: len(data)], out=sums[0, 1:])
    np.cumsum(_rest((values >> np.uint64(33)) * powers[2][: len(data)]), out=sums[1, 1:])
    return sums.T


def short_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Like range_hash, at half the cost, for ranges of less than a hundred bytes."""
    return mix((sums[ends, 0] - sums[starts, 0]) * _power_tables(len(sums))[1][starts])


def range_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, end); equal bytes give equal hashes wherever they stand."""
    powers = _power_tables(len(sums))
    prime = _rest(_rest(sums[ends, 1] - sums[starts, 1]) * powers[3][starts])
    return mix((sums[ends, 0] - sums[starts, 0]) * powers[1][starts] ^ prime * np.uint64(0x9E3779B97F4A7C15))


def _pieces(texts: list[bytes]) -> Iterator[tuple[int, bytes]]:
    for i, text in enumerate(texts):
        start = 0
        while len(text) - start > BLOCK:
            cut = max(text.rfind(c, start, start + BLOCK) for c in (SPACES[k : k + 1] for k in range(6)))
            if cut <= start:  # one word longer than a block stays whole
                after = [text.find(SPACES[k : k + 1], start + BLOCK) for k in range(6)]
                cut = min((x for x in after if x >= 0), default=len(text))
            yield i, text[start:cut]
            start = cut
        yield i, text[start:]


def _word_block(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join(pieces), np.uint8)
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    begin = np.cumsum([0] + [len(p) + 1 for p in pieces[:-1]])
    piece = np.searchsorted(begin, edges[0::2], side="right") - 1
    return range_hash(running_hash(data), edges[0::2], edges[1::2]), piece


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of bytes other than ASCII white space) and, for text i, their range
    bounds[i]:bounds[i + 1]."""
    hashes, counts = [], np.zeros(len(texts) + 1, np.int64)
    owners: list[int] = []
    pieces: list[bytes] = []

    def scan() -> None:
        h, piece = _word_block(pieces)
        hashes.append(h)
        np.add.at(counts, np.array(owners)[piece] + 1, 1)

    size = 0
    for owner, piece in _pieces(texts):
        if size + len(piece) > BLOCK and pieces:
            scan()
            owners, pieces, size = [], [], 0
        owners.append(owner)
        pieces.append(piece)
        size += len(piece) + 1
    if pieces:
        scan()
    return np.concatenate([*hashes, np.zeros(0, np.uint64)]), np.cumsum(counts)


def shingles(texts: list[bytes], n: int) -> Iterator[np.ndarray]:
    """For each text, the hashes of its n-word windows in order.

    A text of fewer than n words, but not none, has one window: all its words.
    """
    words, bounds = word_hashes(texts)
    factor = np.uint64(0xD6E8FEB86659FD93)
    windows = words[: max(len(words) - n + 1, 0)].copy()
    for k in range(1, n):
        windows = windows * factor + words[k : len(words) - n + 1 + k]
    windows = mix(windows)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= n or a == b:
            yield windows[a : max(b - n + 1, a)]
        else:
            whole = words[a : a + 1]
            for k in range(a + 1, b):
                whole = whole * factor + words[k : k + 1]
            yield mix(whole + np.uint64(b - a))
