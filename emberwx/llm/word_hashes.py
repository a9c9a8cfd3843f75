"""64-bit hashes of the words of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Texts are hashed in portions of about this many bytes.
PORTION = 1_000_000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_random = np.random.default_rng(20240817)
_BYTE = _random.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each hash over all of its bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base)]), dtype=np.uint64)


def portions(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as UTF-8 with A-Z in lower case, in portions, each with the number of its first text."""
    first, part, size = 0, [], 0
    for text in texts:
        part.append((text or "").encode().translate(_LOWER))
        size += len(part[-1])
        if size >= PORTION:
            yield first, part
            first, part, size = first + len(part), [], 0
    if part:
        yield first, part


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word of the texts, in order: its hash, text number, first byte and end in the joined texts.

    Words are runs of bytes other than ASCII white space, and the texts are joined with one
    newline after each. A word's hash is a polynomial in its bytes, taken from running sums.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    space = np.concatenate([[True], _SPACE[data]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * _powers(_BASE, len(data))[:-1], dtype=np.uint64)])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts] + (ends - starts).astype(np.uint64))
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.searchsorted(text_ends, starts, "right"), starts, ends


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """The hash of every length consecutive bytes of data."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * _powers(_BASE, len(data))[:-1], dtype=np.uint64)])
    return mix((sums[length:] - sums[:-length]) * _powers(_INVERSE, len(data))[: len(data) - length + 1])
