"""Word splitting shared by the text operators."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

# A word is a run of anything but space, tab, line feed, vertical tab, form feed and return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD = re.compile(WORD_PATTERN)


def lower_ascii(text: str) -> str:
    """Lower-case A-Z only; every other character stays as it is."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser), so that any bits of them are usable."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def gram_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every window of k consecutive word hashes, in order of position."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    return mix(out)


_POINT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _split(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text index, hash, first byte) of every word, then all texts as bytes and where each text ends."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]).lower(), np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(np.r_[True, space, True]))
    begin, end = edges[::2], edges[1::2]
    inverse = _powers(pow(_BASE, -1, 1 << 64), len(data))
    sums = np.r_[np.uint64(0), np.cumsum(_POINT[data] * inverse, dtype=np.uint64)]
    hashes = mix((sums[end] - sums[begin]) * _powers(_BASE, len(data) + 1)[begin] + (end - begin).astype(np.uint64))
    ends = np.cumsum([len(e) + 1 for e in encoded])
    return np.searchsorted(ends, begin, side="right"), hashes, begin, data, ends


def split_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every word of the texts, A-Z lower-cased, without making a string of each.

    The hash is a polynomial in the word's UTF-8 bytes, from running sums over
    all texts at once.
    """
    return _split(texts)[:2]


def placed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``split_words`` and each word's offset in its text, in code points."""
    owner, hashes, begin, data, ends = _split(texts)
    points = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]  # code points before each byte
    return owner, hashes, points[begin] - points[np.r_[0, ends]][owner]


CHUNK = 1_000_000  # characters that a task splits into words at a time
TEXT_BITS = 14  # at most two to this number of texts at a time


def text_chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about CHUNK characters; a longer text is a range of its own."""
    start = size = 0
    for i, t in enumerate(texts):
        if i > start and (size + len(t) > CHUNK or i - start == 1 << TEXT_BITS):
            yield start, i
            start, size = i, 0
        size += len(t)
    if start < len(texts):
        yield start, len(texts)
