"""Hashed words of whole texts, computed on the bytes of an Arrow string column.

Letters A-Z count as a-z.  A word is a run of bytes that are not separators, and its 64-bit hash depends on nothing
but those bytes.  Texts are read in windows that end between words, so a text of any length takes the same memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WINDOW = 1 << 18

_bytes = np.arange(256)
#: Words are parted by white space: space and the controls from tab to carriage return.
SPACED = ~((_bytes == 0x20) | ((_bytes >= 0x09) & (_bytes <= 0x0D)))
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = (_bytes >= 0x80) | ((_bytes >= 0x30) & (_bytes <= 0x39)) | ((_bytes >= 0x41) & (_bytes <= 0x5A)) | ((_bytes >= 0x61) & (_bytes <= 0x7A))

_random = np.random.default_rng(20260302)
_BYTE = _random.integers(0, 1 << 64, 256, dtype=np.uint64)
_BYTE[0x41:0x5B] = _BYTE[0x61:0x7B]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(WINDOW, 1 << (n - 1).bit_length())
    if size not in _POWERS:
        _POWERS[size] = tuple(np.cumprod(np.r_[np.uint64(1), np.full(size - 1, x)], dtype=np.uint64) for x in (_STEP, _BACK))
    return _POWERS[size]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and the n + 1 offsets at which they begin and end; null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def hashed_words(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the n + 1 offsets of each text's words among them."""
    data, offsets = text_bytes(texts)
    at, end = int(offsets[0]), int(offsets[-1])
    begun, hashes = [], []
    while at < end:
        stop, reach = min(at + WINDOW, end), WINDOW
        while stop < end:
            gap = np.flatnonzero(~word_bytes[data[at:stop]])
            cut = max(at + int(gap[-1]) + 1 if len(gap) else at, int(offsets[np.searchsorted(offsets, stop, "right") - 1]))
            if cut > at:
                stop = cut
                break
            reach *= 2
            stop = min(at + reach, end)
        part = data[at:stop]
        inside = word_bytes[part]
        edges = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, stop, "left")] - at
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[edges], after[edges - 1] = False, False
        first, last = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after)
        forth, back = _powers(len(part))
        sums = np.cumsum(_BYTE[part] * forth[: len(part)], dtype=np.uint64)
        word = sums[last] - np.where(first > 0, sums[first - 1], np.uint64(0))
        begun.append(first + at)
        hashes.append(mixed(word * back[first]))
        at = stop
    if not begun:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begun), offsets)


def joined(words: list[np.ndarray]) -> np.ndarray:
    """One hash for the words at the same place of each array, taken in this order."""
    total, factor = np.full(len(words[0]), len(words), np.uint64), 1
    for word in words:
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
        total += word * np.uint64(factor)
    return mixed(total)


def runs(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` words from each position on; the last ``n`` - 1 positions have none."""
    count = max(0, len(words) - n + 1)
    return joined([words[j : j + count] for j in range(n)])
