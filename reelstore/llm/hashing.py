"""Hashes of all words of a text at once, for functions that run inside Spark tasks.

The text is hashed as a polynomial over its bytes; a word's hash is the
difference of two running sums, so no Python object is made per word.
"""

from __future__ import annotations

import numpy as np

from reelstore.session import ship_with_tasks

ship_with_tasks(__name__)

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
# Bytes of upper-case ASCII letters read as lower-case ones.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Everything but digits, letters and non-ASCII characters.
NOT_ALPHANUMERIC = ~((np.arange(256) >= 128) | np.isin(np.arange(256), list(b"0123456789abcdefghijklmnopqrstuvwxyz")))
# Texts are hashed in blocks of this many bytes, which bounds the memory of very long ones.
BLOCK_BYTES = 1 << 20
_powers: dict[int, np.ndarray] = {}


def powers(base: int) -> np.ndarray:
    if base not in _powers:
        steps = np.full(BLOCK_BYTES + 1, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _block_sums(data: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(gap[data].view(np.int8), prepend=1, append=1))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE)[: len(data)], out=sums[1:])
    return (sums[ends] - sums[starts]) * powers(INVERSE)[starts], starts, ends


def words_of(data: bytes, gap: np.ndarray = WHITE_SPACE, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``hashes, starts, ends`` (byte offsets) of the words of UTF-8 ``data``.

    ``gap`` marks the bytes that separate words.  Words equal up to the case of
    A-Z (if ``lower``) have equal hashes; unequal words practically never do.
    """
    text = np.frombuffer(data, np.uint8)
    if lower:
        text = LOWER[text]
    if len(text) <= BLOCK_BYTES:
        sums, starts, ends = _block_sums(text, gap)
        return mixed(sums), starts, ends
    parts, word, at = [], None, 0
    while at < len(text):
        end = min(at + BLOCK_BYTES, len(text))
        if end < len(text):  # end the block at a gap if it has one
            gaps = np.flatnonzero(gap[text[at:end]])
            end = at + int(gaps[-1]) + 1 if len(gaps) else end
        sums, starts, ends = _block_sums(text[at:end], gap)
        starts, ends = starts + at, ends + at
        if at and len(starts) and starts[0] == at and not gap[text[at - 1]]:  # the word began in an earlier block
            word_sums, word_starts, word_ends = word
            word_sums[-1:] += sums[:1] * np.uint64(pow(BASE, at - int(word_starts[-1]), 1 << 64))
            word_ends[-1] = ends[0]
            sums, starts, ends = sums[1:], starts[1:], ends[1:]
        parts.append((sums, starts, ends))
        if len(starts):
            word = parts[-1]
        at = end
    sums, starts, ends = (np.concatenate(x) for x in zip(*parts, strict=True))
    return mixed(sums), starts, ends


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; fewer words count as one shingle."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    joined = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        joined = mixed(joined * np.uint64(BASE) + hashes[i : len(hashes) - size + 1 + i])
    return np.unique(joined)
