"""Words of a text as 64-bit hashes, computed on whole byte buffers.

A word is a run of bytes other than space and the five ASCII control
characters from tab to carriage return. UTF-8 never uses those bytes inside a
character, so words can be cut without decoding.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_random = np.random.default_rng(20)
_BYTE = _random.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_ODD = _random.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS = np.multiply.accumulate(np.full(4096, _BASE, np.uint64))
_PIECE = 1 << 20


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _piece_hashes(data: np.ndarray) -> np.ndarray:
    space = _SPACE[data]
    edge = np.ones(len(data) + 2, bool)
    edge[1:-1] = space
    change = np.flatnonzero(edge[1:] != edge[:-1])
    lengths = change[1::2] - change[::2]
    if not len(lengths):
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    longest = int(lengths.max())
    powers = _POWERS if longest <= len(_POWERS) else np.multiply.accumulate(np.full(longest, _BASE, np.uint64))
    return _mixed(np.add.reduceat(_BYTE[data[~space]] * powers[place], first))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash for each word, in order. Long texts are hashed piece by piece,
    cut at white space, so memory stays near the size of the text."""
    data = np.frombuffer(text, np.uint8)
    if len(data) <= _PIECE:
        return _piece_hashes(data)
    parts, at = [], 0
    while at < len(data):
        end = min(at + _PIECE, len(data))
        while end < len(data):
            gap = np.flatnonzero(_SPACE[data[end : end + _PIECE]])
            if len(gap):
                end += int(gap[0])
                break
            end = min(end + _PIECE, len(data))
        parts.append(_piece_hashes(data[at:end]))
        at = end
    return np.concatenate(parts)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` (at most 64) consecutive words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += words[k : k + n] * _ODD[k]
    return _mixed(total)
