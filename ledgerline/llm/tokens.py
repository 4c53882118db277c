"""Token ids of whole texts, quickly.

Both vocabularies here cut a text into pieces (words with their leading space,
numbers, runs of marks) before they merge anything, so a piece always has the
same ids. :class:`Encoder` cuts texts itself and has the tokenizers library merge
only pieces that it has not met, which is several times faster than encoding
each text. Stretches with characters outside a set whose classes are
certain (ASCII, Latin letters, common marks) go to the library whole, as do
stretches that may hold a special token.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer

_LATIN = "A-Za-zªµºÀ-ÖØ-öø-ˁ"
_CERTAIN = re.compile(rf"[\x00-\x1b\x20-\x7e{_LATIN}¡¿«»·–—‘’“”„…€]*")
_SUFFIX = "'(?:[stmd]|re|ve|ll)"
#: Pieces of a byte-level vocabulary: a space belongs to what follows it.
SPACED = re.compile(rf" ?[{_LATIN}]+|{_SUFFIX}| ?[0-9]+| ?[^\s0-9{_LATIN}]+|\s+(?!\S)|\s+")
#: Pieces of a lower-case vocabulary with word ends: white space is dropped.
LOWER = re.compile(rf"[{_LATIN}]+|{_SUFFIX}|[0-9]|[^\s0-9{_LATIN}]+")
_GAP = re.compile(r"(?<=\S)\s")
_STRETCH = 1 << 14
#: Pieces in each of the two generations that one process remembers, some 200 bytes each.
REMEMBERED = 400_000

#: How both vocabularies write bytes: visible ones as themselves, the others from U+0100 on.
_BYTE_CHARACTERS = {b: 256 + n for n, b in enumerate([*range(33), *range(127, 161), 173])}
#: Packs so many ids; most pieces have few.
_LAYOUTS = [struct.Struct(f"<{n}I").pack for n in range(16)]


def _stretches(text: str) -> Iterator[str]:
    """``text`` in parts that begin with white space, where no piece crosses."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + _STRETCH)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end


class Encoder(dict):
    """Encodes texts with the tokenizer file at ``path``; maps pieces to ids."""

    def __init__(self, path: str, pieces: re.Pattern):
        self._tokenizer, self._pieces = Tokenizer.from_file(path), pieces
        # A pattern that was sent to a task is equal to the one here, not the same object.
        self._lower = pieces == LOWER
        self._merge = self._tokenizer.model.tokenize
        self._earlier: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _merged(self, piece: str) -> bytes:
        """Ids of one piece, which needs no more cutting."""
        ids = [token.id for token in self._merge(piece.encode().decode("latin-1").translate(_BYTE_CHARACTERS))]
        return _LAYOUTS[len(ids)](*ids) if len(ids) < len(_LAYOUTS) else np.array(ids, "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        """Pieces not met since the last change of generation are forgotten at the next."""
        if len(self) >= REMEMBERED:
            self._earlier = dict(self)
            self.clear()
        ids = self[piece] = self._earlier.get(piece) or self._merged(piece)
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; none for null."""
        out = []
        for part in _stretches(text or ""):
            plain = part.lower() if self._lower else part
            if "<|" in part or not _CERTAIN.fullmatch(plain):
                out.append(self._whole(part))
            else:
                out.extend(map(self.__getitem__, self._pieces.findall(plain)))
        return b"".join(out)


_encoders: dict[tuple, Encoder] = {}


def encoder(path: str, pieces: re.Pattern) -> Encoder:
    """The process's encoder for a tokenizer file, kept between tasks."""
    key = (path, pieces.pattern)
    if key not in _encoders:
        _encoders[key] = Encoder(path, pieces)
    return _encoders[key]
