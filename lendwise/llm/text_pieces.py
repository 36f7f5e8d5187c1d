"""Splitting texts for byte-level BPE without regular expressions.

The pieces are those of the pattern
's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
Every code point has a class, and every class a transition function on the
splitter's state.  All of these functions are constant (after a letter the
state is "in letters", whatever came before), so the associative scan that
composes them needs one step: a comparison with the neighbouring class.
"""

from __future__ import annotations

import sys
import unicodedata

import numpy as np

LETTER, NUMBER, OTHER, BLANK, WHITE = range(5)  # BLANK is the space character, WHITE any other white space

#: White space as \\s defines it.
_WHITE_RANGES = ((0x09, 0x0D), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000))
#: What may follow an apostrophe to form a piece with it.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


_UNSEEN = 255
_known = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
for _first, _last in _WHITE_RANGES:
    _known[_first : _last + 1] = WHITE
_known[0x20] = BLANK


def _classes(points: np.ndarray) -> np.ndarray:
    """The class of each code point, looked up when first met."""
    kind = _known[points]
    if len(kind) and kind.max() == _UNSEEN:
        for point in np.unique(points[kind == _UNSEEN]).tolist():
            _known[point] = {"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(point))[0], OTHER)
        kind = _known[points]
    return kind


def piece_starts(text: str) -> np.ndarray:
    """Byte offsets in UTF-8 at which the pieces start, and the end."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    n = len(points)
    if n == 0:
        return np.zeros(1, np.int64)
    kind = _classes(points)
    solid = kind < BLANK
    start = np.ones(n, bool)
    before = kind[:-1]
    # A solid character goes on the piece of its like, or of the space before it;
    # the last white space before a solid character leaves the white space before.
    start[1:] = np.where(solid[1:], (kind[1:] != before) & (before != BLANK), solid[:-1])
    start[1:-1] |= ~solid[1:-1] & solid[2:]
    quotes = np.flatnonzero((points == 0x27) & start)
    for ending in _ENDINGS if len(quotes) else ():
        own = quotes[quotes + len(ending) < n]
        for i, letter in enumerate(ending, 1):
            own = own[points[own + i] == ord(letter)]
        start[own + 1] = False
        after = own + len(ending) + 1
        start[after[after < n]] = True
    found = np.flatnonzero(start)
    if points.max() < 0x80:
        return np.append(found, n)
    width = 1 + (points >= 0x80) + (points >= 0x800).astype(np.int64) + (points >= 0x10000)
    offsets = np.cumsum(width)
    return np.append(offsets[found] - width[found], offsets[-1])
