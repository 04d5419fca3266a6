"""Words of letters, digits and characters outside ASCII, for whole Arrow batches at once.

A-Z count as a-z; every other ASCII character separates words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20
GAP = 0x20
WHOLE, SINGLE = 0, 1

_FOLDED = np.full(256, GAP, np.uint8)
for _kept in (range(ord("0"), ord("9") + 1), range(ord("a"), ord("z") + 1), range(0x80, 0x100)):
    _FOLDED[list(_kept)] = list(_kept)
_FOLDED[ord("A"):ord("Z") + 1] = range(ord("a"), ord("z") + 1)


@dataclass
class Words:
    """The words of some texts: word i is ``distinct[codes[i]]`` and lies in bytes ``starts[i]`` to ``ends[i]`` of ``letters``.

    Text t takes bytes ``bounds[t]`` to ``bounds[t + 1]``, and its first word has number ``first[t]``.
    """

    letters: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @property
    def text(self) -> np.ndarray:
        """Number of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def spans(self, opens: np.ndarray, closes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where passages from word ``opens`` to word ``closes`` begin and end in their texts, in code points."""
        if not len(opens):
            return opens, closes
        points = np.concatenate([[0], np.cumsum(self.letters & 0xC0 != 0x80)])
        origin = points[self.bounds[self.text[opens]]]
        return points[self.starts[opens]] - origin, points[self.ends[closes]] - origin


def words(texts: pa.Array, letters_of: np.ndarray = _FOLDED, kinds: np.ndarray | None = None) -> Words:
    """The words of each text; null counts as empty.

    ``letters_of`` gives the letter for every byte, or a gap. With ``kinds``, the
    kind of every byte, words are also cut where the kind changes and around
    every byte of kind SINGLE; a word with a byte of kind WHOLE stays whole.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    letters = letters_of[np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]]] if raw is not None else np.empty(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = np.zeros(len(letters) + 2, bool)
    inside[1:-1] = letters != GAP
    border = np.zeros(len(letters) + 1, bool)
    border[bounds] = True
    opens = inside[1:-1] & (~inside[:-2] | border[:-1])
    closes = inside[1:-1] & (~inside[2:] | border[1:])
    if kinds is not None:
        kind = kinds[letters]
        whole = np.append(0, np.cumsum(kind == WHOLE))
        word = np.cumsum(opens) - 1
        stays = whole[np.flatnonzero(closes) + 1] > whole[np.flatnonzero(opens)]
        cut = np.flatnonzero(((kind[1:] != kind[:-1]) | (kind[1:] == SINGLE)) & inside[1:-2] & inside[2:-1] & ~opens[1:]) + 1
        cut = cut[~stays[word[cut]]]
        opens[cut], closes[cut - 1] = True, True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    places = np.concatenate([[0], np.cumsum(ends - starts)])
    coded = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(letters[inside[1:-1]])).dictionary_encode()
    return Words(letters, bounds, starts, ends, np.searchsorted(starts, bounds), coded.indices.to_numpy().astype(np.int64), coded.dictionary)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts of about ``size`` bytes, each with the number of its first text."""
    until = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        done = until[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(until, done + size, side="right")))
        yield at, texts.slice(at, end - at)
        at = end
