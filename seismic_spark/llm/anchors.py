"""Finding the few places where long passages may repeat.

Every window of ``length`` items (bytes or words) elects one of the short runs inside
it, the one with the smallest hash, as its anchor. Equal windows elect equal anchors,
so windows need comparing only where an anchor occurs more than once. Consecutive
windows with the same anchor form a segment.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from seismic_spark.llm.arrow_text import mixed, rolling_sums, span_hashes

_PLACE_BITS = 26
_PIECE = 1 << 24  # windows looked at together; their places must fit the bits


class Segments(NamedTuple):
    """Runs of windows with one anchor."""

    text: np.ndarray  # number of the text
    start: np.ndarray  # first window, from the text's first item
    windows: np.ndarray  # number of windows
    anchor: np.ndarray  # hash of the anchor
    content: np.ndarray  # hash of all items that the windows cover


def _smallest_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` consecutive hashes, the place of the smallest; the leftmost of those that agree but for the low bits."""
    places = np.empty(len(hashes) - width + 1, np.int64)
    for first in range(0, len(places), _PIECE):
        piece = hashes[first : first + _PIECE + width - 1]
        least = (piece >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | np.arange(len(piece), dtype=np.uint64)
        reach = 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < width:
            least = np.minimum(least[: len(least) - (width - reach)], least[width - reach :])
        places[first : first + _PIECE] = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64) + first
    return places


def segments(values: np.ndarray, offsets: np.ndarray, length: int, run: int) -> Segments:
    """Segments of texts whose items are ``values`` (uint64), with anchors of ``run`` items."""
    sums = rolling_sums(values)
    none = np.zeros(0, np.int64)
    if len(values) < length:
        return Segments(none, none, none, none, none)
    runs = span_hashes(sums, slice(0, len(values) - run + 1), slice(run, len(values) + 1))
    chosen = _smallest_places(runs, length - run + 1)

    sizes = np.diff(offsets)
    first = np.repeat(offsets[:-1], np.maximum(sizes - length + 1, 0))
    counts = np.maximum(sizes - length + 1, 0)
    ends = np.cumsum(counts)
    windows = np.arange(len(first)) - np.repeat(ends - counts, counts) + first  # starts of windows inside one text
    text = np.repeat(np.arange(len(sizes)), counts)
    if not len(windows):
        return Segments(none, none, none, none, none)
    anchor = chosen[windows]
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    begin = np.flatnonzero(new)
    size = np.diff(np.append(begin, len(windows)))
    start, place = windows[begin], anchor[begin]
    content = mixed(span_hashes(sums, start, start + size + length - 1) ^ (place - start).astype(np.uint64))
    return Segments(text[begin], start - offsets[text[begin]], size, runs[place].view(np.int64), content.view(np.int64))
