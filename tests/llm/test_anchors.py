"""Anchors of long texts, which are chosen piece by piece."""

from __future__ import annotations

import numpy as np
import pytest

from seismic_spark.llm import anchors


@pytest.mark.parametrize("width", [1, 2, 7, 43])
@pytest.mark.parametrize("piece", [1, 10, 64, 1000])
def test_pieces_do_not_change_the_choice(monkeypatch, width, piece):
    monkeypatch.setattr(anchors, "_PIECE", piece)
    hashes = np.random.default_rng(width).integers(0, 9, 500).astype(np.uint64) << np.uint64(40)
    expected = [i + int(np.argmin(hashes[i : i + width])) for i in range(len(hashes) - width + 1)]
    assert anchors._smallest_places(hashes, width).tolist() == expected


def test_texts_longer_than_the_place_bits_can_count(monkeypatch):
    values, offsets = np.random.default_rng(1).integers(1, 2**63, 3000).astype(np.uint64), np.array([0, 2500, 3000])
    whole = anchors.segments(values, offsets, 50, 8)
    monkeypatch.setattr(anchors, "_PLACE_BITS", 8)
    monkeypatch.setattr(anchors, "_PIECE", 200)
    for ours, theirs in zip(anchors.segments(values, offsets, 50, 8), whole, strict=True):
        assert np.array_equal(ours, theirs)
