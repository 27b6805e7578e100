"""Tests that the vectorized text helpers match pure Python implementations."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mintcurve.llm import words
from mintcurve.llm.banding import bands_needed, min_shared_shingles

TEXTS = st.lists(st.text("ab é😀\t\n\x0b\x1c\xa0", max_size=30), min_size=1, max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4), st.booleans())
def test_shingle_hashes_match_iff_words_match(texts, width, keep_short):
    expected = []
    for row, text in enumerate(texts):
        tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
        count = max(len(tokens) - width + 1, int(keep_short and bool(tokens)))
        expected += [
            (row, tuple(tokens[start : start + width])) for start in range(count)
        ]
    block = pa.array(["before", *texts])[1:]
    hashes, rows = words.shingle_hashes(words.split_words(block), width, keep_short)
    shingles = [shingle for _, shingle in expected]
    assert rows.tolist() == [row for row, _ in expected]
    assert len(set(zip(hashes, shingles))) == len(set(hashes)) == len(set(shingles))
    assert words.utf8_bytes(block).tobytes() == "".join(texts).encode()


@settings(deadline=None, database=None)
@given(TEXTS)
def test_counts_words_per_text(texts):
    counts = words.count_words(pa.array(["before", *texts])[1:])
    assert counts.to_pylist() == [
        len(re.findall(r"[^\x20\x09-\x0D]+", text)) for text in texts
    ]


def test_blocks_cover_all_rows_and_are_bounded():
    sizes = np.array([0] * 20_000 + [5 * words.BLOCK_BYTES] + [1000] * 5000)
    blocks = list(words.block_slices(sizes))
    assert np.array_equal(np.concatenate([sizes[block] for block in blocks]), sizes)
    assert all(sizes[block][:-1].sum() <= words.BLOCK_BYTES for block in blocks)
    assert max(len(sizes[block]) for block in blocks) < 2**16


def test_min_shared_shingles_avoids_rounding_errors():
    assert [min_shared_shingles(size, 0.8) for size in (1, 5, 10, 11, 15)] == [
        1,
        4,
        8,
        9,
        12,
    ]
    assert min_shared_shingles(100, 0.07) == 7


@pytest.mark.parametrize("size, window", [(1, 10), (9, 16), (500, 10)])
def test_band_count_is_minimal_for_target_false_negative_rate(size, window):
    miss_probability = 1 - min_shared_shingles(size, 0.8) / (size + window - 1)
    bands = bands_needed(size, window, 0.8, 1e-6)
    assert miss_probability**bands <= 1e-6 < miss_probability ** (bands - 1)
