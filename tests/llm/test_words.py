"""Tests for vectorized word splitting and hashing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.batches import slice_by_bytes
from landfall.llm.words import Words, window_hashes
from tests.llm import brute_force

TEXT_STRATEGY = st.text("aaaaaaaaab \n\t\x00é\u00a0\U0001f6eb", max_size=90)


@settings(deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_splits_and_hashes_words_consistently_without_collisions(texts):
    words = Words(pa.array(["sliced off", *texts])[1:])
    expected = [brute_force.split_words(text) for text in texts]
    all_words = [word for text_words in expected for word in text_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings(np.arange(len(words))).to_pylist() == all_words
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(all_words)) == len(set(zip(hashes, all_words)))


def test_hash_depends_on_every_byte_of_long_word():
    words = ["a" * length + suffix for length in range(70) for suffix in ("b", "\x00")]
    assert len(set(Words(pa.array(words)).hashes())) == len(words)


@settings(deadline=None)
@given(st.text("ab", max_size=80), st.integers(1, 12))
def test_hashes_windows_consistently_without_collisions(letters, width):
    hashes = window_hashes(
        Words(pa.array([" ".join(letters)])).hashes(), width
    ).tolist()
    windows = brute_force.sliding_windows(list(letters), width)
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_slices_cover_all_texts_and_split_after_oversized_text():
    texts = pa.array(["abc", "abc", "x" * 102, "", "abc"])
    assert list(slice_by_bytes(texts, 10)) == [slice(0, 3), slice(3, 5)]
    assert list(slice_by_bytes(texts[:0])) == []
