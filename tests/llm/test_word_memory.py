"""Tests for the cache that maps words to token IDs."""

import pyarrow as pa
import pytest

from starsift.llm import word_memory


def words(numbers):
    return pa.array([b"w" * (n % 300) + b"%d" % n for n in numbers], pa.binary())


def ids(numbers):
    return pa.array([[n] * (n % 3) for n in numbers], pa.list_(pa.uint32()))


@pytest.mark.parametrize(("slot_bits", "remembered"), [(22, 1000), (4, 16)])
def test_lookup_returns_correct_ids_or_cache_miss(monkeypatch, slot_bits, remembered):
    monkeypatch.setattr(word_memory, "_SLOT_BITS", slot_bits)
    cache = word_memory.WordCache()
    for numbers in (range(400), [], range(400, 1000)):
        assert cache.ids(cache.add(words(numbers), ids(numbers))) == ids(numbers)
    indices = cache.find(words(range(2000)))
    hits = [n for n, index in enumerate(indices) if index >= 0]
    assert len(hits) == remembered and cache.ids(indices[hits]) == ids(hits)


def test_eviction_frees_space_for_new_words():
    cache = word_memory.WordCache()
    cache.add(words(range(4)), ids(range(4)))
    cache.forget_newer_half()
    cache.add(words([8]), ids([8]))
    assert cache.find(words([0, 1, 2, 3, 8])).tolist() == [0, 1, -1, -1, 2]
    assert cache.ids([2, 1]) == ids([8, 1])
