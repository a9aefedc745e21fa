"""Test the succinct data structures against list-based reference results."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm.bits import BitVector
from shelfrank.llm.perfect_hash import PerfectHash
from shelfrank.llm.quotient_filter import QuotientFilter
from shelfrank.llm.wavelet import WaveletMatrix

no_deadline = settings(deadline=None, database=None)


@pytest.mark.parametrize("length", [1, 63, 64, 511, 512, 513, 5000])
@pytest.mark.parametrize("density", [0, 0.002, 0.5, 1])
def test_rank_and_select(length, density):
    bits = np.random.default_rng(length).random(length) < density
    vector = BitVector.from_bytes(BitVector.of(bits).to_bytes())

    assert vector.get(np.arange(length)).tolist() == bits.tolist()
    assert vector.rank(np.arange(length + 1)).tolist() == [0, *np.cumsum(bits)]
    for bit in (True, False):
        positions = np.flatnonzero(bits == bit)
        assert (
            vector.select(np.arange(len(positions)), bit).tolist() == positions.tolist()
        )


@pytest.mark.parametrize("n_distinct", [1, 2, 3, 256, 257, 70_000])
def test_wavelet_matrix_queries_match_source_array(n_distinct):
    rng = np.random.default_rng(n_distinct)
    ids = 3 * rng.permutation([*range(n_distinct), *rng.zipf(1.5, 3000) % n_distinct])
    matrix = WaveletMatrix.of(ids.astype("<u4"))

    assert len(matrix.planes) == (n_distinct - 1).bit_length()
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(len(ids))).tolist()
        == ids.tolist()
    )
    for token in (0, 1, 3, ids.max()):
        assert matrix.count(token, 17, 2500) == np.count_nonzero(ids[17:2500] == token)
        positions = [
            position for batch in matrix.occurrences(token) for position in batch
        ]
        assert positions == np.flatnonzero(ids == token).tolist()


@no_deadline
@given(st.sampled_from([2, 5, 9, 32]), st.data())
def test_quotient_filters_of_any_size_merge_losslessly(bits, data):
    entries = st.tuples(
        st.integers(0, 2**bits - 1), st.sampled_from([1, 1, 2, 5, 257, 2**40])
    )
    parts = data.draw(
        st.lists(st.lists(entries, min_size=1, max_size=60), min_size=1, max_size=4)
    )
    serialized = [
        QuotientFilter.of(*np.array(part).T, bits).to_bytes() for part in parts
    ]

    merged = QuotientFilter.merge([*map(QuotientFilter.from_bytes, serialized)])

    expected = sum(
        (Counter({value: n}) for part in parts for value, n in part), Counter()
    )
    assert list(zip(*merged.entries())) == sorted(expected.items())


def test_quotient_filter_is_smaller_than_raw_fingerprints():
    fingerprints = np.random.default_rng(0).integers(2**32, size=57_000)
    quotient_filter = QuotientFilter.of(fingerprints, np.ones_like(fingerprints), 32)
    assert len(quotient_filter.to_bytes()) < 3 * len(fingerprints)


@pytest.mark.parametrize("n_keys", [1, 2, 100, 50_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    low = np.random.default_rng(0).integers(2**64, size=n_keys, dtype=np.uint64)
    high = low % np.uint64(7)
    perfect_hash = PerfectHash.of(high, low)
    assert sorted(perfect_hash.numbers(high, low)) == list(range(n_keys))
    assert 8 * len(perfect_hash.bits.to_bytes()) < 4 * n_keys + 1100


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(*np.ones((2, 2), dtype=np.uint64))
