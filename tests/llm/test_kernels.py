"""Property-based tests comparing executor-side kernels with naive reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rillworks.llm.kernels import bwt, set_trie
from rillworks.llm.kernels.ragged import Ragged, sizes_to_offsets, iter_slices
from rillworks.llm.kernels.words import shingle_sets
from tests.llm import models

hypothesis_settings = settings(deadline=None, max_examples=150)
texts = st.lists(st.none() | st.text("aA \n\x00é", max_size=40), max_size=8)


@hypothesis_settings
@given(texts)
def test_texts_round_trip_through_slicing_and_stacking(values):
    parts = [
        Ragged.from_arrow(part)
        for part in iter_slices(pa.array(values, pa.string()), 16)
    ]
    assert Ragged.stack(parts).to_arrow().to_pylist() == [
        (text or "").encode() for text in values
    ]


@hypothesis_settings
@given(texts, st.integers(1, 4))
def test_hashed_shingles_preserve_intersection_sizes(values, width):
    hashed = [set(row) for row in shingle_sets(pa.array(values, pa.string()), width)]
    raw = [models.shingles(text, width) for text in values]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in raw for b in raw
    ]


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)), min_size=1
    ),
    st.integers(1, 100),
    st.sets(st.integers(0, 9)),
)
def test_trie_finds_similar_sets_whose_first_shared_token_is_a_start_token(
    entries, percent, start_tokens
):
    sets = [tokens for tokens, _ in entries]
    sizes = np.array([len(tokens) + n_omitted for tokens, n_omitted in entries])
    rows = Ragged(
        np.concatenate([*map(sorted, sets)]), sizes_to_offsets([*map(len, sets)])
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(set_trie, "_TABLE_CELLS", 30)
        matches = [
            *set_trie.SetTrie(rows, sizes).similar(
                rows, sizes, percent, np.array([*start_tokens])
            )
        ]
    expected = [
        (i, j)
        for i, left in enumerate(sets)
        for j, right in enumerate(sets)
        if 100 * len(left & right)
        >= percent * (sizes[i] + sizes[j] - len(left & right))
        and min(left & right) in start_tokens
    ]
    assert sorted((i, j) for i, probes in matches for j in probes) == expected


@hypothesis_settings
@given(
    st.lists(st.text("ab\x00", min_size=1, max_size=30), min_size=1), st.integers(1, 25)
)
def test_bwt_merge_matches_global_rotation_sort(shards, depth):
    def get_sorted_prefixes(shard: str) -> list[str]:
        return sorted((shard * (depth + 1))[i : i + depth] for i in range(len(shard)))

    arrays = [np.frombuffer(shard.encode(), np.uint8) for shard in shards]
    transforms = [array[bwt.sort_rotations(array, depth) - 1] for array in arrays]
    interleave, lcp_lengths = bwt.merge_transforms(transforms, depth)

    prefix_iters = [iter(get_sorted_prefixes(shard)) for shard in shards]
    merged = [next(prefix_iters[shard]) for shard in interleave]
    assert merged == sorted(merged)
    for previous, current, length in zip(merged, merged[1:], lcp_lengths[1:].tolist()):
        assert previous[:length] == current[:length]
        assert length == depth or previous[length] != current[length]


@hypothesis_settings
@given(
    st.lists(st.tuples(st.integers(0, 1), st.integers(-5, 5)), min_size=6, max_size=80)
)
def test_finds_min_owner_per_window_across_shards(byte_owner_pairs):
    text, owners = (np.array(column) for column in zip(*byte_owner_pairs))
    owners[-5:] = np.iinfo(np.int64).max
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bwt, "SHARD_BYTES", 16)
        min_owners = bwt.min_owner_per_window(text.astype(np.uint8), owners, 6)
    windows = [tuple(text[i : i + 6]) for i in range(len(text) - 5)]
    expected = [
        min(owner for owner, other in zip(owners, windows) if other == window)
        for window in windows
    ]
    assert min_owners[:-5].tolist() == expected
