"""Tests for the array operations on the n-gram hot path."""

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import arrays, parcels


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
@pytest.mark.parametrize("top", [1, 7, 6000, 2**40])
def test_factorize_prefixes_matches_numpy_unique(size, top):
    rng = np.random.default_rng(size)
    columns = rng.choice(rng.integers(0, top, 12), (4, size))
    for n, (first_indices, ranks) in enumerate(arrays.factorize_prefixes(columns), 1):
        _, expected_indices, expected_ranks = np.unique(
            columns[:n], axis=1, return_index=True, return_inverse=True
        )
        assert (first_indices.tolist(), ranks.tolist()) == (
            expected_indices.tolist(),
            expected_ranks.tolist(),
        )


def test_rows_with_unique_prefixes_are_not_sorted_again(monkeypatch):
    columns = np.random.default_rng(0).integers(0, 500, (3, 20_000))
    sort_sizes = []
    sort_order = arrays.sort_order
    monkeypatch.setattr(
        arrays,
        "sort_order",
        lambda keys: sort_sizes.append(len(keys)) or sort_order(keys),
    )
    np.testing.assert_array_equal(
        arrays.factorize_rows(columns)[0], np.unique(columns, axis=1)
    )
    assert sum(sort_sizes) < 1.2 * 20_000


@pytest.mark.parametrize(
    ("n_keys", "n_wanted"), [(0, 0), (0, 9), (9, 0), (1, 9), (4000, 9000)]
)
def test_key_lookup_handles_bucket_collisions(n_keys, n_wanted):
    lookup_keys = np.random.default_rng(0).integers(0, 2 * n_keys + 1, n_wanted)
    indices = parcels._find_key_indices(
        arrays.hash_integers(lookup_keys), arrays.hash_integers(np.arange(n_keys))
    )
    np.testing.assert_array_equal(
        indices, np.where(lookup_keys < n_keys, lookup_keys, -1)
    )


@pytest.mark.parametrize("ascending", [False, True])
def test_records_round_trip_at_any_byte_width(ascending):
    rng = np.random.default_rng(0)
    addresses = rng.integers(0, 8, 3000)
    records = np.stack(
        [rng.integers(-(2**63), 2**63, 3000), 256**addresses, 256**addresses - 1]
    )
    if ascending:
        records[0].sort()
    large_batch = parcels.pack_messages("a", records, addresses, 2)
    small_batch = parcels.pack_messages("a", records[:, :20], addresses[:20], 1)
    messages = pa.Table.from_batches(
        [large_batch, parcels.pack_messages("b", records[:1], addresses), small_batch]
    )
    for address in range(8):
        inbox = parcels.Inbox(
            address, messages.filter(messages["address"].to_numpy() == address)
        )
        expected = np.hstack(
            [
                records[:, :20][:, addresses[:20] == address],
                records[:, addresses == address],
            ]
        )
        np.testing.assert_array_equal(inbox.records("a", 3), expected)
