"""NumPy helpers shared by the executor-side code of several operators.

Ragged lists are stored as one flat array plus ``offsets``: list ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each integer. Distinct integers never collide."""
    hashes = values.astype(np.uint64)
    hashes += _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash of each row across equal-length 64-bit columns."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = hashes * _GOLDEN_GAMMA + column.view(np.uint64)
    return hash_integers(hashes)


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window of ``window_size`` hashes starting at each position. Trailing windows are zero-padded."""
    windows = hashes.copy()
    for step in range(1, window_size):
        windows *= _GOLDEN_GAMMA
        windows[:-step] += hashes[step:]
    return hash_integers(windows)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.result_type(lengths, np.int64))
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def list_sums(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), np.result_type(flat, np.int64))
    sums[non_empty] = np.add.reduceat(flat, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return is_run_start


def is_duplicated(hashes: np.ndarray) -> np.ndarray:
    """Return a mask marking every element that occurs more than once."""
    order = np.argsort(hashes)
    sorted_mask = ~run_start_mask(hashes[order])
    sorted_mask[:-1] |= sorted_mask[1:]
    duplicate_mask = np.empty(len(hashes), bool)
    duplicate_mask[order] = sorted_mask
    return duplicate_mask


def sort_order(keys: np.ndarray) -> np.ndarray:
    """Stably argsort non-negative integers. Sorting values is much faster, so indices are packed into them if they fit."""
    max_key = int(keys.max(initial=0))
    index_bits = len(keys).bit_length()
    if max_key.bit_length() <= 16:
        # NumPy sorts integers of up to 16 bits in linear time.
        return np.argsort(keys.astype(np.min_scalar_type(max_key)), kind="stable")
    if max_key.bit_length() + index_bits > 64:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.uint64)
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed.view(np.int64)


def factorize_prefixes(
    columns: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each prefix of the non-negative columns, yield each distinct row's first index and each row's dense rank.

    Only the second column requires a full sort. Later columns sort only the rows that are still tied.
    """
    first_column, *remaining_columns = columns
    first_indices, ranks = _factorize_keys(first_column)
    yield first_indices, ranks
    order = is_run_start = None
    for column in remaining_columns:
        base = np.int64(column.max(initial=0)) + 1
        if order is None:
            order, is_run_start = _argsort_with_run_starts(ranks * base + column)
        else:
            tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
            tied_rows = order.take(tied)
            tied_order, is_run_start[tied] = _argsort_with_run_starts(
                np.cumsum(is_run_start.take(tied)) * base + column.take(tied_rows)
            )
            order[tied] = tied_rows.take(tied_order)
            del tied, tied_rows, tied_order
        ranks = _dense_ranks(order, is_run_start)
        yield order.compress(is_run_start), ranks


def factorize_rows(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of non-negative columns in ascending order, and each row's dense rank."""
    *_, (first_indices, ranks) = factorize_prefixes(columns)
    return columns.take(first_indices, axis=1), ranks


def factorize_sorted_rows(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``factorize_rows``, for rows that are already sorted in ascending order."""
    is_run_start = np.any([run_start_mask(column) for column in columns], axis=0)
    return (
        columns.compress(is_run_start, axis=1),
        np.cumsum(is_run_start, dtype=np.int32) - 1,
    )


def take_rows(columns: Sequence[np.ndarray], row_indices: np.ndarray) -> np.ndarray:
    """Gather the given rows of 64-bit columns into one matrix, without allocating an intermediate copy of it."""
    result = np.empty((len(columns), len(row_indices)), np.int64)
    for index, column in enumerate(columns):
        result[index] = column.take(row_indices)
    return result


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct key's first index and each key's dense rank. Small keys use a lookup table instead of a sort."""
    n_keys = len(keys)
    dense_keys = keys.astype(np.int64)
    large_indices = np.flatnonzero(keys >= n_keys)
    dense_keys[large_indices] = n_keys + _dense_ranks(
        *_argsort_with_run_starts(keys.take(large_indices))
    )
    first_indices = np.full(dense_keys.max(initial=0) + 1, n_keys, np.int32)
    np.minimum.at(first_indices, dense_keys, np.arange(n_keys, dtype=np.int32))
    distinct_keys = np.flatnonzero(first_indices < n_keys)
    ranks = np.empty_like(first_indices)
    ranks[distinct_keys] = np.arange(len(distinct_keys), dtype=np.int32)
    return first_indices.take(distinct_keys), ranks.take(dense_keys)


def _argsort_with_run_starts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of the keys and the ``run_start_mask`` of the sorted keys."""
    order = sort_order(keys)
    return order, run_start_mask(keys.take(order))


def _dense_ranks(order: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return ranks
