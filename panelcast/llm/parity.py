"""Parity sketches of shingle sets: each shingle flips the bit indexed by its hash.

Shared shingles cancel out, so at any sketch width the Hamming distance between two sketches is at most the size of
their sets' symmetric difference. The similarity join uses the sparse sketch over all 2**64 positions, split into
segments that are summarised by the XOR of their set bit positions. Candidate pairs are then filtered using the same
sketch folded into a dense bit vector of a few bits per shingle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.arrays import (
    lengths_to_offsets,
    hash_rows,
    hash_windows,
    concat_ranges,
    list_sums,
    offsets_to_parent_indices,
    run_start_mask,
)
from panelcast.llm.words import hash_strings, split_words

_MIN_SEGMENTS = 128
_SEGMENTS_PER_DIFFERENCE = 1.75
_FOLDED_BITS_PER_SHINGLE = 8


class ShingleSets(NamedTuple):
    """The sorted, distinct 64-bit shingle hashes of each text in a batch."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def of(self, index: int) -> np.ndarray:
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]

    def subset(self, indices: np.ndarray) -> "ShingleSets":
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return ShingleSets(
            self.hashes[concat_ranges(self.bounds[indices], sizes)],
            lengths_to_offsets(sizes),
        )


class Segments(NamedTuple):
    """Non-zero sketch segments, each with its join key, set index (``owners``) and size band.

    ``spare`` is the number of that sketch's segments that prefix filtering may skip.
    """

    keys: np.ndarray
    owners: np.ndarray
    bands: np.ndarray
    spare: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's ``width``-word shingles after ASCII lower-casing.

    A text with fewer words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad between texts so that a short text still fills one shingle.
    padded = np.insert(
        hash_strings(words.vocabulary)[words.codes],
        np.repeat(words.bounds[1:], width),
        0,
    )
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = hash_windows(padded, width)[
        concat_ranges(words.bounds[:-1] + width * np.arange(len(texts)), sizes)
    ]
    offsets = lengths_to_offsets(sizes)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    distinct = run_start_mask(hashes)
    distinct[offsets[:-1][sizes > 0]] = True
    return ShingleSets(
        hashes[distinct], lengths_to_offsets(list_sums(distinct, offsets))
    )


def sketch_segments(sets: ShingleSets, min_percent: int) -> Segments:
    """Compute each set's join keys in its own size band and, if a match could be that large, in the next band.

    Band b covers sizes up to 2**b, and a pair is joined in the band of its larger set. If two sets differ by at most d
    shingles, at most d segments differ. By the pigeonhole principle, under any global ordering they share one of their
    first d + 1 segments (prefix filtering); ``spare`` counts the remaining segments.
    """
    sizes = sets.sizes
    own_bands = _size_band(sizes)
    max_bands = _size_band(sizes * 100 // min_percent)
    non_empty = np.flatnonzero(sizes)
    cross_band = np.flatnonzero(max_bands > own_bands)
    set_ids = np.append(non_empty, cross_band)
    bands = np.append(own_bands[non_empty], max_bands[cross_band])
    sketches = sets.subset(set_ids)
    max_match_size = np.minimum(1 << bands, sketches.sizes * 100 // min_percent)
    max_distance = _max_distance(sketches.sizes + max_match_size, min_percent)
    n_segments = np.maximum(
        _SEGMENTS_PER_DIFFERENCE * _max_distance(2 << bands, min_percent), _MIN_SEGMENTS
    )

    starts = run_start_mask(
        _scale_to_range(
            sketches.hashes, np.repeat(n_segments.astype(np.uint64), sketches.sizes)
        )
    )
    starts[sketches.bounds[:-1]] = True
    n_nonzero = list_sums(starts, sketches.bounds)
    n_skippable = n_nonzero - max_distance - 1
    # Rarely, a sketch has too few non-zero segments. Two of these may match only on zeros, so add a shared zero key.
    underfilled = np.flatnonzero(n_skippable < 0)
    digests = np.pad(
        np.bitwise_xor.reduceat(sketches.hashes, np.flatnonzero(starts)),
        (0, len(underfilled)),
    )
    sketch_ids = np.append(
        offsets_to_parent_indices(lengths_to_offsets(n_nonzero)), underfilled
    )
    return Segments(
        hash_rows([digests, bands[sketch_ids]]),
        set_ids[sketch_ids],
        bands[sketch_ids],
        n_skippable.clip(min=0)[sketch_ids],
    )


def all_links(
    sets: ShingleSets, labels: np.ndarray, min_percent: int
) -> list[tuple[int, int]]:
    """Return an edge between the labels of each pair of similar sets, skipping pairs with the same label."""
    return [
        (labels[left], labels[right])
        for left, right in _find_similar_sets(sets, labels, min_percent)
    ]


def spanning_links(
    sets: ShingleSets, labels: np.ndarray, min_percent: int
) -> list[tuple[int, int]]:
    """Link each label to the minimum label of its connected component in the ``all_links`` graph.

    Sets that are already in the same component are not compared.
    """
    components = labels.copy()
    for left, right in _find_similar_sets(sets, components, min_percent):
        low, high = sorted((components[left], components[right]))
        components[components == high] = low
    return [
        (label, min_label)
        for label, min_label in dict(zip(labels, components)).items()
        if label != min_label
    ]


def build_folded_sketches(sets: ShingleSets) -> np.ndarray:
    """Build a dense sketch of each set as one row of 64-bit words, sized for the largest set."""
    n_words = int(sets.sizes.max()) * _FOLDED_BITS_PER_SHINGLE // 64 + 1
    bit_indices = _scale_to_range(sets.hashes, np.uint64(64 * n_words))
    sketches = np.zeros(len(sets.sizes) * n_words, np.uint64)
    word_indices = offsets_to_parent_indices(sets.bounds) * n_words + (
        bit_indices >> 6
    ).view(np.int64)
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (bit_indices & 63))
    return sketches.reshape(-1, n_words)


def _find_similar_sets(
    sets: ShingleSets, labels: np.ndarray, min_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield verified similar pairs whose labels currently differ. The caller may merge labels between yields."""
    sizes = sets.sizes
    sketches = build_folded_sketches(sets)
    for left in range(len(labels) - 1):
        candidates = left + 1 + np.flatnonzero(labels[left + 1 :] != labels[left])
        distances = np.bitwise_count(sketches[candidates] ^ sketches[left]).sum(
            axis=1, dtype=np.int64
        )
        for right in candidates[
            distances <= _max_distance(sizes[candidates] + sizes[left], min_percent)
        ]:
            if labels[right] != labels[left] and _is_similar(
                sets.of(left), sets.of(right), min_percent
            ):
                yield left, right


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes, 1) - 1)[1].astype(np.int64)


def _max_distance(summed_sizes: np.ndarray, min_percent: int) -> np.ndarray:
    return summed_sizes * (100 - min_percent) // (100 + min_percent)


def _scale_to_range(hashes: np.ndarray, size: np.ndarray) -> np.ndarray:
    return (hashes >> 32) * size >> 32


def _is_similar(left: np.ndarray, right: np.ndarray, min_percent: int) -> bool:
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * intersection_size >= min_percent * (
        len(left) + len(right) - intersection_size
    )
