"""BM25 inverted index over one shard of documents, using the shard's own documents as queries."""

import string

import numpy as np
import pyarrow.compute as pc

from panelcast.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_parent_indices,
)
from panelcast.llm.words import Words

_K1, _B = 1.2, 0.75
# For terms in more than 1/N of the documents, adding a dense row of weights is faster than traversing the postings.
_COMMON_TERM_DIVISOR = 16


class Bm25Index:
    """BM25 index with per-shard term statistics. Terms are lowercased words with surrounding punctuation stripped."""

    def __init__(self, words: Words) -> None:
        self._n_docs = len(words.counts)
        normalized_vocab = pc.ascii_trim(
            pc.utf8_lower(words.vocabulary), string.punctuation
        ).dictionary_encode()
        doc_bits = self._n_docs.bit_length()
        keys = (normalized_vocab.indices.to_numpy().astype(np.int64) << doc_bits)[
            words.codes
        ]
        keys |= offsets_to_parent_indices(words.bounds)
        keys, term_freqs = np.unique(keys, return_counts=True)
        terms = (keys >> doc_bits).astype(np.int32)
        self._docs = (keys & (1 << doc_bits) - 1).astype(np.int32)

        self._doc_counts = np.bincount(
            terms, minlength=len(normalized_vocab.dictionary)
        )
        self._starts = lengths_to_offsets(self._doc_counts)
        idf = np.log1p(
            (self._n_docs - self._doc_counts + 0.5) / (self._doc_counts + 0.5)
        ).astype(np.float32)
        length_norm = (
            _K1 * (1 - _B + _B * words.counts / max(words.counts.mean(), 1))
        ).astype(np.float32)
        term_freqs = term_freqs.astype(np.float32)
        self._weights = (
            idf[terms] * term_freqs * (_K1 + 1) / (term_freqs + length_norm[self._docs])
        )

        self._is_common = self._doc_counts > max(
            self._n_docs // _COMMON_TERM_DIVISOR, 1
        )
        self._rows, common_mask = self._is_common.cumsum() - 1, self._is_common[terms]
        self._common_weights = np.zeros(
            (self._is_common.sum(), self._n_docs), np.float32
        )
        self._common_weights[
            self._rows[terms[common_mask]], self._docs[common_mask]
        ] = self._weights[common_mask]

        shared_mask = (self._doc_counts > 1)[terms]
        keys = np.sort(
            self._docs[shared_mask].astype(np.int64) << 32 | terms[shared_mask]
        )
        self._query_terms = keys.astype(np.int32)
        self._query_bounds = np.searchsorted(keys, np.arange(self._n_docs + 1) << 32)

    def neighbours(self, seed: int, eligible_mask: np.ndarray) -> np.ndarray:
        """Return the eligible documents that share a term with ``seed``, by descending BM25 score over all its terms."""
        terms = self._query_terms[
            self._query_bounds[seed] : self._query_bounds[seed + 1]
        ]
        if not len(terms):
            return np.empty(0, np.int64)
        common_terms = terms[self._is_common[terms]]
        rare_terms = terms[~self._is_common[terms]]
        postings = concat_ranges(self._starts[rare_terms], self._doc_counts[rare_terms])
        scores = self._common_weights[self._rows[common_terms]].sum(axis=0)
        scores += np.bincount(
            self._docs[postings], self._weights[postings], self._n_docs
        )
        matches = np.flatnonzero(eligible_mask & (scores > 0))
        # Positive floats sort like their bit patterns, and sorting packed values is much faster than a stable ``argsort``.
        return (
            np.sort(-scores[matches].view(np.int32).astype(np.int64) << 32 | matches)
            & (1 << 32) - 1
        )
