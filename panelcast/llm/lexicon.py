"""A lexicon of toxic words and word stems, learned from labelled documents in any language."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, avg, col, sqrt, when
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm.arrays import offsets_to_parent_indices, run_start_mask
from panelcast.llm.words import split_words, slice_by_bytes

NUM_FOLDS = 5

# Digits and symbols that stand in for letters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_STEM_LENGTHS = (3, 4, 5, 6, 7)
_CONFIDENCE_Z = 3.0
# A document gets full weight for a term occurring at least once per this many words, and proportionally less otherwise.
_WORDS_PER_VOTE = 100
_VOTES_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "fold": pa.int32(),
        "toxic": pa.float64(),
        "total": pa.float64(),
    }
)


class Lexicon(NamedTuple):
    """Terms and their per-fold weights. Stems end in ``*``.

    ``weights[k]`` is fitted with fold ``k`` held out, and ``weights[NUM_FOLDS]`` on all rows.
    """

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, normalized_words: pa.Array, fold: int) -> np.ndarray:
        """Look up weights for normalized words. The first row is for whole words, then one row per stem length."""
        term_indices = (
            pc.index_in(_extract_terms(normalized_words), self.terms)
            .fill_null(-1)
            .to_numpy()
        )
        return np.append(self.weights[fold], 0.0)[term_indices].reshape(
            1 + len(_STEM_LENGTHS), len(normalized_words)
        )


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words, decode leetspeak and strip non-letters to undo obfuscation such as ``1d.i0t``."""
    normalized = pc.utf8_rtrim(pc.utf8_lower(words.cast(pa.string())), "$@")
    for leet_char, letter in _LEETSPEAK_MAP.items():
        normalized = pc.replace_substring(normalized, leet_char, letter)
    return pc.replace_substring_regex(normalized, r"[^\pL\pM]+", "")


def fit_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Select the ``max_terms`` terms most predictive of toxicity in ``examples`` (``text``, ``label``, ``fold``).

    A term's weight is the Wilson lower bound of the toxic rate among documents that contain it. The weight is 0 unless
    that bound is well above the base rate and most documents with the term are toxic. Long documents contain many
    terms by chance, so they are down-weighted for terms that they rarely use.
    """
    base_rate = examples.agg(avg("label")).first()[0] or 0.0
    counts = examples.mapInArrow(_count_documents, from_arrow_schema(_VOTES_SCHEMA))

    def out_of_fold_weight(fold: int) -> Column:
        toxic, total = (
            F.sum(when(col("fold") != fold, col(name))) for name in ("toxic", "total")
        )
        margin = _CONFIDENCE_Z * sqrt(
            toxic * (total - toxic) / total + _CONFIDENCE_Z**2 / 4
        )
        lower_bound = (toxic + _CONFIDENCE_Z**2 / 2 - margin) / (
            total + _CONFIDENCE_Z**2
        )
        return when(
            (2 * toxic > total) & (lower_bound > base_rate + (1 - base_rate) / 8),
            lower_bound,
        ).otherwise(0.0)

    term_weights = counts.groupBy("term").agg(
        array(*map(out_of_fold_weight, range(NUM_FOLDS + 1))).alias("weights")
    )
    max_weight = array_max("weights")
    top_terms = (
        term_weights.where(max_weight > 0)
        .orderBy(max_weight.desc(), "term")
        .take(max_terms)
    )
    weights = np.array([row.weights for row in top_terms], float).reshape(
        len(top_terms), NUM_FOLDS + 1
    )
    return Lexicon(pa.array([row.term for row in top_terms], pa.string()), weights.T)


def _extract_terms(words: pa.Array) -> pa.Array:
    stems = [
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), "", "*")
        for n in _STEM_LENGTHS
    ]
    return pa.concat_arrays([words, *stems])


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], 1 << 20):
            rows = batch[row_slice]
            words = split_words(rows["text"])
            terms = _extract_terms(
                normalize_words(words.vocabulary)
            ).dictionary_encode()
            terms_by_word = terms.indices.to_numpy().reshape(
                1 + len(_STEM_LENGTHS), len(words.vocabulary)
            )
            doc_term_keys = np.sort(
                offsets_to_parent_indices(words.bounds) << 32
                | terms_by_word[:, words.codes],
                axis=None,
            )
            starts = np.flatnonzero(run_start_mask(doc_term_keys))
            doc_indices, term_codes = np.divmod(doc_term_keys[starts], 1 << 32)
            votes = _vote_weights(
                np.diff(starts, append=len(doc_term_keys)), words.counts[doc_indices]
            )
            term_fold_keys = (
                term_codes * NUM_FOLDS + rows["fold"].to_numpy()[doc_indices]
            )
            total = np.bincount(term_fold_keys, votes)
            toxic = np.bincount(
                term_fold_keys, votes * rows["label"].to_numpy()[doc_indices]
            )
            seen_keys = np.flatnonzero(total)
            term = terms.dictionary.take(seen_keys // NUM_FOLDS)
            fold = (seen_keys % NUM_FOLDS).astype(np.int32)
            yield pa.record_batch(
                [term, fold, toxic[seen_keys], total[seen_keys]], schema=_VOTES_SCHEMA
            )


def _vote_weights(term_counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Compute vote weights, rounded up to multiples of 1/1024 so that floating-point sums are order-independent."""
    return np.ceil(np.minimum(term_counts * _WORDS_PER_VOTE / n_words, 1) * 1024) / 1024
