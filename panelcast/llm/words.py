"""Utilities for batching and tokenizing text within Spark tasks."""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm.arrays import lengths_to_offsets, list_sums, run_start_mask
from panelcast.llm.columns import sanitize_text
from panelcast.llm.memory import release_memory

SLICE_BYTES = 4 << 20


class Words(NamedTuple):
    """The words in a batch of texts, dictionary-encoded so that each distinct word is processed once."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def total(self, vocabulary_values: ArrayLike) -> np.ndarray:
        """Sum word values for each text, given one value per vocabulary entry."""
        return list_sums(np.asarray(vocabulary_values)[self.codes], self.bounds)


def split_words(texts: pa.Array) -> Words:
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    # Leading or trailing whitespace produces an empty token.
    empty_code = pc.index(encoded.dictionary, "").as_py()
    if empty_code < 0:
        return Words(encoded.dictionary, codes, offsets)
    is_word = codes != empty_code
    codes = codes[is_word]
    vocabulary = encoded.dictionary.filter(pc.not_equal(encoded.dictionary, ""))
    return Words(
        vocabulary,
        codes - (codes > empty_code),
        lengths_to_offsets(list_sums(is_word, offsets)),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = np.asarray(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def regex_matches(strings: pa.Array, pattern: str) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(strings, pattern))


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return slices of about ``target_bytes`` each to bound task memory. Individual texts are never split."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    starts = np.flatnonzero(run_start_mask(byte_offsets // target_bytes)).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(texts)])
    ]


def add_text_metrics(
    df: DataFrame,
    text_col: str,
    schema: pa.Schema,
    metrics_fn: Callable[[pa.Array], Mapping[str, ArrayLike]],
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``metrics_fn`` to slices of ``text_col``."""

    @arrow_udf(from_arrow_schema(schema))
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_bytes(texts):
                yield pa.RecordBatch.from_pydict(
                    metrics_fn(texts[chunk]), schema
                ).to_struct_array()
        release_memory()

    # The inline generator blocks predicate pushdown, so a later filter on the metrics cannot evaluate the UDF twice.
    return df.drop(*schema.names).select(
        "*", inline(array(compute_metrics(sanitize_text(text_col))))
    )
