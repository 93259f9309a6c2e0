"""FracMinHash sketches, which keep every shingle hash in the lowest ``1 / scale`` of the hash range.

Each shingle is sampled independently of the surrounding text. As a result, sketch size grows with text length, the
sketch of a union is the union of the sketches, and a paragraph's containment is estimated as accurately against a book
as against another paragraph. This module uses only built-in Spark expressions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    encode,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from panelcast.llm.columns import WORD_PATTERN, sanitize_text

DEFAULT_SCALE = 8
SHINGLE_CHARS = 10
_MAX_HASH = (1 << 63) - 1
# Hashes at or below this threshold are kept at every scale up to 1,024.
_LOW_HASH_THRESHOLD = _MAX_HASH >> 10
# UTF-32 is fixed-width, so a shingle can be sliced by offset without scanning the preceding text.
_BYTES_PER_CHAR = 4


def fingerprint_documents(
    docs: DataFrame, scale: int = DEFAULT_SCALE, shingle_chars: int = SHINGLE_CHARS
) -> DataFrame:
    """Add a ``sketch`` column computed from the full ``text``, without a shuffle.

    Duplicate rows, and texts that differ only in case and whitespace, get identical sketches. Null or empty text gives
    an empty sketch, and a text with ``n`` distinct shingles does so with probability ``(1 - 1 / scale) ** n``.
    Other columns pass through, but an existing ``sketch`` column is overwritten.
    """
    return docs.withColumn(
        "sketch", sketch(sanitize_text("text"), scale, shingle_chars)
    )


def sketch(
    text: Column, scale: int = DEFAULT_SCALE, shingle_chars: int = SHINGLE_CHARS
) -> Column:
    """Return the sampled shingle hashes of a text in ascending order.

    A shingle starts at every character, so even a few words produce many shingles. A non-empty text shorter than one
    shingle gets a single low hash of the full text, which distinguishes it from other short texts.
    """
    width = _BYTES_PER_CHAR * shingle_chars

    def hash_shingles(encoded: Column) -> Column:
        n_bytes = octet_length(encoded)
        starts = sequence(lit(1), n_bytes - width + 1, lit(_BYTES_PER_CHAR))
        hashes = transform(
            starts,
            lambda start: xxhash64(substring(encoded, start, width)).bitwiseAND(
                _MAX_HASH
            ),
        )
        fallback = array(xxhash64(encoded).bitwiseAND(_LOW_HASH_THRESHOLD))
        return (
            when(n_bytes >= width, hashes)
            .when(n_bytes > 0, fallback)
            .otherwise(array())
        )

    encoded = encode(
        array_join(regexp_extract_all(lower(text), lit(WORD_PATTERN), 0), " "), "UTF-32"
    )
    return sort_array(
        array_distinct(downsample_sketch(_bind_once(encoded, hash_shingles), scale))
    )


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """Downsample a sketch to a larger ``scale``. Sketches must have the same scale to be compared or merged."""
    return F.filter(hashes, lambda value: value <= _MAX_HASH // scale)


def merge_sketches(left: Column, right: Column) -> Column:
    """Return the sketch of the union of both texts' shingles."""
    return sort_array(array_union(left, right))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``.

    An empty ``query`` sketch gives no evidence of overlap: it scores 1 if ``reference`` is also empty, and 0 otherwise.
    """
    overlap_ratio = try_divide(size(array_intersect(query, reference)), size(query))
    return coalesce(overlap_ratio, (size(reference) == 0).cast("double"))


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a single string, with 16 hexadecimal digits per hash."""
    return array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, binding ``value`` to a variable so Spark does not recompute it in each lambda call."""
    return transform(array(value), func)[0]
