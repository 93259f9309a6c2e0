"""Language identification using one Bloom filter of character n-grams per language.

The filters are bit-sliced: each cell stores one bit per language, so ANDing the cells that an n-gram hashes to gives a
bitmask of all languages that contain it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, desc, explode, expr, shiftright

from panelcast.llm.arrays import hash_windows, hash_integers
from panelcast.llm.columns import sanitize_text
from panelcast.llm.memory import with_memory_release
from panelcast.llm.words import add_text_metrics, split_words, slice_by_bytes
from panelcast.sources.scratch import ScratchFolder

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_NUM_HASHES = 3
_HALF_BITS = 31
# Each word expands to dozens of n-grams, so words are processed in chunks of this size.
_CHUNK_WORDS = 4096
_PREDICTION_SCHEMA = pa.schema([("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced Bloom filters, with languages sorted by training data size in descending order.

    Bit ``i % 8`` of ``cells[i // 8]`` is the filter for ``languages[i]``.
    """

    languages: tuple[str, ...]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    def classify(self, texts: pa.Array) -> dict:
        words = split_words(texts)
        counts = np.hstack(
            [
                self._tally(words.vocabulary[chunk])
                for chunk in _chunk_slices(len(words.vocabulary))
            ]
        )
        n_ngrams = words.total(counts[-1])
        best_index = np.full(len(texts), -1)
        best_score = np.full(len(texts), -np.inf)
        for index, false_positive_rate in enumerate(self.false_positive_rates):
            hit_rate = words.total(counts[index]) / np.maximum(n_ngrams, 1)
            score = (hit_rate - false_positive_rate) / max(
                1 - false_positive_rate, np.finfo(float).eps
            )
            is_better = (score > best_score) & (n_ngrams > 0)
            best_index[is_better], best_score[is_better] = index, score[is_better]
        return {
            "lang_pred": np.array([*self.languages, UNDETERMINED], object)[best_index],
            "score": best_score.clip(0, 1),
        }

    def _tally(self, vocabulary: pa.Array) -> np.ndarray:
        """Count each word's n-gram matches per language. The last row holds each word's total n-gram count."""
        ngrams, word_indices = _hash_char_ngrams(vocabulary)
        probes = _bloom_indices(ngrams, ngrams >> _HALF_BITS, self.cells.shape[1])
        masks = np.bitwise_and.reduce(
            [self.cells.take(probe, axis=1) for probe in probes]
        )
        matches = (
            masks[index // 8] >> index % 8 & 1 for index in range(len(self.languages))
        )
        return np.array(
            [
                np.bincount(word_indices, flags, len(vocabulary))
                for flags in (*matches, None)
            ],
            np.int32,
        )


def fit_language_filters(
    docs: DataFrame, n_cells: int = 1 << 22, min_relative_rate: float = 0.25
) -> LanguageBloomFilters:
    """Fit the filters on the full ``text`` of every row with a non-null ``lang``, including duplicate rows.

    In a large corpus, quotations and label noise make every n-gram appear in every language. An n-gram is therefore
    added to a filter only if its rate in that language is at least ``min_relative_rate`` times its highest rate in any
    language.

    Only the filters are collected to the driver: ``n_cells`` bits for each of at most ``MAX_LANGUAGES`` languages. If
    no labelled text contains a letter, the result has no languages.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    partial_counts = labelled.mapInArrow(
        with_memory_release(_count_ngrams), "lang string, ngram long, uses long"
    )
    with ScratchFolder(docs.sparkSession, "ngrams") as scratch:
        counts = scratch.keep(
            partial_counts.groupBy("lang", "ngram").agg(F.sum("uses").alias("uses"))
        )
        lang_totals = counts.groupBy("lang").agg(F.sum("uses").alias("size"))
        languages = tuple(
            row.lang
            for row in lang_totals.orderBy(desc("size"), "lang").take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"The column lang holds more than {MAX_LANGUAGES} languages."
            )

        rates = counts.join(broadcast(lang_totals), "lang").withColumn(
            "rate", col("uses") / col("size")
        )
        rates = rates.withColumn(
            "top_rate", F.max("rate").over(Window.partitionBy("ngram"))
        )
        selected_ngrams = rates.filter(
            col("rate") >= min_relative_rate * col("top_rate")
        )
        probes = array(
            *_bloom_indices(col("ngram"), shiftright("ngram", _HALF_BITS), n_cells)
        )
        bitmaps = (
            selected_ngrams.select("lang", explode(probes).alias("cell"))
            .groupBy("lang", expr("cell div 64").alias("word"))
            .agg(expr("bit_or(shiftleft(1L, int(cell % 64)))").alias("bits"))
            .toArrow()
        )

    cells = np.zeros((-(-len(languages) // 8), n_cells), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for index, language in enumerate(languages):
        lang_bitmap = bitmaps.filter(pc.field("lang") == language)
        packed = np.zeros(-(-n_cells // 64), "<i8")
        packed[lang_bitmap["word"].to_numpy()] = lang_bitmap["bits"].to_numpy()
        bits = np.unpackbits(packed.view(np.uint8), count=n_cells, bitorder="little")
        cells[index // 8] |= bits << index % 8
        fill_ratios[index] = bits.mean()
    return LanguageBloomFilters(languages, cells, fill_ratios**_NUM_HASHES)


def identify_languages(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Add ``lang_pred``, the language matching the most n-grams in the full ``text``, and its hit rate as ``score``.

    Hit rates are corrected for each filter's false positive rate, and ties go to the language with more training data.
    The result is ``und`` with score 0 if the text is null or has no letters, or if the filters have no languages. Rows
    are classified independently, including duplicates. Other columns pass through unless they share an output's name.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(vars(filters))
    return add_text_metrics(
        docs,
        "text",
        _PREDICTION_SCHEMA,
        lambda texts: LanguageBloomFilters(**broadcast_filters.value).classify(texts),
    )


def _bloom_indices(ngram_hash, high_bits, n_cells: int) -> list:
    """Compute Bloom filter cell indices by double hashing. Accepts Spark columns or NumPy arrays."""
    return [
        (ngram_hash + probe * (2 * high_bits + 1)) % n_cells
        for probe in range(_NUM_HASHES)
    ]


def _chunk_slices(n_words: int) -> list[slice]:
    return [
        slice(start, start + _CHUNK_WORDS)
        for start in range(0, max(n_words, 1), _CHUNK_WORDS)
    ]


def _hash_char_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of every space-padded run of letters, and the vocabulary index of each n-gram's word."""
    letters = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"^\pM+|[^\pL\pM]\PL*", " "
    )
    code_points = np.frombuffer(
        f" {' '.join(np.asarray(letters))}".encode("utf-32-le"), np.uint32
    )
    word_indices = np.repeat(
        np.arange(len(letters)), pc.utf8_length(letters).to_numpy() + 1
    )
    code_points = np.pad(
        code_points[: len(word_indices)],
        (0, _MAX_NGRAM_LENGTH),
        constant_values=ord(" "),
    )
    is_letter = code_points != ord(" ")
    hashes = hash_integers(code_points)

    starts = [np.flatnonzero(is_letter), np.flatnonzero(is_letter[:-1] | is_letter[1:])]
    for inner_offset in range(1, _MAX_NGRAM_LENGTH - 1):
        starts.append(starts[-1][is_letter[starts[-1] + inner_offset]])
    ngrams = np.concatenate(
        [
            hash_windows(hashes, width)[positions]
            for width, positions in enumerate(starts, 1)
        ]
    )
    return (ngrams >> 64 - 2 * _HALF_BITS).view(np.int64), word_indices[
        np.concatenate(starts)
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in slice_by_bytes(texts):
                words = split_words(texts[row_slice])
                counts = np.bincount(words.codes)
                chunks = (
                    _ngram_frequencies(words.vocabulary[chunk], counts[chunk])
                    for chunk in _chunk_slices(len(counts))
                )
                ngrams, counts = _sum_by_ngram(*map(np.concatenate, zip(*chunks)))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "ngram": ngrams,
                        "uses": counts,
                    }
                )


def _ngram_frequencies(
    vocabulary: pa.Array, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, word_indices = _hash_char_ngrams(vocabulary)
    return _sum_by_ngram(ngrams, word_counts[word_indices])


def _sum_by_ngram(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(ngrams).dictionary_encode()
    return encoded.dictionary.to_numpy(), np.bincount(encoded.indices, counts).astype(
        np.int64
    )
