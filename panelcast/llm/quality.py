"""Line-level quality filtering: remove low-quality lines, then reject documents that lose too much text."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelcast.llm.arrays import (
    lengths_to_offsets,
    hash_windows,
    is_duplicated,
    list_sums,
    offsets_to_parent_indices,
    hash_integers,
)
from panelcast.llm.words import Words, add_text_metrics, regex_matches, split_words

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_PUNCTUATION_PATTERN = r"[^\pL\pM\pN]"
_SENTENCE_END_PATTERN = r"""[.!?…:;؟।]["'”’»)\]]*$|[。！？]"""
_MENU_SEPARATOR_PATTERN = r"^[|>»›·•/]+$"
# Phrases typical of consent banners, legal footers and calls to action.
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_punctuation_lines",
    "n_navigation_lines",
    "n_boilerplate_lines",
    "lost_chars",
)
_RESULT_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _COUNT_COLUMNS), ("clean_text", pa.string())]
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``clean_documents``."""

    max_mark_share: float = 0.25
    max_separator_share: float = 0.2
    max_notice_words: int = 20
    max_lost_share: float = 0.5
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add each document's ``clean_text``, the ``kept`` flag and the underlying quality metrics, without a shuffle.

    A line of ``text`` is removed if it fails any of these rules, each counted in ``n_<rule>_lines``:

    - punctuation: it has no sentence ending, or punctuation and symbols exceed ``max_mark_share`` of its characters;
    - navigation: separators such as ``|`` exceed ``max_separator_share`` of its words;
    - boilerplate: it duplicates an earlier line (``n_dup_lines``), or contains a boilerplate phrase and has at most
      ``max_notice_words`` words.

    ``base_failed`` flags documents rejected regardless of cleaning: those with fewer than ``min_words`` words, or with
    over ``max_repeat_percent`` of their words in repeated n-grams (``n_repeat_words``). Any other document is kept
    unless ``lost_chars``, the character count of its removed words, exceeds ``max_lost_share`` of its ``word_chars``.

    Null or empty text has zero counts and is rejected. Blank lines are preserved. Texts are never truncated, and each
    row is evaluated independently, including duplicates. Other columns pass through unless their names collide with an
    output column.
    """
    metrics_df = add_text_metrics(
        docs, "text", _RESULT_SCHEMA, partial(_clean_texts, rules=rules)
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | is_repetitive
    within_loss_limit = col("lost_chars") <= rules.max_lost_share * col("word_chars")
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )


def _clean_texts(texts: pa.Array, rules: QualityRules) -> dict:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.values
    offsets = lines_by_doc.offsets.to_numpy()
    words = split_words(lines)
    n_chars = words.total(pc.utf8_length(words.vocabulary))

    is_duplicate = _is_duplicate_line(lines, offsets) & (words.counts > 0)
    fails_punctuation = _fails_punctuation(words, n_chars, rules)
    is_navigation = (
        words.total(regex_matches(words.vocabulary, _MENU_SEPARATOR_PATTERN))
        > rules.max_separator_share * words.counts
    )
    is_boilerplate = is_duplicate | _is_boilerplate_notice(
        lines, words.counts <= rules.max_notice_words
    )
    keep_mask = ~(fails_punctuation | is_navigation | is_boilerplate)

    line_metrics = {
        "n_words": words.counts,
        "word_chars": n_chars,
        "n_symbols": words.total(
            pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN)
        ),
        "n_dup_lines": is_duplicate,
        "n_punctuation_lines": fails_punctuation,
        "n_navigation_lines": is_navigation,
        "n_boilerplate_lines": is_boilerplate,
        "lost_chars": n_chars * ~keep_mask,
    }
    clean_lines = pa.ListArray.from_arrays(
        lengths_to_offsets(list_sums(keep_mask, offsets)),
        lines.filter(keep_mask).cast(pa.string()),
    )
    return {
        **{name: list_sums(values, offsets) for name, values in line_metrics.items()},
        "n_repeat_words": _count_repeated_ngram_words(
            words.codes, words.bounds[offsets], rules.repeat_window
        ),
        "clean_text": pc.binary_join(clean_lines, "\n"),
    }


def _fails_punctuation(
    words: Words, n_chars: np.ndarray, rules: QualityRules
) -> np.ndarray:
    n_sentence_ends = words.total(
        regex_matches(words.vocabulary, _SENTENCE_END_PATTERN)
    )
    # Exclude sentence-ending punctuation so that short sentences are not penalised.
    n_punctuation = (
        words.total(pc.count_substring_regex(words.vocabulary, _PUNCTUATION_PATTERN))
        - n_sentence_ends
    )
    return (words.counts > 0) & (
        (n_sentence_ends == 0) | (n_punctuation > rules.max_mark_share * n_chars)
    )


def _is_boilerplate_notice(lines: pa.Array, is_short: np.ndarray) -> np.ndarray:
    is_notice = np.zeros(len(lines), bool)
    is_notice[is_short] = regex_matches(
        lines.filter(is_short), f"(?i){'|'.join(_BOILERPLATE_PHRASES)}"
    )
    return is_notice


def _is_duplicate_line(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    keys = (
        offsets_to_parent_indices(offsets) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _count_repeated_ngram_words(
    codes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    doc_indices = offsets_to_parent_indices(offsets)
    starts = np.flatnonzero(
        np.arange(len(codes)) + ngram_size <= offsets[1:][doc_indices]
    )
    ngram_hashes = hash_windows(hash_integers(codes), ngram_size)[
        starts
    ] ^ hash_integers(doc_indices[starts])
    repeated_starts = starts[is_duplicated(ngram_hashes)]
    in_repeated_ngram = np.zeros(len(codes), bool)
    for shift in range(ngram_size):
        in_repeated_ngram[repeated_starts + shift] = True
    return list_sums(in_repeated_ngram, offsets)
