"""Encode full texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from panelcast.llm.memory import release_memory
from panelcast.llm.words import Words, regex_matches, split_words

# Printable Latin-1, which all Unicode libraries normalise, lower-case and classify identically.
_PLAIN_WORD_PATTERN = r"^[!-~\x{A1}-\x{FF}]+$"
_PIECES_PER_CALL = 256
# Words and token ids use far more memory as Python objects, so only this many are materialised at a time.
_CHUNK_SIZE = 2048


class Encoder:
    """Produces the same token ids as ``Tokenizer.encode`` without adding special tokens.

    A lower-casing BPE with an end-of-word suffix never merges across whitespace. For such a tokenizer, each distinct
    word is pre-tokenized only once and each distinct pre-token is BPE-encoded only once, which is several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._piece_pattern = None
        match json.loads(tokenizer_json):
            case {
                "normalizer": {
                    "normalizers": [
                        {"type": "NFC"},
                        {"pattern": {"Regex": r"\s+"}},
                        {"type": "Lowercase"},
                    ]
                },
                "pre_tokenizer": {
                    "pretokenizers": [
                        {"behavior": "Removed", "invert": True} as split_config,
                        {"use_regex": False},
                    ]
                },
                "model": {"end_of_word_suffix": str(suffix), "vocab": vocabulary},
                "added_tokens": added_tokens,
            }:
                self._piece_pattern = split_config["pattern"]["Regex"]
                self._end_ids = np.array(
                    [
                        token_id
                        for token, token_id in vocabulary.items()
                        if token.endswith(suffix)
                    ]
                )
                self._special_strings = [token["content"] for token in added_tokens]
                self._merger = Tokenizer(self._tokenizer.model)
                byte_level = self._tokenizer.pre_tokenizer[1]
                self._merger.pre_tokenizer = pre_tokenizers.Sequence(
                    [pre_tokenizers.CharDelimiterSplit(" "), byte_level]
                )

    def encode(self, texts: pa.Array, words: Words) -> pa.ListArray:
        """Return the token ids of each text. ``words`` must be the same ``texts`` split into words."""
        if self._piece_pattern is None:
            return _encode_each(self._tokenizer, np.asarray(texts))
        is_plain = regex_matches(words.vocabulary, _PLAIN_WORD_PATTERN)
        for special_token in self._special_strings:
            is_plain = is_plain & ~np.asarray(
                pc.match_substring(words.vocabulary, special_token)
            )
        fallback_ids = _encode_each(
            self._tokenizer, _iter_strings(words.vocabulary.filter(~is_plain))
        )
        encoded = pa.concat_arrays(
            [fallback_ids, self._encode_plain(words.vocabulary.filter(is_plain))]
        )
        release_memory()
        return _concat_word_tokens(
            encoded.take(
                np.where(
                    is_plain,
                    len(fallback_ids) + is_plain.cumsum(),
                    (~is_plain).cumsum(),
                )
                - 1
            ),
            words,
        )

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        pre_tokens = split_words(
            pc.replace_substring_regex(
                pc.utf8_lower(words), self._piece_pattern, r"\0 "
            )
        )
        release_memory()
        ids = _encode_each(
            self._merger,
            map(
                " ".join,
                batched(_iter_strings(pre_tokens.vocabulary), _PIECES_PER_CALL),
            ),
        ).values
        end_offsets = np.flatnonzero(np.isin(ids, self._end_ids, kind="table")) + 1
        return _concat_word_tokens(
            pa.ListArray.from_arrays(np.append(0, end_offsets), ids), pre_tokens
        )


def _encode_each(tokenizer: Tokenizer, texts: Iterable[str]) -> pa.ListArray:
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts
    )
    chunks = batched(
        (np.array(encoding.ids, np.uint32) for encoding in encodings), _CHUNK_SIZE
    )
    list_type = pa.list_(pa.uint32())
    return pa.concat_arrays(
        [pa.array([], list_type), *(pa.array(chunk, list_type) for chunk in chunks)]
    )


def _iter_strings(strings: pa.Array) -> Iterator[str]:
    for start in range(0, len(strings), _CHUNK_SIZE):
        yield from np.asarray(strings.slice(start, _CHUNK_SIZE))


def _concat_word_tokens(vocab_token_ids: pa.ListArray, words: Words) -> pa.ListArray:
    word_token_ids = vocab_token_ids.take(words.codes)
    return pa.ListArray.from_arrays(
        word_token_ids.offsets.take(words.bounds), word_token_ids.values
    )
