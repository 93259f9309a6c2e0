"""Encode texts as blocks of word ids, using a sharded vocabulary that is never collected to the driver.

A block is two messages with the same address: ``docs`` holds each document's id and a not-null flag, and ``tokens``
holds a leading ``BOUNDARY``, then each document's words followed by a ``BOUNDARY``. Words are keyed by a 64-bit hash.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm.columns import sanitize_text
from panelcast.llm.memory import release_memory
from panelcast.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    build_lookup_requests,
    count_records,
    map_messages,
    gather,
    pack_single_message,
    lookup_sharded,
    pack_messages,
    hash_partition,
)
from panelcast.llm.words import hash_strings, split_words, slice_by_bytes

UNKNOWN, BOUNDARY, _FIRST_WORD = 0, 1, 2


class Sharding(NamedTuple):
    """A shard layout: the number of shards and the target number of text tokens per shard."""

    n_shards: int
    shard_tokens: int

    @classmethod
    def of(cls, blocks: DataFrame, shard_tokens: int) -> "Sharding":
        return cls(
            max(1, math.ceil(count_records(blocks, "tokens") / shard_tokens)),
            shard_tokens,
        )

    def lanes_for(self, blocks: DataFrame) -> int:
        return max(
            1,
            round(
                count_records(blocks, "tokens") / (self.n_shards * self.shard_tokens)
            ),
        )


def read_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize ASCII-lowercased texts into blocks. Tokens index a third message, the block-local vocabulary ``words``."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[chunk]
            for batch in batches
            for chunk in slice_by_bytes(batch["text"], block_bytes)
        )
        for address, rows in enumerate(slices, TaskContext.get().partitionId() << 32):
            words = split_words(pc.ascii_lower(rows["text"]))
            word_counts = np.bincount(words.codes)
            frequency_order = np.argsort(-word_counts)
            codes = np.insert(
                (np.argsort(frequency_order) + _FIRST_WORD)[words.codes],
                words.bounds,
                BOUNDARY,
            )
            entries = np.stack(
                [hash_strings(words.vocabulary).view(np.int64), word_counts]
            )
            yield pack_single_message(
                "docs",
                np.stack([rows["doc_id"].fill_null(0), rows["doc_id"].is_valid()]),
                address,
            )
            yield pack_single_message(
                "words", entries.take(frequency_order, axis=1), address
            )
            yield pack_single_message("tokens", codes[None], address)
            del words, codes
            release_memory()

    texts_df = docs.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts_df.mapInArrow(tokenize_partition, from_arrow_schema(MESSAGE_SCHEMA))


def build_vocabulary(blocks: DataFrame, sharding: Sharding) -> DataFrame:
    """Assign an id to each word. Each shard ranks its words by frequency, so common words get ids that compress well."""

    def partition_word_counts(block: Inbox) -> Iterator[pa.RecordBatch]:
        words = block.records("words", 2)
        yield pack_messages(
            "words", words, hash_partition(words[:1], sharding.n_shards)
        )

    def assign_ids(shard: Inbox) -> Iterator[pa.RecordBatch]:
        hashes, word_counts = shard.records("words", 2)
        hashes, inverse_indices = np.unique(hashes, return_inverse=True)
        hashes = hashes[
            np.argsort(-np.bincount(inverse_indices, word_counts), kind="stable")
        ]
        ids = _FIRST_WORD + shard.address + sharding.n_shards * np.arange(len(hashes))
        yield pack_single_message("ids", np.stack([hashes, ids]), shard.address)

    return gather(
        map_messages(blocks.where("label = 'words'"), partition_word_counts), assign_ids
    )


def encode_blocks(
    blocks: DataFrame, vocabulary: DataFrame, sharding: Sharding
) -> DataFrame:
    """Map the tokens from ``read_blocks`` to vocabulary ids, using ``UNKNOWN`` for out-of-vocabulary words."""

    def request_ids(block: Inbox) -> Iterator[pa.RecordBatch]:
        yield build_lookup_requests(
            "ids", block.records("words", 2)[:1], sharding.n_shards, block.address
        )

    def encode(block: Inbox) -> Iterator[pa.RecordBatch]:
        (ids,) = block.answers(
            "ids", 1, block.records("words", 2)[:1], sharding.n_shards
        )
        yield pack_single_message("docs", block.records("docs", 2), block.address)
        yield pack_single_message(
            "tokens",
            np.append([UNKNOWN, BOUNDARY], ids)[block.records("tokens", 1)],
            block.address,
        )

    requests = map_messages(blocks.where("label = 'words'"), request_ids)
    return gather(
        blocks.union(
            lookup_sharded(
                requests, vocabulary, {"ids": (1, 1)}, sharding.lanes_for(blocks)
            )
        ),
        encode,
    )
