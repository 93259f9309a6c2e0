"""A Katz backoff language model (Katz, 1987) whose tables are partitioned across the cluster.

    P(w | h) = discounted(count(h w)) / total(count(h))    if the n-gram is in the table,
             = backoff(h) * P(w | h without its first word)    otherwise.

N-grams are stored in reverse word order: dropping the last field gives the lower-order n-gram, and dropping the first
gives the context. They are hash-partitioned on the full n-gram and deduplicated within each text block, so frequent
words and contexts do not cause skew.
"""

import json
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm.arrays import (
    factorize_prefixes,
    factorize_rows,
    factorize_sorted_rows,
    list_sums,
    take_rows,
)
from panelcast.llm.memory import release_memory
from panelcast.llm.parcels import (
    MESSAGE_SCHEMA,
    PARQUET_OPTIONS,
    Inbox,
    build_lookup_requests,
    block_wave_filters,
    map_messages,
    eager_shuffle_cleanup,
    gather,
    pack_single_message,
    lookup_sharded,
    message_scratch_folder,
    pack_messages,
    hash_partition,
    shard_wave_filters,
    small_arrow_batches,
)
from panelcast.llm.vocabulary import (
    BOUNDARY,
    Sharding,
    build_vocabulary,
    encode_blocks,
    read_blocks,
)
from panelcast.sources import folders
from panelcast.sources.scratch import materialize

# Counts above this threshold are not discounted.
MAX_DISCOUNTED_COUNT = 5
# A task's arrays use over 20x the size of its block's text. Shards are sized to use about the same amount of memory.
BLOCK_BYTES = 4 << 20
# For contexts with at most this many n-grams, the raw counts take less space than two floating-point partial sums.
_MAX_LISTED = 4
# Process shards in up to this many waves, so that no shuffle writes a second copy of the whole model to disk.
_MAX_SHARD_WAVES = 4
# Tokens per scoring chunk. Limits the size of the temporary arrays in the backoff recursion.
_SCORED_TOKENS = 16_384

_COUNTS_SCHEMA = MESSAGE_SCHEMA.append(
    pa.field("spectrum", pa.list_(pa.int64()))
).append(pa.field("uses", pa.int64()))
_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)


class KatzParameters(NamedTuple):
    """Global model parameters. ``discounts[n - 1][r]`` is the discount factor for an n-gram with count ``r``."""

    train_tokens: int
    n_words: int
    discounts: list[list[float]]
    unknown_mass: float

    @property
    def order(self) -> int:
        return len(self.discounts)

    def discounted(self, n: int, counts: np.ndarray) -> np.ndarray:
        return counts * np.take(self.discounts[n - 1], counts, mode="clip")


class KatzModel(NamedTuple):
    """A fitted model. ``ngrams`` stores each n-gram's words, count and log10 backoff weight, labelled ``<n>-grams``."""

    estimates: KatzParameters
    sharding: Sharding
    vocabulary: DataFrame
    ngrams: DataFrame


def fit_katz_model(
    docs: DataFrame,
    path: str,
    order: int = 3,
    shard_tokens: int = 625_000,
    block_bytes: int = BLOCK_BYTES,
) -> KatzModel:
    """Fit a model on the full ``text`` of every row and save it to ``path``, which must not already contain a model.

    Tokens are words, with A-Z lowercased, plus an end token that also serves as the first word's context. Low counts
    get Good-Turing discounting. All n-grams are stored, including singletons. Backoff weights normalize each context's
    probabilities to sum to 1 over the vocabulary plus a single unknown-word class.

    Null or empty text yields only the end token, duplicate rows are counted each time, and columns other than
    ``doc_id`` and ``text`` are ignored. If the input is empty, every token is unknown and has probability 1.
    """
    spark = docs.sparkSession
    with (
        eager_shuffle_cleanup(spark),
        message_scratch_folder(spark, "blocks") as blocks_scratch,
        message_scratch_folder(spark, "encoded") as encoded_scratch,
        message_scratch_folder(spark, "counts") as counts_scratch,
    ):
        blocks = blocks_scratch.keep(read_blocks(docs, block_bytes))
        sharding = Sharding.of(blocks, shard_tokens)
        with small_arrow_batches(spark):
            _table_writer(build_vocabulary(blocks, sharding)).parquet(
                f"{path}/vocabulary"
            )
            blocks = encoded_scratch.keep(
                encode_blocks(
                    blocks, _read_table(spark, f"{path}/vocabulary"), sharding
                )
            )
            blocks_scratch.discard()
            counts = counts_scratch.keep(
                _count_ngrams(blocks, order, sharding.n_shards)
            )
            encoded_scratch.discard()
            estimates = _estimate_parameters(counts, order)
            _write_with_backoff_weights(
                counts.select(MESSAGE_SCHEMA.names),
                estimates,
                sharding.n_shards,
                f"{path}/ngrams",
            )
    metadata = {"estimates": estimates._asdict(), "sharding": sharding._asdict()}
    folders.write_bytes(spark, f"{path}/model.json", json.dumps(metadata).encode())
    return load_katz_model(spark, path)


def load_katz_model(spark: SparkSession, path: str) -> KatzModel:
    metadata = json.loads(folders.read_bytes(spark, f"{path}/model.json"))
    tables = (_read_table(spark, f"{path}/{name}") for name in ("vocabulary", "ngrams"))
    return KatzModel(
        KatzParameters(**metadata["estimates"]),
        Sharding(**metadata["sharding"]),
        *tables,
    )


def score_documents(
    docs: DataFrame, model: KatzModel, waves: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` and ``score`` (log10 probability of its full ``text``).

    Each text block looks up its distinct n-grams in the model shards, then runs the backoff recursion for every token.
    Blocks are processed in up to ``waves`` sequential waves to reduce the disk space used by lookup requests and
    responses. Within each wave, shards are also processed in waves, so only part of the model is shuffled at a time.

    ``base_score`` is a baseline score from a unigram model with add-one smoothing. Null or empty text yields only the
    end token. Every row is scored, including duplicates and rows with a null id. Other columns are ignored.
    """
    spark, (estimates, sharding, vocabulary, ngrams) = docs.sparkSession, model
    layouts = {_ngram_label(n): (n, 2) for n in range(1, estimates.order + 1)}

    def request_ngrams(block: Inbox) -> Iterator[pa.RecordBatch]:
        for distinct, _ in _distinct_ngrams(
            block.records("tokens", 1)[0], estimates.order
        ):
            yield build_lookup_requests(
                _ngram_label(len(distinct)), distinct, sharding.n_shards, block.address
            )

    def score_block(block: Inbox) -> Iterator[pa.RecordBatch]:
        # Memory usage peaks in this step, so first release what earlier steps left allocated.
        release_memory()
        yield _score_block(block, estimates, sharding.n_shards)

    def score_wave(blocks: DataFrame) -> DataFrame:
        lanes = sharding.lanes_for(blocks)
        with message_scratch_folder(spark, "answers") as responses_scratch:
            with message_scratch_folder(spark, "questions") as requests_scratch:
                requests = requests_scratch.keep(
                    map_messages(blocks.where("label = 'tokens'"), request_ngrams)
                )
                responses = [
                    responses_scratch.keep(
                        lookup_sharded(
                            requests.where(in_wave),
                            ngrams.where(in_wave),
                            layouts,
                            lanes,
                        )
                    )
                    for in_wave in shard_wave_filters(
                        spark, sharding.n_shards, _MAX_SHARD_WAVES
                    )
                ]
            return materialize(
                gather(
                    reduce(DataFrame.union, responses, blocks),
                    score_block,
                    _SCORES_SCHEMA,
                ),
                "scores",
            )

    with (
        eager_shuffle_cleanup(spark),
        message_scratch_folder(spark, "blocks") as blocks_scratch,
        message_scratch_folder(spark, "encoded") as encoded_scratch,
    ):
        text_blocks = blocks_scratch.keep(read_blocks(docs, block_bytes))
        wave_filters = block_wave_filters(
            spark, text_blocks.where("label = 'tokens'").count(), waves
        )
        with small_arrow_batches(spark):
            encoded = [
                encoded_scratch.keep(
                    encode_blocks(text_blocks.where(in_wave), vocabulary, sharding)
                )
                for in_wave in wave_filters
            ]
            blocks_scratch.discard()
            return reduce(DataFrame.union, map(score_wave, encoded))


def good_turing_discounts(count_of_counts: list[int]) -> list[float]:
    """Return the Katz discount factor for each count up to ``MAX_DISCOUNTED_COUNT`` + 1.

    ``count_of_counts[r]`` is the number of n-grams seen ``r`` times. A sparse or heavily duplicated corpus can produce
    a factor outside (0, 1), in which case that count falls back to absolute discounting.
    """
    cutoff = MAX_DISCOUNTED_COUNT + 1
    freqs = np.array(count_of_counts[: cutoff + 1], float)
    counts = np.arange(1, cutoff)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = cutoff * freqs[cutoff] / freqs[1]
        discounts = ((counts + 1) * freqs[2:] / (counts * freqs[1:-1]) - correction) / (
            1 - correction
        )
    fallback = 1 - (freqs[1] + 1) / (freqs[1] + 2 * freqs[2] + 2) / counts
    return [
        1.0,
        *np.where((discounts > 0) & (discounts < 1), discounts, fallback).tolist(),
        1.0,
    ]


def _adjusted_context_total(context_counts):
    """Add 1 to frequent contexts to reserve mass for unseen words, as their continuations may all be undiscounted."""
    return context_counts + (context_counts > MAX_DISCOUNTED_COUNT)


def _ngram_label(n: int) -> str:
    return f"{n}-grams"


def _table_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(**PARQUET_OPTIONS)


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(MESSAGE_SCHEMA)).parquet(path)


def _distinct_ngrams(
    tokens: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield a block's distinct n-grams and the index of the n-gram ending at each token."""
    # Use 32-bit ids where possible, so that they stay in the CPU cache during indexing.
    id_dtype = np.int32 if tokens.max() < np.iinfo(np.int32).max else np.int64
    padded = np.pad(tokens.astype(id_dtype), (order - 1, 0), constant_values=BOUNDARY)
    history = np.lib.stride_tricks.sliding_window_view(padded, len(tokens))[::-1]
    for n, (first_indices, codes) in enumerate(factorize_prefixes(history), 1):
        yield take_rows(history[:n], first_indices), codes


def _count_ngrams(blocks: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Return n-gram counts in the model's layout, sorted by n-gram within each shard, with log backoff weights of 0."""

    def count_block(block: Inbox) -> Iterator[pa.RecordBatch]:
        for distinct, codes in _distinct_ngrams(block.records("tokens", 1)[0], order):
            within_document = (distinct[1:-1] != BOUNDARY).all(axis=0)
            counts = np.bincount(codes[1:], minlength=distinct.shape[1])
            records = take_rows(
                [*distinct, counts], np.flatnonzero(within_document & (counts > 0))
            )
            del distinct, counts
            yield pack_messages(
                _ngram_label(len(records) - 1),
                records,
                hash_partition(records[:-1], n_shards),
            )

    def merge_counts(shard: Inbox) -> Iterator[pa.RecordBatch]:
        for n in range(1, order + 1):
            records = shard.records(_ngram_label(n), n + 1)
            distinct, codes = factorize_rows(records[:n])
            counts = np.bincount(codes, records[n]).astype(np.int64)
            del records
            message = pack_single_message(
                _ngram_label(n),
                np.vstack([distinct, counts, np.zeros_like(counts)]),
                shard.address,
            )
            count_of_counts = np.bincount(
                counts.clip(max=MAX_DISCOUNTED_COUNT + 2),
                minlength=MAX_DISCOUNTED_COUNT + 3,
            )
            yield pa.record_batch(
                [*message.columns, [count_of_counts], [counts.sum()]],
                schema=_COUNTS_SCHEMA,
            )

    return gather(
        map_messages(blocks.where("label = 'tokens'"), count_block),
        merge_counts,
        _COUNTS_SCHEMA,
    )


def _estimate_parameters(counts: DataFrame, order: int) -> KatzParameters:
    count_of_counts = array(
        *(F.sum(col("spectrum")[count]) for count in range(MAX_DISCOUNTED_COUNT + 3))
    )
    totals = {
        label: stats
        for label, *stats in counts.groupBy("label")
        .agg(count_of_counts, F.sum("uses"))
        .collect()
    }
    if not totals:
        return KatzParameters(0, 0, [[1.0]] * order, 1.0)
    discounts = [
        good_turing_discounts(totals[_ngram_label(n)][0]) for n in range(1, order + 1)
    ]
    n_words_by_count, n_tokens = totals[_ngram_label(1)]
    leftover_count = sum(
        count * n_words * (1 - discount)
        for count, (n_words, discount) in enumerate(zip(n_words_by_count, discounts[0]))
    )
    return KatzParameters(
        n_tokens,
        sum(n_words_by_count),
        discounts,
        (_adjusted_context_total(n_tokens) - n_tokens + leftover_count)
        / _adjusted_context_total(n_tokens),
    )


def _lower_order_counts(counts: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Look up the lower-order count (earliest word dropped) for the n-grams in each shard."""

    def request_lower_order(shard: Inbox) -> Iterator[pa.RecordBatch]:
        for n in range(2, order + 1):
            lower_ngrams, _ = factorize_sorted_rows(
                shard.records(_ngram_label(n), n + 2)[: n - 1]
            )
            yield build_lookup_requests(
                _ngram_label(n - 1), lower_ngrams, n_shards, shard.address
            )

    layouts = {_ngram_label(n): (n, 2) for n in range(1, order)}
    return lookup_sharded(
        map_messages(counts, request_lower_order),
        counts.where(col("label") != _ngram_label(order)),
        layouts,
    )


def _write_with_backoff_weights(
    counts: DataFrame, estimates: KatzParameters, n_shards: int, path: str
) -> None:
    """Compute backoff weights and write the n-gram table to ``path``.

    backoff(h) = (1 - sum of P(w | h)) / (1 - sum of P(w | shorter h)), summing over the stored continuations w of h.
    """

    def read_counts(shard: Inbox, n: int) -> tuple[np.ndarray, np.ndarray]:
        records = shard.records(_ngram_label(n), n + 2)[:-1]
        if n == 1:
            return records, np.full(records.shape[1], estimates.train_tokens)
        lower_ngrams, codes = factorize_sorted_rows(records[: n - 1])
        return (
            records,
            shard.answers(_ngram_label(n - 1), 2, lower_ngrams, n_shards)[0][codes],
        )

    def emit_partial_masses(shard: Inbox) -> Iterator[pa.RecordBatch]:
        for n in range(2, estimates.order + 1):
            records, lower_counts = read_counts(shard, n)
            contexts, codes = factorize_rows(records[1:n])
            masses = estimates.discounted(n, records[n]), estimates.discounted(
                n - 1, lower_counts
            )
            sums = [np.bincount(codes, mass).view(np.int64) for mass in masses]
            is_rare = np.bincount(codes) <= _MAX_LISTED
            aggregated = np.vstack([field[~is_rare] for field in (*contexts, *sums)])
            continuations = take_rows(
                [*records[1:], lower_counts], np.flatnonzero(is_rare[codes])
            )
            for name, payload in (
                ("masses", aggregated),
                ("continuations", continuations),
            ):
                yield pack_messages(
                    f"{name} of {n - 1}",
                    payload,
                    hash_partition(payload[:-2], n_shards),
                    shard.address,
                )

    def read_masses(shard: Inbox, n: int) -> np.ndarray:
        continuations = shard.records(f"continuations of {n}", n + 2)
        continuations[n] = estimates.discounted(n + 1, continuations[n]).view(np.int64)
        continuations[n + 1] = estimates.discounted(n, continuations[n + 1]).view(
            np.int64
        )
        return np.hstack([shard.records(f"masses of {n}", n + 2), continuations])

    def compute_backoff_weights(shard: Inbox) -> Iterator[pa.RecordBatch]:
        for n in range(1, estimates.order):
            records, lower_counts = read_counts(shard, n)
            masses = read_masses(shard, n)
            # Every context is also a stored n-gram, and those are sorted, so its factorized code is its record index.
            indices = factorize_rows(np.hstack([records[:n], masses[:n]]))[1][
                records.shape[1] :
            ]
            mass, lower_mass = (
                np.bincount(indices, field.view(float), records.shape[1])
                for field in masses[n:]
            )
            backoff = np.log10(
                (1 - mass / _adjusted_context_total(records[n]))
                / (1 - lower_mass / _adjusted_context_total(lower_counts))
            )
            yield pack_single_message(
                _ngram_label(n),
                np.vstack([records, backoff.view(np.int64)]),
                shard.address,
            )

    spark = counts.sparkSession
    is_highest_order = col("label") == _ngram_label(estimates.order)
    with message_scratch_folder(spark, "masses") as scratch:
        responses = scratch.keep(_lower_order_counts(counts, estimates.order, n_shards))
        partial_masses = scratch.keep(
            gather(counts.union(responses), emit_partial_masses)
        )
        # Highest-order n-grams are never contexts, so they need no backoff weights and are written without a shuffle.
        context_responses = responses.where(
            ~col("label").startswith(_ngram_label(estimates.order - 1))
        )
        inputs = (
            counts.where(~is_highest_order)
            .union(context_responses)
            .union(partial_masses)
        )
        for index, in_wave in enumerate(
            shard_wave_filters(spark, n_shards, _MAX_SHARD_WAVES)
        ):
            _table_writer(
                gather(inputs.where(in_wave), compute_backoff_weights)
            ).parquet(path, "append" if index else "error", "label")
    _table_writer(counts.where(is_highest_order)).parquet(path, "append", "label")


def _score_block(
    block: Inbox, estimates: KatzParameters, n_shards: int
) -> pa.RecordBatch:
    (tokens,), (doc_ids, has_id) = block.records("tokens", 1), block.records("docs", 2)
    doc_offsets = np.flatnonzero(tokens == BOUNDARY)
    n_tokens = len(tokens)
    # Per order: each distinct n-gram's count and log backoff weight, and the index of the n-gram ending at each token.
    counts = [np.array([estimates.train_tokens])]
    backoffs = [np.zeros(1)]
    ngram_codes = [np.broadcast_to(0, n_tokens)]
    for distinct, codes in _distinct_ngrams(tokens, estimates.order):
        count, backoff = block.answers(
            _ngram_label(len(distinct)), 2, distinct, n_shards
        )
        counts.append(
            count.astype(np.int32 if count.max() < np.iinfo(np.int32).max else np.int64)
        )
        ngram_codes.append(codes)
        if len(distinct) < estimates.order:
            backoffs.append(backoff.view(float).copy())
        del distinct, count, backoff

    def log_probability(n: int, positions: np.ndarray) -> np.ndarray:
        if n == 0:
            return np.full(len(positions), np.log10(estimates.unknown_mass))
        count = counts[n].take(ngram_codes[n][positions])
        contexts = ngram_codes[n - 1][positions - 1]
        result = np.empty(len(positions))
        is_seen = count > 0
        result[is_seen] = np.log10(
            estimates.discounted(n, count[is_seen])
            / _adjusted_context_total(counts[n - 1].take(contexts[is_seen]))
        )
        result[~is_seen] = backoffs[n - 1].take(contexts[~is_seen]) + log_probability(
            n - 1, positions[~is_seen]
        )
        return result

    word_counts = counts[1].take(ngram_codes[1][1:])
    base_scores = np.log10(
        (word_counts + 1) / (estimates.train_tokens + estimates.n_words + 1)
    )
    chunks = (
        np.arange(start, min(start + _SCORED_TOKENS, n_tokens))
        for start in range(1, n_tokens, _SCORED_TOKENS)
    )
    per_token = (
        word_counts > 0,
        base_scores,
        np.concatenate([log_probability(estimates.order, chunk) for chunk in chunks]),
    )
    sums = [list_sums(values, doc_offsets) for values in per_token]
    return pa.record_batch(
        [pa.array(doc_ids, mask=has_id == 0), np.diff(doc_offsets), *sums],
        schema=_SCORES_SCHEMA,
    )
