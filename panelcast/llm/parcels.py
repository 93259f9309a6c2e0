"""Batched shuffles of billions of small integer records.

Spark's per-row overhead exceeds the few bytes of an n-gram, so each task packs all its records for one destination
``address`` into a single row (a message), and Spark groups the messages by address. Records are stored as int64
matrices of shape ``(n_fields, n_records)``; a ``label`` identifies the record type.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm.arrays import (
    lengths_to_offsets,
    hash_rows,
    run_start_mask,
    sort_order,
)
from panelcast.llm.memory import settle_worker
from panelcast.sources.scratch import ScratchFolder

MESSAGE_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "sender": pa.int64(),
        "n_records": pa.int64(),
        "compressed": pa.bool_(),
        "body": pa.binary(),
        "label": pa.string(),
    }
)
# By default Parquet writes 100 rows to a page before checking its size, and it compresses pages in off-heap buffers.
PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}
# More addresses mean smaller messages. Below this mean record count, bodies are uncompressed slices of one buffer.
_MIN_COMPRESSED_RECORDS = 64
_DELTA_ENCODING_FLAG = 128
# The smallest values that need two bytes, three bytes and so on.
_WIDTH_LIMITS = 256 ** np.arange(1, 8, dtype=np.uint64)
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Inbox:
    """The messages for one address, read in sender order."""

    def __init__(self, address: int, messages: pa.Table) -> None:
        self.address = address
        self._bodies = messages["body"]
        # Keep the bodies separate so that filtering and sorting do not copy them.
        self._parcels = messages.drop_columns("body").append_column(
            "place", pa.array(np.arange(len(messages)))
        )

    def records(self, label: str, n_fields: int) -> np.ndarray:
        messages = self._labelled(label)
        sizes, compressed, indices = (
            messages[name].to_numpy() for name in ("n_records", "compressed", "place")
        )
        offsets = lengths_to_offsets(sizes)
        records = np.zeros((n_fields, offsets[-1]), np.int64)
        decompressor = zstandard.ZstdDecompressor()
        for index, start, stop in np.column_stack([indices, offsets[:-1], offsets[1:]])[
            compressed
        ].tolist():
            _decompress(
                self._bodies[index].as_py(), records[:, start:stop], decompressor
            )
        if not compressed.all():
            uncompressed = np.frombuffer(
                b"".join(self._bodies.take(indices[~compressed]).to_numpy()), np.int64
            )
            records[:, np.repeat(~compressed, sizes)] = uncompressed.reshape(
                -1, n_fields
            ).T
        return records

    def answers(
        self, label: str, n_fields: int, keys: np.ndarray, n_shards: int
    ) -> np.ndarray:
        """Return the ``lookup_sharded`` results for the ``keys`` that this address requested."""
        indices = np.empty(keys.shape[1], np.int32)
        indices[sort_order(hash_partition(keys, n_shards))] = np.arange(
            len(indices), dtype=np.int32
        )
        return self.records(f"{label}!", n_fields).take(indices, axis=1)

    def answer(self, label: str, values: np.ndarray) -> pa.RecordBatch:
        requests = self._labelled(f"{label}?")
        offsets = lengths_to_offsets(requests["n_records"].to_numpy())
        return _build_message_batch(
            f"{label}!", values, offsets, requests["sender"].to_numpy(), self.address
        )

    def _labelled(self, label: str) -> pa.Table:
        return self._parcels.filter(pc.equal(self._parcels["label"], label)).sort_by(
            "sender"
        )


def hash_partition(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return ((hash_rows(keys) >> 32) * np.uint64(n_shards) >> 32).view(np.int64)


def pack_messages(
    label: str, records: np.ndarray, addresses: np.ndarray, sender: int = 0
) -> pa.RecordBatch:
    """Pack the records into one message per destination address."""
    order = sort_order(addresses)
    addresses = addresses[order]
    starts = np.flatnonzero(run_start_mask(addresses))
    return _build_message_batch(
        label,
        records.take(order, axis=1),
        np.append(starts, len(order)),
        addresses[starts],
        sender,
    )


def pack_single_message(
    label: str, records: np.ndarray, address: int
) -> pa.RecordBatch:
    """Pack all the records into a single message."""
    return _build_message_batch(
        label, records, np.array([0, records.shape[1]]), np.array([address]), address
    )


def build_lookup_requests(
    label: str, keys: np.ndarray, n_shards: int, sender: int
) -> pa.RecordBatch:
    """Build the ``lookup_sharded`` request messages for the given distinct keys."""
    return pack_messages(f"{label}?", keys, hash_partition(keys, n_shards), sender)


def map_messages(
    messages: DataFrame, handler: Callable[[Inbox], Iterable[pa.RecordBatch]]
) -> DataFrame:
    """Apply ``handler`` to each message individually, without a shuffle, and return the messages it emits."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, address in enumerate(batch["address"].to_pylist()):
                yield from handler(Inbox(address, pa.table(batch.slice(index, 1))))

    return messages.mapInArrow(process_batches, from_arrow_schema(MESSAGE_SCHEMA))


def gather(
    messages: DataFrame,
    handler: Callable[[Inbox], Iterable[pa.RecordBatch]],
    schema: pa.Schema = MESSAGE_SCHEMA,
) -> DataFrame:
    """Group messages by address and any columns outside ``MESSAGE_SCHEMA``, then apply ``handler`` to each group."""

    def process_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        inbox = Inbox(key[0].as_py(), group)
        settle_worker()
        return pa.Table.from_batches(handler(inbox), schema)

    extra_columns = [
        name for name in messages.columns if name not in MESSAGE_SCHEMA.names
    ]
    return messages.groupBy("address", *extra_columns).applyInArrow(
        process_group, from_arrow_schema(schema)
    )


def lookup_sharded(
    requests: DataFrame,
    table: DataFrame,
    layouts: Mapping[str, tuple[int, int]],
    n_salts: int = 1,
) -> DataFrame:
    """Answer ``questions`` from a table that is partitioned by ``shard_of`` its keys. Absent keys get zeros.

    ``layouts`` gives each label's numbers of key and value fields. Each shard serves its questions in ``lanes`` groups.
    """

    def handle_requests(inbox: Inbox) -> Iterator[pa.RecordBatch]:
        for label, (n_keys, n_values) in layouts.items():
            entries = inbox.records(label, n_keys + n_values)
            keys = hash_rows(entries[:n_keys])
            values = np.pad(entries[n_keys:], ((0, 0), (0, 1)))
            del entries
            indices = _find_key_indices(
                hash_rows(inbox.records(f"{label}?", n_keys)), keys
            )
            yield inbox.answer(label, values.take(indices, axis=1))

    requests = requests.withColumn("lane", pmod(F.hash("sender"), lit(n_salts)))
    table = table.withColumn("lane", explode(sequence(lit(0), lit(n_salts - 1))))
    return gather(requests.unionByName(table), handle_requests)


def message_scratch_folder(spark: SparkSession, label: str) -> ScratchFolder:
    return ScratchFolder(spark, label, PARQUET_OPTIONS)


def shard_wave_filters(
    spark: SparkSession, n_shards: int, max_turns: int
) -> list[Column]:
    """Return one filter per wave, splitting the shards into evenly sized ranges.

    With ``eager_shuffle_cleanup``, only one wave's shuffle files are on disk at a time.
    """
    n_waves = _count_waves(spark, n_shards, max_turns)
    bounds = [n_shards * wave // n_waves for wave in range(n_waves + 1)]
    return [
        col("address").between(start, stop - 1)
        for start, stop in zip(bounds, bounds[1:])
    ]


def block_wave_filters(
    spark: SparkSession, n_blocks: int, max_turns: int
) -> list[Column]:
    """Like ``shard_wave_filters``, but for blocks, whose addresses hold the partition id in the upper 32 bits."""
    n_waves = _count_waves(spark, n_blocks, max_turns)
    return [
        expr(f"pmod(shiftright(address, 32) + address, {n_waves}) = {wave}")
        for wave in range(n_waves)
    ]


def count_records(messages: DataFrame, label: str) -> int:
    return messages.where(col("label") == label).agg(F.sum("n_records")).first()[0] or 0


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes an action's shuffle files as soon as the action finishes."""
    return _temporary_conf(spark, _SHUFFLE_CLEANUP_KEY, "true")


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context that limits Arrow batches sent to Python to 1 MB, avoiding large off-heap JVM buffers."""
    return _temporary_conf(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "1m")


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def _count_waves(spark: SparkSession, n_addresses: int, max_turns: int) -> int:
    """Return the number of waves, capped so that each has enough addresses to keep the cores busy."""
    return max(
        1,
        min(max_turns, math.ceil(n_addresses / spark.sparkContext.defaultParallelism)),
    )


def _find_key_indices(probe_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each ``probe_keys`` hash in the distinct ``keys``, or -1 if it is missing.

    A direct-mapped table indexed by the low hash bits resolves most lookups. Only keys evicted by a collision need a
    general-purpose hash table.
    """
    if not len(keys):
        return np.full(len(probe_keys), -1)
    mask = (2 << len(keys).bit_length()) - 1
    key_indices = np.arange(len(keys), dtype=np.int32)
    table = np.zeros(mask + 1, np.int32)
    slots = keys.view(np.int64) & mask
    table[slots] = key_indices
    evicted = np.flatnonzero(table.take(slots) != key_indices)
    indices = table.take(probe_keys.view(np.int64) & mask)
    del table, slots
    unresolved = np.flatnonzero(keys.take(indices) != probe_keys)
    fallback_indices = pc.index_in(
        probe_keys.take(unresolved), pa.array(keys.take(evicted))
    ).fill_null(-1)
    indices[unresolved] = np.append(evicted, -1).take(fallback_indices)
    return indices


def _build_message_batch(
    label: str,
    records: np.ndarray,
    offsets: np.ndarray,
    addresses: np.ndarray,
    sender: int,
) -> pa.RecordBatch:
    n_messages = len(addresses)
    compressed = records.shape[1] >= _MIN_COMPRESSED_RECORDS * n_messages
    if compressed:
        bodies = _compress(records, offsets) if n_messages else []
    else:
        byte_offsets = pa.py_buffer(
            (offsets * records.itemsize * len(records)).astype(np.int32)
        )
        bodies = pa.Array.from_buffers(
            pa.binary(),
            n_messages,
            [None, byte_offsets, pa.py_buffer(records.T.tobytes())],
        )
    senders, flags, labels = (
        pa.repeat(value, n_messages) for value in (sender, compressed, label)
    )
    return pa.record_batch(
        [addresses, senders, np.diff(offsets), flags, bodies, labels],
        schema=MESSAGE_SCHEMA,
    )


def _compress(records: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Encode each message as a header of field byte widths, then each field's byte planes in separate zstd blocks.

    If the first field is sorted within every message, it is delta-encoded and ``_DELTA_ENCODING_FLAG`` is set on its
    width.
    """
    fields, starts = list(records), offsets[:-1]
    non_decreasing = fields[0][1:] >= fields[0][:-1]
    non_decreasing[starts[1:] - 1] = True
    if is_sorted := bool(non_decreasing.all()):
        fields[0] = np.ediff1d(records[0], to_begin=0)
        fields[0][starts] = records[0, starts]
    max_values = np.array(
        [np.maximum.reduceat(field.view(np.uint64), starts) for field in fields]
    )
    widths = 1 + np.searchsorted(_WIDTH_LIMITS, max_values, "right")
    # Split into byte planes once for the whole batch, so each message only takes slices.
    planes = [
        [field.view(np.uint8)[byte::8].copy().data for byte in range(width)]
        for field, width in zip(fields, widths.max(axis=1))
    ]
    del fields

    params = zstandard.ZstdCompressionParameters.from_level(
        1, min_match=7, hash_log=8, window_log=17
    )
    compressor = zstandard.ZstdCompressor(compression_params=params)
    bodies = []
    for (start, stop), field_widths in zip(
        pairwise(offsets.tolist()), widths.T.tolist()
    ):
        stream = compressor.compressobj(size=sum(field_widths) * (stop - start))
        parts = [
            bytes(
                [field_widths[0] + _DELTA_ENCODING_FLAG * is_sorted, *field_widths[1:]]
            )
        ]
        for field_planes, width in zip(planes, field_widths):
            for plane in field_planes[:width]:
                parts += stream.compress(plane[start:stop]), stream.flush(
                    zstandard.COMPRESSOBJ_FLUSH_BLOCK
                )
        bodies.append(b"".join([*parts, stream.flush()]))
    return bodies


def _decompress(
    body: bytes, records: np.ndarray, decompressor: zstandard.ZstdDecompressor
) -> None:
    planes = iter(
        np.frombuffer(decompressor.decompress(body[len(records) :]), np.uint8).reshape(
            -1, records.shape[1]
        )
    )
    for field, width in zip(records, body):
        field[:] = next(planes)
        field_bytes = field.view(np.uint8)
        for byte in range(1, width % _DELTA_ENCODING_FLAG):
            field_bytes[byte::8] = next(planes)
    if body[0] >= _DELTA_ENCODING_FLAG:
        records[0].cumsum(out=records[0])
