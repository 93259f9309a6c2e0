"""Sequence packing that groups lexically similar documents into the same training sequence."""

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    count_distinct,
    expr,
    first,
    flatten,
    floor,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from panelcast.llm.arrays import lengths_to_offsets
from panelcast.llm.bm25 import Bm25Index
from panelcast.llm.columns import sanitize_text
from panelcast.llm.memory import release_memory
from panelcast.llm.tokens import Encoder
from panelcast.llm.words import hash_strings, split_words
from panelcast.session import get_shuffle_partitions
from panelcast.sources.scratch import materialize

MAX_PHASES = 1 << 20
SHARD_BYTES = 12 << 20
_RUN_LENGTH = 1024
# The JVM receives each batch of pieces in a single off-heap buffer.
_BATCH_PIECES = 256
_PIECES_SCHEMA = """doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long,
    copy long"""


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    window: int = 2048,
    shard_bytes: int = SHARD_BYTES,
    phase: Column | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split it into pieces that fill sequences of ``window`` tokens.

    Documents are hash-partitioned into shards of about ``shard_bytes``, each with its own BM25 index. A sequence starts
    with a seed document and is filled with its nearest unused neighbours. The document that overflows is split, and
    its remainder seeds the next sequence, so only the last sequence of a shard needs padding.

    Each piece has its ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its
    ``sequence_id`` and ``offset`` in that sequence, the token ``ids`` if ``with_ids`` is set, and ``ids_crc32``, their
    checksum as little-endian 32-bit integers.

    ``phase`` defines a coarse ordering, such as a curriculum: shard and sequence ids increase with it. It may have up
    to ``MAX_PHASES`` distinct values.

    Null or empty text yields only the EOS token, and long text spans as many sequences as needed. Duplicate rows are
    all packed, numbered by ``copy`` and distributed across shards; a text is never retrieved into a sequence that
    already contains it. Null ids are kept, ties are broken by hash, and other columns are ignored. The result does not
    depend on how the input is partitioned.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_file).to_str()
    )

    def pack(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        pieces = _pack_shard(
            shard,
            key[0].as_py() << 32,
            broadcast_tokenizer.value,
            eos_id,
            window,
            with_ids,
        )
        release_memory()
        # Copy each batch: Spark retains the last one during the next shard, and a slice would keep all ids in memory.
        return pa.Table.from_batches(
            batch.take(np.arange(len(batch)))
            for batch in pieces.to_batches(_BATCH_PIECES)
        )

    phase = lit(0) if phase is None else phase
    # Wrap the phase in a struct to make it a null-safe join key.
    df = docs.select(
        col("doc_id").cast("long"),
        sanitize_text("text").alias("text"),
        struct(phase).alias("phase"),
    )
    return (
        _assign_shards(df, shard_bytes)
        .groupBy("shard")
        .applyInArrow(pack, _PIECES_SCHEMA + ", ids array<int>" * with_ids)
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``window`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = flatten("pieces.ids")
    return sequences.select(
        "sequence_id",
        concat(ids, array_repeat(lit(pad_id), window - size(ids))).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _assign_shards(df: DataFrame, shard_bytes: int) -> DataFrame:
    """Give phases consecutive byte ranges, hash each row to an offset in its range, and bucket offsets into shards."""
    # Add a fixed per-row overhead, since even an empty text takes up space in its shard.
    row_bytes = octet_length("text") + lit(64).cast("long")
    df = df.withColumn("row", struct("doc_id", xxhash64("text").alias("text_hash")))
    sizes = materialize(df.select("phase", "row", row_bytes.alias("bytes")), "sizes")
    n_phases, total_bytes = sizes.agg(count_distinct("phase"), F.sum("bytes")).first()
    if n_phases > MAX_PHASES:
        raise ValueError(
            f"The phase takes {n_phases} values; at most {MAX_PHASES} are allowed."
        )
    n_shards = math.ceil((total_bytes or 1) / shard_bytes)

    has_duplicates = not sizes.groupBy("row").count().filter("count > 1").isEmpty()
    df = (
        _number_duplicates(df, sizes)
        if has_duplicates
        else df.withColumn("copy", lit(0).cast("long"))
    )
    df = df.withColumn("draw", xxhash64("doc_id", "copy", "text"))
    byte_offset = pmod("draw", lit(total_bytes or 1))
    if n_phases > 1:
        phases = sizes.groupBy("phase").agg(F.sum("bytes").alias("bytes"))
        phases = phases.withColumn(
            "before", F.sum("bytes").over(Window.orderBy("phase")) - col("bytes")
        )
        df = df.join(broadcast(phases), "phase")
        byte_offset = col("before") + pmod("draw", "bytes")
    shard = floor(byte_offset / math.ceil((total_bytes or 1) / n_shards)).cast("int")
    n_partitions = min(n_shards, 4 * get_shuffle_partitions(df.sparkSession))
    return df.select(
        shard.alias("shard"), "draw", "doc_id", "copy", "text"
    ).repartitionById(n_partitions, "shard")


def _number_duplicates(df: DataFrame, sizes: DataFrame) -> DataFrame:
    """Number duplicate rows from 0 in phase order.

    Duplicates are counted rather than collected, then exploded in chunks of bounded size.
    """
    cumulative_count = F.sum("count").over(Window.partitionBy("row").orderBy("phase"))
    counts = sizes.groupBy("row", "phase").count().withColumn("end", cumulative_count)
    chunks = counts.withColumn(
        "first", expr(f"explode(sequence(end - count, end - 1, {_RUN_LENGTH}))")
    )
    texts = df.groupBy("row").agg(first("text").alias("text"))
    copy_expr = (
        f"explode(sequence(first, least(first + {_RUN_LENGTH}, end) - 1)) AS copy"
    )
    return texts.join(chunks, "row").selectExpr(
        "row.doc_id", "text", "phase", copy_expr
    )


def _pack_shard(
    shard: pa.Table,
    first_sequence_id: int,
    tokenizer_json: str,
    eos_id: int,
    window: int,
    with_ids: bool,
) -> pa.Table:
    """Pack one shard's documents into sequences and return one row per piece.

    The tokenizer, index and pieces each use several times the memory of the texts, so only one is held at a time.
    """
    shard = shard.sort_by("draw").combine_chunks()
    texts = shard["text"].chunk(0)
    words = split_words(texts)
    release_memory()
    ids = Encoder(tokenizer_json).encode(texts, words)
    doc_lengths = np.diff(ids.offsets).astype(np.int64) + 1
    ids = np.insert(ids.values, ids.offsets[1:], eos_id).astype("<u4", copy=False)
    text_hashes = hash_strings(texts)
    shard = shard.drop_columns("text")
    del texts
    release_memory()

    index = Bm25Index(words)
    del words
    release_memory()
    order = np.fromiter(
        _retrieval_order(index, doc_lengths.tolist(), text_hashes, window),
        np.int64,
        len(doc_lengths),
    )
    del index

    packed_offsets = lengths_to_offsets(doc_lengths[order])
    piece_offsets = np.union1d(packed_offsets, np.arange(0, packed_offsets[-1], window))
    ranks = np.searchsorted(packed_offsets, piece_offsets[:-1], "right") - 1
    lengths = np.diff(piece_offsets)
    doc_indices = order[ranks]
    starts = piece_offsets[:-1] - packed_offsets[ranks]
    pieces = [
        ids[pos : pos + length]
        for pos, length in zip(
            lengths_to_offsets(doc_lengths)[doc_indices] + starts, lengths
        )
    ]
    columns = {
        "doc_id": shard["doc_id"].take(doc_indices),
        "start": starts,
        "length": lengths,
        "ids_crc32": np.fromiter(map(zlib.crc32, pieces), np.int64, len(pieces)),
        "doc_tokens": doc_lengths[doc_indices],
        "sequence_id": first_sequence_id + piece_offsets[:-1] // window,
        "offset": piece_offsets[:-1] % window,
        "copy": shard["copy"].take(doc_indices),
    }
    if with_ids:
        columns["ids"] = pa.ListArray.from_arrays(
            piece_offsets, np.concatenate(pieces).astype(np.int32)
        )
    return pa.table(columns)


def _retrieval_order(
    index: Bm25Index, doc_lengths: list[int], text_hashes: np.ndarray, window: int
) -> Iterator[int]:
    """Yield the index of every document in a shard, in packing order."""
    unused, seed, sequence_length, seen_hashes = (
        np.ones(len(doc_lengths), bool),
        None,
        0,
        set(),
    )
    unused_docs = (doc for doc in range(len(doc_lengths)) if unused[doc])
    neighbours = iter(())
    for _ in doc_lengths:
        retrieved = next(
            (doc for doc in neighbours if text_hashes[doc] not in seen_hashes), None
        )
        if retrieved is None and seed is not None:
            neighbours = iter(
                index.neighbours(seed, unused & (text_hashes != text_hashes[seed]))
            )
            retrieved = next(
                (doc for doc in neighbours if text_hashes[doc] not in seen_hashes), None
            )
        seed = next(unused_docs) if retrieved is None else retrieved
        yield seed
        unused[seed] = False
        sequence_length += doc_lengths[seed]
        if sequence_length >= window:
            sequence_length, neighbours, seen_hashes = (
                sequence_length % window,
                iter(()),
                set(),
            )
        seen_hashes.add(text_hashes[seed])
