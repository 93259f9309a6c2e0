"""An exact n-gram Jaccard similarity join on parity sketches, which groups documents into connected components.

1. Deduplicate identical texts into a single node.
2. Shuffle sketch segments by content and drop those that occur in only one text.
3. Assign each node to the buckets of its rarest segments (prefix filtering), using as many as the pigeonhole principle
   requires. Segments from passages shared by many texts rank last, so they rarely form a bucket.
4. Verify each node against its pivot, the most representative node in its buckets. This links a large cluster of
   near-duplicates in linear time.
5. Exhaustively compare buckets that still span several components, in tiles of bounded size. This misses no links,
   while pairs within a component are never enumerated or compared.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm.arrays import run_start_mask
from panelcast.llm.columns import WORD_PATTERN, sanitize_text
from panelcast.llm.components import connected_components, deduplicate_edges, relabel
from panelcast.llm.memory import release_memory, with_memory_release
from panelcast.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    eager_shuffle_cleanup,
    gather,
    pack_messages,
    hash_partition,
)
from panelcast.llm.parity import (
    all_links,
    build_shingle_sets,
    sketch_segments,
    spanning_links,
)
from panelcast.llm.words import slice_by_bytes
from panelcast.session import get_shuffle_partitions
from panelcast.sources.scratch import ScratchFolder, materialize

# Enough hash bits to identify a segment within its shard. A collision only adds an extra candidate.
_KEY_BITS = 40
_MAX_BROADCAST_MEMBERS = 1_000_000
_SHARED_SEGMENTS_SCHEMA = pa.schema(
    dict.fromkeys(("key", "node", "band", "spare", "n_shingles"), pa.int64())
)


@dataclass(frozen=True)
class SimilarityJoinConfig:
    """Join settings. Texts match if their ``shingle_words``-word shingle sets reach ``min_percent`` Jaccard similarity.

    ``shard_bytes`` is the amount of text per segment shard, and ``tile_shingles`` is the number of shingles on each
    side of a tile. Neither affects the result.
    """

    shingle_words: int = 5
    min_percent: int = 75
    shard_bytes: int = 16 << 20
    tile_shingles: int = 400_000

    def __post_init__(self) -> None:
        if not 70 <= self.min_percent <= 100:
            raise ValueError(
                "Parity sketches are selective only for similarities from 70 to 100 percent."
            )


def group_near_duplicates(
    docs: DataFrame, config: SimilarityJoinConfig = SimilarityJoinConfig()
) -> DataFrame:
    """Add ``n_shingles`` for the full ``text``, and ``component_id``, the smallest ``doc_id`` in the row's component.

    The similarity threshold is inclusive. A text with fewer words than a shingle counts as one shingle. A null text, or
    one without words, has no shingles and matches nothing. Every input row is returned, and duplicate rows are grouped
    like any other duplicates. A group's ``component_id`` is null only if all its ids are null. Other columns pass
    through, unless their names collide with an output column.
    """
    keyed = docs.drop("n_shingles", "component_id").select(
        struct("*").alias("doc"), _text_digest(sanitize_text("text"))
    )
    keyed = keyed.join(_group_similar_texts(docs, config), "digest", "left")
    component_id = when(col("n_shingles") > 0, col("leader.doc_id")).otherwise(
        col("doc.doc_id")
    )
    return keyed.select("doc.*", "n_shingles", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityJoinConfig = SimilarityJoinConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` in each ``group_near_duplicates`` group."""
    canonical = _group_similar_texts(docs, config).where("digest = leader.digest")
    canonical = canonical.select(
        struct("leader.doc_id", "digest").alias("identity"), lit(True).alias("leads")
    )
    keyed = docs.select(
        struct("*").alias("doc"),
        struct("doc_id", _text_digest(sanitize_text("text"))).alias("identity"),
    )
    keyed = keyed.join(canonical, "identity", "left").where(
        col("leads") | ~sanitize_text("doc.text").rlike(WORD_PATTERN)
    )
    tiebreaker = to_json(col("doc").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy(tiebreaker))
    return keyed.withColumn("repeat", row_number).where("repeat = 1").select("doc.*")


def find_similar_pairs(
    docs: DataFrame, config: SimilarityJoinConfig = SimilarityJoinConfig()
) -> DataFrame:
    """Return every matching pair of distinct texts as ``doc_id`` and ``other_id``, with the lower id first.

    Each text is identified by its smallest id. Edge cases are handled as in ``group_near_duplicates``. Prefer that
    function for corpora with large near-duplicate clusters, as the pair count is quadratic in the cluster size.
    """
    with eager_shuffle_cleanup(docs.sparkSession), ScratchFolder(
        docs.sparkSession, "jaccard"
    ) as scratch:
        texts, sizes, buckets = _generate_candidates(docs, config, scratch)
        cells = buckets.selectExpr(
            "pivot.node AS cell", "node", "node AS component", "true AS probes"
        ).distinct()
        edges = _verify_candidates(
            scratch.keep(_split_into_tiles(cells.join(sizes, "node"), config)),
            texts,
            config,
            all_links,
        )
        pairs = deduplicate_edges(edges).join(texts.select("node", "doc_id"), "node")
        pairs = pairs.join(
            texts.selectExpr("node AS other", "doc_id AS other_id"), "other"
        )
        ids = sort_array(array("doc_id", "other_id"))
        return materialize(
            pairs.select(ids[0].alias("doc_id"), ids[1].alias("other_id")), "pairs"
        )


def _text_digest(text: Column) -> Column:
    return unhex(sha2(text, 256)).alias("digest")


def _generate_candidates(
    docs: DataFrame, config: SimilarityJoinConfig, scratch: ScratchFolder
) -> tuple[DataFrame, ...]:
    """Return the distinct texts with their ``node`` ids, each node's ``n_shingles``, and the candidate buckets."""
    texts = docs.groupBy(sanitize_text("text").alias("text")).agg(
        F.min("doc_id").alias("doc_id")
    )
    node_id = monotonically_increasing_id().alias("node")
    n_bytes = octet_length("text").alias("bytes")
    texts = scratch.keep(texts.select("*", node_id, n_bytes, _text_digest(col("text"))))
    segments = scratch.keep(_find_shared_segments(texts, config))
    sizes = scratch.keep(segments.where("key IS NULL").select("node", "n_shingles"))
    return (
        texts,
        sizes,
        scratch.keep(
            _build_buckets(
                segments.where("key IS NOT NULL").drop("n_shingles"), sizes, scratch
            )
        ),
    )


def _group_similar_texts(docs: DataFrame, config: SimilarityJoinConfig) -> DataFrame:
    """Return each distinct text's ``digest``, ``n_shingles`` and ``leader`` (its group's canonical id and digest)."""
    with eager_shuffle_cleanup(docs.sparkSession), ScratchFolder(
        docs.sparkSession, "jaccard"
    ) as scratch:
        texts, sizes, buckets = _generate_candidates(docs, config, scratch)

        def find_components(cells: DataFrame) -> DataFrame:
            tiles = scratch.keep(_split_into_tiles(cells, config))
            return connected_components(
                _verify_candidates(tiles, texts, config, spanning_links), scratch
            )

        pivot_components = find_components(_build_pivot_cells(buckets, sizes))
        merged_components = find_components(
            _build_unresolved_cells(buckets, pivot_components, sizes, scratch)
        )
        nodes = texts.select("node", "doc_id", "digest").join(sizes, "node")
        nodes = scratch.keep(
            relabel(relabel(nodes, "node", pivot_components), "node", merged_components)
        )
        sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "digest")
        groups = _add_group_aggregates(
            nodes, "node", "digest", leader=(F.min, sort_key)
        )
        return materialize(groups.select("digest", "n_shingles", "leader"), "groups")


def _add_group_aggregates(
    df: DataFrame, key: str, salt_by: str, **aggs: tuple
) -> DataFrame:
    """Add per-group sums, minima or maxima to each row. Groups are salted by ``salt_by`` to handle skewed keys."""
    df = df.withColumn(
        "salt", pmod(xxhash64(salt_by), lit(get_shuffle_partitions(df.sparkSession)))
    )
    agg_df = df.groupBy(key, "salt").agg(
        *(func(value).alias(name) for name, (func, value) in aggs.items())
    )
    agg_df = agg_df.withColumns(
        {
            name: func(name).over(Window.partitionBy(key))
            for name, (func, _) in aggs.items()
        }
    )
    return df.join(agg_df, [key, "salt"]).drop("salt")


def _find_shared_segments(texts: DataFrame, config: SimilarityJoinConfig) -> DataFrame:
    """Return the segments that occur in multiple texts, plus one null-key row per text with its ``n_shingles``."""
    n_shards = math.ceil(
        (texts.agg(F.sum("bytes")).first()[0] or 1) / config.shard_bytes
    )

    def emit_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            shingle_sets = build_shingle_sets(chunk["text"], config.shingle_words)
            nodes = chunk["node"].to_numpy()
            yield pack_messages(
                "sizes",
                np.stack([nodes, shingle_sets.sizes]),
                hash_partition(nodes[None], n_shards),
            )
            hashes, text_idx, bands, spare = sketch_segments(
                shingle_sets, config.min_percent
            )
            shards = hash_partition(hashes[None], n_shards)
            keys = shards << _KEY_BITS | (hashes >> 64 - _KEY_BITS).view(np.int64)
            # Send each segment to its own shard once per chunk. Duplicates are known to be shared, so any shard works.
            order = np.argsort(keys)
            duplicate_idx = np.flatnonzero(~run_start_mask(keys[order]))
            known_shared = np.zeros(len(keys), np.int64)
            known_shared[order[duplicate_idx]] = known_shared[
                order[duplicate_idx - 1]
            ] = 1
            shards[order[duplicate_idx]] = hash_partition(
                nodes[text_idx[order[duplicate_idx]]][None], n_shards
            )
            yield pack_messages(
                "segments",
                np.stack([keys, nodes[text_idx], bands, spare, known_shared]),
                shards,
            )

    def filter_shared_segments(shard: Inbox) -> Iterator[pa.RecordBatch]:
        *fields, known_shared = shard.records("segments", 5)
        sorted_keys = np.sort(fields[0])
        is_duplicate = np.asarray(
            pc.is_in(fields[0], pa.array(sorted_keys[~run_start_mask(sorted_keys)]))
        )
        shared_idx = np.flatnonzero(known_shared | is_duplicate)
        yield pa.record_batch(
            [
                *(field[shared_idx] for field in fields),
                pa.nulls(len(shared_idx), pa.int64()),
            ],
            schema=_SHARED_SEGMENTS_SCHEMA,
        )
        del fields, known_shared, sorted_keys
        release_memory()
        nodes, sizes = shard.records("sizes", 2)
        nulls = pa.nulls(len(nodes), pa.int64())
        yield pa.record_batch(
            [nulls, nodes, nulls, nulls, sizes], schema=_SHARED_SEGMENTS_SCHEMA
        )

    messages = texts.select("node", "text").mapInArrow(
        with_memory_release(emit_segments), from_arrow_schema(MESSAGE_SCHEMA)
    )
    return gather(messages, filter_shared_segments, _SHARED_SEGMENTS_SCHEMA)


def _build_buckets(
    shared_df: DataFrame, sizes: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return each bucket's ``key``, nodes and ``pivot``: the member with the most overlap with other texts."""
    # Prune sketches with at most ``spare`` shared segments: they have too many unique segments to match any other.
    sketches = (
        shared_df.groupBy("node", "band")
        .agg((count("*") - F.max("spare")).alias("n_keys"))
        .where("n_keys > 0")
    )
    sketches = sketches.join(sizes, "node").selectExpr(
        "node", "band", "-n_keys / n_shingles AS oddness"
    )
    segments = scratch.keep(shared_df.join(sketches, ["node", "band"]))
    segments = _add_group_aggregates(segments, "key", "node", uses=(F.sum, lit(1)))
    frequency_window = Window.partitionBy("node", "band").orderBy(desc("uses"), "key")
    prefixes = segments.withColumn(
        "place", F.row_number().over(frequency_window)
    ).where("place > spare AND uses > 1")
    prefixes = scratch.keep(prefixes.select("key", "node", "oddness"))
    sort_key = struct("oddness", "node")
    buckets = _add_group_aggregates(
        prefixes, "key", "node", size=(F.sum, lit(1)), pivot=(F.min, sort_key)
    )
    return buckets.where("size > 1").select("key", "node", "pivot")


def _build_pivot_cells(buckets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Assign each node to the cell (comparison group) of its best pivot, where the pivot probes the other members."""
    assignments = (
        buckets.groupBy("node")
        .agg(F.min("pivot")["node"].alias("cell"))
        .where("node != cell")
    )
    members = (
        assignments.selectExpr("cell", "explode(array(node, cell)) AS node")
        .distinct()
        .join(sizes, "node")
    )
    return members.withColumns(
        {"component": col("node"), "probes": col("node") == col("cell")}
    )


def _build_unresolved_cells(
    buckets: DataFrame, components: DataFrame, sizes: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Group multi-component buckets into cells by their pivot's component. Nodes outside it probe all other nodes."""
    members = buckets.selectExpr(
        "key", "node", "node AS component", "pivot.node AS cell"
    )
    members = relabel(relabel(members, "component", components), "cell", components)
    members = scratch.keep(
        members.withColumn("probes", col("component") != col("cell"))
    )
    unresolved_keys = scratch.keep(members.where("probes").select("key").distinct())
    return scratch.keep(
        members.join(unresolved_keys, "key").drop("key").distinct().join(sizes, "node")
    )


def _split_into_tiles(cells: DataFrame, config: SimilarityJoinConfig) -> DataFrame:
    """Split each cell into chunks and replicate them into tiles that pair each probe chunk with every chunk."""
    probe_shingles = expr("if(probes, n_shingles, 0)")
    sized_cells = _add_group_aggregates(
        cells,
        "cell",
        "node",
        probing=(F.sum, probe_shingles),
        whole=(F.sum, "n_shingles"),
    )
    n_probe = ceil(col("probing") / config.tile_shingles)
    n_non_probe = ceil((col("whole") - col("probing")) / config.tile_shingles)
    node_hash = xxhash64("node", "cell")
    chunk = when(col("probes"), pmod(node_hash, n_probe)).otherwise(
        n_probe + pmod(node_hash, n_non_probe)
    )
    # Every tile also compares its chunks with themselves, so a chunk needs its own tile only in a single-chunk cell.
    paired_chunks = sequence(
        lit(0), when(col("probes"), n_probe + n_non_probe).otherwise(n_probe) - 1
    )
    tiles = sized_cells.withColumn("chunk", chunk).withColumn(
        "partner", explode(paired_chunks)
    )
    tiles = tiles.where((col("chunk") != col("partner")) | (n_probe + n_non_probe == 1))
    tile_id = xxhash64("cell", least("chunk", "partner"), greatest("chunk", "partner"))
    return tiles.select(tile_id.alias("tile"), "node", "component", "n_shingles")


def _verify_candidates(
    tiles: DataFrame,
    texts: DataFrame,
    config: SimilarityJoinConfig,
    find_links: Callable,
) -> DataFrame:
    """Run ``find_links`` on each tile and return the edges between components. Small tiles are batched together."""
    n_members, n_shingles = tiles.agg(count("*"), F.sum("n_shingles")).first()
    n_batches = math.ceil((n_shingles or 1) / config.tile_shingles)

    def verify_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("tile").combine_chunks()
        shingle_sets = build_shingle_sets(batch["text"].chunk(0), config.shingle_words)
        components = batch["component"].to_numpy()
        edges = []
        for tile_rows in np.split(
            np.arange(len(batch)),
            np.flatnonzero(run_start_mask(batch["tile"].to_numpy()))[1:],
        ):
            edges += find_links(
                shingle_sets.subset(tile_rows),
                components[tile_rows],
                config.min_percent,
            )
        src_nodes, dst_nodes = np.array(edges, np.int64).reshape(-1, 2).T
        del batch, shingle_sets
        release_memory()
        return pa.table({"node": src_nodes, "other": dst_nodes})

    # Broadcast the tiles when small enough to avoid shuffling the texts, most of which are not in any tile.
    tiles = broadcast(tiles) if n_members <= _MAX_BROADCAST_MEMBERS else tiles
    members = tiles.join(texts.select("node", "text"), "node")
    batches = members.select(
        pmod("tile", lit(n_batches)).alias("batch"), "tile", "component", "text"
    )
    return batches.groupBy("batch").applyInArrow(verify_batch, "node long, other long")
