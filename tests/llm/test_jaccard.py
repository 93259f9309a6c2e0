import random
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import queries
from panelcast.llm.arrays import lengths_to_offsets
from panelcast.llm.components import connected_components
from panelcast.llm.jaccard import (
    SimilarityJoinConfig,
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from panelcast.llm.parity import (
    ShingleSets,
    build_folded_sketches,
    build_shingle_sets,
    sketch_segments,
)
from panelcast.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from panelcast.sources.scratch import ScratchFolder
from tests.comparison import assert_same_table
from tests.llm.made_up import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    tokenize_lowercase_words,
    generate_sentence,
    generate_words,
    add_conflicting_columns,
)


def shingles_of(text: str | None) -> set:
    words = tokenize_lowercase_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def meets_jaccard_threshold(left: set, right: set) -> bool:
    return bool(left) and 100 * len(left & right) >= 75 * (
        len(left) + len(right) - len(left & right)
    )


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate texts by applying successive small edits, so that many pairs are near the Jaccard threshold."""
    shared_passage = generate_words(rng, 60)
    texts = []
    for size in (6, 9, 14, 20, 36, 66, 130, 260, 500):
        variants = [generate_words(rng, size) + shared_passage * (size in (20, 66))]
        for _ in range(35):
            words = list(rng.choice(variants))
            start = rng.randrange(size)
            edit_length = rng.randint(1, 1 + size // 5)
            words[start : start + rng.choice((0, edit_length))] = generate_words(
                rng, rng.choice((0, edit_length))
            )
            variants.append(words)
        texts += map(" ".join, rng.sample(variants, 28))
    return texts


def test_sketch_distance_is_a_lower_bound():
    texts = [*generate_near_duplicates(random.Random(1))[::3], "", "A b", "a  B"]
    shingle_sets = build_shingle_sets(pa.array(texts), 5)
    reference_sets = list(map(shingles_of, texts))
    sketches = build_folded_sketches(shingle_sets)
    assert shingle_sets.sizes.tolist() == list(map(len, reference_sets))
    for i, j in combinations(range(len(texts)), 2):
        assert np.bitwise_count(sketches[i] ^ sketches[j]).sum() <= len(
            reference_sets[i] ^ reference_sets[j]
        )


def test_sets_skewed_to_one_segment_share_a_join_key():
    shingle_sets = ShingleSets(
        np.array([*range(1, 9), *range(2, 10)], np.uint64) << 8,
        lengths_to_offsets(np.array([8, 8])),
    )
    segments = sketch_segments(shingle_sets, 75)
    assert set(segments.keys[segments.owners == 0]) & set(
        segments.keys[segments.owners == 1]
    )
    assert not segments.spare.any()


def test_groups_match_brute_force(frame):
    rng = random.Random(2)
    long_text = generate_sentence(rng, 40_000)
    boundary_words = generate_words(rng, 17)
    texts = [
        *generate_near_duplicates(rng),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE ",
        long_text,
        long_text[5000:],
    ]
    texts += [
        " ".join(boundary_words[:13]),
        " ".join(boundary_words[:16]),
        " ".join(boundary_words[5:]),
    ]
    rng.shuffle(texts)
    shingle_sets, expected = list(map(shingles_of, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if meets_jaccard_threshold(shingle_sets[i], shingle_sets[j]):
            min_label, max_label = sorted((expected[i], expected[j]))
            expected = [
                min_label if label == max_label else label for label in expected
            ]

    docs = add_conflicting_columns(
        frame(DOCS_SCHEMA, enumerate(texts)), "component_id", "digest", "node"
    )
    rows = (
        group_near_duplicates(
            docs, SimilarityJoinConfig(shard_bytes=100_000, tile_shingles=2000)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_shingles, row.component_id) for row in rows] == list(
        zip(map(len, shingle_sets), expected)
    )
    assert rows[0].digest == "digest" and 30 < len(set(expected)) < 200


def test_corpus_groups_match_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(NEAR_DUPLICATE_GROUPS))
    assert_same_table(
        queries.near_duplicate_groups(spark, medium_dir).toArrow(), expected
    )


def test_pairs_match_brute_force(frame):
    texts = list(dict.fromkeys(generate_near_duplicates(random.Random(4))))
    shingle_sets = list(map(shingles_of, texts))
    expected = [
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if meets_jaccard_threshold(shingle_sets[i], shingle_sets[j])
    ]
    pairs = find_similar_pairs(
        frame(DOCS_SCHEMA, enumerate([*texts, *texts[::5], None])),
        SimilarityJoinConfig(tile_shingles=2000),
    )
    assert sorted(map(tuple, pairs.collect())) == expected and len(expected) > 200


def test_deduplication_keeps_one_row_per_group(frame):
    rng = random.Random(3)
    text = generate_sentence(rng, 100)
    null_id_text = generate_sentence(rng, 100)
    expected_rows = [
        (None, null_id_text),
        (3, text + " x"),
        (7, None),
        (8, ""),
        (9, "alone"),
    ]
    duplicate_rows = [
        (None, text),
        (3, text + " x"),
        (5, text),
        (6, text.upper()),
        (7, None),
        (None, null_id_text),
    ]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(
            frame(DOCS_SCHEMA, duplicate_rows + expected_rows), "doc", "identity"
        )
    ).orderBy("doc_id")
    assert [tuple(row) for row in deduplicated_df.collect()] == [
        (*row, "doc", "identity") for row in expected_rows
    ]


def test_empty_table(frame):
    assert group_near_duplicates(frame(DOCS_SCHEMA, [])).collect() == []


def test_rejects_low_similarity_threshold():
    with pytest.raises(ValueError, match="selective"):
        SimilarityJoinConfig(min_percent=50)


def test_path_and_star_graphs_form_two_components(spark, frame):
    edges = frame(
        "node long, other long",
        [*((n, n + 1) for n in range(40)), *((200, n) for n in range(100, 130))],
    )
    with ScratchFolder(spark, "test") as scratch:
        component_by_node = dict(
            connected_components(edges, scratch).select("node", "component").collect()
        )
    assert (
        len(component_by_node) == 72
        and len(
            {(node < 100, component) for node, component in component_by_node.items()}
        )
        == 2
    )
    assert component_by_node[0] != component_by_node[200]
