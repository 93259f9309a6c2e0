import random

import pytest
from pyspark.sql.functions import col, lit

from panelcast.llm.fingerprints import (
    sketch_to_hex,
    downsample_sketch,
    containment,
    fingerprint_documents,
    merge_sketches,
    sketch,
)
from tests.llm.made_up import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_sentence,
    add_conflicting_columns,
    tokenize_words,
)


def test_sketch_retains_all_hashes_below_threshold(frame):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e a b c d e",
        generate_sentence(random.Random(1), 50_000),
    ]
    docs = frame(DOCS_SCHEMA, enumerate(texts))
    unscaled = collect_by_id(fingerprint_documents(docs, scale=1))
    scaled = collect_by_id(fingerprint_documents(docs, scale=8))
    for doc_id, text in enumerate(texts):
        normalized = " ".join(tokenize_words((text or "").lower()))
        shingles = {
            normalized[start : start + 10]
            for start in range(max(len(normalized) - 9, bool(normalized)))
        }
        assert len(unscaled[doc_id].sketch) == len(shingles)
        assert scaled[doc_id].sketch == [
            value for value in unscaled[doc_id].sketch if value < 1 << 60
        ]


def test_estimates_containment_between_passage_and_book(frame):
    rng = random.Random(2)
    shared_text = generate_sentence(rng, 800)
    unique_text = generate_sentence(rng, 800)
    texts = frame(
        "passage string, book string",
        [
            (
                f"{shared_text} {unique_text}",
                f"{generate_sentence(rng, 40_000)} {shared_text.upper()}",
            )
        ],
    )
    sketches = texts.select(
        sketch(col("passage")).alias("passage"), sketch(col("book")).alias("book")
    )
    passage_in_book, book_in_passage = sketches.select(
        containment(sketches.passage, sketches.book),
        containment(sketches.book, sketches.passage),
    ).first()
    assert passage_in_book == pytest.approx(
        0.5, abs=0.1
    ) and book_in_passage == pytest.approx(0.02, abs=0.01)


def test_short_texts_have_distinct_sketches_and_full_containment_in_source(frame):
    rng = random.Random(5)
    sentences = [generate_sentence(rng, 10) for _ in range(40)]
    texts = [" ".join(sentences), *sentences, "yes", "no", "a b"]
    docs = fingerprint_documents(frame(DOCS_SCHEMA, enumerate(texts)))
    rows = collect_by_id(docs)
    assert len({tuple(row.sketch) for row in rows.values() if row.sketch}) == len(texts)
    containment_df = docs.filter("doc_id between 1 and 40").select(
        containment(docs.sketch, lit(rows[0].sketch))
    )
    assert [score for (score,) in containment_df.collect()] == [1.0] * 40


def test_sketches_merge_and_downsample_exactly(frame):
    words = generate_sentence(random.Random(3), 600).split()
    texts = frame(
        "head string, tail string, whole string",
        [tuple(map(" ".join, (words[:304], words[300:], words)))],
    )
    merged_sketch = merge_sketches(sketch(texts["head"]), sketch(texts["tail"]))
    full_sketch = sketch(texts.whole)
    assert all(
        texts.select(
            merged_sketch == full_sketch,
            downsample_sketch(full_sketch, 32) == sketch(texts.whole, 32),
        ).first()
    )


def test_empty_sketches(frame):
    pairs = frame(
        "part array<long>, whole array<long>", [([], []), ([], [1]), ([1, 255], [])]
    )
    rows = pairs.select(
        containment(pairs.part, pairs.whole), sketch_to_hex(pairs.part)
    ).collect()
    assert [tuple(row) for row in rows] == [
        (1.0, ""),
        (0.0, ""),
        (0.0, "000000000000000100000000000000FF"),
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_tables(frame):
    docs = add_conflicting_columns(
        frame(DOCS_SCHEMA, [(None, generate_sentence(random.Random(4), 200))] * 2),
        "sketch",
    )
    first, second = fingerprint_documents(docs).collect()
    assert first == second and len(first.sketch) > 10
    assert fingerprint_documents(docs.limit(0)).collect() == []
