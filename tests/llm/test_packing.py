import math
import os
import random
import weakref
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from panelcast.llm import packing
from panelcast.llm.bm25 import Bm25Index
from panelcast.llm.packing import assemble_sequences, pack_by_retrieval
from panelcast.llm.queries import tokenizer_file
from panelcast.llm.tokens import Encoder
from panelcast.llm.words import split_words
from tests.llm.made_up import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_sentence,
    generate_words,
    add_conflicting_columns,
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_the_tokenizer(name):
    rng = random.Random(1)
    parts = [*"aZ9'.\x01\x00́éΣİß😀  \x1c \t\n", "'s", " the ", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(400)] + [
        generate_sentence(rng, 2000)
    ]
    texts += [
        f"{char} A{char}b 1{char}'LL </w>{char}" for char in map(chr, range(0x180))
    ]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    ids = Encoder(tokenizer.to_str()).encode(
        pa.array(texts), split_words(pa.array(texts))
    )
    assert ids.to_pylist() == [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_neighbours_are_ranked_by_bm25():
    rng = random.Random(2)
    terms = generate_words(rng, 50)
    docs = [rng.choices(terms, k=rng.randint(1, 25)) for _ in range(30)]
    holders = Counter(term for doc in docs for term in set(doc))
    mean_length = np.mean([len(doc) for doc in docs])

    def score(doc: list[str]) -> float:
        idf = {
            term: math.log(1 + (30.5 - holders[term]) / (holders[term] + 0.5))
            for term in docs[0]
        }
        damping = 1.2 * (0.25 + 0.75 * len(doc) / mean_length)
        return sum(
            idf[term] * doc.count(term) * 2.2 / (doc.count(term) + damping)
            for term in idf
        )

    found = Bm25Index(split_words(pa.array(map(" ".join, docs)))).neighbours(
        0, np.arange(30) >= 10
    )
    assert [score(docs[index]) for index in found] == pytest.approx(
        sorted(filter(None, map(score, docs[10:])))[::-1]
    )


def test_long_seeds_are_scored_by_all_their_terms():
    rng = random.Random(5)
    terms = generate_words(rng, 4000)
    weights = [1 / rank for rank in range(10, 4010)]
    docs = [
        Counter(rng.choices(terms, weights, k=900 if n < 5 else rng.randint(1, 400)))
        for n in range(200)
    ]
    holders = Counter(term for doc in docs for term in doc)
    mean_length = np.mean([doc.total() for doc in docs])
    idf = {
        term: math.log(1 + (200.5 - count) / (count + 0.5))
        for term, count in holders.items()
    }

    def score(seed: Counter, doc: Counter) -> float:
        damping = 1.2 * (0.25 + 0.75 * doc.total() / mean_length)
        return sum(idf[term] * doc[term] * 2.2 / (doc[term] + damping) for term in seed)

    index = Bm25Index(split_words(pa.array(" ".join(doc.elements()) for doc in docs)))
    for number, seed in enumerate(docs[:5]):
        assert sum(holders[term] > 1 for term in seed) > 300
        found = [
            score(seed, docs[doc])
            for doc in index.neighbours(number, np.arange(200) >= 20)
        ]
        assert found == pytest.approx(
            sorted(filter(None, (score(seed, doc) for doc in docs[20:])))[::-1]
        )


def test_every_id_lies_in_exactly_one_piece(frame):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_sentence(rng, rng.randint(1, 90)) for _ in range(150)),
        generate_sentence(rng, 8000),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(-1, "again and again")] * 1100]
    docs = add_conflicting_columns(
        frame(DOCS_SCHEMA, rows), "shard", "copy", "phase", "start"
    )
    pieces = pack_by_retrieval(
        docs, tokenizer_file(), 1, window=128, shard_bytes=50_000
    )
    found = sorted(
        pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )

    rebuilt = defaultdict(list)
    sequences = defaultdict(list)
    for piece in found:
        assert (piece.start, piece.offset) == (
            len(rebuilt[piece.doc_id, piece.copy]),
            len(sequences[piece.sequence_id]),
        )
        assert (piece.length, piece.ids_crc32) == (
            len(piece.ids),
            zlib.crc32(np.array(piece.ids, "<u4")),
        )
        rebuilt[piece.doc_id, piece.copy] += piece.ids
        sequences[piece.sequence_id] += piece.ids
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert rebuilt == {
        (doc_id, copy): [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for (doc_id, text), copies in Counter(rows).items()
        for copy in range(copies)
    }
    assert all(
        piece.doc_tokens == len(rebuilt[piece.doc_id, piece.copy]) for piece in found
    )
    lengths = sorted(map(len, sequences.values()))
    assert len(
        {piece.sequence_id >> 32 for piece in found if piece.doc_id == -1}
    ) == 4 and set(lengths[4:]) == {128}
    padded = {
        row.sequence_id: row.ids
        for row in assemble_sequences(pieces, 0, window=128).collect()
    }
    assert padded == {
        number: ids + [0] * (128 - len(ids)) for number, ids in sequences.items()
    }
    again = pack_by_retrieval(
        docs.repartition(3), tokenizer_file(), 1, window=128, shard_bytes=50_000
    )
    assert again.orderBy("sequence_id", "offset").collect() == found


def test_sequences_keep_to_a_topic(frame):
    rng = random.Random(4)
    topics = [generate_words(rng, 40) for _ in range(6)]
    docs = frame(
        DOCS_SCHEMA,
        [(n, " ".join(rng.choices(topics[n % 6], k=12))) for n in range(360)],
    )
    pieces = pack_by_retrieval(
        docs, tokenizer_file(), 1, window=128, with_ids=False
    ).toPandas()
    assert (
        (pieces.doc_id % 6).groupby(pieces.sequence_id).nunique() == 1
    ).mean() > 0.85


def test_sequence_ids_follow_the_phases(frame):
    docs = frame(DOCS_SCHEMA, [(n, f"{n:036}") for n in range(300)])
    pieces = pack_by_retrieval(
        docs, tokenizer_file(), 1, shard_bytes=10_000, phase=expr("doc_id div 100")
    )
    assert {
        (piece.doc_id // 100, piece.sequence_id >> 32) for piece in pieces.collect()
    } == {(0, 0), (1, 1), (2, 2)}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_tables_without_words(frame, rows):
    assert [
        piece.ids
        for piece in pack_by_retrieval(
            frame(DOCS_SCHEMA, rows), tokenizer_file(), 1
        ).collect()
    ] == [[1]] * len(rows)


def test_equally_good_neighbours_keep_their_order():
    index = Bm25Index(split_words(pa.array(["a b", "a c", "a b", "d e", "a c", "a b"])))
    assert index.neighbours(0, np.arange(6) > 0).tolist() == [2, 5, 1, 4]


def test_the_memory_of_the_tokenizer_is_released_before_the_index_is_built(monkeypatch):
    alive, steps = weakref.WeakSet(), []

    def watch(kind: type) -> None:
        def build(argument):
            steps.append((kind.__name__, len(alive)))
            alive.add(built := kind(argument))
            return built

        monkeypatch.setattr(packing, kind.__name__, build)

    watch(Encoder)
    watch(Bm25Index)
    monkeypatch.setattr(
        packing, "release_memory", lambda: steps.append(("release", len(alive)))
    )
    shard = pa.table(
        {
            "draw": [2, 1],
            "doc_id": [1, 2],
            "copy": [0, 0],
            "text": ["one two", "two three"],
        }
    )
    pieces = packing._pack_shard(
        shard, 0, Tokenizer.from_file(tokenizer_file()).to_str(), 1, 2048, True
    )
    assert pieces["doc_id"].to_pylist() == [2, 1]
    assert steps[1:4] == [("Encoder", 0), ("release", 0), ("Bm25Index", 0)]
