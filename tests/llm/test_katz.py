import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from panelcast.llm import katz, parcels, queries
from panelcast.llm.katz import (
    fit_katz_model,
    good_turing_discounts,
    load_katz_model,
    score_documents,
)
from panelcast.llm.parcels import count_records, gather
from tests.llm.made_up import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    tokenize_lowercase_words,
    generate_words,
    add_conflicting_columns,
)


class ReferenceKatzModel:
    """Dictionary-based Katz backoff model. The empty string marks end of text, and ``None`` is the unknown token."""

    def __init__(self, texts: list, order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(len(context) + 1):
                    self.followers[context[start:]][word] += 1
        count_of_counts = Counter(
            (len(context), count)
            for context, words in self.followers.items()
            for count in words.values()
        )
        self.discounts = [
            good_turing_discounts([count_of_counts[n, count] for count in range(7)])
            for n in range(order)
        ]

    def events(self, text: str | None) -> list[tuple[tuple, str]]:
        tokens = ("", *tokenize_lowercase_words(text), "")
        return [
            (tokens[max(0, i - self.order + 1) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    @cache
    def stored(self, context: tuple) -> dict:
        word_counts = self.followers.get(context, Counter())
        total = word_counts.total() + (word_counts.total() > 5)
        discounts = self.discounts[len(context)]
        return {
            word: n * discounts[min(n, 6)] / total for word, n in word_counts.items()
        }

    @cache
    def probability(self, context: tuple, word: str | None) -> float:
        probs = self.stored(context)
        if word in probs or not context:
            return probs.get(word, 1 - sum(probs.values()))
        backoff = (1 - sum(probs.values())) / (
            1 - sum(self.probability(context[1:], seen) for seen in probs)
        )
        return backoff * self.probability(context[1:], word)


def test_good_turing_discounts_match_known_values():
    discounts = good_turing_discounts([0, 1200, 400, 200, 125, 80, 50])
    assert discounts == pytest.approx([1, 5 / 9, 2 / 3, 7 / 9, 11 / 15, 2 / 3, 1])
    assert good_turing_discounts([0] * 7) == pytest.approx(
        [1, 1 / 2, 3 / 4, 5 / 6, 7 / 8, 9 / 10, 1]
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_normalized_reference_model(spark, frame, tmp_path, order):
    rng = random.Random(order)
    words = [*generate_words(rng, 600), "The", "the", "É", "é"]
    weights = [1 / rank**1.3 for rank in range(len(words), 0, -1)]
    texts = [
        " ".join(rng.choices(words, weights, k=rng.randint(1, 60))) for _ in range(260)
    ]
    train_texts = [
        *texts[:200],
        *texts[:10],
        *EDGE_CASE_TEXTS,
        *["always the same tail"] * 8,
    ]
    eval_texts = [
        *texts[180:],
        *EDGE_CASE_TEXTS,
        "always the same surprise",
        " ".join(rng.choices(words, weights, k=20_000)),
    ]
    train_df = add_conflicting_columns(
        frame(DOCS_SCHEMA, [(None, text) for text in train_texts]), "label", "address"
    )
    fit_katz_model(train_df, str(tmp_path), order, shard_tokens=2000, block_bytes=3000)
    model = load_katz_model(spark, str(tmp_path))
    reference = ReferenceKatzModel(train_texts, order)
    docs = add_conflicting_columns(
        frame(
            DOCS_SCHEMA,
            [*enumerate(eval_texts), (0, eval_texts[0]), (None, eval_texts[0])],
        ),
        "score",
    )
    result = score_documents(docs, model, block_bytes=3000).collect()

    unigrams = reference.followers[()]
    assert (model.estimates.train_tokens, model.estimates.n_words) == (
        unigrams.total(),
        len(unigrams),
    )
    assert Counter(row.doc_id for row in result) == Counter(
        [*range(len(eval_texts)), 0, None]
    )
    for row in result:
        events = reference.events(eval_texts[row.doc_id or 0])
        base_score = sum(
            math.log10((unigrams[word] + 1) / (unigrams.total() + len(unigrams) + 1))
            for _, word in events
        )
        assert (row.n_tokens, row.n_known) == (
            len(events),
            sum(word in unigrams for _, word in events),
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-11)
        assert row.score == pytest.approx(
            sum(math.log10(reference.probability(*event)) for event in events),
            rel=1e-11,
        )
    for context, _ in reference.events(eval_texts[0]) + reference.events(
        eval_texts[-2]
    ):
        assert sum(
            reference.probability(context, word) for word in [*unigrams, None]
        ) == pytest.approx(1, abs=1e-12)


def test_singleton_trigrams_are_used_in_scoring(frame, tmp_path):
    model = fit_katz_model(
        frame(DOCS_SCHEMA, enumerate(["a b c", "d b e"])), str(tmp_path)
    )
    # Both texts consist of bigrams with equal counts, so only the trigrams distinguish them.
    seen, unseen = (
        score_documents(frame(DOCS_SCHEMA, enumerate(["a b c", "a b e"])), model)
        .orderBy("doc_id")
        .collect()
    )
    assert count_records(model.ngrams, "3-grams") == 6 and seen.score > unseen.score


def test_backoff_weights_of_rare_contexts_shuffle_few_bytes_per_ngram(
    frame, tmp_path, monkeypatch
):
    rng, shuffled_bytes = random.Random(0), []
    words = generate_words(rng, 200)
    docs = frame(
        DOCS_SCHEMA, [(n, " ".join(rng.choices(words, k=500))) for n in range(200)]
    )

    def gather_spy(messages_df, *args):
        non_ngram_df = messages_df.where("label NOT LIKE '%-grams%'")
        shuffled_bytes.append(
            non_ngram_df.selectExpr("nvl(sum(length(body)), 0)").first()[0]
        )
        return gather(messages_df, *args)

    monkeypatch.setattr(katz, "gather", gather_spy)
    model = fit_katz_model(docs, str(tmp_path), shard_tokens=8000)
    assert 0 < max(shuffled_bytes) < 5 * count_records(model.ngrams, "3-grams")


def test_trigrams_are_shuffled_once_for_weights_and_in_batches_for_scoring(
    spark, frame, tmp_path, monkeypatch
):
    rng = random.Random(0)
    shuffled_counts = []
    n_shards = 3 * spark.sparkContext.defaultParallelism
    words = generate_words(rng, 200)
    docs = frame(
        DOCS_SCHEMA, [(n, " ".join(rng.choices(words, k=499))) for n in range(n_shards)]
    ).coalesce(1)

    def gather_spy(messages_df, *args):
        shuffled_counts.append(count_records(messages_df, "3-grams"))
        return gather(messages_df, *args)

    monkeypatch.setattr(katz, "gather", gather_spy)
    model = fit_katz_model(docs, str(tmp_path), shard_tokens=500)
    n_trigrams, (_, *shuffled_after_counting) = (
        count_records(model.ngrams, "3-grams"),
        shuffled_counts,
    )
    assert sum(shuffled_after_counting) == n_trigrams

    shuffled_counts.clear()
    monkeypatch.setattr(parcels, "gather", gather_spy)
    assert score_documents(docs, model).where("n_known = 500").count() == n_shards
    assert 0 < max(shuffled_counts) < 0.4 * n_trigrams


def test_handles_empty_input(frame, tmp_path):
    model = fit_katz_model(frame(DOCS_SCHEMA, []), str(tmp_path))
    assert tuple(score_documents(frame(DOCS_SCHEMA, [(1, "a b")]), model).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
    )
    assert score_documents(frame(DOCS_SCHEMA, []), model).collect() == []


def test_outperforms_unigram_baseline_on_held_out_text(spark, small_dir):
    scores = queries.backoff_scores(spark, small_dir).where("held_out").toPandas()
    assert (
        len(scores) > 10
        and scores.score.sum() > scores.base_score.sum()
        and scores.n_known.sum() < scores.n_tokens.sum()
    )
