import random

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import queries
from panelcast.llm.lexicon import NUM_FOLDS, Lexicon, fit_lexicon
from panelcast.llm.toxicity import (
    FEATURES,
    compute_dense_features,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.made_up import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_sentence,
    add_conflicting_columns,
)

# The insults in these tests are synthetic test data.
LABELS_SCHEMA = "doc_id long, toxic long"


def test_dense_features_match_known_values():
    empty_lexicon = Lexicon(pa.array([], pa.string()), np.zeros((NUM_FOLDS + 1, 0)))
    texts = pa.array(
        ["YOU are an 1d10t!! and it is far too late for that moron", "you", ""]
    )
    insult_features, pronoun_features, empty_features = compute_dense_features(
        texts, empty_lexicon
    )
    counts = dict(zip(FEATURES, insult_features * (13 + 50))) | {
        "strongest_term": insult_features[FEATURES.index("strongest_term")]
    }
    assert counts == pytest.approx(
        {
            "lexicon_density": 2,
            "insult_density": 2,
            "learned_word_density": 0,
            "learned_stem_density": 0,
            "strongest_term": 1,
            "second_person_density": 1,
            "addressed_density": 1,
            "capitals_rate": 1,
            "punctuation_rate": 2,
            "obfuscation_rate": 1,
        }
    )
    assert np.count_nonzero(pronoun_features) == 1 and not empty_features.any()


def test_lexicon_downweights_isolated_occurrences_in_long_texts(frame):
    rng = random.Random(1)
    texts = [
        (f"{generate_sentence(rng, 30)} zyg{generate_sentence(rng, 1)}", 1.0)
        for _ in range(8)
    ]
    texts += [(f"{generate_sentence(rng, 5000)} zygote", 0.0) for _ in range(10)]
    texts += [(f"{generate_sentence(rng, 5000)} quay", 1.0) for _ in range(8)]
    texts += [(generate_sentence(rng, 30), 0.0) for _ in range(100)] + [("", 0.0)]
    examples = frame(
        "text string, label double, fold int",
        [(*row, n % NUM_FOLDS) for n, row in enumerate(texts)],
    )
    slur_weight, incidental_weight = (
        fit_lexicon(examples, 1000)
        .weigh(pa.array(["zygish", "quay"]), NUM_FOLDS)
        .max(axis=0)
    )
    assert slur_weight > 0 and incidental_weight == 0


def test_learns_unlisted_slur_from_its_stem(frame):
    rng = random.Random(1)
    texts = [
        generate_sentence(rng, 40)
        + (f" zygwarp{n} zygwarp{generate_sentence(rng, 1)}" if n % 5 == 0 else "")
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (999, 1),
    ]
    docs = add_conflicting_columns(
        frame(DOCS_SCHEMA, [*enumerate(texts), (0, texts[0]), (None, "x"), (2, None)]),
        "label",
        "fold",
    )
    model = fit_toxicity_model(
        docs, frame(LABELS_SCHEMA, labels), max_examples=250, n_trees=4
    )

    clean = [
        *EDGE_CASE_TEXTS,
        generate_sentence(rng, 40),
        generate_sentence(rng, 100_000),
    ]
    toxic = [generate_sentence(rng, 40) + " ZYGWARPING zygw4rpers"] * 2 + [
        generate_sentence(rng, 20_000) + " zygwarpish" * 2000
    ]
    eval_df = add_conflicting_columns(
        frame(DOCS_SCHEMA, enumerate(clean + toxic)),
        "score",
        "features",
        "probability",
        "doc",
        "raw",
    )
    rows = score_toxicity(eval_df, model).orderBy("doc_id").collect()
    assert [row.score >= 0.3 for row in rows] == [False] * len(clean) + [True] * 3
    assert rows[-2].score == rows[-3].score and all(0 <= row.score <= 1 for row in rows)
    assert (rows[0].features, rows[0].doc) == ("features", "doc")
    assert score_toxicity(eval_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 1)], 1.0), ([(1, 1), (2, 0)], 0.5)]
)
def test_falls_back_to_base_rate_with_too_few_labels(frame, labels, score):
    docs = frame(DOCS_SCHEMA, [(1, "a"), (2, "b")])
    model = fit_toxicity_model(docs, frame(LABELS_SCHEMA, labels), n_trees=1)
    assert [row.score for row in score_toxicity(docs, model).collect()] == [score] * 2


def test_held_out_accuracy(spark, large_dir):
    """Use the largest dataset, the only one with enough toxic examples to learn each language's terms."""
    labels = queries.read_corpus_table(spark, large_dir, "labels")
    scores = (
        queries.toxicity_scores(spark, large_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert (
        scores[scores.toxic == 1].predicted.mean() >= 0.9
        and scores[scores.toxic == 0].predicted.mean() <= 0.01
    )
