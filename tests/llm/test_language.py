import random

import pytest

from panelcast.llm import queries
from panelcast.llm.language import (
    MAX_LANGUAGES,
    fit_language_filters,
    identify_languages,
)
from tests.llm.made_up import DOCS_SCHEMA, generate_sentence, add_conflicting_columns

LABELLED_SCHEMA = "lang string, text string"
# Synthetic languages, enough to need more than one byte per filter cell.
ALPHABETS = {
    f"l{n}": "".join(chr(0x4E00 + 8 * n + k) for k in range(8)) for n in range(9)
} | {"ru": "абвгдежз"}


@pytest.fixture(scope="module")
def training(frame):
    rng = random.Random(1)
    rows = [
        (lang, generate_sentence(rng, 1500, letters))
        for lang, letters in ALPHABETS.items()
    ]
    return frame(
        LABELLED_SCHEMA,
        [*rows, rows[0], (None, "unlabelled"), ("ru", None), ("mute", "123")],
    )


def test_identifies_unseen_texts_and_returns_und_without_letters(frame, training):
    rng = random.Random(2)
    mostly_ru_text = (
        generate_sentence(rng, 20_000, ALPHABETS["l0"])
        + generate_sentence(rng, 60_000, ALPHABETS["ru"]).upper()
    )
    texts = [
        *(generate_sentence(rng, 10, letters) for letters in ALPHABETS.values()),
        mostly_ru_text,
        None,
        "",
        "12 ## ́",
    ]
    docs = add_conflicting_columns(
        frame(DOCS_SCHEMA, enumerate(texts)), "score", "lang"
    )
    rows = (
        identify_languages(docs, fit_language_filters(training))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in rows] == [*ALPHABETS, "ru", "und", "und", "und"]
    assert min(row.score for row in rows[:10]) > 0.8 and [
        row.score for row in rows[-3:]
    ] == [0, 0, 0]


def test_scores_are_corrected_for_false_positives(frame, training):
    undersized_filters = fit_language_filters(training, n_cells=1 << 12)
    unknown_lang_df = frame(
        DOCS_SCHEMA,
        [
            (
                None,
                generate_sentence(
                    random.Random(3), 3000, "".join(map(chr, range(0xAC00, 0xB000)))
                ),
            )
        ]
        * 2,
    )
    first, second = identify_languages(unknown_lang_df, undersized_filters).collect()
    assert (
        undersized_filters.false_positive_rates.min() > 0.4
        and first.score < 0.05
        and first == second
    )


def test_ties_resolve_to_language_with_more_training_text(frame):
    filters = fit_language_filters(
        frame(LABELLED_SCHEMA, [("a", "same"), ("b", "same same")])
    )
    assert identify_languages(frame(DOCS_SCHEMA, [(0, "Same!")]), filters).first()[
        2:
    ] == ("b", 1.0)


def test_handles_empty_input(frame):
    empty_filters = fit_language_filters(frame(LABELLED_SCHEMA, []))
    assert identify_languages(
        frame(DOCS_SCHEMA, [(0, "words")]), empty_filters
    ).first()[2:] == ("und", 0.0)
    assert identify_languages(frame(DOCS_SCHEMA, []), empty_filters).collect() == []


def test_rejects_too_many_languages(frame):
    with pytest.raises(ValueError, match="languages"):
        fit_language_filters(
            frame(LABELLED_SCHEMA, [(str(n), "a") for n in range(MAX_LANGUAGES + 1)])
        )


def test_held_out_accuracy(spark, medium_dir):
    docs = queries.read_corpus_table(spark, medium_dir)
    predictions = (
        queries.document_languages(spark, medium_dir)
        .where("held_out")
        .join(docs, "doc_id")
        .toPandas()
    )
    assert (
        len(predictions) > 200
        and (predictions.lang_pred == predictions.lang).mean() > 0.98
    )
