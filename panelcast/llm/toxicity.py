"""Toxicity scores from gradient-boosted trees over a few dense features, with isotonic calibration."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    row_number,
    struct,
    xxhash64,
)

from panelcast.llm.arrays import (
    lengths_to_offsets,
    list_sums,
    offsets_to_parent_indices,
)
from panelcast.llm.columns import sanitize_text
from panelcast.llm.lexicon import NUM_FOLDS, Lexicon, fit_lexicon, normalize_words
from panelcast.llm.words import regex_matches, split_words, slice_by_bytes
from panelcast.sources.scratch import ScratchFolder

# Common English insults and profanities, counted even if they never appear in the labelled data.
INSULTS = """
    asshole bastard bitch clown cretin disgusting dumb fuck fucking idiot idiots imbecile jerk loser losers moron morons
    pathetic scum scumbag shit stupid trash worthless
    """.split()
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your youre yours yourself
    du dich dir dein deine
    tu toi vous votre
    tú usted ustedes vosotros
    """.split()

FEATURES = (
    "lexicon_density",
    "insult_density",
    "learned_word_density",
    "learned_stem_density",
    "strongest_term",
    "second_person_density",
    "addressed_density",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
)
_OBFUSCATION_PATTERN = r"\pL[0-9@$*#!]+\pL|(?:\pL[._-]){3}"
_PROXIMITY_WORDS = 5
# Added to the word count so that a single word in a very short text does not produce an extreme density.
_SMOOTHING_WORDS = 50
_CALIBRATION_FOLD = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. If training lacked either class, it has no trees and always predicts ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
    n_trees: int = 20,
) -> ToxicityModel:
    """Train on the full ``text`` of at most ``max_examples`` labelled documents, sampled by hash.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels and ids are ignored. Texts are deduplicated, and are
    treated as toxic if any of their labels is positive.

    Examples are split into folds. Features are computed out of fold, from a lexicon of at most ``max_terms`` terms,
    so the densities seen in training match those of unseen texts. One fold is held out from tree training and used
    for calibration.
    """
    spark = docs.sparkSession
    with ScratchFolder(spark, "toxicity") as scratch:
        examples = scratch.keep(_sample_examples(docs, labels, max_examples))
        base_rate = examples.agg(avg("label")).first()[0] or 0.0
        if base_rate in (0.0, 1.0):
            return ToxicityModel(base_rate)
        lexicon = fit_lexicon(examples, max_terms)
        # The featurized sample fits in one partition, and sorting it makes training deterministic on any cluster.
        features_df = examples.select(
            "draw", "fold", "label", _feature_vector(col("text"), col("fold"), lexicon)
        )
        features_df = scratch.keep(
            features_df.repartition(1).sortWithinPartitions("draw")
        )
        classifier = GBTClassifier(
            maxIter=n_trees,
            maxDepth=3,
            stepSize=0.2,
            maxBins=128,
            featureSubsetStrategy="0.6",
            seed=0,
        )
        trees = classifier.fit(features_df.filter(col("fold") != _CALIBRATION_FOLD))
        holdout_df = _score_with_trees(
            trees, features_df.filter(col("fold") == _CALIBRATION_FOLD)
        ).select("raw", "label")
        # Anchor points at 0 and 1 keep the calibration defined when a small fold is missing a class.
        anchors_df = spark.range(2).selectExpr(
            "double(id) AS raw", "double(id) AS label"
        )
        calibration = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(
            holdout_df.union(anchors_df)
        )
    return ToxicityModel(base_rate, lexicon, trees, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a document is toxic, based only on its full ``text``. Requires no shuffle.

    A null or empty text is scored like a text with no toxicity signals. Identical texts get identical scores. An
    existing ``score`` column is replaced and all other columns are preserved.
    """
    if model.trees is None:
        return docs.withColumn("score", lit(model.base_rate))
    features = _feature_vector(sanitize_text("text"), lit(NUM_FOLDS), model.lexicon)
    features_df = docs.drop("score").select(struct("*").alias("doc"), features)
    return model.calibration.transform(
        _score_with_trees(model.trees, features_df)
    ).select("doc.*", "score")


def compute_dense_features(
    texts: pa.Array, lexicon: Lexicon, fold: int = NUM_FOLDS
) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text."""
    words = split_words(texts)
    normalized = normalize_words(words.vocabulary)
    text_indices = offsets_to_parent_indices(words.bounds)
    learned_weights = lexicon.weigh(normalized, fold)
    is_insult, is_second_person = (
        np.asarray(pc.is_in(normalized, pa.array(terms)))
        for terms in (INSULTS, SECOND_PERSON_PRONOUNS)
    )
    weights = np.maximum(is_insult, learned_weights.max(axis=0))[words.codes]

    hits = np.flatnonzero(weights)
    max_weights = np.zeros(len(texts))
    np.maximum.at(max_weights, text_indices[hits], weights[hits])
    pronoun_prefix_sums = lengths_to_offsets(is_second_person[words.codes])
    window_start = np.maximum(hits - _PROXIMITY_WORDS, words.bounds[text_indices[hits]])
    window_stop = np.minimum(
        hits + _PROXIMITY_WORDS + 1, words.bounds[text_indices[hits] + 1]
    )
    hits_near_pronoun = hits[
        pronoun_prefix_sums[window_stop] > pronoun_prefix_sums[window_start]
    ]

    smoothed_length = words.counts + _SMOOTHING_WORDS
    features = {
        "lexicon_density": list_sums(weights, words.bounds) / smoothed_length,
        "insult_density": words.total(is_insult) / smoothed_length,
        "learned_word_density": words.total(learned_weights[0]) / smoothed_length,
        "learned_stem_density": words.total(learned_weights[1:].max(axis=0))
        / smoothed_length,
        "strongest_term": max_weights,
        "second_person_density": words.total(is_second_person) / smoothed_length,
        "addressed_density": np.bincount(
            text_indices[hits_near_pronoun], weights[hits_near_pronoun], len(texts)
        )
        / smoothed_length,
        "capitals_rate": words.total(pc.utf8_is_upper(words.vocabulary))
        / smoothed_length,
        "punctuation_rate": words.total(
            pc.count_substring_regex(words.vocabulary, "[!?]")
        )
        / smoothed_length,
        "obfuscation_rate": words.total(
            regex_matches(words.vocabulary, _OBFUSCATION_PATTERN)
        )
        / smoothed_length,
    }
    return np.column_stack([features[name] for name in FEATURES])


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample distinct labelled texts and assign them to folds, stratified by label."""
    label = F.max((col("toxic").cast("int") > 0).cast("double")).alias("label")
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(label)
    sampled_labels = broadcast(
        doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    texts = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        sampled_labels, "doc_id"
    )
    texts = (
        texts.groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", xxhash64("text"))
    )
    # One id can match many texts, so apply the limit again.
    sampled_keys = texts.select("draw", "label").orderBy("draw").limit(max_examples)
    fold = row_number().over(Window.partitionBy("label").orderBy("draw")) % NUM_FOLDS
    return texts.join(
        broadcast(sampled_keys.withColumn("fold", fold)), ["draw", "label"]
    )


def _feature_vector(text: Column, fold: Column, lexicon: Lexicon) -> Column:
    @arrow_udf("array<double>")
    def extract_features(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, folds in batches:
            for chunk in slice_by_bytes(texts):
                chunk_folds = folds[chunk].to_numpy()
                features = np.empty((len(chunk_folds), len(FEATURES)))
                for fold_id in np.unique(chunk_folds):
                    features[chunk_folds == fold_id] = compute_dense_features(
                        texts[chunk].filter(chunk_folds == fold_id), lexicon, fold_id
                    )
                yield pa.ListArray.from_arrays(
                    np.arange(len(features) + 1) * len(FEATURES), features.ravel()
                )

    return array_to_vector(extract_features(text, fold)).alias("features")


def _score_with_trees(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return trees.transform(df).withColumn("raw", vector_to_array("probability")[1])
