"""The corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, get, lit

from panelcast.llm.columns import sanitize_text, word_count
from panelcast.llm.curriculum import assign_schedules_round_robin, plan_curriculum
from panelcast.llm.html_text import extract_main_text
from panelcast.llm.jaccard import group_near_duplicates
from panelcast.llm.katz import fit_katz_model, score_documents
from panelcast.llm.language import fit_language_filters, identify_languages
from panelcast.llm.packing import pack_by_retrieval
from panelcast.llm.quality import clean_documents
from panelcast.llm.toxicity import fit_toxicity_model, score_toxicity
from panelcast.sources.scratch import ScratchFolder, materialize
from panelcast.sources.tables import get_table_path

EOS_TOKEN_ID = 1
# All sources start with equal weights and then diverge, giving mean weights of 5, 2 and 1.
SCHEDULES = ((1, 9), (1, 3), (1, 1))
BUDGET_RATIO = 1.5
TOXICITY_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document chunk."""
    return pack_by_retrieval(
        read_corpus_table(spark, data_dir),
        tokenizer_file(),
        EOS_TOKEN_ID,
        with_ids=False,
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained with 1/7 of the documents held out."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(7)
    with ScratchFolder(spark, "katz") as scratch:
        model = fit_katz_model(docs.filter(~held_out), scratch.path)
        scores = score_documents(docs, model)
    train_tokens = lit(model.estimates.train_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and curriculum positions, sorted by first use, unused ones last."""
    sizes = read_corpus_table(spark, data_dir).select(
        "doc_id", "source", word_count(sanitize_text("text")).alias("size")
    )
    sizes = materialize(sizes, "sizes")
    plan = materialize(
        plan_curriculum(
            sizes, assign_schedules_round_robin(sizes, SCHEDULES), BUDGET_RATIO
        ),
        "mix",
    )
    sorted_plan = plan.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")
    return sorted_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, using a 75% Jaccard similarity threshold on five-word shingles."""
    return group_near_duplicates(read_corpus_table(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with 1/4 of the labels held out."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(4)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using a model trained with 1/4 of the documents held out."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(4)
    predictions = identify_languages(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes line-level quality filtering, along with the underlying metrics."""
    return clean_documents(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_punctuation_lines",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "lost_chars",
    )


def _is_held_out(n_folds: int) -> Column:
    """Return a predicate selecting one of ``n_folds`` hash-based folds. A null ``doc_id`` is never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)
