"""Pipeline from raw documents to packed training sequences: clean, filter by language, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return rows with the same columns as ``docs``. Malformed
rows are handled as documented by each stage's operator, and empty input produces empty output.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, length, struct

from panelcast.llm.columns import sanitize_text, word_count
from panelcast.llm.curriculum import (
    assign_schedules_round_robin,
    plan_curriculum,
    build_training_order,
)
from panelcast.llm.jaccard import drop_near_duplicates
from panelcast.llm.language import (
    UNDETERMINED,
    fit_language_filters,
    identify_languages,
)
from panelcast.llm.packing import MAX_PHASES, SHARD_BYTES, pack_by_retrieval
from panelcast.llm.quality import clean_documents
from panelcast.llm.queries import (
    BUDGET_RATIO,
    EOS_TOKEN_ID,
    SCHEDULES,
    read_corpus_table,
    tokenizer_file,
)
from panelcast.sources.scratch import ScratchFolder, materialize, scratch_scope

MIN_LANGUAGE_SCORE = 0.5
_PHASE_ROWS = 512


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules, with failing lines removed."""
    valid_df = clean_documents(_select_inputs_with_doc(docs, "text")).filter("kept")
    doc = col("doc").withField("text", col("clean_text"))
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", length("clean_text").cast("long"))
    return valid_df.select(doc.alias("doc")).select("doc.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents classified as one of the languages labelled in ``docs``, filling a null ``lang`` with the prediction.

    If no document is labelled, there is nothing to fit on, so only documents without any letters are dropped.
    """
    filters = fit_language_filters(docs)
    if not filters.languages:
        return docs.filter(sanitize_text("text").rlike(r"\p{L}"))
    identified_df = identify_languages(_select_inputs_with_doc(docs, "text"), filters)
    valid_df = identified_df.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    )
    return valid_df.select(
        col("doc").withField("lang", coalesce("doc.lang", "lang_pred")).alias("doc")
    ).select("doc.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the curriculum, sorted in training order."""
    sized_df = _select_inputs_with_doc(
        docs, "doc_id", "source", word_count(sanitize_text("text")).alias("size")
    )
    return build_training_order(
        plan_curriculum(
            sized_df, assign_schedules_round_robin(docs, SCHEDULES), BUDGET_RATIO
        )
    ).select("doc.*")


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token ids.

    In a range-sorted table, file names follow the sort order and each file is sorted. Blocks of consecutive rows within
    a file can therefore serve as phases, and sequence ids follow the curriculum across shards for any number of files.
    Input that is not read directly from files is first materialized in its current order.
    """
    try:
        file_metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        docs = materialize(docs, "ordered")
        file_metadata = docs.metadataColumn("_metadata")
    # Reserve half of the phases for the partial blocks at the end of each file.
    rows_per_phase = max(_PHASE_ROWS, 2 * docs.count() // MAX_PHASES + 1)
    phase = struct(
        file_metadata["file_path"].alias("file"),
        floor(file_metadata["row_index"] / rows_per_phase).alias("run"),
    )
    return pack_by_retrieval(
        docs, tokenizer_file(), EOS_TOKEN_ID, shard_bytes=shard_bytes, phase=phase
    )


STAGES = [
    ("quality", keep_clean),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = ScratchFolder(spark, name)
        with scratch_scope():
            docs = folder.keep(stage(spark, docs, sf_dir))
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return docs


def _select_inputs_with_doc(docs: DataFrame, *input_cols) -> DataFrame:
    """Select an operator's input columns plus the full row as a ``doc`` struct, so outputs cannot overwrite its columns."""
    return docs.select(struct("*").alias("doc"), *input_cols)
