import random

import pytest

import corpus_pipeline
from panelcast.sources import folders
from panelcast.sources.scratch import ScratchFolder, materialize
from tests.llm.made_up import DOCS_SCHEMA, generate_sentence, add_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_produces_expected_output(spark, frame):
    rng = random.Random(1)
    texts = dict(enumerate(generate_sentence(rng, 80) for _ in range(40)))
    texts |= {
        40: f"Home | News | Shop\n{generate_sentence(rng, 20_000)}",
        41: None,
        42: "spam " * 50,
        43: generate_sentence(rng, 80, "αβγδεζηθ"),
        44: generate_sentence(rng, 80, "0123456789"),
        45: texts[0],
        46: texts[1] + " Also.",
    }
    rows = [
        (n, text, None if n in (39, 43) else "xx", ("a", "b", None)[n % 3], None)
        for n, text in texts.items()
    ]
    docs = add_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, [*rows, rows[2]]), "kept", "score", "size", "doc"
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        input_columns = docs.columns
        docs = materialize(stage(spark, docs, ""), name)
        assert name == "packing" or docs.columns == input_columns
        outputs[name] = docs.toPandas()

    cleaned = outputs["quality"].set_index("doc_id")
    assert set(texts) - set(cleaned.index) == {41, 42}
    assert cleaned.text[40] == texts[40].split("\n")[1] and cleaned.n_chars[40] == len(
        cleaned.text[40]
    )
    assert set(cleaned.index) - set(outputs["language"].doc_id) == {43, 44} and set(
        outputs["language"].lang
    ) == {"xx"}
    assert sorted(outputs["near_duplicates"].doc_id) == list(range(41))
    assert outputs["mixing"].doc_id.value_counts().max() == 2 and set(
        outputs["mixing"]["size"]
    ) == {"size"}
    packed = (
        outputs["packing"]
        .groupby(["doc_id", "copy", "doc_tokens"], as_index=False)
        .length.sum()
    )
    assert sorted(packed.doc_id) == sorted(
        outputs["mixing"].doc_id
    ) and packed.length.equals(packed.doc_tokens)


@pytest.mark.parametrize("n_files", [0, 1, 2])
def test_shards_preserve_curriculum_order_for_any_file_count(
    spark, frame, tmp_path, n_files
):
    docs = frame(
        DOCS_SCHEMA, [(n, f"{n:036}") for n in reversed(range(2048))]
    ).coalesce(1)
    if n_files:
        docs.write.option("maxRecordsPerFile", 2048 // n_files).parquet(
            str(tmp_path / "mixed")
        )
        docs = spark.read.parquet(str(tmp_path / "mixed"))
    chunks = corpus_pipeline.pack_sequences(
        spark, docs, "", shard_bytes=51_200
    ).collect()
    assert {(chunk.doc_id // 512, chunk.sequence_id >> 32) for chunk in chunks} == {
        (3, 0),
        (2, 1),
        (1, 2),
        (0, 3),
    }


def test_language_filter_keeps_texts_with_letters_when_corpus_is_unlabelled(
    spark, frame
):
    docs = frame(
        DOCUMENTS_SCHEMA,
        [(1, "Words.", None, None, None), (2, "123", None, None, None)],
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    ] == [1]


def test_empty_input_returns_no_rows_and_cleans_up_intermediate_folders(
    spark, frame, tmp_path
):
    frame(DOCUMENTS_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    scratch_glob = f"{ScratchFolder(spark, 'test').path.rpartition('/')[0]}/panelcast-*"
    initial_count = folders.count_glob_matches(spark, scratch_glob)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert folders.count_glob_matches(spark, scratch_glob) == initial_count + 1
