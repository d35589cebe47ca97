import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.helpers import write_parquet
from tests.llm.samples import DOCUMENTS_SCHEMA, column, make_prose
from tests.llm.test_tokenizers import WORD_BPE, reference_round_trip

PASSAGE = make_prose(12, seed=1)
ARTICLE = make_prose(90, seed=2)
# Synthetic test data, including the insults and the credential.
TEXTS = [
    f"{ARTICLE}. You stupid idiot",
    ARTICLE,
    f"{ARTICLE} again",
    f"{make_prose(30, seed=3)} {PASSAGE}",
    "log in with password: madeUp123 today",
    "",
    None,
]
SCHEMA = f"{DOCUMENTS_SCHEMA}, score string, key string"


def write_input_tables(data_dir, rows):
    write_parquet(data_dir / "documents.parquet", rows, SCHEMA)
    write_parquet(
        data_dir / "benchmark.parquet", [(0, PASSAGE)], "item_id bigint, text string"
    )
    write_parquet(data_dir / "labels.parquet", [], "doc_id bigint, toxic int")
    return str(data_dir)


def test_stages_read_previous_output_and_interrupted_run_resumes(
    spark, tmp_path, monkeypatch
):
    data_dir = write_input_tables(tmp_path, [*enumerate(TEXTS), (1, ARTICLE)])
    work_dir = str(tmp_path / "work")
    stages = corpus_pipeline.STAGES

    def interrupt(*_):
        raise InterruptedError

    failing_stages = [(name, interrupt) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, work_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    encoded = corpus_pipeline.run(spark, data_dir, work_dir)

    stage_outputs = [
        spark.read.parquet(f"{work_dir}/{name}") for name, _ in stages[:-1]
    ]
    expected_ids = [[1, 1, 2, 3, 4, 5, 6], [1, 3, 4, 5, 6], [1, 4, 5, 6], [1, 4, 5, 6]]
    assert [column(docs, "doc_id") for docs in stage_outputs] == expected_ids
    assert {docs.schema for docs in stage_outputs} == {StructType.fromDDL(SCHEMA)}
    expected_texts = [ARTICLE, "log in with password: <SECRET> today", "", None]
    assert column(stage_outputs[-1], "text") == expected_texts
    assert column(stage_outputs[-1], "n_chars") == [
        None,
        len(expected_texts[1]),
        None,
        None,
    ]
    assert (
        column(encoded, "token_ids")
        == reference_round_trip(WORD_BPE, expected_texts)[0]
    )


def test_stage_outputs_are_recomputed_when_documents_change(
    spark, tmp_path, monkeypatch
):
    passthrough_stages = [
        (name, lambda spark, docs, sf_dir: docs) for name in ("first", "second")
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", passthrough_stages)
    for texts in (["old"], ["new", "newer"]):
        data_dir = write_input_tables(tmp_path, list(enumerate(texts)))
        assert (
            column(corpus_pipeline.run(spark, data_dir, str(tmp_path / "work")), "text")
            == texts
        )


def test_accepts_minimal_schema_and_does_not_truncate_long_text(spark, tmp_path):
    data_dir = write_input_tables(tmp_path, [])
    long_text = make_prose(60_000, seed=4)
    rows = [(1, f"{long_text} token=madeUp123"), (2, f"{long_text} again")]
    write_parquet(tmp_path / "documents.parquet", rows, "doc_id bigint, text string")
    expected = reference_round_trip(WORD_BPE, [f"{long_text} token=<SECRET>"])[0]
    assert column(corpus_pipeline.run(spark, data_dir), "token_ids") == expected


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input_tables(tmp_path, [])).collect() == []
