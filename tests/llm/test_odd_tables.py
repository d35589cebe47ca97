"""Test every operator on nulls, duplicates, a very long text, column collisions and empty input."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, localtimestamp

from tests.llm.samples import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, make_prose
from tests.llm.test_url_filters import ENTRIES_SCHEMA
from worthline.llm import (
    decontamination,
    near_duplicates,
    pii,
    quality,
    secret_scan,
    tables,
)
from worthline.llm.bpe import encode_documents
from worthline.llm.html_extraction import extract_main_text
from worthline.llm.mixing import MixConfig, sample_mix, measure_documents, apply_mix
from worthline.llm.token_counts import count_tokens
from worthline.llm.tokenizer_files import tokenizer_path
from worthline.llm.toxicity import ToxicityModel
from worthline.llm.url_filters import apply_url_rules
from worthline.sources.storage import new_scratch_folder
from worthline.sources.tables import create_small_dataframe

CONFLICTING_COLUMNS = (
    "record key _key row digest node spans at_risk reading Score decision token_ids a.b"
)
# A synthetic credential, email address and insult, so that every operator has something to detect.
SENSITIVE_TOXIC_TEXT = "token=madeUp123 from sam@example.com, you idiot"


def benchmark(docs):
    return create_small_dataframe(
        docs.sparkSession, [(1, "one")], "item_id bigint, text string"
    )


def judge_urls(docs):
    entries = [("x", "block", "one", "add", datetime(2024, 1, 1))]
    captures = docs.withColumns({"url": col("text"), "fetched_at": localtimestamp()})
    return apply_url_rules(
        captures, create_small_dataframe(docs.sparkSession, entries, ENTRIES_SCHEMA)
    )


def count(docs):
    cache_dir = new_scratch_folder(docs.sparkSession, "cache")
    return count_tokens(docs, tokenizer_path("byte_bpe_50k.json"), cache_dir)


def mix_all_once(docs):
    return apply_mix(
        docs, sample_mix(measure_documents(docs), {None: 1}, MixConfig(epochs=1))
    )


# Maps each name to (operator, expected number of edge-case rows removed).
OPERATORS = {
    "scan": (lambda docs: secret_scan.scan_secrets(docs).findings, 0),
    "redact": (
        lambda docs: secret_scan.redact_secrets(docs, secret_scan.scan_secrets(docs)),
        0,
    ),
    "group": (near_duplicates.near_duplicate_groups, 0),
    "deduplicate": (near_duplicates.drop_near_duplicates, 2),
    "extract": (lambda docs: extract_main_text(docs, html="text"), 0),
    "score": (ToxicityModel().score, 0),
    "detoxify": (ToxicityModel().drop_toxic, 3),
    "judge": (judge_urls, 0),
    "rate": (
        lambda docs: quality.apply_policy(quality.compute_quality_metrics(docs)),
        0,
    ),
    "encode": (
        lambda docs: encode_documents(docs, tokenizer_path("word_bpe_49k.json"), True),
        0,
    ),
    "count": (count, 0),
    "overlap": (
        lambda docs: decontamination.find_contamination(docs, benchmark(docs)),
        0,
    ),
    "decontaminate": (
        lambda docs: decontamination.drop_contaminated(docs, benchmark(docs)),
        1,
    ),
    "find": (pii.find_personal_data, 0),
    "anonymise": (pii.redact_personal_data, 0),
    "mix": (mix_all_once, 0),
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (),
        (20, SENSITIVE_TOXIC_TEXT),
        (20, SENSITIVE_TOXIC_TEXT),
        (None, SENSITIVE_TOXIC_TEXT),
    ]
    docs = create_small_dataframe(
        spark, [*rows, (3, make_prose(250_000, seed=0))], DOCUMENTS_SCHEMA
    )
    # Deliberately corrupted for the test: these bytes are not valid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 30L AS doc_id, string(X'6120FF20C3') AS text")
    docs = docs.unionByName(invalid_utf8_df, allowMissingColumns=True).coalesce(2)
    return docs.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS.split())
    ).checkpoint()


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_rows_and_empty_input(odd_docs, name):
    operator, n_removed = OPERATORS[name]
    result = operator(odd_docs)
    empty_result = operator(odd_docs.filter("doc_id < 0"))
    assert len(result.collect()) == odd_docs.count() - n_removed
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    if "lang" in result.columns:
        assert result.select("key", "record", "`a.b`").first() == (
            "key",
            "record",
            "a.b",
        )
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes


def test_uses_skew_join_when_lookup_table_is_too_large_to_broadcast(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 100)
    session = spark.newSession()
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "10k")
    skewed_df = session.range(200_000, numPartitions=8).selectExpr(
        "id", "if(id % 4 > 0, 0, id) AS k"
    )
    joined_df = skewed_df.join(
        tables.prepare_lookup_table(skewed_df.groupBy("k").count()), "k"
    )
    assert len(joined_df.toArrow()) == 200_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
