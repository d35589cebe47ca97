"""Data skew tests: half of the documents share one text, and broadcast joins are disabled."""

import pytest

from tests.helpers import parse_ts, write_parquet
from tests.llm.samples import DOCUMENTS_SCHEMA, column, make_prose
from worthline.llm import queries, tables
from worthline.llm.url_filters import apply_url_rules
from worthline.sources.tables import create_small_dataframe

N_COPIES = 30
PASSAGE = make_prose(12, seed=1)
# The credential is synthetic.
TEXTS = [f"{PASSAGE} token=madeUp123"] * N_COPIES + [
    str(number) for number in range(N_COPIES)
]


@pytest.fixture(autouse=True)
def nothing_is_small(as_if_huge, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", -1)


def is_salted(df, capsys):
    df.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    return any("SortMergeJoin" in line and "_slice" in line for line in plan_lines)


@pytest.mark.parametrize(
    ("report", "marks_copies"),
    [
        (queries.secrets, "n_at_risk = 1"),
        (queries.near_duplicates, "component_id = 0"),
        (queries.token_counts, "n_tokens > 12"),
        (queries.contamination, "n_hit = 12"),
    ],
)
def test_hot_text_join_is_salted_and_returns_one_row_per_document(
    spark, tmp_path, capsys, report, marks_copies
):
    write_parquet(
        tmp_path / "documents.parquet", list(enumerate(TEXTS)), DOCUMENTS_SCHEMA
    )
    write_parquet(
        tmp_path / "benchmark.parquet", [(0, PASSAGE)], "item_id bigint, text string"
    )
    result = report(spark, str(tmp_path))
    assert is_salted(result, capsys)
    flagged_df = result.selectExpr("doc_id", f"{marks_copies} AS is_copy")
    assert column(flagged_df, "is_copy") == [True] * N_COPIES + [False] * N_COPIES


def test_hot_host_rule_matches_each_capture_once(spark):
    captures = [
        (f"https://busy.example/{page}", parse_ts("2020-02-01"))
        for page in range(N_COPIES)
    ]
    rule = "spam", "block", "busy.example", "add", parse_ts("2020-01-01")
    rule_fields = "list_name string, verdict string, pattern string, action string"
    result = apply_url_rules(
        create_small_dataframe(spark, captures, "url string, fetched_at timestamp_ntz"),
        create_small_dataframe(
            spark, [rule], f"{rule_fields}, effective_at timestamp_ntz"
        ),
    )
    assert (
        result.select("blocked", "n_active_rules").collect() == [(True, 1)] * N_COPIES
    )
