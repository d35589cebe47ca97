from dataclasses import replace

import pytest

from tests.helpers import assert_matches_sql, collect_by_key, connect, write_parquet
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    make_fuzz_texts,
    make_prose,
    words,
)
from worthline.llm import quality, queries, statements
from worthline.llm.quality import (
    RULE_BITS,
    POLICIES,
    STRICT_POLICY,
    Policy,
    apply_policy,
)

# Synthetic texts, each built to fail only the rule it is keyed by.
FAILING_TEXT_BY_RULE = {
    "too_short": make_prose(9, 0),
    "repeated_passages": f"{make_prose(6, 1)} {make_prose(30, 2)} {make_prose(6, 1)}",
    "symbol_heavy": "# ".join(words(20, 3)),
    "repeated_lines": make_prose(40, 4) + "\nagain" * 5,
    "odd_word_length": " ".join(word * 6 for word in words(20, 5)),
    "few_letters": " ".join(map(str, range(100, 120))),
    "stuttering": " ".join(f"{word} {word}" for word in words(20, 6)),
    "shouting": make_prose(20, 7).upper(),
    "bullet_list": "\n".join(f"- {make_prose(5, seed)}" for seed in range(8, 14)),
    "cut_lines": "\n".join(f"{make_prose(5, seed)}…" for seed in range(14, 18)),
    "damaged_encoding": make_prose(20, 18) + " \ufffd\ufffd\ufffd",
}
TEXTS = [
    *FAILING_TEXT_BY_RULE.values(),
    make_prose(10, 19),
    "# ".join(words(20, 20)).upper(),
    None,
    "",
]


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    return quality.write_quality_metrics(
        make_documents(spark, TEXTS), f"{tmp_path_factory.mktemp('q')}/ledger"
    )


def test_each_rule_sets_its_own_bit(ledger):
    combined_mask = RULE_BITS["symbol_heavy"] | RULE_BITS["shouting"]
    too_short_mask = RULE_BITS["too_short"]
    assert column(ledger, "failures") == [
        *RULE_BITS.values(),
        0,
        combined_mask,
        too_short_mask,
        too_short_mask,
    ]
    failed_rules = column(apply_policy(ledger, STRICT_POLICY), "failed_rules")
    assert failed_rules[: len(FAILING_TEXT_BY_RULE) + 1] == [
        *([rule] for rule in FAILING_TEXT_BY_RULE),
        [],
    ]


def test_ablation_matches_policy_with_rule_removed(ledger):
    def count_kept_docs_and_words(policy):
        rows = apply_policy(ledger, policy).filter("kept").collect()
        return len(rows), sum(row.n_words for row in rows)

    ablations = collect_by_key(quality.rule_ablations(ledger), "policy", "rule")
    for policy in POLICIES:
        n_kept, n_words = count_kept_docs_and_words(policy)
        for rule in policy.rules:
            row = ablations[policy.version, rule]
            ablated_policy = replace(policy, rules=tuple(set(policy.rules) - {rule}))
            assert count_kept_docs_and_words(ablated_policy) == (
                row.n_kept + row.n_regained,
                n_words + row.words_regained,
            )
            assert row.n_kept == n_kept
    shouting_row = ablations[STRICT_POLICY.version, "shouting"]
    assert (shouting_row.n_failing, shouting_row.fails_with) == (
        2,
        RULE_BITS["symbol_heavy"] | RULE_BITS["shouting"],
    )


def test_policy_rejects_unknown_rule():
    with pytest.raises(ValueError, match="spelling"):
        Policy("typo-1", ("spelling",))


def test_report_matches_sql_on_edge_case_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *TEXTS,
        *make_fuzz_texts([*"aab  \n\n\r\x0b|<é\xa0"], 500, 90),
    ]
    write_parquet(tmp_path / "documents.parquet", enumerate(texts), DOCUMENTS_SCHEMA)
    report = queries.quality_rules(spark, str(tmp_path)).drop(
        "kept", "failures", "policy"
    )
    assert_matches_sql(
        report, connect(tmp_path, ["documents"]), statements.TEXT_MEASUREMENTS_SQL
    )


def test_prose_policy_agrees_with_labels(spark, medium_data):
    labels = queries.read_table(spark, medium_data, "labels")
    rows = queries.quality_rules(spark, medium_data).join(labels, "doc_id").collect()
    assert not any(row.kept and row.base_failed for row in rows)
    matches_label = [
        row.kept == (row.quality == 1) for row in rows if not row.base_failed
    ]
    assert sum(matches_label) > 0.95 * len(matches_label)
