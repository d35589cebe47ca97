import random

import numpy as np
import pytest

from tests.helpers import assert_matches_sql, connect
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    make_fuzz_texts,
    make_prose,
    words,
)
from worthline.llm import decontamination, queries, statements
from worthline.llm.decontamination import (
    WinnowingConfig,
    drop_contaminated,
    find_contamination,
    winnow,
)
from worthline.sources.tables import create_small_dataframe

BENCHMARK_SCHEMA = "item_id bigint, text string"


def assert_matches_brute_force(spark, texts, items, winnowing=WinnowingConfig()):
    docs = make_documents(spark, texts)
    benchmark = create_small_dataframe(spark, items, BENCHMARK_SCHEMA)
    rows = sorted(find_contamination(docs, benchmark, winnowing).collect())
    for text, row in zip(texts, rows, strict=True):
        hit_positions = [position for span in row.spans for position in range(*span)]
        expected = plain.compute_contamination(text, items, winnowing.window_words)
        assert (
            row.n_words,
            hit_positions,
            row.item_ids,
        ) == expected and row.n_hit == len(hit_positions)
    clean_ids = [row.doc_id for row in rows if not row.n_hit]
    assert 0 < len(clean_ids) < len(rows)
    assert column(drop_contaminated(docs, benchmark, winnowing), "doc_id") == clean_ids


def test_finds_all_matching_windows_for_long_and_short_items(spark, either_join):
    rng = random.Random(0)
    passages = [words(length, seed=length) for length in (*range(1, 13), 40)]
    items = [(n, " ".join(passage)) for n, passage in enumerate(passages)]
    items += [(50, None), (51, "?!"), (None, "Ünï 😀"), items[-1], (52, items[-1][1])]
    texts = list(EDGE_CASE_TEXTS)
    for passage in passages * 2 + passages[-1:] * 60:
        start = rng.randrange(max(len(passage) - 8, 2))
        excerpt = ", ".join(passage[start : start + rng.randint(9, 12)]).upper()
        texts.append(
            f"{make_prose(rng.randint(0, 6), 100)} {excerpt}_{make_prose(rng.randint(0, 6), 101)}"
        )
    assert_matches_brute_force(spark, texts, items)


@pytest.mark.parametrize("winnowing", [WinnowingConfig(), WinnowingConfig(8, 2)])
def test_matches_brute_force_with_repetitive_texts_and_saturated_filter(
    spark, monkeypatch, winnowing
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    items = [
        f"a b b a a a {text}" for text in make_fuzz_texts(["a ", "b "], 8, 20, seed=1)
    ]
    texts = ["a " * 2000, *make_fuzz_texts(["a ", "b "], 150, 60)]
    assert_matches_brute_force(
        spark, texts, list(enumerate([*items, "a " * 15])), winnowing
    )


def test_join_size_is_linear_when_all_items_and_documents_share_a_phrase(
    spark, monkeypatch
):
    original_join = decontamination.join_lookup
    row_counts = []

    def spy_join(*args):
        row_counts.append(original_join(*args).count())
        return original_join(*args)

    def make_texts(seeds):
        phrase = "which of the following is most likely"
        return [
            f"{make_prose(12, n)} {phrase} {make_prose(12, n + 0.5)}" for n in seeds
        ]

    monkeypatch.setattr(decontamination, "join_lookup", spy_join)
    for size in (500, 2000):
        benchmark = create_small_dataframe(
            spark, enumerate(make_texts(range(size))), BENCHMARK_SCHEMA
        )
        result = find_contamination(
            make_documents(spark, make_texts(range(size, 2 * size))), benchmark
        )
        assert result.filter("n_hit > 0").isEmpty()
        assert size / 2 < sum(row_counts) < 3 * size
        row_counts.clear()


def test_winnowing_covers_every_window_at_expected_density():
    positions = winnow(np.random.default_rng(0).integers(0, 2**63, 20_000), 6)
    assert np.diff([-1, *positions, 20_000]).max() <= 6
    assert len(positions) / 20_000 == pytest.approx(2 / 7, abs=0.01)


def test_empty_benchmark_produces_no_matches(spark):
    result = find_contamination(
        make_documents(spark, ["a b"]),
        create_small_dataframe(spark, [], BENCHMARK_SCHEMA),
    )
    assert result.collect() == [(0, 2, 0, [], [])]


def test_contamination_report_matches_reference_sql(spark, medium_data):
    connection = connect(medium_data, ["documents", "benchmark"])
    report = queries.contamination(spark, medium_data)
    assert_matches_sql(report, connection, statements.BENCHMARK_OVERLAP_SQL)
