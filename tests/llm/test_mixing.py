import math
from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from tests.llm import plain
from tests.llm.samples import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, make_prose
from worthline.llm import mixing, queries
from worthline.llm.cube_method import (
    LANDING_UNITS,
    draw_balanced_sample,
    run_flight_phase,
    is_open,
    run_landing_phase,
)
from worthline.llm.mixing import (
    MixConfig,
    sample_mix,
    measure_documents,
    compute_source_targets,
    apply_mix,
)
from worthline.sources.tables import create_small_dataframe


def make_measured_docs(spark, sizes_by_source):
    rows = [
        (source, int(size))
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    docs = create_small_dataframe(
        spark, [(n, "", "en", *row) for n, row in enumerate(rows)], DOCUMENTS_SCHEMA
    )
    return measure_documents(docs, col("n_chars"))


def totals(mix):
    """Aggregate target and sampled tokens, and expected and sampled document counts, by source."""
    return mix.groupBy("source", "target").agg(
        F.sum(col("copies") * col("size")).alias("taken"),
        F.sum(try_divide("target", "source_size")).alias("expected"),
        F.sum("copies").alias("copies"),
        F.max("size").alias("largest"),
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 7, 7, 7, 300, 10**7]), max_size=300),
    st.floats(0, 1),
)
def test_flight_phase_preserves_totals_and_bounds_undecided_units(sizes, prob):
    sizes = np.array(sizes, np.int64)
    rng = np.random.default_rng(0)
    probs = run_flight_phase(np.full(len(sizes), prob), sizes, rng)
    assert is_open(probs).sum() <= LANDING_UNITS and ((0 <= probs) & (probs <= 1)).all()
    assert probs.sum() == pytest.approx(prob * len(sizes), abs=1e-5)
    assert probs @ sizes == pytest.approx(prob * sizes.sum(), abs=1e-8 * sizes.sum())
    assert set(run_landing_phase(probs, sizes, rng)) <= {0, 1}


def test_flight_phase_preserves_inclusion_probabilities_and_sample_totals_have_low_variance():
    rng = np.random.default_rng(1)
    sizes = rng.lognormal(4, 1.2, 150).astype(np.int64)
    probs = rng.uniform(0.05, 0.95, 150)
    flight_results = np.array([run_flight_phase(probs, sizes, rng) for _ in range(400)])
    z_scores = (flight_results.mean(axis=0) - probs) / np.sqrt(
        probs * (1 - probs) / len(flight_results)
    )
    assert np.abs(z_scores).max() < 4.5 and z_scores.std() < 1.25
    samples = np.array(
        [run_landing_phase(result, sizes, rng) for result in flight_results]
    )
    independent_std = math.sqrt((sizes**2 * probs * (1 - probs)).sum())
    assert np.abs((samples - probs) @ sizes).mean() < independent_std / 100
    assert np.abs((samples - probs).sum(axis=1)).mean() < 1


def test_balanced_sample_meets_target_total_with_size_outlier():
    rng = np.random.default_rng(2)
    sizes = np.array([20_000, *range(100, 500, 10)])
    for prob in (0.1, 0.9):
        sample_totals = [
            draw_balanced_sample(np.full(len(sizes), prob), sizes, rng) @ sizes
            for _ in range(20)
        ]
        assert sample_totals == pytest.approx([prob * sizes.sum()] * 20, abs=200)


@pytest.mark.parametrize(
    "recipe", [MixConfig(0.2, 1), MixConfig(1.5, 2), MixConfig(9, 3)]
)
def test_source_targets_match_iterative_redistribution(spark, recipe):
    rng = np.random.default_rng(2)
    sizes = {f"s{n}": int(rng.lognormal(6, 1.5)) for n in range(40)} | {
        None: 500,
        "empty": 0,
    }
    weights = dict(zip(sizes, cycle([3, 1, 2, 0.5])), absent=4, s7=0)
    del weights["s8"]
    docs = make_measured_docs(spark, {source: [size] for source, size in sizes.items()})
    actual = dict(
        compute_source_targets(docs, weights, recipe)
        .select("source", "target")
        .collect()
    )
    expected = plain.mix_targets(sizes, weights, recipe.epochs, recipe.max_copies)
    assert actual == pytest.approx(expected)


def test_hot_source_sampled_in_blocks_meets_token_and_document_targets(
    spark, monkeypatch, either_join
):
    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", 200)
    monkeypatch.setattr(mixing, "BLOCKS_MERGED", 5)
    rng = np.random.default_rng(3)
    counts = {"hot": 4000, "small": 300, None: 900}
    docs = make_measured_docs(
        spark, {source: rng.lognormal(5, 1.3, n) for source, n in counts.items()}
    )
    weights = {"hot": 3, "small": 0.1, None: 1}
    config = MixConfig(epochs=1)
    mix = sample_mix(docs, weights, config)
    assert (
        mix.count() == 5200
        and mix.filter("abs(copies - target / source_size) >= 1").isEmpty()
    )
    for row in totals(mix).collect():
        assert abs(row.taken - row.target) < 30 and abs(row.copies - row.expected) < 3

    assert sorted(sample_mix(docs.repartition(5), weights, config).collect()) == sorted(
        mix.collect()
    )


def test_mix_handles_edge_case_rows_and_preserves_columns(spark):
    texts = [*EDGE_CASE_TEXTS, make_prose(250_000, seed=0)]
    rows = [(n, text, "en", None) for n, text in enumerate(texts)] + [
        (None, "a b", "en", "x")
    ] * 2
    docs = create_small_dataframe(
        spark, [*rows, (20, None, "en", "mute")], DOCUMENTS_SCHEMA
    )
    docs = docs.selectExpr("*", "1 AS size", "2 AS key", "3 AS copies", "4 AS weight")
    weights = {None: 1, "x": 1, "mute": 1}
    mix = sample_mix(measure_documents(docs), weights, MixConfig(epochs=2))
    sizes = [len((text or "").encode().split()) for text in texts]
    expected = [
        *((n, size, 2) for n, size in enumerate(sizes)),
        *[(None, 2, 2)] * 2,
        (20, 0, 0),
    ]
    assert Counter(mix.select("doc_id", "size", "copies").collect()) == Counter(
        expected
    )
    assert Counter(apply_mix(docs, mix).collect()) == Counter(docs.collect()[:-1] * 2)

    empty_mix = sample_mix(measure_documents(docs.limit(0)), weights)
    assert empty_mix.collect() == [] and empty_mix.dtypes == mix.dtypes


def test_apply_mix_matches_sampled_counts_for_duplicate_keys(spark):
    counts = {"thinned": 600, None: 100, "unwanted": 50}
    rows = [
        (None, "a b", f"l{n % 7}", source, n)
        for source in counts
        for n in range(counts[source])
    ]
    docs = create_small_dataframe(spark, [*rows, *rows[:200]], DOCUMENTS_SCHEMA)
    docs = docs.selectExpr("*", "1 AS row", "map(1, 2) AS identity", "3 AS n_extra")
    mix = sample_mix(
        measure_documents(docs), {"thinned": 2, None: 3}, MixConfig(epochs=0.25)
    )
    sampled_counts = dict(
        mix.filter("copies > 0").groupBy("source").sum("copies").collect()
    )
    assert sampled_counts == pytest.approx({"thinned": 95, None: 142.5}, abs=1)

    mixed_docs = apply_mix(docs, mix)
    assert mixed_docs.dtypes == docs.dtypes
    row_counts = Counter(mixed_docs.select("source", "n_chars").collect())
    assert Counter(row.source for row in row_counts.elements()) == sampled_counts
    assert {row_counts[None, n] for n in range(100)} == {1, 2}
    repartitioned_result = apply_mix(docs.repartition(5), mix).select(
        "source", "n_chars"
    )
    assert Counter(repartitioned_result.collect()) == row_counts


def test_mix_report_meets_source_targets(spark, small_data):
    sizes = Counter()
    for row in queries.read_table(spark, small_data).collect():
        sizes[row.source] += len(row.text.encode().split())
    expected = plain.mix_targets(sizes, dict(zip(sorted(sizes), cycle([3, 1, 2]))))
    mix = queries.build_source_mix(spark, small_data)
    assert mix.filter("taken != copies * size OR copies > 2").isEmpty()
    for row in totals(mix).collect():
        assert row.target == pytest.approx(expected.pop(row.source))
        assert abs(row.taken - row.target) <= row.largest / 2
    assert not expected
