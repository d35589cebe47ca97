"""Conversation prefix trie tests. All chat turns are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from tests.helpers import assert_same_rows
from tests.llm import plain
from tests.llm.samples import make_prose
from worthline.llm import conversation_trie, queries
from worthline.llm.conversation_trie import conversation_paths, prefix_trie
from worthline.llm.id_lists import digest_id_lists
from worthline.llm.parentheses import Parentheses
from worthline.llm.queries import trie_summary
from worthline.sources.tables import create_small_dataframe

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def assert_trie_matches_reference(spark, rows):
    turns = create_small_dataframe(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS path", "2 AS count", "3 AS place"
    )
    actual = trie_summary(prefix_trie(conversation_paths(turns)))
    assert_same_rows(
        actual.collect(), plain.trie_nodes(plain.group_conversation_turns(rows))
    )


@settings(deadline=None)
@given(st.lists(st.integers(-300, 300), max_size=60))
def test_parentheses_match_stack_based_reference(runs):
    bits, stack, close_by_open = [True], [0], {}
    for is_open in [*(run > 0 for run in runs for _ in range(abs(run))), None]:
        for _ in range(
            len(stack) if is_open is None else int(is_open or len(stack) > 1)
        ):
            if is_open:
                stack.append(len(bits))
            else:
                close_by_open[stack.pop()] = len(bits)
            bits.append(bool(is_open))
    tree = Parentheses(np.array(bits))
    positions = np.arange(len(bits))
    assert tree.find_close(np.array(list(close_by_open))).tolist() == list(
        close_by_open.values()
    )
    assert np.array_equal(tree.rank_open(positions), np.cumsum(bits))
    assert tree.rank_leaves(positions)[-1] == sum(
        end == start + 1 for start, end in close_by_open.items()
    )


@pytest.mark.parametrize("turns_per_shard", [1, 23, 1 << 15])
def test_trie_matches_reference_across_shard_sizes(spark, monkeypatch, turns_per_shard):
    monkeypatch.setattr(conversation_trie, "TURNS_PER_SHARD", turns_per_shard)
    rng = random.Random(turns_per_shard)
    choices = [("user", "hi there")] * 4 + [
        ("bot", "hi there"),
        ("user", "a b\tc\n"),
        ("", ""),
    ]
    rows = [
        (conv_id, turn, *rng.choice(choices))
        for conv_id in rng.sample(range(-300, 3000), 400)
        for turn in range(rng.choice([1, 1, 2, 3, 4, 6, 9]))
    ]
    rows += [
        (5000 + n, turn, "user", "hi there") for n in range(3) for turn in range(70 + n)
    ]
    assert_trie_matches_reference(spark, rng.sample(rows, len(rows)))


@pytest.mark.parametrize("turns_per_piece, turns_per_shard", [(1, 1 << 15), (3, 11)])
def test_trie_matches_reference_across_conversation_chunk_sizes(
    spark, monkeypatch, turns_per_piece, turns_per_shard
):
    monkeypatch.setattr(conversation_trie, "TURNS_PER_PIECE", turns_per_piece)
    monkeypatch.setattr(conversation_trie, "TURNS_PER_SHARD", turns_per_shard)
    rng = random.Random(turns_per_piece)
    choices = [("user", "hi there")] * 9 + [("bot", "a b c"), (None, None)]
    rows = [
        (conv_id, rng.choice([turn] * 8 + [None, 2]), *rng.choice(choices))
        for conv_id in rng.sample(range(-300, 3000), 300)
        for turn in range(rng.choice([1, 2, 3, 4, 6, 7, 9, 12, 20]))
    ]
    assert_trie_matches_reference(spark, [*rows, *[(5000, 0, "user", "hi there")] * 50])


def test_long_conversation_is_split_across_shards(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "TURNS_PER_SHARD", 2000)
    original_shards = conversation_trie._shards
    shard_sizes = []

    def spy_shards(paths):
        shards = original_shards(paths)
        turn_counts = shards.groupBy("shard").agg(F.sum(size("tokens")))
        shard_sizes.extend(n_turns for _, n_turns in turn_counts.collect())
        return shards

    monkeypatch.setattr(conversation_trie, "_shards", spy_shards)
    # The second conversation repeats the first 5,000 of the first one's 30,000 turns.
    key_exprs = "id div 30000 AS conv_id", "id % 30000 AS turn"
    turns = spark.range(35_000).selectExpr(
        *key_exprs, "'a' AS role", "string(id % 30000) AS text"
    )
    nodes = (
        prefix_trie(conversation_paths(turns)).nodes.drop("ending").filter("depth > 0")
    )
    assert sorted(nodes.collect()) == [
        (0, depth, 0, 1 + (depth <= 5000), depth < 30_000, 1, max(5001 - depth, 0))
        for depth in range(1, 30_001)
    ]
    assert max(shard_sizes) < 2000 + 2 * (conversation_trie.TURNS_PER_PIECE + 1)


def test_handles_nulls_ties_duplicates_and_long_texts(spark, either_join):
    long_text = make_prose(200_000, seed=0)
    rows = [
        (1, None, None, None),
        (1, 0, "a", "b c"),
        (2, 7, "", ""),
        (2, 9, "a", "b c"),
    ]
    rows += [(3, 0, "b", "x"), (3, 0, "a", "z"), (3, 0, "a", "y")]
    rows += [(4, 0, "a", "y"), (4, 1, "a", "z")]
    rows += [
        (5, None, "a", long_text),
        (5, None, "a", long_text),
        (6, 0, "a", long_text),
        (None, 0, "a", "y"),
    ]
    assert_trie_matches_reference(spark, [*rows, (7, 0, "a:", "b"), (8, 0, "a", ":b")])


def test_empty_input_has_no_nodes_and_empty_conversations_end_at_root(spark):
    assert_trie_matches_reference(spark, [])
    paths = conversation_paths(
        create_small_dataframe(
            spark, [(10, 0, "a", "b"), (9, 0, "a", "b")], TURNS_SCHEMA
        )
    )
    empty_paths = paths.selectExpr(
        "conv_id", "if(conv_id = 9, null, slice(path, 1, 0)) AS path"
    )
    actual = trie_summary(prefix_trie(empty_paths)).collect()
    assert actual == [(9, 0, None, 2, 0, 1, 0, plain.sha256("9,10"))]


def test_hot_prefix_is_split_across_shards_and_savings_use_custom_token_counts(
    spark, monkeypatch
):
    monkeypatch.setattr(conversation_trie, "TURNS_PER_SHARD", 300)
    original_shards = conversation_trie._shards
    shard_sizes = []

    def spy_shards(paths):
        shards = original_shards(paths)
        shard_sizes.extend(
            row["count"] for row in shards.groupBy("shard").count().collect()
        )
        return shards

    monkeypatch.setattr(conversation_trie, "_shards", spy_shards)
    text_expr = "if(id % 2 = 0 OR id < 4000, 'hello', string(id)) AS text"
    turns = spark.range(6000).selectExpr(
        "id div 2 AS conv_id", "id AS turn", "'a' AS role", text_expr
    )
    hot_prefix = prefix_trie(conversation_paths(turns, lit(10))).nodes.filter(
        "depth = 1"
    )
    assert hot_prefix.drop("ending").collect() == [
        (0, 1, 0, 3000, 1001, 1001, 10 * (2999 + 1999))
    ]
    assert len(shard_sizes) == 11 and max(shard_sizes) == 101


def test_ids_are_hashed_in_numeric_order_across_chunks(spark):
    ids = random.Random(0).sample(range(-(10**7), 10**7), 30_000)
    df = create_small_dataframe(
        spark, [(bytes([n > 0]), n) for n in ids], "sign binary, id bigint"
    )
    assert dict(digest_id_lists(df, "sign", "id").collect()) == {
        bytes([sign]): plain.sha256(
            ",".join(str(n) for n in sorted(ids) if (n > 0) == sign)
        )
        for sign in (False, True)
    }


def test_trie_report_matches_reference(spark, small_data):
    turns = plain.group_conversation_turns(
        queries.read_table(spark, small_data, "conversations").collect()
    )
    actual = queries.conversation_trie(spark, small_data)
    assert_same_rows(actual.collect(), plain.trie_nodes(turns))
