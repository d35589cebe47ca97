"""Build a prefix trie of conversations to find shared prefixes and the tokens they save.

1. Each conversation is reduced to a path of turn digests, so texts are read once and are only
   shuffled to break ties in turn order.
2. Paths are deduplicated, sorted and split into shards with roughly equal turn counts. This avoids
   skew even when a third of all conversations share a prefix.
3. Each task encodes its shard's trie as balanced parentheses. A node's subtree lies between its two
   parentheses, so every subtree metric is a difference of ranks or of prefix sums.
4. Only boundary nodes, those on a shard's first and last paths, can also appear in other shards.
   They are keyed by ``spine``. Each shard also receives the path preceding its first, so it counts
   only its own contribution and the partial aggregates can be summed.
5. Very long conversations are split into segments. Later segments form separate tries, each under a
   hash of all earlier turns (``stem``), and their totals are propagated up to the split points.
"""

import hashlib
from itertools import pairwise
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    zeroifnull,
)

from worthline.llm.columns import count_words, text_or_empty
from worthline.llm.long_paths import (
    align_segments,
    sort_into_segments,
    with_prefix_hashes,
)
from worthline.llm.parentheses import Parentheses
from worthline.llm.tables import Store, join_lookup, prepare_lookup_table, workspace
from worthline.operators.joins import LookupTable
from worthline.operators.ordering import with_preceding_aggregate, with_position
from worthline.shipping import ship_package
from worthline.sources.storage import pin

DIGEST_BYTES = 16
TURNS_PER_SHARD = 1 << 15
TURNS_PER_PIECE = 1 << 10

ADDITIVE_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
# Totals for the subtree that continues past the end of a segment.
SUBTREE_TOTAL_COLUMNS = ("children_below", "leaves_below", "saved_below")
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *ADDITIVE_COLUMNS, "ending")
SHARD_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,"
    " saved_tokens long, ending binary, spine binary, parent_spine binary, start long"
)


class PrefixTrie(NamedTuple):
    """The nodes of a trie and a mapping from conversations to their terminal nodes.

    A node is a distinct prefix of ``depth`` turns, shared by ``n_convs`` conversations. It is
    identified by its depth and ``conv_id``, the smallest id among those conversations.
    ``parent_conv_id`` identifies its parent and is null for the root. ``n_children`` counts its
    children. Two metrics cover its subtree, including the node itself: ``n_leaves`` counts the
    leaves, and ``saved_tokens`` counts the tokens saved by processing each turn once instead of
    once per conversation.

    ``ends`` has ``conv_id`` and ``ending`` for every conversation. ``ending`` is the join key to
    the node for the conversation's full sequence of turns, and is null on all other nodes.
    """

    nodes: DataFrame
    ends: DataFrame


def conversation_paths(turns: DataFrame, n_tokens: Column | None = None) -> DataFrame:
    """Build a ``path`` per integer ``conv_id``, with the ``digest`` and ``n_tokens`` of each turn.

    Turns are ordered by ``turn``, nulls first, with ties broken by ``role`` and then ``text``. Null
    roles and texts are treated as empty, and duplicate rows count as separate turns. Rows with a
    null ``conv_id`` and extra columns are ignored. Texts may have any length. Token counts default
    to word counts unless ``n_tokens`` is given.

    A conversation longer than ``TURNS_PER_PIECE`` turns is split into several rows, each with its
    turn offset in ``start``.
    """
    role = text_or_empty("role")
    text = text_or_empty()
    turns = turns.filter(isnotnull("conv_id"))
    turn_key = struct(col("conv_id").cast("long").alias("conv_id"), "turn").alias(
        "place"
    )
    duplicate_keys = turns.groupBy(turn_key).count().filter(col("count") > 1)
    digest = sha2(concat_ws(":", F.length(role), role, text), 256).substr(
        1, 2 * DIGEST_BYTES
    )
    token_count = (
        count_words(text) if n_tokens is None else zeroifnull(n_tokens).cast("long")
    )
    step = struct(digest.alias("digest"), token_count.alias("n_tokens"))
    # Shuffle the text only when it is needed as a tiebreaker.
    sortable_turn = struct(
        "place.turn", when(isnotnull("count"), col("content")), "step"
    )
    steps = (
        turns.select(turn_key, struct(role, text).alias("content"), step.alias("step"))
        .join(prepare_lookup_table(duplicate_keys), "place", "left")
        .select("place.conv_id", sortable_turn.alias("turn"))
    )

    def collect_unsplit_paths(df: DataFrame) -> DataFrame:
        path = sort_array(collect_list("turn"))["step"].alias("path")
        return df.groupBy("conv_id").agg(lit(0).cast("long").alias("start"), path)

    lengths = turns.select(turn_key).groupBy("place.conv_id").count()
    long_ids = pin(lengths.filter(col("count") > TURNS_PER_PIECE).select("conv_id"))
    if long_ids.isEmpty():
        return collect_unsplit_paths(steps)
    long_convs = LookupTable(long_ids, ["conv_id"])
    segments = sort_into_segments(
        long_convs.attach(steps, "left_semi"), TURNS_PER_PIECE
    )
    return collect_unsplit_paths(long_convs.attach(steps, "left_anti")).unionByName(
        segments
    )


def prefix_trie(paths: DataFrame) -> PrefixTrie:
    """Build the prefix trie from the output of ``conversation_paths``.

    A conversation with an empty or null path belongs only to the root and ends there. Empty input
    produces no nodes, not even a root. Without a ``start`` column, paths are treated as unsplit.
    """
    ship_package(paths.sparkSession)
    start = col("start") if "start" in paths.columns else lit(0)
    with workspace(paths.sparkSession) as store:
        segments = store(
            paths.select("conv_id", start.cast("long").alias("start"), "path")
        )
        segments, has_splits = _build_keyed_segments(segments, store)
        nodes = _build_nodes(segments.filter(col("start") == 0), store)
        if has_splits:
            later_nodes = _build_nodes(segments.filter(col("start") > 0), store).filter(
                col("depth") > 1
            )
            nodes = nodes.union(
                later_nodes.withColumn("depth", col("start") + col("depth") - 1)
            )
        ends = segments.filter(isnotnull("ending")).select("conv_id", "ending")
        return PrefixTrie(pin(nodes.select(*NODE_COLUMNS)), pin(ends))


def _build_keyed_segments(segments: DataFrame, store: Store) -> tuple[DataFrame, bool]:
    """Return segments keyed for ``_build_nodes``, and whether any path reaches a split point."""
    start, length = col("start"), col("length")
    key = unhex(concat_ws("", "path.digest")).alias("key")
    tokens = coalesce("path.n_tokens", array()).alias("tokens")
    ending = unhex(sha2("key", 256))
    end = start + array_size("path")

    def prepare_unsplit_paths(df: DataFrame) -> DataFrame:
        extra_columns = {"ending": ending} | dict.fromkeys(
            SUBTREE_TOTAL_COLUMNS, lit(0)
        )
        return df.select("conv_id", "start", key, tokens).withColumns(extra_columns)

    long_conv_segments = segments.filter(end >= TURNS_PER_PIECE)
    lengths = store(
        long_conv_segments.groupBy("conv_id").agg(F.max(end).alias("length"))
    )
    if lengths.isEmpty():
        return prepare_unsplit_paths(segments), False
    long_convs = LookupTable(lengths, ["conv_id"])
    aligned_segments = align_segments(
        long_convs.attach(segments, "inner"), TURNS_PER_PIECE
    )
    # Prepend the prefix hash to its segment as a synthetic turn with zero tokens.
    prefixed_columns = {
        "key": coalesce(concat("stem", "key"), "key"),
        "tokens": when(start > 0, array_prepend("tokens", 0)).otherwise(col("tokens")),
    }
    aligned_segments = store(
        with_prefix_hashes(
            aligned_segments.select("conv_id", "start", "length", key, tokens)
        )
        .withColumns(prefixed_columns)
        .withColumn(
            "ending", when(length.between(start + 1, start + TURNS_PER_PIECE), ending)
        )
        .drop("length", "stem")
    )
    unsplit_paths = prepare_unsplit_paths(long_convs.attach(segments, "left_anti"))
    return (
        store(unsplit_paths.unionByName(_with_subtree_totals(aligned_segments, store))),
        True,
    )


def _with_subtree_totals(segments: DataFrame, store: Store) -> DataFrame:
    """Add ``SUBTREE_TOTAL_COLUMNS`` to the segments of long conversations.

    The subtree under a prefix hash is attributed to its smallest ``conv_id``. That conversation
    passes through every ancestor of the subtree, so each ancestor counts it exactly once.
    """
    later_segments = segments.filter(col("start") > 0).withColumns(
        dict.fromkeys(SUBTREE_TOTAL_COLUMNS, lit(0))
    )
    subtree_roots = _build_nodes(later_segments, store).filter(col("depth") == 1)
    subtotals = subtree_roots.select(
        "conv_id",
        (col("start") - TURNS_PER_PIECE).alias("start"),
        col("n_children").alias("children_below"),
        # The previous segment already counted the node at the split point as a leaf.
        (col("n_leaves") - 1).alias("leaves_below"),
        col("saved_tokens").alias("saved_below"),
    )
    join_keys = ["conv_id", "start"]
    sum_columns = ["leaves_below", "saved_below"]
    joined = segments.select(*join_keys, (-col("start")).alias("height")).join(
        subtotals, join_keys, "left"
    )
    totals = with_preceding_aggregate(
        joined.fillna(0), ["conv_id"], ["height"], F.sum, sum_columns
    ).withColumns(
        {name: col(name) + zeroifnull(f"earlier_{name}") for name in sum_columns}
    )
    return segments.join(totals.select(*join_keys, *SUBTREE_TOTAL_COLUMNS), join_keys)


def _build_nodes(segments: DataFrame, store: Store) -> DataFrame:
    """Build trie nodes from segment keys, tagging each node with its segments' ``start``."""
    distinct_paths = segments.groupBy("key", "start").agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        F.min("tokens").alias("tokens"),
        F.max("ending").alias("ending"),
        *(F.sum(name).alias(name) for name in SUBTREE_TOTAL_COLUMNS),
    )
    shards = _shards(store(distinct_paths)).groupBy("shard")
    nodes = store(shards.applyInArrow(_build_shard_nodes, SHARD_SCHEMA))
    boundary_nodes = store(_merge_boundary_nodes(nodes.filter(isnotnull("spine"))))
    merged = nodes.filter(isnull("spine")).unionByName(
        boundary_nodes, allowMissingColumns=True
    )
    parents = boundary_nodes.selectExpr(
        "spine AS parent_spine", "conv_id AS parent_conv_id"
    )
    boundary_children = merged.filter(isnotnull("parent_spine")).drop("parent_conv_id")
    return merged.filter(isnull("parent_spine")).unionByName(
        join_lookup(boundary_children, parents, "parent_spine")
    )


def _shards(paths: DataFrame) -> DataFrame:
    """Assign paths to shards, copying each shard's last path into the next with ``is_lead_in`` set."""
    weighted = paths.withColumn("weight", size("tokens") + 1)
    shard_id = expr(f"position div {TURNS_PER_SHARD}")
    next_id = expr(f"(position + weight) div {TURNS_PER_SHARD}")
    has_next = col("position") + col("weight") < col("n_total")
    shard_ids = when(
        has_next & (next_id > shard_id), array(shard_id, next_id)
    ).otherwise(array(shard_id))
    positioned = with_position(weighted, ["key"], weight="weight")
    return positioned.select(
        *paths.columns, posexplode(shard_ids).alias("is_lead_in", "shard")
    )


def _merge_boundary_nodes(partial_nodes: DataFrame) -> DataFrame:
    return partial_nodes.groupBy("spine", "parent_spine", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("ending").alias("ending"),
        F.min("start").alias("start"),
        *(F.sum(name).alias(name) for name in ADDITIVE_COLUMNS),
    )


def _build_shard_nodes(shard: pa.Table) -> pa.Table:
    """Return one shard's nodes in preorder, with the shard's partial aggregates for each."""
    shard = shard.sort_by("key")
    keys = shard["key"].to_pylist()
    lengths = np.array([len(key) for key in keys]) // DIGEST_BYTES
    lcp_lengths = (
        np.array([0, *map(len, map(commonprefix, pairwise(keys)))]) // DIGEST_BYTES
    )
    # The first nodes may also be in an earlier shard, which may have counted one of them as a leaf.
    n_inherited, extends_leaf = 0, False
    if shard["is_lead_in"][0].as_py():
        n_inherited = lcp_lengths[1] + 1
        extends_leaf = lcp_lengths[1] == lengths[0]
        shard, keys, lengths, lcp_lengths = (
            shard[1:],
            keys[1:],
            lengths[1:],
            np.append(0, lcp_lengths[2:]),
        )

    tree = Parentheses.of_sorted_paths(lengths, lcp_lengths)
    opens = np.flatnonzero(tree.bits)
    closes = tree.find_close(opens)
    depths = tree.excess[opens] - 1
    nodes = np.arange(len(opens))
    subtree_ends = tree.rank_open(closes)
    parents = _parents(depths)
    is_inherited = nodes < n_inherited

    def sum_subtrees(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[subtree_ends] - prefix_sums[nodes]

    # Each path ends at the last node it adds, and the paths through a node form a contiguous range.
    terminal_nodes = np.cumsum(lengths - lcp_lengths)
    path_ranges = np.searchsorted(
        terminal_nodes, np.column_stack([nodes, subtree_ends])
    )
    min_conv_ids = np.minimum.reduceat(
        np.append(shard["conv_id"], 0), path_ranges.ravel()
    )[::2]
    terminal_totals = np.zeros((1 + len(SUBTREE_TOTAL_COLUMNS), len(nodes)), np.int64)
    terminal_totals[:, terminal_nodes] = [
        shard[name].to_numpy() for name in ("n_convs", *SUBTREE_TOTAL_COLUMNS)
    ]
    n_ending, children_below, leaves_below, saved_below = terminal_totals
    n_convs = sum_subtrees(n_ending)
    all_tokens = np.append(0, pc.list_flatten(shard["tokens"]))
    tokens = all_tokens[(np.cumsum(lengths) - lengths)[path_ranges[:, 0]] + depths]
    n_leaves = (
        tree.rank_leaves(closes) - tree.rank_leaves(opens) + sum_subtrees(leaves_below)
    )
    n_children = (
        np.bincount(parents[max(n_inherited, 1) :], minlength=len(nodes))
        + children_below
    )

    boundary_keys = np.full(len(nodes), None)
    boundary_keys[:n_inherited] = _prefix_digests(keys[0])[:n_inherited]
    boundary_keys[subtree_ends == len(nodes)] = _prefix_digests(keys[-1])
    boundary_keys = pa.array(boundary_keys, pa.binary())
    parent_indices = pa.array(parents, mask=nodes == 0)
    return pa.table(
        {
            "conv_id": min_conv_ids,
            "depth": depths.astype(np.int64),
            "parent_conv_id": pa.array(min_conv_ids).take(parent_indices),
            "n_convs": n_convs,
            "n_children": n_children,
            "n_leaves": n_leaves - (is_inherited & extends_leaf),
            "saved_tokens": sum_subtrees(
                (n_convs - 1 + is_inherited) * tokens + saved_below
            ),
            "ending": shard["ending"].take(
                pa.array(path_ranges[:, 0], mask=n_ending == 0)
            ),
            "spine": boundary_keys,
            "parent_spine": boundary_keys.take(parent_indices),
            "start": shard["start"].take(path_ranges[:, 0]),
        }
    )


def _parents(depths: np.ndarray) -> np.ndarray:
    """Return each node's parent index from preorder depths. The root's value is arbitrary."""
    sort_keys = depths.astype(np.int64) * len(depths) + np.arange(len(depths))
    level_order = np.sort(sort_keys)
    return level_order[np.searchsorted(level_order, sort_keys - len(depths)) - 1] % len(
        depths
    )


def _prefix_digests(key: bytes) -> np.ndarray:
    """Hash every prefix of a path, root first, to get node ids that are consistent across shards."""
    hasher = hashlib.blake2b(digest_size=DIGEST_BYTES)
    digests = []
    for start in range(0, len(key) + 1, DIGEST_BYTES):
        digests.append(hasher.digest())
        hasher.update(key[start : start + DIGEST_BYTES])
    return np.array(digests, object)
