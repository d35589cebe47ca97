"""Cluster near-duplicate documents with an exact Jaccard similarity join on parity sketches.

1. Texts are sketched per size band as they are read. Exact duplicates then collapse into one node.
2. Similar texts differ in a bounded number of blocks, so by the pigeonhole principle they share
   one of their rarest. Only those are used as join keys, which keeps boilerplate out of the join.
3. A bucket of texts sharing a block is not expanded into pairs. It is merged into the
   neighbourhood of its most typical member, the pivot. Every edge lies within a neighbourhood.
4. Neighbourhoods are split into chunks of bounded size. A task compares the sketches in a chunk,
   verifies the candidate pairs, and returns only the edges needed to connect them.
5. The pivot is replicated to every chunk, which connects a large near-duplicate cluster in linear
   work. Only texts left outside that cluster are then compared with the other chunks.

No edge that would change a cluster is lost, and nothing is capped or sampled.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from worthline.llm.columns import (
    sha256_digest,
    map_texts,
    text_or_empty,
    with_struct_fields,
)
from worthline.llm.components import connected_components, with_roots
from worthline.llm.parity_sketches import (
    SKETCH_TYPE,
    SimilarityConfig,
    Tile,
    block_sketches,
)
from worthline.llm.tables import Store, bloom_filter_rows, workspace
from worthline.operators.joins import SkewedKeys, salted_join
from worthline.sources.storage import pin

# A chunk holds about this many texts, or fewer if they are long. A task holds two chunks at most.
CHUNK_TEXTS = 128
CHUNK_BYTES = 2 << 20
N_WAVES = 6


class SimilarPairs(NamedTuple):
    """All similar pairs of distinct texts, and the mapping from documents to texts.

    ``pairs`` has ``digest``, the larger ``other_digest`` and their ``jaccard`` similarity.
    ``membership`` has a row of ``doc_id`` and ``digest`` per document.
    """

    pairs: DataFrame
    membership: DataFrame


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    Texts are compared in full, regardless of length.
    A document with a null text or no words matches nothing and forms its own component.
    Rows are matched on text only, regardless of id. ``component_id`` is null only if every id in
    the component is null.
    """
    clusters = _cluster_texts(docs, similarity)
    component_id = when(col("n_shingles") > 0, col("component_id")).otherwise(
        col("doc_id")
    )
    membership = pin(
        docs.select("doc_id", sha256_digest(text_or_empty()).alias("digest"))
    )
    clustered_docs = salted_join(membership, clusters, ["digest"])
    return clustered_docs.select(
        "doc_id", "n_shingles", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate each near-duplicate cluster, keeping the row with the smallest id unchanged.

    Null ids sort last and ties are broken by row content, so only one of two identical rows is
    kept. Rows without words belong to no cluster and are all kept.
    """
    representatives = (
        _cluster_texts(docs, similarity).filter("is_leader").select("digest")
    )
    has_words = text_or_empty().rlike(r"[^\x20\x09-\x0D]")
    row = struct("*")
    ranked = docs.filter(has_words).select(
        sha256_digest(text_or_empty()).alias("digest"),
        row.alias("row"),
        _id_sort_key(xxhash64(row.cast("string"))).alias("rank"),
    )
    deduped = ranked.groupBy("digest").agg(min_by("row", "rank").alias("row"))
    return (
        deduped.join(representatives, "digest", "left_semi")
        .select("row.*")
        .union(docs.filter(~has_words))
    )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Return all similar pairs, for when clusters are not enough. Texts without words never match.

    Exact duplicates are not expanded, but n near duplicates of one text yield up to
    n * (n - 1) / 2 pairs. Task size is bounded; output size is not.
    """

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        digests, labels = np.unique(tile["digest"].to_numpy(), return_inverse=True)
        pairs = Tile(tile["text"].to_pylist(), similarity).links(labels)
        rows = [(digests[low], digests[high], jaccard) for low, high, jaccard in pairs]
        fields = {
            "digest": pa.binary(),
            "other_digest": pa.binary(),
            "jaccard": pa.float64(),
        }
        return pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))

    with workspace(docs.sparkSession) as store:
        _, members, texts = _generate_candidates(docs, similarity, store)
        tiles = _build_unmatched_tiles(members.withColumn("root", col("node")), store)
        pairs = _group_texts_by_tile(tiles, texts).applyInArrow(
            find_tile_pairs, "digest binary, other_digest binary, jaccard double"
        )
        membership = docs.select(
            "doc_id", sha256_digest(text_or_empty()).alias("digest")
        )
        return SimilarPairs(pin(pairs.distinct()), membership)


def _id_sort_key(tie_break: Column) -> Column:
    """Build a sort key that orders by id, nulls last, and then by ``tie_break``."""
    return struct(
        col("doc_id").isNull().alias("no_id"), "doc_id", tie_break.alias("tie_break")
    )


def _cluster_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``digest``, ``n_shingles``, ``component_id`` and ``is_leader`` per distinct text."""
    with workspace(docs.sparkSession) as store:
        nodes, members, texts = _generate_candidates(docs, similarity, store)
        components = _find_components(members, texts, similarity, store)
        labelled = with_roots(
            nodes.select("node", "digest", "doc_id", "n_shingles"), components
        )
        representative = F.min(_id_sort_key(col("digest"))).alias("leader")
        representatives = store(labelled.groupBy("root").agg(representative))
        return pin(
            labelled.join(representatives, "root").select(
                "digest",
                "n_shingles",
                col("leader.doc_id").alias("component_id"),
                (col("leader.tie_break") == col("digest")).alias("is_leader"),
            )
        )


def _generate_candidates(
    docs: DataFrame, similarity: SimilarityConfig, store: Store
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return one ``node`` per distinct text, the neighbourhood members, and their texts."""
    texts = docs.select(
        "doc_id",
        sha256_digest(text_or_empty()).alias("digest"),
        text_or_empty().alias("text"),
    )
    sketch = map_texts(
        col("text"), lambda text: block_sketches(text, similarity), SKETCH_TYPE
    )
    chunk_fraction = greatest(lit(1 / CHUNK_TEXTS), octet_length("text") / CHUNK_BYTES)
    # The sketches are as large as the texts, so release them before fetching any text.
    with workspace(docs.sparkSession) as temp_store:
        sketches = temp_store(
            with_struct_fields(texts, sketch)
            .withColumn("node", monotonically_increasing_id())
            .withColumn("load", least(chunk_fraction, lit(1.0)))
            .drop("text")
        )
        min_aggs = (
            F.min(name).alias(name) for name in ("node", "doc_id", "n_shingles", "load")
        )
        nodes = store(sketches.groupBy("digest").agg(*min_aggs))
        shared_blocks = _find_shared_blocks(sketches, store).join(
            nodes.select("node"), "node", "left_semi"
        )
    neighbours = _build_neighbourhoods(
        store(_select_rarest_blocks(shared_blocks)), store
    )
    members = store(neighbours.join(nodes.select("node", "digest", "load"), "node"))
    candidate_texts = bloom_filter_rows(texts, members, "digest")
    return (
        nodes,
        members,
        store(candidate_texts.groupBy("digest").agg(first("text").alias("text"))),
    )


def _find_shared_blocks(sketches: DataFrame, store: Store) -> DataFrame:
    """Return the blocks that each node shares with others, with the ``count`` of nodes per block.

    This is the only step that shuffles every block. It runs in batches by block hash, so each
    batch's shuffle files are freed before the next. The few skewed blocks are counted without
    shuffling their rows.
    """
    blocks = sketches.select("node", inline("bands")).select(
        "node", "band", "must_match", explode("blocks").alias("block")
    )
    skewed_keys = SkewedKeys(blocks, ["block"])
    non_skewed, skewed = skewed_keys.split(blocks)
    batches = [
        non_skewed.filter(pmod(shiftright("block", 32), lit(N_WAVES)) == batch_index)
        .withColumn("count", count("*").over(Window.partitionBy("block")))
        .filter(col("count") > 1)
        for batch_index in range(N_WAVES)
    ]
    if skewed_keys:
        batches.append(skewed.join(broadcast(skewed.groupBy("block").count()), "block"))
    return reduce(DataFrame.unionByName, map(store, batches))


def _select_rarest_blocks(shared_blocks: DataFrame) -> DataFrame:
    """Select each node's join key blocks, with ``typical`` measuring how common its blocks are.

    A similar pair shares ``must_match`` blocks, so the rarest is not among either node's
    ``must_match - 1`` most frequent. Most texts share fewer blocks and are filtered out here.
    """
    frequency_window = Window.partitionBy("node", "band").orderBy(
        desc("count"), "block"
    )
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = shared_blocks.withColumns(
        {
            "rank": row_number().over(frequency_window),
            "typical": F.sum("count").over(full_window),
        }
    )
    return ranked.filter("rank >= must_match").select("block", "node", "typical")


def _build_neighbourhoods(blocks: DataFrame, store: Store) -> DataFrame:
    """Pair each bucket's ``pivot`` with every ``node`` in the bucket, including itself."""
    pivots = store(
        blocks.groupBy("block")
        .agg(
            F.max(struct("typical", "node"))["node"].alias("pivot"),
            count("*").alias("size"),
        )
        .filter(col("size") > 1)
    )
    return blocks.join(pivots, "block").select("pivot", "node").distinct()


def _find_components(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Compute connected components over all edges within the neighbourhoods."""
    chunk_counts = store(
        members.groupBy("pivot").agg(ceil(F.sum("load")).alias("n_chunks"))
    )

    tiles = _build_pivot_tiles(members.join(chunk_counts, "pivot"))
    components = connected_components(
        store(_verify_candidates(tiles, texts, similarity)), store
    )

    multi_chunk_members = members.join(
        chunk_counts.filter(col("n_chunks") > 1), "pivot", "left_semi"
    )
    tiles = store(
        _build_unmatched_tiles(
            store(with_roots(multi_chunk_members, components)), store
        )
    )
    extra_edges = store(
        _verify_candidates(tiles, bloom_filter_rows(texts, tiles, "digest"), similarity)
    )
    if extra_edges.isEmpty():
        return components
    return connected_components(components.unionByName(extra_edges), store)


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per neighbourhood chunk, replicating the pivot to each."""
    chunks = when(
        col("node") == col("pivot"), sequence(lit(0), col("n_chunks") - 1)
    ).otherwise(array(_assign_chunk("n_chunks")))
    return members.select(
        "pivot", explode(chunks).alias("tile"), "digest", col("node").alias("root")
    )


def _build_unmatched_tiles(members: DataFrame, store: Store) -> DataFrame:
    """Build two-chunk tiles that pair each unmatched node with the rest of its neighbourhood.

    Unmatched nodes are those outside the neighbourhood's largest component. Their chunks are
    numbered first.
    """
    layouts = store(
        members.groupBy("pivot", "root")
        .agg(F.sum("load").alias("load"))
        .groupBy("pivot")
        .agg(
            F.max(struct("load", "root")).alias("main"),
            F.sum("load").alias("total"),
            count("*").alias("n_components"),
        )
        .filter(col("n_components") > 1)
        .select(
            "pivot",
            col("main.root").alias("main_root"),
            ceil("main.load").alias("n_main"),
            ceil(col("total") - col("main.load")).alias("n_stray"),
        )
    )
    is_unmatched = col("root") != col("main_root")
    n_unmatched_chunks = col("n_stray")
    chunk = when(is_unmatched, _assign_chunk("n_stray")).otherwise(
        n_unmatched_chunks + _assign_chunk("n_main")
    )
    n_partners = when(is_unmatched, n_unmatched_chunks + col("n_main")).otherwise(
        n_unmatched_chunks
    )
    return (
        members.join(layouts, "pivot")
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumn(
            "tile",
            greatest(chunk, "partner") * n_unmatched_chunks + least(chunk, "partner"),
        )
        .select("pivot", "tile", "digest", "root")
    )


def _assign_chunk(n_chunks_col: str) -> Column:
    return pmod(xxhash64("digest"), col(n_chunks_col))


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges between the roots in each tile, at most one per root."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        roots = tile["root"].to_numpy()
        merged_roots = Tile(tile["text"].to_pylist(), similarity).merged(roots)
        _, first_indices = np.unique(roots, return_index=True)
        changed_indices = first_indices[
            roots[first_indices] != merged_roots[first_indices]
        ]
        return pa.table(
            {"node": roots[changed_indices], "root": merged_roots[changed_indices]}
        )

    return _group_texts_by_tile(tiles, texts).applyInArrow(
        find_tile_edges, "node long, root long"
    )


def _group_texts_by_tile(tiles: DataFrame, texts: DataFrame) -> GroupedData:
    tile_texts = tiles.join(texts, "digest").withColumn(
        "text", col("text").cast("binary")
    )
    return tile_texts.groupBy("pivot", "tile")
