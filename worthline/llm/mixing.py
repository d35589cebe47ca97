"""Mix sources to target weights, using a sample balanced on token and document counts.

For a source sampled at a rate of 1.4, every document is included once, and a second time with
probability 0.4. Independent sampling would deviate from the target, especially when a few documents
are very long. The cube method instead balances the sample so that both totals match their targets.

Each source is hash-partitioned into bounded blocks. The flight phase runs independently per block
and leaves a few documents undecided. These are regrouped into fewer blocks until each source has a
single block, on which the landing phase runs.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    pmod,
    sequence,
    struct,
    to_json,
    try_divide,
    xxhash64,
    zeroifnull,
)

from worthline.llm import cube_method
from worthline.llm.columns import count_words, document_key, text_or_empty
from worthline.llm.tables import Store, join_lookup, prepare_lookup_table, workspace
from worthline.operators.ordering import with_preceding_aggregate
from worthline.shipping import ship_package
from worthline.sources.storage import pin
from worthline.sources.tables import create_small_dataframe

BLOCK_DOCUMENTS = 2_000
# Undecided documents from this many blocks form one block in the next round.
BLOCKS_MERGED = 20


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``epochs`` times the corpus size, capped at ``max_copies`` per document."""

    epochs: float = 1.5
    max_copies: int = 2
    seed: int = 42

    def __post_init__(self):
        if self.epochs < 0 or self.max_copies < 1:
            raise ValueError(
                "epochs must not be negative, and max_copies must be at least 1."
            )


def measure_documents(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize each row's ``key``, ``source`` and ``size``, so that its text is read only once.

    ``size`` defaults to the word count, with no limit on text length. Pass another column, such as
    token counts, to override it. A null text or size counts as 0.
    """
    size = (
        count_words(text_or_empty())
        if size is None
        else greatest(size.cast("long"), lit(0))
    )
    return pin(docs.select(document_key().alias("key"), "source", size.alias("size")))


def compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    config: MixConfig = MixConfig(),
) -> DataFrame:
    """Return ``n_documents``, ``source_size`` and the ``target`` sample size for each ``source``.

    ``weights`` has ``source`` and ``weight``. Null is a valid source, weights for the same source
    are summed, and a source without a positive weight contributes nothing. Targets are proportional
    to weight. Any excess over a source's ``max_copies`` cap is redistributed to the other sources,
    up to their own caps.
    """
    spark = doc_sizes.sparkSession
    if isinstance(weights, Mapping):
        weights = create_small_dataframe(
            spark, weights.items(), "source string, weight double"
        )
    sources = pin(
        doc_sizes.select("source", "size")
        .unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.count("size").alias("n_documents"),
            F.sum("size").alias("source_size"),
            greatest(nanvl(F.sum("weight"), lit(0.0)), lit(0.0)).alias("weight"),
        )
        .filter(col("n_documents") > 0)
    )
    total_size, total_weight = (
        sources.agg(F.sum("source_size"), F.sum("weight")).fillna(0).first()
    )
    # Sources hit their cap in order of size / weight. Assuming that the first k are capped
    # underestimates the others' target per weight for every k but the correct one, so take the max.
    weighted = sources.filter("weight > 0").withColumn(
        "room", col("source_size") / col("weight")
    )
    cumulative = with_preceding_aggregate(
        weighted, [], ["room", "source"], F.sum, ["source_size", "weight"]
    )
    remaining_size = config.epochs * total_size - config.max_copies * zeroifnull(
        "earlier_source_size"
    )
    remaining_weight = greatest(total_weight - zeroifnull("earlier_weight"), "weight")
    target_per_weight = (
        cumulative.agg(F.max(remaining_size / remaining_weight)).first()[0] or 0.0
    )
    target = least(
        target_per_weight * col("weight"), config.max_copies * col("source_size")
    )
    return sources.withColumn("target", target)


def sample_mix(
    doc_sizes: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    config: MixConfig = MixConfig(),
) -> DataFrame:
    """Add the source size, target and sampled ``copies`` to the output of ``measure_documents``.

    ``copies`` is the source's sampling rate (target / size), rounded up or down. It depends only on
    the rows and the seed, not on row order or partitioning. Rows with null or duplicate ids are
    sampled like any other. A source without tokens has rate 0, and empty input yields no rows.
    """
    ship_package(doc_sizes.sparkSession)
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source").alias("origin")
    rate = zeroifnull(try_divide("target", "source_size"))
    with workspace(doc_sizes.sparkSession) as store:
        targets = compute_source_targets(doc_sizes, weights, config)
        n_blocks = ceil(col("n_documents") / BLOCK_DOCUMENTS).alias("n_blocks")
        source_plans = store(
            targets.select(source_key, "source_size", "target", n_blocks)
        )
        units = join_lookup(
            doc_sizes.select("*", source_key), source_plans, "origin"
        ).drop("origin")
        sampled = _round_probabilities(
            units.withColumn("chance", rate - floor(rate)), config.seed, store
        )
        copies = (floor(rate) + col("chance")).cast("int").alias("copies")
        return pin(
            sampled.select(
                "key.doc_id", *doc_sizes.columns, "source_size", "target", copies
            )
        )


def _round_probabilities(units: DataFrame, seed: int, store: Store) -> DataFrame:
    """Round every ``chance`` to 0 or 1, in as many iterations as the largest source needs."""
    max_undecided = BLOCK_DOCUMENTS // BLOCKS_MERGED

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(
            [(name, "ascending") for name in ("draw", "size", "chance")]
        )
        rng = np.random.default_rng(block["draw"][0].as_py() % 2**64)
        probabilities = block["chance"].to_numpy()
        sizes = block["size"].to_numpy()
        if block["n_blocks"][0].as_py() == 1:
            probabilities = cube_method.draw_balanced_sample(probabilities, sizes, rng)
        else:
            probabilities = cube_method.run_flight_phase(
                probabilities, sizes, rng, max_undecided
            )
        return block.set_column(
            block.column_names.index("chance"), "chance", [probabilities]
        )

    decided_dfs = []
    is_decided = col("chance").isin(0.0, 1.0)
    for iteration in count():
        units = units.withColumn("draw", xxhash64(lit(seed), lit(iteration), "key"))
        units = units.withColumn("block", pmod("draw", "n_blocks"))
        blocks = units.groupBy("source", "block")
        sampled = store(blocks.applyInArrow(sample_block, units.schema))
        decided_dfs.append(sampled.filter(is_decided))
        next_n_blocks = ceil(col("n_blocks") / BLOCKS_MERGED)
        units = sampled.filter(~is_decided).withColumn("n_blocks", next_n_blocks)
        if units.isEmpty():
            return reduce(DataFrame.union, decided_dfs)


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate the rows of ``docs``, with all columns, by the copy counts from ``sample_mix``.

    Copies are spread as evenly as possible over any number of rows with the same id, text and
    source, so each source contributes exactly its sampled amount. Rows not in the mix are dropped.
    """
    join_key = struct(document_key().alias("key"), "source").alias("identity")
    keyed_docs = docs.select(join_key, struct("*").alias("row"))
    min_copies = F.min("copies")
    copy_counts = mix.groupBy(struct("key", "source").alias("identity")).agg(
        min_copies.alias("copies"),
        (F.sum("copies") - min_copies * F.count("*")).alias("n_extra"),
    )
    copy_counts = pin(copy_counts)
    matched = keyed_docs.join(
        prepare_lookup_table(copy_counts.filter("copies > 0")), "identity"
    )
    replicated = matched.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )
    remainders = copy_counts.filter("n_extra > 0")
    if remainders.isEmpty():
        return replicated
    return replicated.union(
        _select_extra_copies(join_lookup(keyed_docs, remainders, "identity")).select(
            "row.*"
        )
    )


def _select_extra_copies(rows: DataFrame) -> DataFrame:
    """Select ``n_extra`` rows per ``identity``, using a reproducible, range-partitioned ranking."""
    sort_keys = {
        "content": xxhash64(to_json("row")),
        "serial": monotonically_increasing_id(),
    }
    numbered = pin(rows.withColumns({**sort_keys, "rows": lit(1)}))
    ranked = with_preceding_aggregate(
        numbered, ["identity"], list(sort_keys), F.sum, ["rows"]
    )
    return ranked.filter(zeroifnull("earlier_rows") < col("n_extra"))
