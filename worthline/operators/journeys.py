"""Multi-touch attribution using Markov chain removal effects.

Last-touch attribution credits only the visit before a purchase. Here each visitor's sources up to
their first purchase, or all of them if they never convert, form a path through one Markov chain.
The logs are aggregated to transition counts, and only those counts are collected to the driver.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from worthline.operators.attribution import is_at_or_before_conversion
from worthline.operators.channels import spend_by_source
from worthline.operators.joins import SkewedKeys, deduplicate_and_join
from worthline.operators.ordering import range_partition
from worthline.operators.visitors import get_conversions
from worthline.sources.storage import pin
from worthline.sources.tables import create_small_dataframe

ATTRIBUTION_SCHEMA = "source_id bigint, removal_effect double, credited_buyers double"


def markov_attribution(
    visits: DataFrame, orders: DataFrame, costs: DataFrame
) -> DataFrame:
    """Compute attributed buyers and cost per buyer for each source that appears in a journey.

    ``removal_effect`` is the relative drop in conversion probability if journeys end on reaching
    the source. Conversions are attributed to sources in proportion to their removal effects.
    """
    has_bought = isnotnull("conversion_ts")
    touches = pin(
        deduplicate_and_join(visits, get_conversions(orders), "left")
        .filter(~has_bought | is_at_or_before_conversion())
        .select("uid", "start_ts", "source_id", has_bought.alias("has_bought"))
    )
    attribution_rows = _compute_removal_effects(count_transitions(touches).collect())
    return (
        touches.groupBy("source_id")
        .agg(count_distinct("uid").alias("n_journeys"))
        .join(
            create_small_dataframe(
                visits.sparkSession, attribution_rows, ATTRIBUTION_SCHEMA
            ),
            "source_id",
        )
        .join(spend_by_source(costs), "source_id", "left")
        .withColumn("cost_per_buyer", try_divide("spend", "credited_buyers"))
    )


def count_transitions(touches: DataFrame) -> DataFrame:
    """Count transitions from each ``origin`` to each ``goal``, by whether the journey converts.

    A null origin marks the start of a journey and a null goal its end. Skewed visitors' journeys
    are split into blocks; cross-block, start and end transitions come from the block boundaries.
    """
    sort_columns = ["start_ts", "source_id"]
    skewed_keys = SkewedKeys(touches)
    non_skewed_touches, skewed_touches = skewed_keys.split(touches)
    blocks = non_skewed_touches.withColumn("_block", lit(0))
    if skewed_keys:
        blocks = blocks.unionByName(
            range_partition(skewed_touches, ["uid", *sort_columns])
        )
    previous_source = lag("source_id").over(
        Window.partitionBy("uid", "_block").orderBy(sort_columns)
    )
    blocks = blocks.withColumn("origin", previous_source)
    intra_block_transitions = blocks.filter(isnotnull("origin")).select(
        "origin", "source_id", "has_bought"
    )

    journey_window = Window.partitionBy("uid").orderBy("_block")
    block_summaries = blocks.groupBy("uid", "_block", "has_bought").agg(
        F.min(struct(*sort_columns))["source_id"].alias("first"),
        F.max(struct(*sort_columns))["source_id"].alias("last"),
    )
    entry_transition = struct(
        lag("last").over(journey_window).alias("origin"), col("first").alias("goal")
    )
    is_last_block = isnull(lead("first").over(journey_window))
    exit_transition = struct(
        col("last").alias("origin"), lit(None).cast("long").alias("goal")
    )
    boundaries = block_summaries.withColumn(
        "ends",
        array_compact(array(entry_transition, when(is_last_block, exit_transition))),
    )
    transitions = boundaries.select(inline("ends"), "has_bought").union(
        intra_block_transitions
    )
    return transitions.groupBy(transitions.columns).count()


def _compute_removal_effects(transitions: list[tuple]) -> list[tuple]:
    """Compute each source's removal effect and attributed buyers with one matrix inversion."""
    states = [None, *sorted({origin for origin, *_ in transitions} - {None})]
    state_index = {state: index for index, state in enumerate(states)}
    transition_counts, conversion_counts, outgoing_counts = np.zeros(
        (len(states),) * 2
    ), *np.zeros((2, len(states)))
    for origin, destination, has_bought, count in transitions:
        outgoing_counts[state_index[origin]] += count
        if destination is not None:
            transition_counts[state_index[origin], state_index[destination]] += count
        elif has_bought:
            conversion_counts[state_index[origin]] += count
    if not conversion_counts.any():
        return [(source, 0.0, 0.0) for source in states[1:]]

    can_convert = conversion_counts > 0
    while (frontier := (transition_counts @ can_convert > 0) & ~can_convert).any():
        can_convert |= frontier
    # The fundamental matrix holds the expected visits to each state from each state. Removing a
    # source loses every path that reaches it at least once and would have gone on to convert.
    fundamental_matrix = np.linalg.inv(
        np.eye(len(states)) - transition_counts / outgoing_counts[:, None]
    )
    conversion_probs = fundamental_matrix @ (conversion_counts / outgoing_counts)
    effects = np.where(
        can_convert,
        fundamental_matrix[0]
        / np.diag(fundamental_matrix)
        * conversion_probs
        / conversion_probs[0],
        0.0,
    )[1:]
    return list(
        zip(
            states[1:],
            effects.tolist(),
            (conversion_counts.sum() * effects / effects.sum()).tolist(),
        )
    )
