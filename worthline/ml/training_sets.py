"""Multiple training sets in one DataFrame, such as a job's targets or a target's folds."""

import copy
import math
import threading
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, stddev_pop

from worthline.concurrency import run_all
from worthline.ml.sparse import as_sparse, as_vector
from worthline.ml.stored_params import literal
from worthline.sources.storage import pin

# MLlib seeds its sampling per partition, so the partition count must depend only on the data.
ROWS_PER_TASK = 100_000


class TrainingSetSummary(NamedTuple):
    """The row count and label statistics that learners need before scanning a training set."""

    n_rows: int
    label_mean: float
    label_deviation: float


class TrainingSets:
    """Encoded rows with ``uid`` and ``label``, split into parts by the ``by`` column.

    Each part is a training set, unless ``unions`` maps set names to the parts they contain. Sets
    can then overlap without duplicating rows. Empty sets are omitted.

    A *group* contains rows with the same encoding, which can share one materialized copy in the
    format a learner needs. Parts in the same set belong to the same group. ``held_out`` optionally
    maps each set to its evaluation parts, which are also added to its group.
    """

    def __init__(
        self,
        encoded_df: DataFrame,
        by: str,
        unions: Mapping[str, Sequence[str]] | None = None,
        held_out: Mapping[str, Sequence[str]] | None = None,
    ):
        self.spark = encoded_df.sparkSession
        features = as_sparse(encoded_df).alias("features")
        df = pin(encoded_df.select(col(by).alias("part"), "uid", features, "label"))
        stats_df = df.groupBy("part").agg(count("*"), avg("label"), stddev_pop("label"))
        part_stats = {
            part: TrainingSetSummary(*rest)
            for part, *rest in sorted(stats_df.collect())
        }
        requested_sets = (
            {part: [part] for part in part_stats} if unions is None else unions
        )
        self.parts = {
            name: nonempty_parts
            for name, parts in requested_sets.items()
            if (nonempty_parts := [part for part in parts if part in part_stats])
        }
        # ``only`` does not filter these, so a resumed job learns the same thresholds.
        self.taught_parts = {part for parts in self.parts.values() for part in parts}
        self.summaries = {
            name: reduce(_merge_summaries, map(part_stats.get, parts))
            for name, parts in self.parts.items()
        }
        linked = [
            [*parts, *(held_out or {}).get(name, ())]
            for name, parts in self.parts.items()
        ]
        part_to_group = _connected_components(part_stats, linked)
        self.groups = {
            name: part_to_group[parts[0]] for name, parts in self.parts.items()
        }
        self.group_sizes = Counter()
        for part, summary in part_stats.items():
            self.group_sizes[part_to_group[part]] += summary.n_rows
        group_column = literal(part_to_group, "map<string, string>")[col("part")]
        self.rows = df.withColumn("group", group_column)
        self._vectors: dict[str, DataFrame] = {}
        self._locks = {group: threading.Lock() for group in self.group_sizes}

    def only(self, names: Collection[str]) -> "TrainingSets":
        """Return the named subset of training sets, sharing the same materialized rows."""
        subset = copy.copy(self)
        subset.parts = {name: self.parts[name] for name in names}
        subset.summaries = {name: self.summaries[name] for name in names}
        return subset

    def vectors(self, name: str) -> DataFrame:
        """Return a set's ``feature_vector`` and ``label`` for MLlib, materialized once per group.

        Rows are partitioned and sorted by ``uid``, so seeded sampling is the same on any cluster.
        """
        group = self.groups[name]
        with self._locks[group]:
            if group not in self._vectors:
                self._vectors[group] = pin(
                    self.rows.filter(col("group") == group)
                    .repartition(
                        math.ceil(self.group_sizes[group] / ROWS_PER_TASK), "uid"
                    )
                    .sortWithinPartitions("uid")
                    .select("part", as_vector().alias("feature_vector"), "label")
                )
        return (
            self._vectors[group].filter(col("part").isin(self.parts[name])).drop("part")
        )


def _connected_components(
    parts: Collection[str], linked: Sequence[Sequence[str]]
) -> dict[str, str]:
    """Map each part to the smallest part name in its connected component under ``linked``."""
    roots = {part: part for part in parts}
    for linked_parts in linked:
        merged_roots = {roots[part] for part in linked_parts if part in parts}
        roots |= {
            part: min(merged_roots)
            for part, root in roots.items()
            if root in merged_roots
        }
    return roots


def _merge_summaries(
    one: TrainingSetSummary, other: TrainingSetSummary
) -> TrainingSetSummary:
    weight = other.n_rows / (one.n_rows + other.n_rows)
    delta = other.label_mean - one.label_mean
    within_variance = (
        1 - weight
    ) * one.label_deviation**2 + weight * other.label_deviation**2
    stddev = math.sqrt(within_variance + weight * (1 - weight) * delta**2)
    return TrainingSetSummary(
        one.n_rows + other.n_rows, one.label_mean + weight * delta, stddev
    )


def predict_by_group(
    df: DataFrame, by: str, models: Mapping[str, Transformer]
) -> DataFrame:
    """Score each row with the model keyed by its ``by`` column, dropping rows with no model."""
    if not models:
        return df.limit(0).withColumn("prediction", lit(None).cast("double"))
    tasks = (
        partial(models[name].transform, df.filter(col(by) == name)) for name in models
    )
    return reduce(DataFrame.unionByName, run_all(df.sparkSession, *tasks))
