"""Date-based train/validation/test splits, cross-validation folds and sampling."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    when,
    xxhash64,
)

from worthline.operators.ordering import tile_of, with_position
from worthline.operators.targets import TARGETS
from worthline.sources.schemas import COHORT_COLUMNS

SEED = 42
N_FOLDS = 5

# Never used as features: the key, timestamps, targets, and metrics derived from the targets.
NON_FEATURE_COLUMNS = (
    "uid",
    "first_session",
    "last_session",
    "first_order",
    "last_order",
    *TARGETS,
    *COHORT_COLUMNS,
)
# Columns added by a refresh or by ``build_labelled_rows``, also excluded from the features.
METADATA_COLUMNS = ("is_new", "target", "split", "label")


class Periods(NamedTuple):
    """The date column and cutoffs for splitting visitors. Periods start at midnight, inclusive."""

    date_column: str = "first_session"
    validation_from: str = "2018-01-01"
    test_from: str = "2018-04-01"
    holdout_until: str = "2018-07-01"

    def _before(self, cutoff_date: str) -> Column:
        return col(self.date_column) < lit(cutoff_date).cast("timestamp_ntz")

    def is_train(self) -> Column:
        """Return whether a row is in the training period."""
        return self._before(self.validation_from)

    def is_holdout(self) -> Column:
        """Return whether a row is in the post-training holdout period used to explain models."""
        return ~self.is_train() & self._before(self.holdout_until)

    def split(self) -> Column:
        """Return each row's split: ``train``, ``validation`` or ``test``."""
        return (
            when(self.is_train(), "train")
            .when(self._before(self.test_from), "validation")
            .otherwise("test")
        )


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return the model input columns of a feature table or its labelled rows."""
    return [
        name
        for name in df.columns
        if name not in NON_FEATURE_COLUMNS + METADATA_COLUMNS
    ]


def build_labelled_rows(
    features_df: DataFrame,
    targets: Sequence[str] = TARGETS,
    periods: Periods = Periods(),
) -> DataFrame:
    """Build one row per target and visitor, with ``split``, ``label`` and the feature columns.

    Rows with a null target value or date are dropped.
    """
    target_dfs = [
        features_df.filter(isnotnull(target) & isnotnull(periods.date_column)).select(
            lit(target).alias("target"),
            "uid",
            periods.date_column,
            periods.split().alias("split"),
            col(target).alias("label"),
            *get_feature_columns(features_df),
        )
        for target in targets
    ]
    return reduce(DataFrame.unionByName, target_dfs)


def expanding_folds(
    train_df: DataFrame, date_column: str = "first_session", n_folds: int = N_FOLDS
) -> DataFrame:
    """Build expanding-window folds per target, with a row's ``role`` in each ``fold`` it is in.

    The latest rows are split into ``n_folds`` equal blocks. Each fold scores one block and fits on
    all earlier rows, which prevents leakage from the future. Targets with too few rows get no
    folds.
    """
    block_size = expr(f"n_total div {n_folds + 1}")
    score_start = col("n_total") - (n_folds - col("fold")) * block_size
    return (
        with_position(train_df, [date_column, "uid"], by=["target"])
        .withColumn("fold", explode(sequence(lit(0), lit(n_folds - 1))))
        .filter((block_size > 0) & (col("position") < score_start + block_size))
        .withColumn(
            "role", when(col("position") < score_start, "fit").otherwise("score")
        )
    )


def contiguous_folds(train_df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add ``position`` and ``fold``, splitting each target into equal blocks in ``uid`` order."""
    ranked_df = with_position(train_df, ["uid"], by=["target"])
    return ranked_df.withColumn(
        "fold", tile_of(col("position"), col("n_total"), n_folds)
    )


def draw_sample(df: DataFrame, size: int = 500, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` visitors, or all if there are fewer, and add ``n_population``.

    The sample depends only on ``uid`` and ``seed``, not on row order or partitioning.
    """
    sample_df = df.orderBy(xxhash64(lit(seed), "uid"), "uid").limit(size)
    return sample_df.withColumn("n_population", df.agg(count("*")).scalar())
