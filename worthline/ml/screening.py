"""Feature diagnostics: drift relative to the training data, and multicollinearity."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    get,
    greatest,
    isnull,
    lit,
    log,
    when,
)

from worthline.functions.aggregates import total
from worthline.functions.times import month_of
from worthline.ml.design import Design
from worthline.ml.encoding import split_columns_by_type, encode_by_group
from worthline.ml.linear import FIRST_SLOT, LABEL, ONE, cross_products
from worthline.ml.training_sets import TrainingSets
from worthline.operators.joins import LookupTable
from worthline.operators.ordering import exact_quantiles
from worthline.sources.tables import create_small_dataframe

N_BINS = 10
# Values this close to a bin edge count as equal to it, so summation order cannot change the bin.
EDGE_TOLERANCE = 1e-7
# Lower bound on a bin's fraction of rows, which keeps the logarithm finite for empty bins.
MIN_BIN_FRACTION = 1e-4
# Singular values below this fraction of the largest are treated as rounding noise.
NOISE_TOLERANCE = 1e-13

COLLINEARITY_SCHEMA = (
    "target string, input_name string, n_train bigint, label_correlation double,"
    " max_input_correlation double, r_squared double"
)


def compute_feature_drift(
    design: Design, id_columns: Sequence[str] = ("source_id",)
) -> DataFrame:
    """Compute the population stability index (``psi``) per target, monthly cohort and feature.

    Each cohort after the training period is compared with the training rows. Numeric features are
    binned by exact training deciles. Categorical features and ``id_columns`` get one bin per value,
    and nulls get their own bin. ``n_unseen`` counts the cohort's rows in bins with no training
    rows. Targets without training rows are omitted.
    """
    month = when(~design.periods.is_train(), month_of(design.periods.date_column))
    df = design.rows.withColumn("month", month)
    is_train = isnull("month")
    row_counts = df.groupBy("target", "month").count()
    cohort_counts = row_counts.filter(~is_train).toDF(
        "target", "cohort_month", "n_rows"
    )
    train_counts = row_counts.filter(is_train).select(
        "target", col("count").alias("n_train")
    )
    # Training bins join to every cohort of their target; other bins join only to their own cohort.
    cohort_lookup = LookupTable(
        cohort_counts.join(train_counts, "target"),
        ["target"],
        is_train | (col("month") == col("cohort_month")),
    )
    group_keys = ["target", "cohort_month", "input_name", "n_train", "n_rows"]
    expected = greatest(col("in_train") / col("n_train"), lit(MIN_BIN_FRACTION))
    actual = greatest(col("in_cohort") / col("n_rows"), lit(MIN_BIN_FRACTION))
    return (
        cohort_lookup.attach(_bin_counts(df, design.inputs, id_columns), "inner")
        .groupBy(*group_keys, "bin")
        .agg(
            total("count", is_train).alias("in_train"),
            total("count", ~is_train).alias("in_cohort"),
        )
        .groupBy(group_keys)
        .agg(
            F.sum((actual - expected) * log(actual / expected)).alias("psi"),
            total("in_cohort", col("in_train") == 0).alias("n_unseen"),
        )
    )


def _bin_counts(
    df: DataFrame, features: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Count rows by target, ``month`` (null for training rows), feature and ``bin``."""
    numeric = [
        name
        for name in split_columns_by_type(df, features)[0]
        if name not in id_columns
    ]

    def unpivot(names: Sequence[str], data_type: str) -> DataFrame:
        map_args = [
            arg for name in names for arg in (lit(name), col(name).cast(data_type))
        ]
        value_map = create_map(*map_args).cast(f"map<string, {data_type}>")
        return df.select(
            "target", "month", explode(value_map).alias("input_name", "value")
        )

    numeric_df = unpivot(numeric, "double")
    keys = ["target", "input_name"]
    edges = LookupTable(
        exact_quantiles(numeric_df.filter(isnull("month")), keys, "value", N_BINS), keys
    )
    bin_name = decile_bin(col("value"), col("quantiles")).cast("string")
    binned = edges.attach(numeric_df).withColumn("value", bin_name).drop("quantiles")
    categorical = unpivot([name for name in features if name not in numeric], "string")
    return (
        binned.unionByName(categorical)
        .groupBy(*keys, "month", col("value").alias("bin"))
        .count()
    )


def decile_bin(value: Column, edges: Column) -> Column:
    """Return the bin index (the number of edges the value exceeds), or null for a null value."""
    exceeds_edge = (value - get(edges, i) > EDGE_TOLERANCE for i in range(N_BINS - 1))
    return when(
        value.isNotNull(), sum(when(flag, 1).otherwise(0) for flag in exceeds_edge)
    )


def compute_feature_collinearity(design: Design) -> DataFrame:
    """Compute label correlation and collinearity metrics per target and numeric feature.

    ``r_squared`` is the fraction of a feature's variance explained by the other numeric features;
    1 means perfect collinearity. All metrics are null for a constant feature, as is the correlation
    with a constant label. The imputed training rows are aggregated once, and only a
    feature-by-feature matrix is collected to the driver.
    """
    encodings = {
        name: enc.without(enc.inputs()[1]) for name, enc in design.encodings.items()
    }
    training_sets = TrainingSets(
        encode_by_group(design.train, "target", encodings), "target"
    )
    products = cross_products(training_sets.rows).collect()
    records = []
    for target, summary in training_sets.summaries.items():
        names, _ = encodings[target].inputs()
        moments = np.zeros((FIRST_SLOT + len(names),) * 2)
        for entry in products:
            if entry.part == target:
                moments[entry.row, entry.column] = moments[entry.column, entry.row] = (
                    entry.total
                )
        metrics = _collinearity_metrics(
            moments / summary.n_rows, summary.label_deviation
        )
        records += [
            (target, name, summary.n_rows, *values)
            for name, values in zip(names, metrics)
        ]
    return create_small_dataframe(training_sets.spark, records, COLLINEARITY_SCHEMA)


def _collinearity_metrics(moments: np.ndarray, label_stddev: float) -> Iterator[tuple]:
    """Yield each slot's label correlation, maximum absolute feature correlation and R-squared.

    ``moments`` holds the mean cross products of the constant 1, the label and the feature slots.
    """
    covariance = moments - np.outer(moments[ONE], moments[ONE])
    feature_cov = covariance[FIRST_SLOT:, FIRST_SLOT:]
    label_cov = covariance[FIRST_SLOT:, LABEL]
    has_variance = np.diag(feature_cov) > 0
    stddevs = np.sqrt(np.where(has_variance, np.diag(feature_cov), 1.0))
    corr_matrix = feature_cov / np.outer(stddevs, stddevs)
    for slot, stddev in enumerate(stddevs):
        if not has_variance[slot]:
            yield None, None, None
            continue
        others = np.setdiff1d(np.flatnonzero(has_variance), [slot])
        slot_corr = corr_matrix[others, slot]
        coefs = np.linalg.lstsq(
            corr_matrix[np.ix_(others, others)], slot_corr, NOISE_TOLERANCE
        )[0]
        stddev_product = stddev * label_stddev
        yield (
            (
                float(np.clip(label_cov[slot] / stddev_product, -1, 1))
                if stddev_product
                else None
            ),
            float(np.clip(np.abs(slot_corr).max(initial=0), 0, 1)),
            float(np.clip(slot_corr @ coefs, 0, 1)),
        )
