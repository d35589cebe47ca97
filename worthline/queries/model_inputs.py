"""Model training inputs: splits, folds, encoding statistics and the design matrix."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from worthline.ml import encoding, screening, splits
from worthline.ml.design import Design
from worthline.ml.sparse import as_dense
from worthline.queries.inputs import build_and_load_features


def modelling_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's labelled training, validation and test rows with the 23 features."""
    return splits.build_labelled_rows(build_and_load_features(spark, data_dir))


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to the five time-ordered, expanding-window folds used for tuning."""
    folds = splits.expanding_folds(_get_train_keys(spark, data_dir))
    return folds.select("target", "fold", "uid", "position", "role")


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to the five contiguous folds used for stacking."""
    folds = splits.contiguous_folds(_get_train_keys(spark, data_dir))
    return folds.select("target", "uid", "position", "fold")


def _get_train_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Design(build_and_load_features(spark, data_dir)).train.select(
        "target", "uid", "first_session"
    )


def numeric_input_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's imputation value, centre and scale from the training set."""
    design = Design(build_and_load_features(spark, data_dir))
    return encoding.numeric_stats(design.train, "target", design.inputs)


def approx_input_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the medians used to impute numeric features in a single pass."""
    design = Design(build_and_load_features(spark, data_dir))
    return encoding.approx_medians(design.train, "target", design.inputs)


def category_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical feature's categories, imputation value and one-hot slots."""
    design = Design(build_and_load_features(spark, data_dir))
    return encoding.category_slots(design.train, "target", design.inputs)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each labelled row as a dense feature vector. See ``slot_names`` for element names."""
    encoded_df = Design(build_and_load_features(spark, data_dir)).encoded
    return encoded_df.select(
        "target", "uid", "split", "label", as_dense().alias("features")
    )


def slot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and zero-based index of every slot in each target's feature vector."""
    return Design(build_and_load_features(spark, data_dir)).slot_names()


def explanation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 500 holdout rows per target, for plotting."""
    design = Design(build_and_load_features(spark, data_dir))
    holdout = design.holdout.select("target", "uid", "first_session", "label")
    samples = [
        splits.draw_sample(holdout.filter(col("target") == t)) for t in design.targets
    ]
    return reduce(DataFrame.unionByName, samples)


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift from the training set for every later month."""
    return screening.compute_feature_drift(
        Design(build_and_load_features(spark, data_dir))
    )


def input_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check numeric features for collinearity and potential target leakage."""
    return screening.compute_feature_collinearity(
        Design(build_and_load_features(spark, data_dir))
    )
