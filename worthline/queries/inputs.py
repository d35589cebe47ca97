"""Load report inputs: a data folder's logs or the feature table built from them."""

from pyspark.sql import DataFrame, SparkSession

from worthline.operators.cleaning import prepare_logs
from worthline.plans.features import build_features
from worthline.sources.schemas import Logs
from worthline.sources.storage import new_scratch_folder
from worthline.sources.tables import read_logs, get_table_paths


def load_typed_logs(spark: SparkSession, data_dir: str) -> Logs[DataFrame]:
    """Read the visit, order and cost logs and prepare them for the operators."""
    return prepare_logs(read_logs(spark, get_table_paths(data_dir)))


def materialize_features(spark: SparkSession, data_dir: str) -> str:
    """Build the feature table in a new scratch folder and return its path."""
    path = new_scratch_folder(spark, "features")
    build_features(spark, get_table_paths(data_dir), path)
    return path


def build_and_load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table in a new scratch folder and read it back."""
    return build_features(
        spark, get_table_paths(data_dir), new_scratch_folder(spark, "features")
    )
