"""Jobs that build and write the feature table from typed logs or raw CSV files."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from worthline.operators.cleaning import prepare_logs
from worthline.operators.features import Spans, build_feature_table
from worthline.plans.preparation import (
    clean_log_paths,
    read_clean_logs,
    save_clean_logs,
)
from worthline.plans.stages import run_stage
from worthline.sources.csv_files import read_raw_logs
from worthline.sources.schemas import Logs
from worthline.sources.storage import fingerprint_files
from worthline.sources.tables import read_features, read_logs, write_table

log = logging.getLogger(__name__)


def save_features(
    clean_logs: Logs[DataFrame], output_path: str, spans: Spans = Spans()
) -> DataFrame:
    """Build the feature table from clean logs, overwrite ``output_path``, and read it back."""
    features = write_table(build_feature_table(*clean_logs, spans), output_path)
    log.info(
        "Wrote %d rows and %d columns to %s",
        features.count(),
        len(features.columns),
        output_path,
    )
    return features


def build_features(
    spark: SparkSession, log_paths: Logs[str], output_path: str, spans: Spans = Spans()
) -> DataFrame:
    """Clean the three typed Parquet logs and write their feature table."""
    return save_features(prepare_logs(read_logs(spark, log_paths)), output_path, spans)


def get_feature_path(work_folder: str) -> str:
    """Return the path of the feature table under ``work_folder``."""
    return f"{work_folder}/features"


def run_feature_stages(
    spark: SparkSession,
    raw_paths: Logs[str],
    work_folder: str,
    spans: Spans = Spans(),
    multi_line: bool = False,
) -> str:
    """Refresh the clean logs and feature table in ``work_folder`` if stale; return the run ID."""
    clean_folder = f"{work_folder}/clean"

    def run_cleaning() -> None:
        save_clean_logs(read_raw_logs(spark, raw_paths, multi_line), clean_folder)

    def run_feature_build() -> None:
        logs = read_clean_logs(spark, clean_folder)
        costs = logs.costs.select("source_id", col("date").alias("dt"), "costs")
        save_features(logs._replace(costs=costs), get_feature_path(work_folder), spans)

    stage_runner = partial(run_stage, spark, work_folder)
    raw_fingerprint = f"{fingerprint_files(spark, raw_paths)} {multi_line}"
    clean_run_id = stage_runner(
        "clean", raw_fingerprint, run_cleaning, clean_log_paths(clean_folder)
    )
    return stage_runner(
        "features",
        f"{clean_run_id} {spans}",
        run_feature_build,
        [get_feature_path(work_folder)],
    )


def build_features_from_raw_logs(
    spark: SparkSession,
    raw_paths: Logs[str],
    work_folder: str,
    spans: Spans = Spans(),
    multi_line: bool = False,
) -> DataFrame:
    """Clean the three CSV exports, then build the feature table from the saved clean logs.

    On restart, completed stages are skipped unless the raw files have changed.
    """
    run_feature_stages(spark, raw_paths, work_folder, spans, multi_line)
    return read_features(spark, get_feature_path(work_folder))
