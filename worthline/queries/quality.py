"""Clean the raw exports and run data quality checks on the logs."""

from pyspark.sql import DataFrame, SparkSession

from worthline.operators import cleaning, profiling
from worthline.plans.preparation import quarantine_rejects
from worthline.queries.inputs import load_typed_logs
from worthline.sources.storage import new_scratch_folder
from worthline.sources.tables import read_exports


def clean_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw visit records into typed sessions, dropping incomplete and duplicate rows."""
    return cleaning.clean_visits(read_exports(spark, data_dir).visits)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw order records into typed purchases, dropping incomplete and duplicate rows."""
    return cleaning.clean_orders(read_exports(spark, data_dir).orders)


def clean_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw cost records and parse their dates, dropping incomplete and duplicate rows."""
    return cleaning.clean_costs(read_exports(spark, data_dir).costs)


def rejected_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected records and return each invalid raw field with its rejection reason."""
    return quarantine_rejects(
        read_exports(spark, data_dir), new_scratch_folder(spark, "quarantine")
    )


def log_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the anomalies that remain after cleaning, within and across the three logs."""
    return profiling.audit_consistency(*load_typed_logs(spark, data_dir))
