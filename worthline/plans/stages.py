"""Resume a pipeline from its first incomplete or stale stage."""

import logging
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from worthline.sources.storage import is_write_complete

log = logging.getLogger(__name__)


def run_stage(
    spark: SparkSession,
    work_folder: str,
    name: str,
    inputs: str,
    job: Callable[[], object],
    outputs: Iterable[str] = (),
) -> str:
    """Run ``job`` unless it has completed for the same ``inputs`` and its ``outputs`` still exist.

    Returns the ID of the run that produced the current output. Pass it as the next stage's
    ``inputs`` to invalidate that stage whenever this one reruns.
    """
    metadata_path = f"{work_folder}/stages/{name}"
    if is_write_complete(spark, metadata_path):
        last_run = (
            spark.read.schema("inputs string, run_id string")
            .json(metadata_path)
            .first()
        )
        if last_run.inputs == inputs and all(
            is_write_complete(spark, path) for path in outputs
        ):
            log.info("Reusing finished stage %s", name)
            return last_run.run_id
        # Clear the old metadata so partially overwritten output is not reused if this run fails.
        _write_stage_metadata(spark, metadata_path, "", "")
    log.info("Running stage %s", name)
    job()
    run_id = uuid.uuid4().hex
    _write_stage_metadata(spark, metadata_path, inputs, run_id)
    return run_id


def _write_stage_metadata(
    spark: SparkSession, path: str, inputs: str, run_id: str
) -> None:
    single_row_df = spark.range(1, numPartitions=1)
    metadata_df = single_row_df.select(
        lit(inputs).alias("inputs"), lit(run_id).alias("run_id")
    )
    metadata_df.write.json(path, mode="overwrite")
