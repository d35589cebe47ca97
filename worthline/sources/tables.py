"""Readers and writers for the input logs, the feature table and job results."""

import io
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from worthline.sources.csv_files import read_typed_csv, write_csv
from worthline.sources.schemas import (
    LOG_SCHEMAS,
    RAW_FIELDS,
    UNSIGNED_UID,
    Logs,
    build_feature_schema,
    build_raw_schema,
)
from worthline.sources.storage import mark_write_complete, read_file, write_file

SMALL_TABLE_FILE = "part-00000.parquet"
LOG_TABLES = Logs("visit_log", "order_log", "cost_log")
EXPORT_TABLES = Logs("visit_export", "order_export", "cost_export")


def get_table_paths(folder: str, tables: Logs[str] = LOG_TABLES) -> Logs[str]:
    """Return the Parquet paths of ``tables`` in a data folder."""
    return Logs(*(f"{folder}/{table}.parquet" for table in tables))


def read_logs(spark: SparkSession, paths: Logs[str]) -> Logs[DataFrame]:
    """Read the typed Parquet logs as is, including nulls and duplicates."""
    return Logs(
        *(spark.read.schema(ddl).parquet(path) for ddl, path in zip(LOG_SCHEMAS, paths))
    )


def read_exports(spark: SparkSession, folder: str) -> Logs[DataFrame]:
    """Read the raw exports stored in a data folder as Parquet tables with string columns."""
    sources = zip(RAW_FIELDS, get_table_paths(folder, EXPORT_TABLES))
    return Logs(
        *(
            spark.read.schema(build_raw_schema(fields)).parquet(path)
            for fields, path in sources
        )
    )


def _is_csv(path: str) -> bool:
    return path.rstrip("/").endswith(".csv")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back.

    The format is CSV with headers if the path ends in ``.csv``, and Parquet otherwise.
    """
    if _is_csv(path):
        write_csv(df, path)
        return read_typed_csv(df.sparkSession, path, df.schema)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table and conform it to the declared schema."""
    if _is_csv(path):
        return read_typed_csv(spark, path, build_feature_schema(UNSIGNED_UID))
    df = spark.read.parquet(path)
    uid_type = df.schema["uid"].dataType.simpleString()
    return df.to(StructType.fromDDL(build_feature_schema(uid_type)))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local Python values, such as model parameters.

    Using Arrow embeds the data in the query plan, so it is read without starting Python workers.
    """
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Create an Arrow table from local Python values and a Spark DDL schema."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def write_small_table(spark: SparkSession, table: pa.Table, path: str) -> None:
    """Write a small table, such as a model, to a new Parquet folder without running a Spark job."""
    buffer = io.BytesIO()
    pq.write_table(table, buffer)
    write_file(spark, f"{path}/{SMALL_TABLE_FILE}", buffer.getvalue())
    mark_write_complete(spark, path)


def read_small_table(spark: SparkSession, path: str) -> pa.Table:
    """Read a table written by ``write_small_table``."""
    return pq.ParquetFile(
        io.BytesIO(read_file(spark, f"{path}/{SMALL_TABLE_FILE}"))
    ).read()
