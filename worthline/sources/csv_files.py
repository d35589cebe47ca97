"""Read raw exports, and read and write typed tables, as CSV files with headers.

By default each line is one record, so files are splittable and an unmatched quote corrupts only
one record. Files with line breaks inside quoted fields are not splittable. Multi-line mode is used
on request, or when ``write_csv`` has left a multi-line marker in the folder.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    octet_length,
    replace,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from worthline.concurrency import run_together
from worthline.operators.ordering import number_within_blocks
from worthline.sources.schemas import (
    LINE_NO,
    RAW_FIELDS,
    RAW_HEADERS,
    Logs,
    build_raw_schema,
)
from worthline.sources.storage import exists, first_line, write_file

# RFC 4180 quoting. Whitespace is significant, and Spark's writer trims it by default.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
TIMESTAMP_FORMAT_SECONDS = "yyyy-MM-dd HH:mm:ss"
TIMESTAMP_FORMAT_MICROS = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
BYTE_ORDER_MARK = "\ufeff"
GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
MULTI_LINE_MARKER = "_MULTI_LINE"
# Limits the input size of a read task even when files are not splittable.
RECORDS_PER_FILE = 2_000_000


def write_csv(
    df: DataFrame, path: str, timestamp_format: str = TIMESTAMP_FORMAT_MICROS
) -> None:
    """Write a folder of CSV files with headers, overwriting any existing output."""
    concatenated_strings = concat_ws(
        "", *(name for name, dtype in df.dtypes if dtype == "string")
    )
    observation = Observation()
    observed_df = df.observe(
        observation, count_if(concatenated_strings.rlike("[\r\n]")).alias("n_broken")
    )
    writer = observed_df.write.options(
        **CSV_OPTIONS, timestampNTZFormat=timestamp_format
    )
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).csv(path, mode="overwrite")
    if observation.get["n_broken"]:
        write_file(df.sparkSession, f"{path}/{MULTI_LINE_MARKER}", b"")


def read_typed_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_csv``, failing if a header or value does not match ``schema``."""
    reader = spark.read.options(
        **CSV_OPTIONS, timestampNTZFormat=TIMESTAMP_FORMAT_MICROS
    )
    multi_line = exists(spark, f"{path}/{MULTI_LINE_MARKER}")
    return reader.csv(
        path, schema, multiLine=multi_line, enforceSchema=False, mode="FAILFAST"
    )


def read_raw_logs(
    spark: SparkSession, paths: Logs[str], multi_line: bool = False
) -> Logs[DataFrame]:
    """Read the three raw exports with ``read_raw_csv``."""
    return Logs(
        *(read_raw_csv(spark, *source, multi_line) for source in zip(paths, RAW_FIELDS))
    )


def read_raw_csv(
    spark: SparkSession, path: str, fields: Sequence[str], multi_line: bool = False
) -> DataFrame:
    """Read a CSV file or folder into ``line_no`` and a string column for each of ``fields``.

    Columns are resolved from each file's own header. Unless all files have a ``line_no`` column,
    records are numbered from 1, ordered by file name and position in the file. If a record has the
    wrong number of fields or an invalid ``line_no``, every field is set to the whole record so that
    cleaning rejects it. With ``multi_line``, an unclosed quote raises an error, because subsequent
    records would be parsed as part of the quoted field.
    """
    multi_line = multi_line or exists(spark, f"{path}/{MULTI_LINE_MARKER}")
    if multi_line:
        _validate_balanced_quotes(spark, path)
    dfs = [
        _read_files_with_header(spark, files, header, multi_line, fields)
        for header, files in _group_files_by_header(spark, path).items()
    ]
    if not dfs:
        return spark.createDataFrame([], build_raw_schema(fields))
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    if all(LINE_NO in df.columns for df in dfs):
        return combined_df.select(LINE_NO, *fields)
    numbered_df = number_within_blocks(combined_df, col("_file_block"))
    return numbered_df.select((col("position") + 1).alias(LINE_NO), *fields)


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group the input files by header, reading only up to the first non-blank line of each."""
    files = sorted(map(unquote, spark.read.text(path).inputFiles()))
    headers = run_together(
        spark, {file: partial(first_line, spark, file) for file in files}
    )
    files_by_header = defaultdict(list)
    for file, header in headers.items():
        if header is not None:
            files_by_header[header].append(file)
    return files_by_header


def _validate_balanced_quotes(spark: SparkSession, path: str) -> None:
    n_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
    line_counts = spark.read.text(path).select(
        "_metadata.file_path", n_quotes.alias("n_quotes")
    )
    file_counts = line_counts.groupBy("file_path").agg(
        F.sum("n_quotes").alias("n_quotes")
    )
    if unbalanced_file := file_counts.filter(col("n_quotes") % 2 == 1).first():
        raise ValueError(
            f"{unbalanced_file.file_path} has a quote that is never closed."
        )


def _read_files_with_header(
    spark: SparkSession,
    files: list[str],
    header: str,
    multi_line: bool,
    fields: Sequence[str],
) -> DataFrame:
    """Read files that share a header, tagging each record with its source file and block."""
    raw_names = next(csv.reader([header.removeprefix(BYTE_ORDER_MARK)]))
    column_names = [RAW_HEADERS.get(name.strip(), name.strip()) for name in raw_names]
    if missing_fields := [name for name in fields if name not in column_names]:
        raise ValueError(f"{files[0]} has no column for {', '.join(missing_fields)}.")
    schema = StructType(
        [StructField(name, StringType()) for name in [*column_names, "_misfit"]]
    )
    reader = spark.read.options(
        **CSV_OPTIONS, columnNameOfCorruptRecord="_misfit", columnPruning=False
    )
    if multi_line:
        reader = reader.options(multiLine=True, unescapedQuoteHandling="RAISE_ERROR")

    corrupt_record, line_no_cols = col("_misfit"), []
    if LINE_NO in column_names:
        line_no = col(LINE_NO).try_cast("bigint")
        corrupt_record = coalesce(
            corrupt_record, when(line_no.isNull(), concat_ws(",", LINE_NO, *fields))
        )
        line_no_cols.append(line_no.alias(LINE_NO))
    escaped_paths = [GLOB_CHARACTER.sub(r"\\\g<0>", file) for file in files]
    return reader.csv(escaped_paths, schema).select(
        *line_no_cols,
        *(coalesce(corrupt_record, name).alias(name) for name in fields),
        struct("_metadata.file_path", "_metadata.file_block_start").alias(
            "_file_block"
        ),
    )
