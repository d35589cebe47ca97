"""Parse raw text records into typed rows, and drop incomplete and duplicate rows."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnan,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
)

from worthline.functions.aggregates import total
from worthline.functions.parsing import (
    is_blank,
    parse_amount,
    parse_integer,
    parse_timestamp,
    parse_uid,
)
from worthline.sources.schemas import LINE_NO, Logs

Parsers = Mapping[str, Callable[[Column], Column]]

OPTIONAL_COLUMNS = (LINE_NO, "device")

# The required fields of each raw log, mapped to their parsers.
REQUIRED_FIELDS: Logs[Parsers] = Logs(
    visits={
        "uid": parse_uid,
        "start_ts": parse_timestamp,
        "end_ts": parse_timestamp,
        "source_id": parse_integer,
    },
    orders={"uid": parse_uid, "buy_ts": parse_timestamp, "revenue": parse_amount},
    costs={"source_id": parse_integer, "dt": parse_timestamp, "costs": parse_amount},
)


def _is_complete(log: DataFrame) -> Column:
    required_dtypes = {
        name: dtype for name, dtype in log.dtypes if name not in OPTIONAL_COLUMNS
    }
    not_null_checks = [isnotnull(name) for name in required_dtypes]
    not_nan_checks = [
        ~isnan(name) for name, dtype in required_dtypes.items() if dtype == "double"
    ]
    return reduce(and_, not_null_checks + not_nan_checks)


def complete_rows(log: DataFrame) -> DataFrame:
    """Return the rows of a typed log that have no null or NaN in any required column."""
    return log.filter(_is_complete(log))


def deduplicate_rows(log: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``line_no``, keeping the lowest line number."""
    if LINE_NO not in log.columns:
        return log.distinct()
    dedup_columns = [name for name in log.columns if name != LINE_NO]
    return (
        log.groupBy(*dedup_columns)
        .agg(F.min(LINE_NO).alias(LINE_NO))
        .select(*log.columns)
    )


def prepare_logs(logs: Logs[DataFrame]) -> Logs[DataFrame]:
    """Prepare typed logs for the operators by dropping incomplete rows and deduplicating costs."""
    visits, orders, costs = map(complete_rows, logs)
    return Logs(visits, orders, deduplicate_rows(costs))


def _as_string(name: str) -> Column:
    return col(name).cast("string")


def _select_typed_columns(raw: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Select ``line_no`` and the expressions in ``columns`` from every record."""
    record = struct(LINE_NO, *(value.alias(name) for name, value in columns.items()))
    # With a plain projection, predicate pushdown would parse every field a second time.
    return raw.select(inline(array(record)))


def _parse_columns(parsers: Parsers) -> dict[str, Column]:
    return {name: parse(_as_string(name)) for name, parse in parsers.items()}


def _parse_visits(raw: DataFrame) -> DataFrame:
    columns = {
        **_parse_columns(REQUIRED_FIELDS.visits),
        "device": nullif("device", lit("")),
    }
    return _select_typed_columns(raw, columns).select(
        LINE_NO, "uid", "start_ts", "end_ts", "device", "source_id"
    )


def _clean(typed_df: DataFrame, counts: Observation | None) -> DataFrame:
    """Drop incomplete and duplicate rows, recording ``n_read`` and ``n_rejected`` in ``counts``.

    The metrics are observed after the shuffle so that retried tasks are not double-counted.
    """
    if counts is None:
        return deduplicate_rows(complete_rows(typed_df))
    deduplicated_df = typed_df.groupBy(typed_df.drop(LINE_NO).columns).agg(
        F.min(LINE_NO).alias(LINE_NO), count("*").alias("n_copies")
    )
    n_read = total("n_copies")
    n_rejected = total("n_copies", ~_is_complete(typed_df))
    observed_df = deduplicated_df.observe(
        counts, n_read.alias("n_read"), n_rejected.alias("n_rejected")
    )
    return complete_rows(observed_df.select(typed_df.columns))


def get_valid_visits(raw: DataFrame) -> DataFrame:
    """Parse and validate visits, keeping duplicates. ``device`` is unchanged, or null if empty."""
    return complete_rows(_parse_visits(raw))


def clean_visits(raw: DataFrame, counts: Observation | None = None) -> DataFrame:
    """Parse, validate and deduplicate visits. Sessions that end before they start are kept."""
    return _clean(_parse_visits(raw), counts)


def clean_orders(raw: DataFrame, counts: Observation | None = None) -> DataFrame:
    """Parse, validate and deduplicate orders. With no order ID, identical rows are one order."""
    return _clean(
        _select_typed_columns(raw, _parse_columns(REQUIRED_FIELDS.orders)), counts
    )


def clean_costs(raw: DataFrame, counts: Observation | None = None) -> DataFrame:
    """Parse, validate and deduplicate costs. ``dt`` stays raw text and is parsed into ``date``."""
    parsed = _parse_columns(REQUIRED_FIELDS.costs)
    return _clean(
        _select_typed_columns(
            raw, {**parsed, "dt": _as_string("dt"), "date": parsed["dt"]}
        ),
        counts,
    )


def clean_raw_logs(
    raw: Logs[DataFrame], counts: Logs[Observation | None] = Logs(None, None, None)
) -> Logs[DataFrame]:
    """Clean the three raw exports."""
    cleaners = zip((clean_visits, clean_orders, clean_costs), raw, counts)
    return Logs(
        *(clean(records, observation) for clean, records, observation in cleaners)
    )


def is_rejected(parsers: Parsers) -> Column:
    """Return whether cleaning rejects a raw record for a missing or malformed field."""
    return reduce(or_, (value.isNull() for value in _parse_columns(parsers).values()))


def get_rejected_fields(raw: Logs[DataFrame]) -> DataFrame:
    """Return one row per missing or malformed required field, with the rejection reason."""
    invalid_field_dfs = [
        _find_invalid_fields(records, parsers).select(
            lit(log_name).alias("log_name"), "*"
        )
        for (log_name, records), parsers in zip(raw.named().items(), REQUIRED_FIELDS)
    ]
    return reduce(DataFrame.unionByName, invalid_field_dfs)


def _find_invalid_fields(raw: DataFrame, parsers: Parsers) -> DataFrame:
    parse_errors = [
        when(
            value.isNull(),
            struct(lit(name).alias("name"), _as_string(name).alias("text")),
        )
        for name, value in _parse_columns(parsers).items()
    ]
    is_missing = is_blank(col("text"))
    return (
        raw.select(LINE_NO, inline(array(*parse_errors)))
        .filter(isnotnull("name"))
        .select(
            LINE_NO,
            col("name").alias("column_name"),
            when(is_missing, "missing").otherwise("malformed").alias("reason"),
            when(~is_missing, col("text")).alias("raw_value"),
        )
    )
