"""Column names and types of the tables that the jobs read."""

from typing import Generic, NamedTuple, TypeVar

T = TypeVar("T")


class Logs(NamedTuple, Generic[T]):
    """A container with one value per log, such as a DataFrame, path or schema."""

    visits: T
    orders: T
    costs: T

    def named(self) -> dict[str, T]:
        """Return the values keyed by log name."""
        return self._asdict()


LINE_NO = "line_no"
UNSIGNED_UID = "decimal(20,0)"

# Schemas of the input logs that are typed but not yet cleaned.
LOG_SCHEMAS = Logs(
    visits=(
        "line_no bigint, uid bigint, start_ts timestamp_ntz, end_ts timestamp_ntz,"
        " device string, source_id bigint"
    ),
    orders="uid bigint, buy_ts timestamp_ntz, revenue double",
    costs="source_id bigint, dt timestamp_ntz, costs double",
)

# String columns that follow ``line_no`` in the raw exports.
RAW_FIELDS = Logs(
    visits=("uid", "start_ts", "end_ts", "device", "source_id"),
    orders=("uid", "buy_ts", "revenue"),
    costs=("source_id", "dt", "costs"),
)

# Maps raw CSV headers to column names where the two differ.
RAW_HEADERS = {
    "Uid": "uid",
    "Start Ts": "start_ts",
    "End Ts": "end_ts",
    "Device": "device",
    "Source Id": "source_id",
    "Buy Ts": "buy_ts",
    "Revenue": "revenue",
}

# Schemas of the raw exports after cleaning.
CLEAN_SCHEMAS = Logs(
    visits=(
        f"line_no bigint, uid {UNSIGNED_UID}, start_ts timestamp_ntz, end_ts timestamp_ntz,"
        " device string, source_id bigint"
    ),
    orders=f"line_no bigint, uid {UNSIGNED_UID}, buy_ts timestamp_ntz, revenue double",
    costs="line_no bigint, source_id bigint, dt string, costs double, date timestamp_ntz",
)

# The column groups of the feature table, which follow ``uid`` in this order.
BEHAVIOR_COLUMNS = {
    "n_sessions": "bigint",
    "first_session": "timestamp_ntz",
    "last_session": "timestamp_ntz",
    "avg_session_duration": "double",
    "session_duration_std": "double",
    "n_orders": "bigint",
    "revenue_total": "double",
    "first_order": "timestamp_ntz",
    "last_order": "timestamp_ntz",
    "avg_order_value": "double",
    "conversion_delay_days": "bigint",
    "order_span_days": "bigint",
    "orders_per_session": "double",
    "avg_days_between_orders": "double",
    "days_since_last_session": "bigint",
    "is_churned": "boolean",
}
CALENDAR_COLUMNS = {
    "session_month": "int",
    "session_day": "int",
    "session_quarter": "int",
    "session_weekday": "int",
    "session_hour": "int",
    "is_weekend_session": "boolean",
    "conversion_weekday": "int",
}
CHANNEL_COLUMNS = {
    "device": "string",
    "source_id": "bigint",
    "source_conversion_rate": "double",
    "avg_cost_per_user": "double",
}
TARGET_COLUMNS = {"ltv_180": "double", "cac_source_30": "double"}
COHORT_COLUMNS = {
    "ltv_cohort_avg": "double",
    "cac_cohort_avg": "double",
    "conversion_rate_cohort": "double",
}
FEATURE_COLUMNS = (
    BEHAVIOR_COLUMNS
    | CALENDAR_COLUMNS
    | CHANNEL_COLUMNS
    | TARGET_COLUMNS
    | COHORT_COLUMNS
)


def build_raw_schema(fields: tuple[str, ...]) -> str:
    """Build the DDL schema of a raw export: ``line_no`` followed by ``fields`` as strings."""
    return ", ".join([f"{LINE_NO} bigint", *(f"{name} string" for name in fields)])


def build_feature_schema(uid_type: str) -> str:
    """Build the DDL schema of the feature table, where ``uid`` keeps its type from the logs."""
    columns = {"uid": uid_type, **FEATURE_COLUMNS}
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
