import pytest

from tests.helpers import assert_same_rows, parse_ts, collect_by_key
from worthline.operators import cleaning, profiling
from worthline.sources.schemas import RAW_FIELDS, Logs, build_raw_schema
from worthline.sources.tables import create_small_dataframe

MAX_UID = 2**64 - 1

# Synthetic records, some intentionally malformed.
RAW_LOGS = Logs(
    visits=[
        (str(MAX_UID), "2017-06-01 10:00:00", "2017-06-01 09:00:00", "touch ", "1"),
        (f" 0{MAX_UID}", "2017-06-01T10:00", "2017-06-01 09:00 ", "touch ", "+01"),
        ("2", "2017-06-02", "2017-06-02", "", "3"),
        ("2", "2017-06-02", "2017-06-02", None, "3"),
        ("  ", "2017-06-31", "2017-06-02", "desktop", "3"),
        ("4", "2017-06-02", None, "desktop", "3"),
    ],
    orders=[
        ("1", "2017-06-01", "0"),
        ("1", "2017-06-01 00:00", "-0.0"),
        ("1", "2017-06-01", "-1.5e7"),
        ("1", "2017-06-01", "1,5"),
        ("1", "2017-06-01", "1,5"),
    ],
    costs=[
        ("1", "2017-06-01", "5"),
        ("01", "2017-06-01", "5.0"),
        ("1", " 2017-06-01", "5"),
    ],
)
EXPECTED_CLEAN_LOGS = Logs(
    visits=[
        (
            1,
            MAX_UID,
            parse_ts("2017-06-01 10:00"),
            parse_ts("2017-06-01 09:00"),
            "touch ",
            1,
        ),
        (3, 2, parse_ts("2017-06-02"), parse_ts("2017-06-02"), None, 3),
    ],
    orders=[
        (1, 1, parse_ts("2017-06-01"), 0.0),
        (3, 1, parse_ts("2017-06-01"), -1.5e7),
    ],
    costs=[
        (1, 1, "2017-06-01", 5.0, parse_ts("2017-06-01")),
        (3, 1, " 2017-06-01", 5.0, parse_ts("2017-06-01")),
    ],
)


@pytest.fixture(scope="module")
def raw(spark):
    numbered_logs = (
        [(line_no, *record) for line_no, record in enumerate(log, 1)]
        for log in RAW_LOGS
    )
    return Logs(
        *(
            create_small_dataframe(spark, rows, build_raw_schema(fields))
            for rows, fields in zip(numbered_logs, RAW_FIELDS)
        )
    )


def assert_clean(logs):
    for log_df, expected in zip(logs, EXPECTED_CLEAN_LOGS):
        assert_same_rows(log_df.collect(), expected)


def test_deduplicates_after_parsing_and_drops_invalid_records(raw):
    assert_clean(cleaning.clean_raw_logs(raw))


def test_cleaning_is_idempotent(raw):
    assert_clean(cleaning.clean_raw_logs(cleaning.clean_raw_logs(raw)))


def test_profile_counts_missing_values_numeric_values_and_duplicates(raw):
    profile = collect_by_key(profiling.profile_logs(raw), "log_name", "column_name")
    assert len(profile) == 11
    assert profile["visits", "uid"][2:] == (6, 0, 6, 5, "text", 1)
    assert profile["visits", "device"][2:] == (6, 2, 4, 0, "text", 1)
    assert profile["visits", "source_id"][2:] == (6, 0, 6, 6, "integer", 1)
    assert profile["costs", "costs"][2:] == (3, 0, 3, 3, "float", 0)


def test_empty_log_profile_has_zero_counts_and_no_inferred_type(raw):
    rows = profiling.profile_log(raw.orders.limit(0)).collect()
    assert [row[1:] for row in rows] == [(0, 0, 0, 0, None, 0)] * 3
