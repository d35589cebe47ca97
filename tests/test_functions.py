from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.helpers import parse_ts
from worthline.functions import times
from worthline.functions.aggregates import correlation, total
from worthline.sources.tables import create_small_dataframe


@pytest.mark.parametrize(
    ("start", "end", "days", "minutes"),
    [
        ("2017-01-01 00:00", "2016-12-31 23:55", -1, -5),
        ("2017-01-01 23:00", "2017-01-02 01:00", 0, 120),
        ("2017-01-01 12:00", "2017-01-02 11:59:59.999999", 0, 1440 - 1 / 60e6),
        ("2017-03-11 12:00", "2017-03-12 12:00", 1, 1440),
        ("2017-11-05 00:30", "2017-11-05 02:30", 0, 120),
    ],
)
def test_elapsed_time_floors_days_and_ignores_dst(spark, start, end, days, minutes):
    df = create_small_dataframe(
        spark, [(parse_ts(start), parse_ts(end))], "a timestamp_ntz, b timestamp_ntz"
    )
    result_df = df.select(
        times.whole_days_between("a", "b"), times.minutes_between("a", "b")
    )
    assert tuple(result_df.first()) == (days, pytest.approx(minutes, rel=1e-14))


def test_date_functions_handle_timestamp_in_session_timezone_dst_gap(spark):
    result_df = create_small_dataframe(
        spark, [(parse_ts("2017-03-12 02:30"),)], "t timestamp_ntz"
    ).select(
        times.month_of("t"),
        times.is_weekend("t"),
        times.end_of_day(times.day_of("t")),
    )
    assert tuple(result_df.first()) == (
        date(2017, 3, 1),
        True,
        parse_ts("2017-03-12 23:59:59.999999"),
    )


def test_empty_total_is_zero_and_correlation_with_constant_is_null(spark):
    df = create_small_dataframe(
        spark, [(1.0, 4.0, 0.1), (2.0, 2.0, 0.1)], "a double, b double, c double"
    )
    result_df = df.agg(
        total("a", col("a") > 5), correlation("a", "b"), correlation("a", "c")
    )
    assert tuple(result_df.first()) == (0, pytest.approx(-1), None)
