from decimal import Decimal

import pytest
from pyspark.sql.functions import array, explode, expr

from tests.helpers import assert_same_rows, parse_ts, collect_by_key
from worthline.operators import features as feature_operators
from worthline.operators.features import Spans, build_feature_table
from worthline.operators.targets import SpendWindows
from worthline.queries.inputs import load_typed_logs
from worthline.sources.schemas import CLEAN_SCHEMAS, FEATURE_COLUMNS, LOG_SCHEMAS, Logs
from worthline.sources.tables import create_small_dataframe

MAX_UID = 2**64 - 1

VISITS = [
    (1, "2017-06-10 09:00", "2017-06-10 09:20", "touch", 2),
    (1, "2017-06-03 10:00", "2017-06-03 10:10", "desktop", 1),
    (1, "2018-05-01 12:00", "2018-05-01 12:30", "desktop", 3),
    (2, "2017-06-30 23:50", "2017-07-01 00:05", "touch", 1),
    (3, "2018-01-01 00:00", "2018-01-01 00:00", "desktop", 1),
    (4, "2018-04-01 00:00", "2018-04-01 00:05", "touch", 1),
    (4, "2018-04-30 12:00", "2018-04-30 11:55", "touch", 1),
    (MAX_UID, "2018-05-31 12:00", "2018-05-31 12:01", "desktop", 4),
]
ORDERS = [
    (1, "2017-06-10 09:10", 10),
    (1, "2017-12-01 09:59", 20),
    (1, "2017-12-01 10:00", 30),
    (3, "2017-12-31 23:55", 5),
    (4, "2018-04-01 00:00", 0),
    (9, "2017-07-01 00:00", 99),
]
COSTS = [
    (2, "2017-06-10", 100),
    (2, "2017-06-11", 8),
    (2, "2017-07-10", 4),
    (2, "2017-07-11", 200),
    (1, "2018-04-01", 3),
    (1, "2018-04-30", 6),
    (1, "2018-05-01", 21),
]

# Hand-computed values for uids 1, 2, 3, 4 and MAX_UID.
EXPECTED = {
    "n_sessions": [3, 1, 1, 2, 1],
    "avg_session_duration": [20, 15, 0, 0, 1],
    "session_duration_std": [10, None, None, 50**0.5, None],
    "n_orders": [3, None, 1, 1, None],
    "revenue_total": [60, None, 5, 0, None],
    "conversion_delay_days": [6, None, -1, 0, None],
    "order_span_days": [174, None, 0, 0, None],
    "orders_per_session": [1, None, 1, 0.5, None],
    "avg_days_between_orders": [87, None, None, None, None],
    "days_since_last_session": [30, 334, 150, 31, 0],
    "is_churned": [False, True, True, True, False],
    "session_weekday": [5, 4, 0, 6, 3],
    "is_weekend_session": [True, False, False, True, False],
    "conversion_weekday": [5, None, 6, 6, None],
    "source_id": [3, 1, 1, 1, 4],
    "source_conversion_rate": [None, 2 / 3, 2 / 3, 2 / 3, 0],
    "avg_cost_per_user": [None, 10, 10, 10, None],
    "ltv_180": [30, None, 5, 0, None],
    "cac_source_30": [12, None, None, 9, None],
    "ltv_cohort_avg": [30, None, 5, 0, None],
    "cac_cohort_avg": [12, None, None, 9, None],
    "conversion_rate_cohort": [0.5, None, 1, 1, None],
}


@pytest.fixture(scope="module")
def logs(spark):
    """Build logs from the sample rows above, duplicating every visit and order."""
    visits = [
        (line_no, Decimal(uid), parse_ts(start), parse_ts(end), device, source_id)
        for line_no, (uid, start, end, device, source_id) in enumerate(
            VISITS + VISITS[::-1]
        )
    ]
    orders = [
        (line_no, Decimal(uid), parse_ts(ts), revenue)
        for line_no, (uid, ts, revenue) in enumerate(ORDERS * 2)
    ]
    return Logs(
        create_small_dataframe(spark, visits, CLEAN_SCHEMAS.visits),
        create_small_dataframe(spark, orders, CLEAN_SCHEMAS.orders),
        create_small_dataframe(
            spark,
            [(source_id, parse_ts(day), cost) for source_id, day, cost in COSTS],
            LOG_SCHEMAS.costs,
        ),
    )


@pytest.fixture(scope="module")
def table(logs):
    return build_feature_table(*logs).orderBy("uid").collect()


def test_returns_one_row_per_visitor(table):
    assert [row.uid for row in table] == [1, 2, 3, 4, MAX_UID]


@pytest.mark.parametrize("column", EXPECTED)
def test_boundaries_and_nulls(table, column):
    assert [row[column] for row in table] == pytest.approx(EXPECTED[column])


def test_feature_windows_are_configurable(logs):
    rows = collect_by_key(
        build_feature_table(
            *logs, Spans(horizon_days=181, spend_days=1, churn_days=29)
        ),
        "uid",
    )
    assert (rows[1].ltv_180, rows[1].cac_source_30, rows[1].is_churned) == (60, 8, True)


def test_retains_visitors_when_orders_and_costs_are_empty(logs):
    features_df = build_feature_table(
        logs.visits, logs.orders.limit(0), logs.costs.limit(0)
    )
    assert dict(features_df.dtypes) == {"uid": "decimal(20,0)", **FEATURE_COLUMNS}
    assert [(row.ltv_180, row.cac_source_30) for row in features_df.collect()] == [
        (None, None)
    ] * 5


def test_returns_no_rows_when_visits_are_empty(logs):
    assert (
        build_feature_table(logs.visits.limit(0), logs.orders, logs.costs).count() == 0
    )


@pytest.mark.parametrize("spend_days", [1, 2, 30])
def test_spend_windows_match_reference_sum_at_boundaries(spark, odd_data, spend_days):
    costs_df = load_typed_logs(spark, odd_data).costs
    offsets = [
        (-days, micros / 1e6) for days in (0, spend_days) for micros in (-1, 0, 1)
    ]
    boundary_exprs = [
        expr(f"dt + make_dt_interval({days}, 0, 0, {seconds:f})")
        for days, seconds in offsets
    ]
    starts_df = costs_df.select(
        "source_id", explode(array(*boundary_exprs)).alias("start")
    ).distinct()
    cost_rows = costs_df.collect()

    def sum_window_spend(source_id, start):
        window_rows = [
            row for row in cost_rows if 0 <= (row.dt - start).days < spend_days
        ]
        return sum(
            (row.costs for row in window_rows if row.source_id == source_id), 0.0
        )

    spend_df = SpendWindows(costs_df, spend_days).price(starts_df, "source_id", "start")
    assert_same_rows(
        spend_df.collect(),
        [(*row, sum_window_spend(*row)) for row in starts_df.collect()],
    )


def test_first_visits_reuse_session_summary_with_skewed_key(
    spark, odd_data, as_if_huge, monkeypatch, capsys
):
    original_pin = feature_operators.pin
    monkeypatch.setattr(
        feature_operators, "pin", lambda df: df.explain() or original_pin(df)
    )
    feature_operators.build_visitor_profiles(
        *load_typed_logs(spark, odd_data)[:2]
    ).explain()
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    ]
    # Expect one scan for non-skewed visitor keys and one for skewed keys.
    assert sum("start_ts" in scan for scan in scans) == 2
