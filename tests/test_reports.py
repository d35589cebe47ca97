"""Test exact reports against their reference SQL and approximate reports against exact counts."""

import pytest

from tests.helpers import assert_matches_sql, collect_by_key, connect
from worthline.queries import customers, features, marketing, model_inputs, quality
from worthline.queries.sql import build_statement
from worthline.sources.tables import LOG_TABLES

RAW_EXPORT_REPORTS = [
    quality.clean_visits,
    quality.clean_orders,
    quality.clean_costs,
    quality.rejected_log_rows,
]
LOG_REPORTS = [
    quality.log_consistency_audit,
    features.feature_dataset,
    features.behavioral_features,
    features.temporal_features,
    features.marketing_features,
    features.ltv_180,
    features.cac_source_30,
    features.cohort_features,
    features.early_ltv_features,
    marketing.last_touch_attribution,
    marketing.order_attribution,
    marketing.visitor_sources,
    marketing.attribution_comparison,
    marketing.conversion_delay_by_source,
    marketing.source_summary,
    marketing.source_spend_next_30_days,
    marketing.source_romi,
    marketing.source_cohort_payback,
    customers.session_stats,
    customers.order_stats,
    customers.visits_of_buyers,
    customers.cohort_summary,
    customers.cohort_ltv_curve,
    customers.cohort_retention,
    customers.churn_by_segment,
    customers.monthly_churn_snapshots,
    customers.conversion_by_weekday_hour,
    customers.ltv_deciles,
    model_inputs.input_drift,
]
FEATURE_REPORTS = [
    model_inputs.modelling_splits,
    model_inputs.expanding_folds,
    model_inputs.contiguous_folds,
    model_inputs.numeric_input_stats,
    model_inputs.category_slots,
]


def parametrize_reports(reports):
    return pytest.mark.parametrize(
        "report", reports, ids=lambda report: report.__name__
    )


@parametrize_reports(RAW_EXPORT_REPORTS + LOG_REPORTS)
def test_report_matches_sql(spark, small_data, report):
    assert_matches_sql(
        report(spark, small_data), connect(small_data), build_statement(report.__name__)
    )


@parametrize_reports(LOG_REPORTS)
def test_report_matches_sql_on_edge_cases_with_salting(
    spark, odd_data, as_if_huge, report
):
    connection = connect(odd_data, LOG_TABLES)
    assert_matches_sql(
        report(spark, odd_data), connection, build_statement(report.__name__)
    )


@parametrize_reports(FEATURE_REPORTS)
def test_model_input_matches_sql_on_edge_cases(spark, odd_data, report):
    connection = connect(odd_data, LOG_TABLES)
    assert_matches_sql(
        report(spark, odd_data), connection, build_statement(report.__name__)
    )


@pytest.fixture(scope="module", params=["medium_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(data_dir, sql):
    ctes = f"WITH v AS ({build_statement('visits')}), o AS ({build_statement('purchases')}) "
    return connect(data_dir, LOG_TABLES).sql(ctes + sql).fetchall()


def approx_counts(counts):
    return pytest.approx(counts, rel=0.05, abs=3)


def test_approx_active_visitors_are_close_to_exact_counts(spark, data):
    estimates = collect_by_key(
        customers.approx_active_visitors(spark, data), "visit_day"
    )
    uids_by_day = dict(
        run_reference_sql(
            data, "SELECT start_ts::DATE, list(DISTINCT uid) FROM v GROUP BY 1"
        )
    )
    assert estimates.keys() == uids_by_day.keys()
    for day, row in estimates.items():
        windows = (
            [d for d in uids_by_day if 0 <= (day - d).days < n] for n in (1, 30, 10_000)
        )
        assert row[1:] == approx_counts(
            [len(set().union(*map(uids_by_day.get, days))) for days in windows]
        )


def test_approx_source_reach_is_close_to_exact_counts(spark, data):
    estimates = collect_by_key(
        marketing.approx_source_reach(spark, data), "source", "period"
    )
    exact_counts = run_reference_sql(
        data,
        """SELECT coalesce(source, 'all'), coalesce(period, 'all'), count(DISTINCT uid),
               count(DISTINCT uid) FILTER (uid IN (SELECT uid FROM o))
           FROM (SELECT uid, source_id::TEXT AS source, strftime(start_ts, '%Y-%m') AS period
                 FROM v)
           GROUP BY CUBE (source, period)""",
    )
    assert len(estimates) == len(exact_counts)
    for source, period, n_visitors, n_buyers in exact_counts:
        assert estimates[source, period][2:] == approx_counts([n_visitors, n_buyers])
        assert (estimates[source, period].approx_buyers == 0) == (n_buyers == 0)


def test_approx_session_quantiles_are_within_rank_error_bound(spark, data):
    estimates = collect_by_key(
        marketing.approx_session_minutes(spark, data), "source_id", "visit_month"
    )
    groups = run_reference_sql(
        data,
        """SELECT source_id, date_trunc('month', start_ts)::DATE,
               list((epoch_us(end_ts) - epoch_us(start_ts)) / 60e6)
           FROM v GROUP BY ALL""",
    )
    assert len(estimates) == len(groups)
    for source, month, durations in groups:
        row, n = estimates[source, month], len(durations)
        assert row.n_sessions == n
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (
                sum(duration < value - 1e-9 for duration in durations)
                <= (quantile + 0.001) * n + 1
            )
            assert (
                sum(duration > value + 1e-9 for duration in durations)
                <= (1.001 - quantile) * n + 1
            )
