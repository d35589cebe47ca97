import pytest
from pyspark.sql.functions import expr

from tests.helpers import assert_matches_sql, assert_same_rows, parse_ts, connect
from tests.sample_logs import write_raw_csv
from worthline.plans import features as feature_jobs
from worthline.plans import refresh
from worthline.plans.order_ledger import IncrementalOrderTotals
from worthline.plans.stages import run_stage
from worthline.queries.sql import build_statement
from worthline.sources import batch_tables
from worthline.sources.batch_tables import UpsertTable
from worthline.sources.schemas import RAW_FIELDS, Logs, build_raw_schema
from worthline.sources.tables import (
    LOG_TABLES,
    read_logs,
    create_small_dataframe,
    get_table_paths,
)

MAX_UID = 2**64 - 1


def stop(*_):
    raise InterruptedError


def test_builds_features_from_raw_logs_and_reuses_completed_stage(
    spark, tmp_path, monkeypatch
):
    # Synthetic records: the same uid and the same daily cost each appear in two formats.
    records = Logs(
        visits=[
            (MAX_UID, "2017-06-05", "2017-06-05", "touch", 1),
            (f"00{MAX_UID} ", "2017-06-01", "2017-06-01", "desktop", 2),
        ],
        orders=[(MAX_UID, "2017-06-06", "4.5"), (MAX_UID, "2017-06-06 00:00", "4.50")],
        costs=[(1, "2017-06-07", 10), (1, "2017-06-07 00:00", 10)],
    )
    paths = write_raw_csv(tmp_path, records)
    work_dir = str(tmp_path / "work")

    def run_pipeline():
        features_df = feature_jobs.build_features_from_raw_logs(spark, paths, work_dir)
        columns = (
            "uid",
            "n_sessions",
            "ltv_180",
            "cac_source_30",
            "source_conversion_rate",
        )
        return features_df.select(*columns).collect()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(feature_jobs, "save_features", stop)
        run_pipeline()
    with monkeypatch.context() as patch:
        patch.setattr(feature_jobs, "save_clean_logs", stop)
        assert run_pipeline() == [(MAX_UID, 2, 4.5, 20, 1)]
    write_raw_csv(tmp_path, records._replace(orders=[]))
    assert run_pipeline() == [(MAX_UID, 2, None, None, 0)]


def test_stage_reruns_after_interrupted_overwrite(spark, tmp_path):
    runs = []
    first_run = run_stage(
        spark, str(tmp_path), "stage", "old inputs", lambda: runs.append(1)
    )
    with pytest.raises(InterruptedError):
        run_stage(spark, str(tmp_path), "stage", "new inputs", stop)
    second_run = run_stage(
        spark, str(tmp_path), "stage", "old inputs", lambda: runs.append(2)
    )
    assert runs == [1, 2] and first_run != second_run


def test_refresh_is_atomic_and_idempotent_and_matches_full_build(
    spark, odd_data, tmp_path, monkeypatch
):
    logs = read_logs(spark, get_table_paths(odd_data))
    first_batch_filters = [
        expr(f"year({ts_col}) <=> 2017") for ts_col in ("start_ts", "buy_ts", "dt")
    ]
    second_batch = Logs(
        *(df.filter(~condition) for df, condition in zip(logs, first_batch_filters))
    )
    table = refresh.VersionedFeatureTable(spark, str(tmp_path))
    initial_rows = table.merge(
        Logs(
            *(df.filter(condition) for df, condition in zip(logs, first_batch_filters))
        )
    ).collect()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "features_from_profiles", stop)
        table.merge(second_batch)
    assert_same_rows(table.read().collect(), initial_rows)

    full_build_sql = f"SELECT *, year(first_session) > 2017 AS is_new FROM ({build_statement('feature_dataset')})"
    for _ in range(2):
        table.merge(second_batch)
        assert_matches_sql(table.read(), connect(odd_data, LOG_TABLES), full_build_sql)


def test_in_order_refreshes_skip_history_and_replayed_row_avoids_full_scan(
    spark, small_data, tmp_path, history_reads, monkeypatch
):
    monkeypatch.setattr(batch_tables, "ROWS_PER_BUCKET", 100)
    logs = read_logs(spark, get_table_paths(small_data))
    periods = [
        expr(f"int({ts_col} >= '2017-07-01') + int({ts_col} >= '2018-01-01')")
        for ts_col in ("start_ts", "buy_ts", "dt")
    ]
    table = refresh.VersionedFeatureTable(spark, str(tmp_path))
    full_build_reference = connect(small_data, LOG_TABLES), build_statement(
        "feature_dataset"
    )
    for batch_index in range(3):
        table.merge(
            Logs(
                *(df.filter(period == batch_index) for df, period in zip(logs, periods))
            )
        )
    assert_matches_sql(table.read().drop("is_new"), *full_build_reference)
    assert sum(history_reads) == 0

    replayed_df = logs.visits.dropna().orderBy("uid", "line_no").limit(1)
    table.merge(Logs(replayed_df, logs.orders.limit(0), logs.costs.limit(0)))
    assert_matches_sql(table.read().drop("is_new"), *full_build_reference)
    assert 0 < sum(history_reads) < logs.visits.count() / 4


def test_out_of_order_refreshes_match_full_build(spark, small_data, tmp_path):
    logs = read_logs(spark, get_table_paths(small_data))
    table = refresh.VersionedFeatureTable(spark, str(tmp_path))
    for batch_index in range(3):
        table.merge(
            Logs(*(df.filter(f"pmod(hash(*), 3) = {batch_index}") for df in logs))
        )
    full_build_reference = connect(small_data, LOG_TABLES), build_statement(
        "feature_dataset"
    )
    assert_matches_sql(table.read().drop("is_new"), *full_build_reference)


def test_order_totals_deduplicate_replayed_orders_after_interrupted_merge(
    spark, tmp_path, monkeypatch
):
    # Synthetic batches: the second has a reformatted duplicate from the first and a malformed order.
    first_batch = [(1, "7", "2017-01-02", "10"), (2, "8", "2017-01-03", "1")]
    second_batch = [
        (3, "07", "2017-01-02T00:00", "1e1"),
        (4, "7", "2017-01-01", "-2"),
        (5, "9", "soon", "1"),
    ]
    first_batch, second_batch = (
        create_small_dataframe(spark, rows, build_raw_schema(RAW_FIELDS.orders))
        for rows in (first_batch, second_batch)
    )
    IncrementalOrderTotals(spark, str(tmp_path)).merge(first_batch)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "upsert", stop)
        IncrementalOrderTotals(spark, str(tmp_path)).merge(second_batch)

    order_totals = IncrementalOrderTotals(spark, str(tmp_path))
    assert order_totals.orders().count() == 2
    for batch in (second_batch, first_batch, second_batch):
        order_totals.merge(batch)
    assert order_totals.orders().count() == 3
    assert sorted(order_totals.totals().collect()) == [
        (7, 2, 8.0, parse_ts("2017-01-01"), parse_ts("2017-01-02")),
        (8, 1, 1.0, parse_ts("2017-01-03"), parse_ts("2017-01-03")),
    ]


def test_stage_reruns_when_output_is_missing(spark, tmp_path):
    def run():
        return run_stage(
            spark, str(tmp_path), "stage", "inputs", list, [f"{tmp_path}/absent"]
        )

    assert run() != run()
