import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import assert_same_rows, parse_ts, write_parquet
from tests.sample_logs import make_edge_case_logs
from worthline.operators.targets import (
    compute_acquisition_costs,
    compute_lifetime_values,
)
from worthline.operators.visitors import compute_session_stats
from worthline.queries.inputs import load_typed_logs
from worthline.sources.batch_tables import UpsertTable
from worthline.sources.schemas import LOG_SCHEMAS, RAW_FIELDS, build_raw_schema
from worthline.sources.tables import create_small_dataframe
from worthline.streaming import targets, traffic
from worthline.streaming.runner import STATE_PROVIDER, read_landing_folder

# Far more customers than the number of history buckets configured by ``history_reads``.
BACKGROUND_UIDS = range(400)


class LandingZone:
    """A landing directory where each new file becomes one micro-batch of ``stream``."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = read_landing_folder(spark, str(folder), schema, files_per_batch=1)

    def deliver(self, rows):
        file_index = len(list(self.folder.iterdir()))
        write_parquet(self.folder / f"{file_index}.parquet", rows, self.schema)


@pytest.fixture
def visits(spark, tmp_path):
    return LandingZone(spark, tmp_path / "visits", LOG_SCHEMAS.visits)


@pytest.fixture
def orders(spark, tmp_path):
    return LandingZone(spark, tmp_path / "orders", LOG_SCHEMAS.orders)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def make_visit(uid, start, source=1, device="touch"):
    return 0, uid, parse_ts(start), parse_ts(start), device, source


def run_with_crash_and_restart(start_job, monkeypatch):
    """Crash a job between writing and committing its second batch, then rerun it to completion."""
    upsert = UpsertTable.upsert

    def upsert_then_crash(table, batch_id, *args):
        upsert(table, batch_id, *args)
        if batch_id == 1:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_then_crash)
        start_job().when_done()
    return start_job().when_done().collect()


@pytest.mark.parametrize("job", ["sessions", "values", "costs"])
def test_stream_matches_batch_for_out_of_order_edge_cases(
    spark, odd_data, visits, orders, folder, monkeypatch, job
):
    for landing_zone, rows in zip((visits, orders), make_edge_case_logs()):
        for part in range(3):
            landing_zone.deliver(rows[part::3])
    logs = load_typed_logs(spark, odd_data)
    streams = (visits.stream, orders.stream)
    start_job, run_batch = {
        "sessions": (
            lambda: traffic.start_session_stats_stream(visits.stream, folder),
            lambda: compute_session_stats(logs.visits),
        ),
        "values": (
            lambda: targets.start_lifetime_values_stream(*streams, folder),
            lambda: compute_lifetime_values(logs.visits, logs.orders),
        ),
        "costs": (
            lambda: targets.start_acquisition_costs_stream(
                *streams, logs.costs, folder
            ),
            lambda: compute_acquisition_costs(*logs),
        ),
    }[job]
    assert_same_rows(
        run_with_crash_and_restart(start_job, monkeypatch), run_batch().collect()
    )


def test_late_first_visit_shifts_ltv_horizon_earlier(visits, orders, folder):
    def run_ltv_stream():
        return targets.start_lifetime_values_stream(
            visits.stream, orders.stream, folder
        ).when_done()

    orders.deliver([(1, parse_ts("2017-12-01"), 5.0)])
    assert run_ltv_stream().count() == 0
    visits.deliver([make_visit(1, "2017-11-01")])
    assert run_ltv_stream().collect() == [(1, parse_ts("2017-11-01"), 1, 5.0)]
    visits.deliver([make_visit(1, "2017-01-01")])
    assert run_ltv_stream().count() == 0


def test_late_rows_reattribute_or_remove_buyer(spark, visits, orders, folder):
    costs = create_small_dataframe(
        spark, [(2, parse_ts("2017-03-10"), 8.0)] * 2, LOG_SCHEMAS.costs
    )

    def collect_acquisition_costs():
        job = targets.start_acquisition_costs_stream(
            visits.stream, orders.stream, costs, folder
        )
        return sorted(job.when_done().drop("conversion_ts").collect())

    visits.deliver([make_visit(1, "2017-03-01"), make_visit(2, "2017-03-01")])
    orders.deliver([(1, parse_ts("2017-03-05"), 1.0), (2, parse_ts("2017-03-05"), 1.0)])
    assert collect_acquisition_costs() == [(1, 1, 0.0), (2, 1, 0.0)]
    visits.deliver([make_visit(1, "2017-03-04", source=2)])
    orders.deliver([(2, parse_ts("2017-02-01"), 1.0)])
    assert collect_acquisition_costs() == [(1, 2, 8.0)]


def test_ltv_reads_history_only_when_late_visit_moves_horizon_between_orders(
    visits, orders, folder, history_reads
):
    def collect_ltv_by_uid():
        job = targets.start_lifetime_values_stream(visits.stream, orders.stream, folder)
        return dict(job.when_done().select("uid", "ltv_180").collect())

    visits.deliver([make_visit(uid, "2017-03-01") for uid in BACKGROUND_UIDS])
    orders.deliver([(uid, parse_ts("2017-03-02"), 1.0) for uid in BACKGROUND_UIDS])
    # Each customer gets an earlier first visit, a duplicate order, and orders in and after the horizon.
    visits.deliver([make_visit(uid, "2017-02-27") for uid in BACKGROUND_UIDS])
    orders.deliver(
        [
            (uid, parse_ts(day), 1.0)
            for uid in BACKGROUND_UIDS
            for day in ("2017-03-02", "2017-08-01")
        ]
    )
    orders.deliver([(uid, parse_ts("2018-01-01"), 1.0) for uid in BACKGROUND_UIDS])
    assert (
        collect_ltv_by_uid() == dict.fromkeys(BACKGROUND_UIDS, 2.0)
        and sum(history_reads) == 0
    )
    visits.deliver(
        [
            make_visit(7, "2017-01-01"),
            *(make_visit(uid, "2018-02-01") for uid in BACKGROUND_UIDS),
        ]
    )
    assert collect_ltv_by_uid() == dict.fromkeys(BACKGROUND_UIDS, 2.0) | {7: 1.0}
    assert 0 < sum(history_reads) < 3 * len(BACKGROUND_UIDS) / 8


def test_acquisition_costs_read_history_only_when_late_order_falls_between_visits(
    spark, visits, orders, folder, history_reads
):
    costs = create_small_dataframe(spark, [], LOG_SCHEMAS.costs)

    def collect_source_by_uid():
        job = targets.start_acquisition_costs_stream(
            visits.stream, orders.stream, costs, folder
        )
        return dict(job.when_done().select("uid", "source_id").collect())

    visits.deliver(
        [
            make_visit(uid, f"2017-03-0{day}", day)
            for uid in BACKGROUND_UIDS
            for day in (1, 2, 3)
        ]
    )
    collect_source_by_uid()
    orders.deliver([(uid, parse_ts("2017-03-04"), 1.0) for uid in BACKGROUND_UIDS])
    assert (
        collect_source_by_uid() == dict.fromkeys(BACKGROUND_UIDS, 3)
        and sum(history_reads) == 0
    )
    visits.deliver([make_visit(uid, "2017-03-05", 5) for uid in BACKGROUND_UIDS])
    orders.deliver([(7, parse_ts("2017-03-02"), 1.0)])
    assert collect_source_by_uid() == dict.fromkeys(BACKGROUND_UIDS, 3) | {7: 2}
    assert 0 < sum(history_reads) < 3 * len(BACKGROUND_UIDS) / 8


def test_late_visit_updates_its_event_date_without_double_counting(
    spark, visits, folder
):
    cost_rows = [(1, parse_ts("2017-01-01"), 5.0)] * 2 + [
        (1, parse_ts("2017-01-01 09:00"), 1.0)
    ]
    costs = create_small_dataframe(spark, cost_rows, LOG_SCHEMAS.costs)
    visits.deliver([make_visit(1, "2017-01-01 10:00"), make_visit(1, "2018-06-01")])
    traffic.start_daily_traffic_stream(visits.stream, costs, folder).when_done()
    visits.deliver(
        [
            make_visit(1, "2017-01-01 10:00"),
            make_visit(1, "2017-01-01"),
            make_visit(2, "2017-01-01"),
        ]
    )
    daily_traffic = traffic.start_daily_traffic_stream(
        visits.stream, costs, folder
    ).when_done()
    assert sorted(daily_traffic.collect()) == [
        (1, parse_ts("2017-01-01").date(), 3, 2, 6.0, 2.0),
        (1, parse_ts("2018-06-01").date(), 1, 1, 0.0, 0.0),
    ]


def test_deduplicates_sessions_across_restarts_and_raw_formats(spark, tmp_path, folder):
    raw = LandingZone(spark, tmp_path / "raw", build_raw_schema(RAW_FIELDS.visits))
    # Synthetic records: a valid session, a malformed one, a reformatted duplicate, and a new one.
    raw.deliver([(1, "5", "2017-01-01", "2017-01-02", "", "1"), (2, "x", "2017-01-01")])
    assert (
        traffic.start_clean_visits_stream(raw.stream, folder).when_done().count() == 1
    )
    raw.deliver([(3, " 05", "2017-01-01T00:00", "2017-01-02", None, "+1")])
    raw.deliver([(4, "5", "2017-01-01", "2017-01-02", " ", "1")])
    assert_same_rows(
        traffic.start_clean_visits_stream(raw.stream, folder).when_done().collect(),
        [
            (5, parse_ts("2017-01-01"), parse_ts("2017-01-02"), device, 1)
            for device in (None, " ")
        ],
    )
    assert "RocksDB" in (tmp_path / "job" / "checkpoint" / "offsets" / "0").read_text()
    assert spark.conf.get(STATE_PROVIDER, None) is None


def test_last_touch_lookup_runs_only_for_buyers_with_post_purchase_visits(
    spark, visits, orders, folder, monkeypatch
):
    searched_uids = []
    last_touches = targets.last_touches

    def spy_last_touches(candidates, purchases):
        searched_uids.extend(row.uid for row in purchases.collect())
        return last_touches(candidates, purchases)

    monkeypatch.setattr(targets, "last_touches", spy_last_touches)
    visits.deliver(
        [
            make_visit(uid, f"2017-03-0{day}", day)
            for uid in (1, 2, 3, 4)
            for day in (2, 4)
        ]
    )
    orders.deliver(
        [
            (uid, parse_ts(f"2017-03-0{day}"), 1.0)
            for uid, day in [(1, 1), (2, 3), (3, 5)]
        ]
    )
    costs = create_small_dataframe(spark, [], LOG_SCHEMAS.costs)
    job = targets.start_acquisition_costs_stream(
        visits.stream, orders.stream, costs, folder
    )
    assert dict(job.when_done().select("uid", "source_id").collect()) == {2: 2, 3: 4}
    assert searched_uids == [2]
