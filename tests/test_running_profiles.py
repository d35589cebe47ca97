import pytest

from tests.helpers import assert_same_rows
from worthline.operators import joins, running_profiles


def profiles_in_two_steps(spark):
    """Build profiles incrementally from two batches of skewed logs.

    Customer 0 has a third of the visits, some customers have orders but no visits, and every row
    is duplicated.
    """
    ts_expr = "timestamp_ntz '2017-01-01' + make_dt_interval(int(id % 300))"
    visits = spark.range(600).selectExpr(
        "id AS line_no",
        "if(id % 3 = 0, 0, id % 50) AS uid",
        f"{ts_expr} AS start_ts",
        f"{ts_expr} + make_dt_interval(0, 0, int(id % 12)) AS end_ts",
        "if(id % 2 = 0, 'touch', null) AS device",
        "id % 4 AS source_id",
    )
    orders = spark.range(600).selectExpr(
        "id % 60 AS uid", f"{ts_expr} AS buy_ts", "id % 25 / 4 AS revenue"
    )
    profiles = None
    for date_filter in ("< '2017-05-01'", ">= '2017-05-01'"):
        logs = visits.filter(f"start_ts {date_filter}"), orders.filter(
            f"buy_ts {date_filter}"
        )
        profiles = running_profiles.update_profiles(profiles, *logs).localCheckpoint()
    return profiles


@pytest.mark.parametrize("rows_per_slice", [1, 30])
def test_unskewed_path_skips_materialization_and_matches_skewed_path(
    spark, monkeypatch, rows_per_slice
):
    with monkeypatch.context() as patch:
        patch.delattr(running_profiles, "pin")
        expected = profiles_in_two_steps(spark).collect()
    assert len(expected) == 60 and sum(row.n_orders for row in expected) == 300
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", rows_per_slice)
    monkeypatch.setattr(joins, "PROBES_PER_SLICE", rows_per_slice)
    assert_same_rows(profiles_in_two_steps(spark).collect(), expected)
