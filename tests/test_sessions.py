"""Batch sessionization against the reference statement, including the odd tables."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.conftest import table_dir
from tests.oracle import assert_same_rows
from walletyield.operators.movements import activity_sessions, unique_movements
from walletyield.operators.reports import large_movement_alerts
from walletyield.sources import read_table
from walletyield.streaming import reference_sql


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_batch_sessions_match_reference_sql(spark, data_root, tables):
    folder = table_dir(data_root, tables)
    moves = unique_movements(read_table(spark, folder, "wallet_transactions"))
    assert_same_rows(activity_sessions(moves), folder, reference_sql("activity_sessions_stream"))


def test_gap_of_exactly_thirty_minutes_stays_in_session(spark):
    # Made-up movements of one wallet: 0, +30 min (same session), +61 min (new session).
    rows = [("u", "2024-01-01 10:00:00"), ("u", "2024-01-01 10:30:00"), ("u", "2024-01-01 11:31:00"),
            ("u", "2024-01-01 23:50:00"), ("u", "2024-01-02 00:10:00")]
    df = spark.createDataFrame(rows, "user_id string, t string").selectExpr(
        "user_id", "CAST(t AS timestamp_ntz) AS event_time"
    )
    got = sorted((r.movements for r in activity_sessions(df).collect()))
    assert got == [1, 2, 2]


def test_sessions_over_midnight_need_three_shuffles(spark):
    # A made-up wallet that moves money every 20 minutes for two days and two hours, and once more after a break.
    df = spark.range(151).selectExpr(
        "'u' AS user_id", "TIMESTAMP_NTZ '2024-01-01 00:10:00' + make_interval(0, 0, 0, 0, 0, 20 * (id + int(id = 150))) AS event_time"
    )
    sessions = activity_sessions(df)
    assert sessions._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 3
    assert sorted(r.movements for r in sessions.collect()) == [1, 150]


def test_movements_of_one_second_stay_in_one_session(spark):
    rows = [("u", f"2024-01-0{d} {h:02}:00:00") for d in (1, 2) for h in (8, 9) for _ in range(50)]
    movements = spark.createDataFrame(rows, "user_id string, at string").selectExpr("user_id", "cast(at AS timestamp_ntz) AS event_time")
    assert [r.movements for r in activity_sessions(movements).collect()] == [50] * 4


def test_ten_times_the_median_is_no_alert(spark):
    amounts = ["10.02"] * 7 + ["100.20", "100.21"]
    rows = [(f"t{k}", "u", "2024-01-01T08:00:00", "Deposit", Decimal(a), "BRL", Decimal(0), Decimal(0), "f") for k, a in enumerate(amounts)]
    money = "decimal(18,2)"
    schema = (
        "transaction_id string, user_id string, transaction_date string, transaction_type string, "
        f"amount {money}, currency string, balance_before {money}, balance_after {money}, source_file string"
    )
    alerts = large_movement_alerts(spark.createDataFrame(rows, schema)).collect()
    assert [(r.amount, r.median_amount) for r in alerts] == [(Decimal("100.21"), 10.02)]
