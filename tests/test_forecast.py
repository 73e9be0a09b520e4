"""Forecast of payout costs from recent weekdays."""

from __future__ import annotations

import datetime as dt

from tests.conftest import table_dir
from walletyield import jobs
from walletyield.operators.history import interest_cost_forecast
from walletyield.operators.rates import rate_calendar
from walletyield.schemas import RATES


def test_each_day_costs_what_its_weekday_did(spark):
    end = dt.date(2024, 6, 30)
    # Made-up history: Mondays hold 1000 to 4000 more than other days; older days and ineligible balances don't count.
    rows = [(end - dt.timedelta(n), 10_000.0 + (1000 * (n // 7 + 1) if (end - dt.timedelta(n)).weekday() == 0 else 0), True) for n in range(28)]
    rows += [(end, 5e6, False), (end - dt.timedelta(28), 9e6, True)]
    eligibility = spark.createDataFrame(rows, "date date, balance double, is_eligible boolean")
    rates = spark.createDataFrame([("2024-06-27", 10.0, "a"), ("2024-06-28", 12.0, "a"), ("2024-07-02", 99.0, "a")], RATES)
    rate = float(rate_calendar(rates).where("date = '2024-06-28'").first().daily_rate_dec)
    got = interest_cost_forecast(eligibility, rates, end).orderBy("date").collect()
    assert [r.date for r in got] == [dt.date(2024, 7, n) for n in range(1, 32)]
    for r in got:
        monday = r.date.weekday() == 0
        amounts = (12_500, 11_000, 14_000) if monday else (10_000, 10_000, 10_000)
        assert float(r.eligible_balance) == amounts[0]
        for amount, balance in zip((r.expected_amount, r.least_amount, r.greatest_amount), amounts):
            assert abs(float(amount) - balance * rate) <= 0.0051


def test_forecast_over_the_tables(spark, data_root):
    for tables in ("sf0.001", "odd"):
        got = jobs.interest_cost_forecast(spark, table_dir(data_root, tables)).collect()
        assert len(got) == 31 and all(0 <= r.least_amount <= r.expected_amount <= r.greatest_amount for r in got)
