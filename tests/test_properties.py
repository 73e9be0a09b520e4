"""Checks of jobs whose result has no exact reference statement, and hand-made edge cases."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_EVEN, Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import table_dir
from walletyield import jobs
from walletyield.functions import event_date
from walletyield.operators import history, ledger, rates
from walletyield.schemas import PAYOUT_LEDGER, RATES, TRANSACTIONS
from walletyield.sources import read_table

CENT = Decimal("0.01")


def _rows(spark, data):
    """Movements from short tuples: (txn, user, date text, type, amount, before, after, file)."""
    def dec(v):
        return None if v is None else Decimal(str(v)).quantize(CENT)

    out = []
    for tid, uid, ts, kind, amount, before, after, src in data:
        out.append((tid, uid, ts, kind, dec(amount), "BRL", dec(before), dec(after), src))
    return spark.createDataFrame(out, TRANSACTIONS)


def _rates(spark, data):
    return spark.createDataFrame([(d, r, f) for d, r, f in data], RATES)


# --- compounding: brute force against a plain Python loop ------------------------------------


def _brute_compound(hist_rows, rate_by_date):
    out = {}
    by_seg = {}
    for r in hist_rows:
        by_seg.setdefault((r["user_id"], r["close_date"]), []).append(r)
    for seg in by_seg.values():
        seg.sort(key=lambda r: r["date"])
        b = seg[0]["balance"]
        for r in seg:
            idle = r["idle_hours"] is not None and r["idle_hours"] >= 24
            eligible = b is not None and b > 100 and idle
            rate = rate_by_date.get(r["date"])
            pay = (b * rate).quantize(CENT, rounding=ROUND_HALF_EVEN) if eligible and rate is not None else None
            end = None if b is None else b + (pay or Decimal(0))
            out[(r["user_id"], r["date"])] = (b, pay, end)
            b = end
    return out


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_compounded_balance_matches_brute_force(spark, data_root, tables):
    folder = table_dir(data_root, tables)
    tx, rt = read_table(spark, folder, "wallet_transactions"), read_table(spark, folder, "cdi_rates")
    hist = history.idle_24h_eligibility(history.daily_balance_history(tx, "2024-06-30", keep_close_date=True))
    cal = {r["date"]: r["daily_rate_dec"] for r in rates.rate_calendar(rt).collect()}
    expected = _brute_compound(hist.collect(), cal)
    got = {(r["user_id"], r["date"]): (r["balance"], r["payout"], r["balance_end"])
           for r in jobs.compounded_balance(spark, folder).collect()}
    assert got == expected


# --- approximate statistics within their stated error ---------------------------------------


def test_approx_active_wallets_within_five_percent(spark, data_root):
    folder = table_dir(data_root, "sf0.01")
    est = {r["date"]: r["wallets_est"] for r in jobs.approx_active_wallets_by_day(spark, folder).collect()}
    exact = dict(duckdb.sql(f"""
        SELECT TRY_CAST(try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d') AS DATE) AS d,
               count(DISTINCT user_id)
        FROM '{folder}/wallet_transactions.parquet' WHERE user_id IS NOT NULL AND d IS NOT NULL GROUP BY d
    """).fetchall())
    assert set(est) == set(exact)
    assert all(abs(est[d] - n) <= 0.05 * n for d, n in exact.items())


def test_active_wallets_rollup_counts_each_wallet_once(spark, data_root):
    """Against sets of wallets per period."""
    folder = table_dir(data_root, "sf0.01")
    rows = jobs.daily_closing_balances(spark, folder).where("user_id is not null and date is not null").select("user_id", "date").collect()
    wallets, days = {}, {}
    for r in rows:
        monday = r.date - dt.timedelta(days=r.date.weekday())
        for key in (("day", r.date), ("week", monday), ("month", r.date.replace(day=1))):
            wallets.setdefault(key, set()).add(r.user_id)
            days.setdefault(key, set()).add(r.date)
    got = {(r.period, r.start): r for r in jobs.active_wallets_rollup(spark, folder).collect()}
    assert set(got) == set(wallets)
    for key, r in got.items():
        assert r.days == len(days[key]) and abs(r.wallets_est - len(wallets[key])) <= max(1, 0.05 * len(wallets[key]))


def test_balance_quantiles_within_rank_error(spark, data_root):
    folder = table_dir(data_root, "sf0.01")
    closes = jobs.daily_closing_balances(spark, folder).where(
        F.col("user_id").isNotNull() & F.col("date").isNotNull() & F.col("balance_after").isNotNull()
    )
    values = {}
    for r in closes.select(F.trunc("date", "month").alias("m"), F.col("balance_after").cast("double").alias("v")).collect():
        values.setdefault(r["m"], []).append(r["v"])
    for r in jobs.balance_quantiles_by_month(spark, folder).collect():
        vs = sorted(values[r["month"]])
        assert r["n"] == len(vs)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            below = sum(1 for v in vs if v < got)
            at_most = sum(1 for v in vs if v <= got)
            target = q * len(vs)
            assert below - 0.01 * len(vs) <= target <= at_most + 0.01 * len(vs)


def test_heavy_hitters_exact_enough(spark, data_root):
    folder = table_dir(data_root, "sf0.01")
    shares = dict(duckdb.sql(f"""
        SELECT user_id, count(*) / sum(count(*)) OVER () FROM '{folder}/wallet_transactions.parquet'
        WHERE user_id IS NOT NULL GROUP BY user_id
    """).fetchall())
    got = {r["user_id"]: r["share_est"] for r in jobs.heavy_hitter_wallets(spark, folder).collect()}
    assert {u for u, s in shares.items() if s >= 0.011} <= set(got)
    assert all(shares[u] >= 0.009 and abs(shares[u] - s) <= 0.001 for u, s in got.items())


def test_sample_audit_wallets_laws(spark, data_root):
    folder = table_dir(data_root, "sf0.1")
    tx = read_table(spark, folder, "wallet_transactions")
    sample = jobs.sample_audit_wallets(spark, folder)
    again = jobs.sample_audit_wallets(spark, folder)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    chosen = sample.select("user_id").distinct()
    full = tx.join(chosen, "user_id", "left_semi")
    assert full.count() == sample.count()
    n = tx.where("user_id IS NOT NULL").select("user_id").distinct().count()
    k = chosen.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)


# --- ledger merge ------------------------------------------------------------------------------


def test_upsert_payouts_keeps_unchanged_and_stamps_changed(spark):
    old_time = dt.datetime(2024, 1, 2, 3, 0)
    ledger_rows = [
        ("cdi_a_20240101", "a", dt.date(2024, 1, 1), "INTEREST_CREDIT", Decimal("1.00"), "BRL", None),
        ("cdi_a_20240101", "a", dt.date(2024, 1, 1), "INTEREST_CREDIT", Decimal("1.10"), "BRL", old_time),
        ("cdi_b_20240101", "b", dt.date(2024, 1, 1), "INTEREST_CREDIT", Decimal("2.00"), "BRL", old_time),
        ("cdi_c_20240101", "c", dt.date(2024, 1, 1), "INTEREST_CREDIT", Decimal("3.00"), "BRL", old_time),
    ]
    pay_rows = [
        ("cdi_a_20240101", "a", dt.date(2024, 1, 1), "INTEREST_CREDIT", Decimal("1.10"), "BRL"),
        ("cdi_b_20240101", "b", dt.date(2024, 1, 1), "INTEREST_CREDIT", Decimal("2.50"), "BRL"),
        ("cdi_d_20240101", "d", dt.date(2024, 1, 1), "INTEREST_CREDIT", Decimal("4.00"), "BRL"),
    ]
    led = spark.createDataFrame(ledger_rows, PAYOUT_LEDGER)
    pays = spark.createDataFrame(pay_rows, "transaction_id string, user_id string, date date, "
                                           "transaction_type string, amount decimal(18,2), currency string")
    run = dt.datetime(2024, 7, 1, 6, 0)
    got = {r["transaction_id"]: (r["amount"], r["created_at"]) for r in ledger.upsert_payouts(led, pays, run).collect()}
    assert got == {
        "cdi_a_20240101": (Decimal("1.10"), old_time),
        "cdi_b_20240101": (Decimal("2.50"), run),
        "cdi_c_20240101": (Decimal("3.00"), old_time),
        "cdi_d_20240101": (Decimal("4.00"), run),
    }


# --- hand-made edge cases of the interest rules ---------------------------------------------------


def test_daily_rate_law_and_zero_rate(spark):
    rt = _rates(spark, [("2025-01-01", 11.75, "r"), ("2025-01-02", 0.0, "r"), ("2025-01-03", None, "r")])
    rows = {r.cdi_date: r for r in rates.rates_daily(rt).collect()}
    assert math.isclose((1 + rows["2025-01-01"].cdi_rate_daily) ** 252, 1.1175, rel_tol=1e-12)
    assert round(rows["2025-01-01"].cdi_rate_daily, 12) == 0.000440946583
    assert rows["2025-01-02"].cdi_rate_daily == 0.0
    assert rows["2025-01-03"].cdi_rate_daily is None


def test_idle_day_boundaries_and_as_of(spark):
    # Made-up wallets: a movement at 00:00:00 (idle that day), one at 00:00:01 (not idle).
    tx = _rows(spark, [
        ("t1", "a", "2025-01-01T00:00:00", "Deposit", 500, 0, 500, "f"),
        ("t2", "b", "2025-01-01T00:00:01", "Deposit", 500, 0, 500, "f"),
        ("t3", "c", "2025-02-01T00:00:00", "Deposit", 500, 0, 500, "f"),
    ])
    hist = history.idle_24h_eligibility(history.daily_balance_history(tx, "2025-01-02"))
    got = {(r.user_id, str(r.date)): r.is_eligible for r in hist.collect()}
    assert got == {("a", "2025-01-01"): True, ("a", "2025-01-02"): True,
                   ("b", "2025-01-01"): False, ("b", "2025-01-02"): True}


def test_idle_streak_goes_on_over_a_movement_at_midnight(spark):
    # Made-up movements: one at the very start of a day leaves that day idle, one within a day ends the streak.
    times = ["2024-01-01T00:00:00", "2024-01-04T00:00:00", "2024-01-06T09:00:00"]
    rows = [(f"t{i}", "w", t, "Pix", Decimal("1.00"), "BRL", None, Decimal(b), "f") for i, (t, b) in enumerate(zip(times, ("300.00", "200.00", "400.00")))]
    days = history.idle_24h_eligibility(history.daily_balance_history(spark.createDataFrame(rows, TRANSACTIONS), "2024-01-08"))
    streaks = history.idle_streaks(days)
    got = sorted((r.start_date.day, r.end_date.day, r.days, str(r.min_balance)) for r in streaks.collect())
    assert got == [(1, 5, 5, "200.00"), (7, 8, 2, "400.00")]
    # The window sorts a row per movement, not one per day.
    plan = streaks._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan[plan.index("Window"):plan.index("Generate")]


def test_payouts_collapse_repeated_rate_dates_by_latest_file(spark):
    tx = _rows(spark, [("t1", "a", "2025-01-01T00:00:00", "Deposit", 500, 0, 1000, "f")])
    rt = _rates(spark, [("2025-01-01", 10.0, "cdi1.json"), ("2025-01-01", 12.0, "cdi2.json")])
    hist = history.idle_24h_eligibility(history.daily_balance_history(tx, "2025-01-01"))
    rows = history.interest_payouts(hist, rt).collect()
    assert len(rows) == 1 and rows[0].transaction_id == "cdi_a_20250101"
    daily = Decimal(str(round((1.12) ** (1 / 252) - 1, 12)))
    assert rows[0].amount == (Decimal("1000.00") * daily).quantize(CENT, rounding=ROUND_HALF_EVEN)


def test_event_date_ignores_zone_suffix(spark):
    df = spark.createDataFrame([("2025-01-01T23:30:00-03:00",), ("2025-02-30T10:00:00",), ("bad",)], "t string")
    for tz in ("UTC", "America/Sao_Paulo", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        got = [r.d for r in df.select(event_date("t").alias("d")).collect()]
        assert got == [dt.date(2025, 1, 1), None, None]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_exact_median_matches_sorted_middle(spark):
    import random

    from walletyield.operators.reports import exact_median

    rnd = random.Random(7)
    # Made-up groups: one large with many ties, small even and odd ones, one with NULLs.
    rows = [("big", float(rnd.randint(0, 500))) for _ in range(20_000)]
    rows += [("even", v) for v in (4.0, 1.0, 3.0, 2.0)] + [("odd", v) for v in (5.0, 1.0, 9.0)]
    rows += [("one", 2.5), ("nulls", None), ("nulls", 7.0), ("nulls", 8.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["median"] for r in exact_median(df, "k", "v").collect()}
    for k in {r[0] for r in rows}:
        vs = sorted(v for kk, v in rows if kk == k and v is not None)
        n = len(vs)
        assert got[k] == (vs[(n + 1) // 2 - 1] + vs[n // 2]) / 2, k
