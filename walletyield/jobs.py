"""Batch jobs over a folder of Parquet tables.

Each job takes a ``SparkSession`` and the folder holding the tables
(``wallet_transactions``, ``cdi_rates``, ``payout_ledger``,
``landing_files``, each stored as ``<name>.parquet``), reads what it needs
and returns the lazily planned result.  Nothing is collected: the caller
writes, counts or shows the DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from walletyield.operators import approx, closes, history, interest, landings, ledger, movements, rates, reports, transfers
from walletyield.plans.payouts import post_payouts
from walletyield.plans.quarantine import quarantine_movements
from walletyield.policy import DEFAULT_POLICY
from walletyield.session import scratch_path
from walletyield.sinks.parquet import overwrite_parquet
from walletyield.sinks.parts import write_part, write_version
from walletyield.sources import landing, read_table


def _tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wallet_transactions")


def _rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cdi_rates")


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payout_ledger")


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


# --- closes and the coded interest rule -------------------------------------------------


def daily_closing_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing movement and movement count per wallet and event date."""
    return closes.daily_closing_balances(_tx(spark, tables_dir))


def daily_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded interest rule per wallet and active day, priced in double precision."""
    return interest.daily_interest(_tx(spark, tables_dir), _rates(spark, tables_dir), DEFAULT_POLICY)


def decimal_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded interest rule priced in exact decimals with half-even rounding of the bonus."""
    return interest.decimal_interest(_tx(spark, tables_dir), _rates(spark, tables_dir), DEFAULT_POLICY)


def result_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 20 rows of the daily interest result by wallet and date."""
    return interest.result_preview(daily_interest(spark, tables_dir), 20)


# --- rates -------------------------------------------------------------------------------


def rates_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate rows of the listed rate files with the compound daily rate."""
    return rates.rates_daily(_rates(spark, tables_dir), _listing(spark, tables_dir), DEFAULT_POLICY)


def rate_calendar_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, null, repeated, conflicting and invalid dates of the rate feed."""
    return rates.rate_calendar_check(_rates(spark, tables_dir))


def rate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which the annual rate changed against the previous rated day."""
    return rates.rate_changes(_rates(spark, tables_dir), DEFAULT_POLICY)


def monthly_rate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: rated days, rate range and mean, and compounded growth."""
    return rates.monthly_rate_summary(_rates(spark, tables_dir), DEFAULT_POLICY)


# --- reporting period -------------------------------------------------------------------------
#
# Defaults of the date parameters of the jobs below.  Each job also accepts
# them as keyword arguments.

AS_OF = dt.date(2024, 6, 30)
BALANCE_INSTANT = dt.datetime(2024, 3, 31, 23, 59, 59)
MONTH_ENDS = history.month_ends_between(dt.date(2024, 1, 1), dt.date(2024, 6, 30))
LEDGER_PERIOD = (dt.date(2024, 1, 1), dt.date(2024, 3, 31))
FIRST_RUN, RUN_DATE = dt.date(2024, 1, 2), dt.date(2024, 7, 10)
FLOAT_WALLET = "user_0000000001"
THRESHOLDS = [0, 50, 100, 200, 500, 1000]


# --- documented rule: history, idle eligibility, payouts ---------------------------------------


def daily_balance_history(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """One row per wallet per day through ``as_of`` carrying the last balance forward."""
    return history.daily_balance_history(_tx(spark, tables_dir), as_of)


def idle_24h_eligibility(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Days whose balance stayed above the minimum and untouched for 24 hours."""
    return history.idle_24h_eligibility(daily_balance_history(spark, tables_dir, as_of), DEFAULT_POLICY)


def interest_payouts(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """One decimal-priced payout per eligible idle wallet-day that has a rate."""
    return history.interest_payouts(
        idle_24h_eligibility(spark, tables_dir, as_of), _rates(spark, tables_dir), DEFAULT_POLICY
    )


def interest_with_last_known_rate(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Payouts owed for eligible idle days without a rate of their own, at the last rate before them."""
    return history.interest_with_last_known_rate(
        idle_24h_eligibility(spark, tables_dir, as_of), _rates(spark, tables_dir), as_of, DEFAULT_POLICY
    )


def interest_cost_forecast(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Expected cost of the payouts on each day of the coming month, with its range."""
    return history.interest_cost_forecast(idle_24h_eligibility(spark, tables_dir, as_of), _rates(spark, tables_dir), as_of)


def compounded_balance(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Idle interest where credited payouts earn interest until the next movement."""
    return history.compounded_balance(_tx(spark, tables_dir), _rates(spark, tables_dir), as_of, DEFAULT_POLICY)


def idle_streaks(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Runs of consecutive idle eligible days per wallet."""
    return history.idle_streaks(idle_24h_eligibility(spark, tables_dir, as_of))


def average_daily_balance_month(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Mean, least and greatest carried-forward daily balance per wallet and month."""
    return history.average_daily_balance_month(daily_balance_history(spark, tables_dir, as_of))


def payout_totals_by_month(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Monthly count, wallets and exact total of the documented payouts."""
    return history.payout_totals_by_month(interest_payouts(spark, tables_dir, as_of))


def rule_comparison(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Coded against documented eligibility per wallet-day."""
    coded = interest.flagged_closes(_tx(spark, tables_dir), DEFAULT_POLICY)
    return ledger.rule_comparison(coded, idle_24h_eligibility(spark, tables_dir, as_of))


def interest_reconciliation(
    spark: SparkSession, tables_dir: str, period=LEDGER_PERIOD
) -> DataFrame:
    """Posted ledger rows against recomputed payouts for the ledger's period."""
    return ledger.interest_reconciliation(
        _ledger(spark, tables_dir), interest_payouts(spark, tables_dir, period[1]), period[0], period[1]
    )


def payout_ledger_upsert(
    spark: SparkSession, tables_dir: str, run_time=None, as_of=AS_OF, ledger_path: str | None = None
) -> DataFrame:
    """The ledger after merging this run's payouts, stored as a new version at ``ledger_path`` (default: scratch)."""
    run_time = run_time or dt.datetime.now().replace(microsecond=0)
    merged = ledger.upsert_payouts(_ledger(spark, tables_dir), interest_payouts(spark, tables_dir, as_of), run_time)
    return write_version(spark, merged, ledger_path or scratch_path(spark, "ledger"))


def payout_ledger_history(
    spark: SparkSession, tables_dir: str, run_date=RUN_DATE, as_of=AS_OF, postings_path: str | None = None
) -> DataFrame:
    """Every version of each payout id, this run's included, kept as postings at ``postings_path`` (default: scratch)."""
    path = postings_path or scratch_path(spark, "postings")
    write_part(_ledger(spark, tables_dir), path, 0)
    return ledger.ledger_history(post_payouts(spark, path, interest_payouts(spark, tables_dir, as_of), run_date))


def nightly_payout_runs(spark: SparkSession, tables_dir: str, first_run=FIRST_RUN, last_run=RUN_DATE, as_of=AS_OF) -> DataFrame:
    """What each night's payout run posts from the files landed by then, corrections included."""
    return landings.nightly_payout_runs(
        _tx(spark, tables_dir), _rates(spark, tables_dir), _listing(spark, tables_dir), first_run, last_run, as_of
    )


def late_file_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published wallet-days that each delivery file changes, before and after it."""
    return landings.late_file_impact(_tx(spark, tables_dir), _rates(spark, tables_dir), _listing(spark, tables_dir))


def wallet_statement_with_interest(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Delivered movements interleaved with the interest payouts credited to the wallet."""
    return ledger.wallet_statement(
        movements.unique_movements(_tx(spark, tables_dir)), interest_payouts(spark, tables_dir, as_of)
    )


def point_in_time_balance(spark: SparkSession, tables_dir: str, instant=BALANCE_INSTANT) -> DataFrame:
    """Each wallet's balance at an instant from its latest movement at or before it."""
    return history.point_in_time_balance(_tx(spark, tables_dir), instant)


def month_end_balances(spark: SparkSession, tables_dir: str, month_ends=None) -> DataFrame:
    """Balance of every wallet at each month end from its first movement on."""
    return history.month_end_balances(_tx(spark, tables_dir), month_ends or MONTH_ENDS)


def monthly_balance_rollforward(spark: SparkSession, tables_dir: str, month_ends=None) -> DataFrame:
    """Opening balance, money in and out, unexplained change and closing balance per wallet and month."""
    ends = month_ends or MONTH_ENDS
    before = min(ends).replace(day=1) - dt.timedelta(days=1)
    return history.monthly_balance_rollforward(_tx(spark, tables_dir), [before, *ends])


def dormant_wallets(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Wallets holding money with no movement in the 30 days before ``as_of``."""
    return history.dormant_wallets(_tx(spark, tables_dir), as_of, 30)


# --- transfers between wallets -----------------------------------------------------------------


def transfer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers that left one wallet and reached another, and those without a counterpart."""
    return transfers.match_transfers(spark, transfers.wallet_transfers(_tx(spark, tables_dir)))


def traced_funds(spark: SparkSession, tables_dir: str, start=FLOAT_WALLET) -> DataFrame:
    """Every wallet that money of the wallet ``start`` may have reached over matched transfers."""
    return transfers.trace_funds(spark, transfer_pairs(spark, tables_dir), start)


# --- movements and data quality ----------------------------------------------------------------


def dedupe_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated deliveries collapsed into one row per movement with its first file."""
    return movements.dedupe_transactions(_tx(spark, tables_dir))


def ordered_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview: the first 1000 movements by wallet, timestamp text and id."""
    return movements.ordered_statement(_tx(spark, tables_dir), 1000)


def transaction_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement ids used by more than one wallet."""
    return movements.transaction_id_collisions(_tx(spark, tables_dir))


def balance_chain_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements whose opening balance differs from the previous closing balance."""
    return movements.balance_chain_breaks(_tx(spark, tables_dir))


def amount_balance_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements whose amount disagrees with their balance change or direction."""
    return movements.amount_balance_mismatch(_tx(spark, tables_dir))


def transaction_quarantine(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Movements that fail validation, with the failed rules.

    Stores them, the valid movements and the counts per rule in folders
    ``quarantine``, ``bronze`` and ``quarantine_counts`` of ``output_dir`` (default: scratch).
    """
    out = output_dir or scratch_path(spark, "validation")
    tables = [f"{out}/{name}" for name in ("bronze", "quarantine", "quarantine_counts")]
    return quarantine_movements(spark, _tx(spark, tables_dir), *tables)


def currency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency values other than the wallet currency: missing, misspelt or foreign."""
    return movements.currency_check(_tx(spark, tables_dir), DEFAULT_POLICY.currency)


def late_arrivals_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery file, late, early and unreadable movement dates."""
    return movements.late_arrivals_by_file(_tx(spark, tables_dir))


def close_tie_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallet-days whose closing balance is ambiguous at the latest timestamp."""
    return movements.close_tie_report(_tx(spark, tables_dir))


def sample_audit_wallets(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """All movements of a reproducible 1% sample of wallets."""
    return movements.sample_audit_wallets(_tx(spark, tables_dir), fraction, seed)


def landing_inventory_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed transactions files against the files that delivered records."""
    return landing.inventory_reconciliation(_listing(spark, tables_dir), _tx(spark, tables_dir))


def scan_files_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files of each feed, picked by name; fails when a feed has no file."""
    files = landing.feed_files(_listing(spark, tables_dir))
    landing.require_files(files)
    return files


# --- reports -----------------------------------------------------------------------------------


def daily_flow_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily money flow by movement type."""
    return reports.daily_flow_summary(_tx(spark, tables_dir))


def flow_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money flow by date, movement type and currency with all subtotals."""
    return reports.flow_cube(_tx(spark, tables_dir))


def daily_flow_anomalies(spark: SparkSession, tables_dir: str, last_date=AS_OF) -> DataFrame:
    """Each day's money flow against the usual for its weekday."""
    return reports.daily_flow_anomalies(daily_flow_summary(spark, tables_dir), last_date)


def wallet_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per wallet."""
    return reports.wallet_activity_summary(_tx(spark, tables_dir))


def daily_balance_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening, lowest, highest and closing balance per wallet-day."""
    return reports.daily_balance_range(_tx(spark, tables_dir))


def high_velocity_wallet_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallet-days with at least 20 movements."""
    return reports.high_velocity_wallet_days(_tx(spark, tables_dir), 20)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retention of wallets by the month of their first movement."""
    return reports.cohort_retention(_tx(spark, tables_dir))


def large_movement_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements above ten times their wallet's median amount."""
    return reports.large_movement_alerts(_tx(spark, tables_dir), 10.0, 5)


def overdraft_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallets that closed any day below zero."""
    return reports.overdraft_report(closes.daily_closing_balances(_tx(spark, tables_dir), ["balance_after"]))


def interest_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals of the interest run."""
    return reports.interest_by_day(daily_interest(spark, tables_dir))


def interest_by_user_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly interest statement per wallet under the coded rule."""
    return reports.interest_by_user_month(daily_interest(spark, tables_dir))


def top_interest_earners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 wallets that earned the most interest."""
    return reports.top_interest_earners(daily_interest(spark, tables_dir), 100)


def threshold_sensitivity(spark: SparkSession, tables_dir: str, thresholds=None) -> DataFrame:
    """Eligible rows, bonus and wallets of the coded rule for several minimum balances."""
    return reports.threshold_sensitivity(daily_interest(spark, tables_dir), thresholds or THRESHOLDS, DEFAULT_POLICY)


def gap_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallet-days per gap length, with the eligible ones."""
    return reports.gap_distribution(interest.flagged_closes(_tx(spark, tables_dir), DEFAULT_POLICY))


def eligible_without_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible wallet-days without a usable rate."""
    return reports.eligible_without_rate(daily_interest(spark, tables_dir))


# --- approximate statistics --------------------------------------------------------------------


def approx_active_wallets_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active wallets per day."""
    return approx.approx_active_wallets_by_day(_tx(spark, tables_dir), 0.01)


def active_wallets_rollup(spark: SparkSession, tables_dir: str, sketches_path: str | None = None) -> DataFrame:
    """Estimated distinct active wallets per day, week and month, from daily sketches stored at ``sketches_path`` (default: scratch)."""
    path = sketches_path or scratch_path(spark, "wallet-sketches")
    overwrite_parquet(approx.daily_wallet_sketches(_tx(spark, tables_dir)), path)
    return approx.active_wallets_rollup(spark.read.parquet(path))


def balance_quantiles_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of daily closing balances per month."""
    return approx.balance_quantiles_by_month(
        closes.daily_closing_balances(_tx(spark, tables_dir), ["balance_after"]), 10_000
    )


def heavy_hitter_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallets with at least 1% of all movements."""
    return approx.heavy_hitter_wallets(_tx(spark, tables_dir), 0.01)
