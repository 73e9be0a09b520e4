"""The documented-rule payout run: raw files to payouts posted in the ledger.

Steps: bronze is replaced from the landing folder; the daily balance
history is written as Parquet for audit; idle eligibility and payouts are
computed from the history read back; the payouts are staged (so the
returned rows and the ledger agree even if an executor is lost) and merged
into the ledger by ``transaction_id``.  Payout ids are built from wallet and
date and the merge keeps ``created_at`` when an amount is unchanged, so a
rerun with the same inputs returns the same payouts and leaves the ledger as
it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from walletyield.operators.history import daily_balance_history, idle_24h_eligibility, interest_payouts
from walletyield.operators.ledger import new_postings, upsert_payouts
from walletyield.plans.ingest import bronze_ingest, read_bronze
from walletyield.plans.publish import read_landed_rates
from walletyield.policy import DEFAULT_POLICY, InterestPolicy
from walletyield.sinks.parquet import overwrite_parquet, stage
from walletyield.sinks.parts import read_parts, read_version, write_part, write_version


def upsert_ledger(
    spark: SparkSession, ledger_path: str, payouts: DataFrame, run_time: dt.datetime
) -> DataFrame:
    """Merge ``payouts`` into the versioned ledger at ``ledger_path``; returns the merged ledger.

    The merge becomes the next version.  Earlier ones stay, so a stop while
    writing leaves the ledger as it was.
    """
    return write_version(spark, upsert_payouts(read_version(spark, ledger_path), payouts, run_time), ledger_path)


def post_payouts(spark: SparkSession, postings_path: str, payouts: DataFrame, run_date: dt.date) -> DataFrame:
    """Add what ``payouts`` change to the postings at ``postings_path``; returns the postings of all runs.

    Earlier postings are never rewritten.  A run stores its own as the part numbered by its date, so repeating it, also
    after a stop, replaces that part by the same rows.  Store the postings before the first run as part 0.
    """
    part = int(run_date.strftime("%Y%m%d"))
    write_part(new_postings(read_parts(spark, postings_path, part - 1), payouts, run_date), postings_path, part)
    return read_parts(spark, postings_path)


def documented_payout_run(
    spark: SparkSession,
    landing_dir: str,
    bronze_path: str,
    history_path: str,
    ledger_path: str,
    as_of: dt.date,
    run_time: dt.datetime | None = None,
    policy: InterestPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the documented rule end to end; returns this run's payouts."""
    bronze_ingest(spark, landing_dir, bronze_path)
    bronze = read_bronze(spark, bronze_path)
    rates = read_landed_rates(spark, landing_dir)
    overwrite_parquet(daily_balance_history(bronze, as_of), history_path)
    history = spark.read.parquet(history_path)
    payouts = stage(spark, interest_payouts(idle_24h_eligibility(history, policy), rates, policy), "payouts")
    upsert_ledger(spark, ledger_path, payouts, (run_time or dt.datetime.now()).replace(microsecond=0))
    return payouts
