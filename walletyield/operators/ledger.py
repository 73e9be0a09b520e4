"""The payout ledger: merging computed payouts and reconciling posted ones.

The ledger is the record of interest already credited.  It may hold exact
repeats (posted twice), corrections (the same id posted again later with
another amount) and legacy rows without ``created_at``.  For one id the
current row is the one with the latest ``created_at`` (NULL oldest), then the
greater amount.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POSTING = ["transaction_id", "user_id", "date", "transaction_type", "amount", "currency"]
PAYOUT = ["id_stem", "transaction_id"]


def upsert_payouts(ledger: DataFrame, payouts: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Merge this run's payouts into the ledger by ``transaction_id``.

    Ids only in the ledger keep their current row; ids in the payouts take
    the payout's fields.  ``created_at`` is kept when the amount is unchanged
    and set to ``run_time`` otherwise (new ids included), so merging the same
    payouts again changes nothing.  The result has each id once.

    Output: transaction_id, user_id, date, transaction_type, amount, currency, created_at.
    """
    posted = ledger.select(*POSTING, "created_at", F.lit(False).alias("is_new"))
    new = payouts.select(*POSTING, F.lit(None).alias("created_at"), F.lit(True).alias("is_new"))
    order = Window.partitionBy(*PAYOUT).orderBy("is_new", "created_at", "amount", "user_id", "date", "transaction_type", "currency")
    before = F.last(F.when(~F.col("is_new"), F.struct("amount", "created_at")), ignorenulls=True)
    rows = _by_wallet(posted.unionByName(new)).withColumns({
        "posted": before.over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "is_last": F.lead("is_new").over(order).isNull(),
    })
    run_ts = F.lit(run_time.isoformat(sep=" ")).cast("timestamp_ntz")
    unchanged = ~F.col("is_new") | (F.col("posted.amount") == F.col("amount"))
    created = F.when(unchanged, F.col("posted.created_at")).otherwise(run_ts)
    return rows.where(F.col("is_new") | F.col("is_last")).select(*POSTING, created.alias("created_at"))


def new_postings(postings: DataFrame, payouts: DataFrame, run_date: dt.date) -> DataFrame:
    """The rows that a run adds to a ledger of ``postings`` (with ``part_id``, see :func:`ledger_history`).

    These are the ``payouts`` whose id was never posted or was last posted with another amount, dated ``run_date``.
    """
    posted = postings.select(*POSTING, "created_at", "part_id")
    run = payouts.select(*POSTING, F.lit(None).cast("timestamp_ntz").alias("created_at"), F.lit(None).cast("int").alias("part_id"))
    last = F.max(F.when(F.col("part_id").isNotNull(), _posting_order())).over(Window.partitionBy(*PAYOUT))
    both = _by_wallet(posted.unionByName(run)).withColumn("last", last)
    changed = both.where(F.col("part_id").isNull() & ~F.col("amount").eqNullSafe(F.col("last.amount")))
    posted_at = F.lit(run_date.isoformat()).cast("date").cast("timestamp_ntz")
    return changed.select(*POSTING, posted_at.alias("created_at"))


def ledger_history(postings: DataFrame) -> DataFrame:
    """Every version of each payout id with the date of the run that posted it.

    ``postings`` has the ledger's columns and ``part_id``, which grows from run to run.  Exact copies count once.  An
    id's versions are in the order of ``part_id``, then ``created_at`` (NULL oldest), then amount and the other fields.

    Output: transaction_id, version (from 1), user_id, date, transaction_type, amount, currency, run_date (NULL where
    ``created_at`` is), amount_change against the version before, is_current (the last version).
    """
    row = ["part_id", "created_at", "amount", "user_id", "date", "transaction_type", "currency"]
    order = Window.partitionBy(*PAYOUT).orderBy(*row)
    sorted_rows = _by_wallet(postings.select("transaction_id", *row)).withColumn("earlier", F.lag(F.struct(*row)).over(order))
    return sorted_rows.where(~F.struct(*row).eqNullSafe(F.col("earlier"))).select(
        "transaction_id",
        F.row_number().over(order).alias("version"),
        *POSTING[1:],
        F.to_date("created_at").alias("run_date"),
        (F.col("amount") - F.lag("amount").over(order)).cast("decimal(19,2)").alias("amount_change"),
        F.lead("transaction_id").over(order).isNull().alias("is_current"),
    )


def _by_wallet(postings: DataFrame) -> DataFrame:
    """``postings`` dealt by ``id_stem``, a hash of the payout id without its day: one shuffle serves all that goes by id.

    The ids of a wallet's payouts differ in the day alone.  Side by side they take a fraction of the room.
    """
    stem = F.xxhash64(F.regexp_replace("transaction_id", r"_\d{8}$", ""))
    return postings.withColumn("id_stem", stem).repartition("id_stem")


def _posting_order() -> F.Column:
    return F.struct("part_id", "created_at", "amount", "user_id", "date", "transaction_type", "currency")


def interest_reconciliation(
    ledger: DataFrame, payouts: DataFrame, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """Posted ledger rows against recomputed payouts per (user_id, date) inside a period.

    ``status`` is the first that applies: 'missing' (expected, nothing
    posted), 'unexpected' (posted, nothing expected), 'duplicate' (two or more
    posted rows), 'amount_differs', 'match'.

    Output: user_id, date, ledger_rows, ledger_amount, expected_amount, status.
    """
    lo = F.lit(str(start)).cast("date")
    hi = F.lit(str(end)).cast("date")
    posted = (
        ledger.where(F.col("date").between(lo, hi))
        .groupBy("user_id", "date")
        .agg(F.count(F.lit(1)).alias("ledger_rows"), F.max(F.struct("created_at", "amount")).alias("r"))
        .select("user_id", "date", "ledger_rows", F.col("r.amount").alias("ledger_amount"))
    )
    expected = payouts.where(F.col("date").between(lo, hi)).select(
        "user_id", "date", F.col("amount").alias("expected_amount")
    )
    j = posted.join(expected, ["user_id", "date"], "full_outer")
    rows = F.coalesce(F.col("ledger_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(rows == 0, "missing")
        .when(F.col("expected_amount").isNull(), "unexpected")
        .when(rows >= 2, "duplicate")
        .when(F.col("ledger_amount") != F.col("expected_amount"), "amount_differs")
        .otherwise("match")
    )
    return j.select(
        "user_id", "date", rows.alias("ledger_rows"), "ledger_amount", "expected_amount", status.alias("status")
    )


def rule_comparison(coded: DataFrame, documented: DataFrame) -> DataFrame:
    """Coded against documented eligibility per (user_id, date) present in either.

    ``coded`` has one row per (user_id, date) with ``is_eligible`` (flagged
    daily closes); ``documented`` is the 24-hour idle eligibility history.

    Output: user_id, date, coded_eligible, idle_eligible, agree.
    """
    c = coded.where(F.col("user_id").isNotNull() & F.col("date").isNotNull()).select(
        "user_id", "date", F.col("is_eligible").alias("coded_eligible"), F.lit(True).alias("_c")
    )
    d = documented.select("user_id", "date", F.col("is_eligible").alias("idle_eligible"), F.lit(True).alias("_d"))
    j = c.join(d, ["user_id", "date"], "full_outer")
    agree = F.coalesce(F.col("coded_eligible") == F.col("idle_eligible"), F.lit(False))
    return j.select("user_id", "date", "coded_eligible", "idle_eligible", agree.alias("agree"))


def wallet_statement(movements: DataFrame, payouts: DataFrame, payout_type: str = "INTEREST_CREDIT") -> DataFrame:
    """A statement interleaving delivered movements with credited interest payouts.

    ``movements`` are deduplicated movements with ``event_time``; rows without
    a wallet or a readable time are left out.  A payout is entered at 00:00:00
    of the day after the day it pays for, with no balance.

    Output: user_id, entry_time, entry_type, entry_id, amount, balance_after.
    """
    m = movements.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "user_id",
        F.col("event_time").alias("entry_time"),
        F.col("transaction_type").alias("entry_type"),
        F.col("transaction_id").alias("entry_id"),
        "amount",
        "balance_after",
    )
    p = payouts.select(
        "user_id",
        F.date_add("date", 1).cast("timestamp_ntz").alias("entry_time"),
        F.lit(payout_type).alias("entry_type"),
        F.col("transaction_id").alias("entry_id"),
        "amount",
        F.lit(None).cast("decimal(18,2)").alias("balance_after"),
    )
    return m.unionByName(p)
