"""What each landing changes: replaying deliveries without recomputing the past.

Results over "all records landed so far" change only where a landing brings a
new day or another close.  So movements are first reduced to *versions*: the
close of a wallet-day after each landing that altered it, usually one.  A
wallet's versions then tell, for every landing, which days it changed.  The
work grows with the records and with late landings, not with records times
landings.

Versions are gathered per wallet and replayed in Python, one pass over each
wallet.  Their number is bounded by the wallet's days and late landings, not by
its movements.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, insort
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletyield.operators.closes import latest_row, with_event_fields
from walletyield.operators.history import idle_24h_eligibility, interest_payouts
from walletyield.operators.rates import prepare_rates
from walletyield.policy import DEFAULT_POLICY, InterestPolicy
from walletyield.sources.landing import TRANSACTIONS_FEED, is_feed_file

# Arrow forms of what last_days and changed_days return, and their Spark types.
_MONEY = pa.decimal128(18, 2)
_SPANS = pa.list_(pa.struct({
    "date": pa.date32(), "landing": pa.date32(), "balance_after": _MONEY, "event_time": pa.timestamp("us"), "until": pa.date32(),
}))
_SPANS_TYPE = "array<struct<date: date, landing: date, balance_after: decimal(18,2), event_time: timestamp_ntz, until: date>>"
_CHANGES = pa.list_(pa.struct({
    "landing": pa.struct({"landed_at": pa.timestamp("us"), "source_file": pa.string()}), "date": pa.date32(),
    "old_balance": _MONEY, "old_gap": pa.int32(), "new_balance": _MONEY, "new_gap": pa.int32(),
}))
_CHANGES_TYPE = (
    "array<struct<landing: struct<landed_at: timestamp_ntz, source_file: string>, date: date,"
    " old_balance: decimal(18,2), old_gap: int, new_balance: decimal(18,2), new_gap: int>>"
)


def landed_movements(transactions: DataFrame, listing: DataFrame, folder: str = "raw_files") -> DataFrame:
    """Movements of the selected transactions files with ``landed_at``, ``date`` and ``event_time``."""
    files = listing.where(is_feed_file(TRANSACTIONS_FEED, folder)).select(
        F.col("file_name").alias("source_file"), "landed_at"
    )
    return with_event_fields(transactions.join(files, "source_file"))


def close_versions(movements: DataFrame, landing: Column, kept: list[str]) -> DataFrame:
    """The close of each (user_id, date) after every ``landing`` that changed a ``kept`` column of it.

    Output: user_id, date, landing and the ``kept`` columns.
    """
    landed = movements.groupBy("user_id", "date", landing.alias("landing")).agg(latest_row().alias("close"))
    order = Window.partitionBy("user_id", "date").orderBy("landing")
    so_far = landed.withColumn("close", F.max("close").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    value = F.struct(*[F.col(f"close.{c}").alias(c) for c in kept])
    versions = so_far.select("user_id", "date", "landing", value.alias("value"), F.lag(value).over(order).alias("before"))
    return versions.where(~F.col("value").eqNullSafe(F.col("before"))).select("user_id", "date", "landing", "value.*")


def last_days(versions: list[dict], end: dt.date) -> list[dict]:
    """``versions`` (date, landing, ...) of a wallet with ``until``, the last day that each decides, through ``end``.

    A version of a later day ends it, and so does a later one of the same day.  One landed by then takes over from its
    own day on.  One that lands later takes over the days whose first run (the night after the day) is not before its
    landing.
    """
    out, taken, landed = [], None, []  # landed: days to come, the nearest last, without those that a nearer and earlier one hides
    for v in sorted(versions, key=lambda v: (v["date"], v["landing"]), reverse=True):
        while landed and landed[-1]["landing"] > v["landing"]:
            landed.pop()
        ends = [d for d in (taken, landed[-1]["date"] if landed else None) if d]
        out.append(v | {"until": min(ends) - dt.timedelta(1) if ends else end})
        landed.append(v)
        own = max(v["date"], v["landing"] - dt.timedelta(1))
        taken = min(taken, own) if taken else own
    return out


def changed_days(versions: list[dict]) -> list[dict]:
    """What each landing changes of a wallet's known days, from its ``versions`` (date, landing, balance_after).

    A landing changes the days that it has another close for and the known day that follows one it adds.  Each comes
    with its balance and the days since the previous active day, before (old_) and after (new_) the landing.
    """
    balances, days, out = {}, [], []

    def state(day: dt.date | None, age: str) -> dict:
        place = bisect_left(days, day) if day else 0
        return {f"{age}_balance": balances[day], f"{age}_gap": (day - days[place - 1]).days if place else 0}

    def order(v: dict) -> tuple:
        return v["landing"]["landed_at"], v["landing"]["source_file"]

    for _, landed in groupby(sorted(versions, key=order), order):
        landed = list(landed)
        added = [v["date"] for v in landed if v["date"] not in balances and v["date"]]
        followers = {days[k] for k in (bisect_left(days, d) for d in added) if k < len(days)}
        known = followers | {v["date"] for v in landed if v["date"] in balances}
        before = {d: state(d, "old") for d in known}
        balances.update({v["date"]: v["balance_after"] for v in landed})
        for d in added:
            insort(days, d)
        out += [{"landing": landed[0]["landing"], "date": d} | before[d] | state(d, "new") for d in known]
    return out


def nightly_payout_runs(
    transactions: DataFrame,
    rates: DataFrame,
    listing: DataFrame,
    first_run: dt.date,
    last_run: dt.date,
    as_of: dt.date,
    policy: InterestPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """The payouts that each night's run posts, from the files landed before 02:00 of its date.

    A run computes the documented payouts of the days before it, through ``as_of``, and posts those whose id was
    never posted or was last posted with another amount; ids that it no longer computes stay as posted.

    A version of a close is what a wallet's history shows from the close's day on, until the next active day
    known to the run.  Each version is expanded only over the days for which some run does see it as the latest,
    so the days expanded are about those of one history.

    Output: run_date, transaction_id, user_id, date, amount, previous_amount (null on the first posting).
    """
    first, last, end = (F.lit(d.isoformat()).cast("date") for d in (first_run, last_run, as_of))
    run = F.greatest(F.to_date(F.col("landed_at") + F.expr("INTERVAL 22 HOURS")), first)
    moves = landed_movements(transactions, listing).where(F.col("user_id").isNotNull() & (F.col("date") <= end))
    versions = close_versions(moves, run, ["balance_after", "event_time"]).where(F.col("landing") <= last)
    wallets = versions.groupBy("user_id").agg(
        F.collect_list(F.struct("date", "landing", "balance_after", "event_time")).alias("versions")
    )

    @F.arrow_udf(_SPANS_TYPE)
    def decided(wallets: pa.Array) -> pa.Array:
        return pa.array([last_days(versions, as_of) for versions in wallets.to_pylist()], _SPANS)

    spans = wallets.select("user_id", F.inline(decided("versions"))).where(F.col("until") >= F.col("date"))
    days = spans.select(
        "user_id", F.explode(F.sequence("date", "until")).alias("date"), "landing",
        F.col("balance_after").alias("balance"), F.col("event_time").alias("last_movement_at"),
    ).withColumn("run_date", F.greatest("landing", F.date_add("date", 1))).where(F.col("run_date") <= last)
    computed = interest_payouts(idle_24h_eligibility(days, policy), rates, policy, ["run_date"])
    posted = computed.withColumn("previous_amount", F.lag("amount").over(Window.partitionBy("user_id", "date").orderBy("run_date")))
    return posted.where(F.col("previous_amount").isNull() | (F.col("amount") != F.col("previous_amount"))).select(
        "run_date", "transaction_id", "user_id", "date", "amount", "previous_amount"
    )


def late_file_impact(
    transactions: DataFrame, rates: DataFrame, listing: DataFrame, policy: InterestPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Published wallet-days that each delivery file changes, with their values before and after it.

    Files land one by one, by ``landed_at`` and name, and the published table is the coded daily interest over what
    has landed.  A file changes a published day by another close, or by a new active day right before it, which
    shortens its gap.  Days that a file adds are not listed.

    Output: source_file, landed_at, user_id, date, cdi_rate_annual, then balance, days_without_movement and
    amount_cdi_bonus as old_ and new_ columns.
    """
    versions = close_versions(
        landed_movements(transactions, listing), F.struct("landed_at", "source_file"), ["balance_after"]
    )
    one = F.struct("date", "landing", "balance_after")
    wallets = versions.groupBy("user_id").agg(F.collect_list(one).alias("versions"))

    @F.arrow_udf(_CHANGES_TYPE)
    def changes(wallets: pa.Array) -> pa.Array:
        return pa.array([changed_days(versions) for versions in wallets.to_pylist()], _CHANGES)

    states = wallets.select("user_id", F.inline(changes("versions"))).select(
        "user_id", "date", "landing.source_file", "landing.landed_at",
        F.col("old_balance").alias("old_decimal"), F.col("new_balance").alias("new_decimal"),
        F.col("old_gap").alias("old_days_without_movement"), F.col("new_gap").alias("new_days_without_movement"),
    )
    daily = prepare_rates(rates, policy).where(F.col("date").isNotNull()).select("date", "cdi_rate_annual", "cdi_rate_daily")
    priced = states.join(daily, "date", "left")
    for age in ("old", "new"):
        money = F.col(f"{age}_decimal")
        eligible = (money > F.lit(policy.min_balance)) & (F.col(f"{age}_days_without_movement") >= F.lit(policy.min_gap_days))
        priced = priced.withColumns({
            f"{age}_balance": money.cast("double"),
            f"{age}_amount_cdi_bonus": F.when(eligible, money.cast("double") * F.col("cdi_rate_daily")),
        })
    values = ("balance", "days_without_movement", "amount_cdi_bonus")
    same = F.struct(*[F.col(f"old_{c}").alias(c) for c in values]).eqNullSafe(F.struct(*[F.col(f"new_{c}").alias(c) for c in values]))
    return priced.where(~same).select(
        "source_file", "landed_at", "user_id", "date", "cdi_rate_annual", *[f"{age}_{c}" for c in values for age in ("old", "new")]
    )
