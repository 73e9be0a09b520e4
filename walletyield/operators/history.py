"""Daily balance history and the documented (24 idle hours) interest rule.

The history has one row per wallet and calendar day, from the wallet's first
active day through a cut-off date, carrying the last closing balance and its
movement time forward over days without movement.  It is built without any
per-movement window: daily closes (a partial aggregate on (user_id, date))
are paired with the wallet's next close date by a window that sees at most
one row per day, and each close is expanded with ``sequence`` over the days
it stays current.  A hot wallet therefore costs one row per day, whatever
its number of movements.

On the history:

* ``idle_24h_eligibility`` flags days whose balance stayed above the minimum
  and untouched for ``idle_hours`` by the end of the day;
* ``interest_payouts`` prices eligible days at the day's rate in decimals and
  gives each payout an id built from wallet and date, so reruns reproduce it;
* ``compounded_balance`` lets each credited payout earn interest on the
  following days until the wallet's next movement resets the balance.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletyield.operators.closes import daily_closing_balances, earliest_row, latest_row, with_event_fields
from walletyield.operators.movements import unique_movements
from walletyield.operators.rates import last_known_rates, rate_array, rate_calendar
from walletyield.policy import DEFAULT_POLICY, InterestPolicy


def _date_lit(d: dt.date | str) -> F.Column:
    return F.lit(d if isinstance(d, str) else d.isoformat()).cast("date")


def close_spans(transactions: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Each wallet's daily closes through ``as_of`` with the days on which they are the latest.

    Rows with NULL ``user_id`` or NULL date are left out.

    Output: user_id, close_date, until, balance, last_movement_at.
    """
    cut = _date_lit(as_of)
    closes = daily_closing_balances(
        transactions.where(F.col("user_id").isNotNull()), ["balance_after", "event_time"]
    ).where(F.col("date").isNotNull() & (F.col("date") <= cut))
    w = Window.partitionBy("user_id").orderBy("date")
    return closes.select(
        "user_id",
        F.col("date").alias("close_date"),
        F.coalesce(F.date_sub(F.lead("date").over(w), 1), cut).alias("until"),
        F.col("balance_after").alias("balance"),
        F.col("event_time").alias("last_movement_at"),
    )


def daily_balance_history(transactions: DataFrame, as_of: dt.date | str, keep_close_date: bool = False) -> DataFrame:
    """One row per wallet per calendar day from its first close through ``as_of``.

    ``balance`` is the latest close's ``balance_after`` and
    ``last_movement_at`` that close's event time (NULL when unreadable).

    Output: user_id, date, balance, last_movement_at (plus close_date when
    ``keep_close_date``).
    """
    days = F.explode(F.sequence("close_date", "until")).alias("date")
    more = ["close_date"] if keep_close_date else []
    return close_spans(transactions, as_of).select("user_id", days, "balance", "last_movement_at", *more)


def idle_hours(last_movement_at: str = "last_movement_at", day: str = "date") -> F.Column:
    """Hours from the last movement to the end of the day (the next day's 00:00:00), as double."""
    day_end = F.date_add(F.col(day), 1).cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", F.col(last_movement_at), day_end).cast("double") / F.lit(3600.0)


def idle_24h_eligibility(history: DataFrame, policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add ``idle_hours`` and ``is_eligible`` (balance above the minimum and idle long enough).

    A day whose last movement is at 00:00:00 of that day is idle for 24 hours;
    one at 00:00:01 is not.  NULL balance or unreadable movement time gives
    false.

    Output: the history columns plus idle_hours, is_eligible.
    """
    with_hours = history.withColumn("idle_hours", idle_hours())
    flag = (F.col("balance") > F.lit(policy.min_balance)) & (F.col("idle_hours") >= F.lit(float(policy.idle_hours)))
    return with_hours.withColumn("is_eligible", F.coalesce(flag, F.lit(False)))


def payout_id(policy: InterestPolicy = DEFAULT_POLICY) -> F.Column:
    """Deterministic payout id ``<prefix><user_id>_<yyyyMMdd>``."""
    return F.concat(F.lit(policy.payout_prefix), F.col("user_id"), F.lit("_"), F.date_format("date", "yyyyMMdd"))


def interest_payouts(
    eligibility: DataFrame, rates: DataFrame, policy: InterestPolicy = DEFAULT_POLICY, keep: Sequence[str] = ()
) -> DataFrame:
    """One interest transaction per eligible wallet-day that has a usable rate.

    The amount is ``balance * daily rate`` (rate rounded to 12 places) rounded
    half-even to cents.  Payouts do not compound and are not movements.  The
    rate calendar has at most one row per date, so it is broadcast.

    Output: transaction_id, user_id, date, transaction_type, amount, currency, and the columns to ``keep``.
    """
    return _priced_days(eligibility, rate_calendar(rates, policy), policy, keep)


def _priced_days(eligibility: DataFrame, calendar: DataFrame, policy: InterestPolicy, keep: Sequence[str]) -> DataFrame:
    """A payout for each eligible day in ``calendar`` (date, daily_rate_dec)."""
    eligible = eligibility.where(F.col("is_eligible")).join(calendar, "date", "inner")
    money = f"decimal(18,{policy.money_scale})"
    return eligible.select(
        payout_id(policy).alias("transaction_id"),
        "user_id",
        "date",
        F.lit(policy.payout_type).alias("transaction_type"),
        F.bround(F.col("balance") * F.col("daily_rate_dec"), policy.money_scale).cast(money).alias("amount"),
        F.lit(policy.currency).alias("currency"),
        *keep,
    )


def interest_with_last_known_rate(
    eligibility: DataFrame, rates: DataFrame, as_of: dt.date | str, policy: InterestPolicy = DEFAULT_POLICY
) -> DataFrame:
    """The payouts still owed: eligible days through ``as_of`` without a rate of their own, at the last rate before them.

    Days before the first rate give no row, and a later rate is never used.  Ids are those of ``interest_payouts``, so a
    payout at the day's own rate, should it still come, replaces this one in the ledger.

    Output: transaction_id, user_id, date, rate_date, transaction_type, amount, currency.
    """
    owed = _priced_days(eligibility, last_known_rates(rates, as_of, policy), policy, ["rate_date"])
    return owed.select("transaction_id", "user_id", "date", "rate_date", "transaction_type", "amount", "currency")


def interest_cost_forecast(
    eligibility: DataFrame, rates: DataFrame, as_of: dt.date, weeks: int = 4, policy: InterestPolicy = DEFAULT_POLICY
) -> DataFrame:
    """What payouts will cost on each day of the month after ``as_of``, so that money can be set aside for them.

    A day is expected to have the average eligible balance of its weekday over the last ``weeks`` weeks, at the last known
    rate; the smallest and largest balance of these days give the range.  Without any rate the amounts are null.

    Output: date, eligible_balance, expected_amount, least_amount, greatest_amount.
    """
    end = _date_lit(as_of)
    recent = eligibility.where((F.col("date") > F.date_sub(end, 7 * weeks)) & (F.col("date") <= end))
    paid = F.coalesce(F.sum(F.when(F.col("is_eligible"), F.col("balance"))), F.lit(0)).cast("decimal(28,2)")
    usual = recent.groupBy("date").agg(paid.alias("balance")).groupBy(F.weekday("date").alias("weekday")).agg(
        F.avg("balance").alias("expected"), F.min("balance").alias("least"), F.max("balance").alias("greatest")
    )
    rate = rate_calendar(rates, policy).where(F.col("date") <= end).agg(F.max_by("daily_rate_dec", "date")).scalar().cast("double")
    coming = F.sequence(F.date_add(end, 1), F.date_sub(F.add_months(F.date_add(end, 1), 1), 1))
    days = eligibility.sparkSession.range(1).select(F.explode(coming).alias("date")).withColumn("weekday", F.weekday("date"))
    amounts = [F.round(F.col(c) * rate, 2).cast("decimal(28,2)").alias(f"{c}_amount") for c in ("expected", "least", "greatest")]
    return days.join(usual, "weekday").select("date", F.col("expected").cast("decimal(28,2)").alias("eligible_balance"), *amounts)


def compounded_balance(
    transactions: DataFrame,
    rates: DataFrame,
    as_of: dt.date | str,
    policy: InterestPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Idle interest where each credited payout earns interest on the following days.

    Between two closes a wallet's balance only changes by payouts, and each
    day's payout is rounded to cents, so the balance is a per-day recurrence.
    It runs over the days of one close, from its date until the next close,
    with Spark's ``aggregate`` higher-order function.  The rates, one per
    calendar day, are a single small array that every task looks days up in.

    Output: user_id, date, balance, payout, balance_end.
    """
    money = f"decimal(18,{policy.money_scale})"
    idle_at = F.col("last_movement_at") + F.expr(f"INTERVAL {int(policy.idle_hours)} HOURS")
    first_idle_day = F.to_date(idle_at - F.expr("INTERVAL 1 SECOND"))  # a day counts when it is idle by its end
    spans = close_spans(transactions, as_of).withColumn("idle_from", first_idle_day)
    out_type = f"array<struct<date:date,balance:{money},payout:{money},balance_end:{money}>>"
    init = F.struct(F.col("balance").cast(money).alias("b"), F.array().cast(out_type).alias("rows"))

    def step(acc, d):
        b, rate = acc["b"], F.get(F.col("rates.daily"), F.datediff(d, F.col("rates.first")))
        eligible = (b > F.lit(policy.min_balance)) & (d >= F.col("idle_from"))
        pay = F.when(eligible, F.bround(b * rate, policy.money_scale)).cast(money)
        end = (b + F.coalesce(pay, F.lit(0).cast(money))).cast(money)
        row = F.struct(d.alias("date"), b.alias("balance"), pay.alias("payout"), end.alias("balance_end"))
        return F.struct(end.alias("b"), F.array_append(acc["rows"], row).alias("rows"))

    priced = spans.withColumn("rates", rate_array(rates, policy).scalar())
    run = priced.select("user_id", F.aggregate(F.sequence("close_date", "until"), init, step)["rows"].alias("rows"))
    # The outer form adds no filter for empty arrays, which would run the recurrence again; there are none.
    return run.select("user_id", F.inline_outer("rows")).select("user_id", "date", "balance", "payout", "balance_end")


def idle_streaks(eligibility: DataFrame) -> DataFrame:
    """Maximal runs of consecutive eligible days per wallet (gaps-and-islands).

    The eligible days after one movement follow one another, so they are first
    reduced to one row, where they are.  A row's first day minus the number of
    eligible days before it then gives one constant per run.  The window sorts
    a row per movement that was left idle, not one per day.

    Output: user_id, start_date, end_date, days, min_balance.
    """
    idle = eligibility.where(F.col("is_eligible")).groupBy("user_id", "last_movement_at").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.min("balance").alias("min_balance"),
    )
    earlier = Window.partitionBy("user_id").orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.datediff("end_date", "start_date") + 1).over(earlier), F.lit(0)).cast("int")
    return idle.withColumn("run", F.date_sub("start_date", before)).groupBy("user_id", "run").agg(
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.min("min_balance").alias("min_balance"),
    ).select(
        "user_id",
        "start_date",
        "end_date",
        (F.datediff("end_date", "start_date") + 1).alias("days"),
        "min_balance",
    )


def average_daily_balance_month(history: DataFrame) -> DataFrame:
    """Per wallet and month of the history: days, mean, least and greatest daily balance.

    Output: user_id, month, days, avg_balance, min_balance, max_balance.
    """
    return history.groupBy("user_id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.col("balance").cast("double")).alias("avg_balance"),
        F.min("balance").alias("min_balance"),
        F.max("balance").alias("max_balance"),
    )


def payout_totals_by_month(payouts: DataFrame) -> DataFrame:
    """Monthly totals of payouts: count, distinct wallets, exact sum and largest amount.

    Output: month, payouts, wallets, total_amount, max_amount.
    """
    return payouts.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("payouts"),
        F.countDistinct("user_id").alias("wallets"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.max("amount").alias("max_amount"),
    )


def point_in_time_balance(transactions: DataFrame, instant: dt.datetime | str) -> DataFrame:
    """Each wallet's balance at ``instant``: ``balance_after`` of its latest movement at or before it.

    Ties on event time go to the greatest ``transaction_id``, then the greatest
    ``balance_after``.  The pick is a partial aggregate per wallet, so a hot
    wallet is reduced on the map side before the shuffle.

    Output: user_id, balance, last_movement_at.
    """
    t = F.lit(instant if isinstance(instant, str) else instant.isoformat(sep=" ")).cast("timestamp_ntz")
    rows = with_event_fields(transactions).where(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull() & (F.col("event_time") <= t)
    )
    last = rows.groupBy("user_id").agg(latest_row().alias("r"))
    return last.select("user_id", F.col("r.balance_after").alias("balance"), F.col("r.event_time").alias("last_movement_at"))


def month_end_balances(transactions: DataFrame, month_ends: list[dt.date]) -> DataFrame:
    """Balance of every wallet at 23:59:59 of each given month end from its first movement on.

    Movements are bucketed by the month end that first includes them; the
    latest movement per (wallet, bucket) is the bucket's close (a partial
    aggregate), and each close is carried to the month ends up to the next
    bucket by filtering the literal month-end array.  No join is needed.

    Output: user_id, month_end, balance, last_movement_at.
    """
    ends = sorted(month_ends)
    last_end = F.lit(ends[-1].isoformat()).cast("date")
    rows = with_event_fields(transactions).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    rows = rows.withColumn("bucket", F.last_day(F.to_date("event_time"))).where(F.col("bucket") <= last_end)
    buckets = rows.groupBy("user_id", "bucket").agg(latest_row().alias("r"))
    w = Window.partitionBy("user_id").orderBy("bucket")
    flat = buckets.select(
        "user_id",
        "bucket",
        F.lead("bucket").over(w).alias("next_bucket"),
        F.col("r.balance_after").alias("balance"),
        F.col("r.event_time").alias("last_movement_at"),
    )
    ends_arr = F.array(*[F.lit(e.isoformat()).cast("date") for e in ends])
    applies = F.filter(
        ends_arr, lambda m: (m >= F.col("bucket")) & (F.col("next_bucket").isNull() | (m < F.col("next_bucket")))
    )
    with_ends = flat.withColumn("month_ends", applies)
    return with_ends.select("user_id", F.explode("month_ends").alias("month_end"), "balance", "last_movement_at")


def monthly_balance_rollforward(transactions: DataFrame, month_ends: list[dt.date]) -> DataFrame:
    """Per wallet and month: opening balance, money in and out, what no movement explains, and closing balance.

    Balances are those of :func:`month_end_balances`; a wallet's first month opens with the ``balance_before`` of
    its first movement.  Money in and out are the rises and falls of deduplicated movements.  The first of
    ``month_ends`` only serves to open the second month and gives no rows.

    Output: user_id, month, opening_balance, money_in, money_out, unexplained, closing_balance.
    """
    before, total = min(month_ends).isoformat(), "decimal(28,2)"
    moves = unique_movements(transactions).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    rise = (F.col("balance_after") - F.col("balance_before")).cast(total)
    flows = moves.groupBy("user_id", F.last_day(F.to_date("event_time")).alias("month_end")).agg(
        F.sum(F.when(rise > 0, rise)).alias("money_in"),
        F.sum(F.when(rise < 0, -rise)).alias("money_out"),
        earliest_row()["balance_before"].alias("first_balance"),
    )
    by_month = Window.partitionBy("user_id").orderBy("month_end")
    months = month_end_balances(transactions, month_ends).select(
        "user_id", "month_end", F.col("balance").alias("closing_balance"), F.lag("balance").over(by_month).alias("earlier"),
        (F.row_number().over(by_month) == 1).alias("is_first"),
    )
    rows = months.where(F.col("month_end") > F.lit(before).cast("date")).join(flows, ["user_id", "month_end"], "left")
    opening = F.when(F.col("is_first"), F.col("first_balance")).otherwise(F.col("earlier"))
    money_in, money_out = (F.coalesce(c, F.lit(0)).cast(total) for c in ("money_in", "money_out"))
    rows = rows.withColumns({"opening_balance": opening, "money_in": money_in, "money_out": money_out})
    unexplained = F.col("closing_balance") - F.col("opening_balance") - F.col("money_in") + F.col("money_out")
    return rows.select(
        "user_id", F.trunc("month_end", "month").alias("month"), "opening_balance", "money_in", "money_out",
        unexplained.cast(total).alias("unexplained"), "closing_balance",
    )


def dormant_wallets(transactions: DataFrame, as_of: dt.date | str, idle_days: int = 30) -> DataFrame:
    """Wallets holding money whose last active day is at least ``idle_days`` before ``as_of``.

    Output: user_id, last_date, last_balance, idle_days.
    """
    cut = _date_lit(as_of)
    closes = daily_closing_balances(transactions.where(F.col("user_id").isNotNull()), ["balance_after"]).where(
        F.col("date").isNotNull() & (F.col("date") <= cut)
    )
    last = closes.groupBy("user_id").agg(F.max(F.struct("date", "balance_after")).alias("c"))
    out = last.select(
        "user_id",
        F.col("c.date").alias("last_date"),
        F.col("c.balance_after").alias("last_balance"),
        F.datediff(cut, F.col("c.date")).alias("idle_days"),
    )
    return out.where((F.col("idle_days") >= idle_days) & (F.col("last_balance") > 0))


def month_ends_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last calendar day of every month from ``first``'s month to ``last``'s month."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out
