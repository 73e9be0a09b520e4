"""Reports over movements, daily closes and the daily interest result."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletyield.functions import month_start, movement_type
from walletyield.operators.closes import earliest_row, latest_row
from walletyield.operators.movements import unique_movements
from walletyield.policy import DEFAULT_POLICY, InterestPolicy


def daily_flow_summary(transactions: DataFrame) -> DataFrame:
    """Per date and normalized movement type: movements, distinct wallets, total amount.

    Output: date, type, movements, wallets, total_amount.
    """
    m = unique_movements(transactions).where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
    return m.groupBy("date", movement_type("transaction_type").alias("type")).agg(
        F.count(F.lit(1)).alias("movements"),
        F.countDistinct("user_id").alias("wallets"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
    )


def flow_cube(transactions: DataFrame) -> DataFrame:
    """Movements and amounts by date, movement type and currency, with every subtotal and the grand total.

    All grouping sets come from one pass over the movements.  ``level`` names the columns that a row is grouped by, such
    as ``date,currency``, and is empty for the grand total; a null in one of them is a group of its own.  Types and
    currencies are compared without blanks around them and regardless of case.

    Output: level, date, type, currency, movements, total_amount.
    """
    m = unique_movements(transactions).select(
        "date", movement_type("transaction_type").alias("type"), F.upper(F.trim("currency")).alias("currency"), "amount"
    )
    names = ("date", "type", "currency")
    held = [F.when(F.grouping(name) == 0, F.lit(name)) for name in names]
    return m.cube(*names).agg(
        F.concat_ws(",", *held).alias("level"), F.count(F.lit(1)).alias("movements"), F.sum("amount").cast("decimal(28,2)").alias("total_amount")
    ).select("level", *names, "movements", "total_amount")


def _median(values: Column) -> Column:
    """Median of an array of doubles: the mean of the middle two where their number is even."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def daily_flow_anomalies(
    flows: DataFrame, last_date: dt.date | str, weeks: int = 8, least_weeks: int = 4, most_spreads: float = 5.0
) -> DataFrame:
    """Each day's total flow against the same weekday of the ``weeks`` weeks before it.

    ``flows`` are rows of ``daily_flow_summary``.  Days from its first date through ``last_date`` all have a row; a day
    without movements has flow 0, so a missing delivery shows.  ``usual`` is the median of the earlier flows and
    ``spread`` the median of their distances from it: one odd day among them changes little.  A day is unusual when it
    is more than ``most_spreads`` times ``spread`` away.  With fewer than ``least_weeks`` earlier days nothing is judged.

    Output: date, flow, usual, spread, is_unusual.
    """
    last = F.lit(str(last_date)).cast("date")
    by_day = flows.where(F.col("date") <= last).groupBy("date").agg(F.sum("total_amount").alias("flow"))
    days = by_day.agg(F.min("date").alias("first")).select(F.explode(F.sequence("first", last)).alias("date"))
    daily = days.join(by_day, "date", "left").select("date", F.coalesce("flow", F.lit(0)).cast("decimal(28,2)").alias("flow"))
    earlier = Window.partitionBy(F.weekday("date")).orderBy("date").rowsBetween(-weeks, -1)  # one row per calendar day
    seen = daily.withColumn("earlier", F.collect_list(F.col("flow").cast("double")).over(earlier))
    judged = seen.withColumn("usual", F.when(F.size("earlier") >= least_weeks, _median(F.col("earlier"))))
    judged = judged.withColumn("spread", _median(F.transform("earlier", lambda x: F.abs(x - F.col("usual")))))
    judged = judged.withColumn("spread", F.when(F.col("usual").isNotNull(), F.col("spread")))
    unusual = F.abs(F.col("flow").cast("double") - F.col("usual")) > most_spreads * F.col("spread")
    return judged.select("date", "flow", "usual", "spread", unusual.alias("is_unusual"))


def wallet_activity_summary(transactions: DataFrame) -> DataFrame:
    """One profile row per wallet: movements, active days, first/last movement time, latest balance.

    Output: user_id, movements, active_days, first_movement_at, last_movement_at, last_balance.
    """
    m = unique_movements(transactions).where(F.col("user_id").isNotNull())
    g = m.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("movements"),
        F.countDistinct("date").alias("active_days"),
        F.min("event_time").alias("first_movement_at"),
        F.max("event_time").alias("last_movement_at"),
        latest_row().alias("r"),
    )
    return g.select(
        "user_id",
        "movements",
        "active_days",
        "first_movement_at",
        "last_movement_at",
        F.col("r.balance_after").alias("last_balance"),
    )


def _day_ranges(transactions: DataFrame) -> DataFrame:
    m = unique_movements(transactions).where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
    return m.groupBy("user_id", "date").agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        earliest_row().alias("o"),
        latest_row().alias("c"),
        F.least(F.min("balance_before"), F.min("balance_after")).alias("min_balance"),
        F.greatest(F.max("balance_before"), F.max("balance_after")).alias("max_balance"),
    )


def daily_balance_range(transactions: DataFrame) -> DataFrame:
    """Per wallet-day: opening, lowest, highest and closing balance.

    Output: user_id, date, open_balance, min_balance, max_balance, close_balance.
    """
    d = _day_ranges(transactions)
    return d.select(
        "user_id",
        "date",
        F.col("o.balance_before").alias("open_balance"),
        "min_balance",
        "max_balance",
        F.col("c.balance_after").alias("close_balance"),
    )


def high_velocity_wallet_days(transactions: DataFrame, min_movements: int = 20) -> DataFrame:
    """Wallet-days with at least ``min_movements`` movements, with amount and net balance change.

    Output: user_id, date, movements, total_amount, net_change.
    """
    d = _day_ranges(transactions).where(F.col("movements") >= min_movements)
    return d.select(
        "user_id",
        "date",
        "movements",
        "total_amount",
        (F.col("c.balance_after") - F.col("o.balance_before")).cast("decimal(19,2)").alias("net_change"),
    )


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Monthly activity of wallets grouped by the month of their first movement.

    Output: cohort_month, month_offset, wallets, cohort_size.
    """
    from walletyield.functions import event_date

    months = (
        transactions.where(F.col("user_id").isNotNull())
        .select("user_id", month_start(event_date("transaction_date")).alias("month"))
        .where(F.col("month").isNotNull())
        .distinct()
    )
    cohorts = months.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    j = months.join(cohorts, "user_id")
    offset = F.months_between("month", "cohort_month").cast("int")
    counts = j.groupBy("cohort_month", offset.alias("month_offset")).agg(F.count(F.lit(1)).alias("wallets"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "month_offset", "wallets", "cohort_size")


def exact_median(values: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of the decimal ``value`` per ``key`` without gathering a group in one task.

    Equal values are counted first.  A coarse scale, the value's sign, length and first three digits, then has at
    most some thousand steps per key, and running counts over them tell which steps hold the middle ranks.  Only the
    distinct values of those steps are ranked.  The median is the mean of the values at ranks ``(n + 1) // 2`` and
    ``n // 2 + 1``.

    Output: key, n, median.
    """
    digits = (F.abs("v") * 100).cast("decimal(38,0)").cast("string")
    step = F.signum("v").cast("int") * (F.length(digits) * 1000 + F.left(digits, F.lit(3)).cast("int"))
    counts = values.select(F.col(key).alias("k"), F.col(value).alias("v")).where(F.col("v").isNotNull())
    counts = counts.groupBy("k", "v").agg(F.count(F.lit(1)).alias("times")).withColumn("step", step)
    steps = counts.groupBy("k", "step").agg(F.sum("times").alias("times"))
    whole_key, up_to = Window.partitionBy("k"), Window.partitionBy("k").orderBy("step")
    steps = steps.select("k", "step", F.sum("times").over(whole_key).alias("n"), (F.sum("times").over(up_to) - F.col("times")).alias("below"), "times")
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    middle = steps.where((F.col("below") < high) & (F.col("below") + F.col("times") >= low)).drop("times")
    upper = F.col("below") + F.sum("times").over(Window.partitionBy("k", "step").orderBy("v"))
    ranked = counts.join(middle, ["k", "step"]).withColumn("upper", upper).withColumn("lower", F.col("upper") - F.col("times"))
    holds = [((F.col("lower") < rank) & (F.col("upper") >= rank)).cast("int") for rank in (low, high)]
    found = ranked.withColumn("share", holds[0] + holds[1]).where(F.col("share") > 0)
    return found.groupBy("k", "n").agg((F.sum(F.col("v") * F.col("share")) / 2).alias("median")).withColumnRenamed("k", key)


def large_movement_alerts(transactions: DataFrame, factor: float = 10.0, min_movements: int = 5) -> DataFrame:
    """Movements larger than ``factor`` times their wallet's median amount.

    The median is exact (mean of the two middle values for an even count);
    wallets with fewer than ``min_movements`` movements are skipped.  Medians
    are compared with each wallet's distinct amounts, and the movements join
    the amounts found by wallet and amount, so that those of a hot wallet
    spread over tasks.  Amounts are compared in decimals: one of exactly
    ``factor`` times the median is no alert.

    Output: user_id, transaction_id, transaction_date, amount, median_amount.
    """
    m = unique_movements(transactions).where(F.col("user_id").isNotNull() & F.col("amount").isNotNull())
    medians = exact_median(m, "user_id", "amount").where(F.col("n") >= min_movements)
    large = m.select("user_id", "amount").distinct().join(medians, "user_id").where(
        F.col("amount") > F.lit(Decimal(str(factor))) * F.col("median")
    )
    return m.join(large, ["user_id", "amount"]).select(
        "user_id", "transaction_id", "transaction_date", "amount", F.col("median").cast("double").alias("median_amount")
    )


def overdraft_report(closes: DataFrame) -> DataFrame:
    """Wallets that closed any day below zero: how many days, first and last, deepest close.

    Output: user_id, negative_days, first_negative_date, last_negative_date, min_close.
    """
    neg = closes.where(F.col("user_id").isNotNull() & F.col("date").isNotNull() & (F.col("balance_after") < 0))
    return neg.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("negative_days"),
        F.min("date").alias("first_negative_date"),
        F.max("date").alias("last_negative_date"),
        F.min("balance_after").alias("min_close"),
    )


# --- reports over the daily interest result -------------------------------------------------


def interest_by_day(daily: DataFrame) -> DataFrame:
    """Per date: active and eligible wallets, eligible days lacking a rate, total bonus and balance.

    Output: date, active_wallets, eligible_wallets, eligible_no_rate, total_bonus, total_balance.
    """
    d = daily.where(F.col("date").isNotNull())
    elig = F.col("is_eligible")
    return d.groupBy("date").agg(
        F.countDistinct("user_id").alias("active_wallets"),
        F.countDistinct(F.when(elig, F.col("user_id"))).alias("eligible_wallets"),
        F.count(F.when(elig & F.col("cdi_rate_daily").isNull(), 1)).alias("eligible_no_rate"),
        F.sum("amount_cdi_bonus").alias("total_bonus"),
        F.sum(F.when(elig, F.col("balance"))).alias("total_balance"),
    )


def interest_by_user_month(daily: DataFrame) -> DataFrame:
    """Monthly statement per wallet: active days, eligible days and interest earned.

    Output: user_id, month, active_days, eligible_days, total_bonus.
    """
    d = daily.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
    return d.groupBy("user_id", month_start("date").alias("month")).agg(
        F.countDistinct("date").alias("active_days"),
        F.countDistinct(F.when(F.col("is_eligible"), F.col("date"))).alias("eligible_days"),
        F.sum("amount_cdi_bonus").alias("total_bonus"),
    )


def top_interest_earners(daily: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` wallets with the most interest (ties by wallet id), ranked 1..n.

    Totals are a partial aggregate per wallet; the top ``n`` is a
    ``TakeOrderedAndProject`` and the ranking window runs over those ``n``
    rows only.

    Output: rank, user_id, total_bonus, eligible_days.
    """
    per_user = (
        daily.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum("amount_cdi_bonus").alias("total_bonus"),
            F.count(F.when(F.col("is_eligible"), 1)).alias("eligible_days"),
        )
        .where(F.col("total_bonus").isNotNull())
    )
    top = per_user.orderBy(F.col("total_bonus").desc(), F.col("user_id").asc()).limit(n)
    w = Window.orderBy(F.col("total_bonus").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "user_id", "total_bonus", "eligible_days")


def threshold_sensitivity(
    priced: DataFrame, thresholds: list[int], policy: InterestPolicy = DEFAULT_POLICY
) -> DataFrame:
    """What-if of the coded rule for several minimum balances, in one pass.

    ``priced`` holds the daily interest rows before eligibility is applied
    (balance, gap, daily rate).  Per wallet, one partial aggregate computes,
    for every threshold, the eligible rows and bonus, plus the wallet's
    largest balance on a gap day (it is eligible under a threshold exactly
    when that balance is above it).  A global sum and ``stack`` follow.

    Output: min_balance, eligible_rows, total_bonus, wallets.
    """
    gap_ok = F.col("days_without_movement") >= policy.min_gap_days
    aggs = [F.max(F.when(gap_ok, F.col("balance"))).alias("top_balance")]
    for i, t in enumerate(thresholds):
        ok = gap_ok & (F.col("balance") > F.lit(float(t)))
        aggs.append(F.count(F.when(ok, 1)).alias(f"n{i}"))
        aggs.append(F.sum(F.when(ok, F.col("balance") * F.col("cdi_rate_daily"))).alias(f"b{i}"))
    per_user = priced.groupBy("user_id").agg(*aggs)
    totals = []
    for i, t in enumerate(thresholds):
        totals.append(F.sum(f"n{i}").alias(f"n{i}"))
        totals.append(F.sum(f"b{i}").alias(f"b{i}"))
        totals.append(
            F.count(F.when(F.col("user_id").isNotNull() & (F.col("top_balance") > F.lit(float(t))), 1)).alias(f"w{i}")
        )
    tot = per_user.agg(*totals)
    parts = ", ".join(f"{int(t)}, n{i}, b{i}, w{i}" for i, t in enumerate(thresholds))
    stacked = tot.selectExpr(f"stack({len(thresholds)}, {parts}) as (min_balance, eligible_rows, total_bonus, wallets)")
    return stacked.select(
        F.col("min_balance").cast("int"),
        F.coalesce(F.col("eligible_rows"), F.lit(0)).cast("bigint").alias("eligible_rows"),
        "total_bonus",
        F.col("wallets").cast("bigint"),
    )


def gap_distribution(flagged: DataFrame) -> DataFrame:
    """Wallet-days per number of days without movement, and how many were eligible.

    ``flagged`` has one row per (user_id, date) (flagged daily closes), so
    repeated rate rows do not count twice.

    Output: days_without_movement, rows, eligible.
    """
    return flagged.groupBy("days_without_movement").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("is_eligible"), 1)).alias("eligible")
    )


def eligible_without_rate(daily: DataFrame) -> DataFrame:
    """Eligible wallet-days that earned nothing because the date had no usable rate.

    Output: user_id, date, balance.
    """
    d = daily.where(F.col("is_eligible") & F.col("cdi_rate_daily").isNull())
    return d.select("user_id", "date", "balance").dropDuplicates(["user_id", "date"])
