"""Cheap approximate statistics: distinct counts, quantiles and heavy hitters.

All three are mergeable sketches or partial aggregates, so they are computed
map-side and only small summaries cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletyield.functions import event_date, month_start


def approx_active_wallets_by_day(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct wallets per date with a HyperLogLog++ sketch (relative std. dev. ``rsd``).

    Output: date, wallets_est.
    """
    t = transactions.where(F.col("user_id").isNotNull()).withColumn("date", event_date("transaction_date"))
    return t.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("wallets_est")
    )


def daily_wallet_sketches(transactions: DataFrame, log_nominal: int = 14) -> DataFrame:
    """A mergeable sketch of each date's active wallets, to be stored once the date's movements are in.

    A sketch has a bounded size (16 KB here, for an error of about 1%), however many wallets it counts.

    Output: date, wallets (binary sketch).
    """
    t = transactions.where(F.col("user_id").isNotNull()).withColumn("date", event_date("transaction_date"))
    return t.where(F.col("date").isNotNull()).groupBy("date").agg(F.hll_sketch_agg("user_id", log_nominal).alias("wallets"))


def active_wallets_rollup(sketches: DataFrame) -> DataFrame:
    """Estimated distinct wallets per day, week (from Monday) and month, from stored daily sketches alone.

    A wallet active on several days of a period counts once, so the days' counts can't simply be added.

    Output: period ('day', 'week' or 'month'), start, days (with movements), wallets_est.
    """
    starts = [F.struct(F.lit(unit).alias("period"), F.date_trunc(unit, "date").cast("date").alias("start")) for unit in ("day", "week", "month")]
    spread = sketches.select("date", "wallets", F.explode(F.array(*starts)).alias("p"))
    return spread.groupBy("p.period", "p.start").agg(
        F.countDistinct("date").alias("days"), F.hll_sketch_estimate(F.hll_union_agg("wallets")).alias("wallets_est")
    )


def balance_quantiles_by_month(closes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily closing balances per month.

    ``percentile_approx`` returns input values whose rank is within
    ``1/accuracy`` of the target rank; the count is exact.

    Output: month, n, p50, p90, p99.
    """
    c = closes.where(
        F.col("user_id").isNotNull() & F.col("date").isNotNull() & F.col("balance_after").isNotNull()
    ).select(month_start("date").alias("month"), F.col("balance_after").cast("double").alias("v"))
    q = c.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select("month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_hitter_wallets(transactions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Wallets holding at least ``min_share`` of all rows with a wallet.

    Per-wallet counts are a partial aggregate (a hot wallet collapses to one
    row per task before the shuffle).  The number of all rows is a scalar
    subquery.

    Output: user_id, share_est.
    """
    owned = transactions.where(F.col("user_id").isNotNull())
    per = owned.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / owned.agg(F.count(F.lit(1))).scalar()
    return per.select("user_id", share.alias("share_est")).where(F.col("share_est") >= min_share)
