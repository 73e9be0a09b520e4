"""Transfers between wallets: which debit reached which wallet, and where money went from there.

The feed doesn't say where a transfer goes.  A debit and a credit of the same
amount belong together when the credit follows within minutes, and of all
such pairs the closest in time are taken first.

Pairs are never listed: a hot amount would have a huge number of them.  Each
transfer only looks up its closest partner, in windows of one amount and two
time slots.  Two transfers that choose each other are the closest pair of all
that hold either, so they are matched; the others choose anew among the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletyield.functions import movement_type
from walletyield.operators.movements import unique_movements
from walletyield.sinks.parquet import stage

#: Seconds between a debit and its credit, at most.
LONGEST_TRANSFER = 600


def wallet_transfers(transactions: DataFrame) -> DataFrame:
    """Distinct transfers that change a wallet's balance: user_id, transaction_id, time, amount, is_credit."""
    moves = unique_movements(transactions).where(movement_type("transaction_type") == "transfer")
    change = F.col("balance_after") - F.col("balance_before")
    usable = F.col("user_id").isNotNull() & F.col("event_time").isNotNull() & F.col("amount").isNotNull() & (change != 0)
    return moves.where(usable).select("user_id", "transaction_id", F.col("event_time").alias("time"), "amount", (change > 0).alias("is_credit"))


def _choices(open_transfers: DataFrame, for_credits: bool, longest: int) -> DataFrame:
    """(id, partner): the closest transfer of the other side and another wallet within ``longest`` seconds.

    Rows are walked towards the seekers, partners first where times are equal and the least ids last, so that the last
    partner seen is the closest.  If that is the seeker's own wallet, the last one of a different wallet counts.
    """
    forward = 1 if for_credits else -1
    is_partner = F.col("is_credit") != for_credits
    slot = F.floor(F.col("at") / longest)
    slots = F.when(is_partner, F.array(slot, slot + forward)).otherwise(F.array(slot))
    rows = open_transfers.withColumn("slot", F.explode(slots))
    walk = Window.partitionBy("amount", "slot").orderBy(
        F.col("at") * forward, (~is_partner).cast("int"), F.desc("transaction_id"), F.desc("user_id"), F.desc("id")
    )
    before, so_far = walk.rowsBetween(Window.unboundedPreceding, -1), walk.rowsBetween(Window.unboundedPreceding, 0)
    partner = F.when(is_partner, F.struct("id", "user_id", "at"))
    rows = rows.withColumn("last", F.last(partner, ignorenulls=True).over(before))
    changed = F.when(is_partner & (F.col("last.user_id") != F.col("user_id")), F.col("last"))
    rows = rows.withColumn("other", F.last(changed, ignorenulls=True).over(so_far)).where(~is_partner)
    best = F.when(F.col("last.user_id") != F.col("user_id"), F.col("last")).otherwise(F.col("other"))
    return rows.select("id", "at", best.alias("best")).where(F.abs(F.col("best.at") - F.col("at")) <= longest).select("id", F.col("best.id").alias("partner"))


def match_transfers(spark: SparkSession, transfers: DataFrame, longest: int = LONGEST_TRANSFER) -> DataFrame:
    """One row for each pair of matched ``transfers``, and one for each transfer left over, with the other side null.

    A debit and a credit fit when amounts are equal, wallets differ and the credit comes 0 to ``longest`` seconds after
    the debit.  Fitting pairs are taken closest in time first; ties by earliest debit, then the least ids of debit and
    credit (movement, then wallet).  Each transfer is taken once.

    Output: amount, debit_user_id, debit_transaction_id, debit_time, credit_user_id, credit_transaction_id, credit_time.
    """
    numbered = stage(spark, transfers.withColumn("id", F.monotonically_increasing_id()), "transfers")
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("time"))
    rest, found = numbered.select("id", "user_id", "transaction_id", "amount", "is_credit", seconds.alias("at")), []
    while True:
        chosen = stage(spark, _choices(rest, False, longest).union(_choices(rest, True, longest)), "transfer-choices")
        if chosen.isEmpty():
            break
        back = chosen.select(F.col("id").alias("partner"), F.col("partner").alias("id"))
        found.append(chosen.join(back, ["id", "partner"]))  # each pair in both orders
        undecided = chosen.select("id").join(found[-1], "id", "left_anti")  # without a partner now, never one later
        rest = stage(spark, rest.join(undecided, "id"), "transfers-left")
    pair = F.least("id", "partner").alias("pair")
    pairs = reduce(DataFrame.union, found, chosen).select("id", pair)
    sided = numbered.join(pairs, "id", "left").withColumn("pair", F.coalesce("pair", "id"))

    def side(name: str, is_credit: bool) -> DataFrame:
        own = sided.where(F.col("is_credit") == is_credit)
        return own.select("pair", F.col("amount").alias(f"{name}_amount"), *[F.col(c).alias(f"{name}_{c}") for c in ("user_id", "transaction_id", "time")])

    both = side("debit", False).join(side("credit", True), "pair", "full")
    return both.select(
        F.coalesce("debit_amount", "credit_amount").alias("amount"), "debit_user_id", "debit_transaction_id", "debit_time",
        "credit_user_id", "credit_transaction_id", "credit_time",
    )


def trace_funds(spark: SparkSession, pairs: DataFrame, start: str) -> DataFrame:
    """Every wallet that money of the wallet ``start`` may have reached over matched transfers.

    ``pairs`` are rows of ``match_transfers``.  Money moves on from a wallet by debits at or after the time it came in.
    Each pass follows the transfers that leave wallets reached anew or earlier than known, one hop further, so circles
    end by themselves.  ``hops`` is the least number of transfers, ``first_reached_at`` the earliest arrival over any
    number of them.  The start wallet has hops 0 and no arrival, even if nothing leaves it.

    Output: user_id, hops, first_reached_at.
    """
    links = pairs.where(F.col("debit_user_id").isNotNull() & (F.col("credit_user_id") != start))
    links = stage(spark, links.select("debit_user_id", "debit_time", "credit_user_id", "credit_time"), "transfer-links")
    first = links.where(F.col("debit_user_id") == start)
    reached = first.groupBy(F.col("credit_user_id").alias("user_id")).agg(F.min("credit_time").alias("first_reached_at"))
    reached = stage(spark, reached.select("user_id", F.lit(1).alias("hops"), "first_reached_at", F.lit(True).alias("is_new")), "reached-wallets")
    hops = 1
    while not reached.where("is_new").isEmpty():
        hops += 1
        news = reached.where("is_new").select(F.col("user_id").alias("debit_user_id"), "first_reached_at")
        onward = links.join(news, "debit_user_id").where("debit_time >= first_reached_at")
        arrivals = onward.groupBy(F.col("credit_user_id").alias("user_id")).agg(F.min("credit_time").alias("arrival"))
        earlier = F.col("arrival").isNotNull() & (F.col("first_reached_at").isNull() | (F.col("arrival") < F.col("first_reached_at")))
        reached = stage(spark, reached.join(arrivals, "user_id", "full").select(
            "user_id", F.coalesce("hops", F.lit(hops)).alias("hops"), F.least("first_reached_at", "arrival").alias("first_reached_at"), earlier.alias("is_new")
        ), "reached-wallets")
    origin = spark.range(1).select(F.lit(start).alias("user_id"), F.lit(0).alias("hops"), F.lit(None).cast("timestamp_ntz").alias("first_reached_at"))
    return origin.union(reached.drop("is_new"))
