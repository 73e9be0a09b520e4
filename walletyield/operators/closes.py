"""Daily closing balances: the last movement of each wallet-day.

The feed is an append-only change log whose rows carry the balance before and
after each movement, so a wallet's balance at the end of a day is the
``balance_after`` of that day's last movement.  "Last" is decided by event
time, then by the greatest ``transaction_id``, then by the greatest
``balance_after``; rows whose time cannot be read sort first.  Remaining
columns break exact ties so that the choice never depends on file or
partition order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletyield.functions import event_date, event_time

CLOSE_PAYLOAD = ["transaction_date", "transaction_type", "amount", "balance_before", "balance_after"]


def with_event_fields(transactions: DataFrame) -> DataFrame:
    """Add ``date`` (day written in the text) and ``event_time`` (zone-less time)."""
    return transactions.withColumn("date", event_date("transaction_date")).withColumn(
        "event_time", event_time("transaction_date")
    )


def rows_of_wallets(rows: DataFrame, wallets: DataFrame) -> DataFrame:
    """The ``rows`` whose ``user_id`` occurs in ``wallets``, and those without a ``user_id``.

    Matching the plain id keeps rows that Spark dealt by wallet in that layout, which a null-safe match gives up.
    """
    listed = wallets.select("user_id").distinct().withColumn("_listed", F.lit(True))
    return rows.join(listed, "user_id", "left").where(F.col("_listed") | F.col("user_id").isNull()).drop("_listed")


def latest_row(*payload: str) -> F.Column:
    """Aggregate that picks the day's last movement as a struct.

    The struct's leading fields are the ordering (event time, id, balance
    after); ``max`` over it compares field by field with NULL lowest, which
    is exactly "unreadable times first".  The remaining payload fields only
    break complete ties.  Spark computes it as a partial aggregate before the
    shuffle, so at most one row per wallet-day and task crosses the network.
    """
    keys = ["event_time", "transaction_id", "balance_after"]
    rest = [c for c in payload if c not in keys]
    return F.max(F.struct(*[F.col(c) for c in keys + rest]))


def earliest_row(*payload: str) -> F.Column:
    """Counterpart of :func:`latest_row`: the day's first movement (least id, least balance_before)."""
    keys = ["event_time", "transaction_id", "balance_before"]
    rest = [c for c in payload if c not in keys]
    return F.min(F.struct(*[F.col(c) for c in keys + rest]))


def day_parts(transactions: DataFrame, payload: list[str] | tuple[str, ...] = tuple(CLOSE_PAYLOAD)) -> DataFrame:
    """Per (user_id, date), the last movement as struct ``close`` and the number of ``movements``.

    Parts of separate sets of movements merge by the greatest ``close`` and the sum of ``movements``.
    """
    return with_event_fields(transactions).groupBy("user_id", "date").agg(
        latest_row(*payload).alias("close"), F.count(F.lit(1)).alias("movements")
    )


def daily_closing_balances(transactions: DataFrame, payload: list[str] | tuple[str, ...] = tuple(CLOSE_PAYLOAD)) -> DataFrame:
    """One row per (user_id, date) with the day's closing movement and the day's movement count.

    Every row counts, repeated deliveries included; a NULL ``user_id`` or
    NULL ``date`` forms a group of its own.  NULL values of the closing row
    stay NULL (they are not skipped in favour of an earlier row).

    Output: user_id, date, transaction_date, transaction_type, amount,
    balance_before, balance_after, movements.  Callers that need fewer
    columns pass a shorter ``payload``: the struct that crosses the shuffle
    then carries only those (Catalyst does not prune inside it).  The
    payload may name ``event_time`` to keep the close's parsed time.
    """
    return day_parts(transactions, payload).select(
        "user_id",
        "date",
        *[F.col("close." + c).alias(c) for c in payload],
        "movements",
    )
