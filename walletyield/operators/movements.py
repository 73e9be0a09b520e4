"""Movement-level operators: deduplication, ordering checks and previews.

Repeated deliveries are exact copies of a movement, possibly in another
file.  A movement is identified by all eight feed columns (NULL equal to
NULL); the id alone is not a key because other wallets reuse ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletyield.functions import event_date, event_time
from walletyield.operators.closes import with_event_fields
from walletyield.schemas import FEED_COLUMNS, TRANSACTION_COLUMNS


def dedupe_transactions(transactions: DataFrame) -> DataFrame:
    """One row per distinct movement with the first file it came in and its number of copies.

    A hash aggregate on the eight feed columns; copies are collapsed on the
    map side first, so a movement delivered many times never gathers its
    copies in one task.  The sum of ``copies`` equals the input row count.

    Output: the eight feed columns, source_file, copies.
    """
    return transactions.groupBy(*FEED_COLUMNS).agg(
        F.min("source_file").alias("source_file"), F.count(F.lit(1)).alias("copies")
    )


def unique_movements(transactions: DataFrame) -> DataFrame:
    """Deduplicated movements with ``date`` and ``event_time`` added (no ``copies``)."""
    return with_event_fields(dedupe_transactions(transactions).drop("copies"))


# Columns that order movements tied on event time, id and balance_after, so that
# the predecessor of every movement is always the same one.
_TIE_BREAK = ["balance_before", "transaction_date", "transaction_type", "amount", "currency"]


def balance_chain_breaks(transactions: DataFrame) -> DataFrame:
    """Movements whose opening balance differs from the wallet's previous closing balance.

    Movements (deduplicated, with a wallet and a readable time) are ordered
    per wallet by event time, id and ``balance_after``.  Instead of one window
    over all of a wallet's movements - a single task for a hot wallet - the
    order is split by event day: a window per (wallet, day) gives each
    movement its predecessor inside the day, and the first movement of a day
    takes the last ``balance_after`` of the wallet's previous active day from
    a per-day aggregate, whose window holds one row per day.

    Output: user_id, transaction_id, event_time, prev_balance_after, balance_before, difference.
    """
    m = (
        with_event_fields(transactions)
        .where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .select(*FEED_COLUMNS, "event_time", F.to_date("event_time").alias("day"))
    )
    order = ["event_time", "transaction_id", "balance_after", *_TIE_BREAK]
    in_day = Window.partitionBy("user_id", "day").orderBy(*order)
    # Repeats share wallet and day, so one shuffle serves deduplication, window and join.
    ranked = m.repartition("user_id", "day").distinct().select(
        "user_id",
        "day",
        "transaction_id",
        "event_time",
        "balance_before",
        F.lag("balance_after").over(in_day).alias("prev_in_day"),
        (F.row_number().over(in_day) == 1).alias("first_of_day"),
    )
    day_last = m.groupBy("user_id", "day").agg(
        F.max(F.struct(*order))["balance_after"].alias("last_ba")
    )
    by_day = Window.partitionBy("user_id").orderBy("day")
    prev_day = day_last.select("user_id", "day", F.lag("last_ba").over(by_day).alias("prev_day_ba"))
    prev = F.when(F.col("first_of_day"), F.col("prev_day_ba")).otherwise(F.col("prev_in_day"))
    both = ranked.join(prev_day, ["user_id", "day"], "left").withColumn("prev", prev).where(
        F.col("prev").isNotNull() & F.col("balance_before").isNotNull() & (F.col("prev") != F.col("balance_before"))
    )
    return both.select(
        "user_id",
        "transaction_id",
        "event_time",
        F.col("prev").alias("prev_balance_after"),
        "balance_before",
        (F.col("balance_before") - F.col("prev")).cast("decimal(19,2)").alias("difference"),
    )


def ordered_statement(transactions: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` movements by wallet, timestamp text and id (NULLs first): a top-n preview.

    Planned as ``TakeOrderedAndProject``: each task keeps its own top ``n``
    and only those reach the final merge, so no global sort is run.

    Output: the nine input columns and date.
    """
    t = transactions.withColumn("date", event_date("transaction_date"))
    return t.orderBy(
        F.col("user_id").asc_nulls_first(),
        F.col("transaction_date").asc_nulls_first(),
        F.col("transaction_id").asc_nulls_first(),
    ).limit(n).select(*TRANSACTION_COLUMNS, "date")


def transaction_id_collisions(transactions: DataFrame) -> DataFrame:
    """Movement ids used by two or more wallets.

    Output: transaction_id, wallets, rows, first_user_id, last_user_id.
    """
    g = transactions.groupBy("transaction_id").agg(
        F.countDistinct("user_id").alias("wallets"),
        F.count(F.lit(1)).alias("rows"),
        F.min("user_id").alias("first_user_id"),
        F.max("user_id").alias("last_user_id"),
    )
    return g.where(F.col("wallets") >= 2)


def amount_balance_mismatch(transactions: DataFrame) -> DataFrame:
    """Movements whose amount disagrees with the balance change or the type's direction.

    'delta_mismatch' when ``|after - before| != amount``; otherwise
    'wrong_direction' for a deposit that lowers or a payment that raises the
    balance.  Transfers may go either way.

    Output: the nine input columns and issue.
    """
    t = transactions.where(
        F.col("amount").isNotNull() & F.col("balance_before").isNotNull() & F.col("balance_after").isNotNull()
    )
    kind = F.lower(F.trim("transaction_type"))
    issue = F.when(F.abs(F.col("balance_after") - F.col("balance_before")) != F.col("amount"), "delta_mismatch").when(
        ((kind == "deposit") & (F.col("balance_after") < F.col("balance_before")))
        | ((kind == "payment") & (F.col("balance_after") > F.col("balance_before"))),
        "wrong_direction",
    )
    return t.select(*TRANSACTION_COLUMNS, issue.alias("issue")).where(F.col("issue").isNotNull())


QUARANTINE_RULES = ("null_user", "bad_date", "null_balance", "bad_amount")


def quarantine_reasons() -> F.Column:
    """Names of the validation rules a movement fails, in rule order (empty when clean)."""
    checks = F.array(
        F.when(F.col("user_id").isNull(), F.lit("null_user")),
        F.when(event_date("transaction_date").isNull(), F.lit("bad_date")),
        F.when(F.col("balance_after").isNull(), F.lit("null_balance")),
        F.when(F.col("amount").isNull() | (F.col("amount") <= 0), F.lit("bad_amount")),
    )
    return F.filter(checks, lambda x: x.isNotNull())


def split_quarantine(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split movements into (clean, quarantined); quarantined rows carry ``reasons``.

    Clean plus quarantined rows equal the input, repeated rows included.
    """
    tagged = transactions.withColumn("reasons", quarantine_reasons())
    bad = tagged.where(F.size("reasons") > 0).select(*TRANSACTION_COLUMNS, "reasons")
    clean = tagged.where(F.size("reasons") == 0).select(*TRANSACTION_COLUMNS)
    return clean, bad


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    """Rows per failed rule: ``reason, rows``."""
    return quarantined.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows")
    )


def currency_check(transactions: DataFrame, currency: str = "BRL") -> DataFrame:
    """Currency values other than exactly ``currency``: missing, spelling noise or foreign.

    Output: currency, rows, wallets, kind.
    """
    off = transactions.where(F.col("currency").isNull() | (F.col("currency") != currency))
    g = off.groupBy("currency").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("user_id").alias("wallets"))
    kind = (
        F.when(F.col("currency").isNull(), "missing")
        .when(F.upper(F.trim("currency")) == currency, "spelling")
        .otherwise("foreign")
    )
    return g.select("currency", "rows", "wallets", kind.alias("kind"))


def late_arrivals_by_file(transactions: DataFrame) -> DataFrame:
    """Per delivery file: rows dated before, after or unreadably against the file's date.

    The file date is the 8 digits after ``transactions`` in the file name.

    Output: source_file, file_date, rows, late_rows, early_rows, bad_date_rows, max_days_late.
    """
    t = transactions.withColumn("date", event_date("transaction_date")).withColumn(
        "file_date", F.try_to_date(F.regexp_extract("source_file", r"transactions(\d{8})", 1), "yyyyMMdd")
    )
    late = F.col("date") < F.col("file_date")
    return t.groupBy("source_file", "file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.count(F.when(F.col("date") > F.col("file_date"), 1)).alias("early_rows"),
        F.count(F.when(F.col("date").isNull(), 1)).alias("bad_date_rows"),
        F.max(F.when(late, F.datediff("file_date", "date"))).alias("max_days_late"),
    )


def close_tie_report(transactions: DataFrame) -> DataFrame:
    """Wallet-days whose latest event time carries two or more different closing balances.

    Two partial aggregates: per (wallet, day, time) the distinct balances and
    the best row, then per (wallet, day) the latest time's figures.

    Output: user_id, date, event_time, candidates, chosen_balance.
    """
    t = with_event_fields(transactions).where(
        F.col("user_id").isNotNull() & F.col("date").isNotNull() & F.col("event_time").isNotNull()
    )
    per_time = t.groupBy("user_id", "date", "event_time").agg(
        F.countDistinct("balance_after").alias("candidates"),
        F.max(F.struct("transaction_id", "balance_after"))["balance_after"].alias("chosen_balance"),
    )
    latest = per_time.groupBy("user_id", "date").agg(
        F.max(F.struct("event_time", "candidates", "chosen_balance")).alias("r")
    )
    return latest.select(
        "user_id", "date", "r.event_time", "r.candidates", "r.chosen_balance"
    ).where(F.col("candidates") >= 2)


def sample_audit_wallets(transactions: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """All movements of a reproducible random sample of wallets.

    Each wallet is chosen independently with probability ``fraction`` by a
    hash of its id and the seed, so a wallet comes with all its rows or none
    and reruns draw the same sample.  No shuffle is needed.

    Output: the nine input columns.
    """
    buckets = 1_000_000
    pick = F.pmod(F.xxhash64(F.lit(seed), F.col("user_id")), F.lit(buckets)) < F.lit(int(round(fraction * buckets)))
    return transactions.where(F.col("user_id").isNotNull() & pick).select(*TRANSACTION_COLUMNS)


__all__ = [
    "QUARANTINE_RULES",
    "amount_balance_mismatch",
    "balance_chain_breaks",
    "close_tie_report",
    "currency_check",
    "dedupe_transactions",
    "event_time",
    "late_arrivals_by_file",
    "ordered_statement",
    "quarantine_counts",
    "quarantine_reasons",
    "sample_audit_wallets",
    "split_quarantine",
    "transaction_id_collisions",
    "unique_movements",
]


def _sessions_within(pieces: DataFrame, keys: list[str], gap: Column) -> DataFrame:
    """Join pieces of activity that follow each other within ``gap`` among those with equal ``keys``."""
    in_order = Window.partitionBy(*keys).orderBy("session_start")
    last_end = F.lag("session_end").over(in_order)
    starts = (last_end.isNull() | (F.col("session_start") > last_end + gap)).cast("int")
    running = F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return pieces.withColumn("starts", starts).withColumn("session", running).groupBy(*keys, "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("movements").alias("movements"),
    ).drop("session")


def activity_sessions(movements: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group each wallet's movements into sessions split by more than ``gap_minutes`` of inactivity.

    ``movements`` need ``user_id`` and ``event_time`` (rows lacking either are
    dropped).  Movements of the same second become one row with a count first,
    so that their order can't matter.  As in :func:`balance_chain_breaks`, no
    window spans all of a wallet's movements: they are joined to sessions per
    (wallet, day), and only those sessions, of which a day has few, are then
    joined across midnight per wallet.

    Output: user_id, session_start, session_end, movements.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    seconds = (
        movements.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("user_id", "event_time")
        .agg(F.count(F.lit(1)).alias("movements"))
        .select(
            "user_id",
            F.to_date("event_time").alias("day"),
            F.col("event_time").alias("session_start"),
            F.col("event_time").alias("session_end"),
            "movements",
        )
    )
    in_days = _sessions_within(seconds, ["user_id", "day"], gap)
    return _sessions_within(in_days, ["user_id"], gap).select("user_id", "session_start", "session_end", "movements")
