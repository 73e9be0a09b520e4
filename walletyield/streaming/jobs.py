"""Streaming jobs: bronze ingest, deduplication, daily closes, interest, idle alerts, hourly counts and sessions.

Sources:

* the landing folder of raw JSON-array files (``streaming_bronze_ingest``);
* a movement stream: files of delivered rows (the nine bronze feed columns),
  arriving in delivery order.

Every job takes a ``checkpoint`` folder (progress and state) and a result
table path, runs until the files present are processed
(``availableNow``), and can be started again later to pick up new files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletyield.functions import event_time, movement_type
from walletyield.operators.closes import CLOSE_PAYLOAD, day_parts, rows_of_wallets
from walletyield.operators.interest import changed_interest
from walletyield.operators.movements import activity_sessions
from walletyield.plans.ingest import read_bronze, to_bronze
from walletyield.policy import DEFAULT_POLICY, InterestPolicy
from walletyield.schemas import DAILY_INTEREST_COLUMNS, FEED_COLUMNS, TRANSACTION_COLUMNS, TRANSACTION_RECORD, TRANSACTIONS
from walletyield.sinks.parquet import replace_partitions, table_exists
from walletyield.sinks.parts import PART, newest_rows, read_parts, write_part
from walletyield.sources.landing import TRANSACTIONS_FEED, delivery_name, feed_path

# Deduplication looks for a movement's earlier copy this many file dates back.
LATE_DAYS = 6

# Delivery files keep their landing time; files of any age in the folder are taken.
FILE_AGE = "36500d"


def movement_stream(spark: SparkSession, stream_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream of delivered movement rows from Parquet files, oldest file first."""
    return (
        spark.readStream.schema(TRANSACTIONS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", FILE_AGE)
        .parquet(stream_dir)
        .select(*TRANSACTION_COLUMNS)
    )


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# --- bronze ingest -----------------------------------------------------------------------------


def streaming_bronze_ingest(
    spark: SparkSession, landing_dir: str, bronze_path: str, checkpoint: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Append the records of transactions files to bronze as they land; returns bronze.

    Files are picked by name as in the batch ingest (top folder only, name
    ends in ``.json`` and contains ``transactions``).  The Parquet file sink
    and the checkpoint make each file's records land once across restarts.
    """
    raw = (
        spark.readStream.schema(TRANSACTION_RECORD)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", FILE_AGE)
        .json(feed_path(landing_dir, TRANSACTIONS_FEED))
    )
    records = raw.select(*FEED_COLUMNS, delivery_name().alias("source_file"))
    _run(to_bronze(records).writeStream.format("parquet").option("path", bronze_path), checkpoint)
    return read_bronze(spark, bronze_path)


# --- deduplication -----------------------------------------------------------------------------


def _file_date() -> F.Column:
    return F.try_to_date(F.regexp_extract("source_file", r"(\d{8})", 1), "yyyyMMdd")


def _recent_files(files: DataFrame, late_days: int) -> F.Column:
    """Static filter on state rows from files dated at most ``late_days`` before the oldest of ``files``.

    The oldest file date is one collected scalar; as a literal it prunes the
    state's ``file_date`` partitions.  Files without a readable date are
    always compared.
    """
    lo = files.agg(F.min("file_date")).collect()[0][0]
    if lo is None:
        return F.lit(True)
    return F.col("file_date").isNull() | (F.col("file_date") >= F.date_sub(F.lit(lo), late_days))


def streaming_dedupe_transactions(
    spark: SparkSession,
    stream_dir: str,
    clean_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    late_days: int = LATE_DAYS,
) -> DataFrame:
    """Keep each movement once, with the delivery file it first came in.

    Each micro-batch collapses its own copies (smallest file first) and drops
    movements already in the clean table among rows of files dated up to
    ``late_days`` before the batch's oldest file; that bound is how late a
    repeat may arrive, and the clean table is partitioned by file date, so
    the state read per batch is a few days of partitions.  The batch's rows
    go to partitions ``file_date=<d>/batch_id=<id>``, which a replay
    overwrites.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Numbers in name order stand for the files, so that copies collapse in a hash table instead of by sorting.
        number = F.row_number().over(Window.orderBy("source_file")).alias("file_number")
        files = F.broadcast(batch.select("source_file").distinct().select("source_file", _file_date().alias("file_date"), number))
        rows = batch.join(files, "source_file", "left").select(*FEED_COLUMNS, "file_number", F.lit(False).alias("seen"))
        if table_exists(spark, clean_path):
            seen = spark.read.parquet(clean_path).where(
                (F.col("batch_id") < batch_id) & _recent_files(files, late_days)
            )
            rows = rows.unionByName(
                seen.select(*FEED_COLUMNS, F.lit(None).cast("int").alias("file_number"), F.lit(True).alias("seen"))
            )
        first = rows.groupBy(*FEED_COLUMNS).agg(F.min("file_number").alias("file_number"), F.max("seen").alias("seen"))
        out = first.where(~F.col("seen")).join(files, "file_number", "left").select(
            *FEED_COLUMNS, "source_file", "file_date", F.lit(batch_id).alias("batch_id")
        )
        replace_partitions(out, clean_path, ["file_date", "batch_id"])

    _run(movement_stream(spark, stream_dir, max_files_per_trigger).writeStream.foreachBatch(merge), checkpoint)
    return spark.read.parquet(clean_path).select(*TRANSACTION_COLUMNS)


# --- daily closes and interest -----------------------------------------------------------------


def _merged_closes(parts: DataFrame, payload: list[str]) -> DataFrame:
    """Daily closes from the parts that micro-batches stored, with the newest ``part_id`` of each day."""
    merged = parts.groupBy("user_id", "date").agg(
        F.max("close").alias("close"), F.sum("movements").alias("movements"), F.max(PART).alias(PART)
    )
    return merged.select("user_id", "date", *[F.col("close." + c).alias(c) for c in payload], "movements", PART)


def streaming_daily_close(
    spark: SparkSession, stream_dir: str, result_path: str, checkpoint: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Daily closing balances kept current from the movement stream.

    Each micro-batch stores the last movement and the count of its own
    wallet-days; reading merges them.  No watermark is needed: a row counts
    however late it is, and a date far in the future affects no other row.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        write_part(day_parts(batch), result_path, batch_id)

    _run(movement_stream(spark, stream_dir, max_files_per_trigger).writeStream.foreachBatch(store), checkpoint)
    return _merged_closes(read_parts(spark, result_path), CLOSE_PAYLOAD).drop(PART)


def streaming_daily_interest(
    spark: SparkSession,
    stream_dir: str,
    rates: DataFrame,
    result_path: str,
    closes_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    policy: InterestPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """The daily interest table kept current from the movement stream and a static rate table.

    A micro-batch stores its part of the daily closes, then the interest of
    the wallet-days that it affects: a late row changes its own day and the
    gap of the next active day.  On reading, the newest rows of a day count.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        write_part(day_parts(batch, ["balance_after"]), closes_path, batch_id)
        parts = read_parts(spark, closes_path, batch_id)
        mine = rows_of_wallets(parts, parts.where(F.col(PART) == batch_id))
        closes = _merged_closes(mine.repartition("user_id"), ["balance_after"]).withColumn("changed", F.col(PART) == batch_id)
        write_part(changed_interest(closes, rates, policy), result_path, batch_id)

    _run(movement_stream(spark, stream_dir, max_files_per_trigger).writeStream.foreachBatch(store), checkpoint)
    return newest_rows(read_parts(spark, result_path), ["user_id", "date"]).select(*DAILY_INTEREST_COLUMNS)


# --- idle alerts -------------------------------------------------------------------------------


def idle_alert_stream(
    spark: SparkSession,
    stream_dir: str,
    days_path: str,
    alerts_path: str,
    checkpoint: str,
    until: dt.datetime,
    max_files_per_trigger: int = 1,
    policy: InterestPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Balances above the minimum that lay untouched for 24 hours, with the time of the alert, up to ``until``.

    Only a day's last movement can stay alone for 24 hours, and only the next day's first one can end that.  So the
    state is the first and last movement of each wallet-day, kept by day: a micro-batch adds those of its own rows and
    reads no other days than theirs and the ones beside them.  It stores anew what it knows of the days it changes, and
    on reading the newest counts: late rows withdraw or correct alerts, however late, and no movement has to follow for
    an alert to be raised.

    Output: user_id, last_movement_at, alert_at, balance.  Rows without wallet or readable time are left out.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        moves = batch.withColumn("event_time", event_time("transaction_date")).where("user_id IS NOT NULL AND event_time IS NOT NULL")
        ends = moves.groupBy("user_id", F.to_date("event_time").alias("day")).agg(
            F.min("event_time").alias("first_at"), F.max(F.struct("event_time", "transaction_id", "balance_after")).alias("last")
        )
        replace_partitions(ends.withColumn("batch_id", F.lit(batch_id)), days_path, ["day", "batch_id"])
        known = spark.read.schema(ends.schema.add("batch_id", "integer")).parquet(days_path).where(F.col("batch_id") <= batch_id)
        beside = F.explode(F.array(F.date_sub("day", 1), F.col("day"), F.date_add("day", 1))).alias("day")
        near = known.where(F.col("batch_id") == batch_id).select("day").distinct().select(beside).distinct()
        # A wallet has a row for each day and micro-batch at most, so one layout by wallet serves all that follows.
        days = known.join(F.broadcast(near), "day", "left_semi").repartition("user_id").groupBy("user_id", "day").agg(
            F.min("first_at").alias("first_at"), F.max("last").alias("last"), (F.max("batch_id") == batch_id).alias("changed")
        )
        following = F.lead(F.struct("day", "first_at", "changed")).over(Window.partitionBy("user_id").orderBy("day"))
        next_day = days.withColumn("next", following)
        next_changed = (F.col("next.day") == F.date_add("day", 1)) & F.col("next.changed")
        idle = F.coalesce(F.col("next.first_at") >= F.col("last.event_time") + F.expr("INTERVAL 24 HOURS"), F.lit(True))
        write_part(
            next_day.where(F.col("changed") | next_changed).select(
                "user_id", "day", F.col("last.event_time").alias("last_movement_at"), F.col("last.balance_after").alias("balance"),
                idle.alias("idle"),
            ),
            alerts_path, batch_id,
        )

    _run(movement_stream(spark, stream_dir, max_files_per_trigger).writeStream.foreachBatch(store), checkpoint)
    newest = newest_rows(read_parts(spark, alerts_path), ["user_id", "day"])
    alerts = newest.withColumn("alert_at", F.col("last_movement_at") + F.expr("INTERVAL 24 HOURS"))
    due = F.col("alert_at") <= F.lit(until.isoformat(sep=" ")).cast("timestamp_ntz")
    return alerts.where(F.col("idle") & (F.col("balance") > F.lit(policy.min_balance)) & due).select(
        "user_id", "last_movement_at", "alert_at", "balance"
    )


# --- event-time counts and sessions ------------------------------------------------------------


def hourly_movement_counts_stream(
    spark: SparkSession, stream_dir: str, result_path: str, checkpoint: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Movements and amount per one-hour event-time window and normalized type.

    Windows are taken on the zone-less event time, so they are whole wall-clock
    hours in any session time zone.  Each micro-batch stores its own counts and
    sums; reading adds them up, late rows included.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        timed = batch.withColumn("event_time", event_time("transaction_date")).where("event_time IS NOT NULL")
        counts = timed.groupBy(
            F.window("event_time", "1 hour")["start"].alias("window_start"),
            movement_type("transaction_type").alias("type"),
        ).agg(F.count(F.lit(1)).alias("movements"), F.sum("amount").alias("total_amount"))
        write_part(counts, result_path, batch_id)

    _run(movement_stream(spark, stream_dir, max_files_per_trigger).writeStream.foreachBatch(store), checkpoint)
    return read_parts(spark, result_path).groupBy("window_start", "type").agg(
        F.sum("movements").alias("movements"), F.sum("total_amount").cast("decimal(28,2)").alias("total_amount")
    )


def activity_sessions_stream(
    spark: SparkSession,
    stream_dir: str,
    movements_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    gap_minutes: int = 30,
) -> DataFrame:
    """Activity sessions per wallet from the movement stream, merged when a late row bridges two.

    Each micro-batch stores its movements.  Repeats, however late, are dropped
    and sessions built on reading, because one late row can join sessions and
    one repeat must not count twice.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        write_part(batch.where("user_id IS NOT NULL").select(*FEED_COLUMNS), movements_path, batch_id)

    _run(movement_stream(spark, stream_dir, max_files_per_trigger).writeStream.foreachBatch(store), checkpoint)
    once = read_parts(spark, movements_path).select(*FEED_COLUMNS).distinct()
    return activity_sessions(once.withColumn("event_time", event_time("transaction_date")), gap_minutes)
