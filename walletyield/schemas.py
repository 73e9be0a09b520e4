"""Declared schemas of the feeds and tables.

Money is ``decimal(18,2)``; timestamps carry no zone (``timestamp_ntz``).
Declaring schemas avoids an inference pass over the raw files and keeps the
types stable between runs.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# One record of a transactions delivery file, as the feed sends it.
TRANSACTION_RECORD = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("balance_before", MONEY),
        T.StructField("balance_after", MONEY),
    ]
)

FEED_COLUMNS = [f.name for f in TRANSACTION_RECORD.fields]

# A delivered movement: the record plus the delivery file it came in.
TRANSACTIONS = T.StructType(
    TRANSACTION_RECORD.fields + [T.StructField("source_file", T.StringType())]
)

TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]

BRONZE_COLUMNS = TRANSACTION_COLUMNS + ["date"]

# One record of a rate file.
RATE_RECORD = T.StructType(
    [
        T.StructField("cdi_date", T.StringType()),
        T.StructField("cdi_rate_annual", T.DoubleType()),
    ]
)

RATES = T.StructType(RATE_RECORD.fields + [T.StructField("source_file", T.StringType())])

PAYOUT_LEDGER = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

LANDING_LISTING = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

DAILY_INTEREST_COLUMNS = [
    "user_id",
    "date",
    "balance",
    "days_without_movement",
    "is_eligible",
    "cdi_rate_annual",
    "cdi_rate_daily",
    "amount_cdi_bonus",
    "balance_new",
]
