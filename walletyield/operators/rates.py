"""The rate feed: annual CDI percentages per calendar day.

``prepare_rates`` keeps every delivered row, as the coded interest rule
does (a date sent twice joins twice).  ``rate_calendar`` collapses the feed
to one usable rate per date for the documented payouts and the rate
reports: valid date, non-null rate, and on repeats the row of the greatest
``source_file`` (the latest delivery), then the greatest rate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletyield.functions import compound_daily_rate, month_start, rate_date
from walletyield.policy import DEFAULT_POLICY, InterestPolicy
from walletyield.sources.landing import RATES_FEED, records_of_listed_files


def prepare_rates(rates: DataFrame, policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every rate row with ``date`` parsed and ``cdi_rate_daily`` derived (double, unrounded)."""
    return rates.withColumn("date", rate_date("cdi_date")).withColumn(
        "cdi_rate_daily", compound_daily_rate("cdi_rate_annual", policy.day_basis)
    )


def rates_daily(
    rates: DataFrame,
    listing: DataFrame | None = None,
    policy: InterestPolicy = DEFAULT_POLICY,
    folder: str = "raw_files",
) -> DataFrame:
    """Rate rows of the selected rate files with the date and compound daily rate.

    When a landing ``listing`` is given, only rows of files that belong to the
    rate feed are kept.  Repeated dates stay; ``(1 + daily)^day_basis``
    recovers ``1 + annual/100``.

    Output: cdi_date, date, cdi_rate_annual, cdi_rate_daily, source_file.
    """
    if listing is not None:
        rates = records_of_listed_files(rates, listing, RATES_FEED, folder)
    return prepare_rates(rates, policy).select(
        "cdi_date", "date", "cdi_rate_annual", "cdi_rate_daily", "source_file"
    )


def daily_rate_decimal(annual_pct: F.Column, policy: InterestPolicy = DEFAULT_POLICY) -> F.Column:
    """Compound daily rate rounded half-up to ``rate_scale`` places as ``decimal(13,12)``."""
    scale = policy.rate_scale
    return F.round(compound_daily_rate(annual_pct, policy.day_basis), scale).cast(
        f"decimal({scale + 1},{scale})"
    )


def rate_calendar(rates: DataFrame, policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """One usable rate per date: ``date, cdi_rate_annual, cdi_rate_daily, daily_rate_dec``.

    Rows need a valid date and a non-null rate; among repeats the greatest
    ``source_file`` wins, then the greatest rate.  The result has at most one
    row per calendar day, which bounds it for broadcast joins.
    """
    valid = rates.withColumn("date", rate_date("cdi_date")).where(
        F.col("date").isNotNull() & F.col("cdi_rate_annual").isNotNull()
    )
    picked = valid.groupBy("date").agg(F.max(F.struct("source_file", "cdi_rate_annual")).alias("r"))
    return picked.select(
        "date",
        F.col("r.cdi_rate_annual").alias("cdi_rate_annual"),
        compound_daily_rate(F.col("r.cdi_rate_annual"), policy.day_basis).alias("cdi_rate_daily"),
        daily_rate_decimal(F.col("r.cdi_rate_annual"), policy).alias("daily_rate_dec"),
    )


def last_known_rates(rates: DataFrame, as_of: dt.date | str, policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each day through ``as_of`` without a rate, with the last rate before it: ``date, rate_date, daily_rate_dec``.

    Only the gaps between rated dates are filled in, so joining days to rates stays a plain join on the date.
    """
    known = rate_calendar(rates, policy)
    following = F.lead("date").over(Window.orderBy("date"))  # one row per calendar day
    end = F.coalesce(F.date_sub(following, 1), F.lit(str(as_of)).cast("date"))
    spans = known.select(F.col("date").alias("rate_date"), "daily_rate_dec", F.date_add("date", 1).alias("start"), end.alias("end"))
    return spans.where("start <= end").select(F.explode(F.sequence("start", "end")).alias("date"), "rate_date", "daily_rate_dec")


def rate_array(rates: DataFrame, policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row with a struct ``rates``: the ``first`` date with a rate and the ``daily`` decimal rates from it on.

    A day without a rate is null.  The array has one entry per calendar day between the first and last rate.
    """
    known = rate_calendar(rates, policy).agg(
        F.min("date").alias("first"), F.max("date").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("date", "daily_rate_dec"))).alias("known"),
    )
    daily = F.transform(F.sequence("first", "last"), lambda day: F.try_element_at("known", day))
    return known.select(F.struct("first", daily.alias("daily")).alias("rates"))


def rate_changes(rates: DataFrame, policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """Days whose annual rate differs from the previous date that has a rate.

    The window runs over the rate calendar (one row per date), a table of a
    few hundred rows per year, so a single ordered partition is cheap.

    Output: date, previous_date, previous_rate, new_rate, change.
    """
    cal = rate_calendar(rates, policy)
    w = Window.orderBy("date")
    with_prev = cal.select(
        "date",
        F.lag("date").over(w).alias("previous_date"),
        F.lag("cdi_rate_annual").over(w).alias("previous_rate"),
        F.col("cdi_rate_annual").alias("new_rate"),
    )
    return with_prev.where(
        F.col("previous_date").isNotNull() & (F.col("new_rate") != F.col("previous_rate"))
    ).withColumn("change", F.col("new_rate") - F.col("previous_rate"))


def monthly_rate_summary(rates: DataFrame, policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per month: rated days, annual rate range and mean, and compounded growth.

    ``month_growth`` is the product of ``(1 + daily)`` over the month's rated
    days minus one, computed as ``exp(sum(log1p(daily))) - 1``.

    Output: month, days_with_rate, min_rate, max_rate, avg_rate, month_growth.
    """
    cal = rate_calendar(rates, policy)
    return cal.groupBy(month_start("date").alias("month")).agg(
        F.count(F.lit(1)).alias("days_with_rate"),
        F.min("cdi_rate_annual").alias("min_rate"),
        F.max("cdi_rate_annual").alias("max_rate"),
        F.avg("cdi_rate_annual").alias("avg_rate"),
        (F.exp(F.sum(F.log1p("cdi_rate_daily"))) - F.lit(1.0)).alias("month_growth"),
    )


def rate_calendar_check(rates: DataFrame) -> DataFrame:
    """Problems of the rate feed seen as a calendar.

    Every day between the least and greatest valid date is checked: 'missing'
    (no row), 'null_rate' (rows, all rates NULL), 'conflicting' (two or more
    distinct rates) and 'repeated' (several rows, one rate).  Each distinct
    unreadable date text gives an 'invalid_date' row.  The calendar is built
    with ``sequence`` from the date range, one row per day.

    Output: cdi_date, date, status, rows, rates.
    """
    r = rates.withColumn("date", rate_date("cdi_date"))
    valid = r.where(F.col("date").isNotNull())
    per_day = valid.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("cdi_rate_annual").alias("rates"),
    )
    span = valid.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    cal = days.join(per_day, "date", "left").select(
        "date",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("rates", F.lit(0)).cast("bigint").alias("rates"),
    )
    status = (
        F.when(F.col("rows") == 0, "missing")
        .when(F.col("rates") == 0, "null_rate")
        .when(F.col("rates") >= 2, "conflicting")
        .when(F.col("rows") >= 2, "repeated")
    )
    day_problems = cal.select(
        F.date_format("date", "yyyy-MM-dd").alias("cdi_date"), "date", status.alias("status"), "rows", "rates"
    ).where(F.col("status").isNotNull())
    invalid = (
        r.where(F.col("date").isNull())
        .groupBy("cdi_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("cdi_rate_annual").alias("rates"))
        .select(
            "cdi_date",
            F.lit(None).cast("date").alias("date"),
            F.lit("invalid_date").alias("status"),
            "rows",
            "rates",
        )
    )
    return day_problems.unionByName(invalid)
