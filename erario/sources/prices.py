"""Stored price-index series, normalised to one value per series and month.

Series dated on month ends and month starts align on the first day of the
month.  Identical repeated rows count once; two different values for one
month fail the job inside the plan, because a doubled month would silently
multiply the revenue joined to it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.numeric import ratio
from erario.operators.series import rebase_to_first


class UnknownSeriesError(ValueError):
    """A requested series code is not stored."""


def monthly_series(prices: DataFrame) -> DataFrame:
    """One row per ``(code, period)``; fails on a month with conflicting values."""
    # Two different non-null values exist exactly when the least and the
    # greatest differ; unlike a distinct count this stays a hash aggregate.
    grouped = prices.groupBy("code", F.trunc("obs_date", "month").alias("period")).agg(
        F.min("index_value").alias("_low"),
        F.max("index_value").alias("_value"),
    )
    value = F.when(
        F.col("_low") != F.col("_value"),
        F.raise_error(F.concat(F.lit("conflicting index values for "), F.col("code"), F.lit(" "),
                               F.col("period").cast("string"))).cast("double"),
    ).otherwise(F.col("_value"))
    return grouped.select("code", "period", value.alias("index_value"))


def scan_price_series(prices: DataFrame, codes: Sequence[str] | None = None) -> DataFrame:
    """All (or the requested) series as ``code, period, index_value``.

    Requesting a code that is not stored fails before any work is planned;
    the check brings back at most one row per requested code.
    """
    if codes is not None:
        stored = {r.code for r in prices.filter(F.col("code").isin(list(codes))).select("code").distinct().collect()}
        missing = sorted(set(codes) - stored)
        if missing:
            raise UnknownSeriesError(f"unknown price series: {', '.join(missing)}")
        prices = prices.filter(F.col("code").isin(list(codes)))
    return monthly_series(prices)


def price_deflator(prices: DataFrame, code: str, after_year: int) -> DataFrame:
    """Deflator relative to the series' first month after ``after_year``.

    ``period, index_value, deflator``; a null or zero base nulls every month.
    """
    kept = prices.filter((F.col("code") == code) & (F.col("obs_date") >= F.lit(dt.date(after_year + 1, 1, 1))))
    months = monthly_series(kept).withColumn("deflator", F.col("index_value"))
    return rebase_to_first(months, ["code"], "period", ["deflator"]).select("period", "index_value", "deflator")


def rebased_deflator(prices: DataFrame, code: str, base_month: dt.date, first_month: dt.date) -> DataFrame:
    """Deflator equal to 1 at ``base_month``, for months from ``first_month`` on.

    A base month with no row, or a null or zero value there, nulls every month.
    """
    kept = prices.filter((F.col("code") == code) & (F.col("obs_date") >= F.lit(first_month)))
    months = monthly_series(kept)
    # One series of monthly rows: the base lookup is a per-series aggregate, joined back.
    base = months.groupBy("code").agg(F.max(F.when(F.col("period") == F.lit(base_month), F.col("index_value"))).alias("_base"))
    return months.join(F.broadcast(base), "code", "left").select(
        "period", ratio(F.col("index_value"), F.col("_base")).alias("deflator")
    )


def price_index_check(prices: DataFrame) -> DataFrame:
    """Quality report per series: span, gaps, nulls, repeated and conflicting months."""
    per_month = prices.groupBy("code", F.trunc("obs_date", "month").alias("period")).agg(
        F.count(F.lit(1)).alias("_rows"),
        (F.min("index_value") != F.max("index_value")).alias("_conflict"),
        (F.count(F.lit(1)) > F.count("index_value")).alias("_has_null"),
    )
    return per_month.groupBy("code").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("n_months"),
        (F.months_between(F.max("period"), F.min("period")).cast("bigint") + 1 - F.count(F.lit(1))).alias(
            "missing_months"
        ),
        F.count(F.when(F.col("_has_null"), F.lit(1))).alias("null_values"),
        F.count(F.when(F.col("_rows") > 1, F.lit(1))).alias("repeated_months"),
        F.count(F.when(F.col("_conflict"), F.lit(1))).alias("conflicting_months"),
    )
