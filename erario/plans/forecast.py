"""Forecasting each entity's ICMS a year ahead.

A forecast is a straight trend through the entity's last five years of
deseasonalised months, times the calendar month's seasonal factor.  The same
model, fitted a year earlier, forecasts the last twelve known months, which
shows how well it does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.numeric import ratio

#: Known months a forecast is fitted on, and the fewest it needs.
TRAINING_MONTHS = 60
LEAST_MONTHS = 24


def _month_number(period: Column) -> Column:
    return F.year(period) * 12 + F.month(period) - 1


def _models(series: DataFrame) -> DataFrame:
    """Trend and seasonal factors per entity, fitted up to a year before its last month and up to that month."""
    rows = series.filter(F.col("icms").isNotNull()).select(
        "entity_id", F.col("icms").cast("double").alias("v"), (F.col("t") - F.col("last")).alias("x"),
        F.explode(F.array(F.lit(True), F.lit(False))).alias("is_test"),
    )
    # x counts months from the origin: 0 is the last one known to the model.
    rows = rows.withColumn("x", F.when(F.col("is_test"), F.col("x") + 12).otherwise(F.col("x"))).filter("x <= 0")
    model = ["entity_id", "is_test"]
    newest = F.row_number().over(Window.partitionBy(*model).orderBy(F.desc("x")))
    rows = rows.withColumn("_n", newest).filter(F.col("_n") <= TRAINING_MONTHS)
    year, season = F.floor(-F.col("x") / 12), F.pmod(F.col("x"), F.lit(12))
    rows = rows.withColumns({"year": year, "season": season})
    rows = rows.withColumn("_r", ratio("v", F.avg("v").over(Window.partitionBy(*model, "year"))))
    factor = F.avg("_r").over(Window.partitionBy(*model, "season"))
    # Refunds can turn a factor negative; such a month has no usable season.
    rows = rows.withColumn("factor", F.when(factor > 0, factor).otherwise(1.0))
    level = F.col("v") / F.col("factor")
    return rows.groupBy(*model).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(level, F.col("x")).alias("slope"),
        F.regr_intercept(level, F.col("x")).alias("level"),
        F.map_from_entries(F.collect_set(F.struct("season", "factor"))).alias("factors"),
    )


def revenue_forecast(panel: DataFrame) -> DataFrame:
    """24 months per entity: its last twelve, forecast from what came before, and the next twelve.

    ``naive`` is the ICMS of the same month a year earlier.  An entity with
    fewer than 24 known months before a forecast's first month has none.
    All steps share one partitioning by entity, whose rows the calendar bounds.
    """
    series = panel.select("entity_id", "period", "icms").repartition("entity_id")
    series = series.withColumn("t", _month_number(F.col("period")))
    series = series.withColumn("last", F.max("t").over(Window.partitionBy("entity_id")))
    recent = F.when(F.col("t") > F.col("last") - 24, F.struct("t", "icms"))
    known = series.groupBy("entity_id").agg(
        F.max("period").alias("last_period"), F.max("t").alias("last"),
        F.map_from_entries(F.collect_list(recent)).alias("known"),
    )
    months = known.select("*", F.explode(F.sequence(F.lit(-11), F.lit(12))).alias("k"))
    months = months.withColumn("is_test", F.col("k") <= 0)
    joined = months.join(_models(series), ["entity_id", "is_test"], "left")
    ahead = F.when(F.col("is_test"), F.col("k") + 12).otherwise(F.col("k"))
    factor = F.coalesce(F.try_element_at("factors", F.pmod(ahead, F.lit(12))), F.lit(1.0))
    forecast = (F.col("level") + F.col("slope") * ahead) * factor
    return joined.select(
        "entity_id",
        F.add_months("last_period", F.col("k")).alias("period"),
        "is_test",
        F.try_element_at("known", F.col("last") + F.col("k")).alias("actual"),
        F.try_element_at("known", F.col("last") + F.col("k") - 12).alias("naive"),
        F.when(F.col("n") >= LEAST_MONTHS, forecast).alias("forecast"),
    )
