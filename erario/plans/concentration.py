"""How unevenly each state's revenue is spread over its entities.

Ranks and running sums go over all entities of a state, which may be a large part of the
registry.  Equal totals are counted together first, and totals are put in ranges: running
sums over the ranges, of which there are a few hundred whatever the number of entities, give
each range its start, so no task ever sorts a whole state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges for each doubling of the totals.
RANGES = 16


def revenue_concentration(annual: DataFrame) -> DataFrame:
    """Gini index and related figures per state and year, over entities with a total.

    ``gini`` is 0 if all entities have the same total and near 1 if one has nearly
    everything.  ``n_half`` is the least number of entities that together have half the total.
    Both are null if the sum of totals isn't positive.
    """
    group = ["state", "yr"]
    values = annual.where("total is not null").groupBy(*group, F.col("total").cast("decimal(38,2)").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    size = F.signum("v") * F.floor(F.log2(1 + F.abs(F.col("v").cast("double"))) * RANGES)
    values = values.withColumn("range", size.cast("int"))

    amount = (F.col("v") * F.col("c")).cast("decimal(38,2)")
    ranges = values.groupBy(*group, "range").agg(F.sum("c").alias("_c"), F.sum(amount).cast("decimal(38,2)").alias("_s"))
    below = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    ranges = ranges.select(
        *group, "range",
        F.coalesce(F.sum("_c").over(below), F.lit(0)).alias("c0"), F.coalesce(F.sum("_s").over(below), F.lit(0)).alias("s0"),
        F.sum("_c").over(whole).alias("n"), F.sum("_s").over(whole).cast("decimal(38,2)").alias("t"),
    )
    before = Window.partitionBy(*group, "range").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.withColumns({"_c": F.coalesce(F.sum("c").over(before), F.lit(0)), "_s": F.coalesce(F.sum(amount).over(before), F.lit(0))})
    ranked = ranked.join(ranges, [*group, "range"]).select(
        *group, "v", "c", "n", "t", (F.col("c0") + F.col("_c")).alias("r"), (F.col("s0") + F.col("_s")).cast("decimal(38,2)").alias("s")
    )
    # r entities have less than v each, s together; c have v; the others have more, d together.
    ranked = ranked.withColumn("d", (F.col("t") - F.col("s") - amount).cast("decimal(38,2)"))
    holds_half = F.expr("t > 0 and 2 * d < t and 2 * (d + v * c) >= t")
    half = F.when(holds_half, F.expr("n - r - c + cast((t - 2 * d + 2 * v - 0.01) div (2 * v) as bigint)"))

    def at(rank: str):
        return F.max(F.when(F.expr(f"r < {rank} and {rank} <= r + c"), F.col("v").cast("double")))

    weighted = F.sum(F.col("v").cast("double") * F.expr("c * (2D * r + c - n)"))
    return ranked.groupBy(*group, "n", "t").agg(
        ((at("(n + 1) div 2") + at("(n + 2) div 2")) / 2).alias("median_total"), weighted.alias("_w"), F.max(half).alias("n_half")
    ).select(
        *group, F.col("n").alias("n_entities"), F.col("t").alias("total"), "median_total",
        F.when(F.col("t") > 0, F.col("_w") / (F.col("n") * F.col("t").cast("double"))).alias("gini"), "n_half",
    )
