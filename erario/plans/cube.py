"""Revenue at every level of detail at once, for dashboards that drill down.

The panel is first summed by state, kind of entity and quarter.  All coarser levels are
made from that small table, so the revenue sheet is read and shuffled once.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.schema import MONEY_SUM

PLACES = [["state", "kind"], ["state"], ["kind"], []]
SPANS = [["yr", "quarter"], ["yr"], []]


def revenue_cube(panel: DataFrame, entities: DataFrame) -> DataFrame:
    """ICMS and total revenue for each combination of a place and a span of time.

    ``place`` is ``state and kind``, ``state``, ``kind`` or ``all``, and ``span`` is ``quarter``,
    ``year`` or ``all``; they tell a level's sum over all kinds from the sum of entities whose
    kind is null.  Amounts are sums of what was reported, null if nothing was; ``n_months`` counts entity-months
    and ``n_missing`` those without a total.
    """
    kinds = entities.select("entity_id", "kind")
    by = ["state", "kind", "yr", "quarter"]
    quarters = panel.join(kinds, "entity_id").groupBy("state", "kind", F.year("period").alias("yr"), F.quarter("period").alias("quarter"))
    finest = quarters.agg(
        F.sum("icms").alias("icms"), F.sum("total").alias("total"),
        F.count(F.lit(1)).alias("n_months"), F.count_if(F.col("total").isNull()).alias("n_missing"),
    )
    levels = [[F.col(c) for c in place + span] for place, span in product(PLACES, SPANS)]
    has_state, has_kind = F.grouping("state") == 0, F.grouping("kind") == 0
    place = F.when(has_state & has_kind, "state and kind").when(has_state, "state").when(has_kind, "kind").otherwise("all")
    span = F.when(F.grouping("quarter") == 0, "quarter").when(F.grouping("yr") == 0, "year").otherwise("all")
    return finest.groupingSets(levels, *by).agg(
        place.alias("place"), span.alias("span"),
        *[F.sum(c).cast(MONEY_SUM).alias(c) for c in ("icms", "total")],
        *[F.sum(c).alias(c) for c in ("n_months", "n_missing")],
    ).select("place", "span", *by, "icms", "total", "n_months", "n_missing")
