"""From raw loads to the cleaned monthly panel.

Plan shape of the cleaned panel: the sheet scan is filtered (valid month,
cutoff; the year bound reaches Parquet) and the latest row per entity-month
is kept by one aggregation that combines repeats and older versions
map-side, so each map task shuffles at most one row per entity-month.

Tables that also count versions (current revenue, revision history) collapse
repeats of a load first, hash-partition the versions by ``entity_id`` and
keep the latest per entity-month there, so per-entity windows downstream
reuse that partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.numeric import ratio, relative_change
from erario.functions.periods import month_from_parts
from erario.operators.versions import latest_rows, latest_versions, load_versions, version_summary
from erario.presets import PANEL_AFTER, SWAP_CORRECTIONS
from erario.schema import KEY, MEASURES
from erario.sources.revenue import checked_sheet, period_after, registry, valid_month


def sheet_rows(
    sheet: DataFrame,
    after: dt.date | None = None,
    as_of: dt.datetime | None = None,
    values: Sequence[str] = MEASURES,
) -> DataFrame:
    """Valid-month sheet rows as ``entity_id, period, loaded_at, values``."""
    sheet = checked_sheet(sheet)
    rows = sheet.filter(valid_month() & period_after(after))
    if as_of is not None:
        rows = rows.filter(F.col("loaded_at") <= F.lit(as_of))
    return rows.select("entity_id", month_from_parts("yr", "mo").alias("period"), "loaded_at", *values)


def sheet_versions(
    sheet: DataFrame,
    after: dt.date | None = None,
    as_of: dt.datetime | None = None,
    values: Sequence[str] = MEASURES,
) -> DataFrame:
    """One row per ``(entity_id, period, loaded_at)`` of valid-month sheet rows."""
    return load_versions(sheet_rows(sheet, after, as_of, values), KEY, values)


def current_versions(
    sheet: DataFrame,
    entities: DataFrame,
    after: dt.date | None = None,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Latest version per known entity-month, with registry state and ``n_versions``.

    Hash-partitioned by ``entity_id``.
    """
    versions = sheet_versions(sheet, after, as_of)
    latest = latest_versions(versions, KEY, MEASURES, cluster_by=["entity_id"])
    return latest.join(registry(entities), "entity_id", "inner").select(
        "entity_id", F.col("_registry_state").alias("state"), "period", *MEASURES, "loaded_at", "n_versions"
    )


def current_rows(
    sheet: DataFrame,
    entities: DataFrame,
    after: dt.date | None = None,
    as_of: dt.datetime | None = None,
    also_as_of: dt.datetime | None = None,
) -> DataFrame:
    """Latest version per known entity-month, without a version count.

    The same rows as :func:`current_versions`, found by one aggregation that
    combines repeats and older versions map-side; hash-partitioned by
    ``(entity_id, period)``.  With ``also_as_of`` the columns ``was_<name>``
    hold the version that was the latest at that earlier time.
    """
    # Two editions are stored to be read several times: sorted by month, readers skip the months before their first.
    key = KEY if also_as_of is None else KEY[::-1]
    latest = latest_rows(sheet_rows(sheet, after, as_of), key, MEASURES, also_as_of=also_as_of)
    earlier = [] if also_as_of is None else [f"was_{c}" for c in (*MEASURES, "loaded_at")]
    return latest.join(registry(entities), "entity_id", "inner").select(
        "entity_id", F.col("_registry_state").alias("state"), "period", *MEASURES, "loaded_at", *earlier
    )


def correction_match(corrections: Sequence[tuple[str, dt.date]]) -> Column:
    """True on rows named by a ``(state, month)`` correction."""
    cond = F.lit(False)
    for state, month in corrections:
        cond = cond | ((F.col("state") == F.lit(state)) & (F.col("period") == F.lit(month)))
    return cond


def apply_swap(df: DataFrame, corrections: Sequence[tuple[str, dt.date]], a: str = "ipva", b: str = "itcd") -> DataFrame:
    """Exchange columns ``a`` and ``b`` on the corrected rows (nulls move too).

    Both new values read the old ones, so applying the swap twice restores
    the input.
    """
    hit = correction_match(corrections)
    return df.withColumns(
        {a: F.when(hit, F.col(b)).otherwise(F.col(a)), b: F.when(hit, F.col(a)).otherwise(F.col(b))}
    )


def clean_panel(
    sheet: DataFrame,
    entities: DataFrame,
    after: dt.date = PANEL_AFTER,
    corrections: Sequence[tuple[str, dt.date]] = SWAP_CORRECTIONS,
    as_of: dt.datetime | None = None,
    also_as_of: dt.datetime | None = None,
) -> DataFrame:
    """Current version per entity-month after ``after``, with the source corrections applied.

    With ``as_of`` only loads up to that time count.  With ``also_as_of``, an
    earlier time, the same rows hold the panel of that time too, which
    :func:`earlier_panel` takes out: two editions for one read of the sheet.

    Unlike :func:`current_versions` it needs no version count, so the latest
    row is found in one aggregation that combines repeats map-side.
    """
    current = apply_swap(current_rows(sheet, entities, after, as_of, also_as_of), corrections)
    if also_as_of is None:
        return current.select("entity_id", "state", "period", *MEASURES)
    was = [f"was_{c}" for c in MEASURES]
    revised = reduce(or_, [~F.col(c).eqNullSafe(F.col(w)) for c, w in zip(MEASURES, was)])
    return apply_swap(current, corrections, "was_ipva", "was_itcd").select(
        "entity_id", "state", "period", *MEASURES, *was,
        F.col("was_loaded_at").isNotNull().alias("was_reported"), revised.alias("is_revised"),
    )


def earlier_panel(both: DataFrame) -> DataFrame:
    """The panel at the time ``also_as_of`` that :func:`clean_panel` was given."""
    return both.filter("was_reported").select("entity_id", "state", "period", *[F.col(f"was_{c}").alias(c) for c in MEASURES])


def swap_report(
    sheet: DataFrame,
    entities: DataFrame,
    corrections: Sequence[tuple[str, dt.date]] = SWAP_CORRECTIONS,
) -> DataFrame:
    """Entity-months touched by a correction, with IPVA and ITCD before and after."""
    years = sorted({month.year for _, month in corrections})
    current = current_rows(sheet.filter(F.col("yr").isin(years)), entities).filter(correction_match(corrections))
    before = current.withColumns({"ipva_before": F.col("ipva"), "itcd_before": F.col("itcd")})
    return apply_swap(before, corrections).select(
        "entity_id", "period", "ipva_before", "itcd_before",
        F.col("ipva").alias("ipva_after"), F.col("itcd").alias("itcd_after"),
    )


def swap_suspects(
    sheet: DataFrame,
    entities: DataFrame,
    after: dt.date = PANEL_AFTER,
    corrections: Sequence[tuple[str, dt.date]] = SWAP_CORRECTIONS,
) -> DataFrame:
    """State-months where most entities report more ITCD than IPVA, as if the two were exchanged.

    ``n_compared`` counts the entities with both values and ``n_exceeding``
    those whose ITCD is greater; ``is_listed`` marks known corrections.
    """
    both = F.col("ipva").isNotNull() & F.col("itcd").isNotNull()
    counts = current_rows(sheet, entities, after).groupBy("state", "period").agg(
        F.count_if(both).alias("n_compared"), F.count_if(F.col("itcd") > F.col("ipva")).alias("n_exceeding")
    )
    suspects = counts.filter(F.col("n_exceeding") * 2 > F.col("n_compared"))
    return suspects.withColumn("is_listed", correction_match(corrections))


def revision_history(sheet: DataFrame, entities: DataFrame) -> DataFrame:
    """Known entity-months loaded in more than one version."""
    versions = sheet_versions(sheet)
    summary = version_summary(versions, KEY, "total").filter(F.col("n_versions") >= 2)
    known = entities.select("entity_id").distinct()
    return summary.join(known, "entity_id", "left_semi").select(
        *KEY,
        "n_versions",
        "first_loaded_at",
        "last_loaded_at",
        "total_first",
        "total_last",
        (F.col("total_last") - F.col("total_first")).cast("decimal(23,2)").alias("total_change"),
    )


def revision_alerts(sheet: DataFrame, entities: DataFrame, fraction: float) -> DataFrame:
    """Revisions whose last load moved the total by more than ``fraction`` of the first load's.

    The rows of :func:`revision_history` with ``relative_change = (last -
    first) / |first|``.  A revision from a zero or null first total, or to a
    null last one, has no relative change and is reported whenever the two
    totals differ.  Only aggregates are involved, so the result does not
    depend on the order loads arrived in and a key with many versions is
    combined map-side.
    """
    history = revision_history(sheet, entities)
    change = ratio(F.col("total_change"), F.abs(F.col("total_first")))
    differs = ~F.col("total_last").eqNullSafe(F.col("total_first"))
    alert = F.coalesce(F.abs(change) > F.lit(fraction), differs)
    return history.withColumn("relative_change", change).filter(alert)


def version_steps(versions: DataFrame) -> DataFrame:
    """Each version but an entity-month's first, with the total of the version before.

    ``versions`` holds one row per entity-month and load time.
    """
    before = F.lag("total").over(Window.partitionBy(*KEY).orderBy("loaded_at"))
    position = F.row_number().over(Window.partitionBy(*KEY).orderBy("loaded_at"))
    steps = versions.select(*KEY, "loaded_at", before.alias("total_before"), "total", position.alias("_n"))
    return steps.filter(F.col("_n") > 1).drop("_n")


def revision_steps(steps: DataFrame, fraction: Decimal) -> DataFrame:
    """The :func:`version_steps` that moved the total by more than ``fraction`` of the one before.

    A total that appears or disappears counts too; the comparison is exact in decimals.
    """
    moved = F.abs(F.col("total") - F.col("total_before")) > F.lit(fraction) * F.abs(F.col("total_before"))
    one_null = F.col("total").isNull() != F.col("total_before").isNull()
    return steps.filter(F.coalesce(moved, one_null)).select(
        *KEY, "loaded_at", "total_before", "total", relative_change("total", "total_before").alias("relative_change")
    )


def late_loads(sheet: DataFrame, late_after_days: int) -> DataFrame:
    """Distinct loads that arrived more than ``late_after_days`` after their month closed."""
    sheet = checked_sheet(sheet)
    period = month_from_parts("yr", "mo")
    days_late = F.datediff(F.to_date("loaded_at"), F.add_months(period, 1))
    late = sheet.filter(valid_month()).select(
        "entity_id", period.alias("period"), "loaded_at", days_late.alias("days_late"), *MEASURES
    ).filter(F.col("days_late") > late_after_days)
    versions = load_versions(late, [*KEY, "days_late"], MEASURES)
    return versions.select(*KEY, "loaded_at", F.col("days_late").cast("int"), "total")
