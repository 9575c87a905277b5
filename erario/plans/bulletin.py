"""Publishing the bulletin: every report section for all entities.

The cleaned panel is written once as a table under the work folder and read
back, which cuts its lineage (an executor lost later recomputes from that
table, not from the raw loads) and lets every section reuse it.  Each
section is then published as a snapshot table partitioned by state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario import presets
from erario.plans import analyses, panel, real
from erario.sinks.snapshots import publish, read_published
from erario.sources import prices


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def report_sections(
    clean: DataFrame, entities: DataFrame, price_index: DataFrame, lines: DataFrame
) -> dict[str, DataFrame]:
    """The five core report sections computed from a cleaned panel."""
    deflator = prices.price_deflator(price_index, presets.DEFLATOR_CODE, presets.DEFLATOR_AFTER_YEAR)
    return {
        "nominal_revenue": analyses.nominal_revenue(clean),
        "annual_tax_shares": analyses.annual_tax_shares(clean, presets.SHARES_AFTER),
        "sector_monthly": analyses.sector_monthly(clean, lines, presets.SECTOR_MONTHLY_AFTER),
        "nominal_index": analyses.nominal_index(clean, presets.INDEX_AFTER),
        "real_index": real.real_index(clean, deflator, presets.INDEX_AFTER),
    }


def bulletin_sections(
    clean: DataFrame, entities: DataFrame, price_index: DataFrame, lines: DataFrame
) -> dict[str, DataFrame]:
    """Every section of the bulletin, the core five first."""
    sections = report_sections(clean, entities, price_index, lines)
    deflator = prices.price_deflator(price_index, presets.DEFLATOR_CODE, presets.DEFLATOR_AFTER_YEAR)
    extra: dict[str, Callable[[], DataFrame]] = {
        "sector_quarterly": lambda: analyses.sector_quarterly(clean, lines, presets.SECTOR_QUARTERLY_AFTER),
        "sector_quarterly_shares": lambda: analyses.sector_quarterly_shares(clean, presets.SECTOR_QUARTERLY_AFTER),
        "monthly_change": lambda: analyses.monthly_change(clean, presets.CHANGE_AFTER),
        "nominal_index_pooled": lambda: analyses.nominal_index_pooled(clean, presets.INDEX_AFTER),
        "real_revenue": lambda: real.real_revenue(analyses.nominal_revenue(clean), deflator),
        "latest_growth": lambda: analyses.latest_growth(clean, presets.INDEX_AFTER),
        "real_index_pooled": lambda: real.real_index_pooled(clean, deflator, presets.INDEX_AFTER),
        "annual_index": lambda: analyses.annual_index(clean, presets.ANNUAL_INDEX_AFTER),
    }
    sections.update({name: build() for name, build in extra.items()})
    return sections


def with_state(section: DataFrame, entities: DataFrame) -> DataFrame:
    """The section with a ``state`` column, joined from the registry when absent."""
    if "state" in section.columns or "entity_id" not in section.columns:
        return section
    return section.join(entities.select("entity_id", "state"), "entity_id", "left")


def write_sections(
    spark: SparkSession, sections: dict[str, DataFrame], entities: DataFrame, folder: str
) -> DataFrame:
    """Publish each section under ``folder/<name>`` partitioned by state; report row counts.

    The returned counts are read back from the published tables.
    """
    counts = []
    for name, df in sections.items():
        table = with_state(df, entities)
        partition = ["state"] if "state" in table.columns else []
        publish(table, f"{folder.rstrip('/')}/{name}", partition)
        counts.append(
            read_published(spark, f"{folder.rstrip('/')}/{name}").groupBy().count().select(
                F.lit(name).alias("section"), F.col("count").alias("n_rows")
            )
        )
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def clean_panel_table(sheet: DataFrame, entities: DataFrame, path: str) -> DataFrame:
    """The cleaned panel written to ``path`` and read back."""
    return materialize(panel.clean_panel(sheet, entities), path)
