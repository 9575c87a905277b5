"""One ``(spark, folder)`` entry point per analysis.

``folder`` holds the input tables (``revenue_sheet.parquet``,
``tax_entities.parquet``, ``price_index.parquet``, ``revenue_lines.parquet``,
``sheet_files.parquet``).  Each job reads what it needs, applies the
bulletin's presets and returns a lazy DataFrame; jobs that publish tables
write them under the session's work folder (see :mod:`erario.session`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario import presets
from erario.functions.periods import month_from_parts
from erario.plans import analyses, breaks, bulletin, concentration, cube, figures, forecast, outliers, panel, quality, real, workbook_diff, workbook_load
from erario.schema import PANEL_COLUMNS
from erario.session import name_key, published_folder, work_folder
from erario.sinks.snapshots import publish, read_published
from erario.sinks.upsert import add_loads, read_current, unseen_loads
from erario.sources import prices, revenue, workbooks
from erario.sources.tables import (
    PRICE_INDEX,
    REVENUE_LINES,
    REVENUE_SHEET,
    SHEET_FILES,
    TAX_ENTITIES,
    read_table,
)


def _sheet(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REVENUE_SHEET)


def _entities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TAX_ENTITIES)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REVENUE_LINES)


def _prices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRICE_INDEX)


def _panel(spark: SparkSession, folder: str, after=presets.PANEL_AFTER) -> DataFrame:
    """The cleaned panel; a later cutoff of the analysis is applied at the scan.

    An analysis cutoff later than the panel's gives the same rows whether it
    is applied before or after versioning (both keep whole entity-months),
    and applied first it reaches Parquet as a year bound.
    """
    return panel.clean_panel(_sheet(spark, folder), _entities(spark, folder), after=max(after, presets.PANEL_AFTER))


def _deflator(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_deflator(_prices(spark, folder), presets.DEFLATOR_CODE, presets.DEFLATOR_AFTER_YEAR)


# --- loads and versions -------------------------------------------------------


def scan_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sheet rows with registry state and month date.

    The rejected rows are published to ``revenue_rejects`` under the work folder.
    """
    sheet, entities = _sheet(spark, folder), _entities(spark, folder)
    out = work_folder(spark, "scan_revenue")
    publish(revenue.revenue_rejects(sheet, entities), f"{out}/revenue_rejects")
    return revenue.scan_revenue(sheet, entities)


def revenue_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows failing validation, with the reason."""
    return revenue.revenue_rejects(_sheet(spark, folder), _entities(spark, folder))


def current_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version per entity-month over all loads.

    The table is kept under the work folder, one for each data folder.  A rerun adds the
    loads it hasn't seen; without new ones it writes nothing.
    """
    table = f"{published_folder(spark, 'current_revenue')}/{name_key(folder)}"
    add_loads(table, unseen_loads(spark, table, panel.sheet_versions(_sheet(spark, folder))))
    return read_current(spark, table, _entities(spark, folder))


def load_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The current revenue table with newer workbook exports and the months only they have.

    Publishes the merged table and, beside it, the files set aside for lacking a column.
    """
    files, lines, entities = _files(spark, folder), _lines(spark, folder), _entities(spark, folder)
    out = f"{published_folder(spark, 'load_workbooks')}/{name_key(folder)}"
    publish(workbooks.incomplete_files(files, lines), f"{out}/set_aside")
    parsed = workbooks.ingest_workbooks(files, lines, complete=True)
    publish(workbook_load.load_workbooks(parsed, panel.current_rows(_sheet(spark, folder), entities), entities), f"{out}/revenue")
    return read_published(spark, f"{out}/revenue")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SHEET_FILES)


def _ingest(spark: SparkSession, folder: str) -> str:
    """Parse the workbook exports and publish rows and quarantine; returns the output folder."""
    files, lines = _files(spark, folder), _lines(spark, folder)
    out = work_folder(spark, "ingest_workbooks")
    publish(workbooks.ingest_workbooks(files, lines), f"{out}/rows")
    publish(workbooks.sheet_rejects(files, lines), f"{out}/quarantine")
    return out


def ingest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows parsed from the raw workbook exports (read back from the published table)."""
    return read_published(spark, f"{_ingest(spark, folder)}/rows")


def sheet_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook lines and files the ingest could not read (read back from the quarantine)."""
    return read_published(spark, f"{_ingest(spark, folder)}/quarantine")


def workbook_sheet_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook revenue against the sheet's current values."""
    parsed = workbooks.ingest_workbooks(_files(spark, folder), _lines(spark, folder))
    return workbook_diff.workbook_sheet_diff(parsed, panel.current_rows(_sheet(spark, folder), _entities(spark, folder)))


def revenue_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The current table as it stood at ``presets.AS_OF``."""
    cur = panel.current_rows(_sheet(spark, folder), _entities(spark, folder), as_of=presets.AS_OF)
    return cur.select("entity_id", "state", "period", "icms", "ipva", "itcd", "other", "total", "loaded_at")


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Entity-months loaded in more than one version."""
    return panel.revision_history(_sheet(spark, folder), _entities(spark, folder))


def revision_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions that moved an entity-month's total by more than 5% of its first load."""
    return panel.revision_alerts(_sheet(spark, folder), _entities(spark, folder), presets.REVISION_ALERT_FRACTION)


def late_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Loads that arrived long after their month closed."""
    return panel.late_loads(_sheet(spark, folder), presets.LATE_AFTER_DAYS)


def clean_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned monthly panel for every entity."""
    return _panel(spark, folder)


def swap_correction(spark: SparkSession, folder: str) -> DataFrame:
    """The known IPVA/ITCD exchange, before and after."""
    return panel.swap_report(_sheet(spark, folder), _entities(spark, folder))


def swap_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """State-months whose IPVA and ITCD look exchanged at the source."""
    return panel.swap_suspects(_sheet(spark, folder), _entities(spark, folder))


# --- sums, shares, changes ----------------------------------------------------


def annual_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.annual_revenue(_panel(spark, folder))


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """How unevenly revenue is spread over the entities of each state and year."""
    return concentration.revenue_concentration(annual_revenue(spark, folder))


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by state, kind of entity, year and quarter, with every coarser level."""
    return cube.revenue_cube(_panel(spark, folder), _entities(spark, folder))


def quarterly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.quarterly_revenue(_panel(spark, folder))


def state_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.state_monthly_revenue(_panel(spark, folder))


def annual_revenue_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.annual_revenue_by_kind(_panel(spark, folder), _entities(spark, folder))


def annual_change(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.annual_change(_panel(spark, folder))


def quarterly_change(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.quarterly_change(_panel(spark, folder))


def monthly_change(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.monthly_change(_panel(spark, folder, presets.CHANGE_AFTER), presets.CHANGE_AFTER)


def annual_tax_shares(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.annual_tax_shares(_panel(spark, folder, presets.SHARES_AFTER), presets.SHARES_AFTER)


def annual_tax_shares_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.annual_tax_shares_by_state(_panel(spark, folder, presets.SHARES_AFTER), presets.SHARES_AFTER)


def quarterly_tax_shares(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.quarterly_tax_shares(_panel(spark, folder))


def entity_share_of_state(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.entity_share_of_state(_panel(spark, folder))


def sector_quarterly(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.sector_quarterly(
        _panel(spark, folder, presets.SECTOR_QUARTERLY_AFTER), _lines(spark, folder), presets.SECTOR_QUARTERLY_AFTER
    )


def sector_quarterly_pooled(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.sector_quarterly_pooled(
        _panel(spark, folder, presets.SECTOR_QUARTERLY_AFTER), _lines(spark, folder), presets.SECTOR_QUARTERLY_AFTER
    )


def sector_quarterly_shares(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.sector_quarterly_shares(_panel(spark, folder, presets.SECTOR_QUARTERLY_AFTER), presets.SECTOR_QUARTERLY_AFTER)


def sector_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.sector_monthly(
        _panel(spark, folder, presets.SECTOR_MONTHLY_AFTER), _lines(spark, folder), presets.SECTOR_MONTHLY_AFTER
    )


def sector_monthly_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """Stacked monthly sector ICMS of all entities together."""
    return analyses.sector_monthly_pooled(
        _panel(spark, folder, presets.SECTOR_MONTHLY_AFTER), _lines(spark, folder), presets.SECTOR_MONTHLY_AFTER
    )


def sector_share_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly sector shares with percent labels and bar lengths."""
    return analyses.sector_share_bars(sector_quarterly_shares(spark, folder), _lines(spark, folder))


def sector_monthly_shares(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.sector_monthly_shares(_panel(spark, folder), _lines(spark, folder))


def tax_stack_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.tax_stack_offsets(_panel(spark, folder))


# --- indices --------------------------------------------------------------------


def nominal_index(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.nominal_index(_panel(spark, folder, presets.INDEX_AFTER), presets.INDEX_AFTER)


def nominal_index_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.nominal_index_by_state(_panel(spark, folder, presets.INDEX_AFTER), presets.INDEX_AFTER)


def nominal_index_pooled(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.nominal_index_pooled(_panel(spark, folder, presets.INDEX_AFTER), presets.INDEX_AFTER)


def annual_index(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly nominal index per entity and tax, based on the first full year after 2014."""
    return analyses.annual_index(_panel(spark, folder, presets.ANNUAL_INDEX_AFTER), presets.ANNUAL_INDEX_AFTER)


def latest_real_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Inflation-adjusted growth of each tax up to its latest priced quarter."""
    return real.latest_real_growth(real_index(spark, folder))


def latest_growth(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.latest_growth(_panel(spark, folder, presets.INDEX_AFTER), presets.INDEX_AFTER)


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each entity's ICMS forecast for the next twelve months, and for its last twelve as a test."""
    return forecast.revenue_forecast(_panel(spark, folder))


# --- long tables and text -------------------------------------------------------


def nominal_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.nominal_revenue(_panel(spark, folder))


def revenue_lines_long(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.revenue_lines_long(_panel(spark, folder), _lines(spark, folder))


def pivot_tax_wide(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.pivot_tax_wide(nominal_revenue(spark, folder))


def sort_period_amount(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.sort_period_amount(nominal_revenue(spark, folder))


def format_amounts_br(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.format_amounts_br(nominal_revenue(spark, folder))


def format_percent_labels(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.format_percent_labels(annual_tax_shares(spark, folder))


def share_table_bars(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.share_table_bars(annual_tax_shares(spark, folder))


def period_labels(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.period_labels(_panel(spark, folder))


# --- checks and calendars ---------------------------------------------------------


def total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.total_reconciliation(_panel(spark, folder))


def sector_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.sector_reconciliation(_panel(spark, folder))


def period_extent(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.period_extent(_panel(spark, folder))


def missing_months(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.missing_months(_panel(spark, folder))


def period_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.period_calendar(_panel(spark, folder), presets.CALENDAR_STEP_MONTHS)


def latest_period_rows(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.latest_period_rows(_panel(spark, folder))


def series_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of steady growth in each entity's ICMS and the steps between them."""
    return breaks.series_breaks(_panel(spark, folder))


def outlier_months(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts to check before publication: their yearly growth is unusual for the entity and tax."""
    return outliers.outlier_months(_panel(spark, folder))


def month_label_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.month_label_check(_sheet(spark, folder))


def state_name_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.state_name_check(_sheet(spark, folder), _entities(spark, folder))


# --- prices -------------------------------------------------------------------------


def scan_price_series(spark: SparkSession, folder: str) -> DataFrame:
    return prices.scan_price_series(_prices(spark, folder))


def price_index_check(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_index_check(_prices(spark, folder))


def price_deflator(spark: SparkSession, folder: str) -> DataFrame:
    return _deflator(spark, folder)


def deflator_rebased(spark: SparkSession, folder: str) -> DataFrame:
    return prices.rebased_deflator(
        _prices(spark, folder), presets.DEFLATOR_CODE, presets.REBASE_MONTH, presets.DEFLATOR_FIRST_MONTH
    )


def real_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return real.real_revenue(nominal_revenue(spark, folder), _deflator(spark, folder))


def provisional_real_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Real revenue with the latest known price where a month has none yet."""
    months = _sheet(spark, folder).select(month_from_parts("yr", "mo").alias("period")).distinct()
    return real.provisional_real_revenue(nominal_revenue(spark, folder), _deflator(spark, folder), months)


def real_index(spark: SparkSession, folder: str) -> DataFrame:
    return real.real_index(_panel(spark, folder, presets.INDEX_AFTER), _deflator(spark, folder), presets.INDEX_AFTER)


def real_index_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly real index with all entities pooled: deflate monthly, sum per quarter, rebase."""
    return real.real_index_pooled(
        _panel(spark, folder, presets.INDEX_AFTER), _deflator(spark, folder), presets.INDEX_AFTER
    )


def real_index_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return real.real_index_by_state(
        _panel(spark, folder, presets.INDEX_AFTER), _deflator(spark, folder), presets.INDEX_AFTER
    )


def real_annual_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return real.real_annual_revenue(_panel(spark, folder), _deflator(spark, folder))


def real_sector_quarterly(spark: SparkSession, folder: str) -> DataFrame:
    return real.real_sector_quarterly(
        _panel(spark, folder, presets.SECTOR_QUARTERLY_AFTER), _deflator(spark, folder), _lines(spark, folder),
        presets.SECTOR_QUARTERLY_AFTER,
    )


def real_monthly_change(spark: SparkSession, folder: str) -> DataFrame:
    return real.real_monthly_change(
        _panel(spark, folder, presets.CHANGE_AFTER), _deflator(spark, folder), presets.CHANGE_AFTER
    )


# --- publishing ---------------------------------------------------------------------


def write_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the five core sections in place of the last ones; one row per section with its count."""
    entities = _entities(spark, folder)
    panel_path = f"{work_folder(spark, 'report_tables')}/panel"
    clean = bulletin.clean_panel_table(_sheet(spark, folder), entities, panel_path)
    sections = bulletin.report_sections(clean, entities, _prices(spark, folder), _lines(spark, folder))
    return bulletin.write_sections(spark, sections, entities, f"{published_folder(spark, 'report_tables')}/{name_key(folder)}")


def fiscal_bulletin(spark: SparkSession, folder: str) -> DataFrame:
    """The whole bulletin: clean once, publish every section, report the counts."""
    entities = _entities(spark, folder)
    panel_path = f"{work_folder(spark, 'fiscal_bulletin')}/panel"
    clean = bulletin.clean_panel_table(_sheet(spark, folder), entities, panel_path)
    sections = bulletin.bulletin_sections(clean, entities, _prices(spark, folder), _lines(spark, folder))
    return bulletin.write_sections(spark, sections, entities, f"{published_folder(spark, 'fiscal_bulletin')}/{name_key(folder)}")


def state_bulletin(spark: SparkSession, folder: str, state: str = presets.BULLETIN_STATE) -> DataFrame:
    """Every figure of one state's bulletin in long form, each section published as a table.

    Only the loads of the state's registered entities are read into the panel.
    """
    entities = _entities(spark, folder).filter(F.col("state") == state)
    sheet = _sheet(spark, folder).join(entities.select("entity_id"), "entity_id", "left_semi")
    clean = bulletin.clean_panel_table(sheet, entities, f"{work_folder(spark, 'state_bulletin')}/panel")
    sections = figures.section_figures(clean, _deflator(spark, folder), _lines(spark, folder))
    out = f"{published_folder(spark, 'state_bulletin')}/{name_key(f'{folder} {state}')}"
    for name in figures.STATE_SECTIONS:
        publish(sections[name], f"{out}/{name}")
    return figures.stacked({name: read_published(spark, f"{out}/{name}") for name in figures.STATE_SECTIONS})


def restated_figures(
    spark: SparkSession, folder: str, before: dt.datetime = presets.EDITION_BEFORE, after: dt.datetime = presets.EDITION_AFTER
) -> DataFrame:
    """Published figures that loads between two editions of the bulletin changed.

    One read of the sheet gives both editions' panels, side by side in one table.  Sections
    of monthly amounts are compared for revised months only.
    """
    sheet, entities = _sheet(spark, folder), _entities(spark, folder)
    deflator, lines = _deflator(spark, folder), _lines(spark, folder)
    early, late = sorted([before, after])
    clean = panel.clean_panel(sheet, entities, as_of=late, also_as_of=early)
    both = bulletin.materialize(clean, f"{work_folder(spark, 'restated_figures')}/panels")

    def edition(as_of: dt.datetime) -> DataFrame:
        def sections(rows: DataFrame) -> dict[str, DataFrame]:
            stated = panel.earlier_panel(rows) if as_of == early else rows.select(PANEL_COLUMNS)
            return figures.section_figures(stated, deflator, lines, amount="amount")

        revised, whole = sections(both.filter("is_revised")), sections(both)
        return figures.stacked({name: (revised if name in figures.MONTHLY_SECTIONS else whole)[name] for name in figures.EDITION_SECTIONS})

    return figures.restated(edition(before), edition(after))
