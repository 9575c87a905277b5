"""Constants of the state fiscal bulletin.

The analyses take these as parameters; this module gathers the values the
bulletin uses so a job can be rerun with other cutoffs or corrections.
"""

from __future__ import annotations

import datetime as dt

# Portuguese three-letter month abbreviations, January to December.
MONTH_NAMES_PT = ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez"]

# Known source correction: IPVA and ITCD of March 2018 were exchanged for this state.
SWAP_CORRECTIONS = [("Campos Áureos", dt.date(2018, 3, 1))]

# Exclusive period cutoffs (a month must be strictly later).
PANEL_AFTER = dt.date(1999, 12, 1)
SHARES_AFTER = dt.date(2014, 12, 1)
CHANGE_AFTER = dt.date(2017, 11, 1)
INDEX_AFTER = dt.date(2018, 12, 1)
SECTOR_QUARTERLY_AFTER = dt.date(2018, 12, 1)
SECTOR_MONTHLY_AFTER = dt.date(2020, 12, 1)
# Yearly index: years after this month, based on the first full one.
ANNUAL_INDEX_AFTER = dt.date(2014, 12, 1)

# Inclusive band highlighted in the nominal revenue chart.
BAND_START = dt.date(2020, 1, 1)
BAND_END = dt.date(2020, 12, 1)

# Consumer price index used as deflator, and the year after which it is kept.
DEFLATOR_CODE = "IPC_AMPLO_M"
DEFLATOR_AFTER_YEAR = 1999
# Default month for reporting at a chosen month's prices.
REBASE_MONTH = dt.date(2019, 1, 1)

# A load is late when it arrives more than this many days after its month closed.
LATE_AFTER_DAYS = 90
# A revision is reported when it moves an entity-month's total by more than this fraction.
REVISION_ALERT_FRACTION = 0.05
# Default spacing of report calendars, in months.
CALENDAR_STEP_MONTHS = 3
# Default point in time for a restated (as-of) revenue table.
AS_OF = dt.datetime(2020, 1, 1)

# Default editions of the bulletin compared for restated figures.
EDITION_BEFORE = dt.datetime(2021, 4, 6)
EDITION_AFTER = dt.datetime(2022, 4, 6)
# Default state of the single-state bulletin.
BULLETIN_STATE = "Campos Áureos"

# Fixed maximum of the share bars.
BAR_MAX = 1.0
# First month of the rebased deflator series.
DEFLATOR_FIRST_MONTH = dt.date(2000, 1, 1)
