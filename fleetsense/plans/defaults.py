"""Standard parameters of the shipped reports.

The telemetry period of the standard tables ends at midnight UTC on 2026-03-05; reports that
look "now" are taken as of that moment unless a caller passes another time.
"""

AS_OF = "2026-03-05 00:00:00+00:00"
TELEMETRY_START = "2026-03-02 00:00:00+00:00"
FIRST_TICK = "2026-03-02 01:00:00+00:00"
LAST_TICK = "2026-03-05 00:00:00+00:00"

# Early warnings are given for every hour of the last day, learned from the days before.
LEARN_UNTIL = "2026-03-04 00:00:00+00:00"
LAST_CUT = "2026-03-04 23:00:00+00:00"

RELIABILITY_START = "2026-02-03 00:00:00+00:00"

# Dashboard defaults: the hot gateway's supply-air curve over six hours, one site, one asset.
SCAN_ASSET_CODE = "CTR-000000-HVAC_1"
SCAN_METRIC = "temp_supply_air"
SCAN_START = "2026-03-03 00:00:00+00:00"
SCAN_END = "2026-03-03 06:00:00+00:00"
HISTORY_ASSET_ID = 1
HISTORY_START = "2026-03-03 00:00:00+00:00"
HISTORY_END = "2026-03-04 00:00:00+00:00"
SITE_ID = 1

# Per-minute panels cover the last hour before AS_OF.
SERIES_METRICS = ["temp_supply_air", "vibration_level", "power_kw"]
SERIES_START = "2026-03-04 23:00:00+00:00"
SERIES_END = "2026-03-05 00:00:00+00:00"

PAGE_LIMIT = 100
MAX_PAGE_LIMIT = 500
