"""Reference times, date ranges and filter values for the standard queries."""

from datetime import date, datetime, timedelta, timezone

NOW = datetime(2025, 4, 9, 10, 20, tzinfo=timezone.utc)
# Cutoff for stored readings; later data comes from the minute feed and live polls.
STORED_UNTIL = datetime(2025, 4, 9, 8, 0, tzinfo=timezone.utc)

# How often the replayed forecast service refits its tree models, in event time.
REFIT_PERIOD = timedelta(days=1)
COHORTS = 4

SAMPLE_STATION = "WX4100"
SAMPLE_DAY = date(2025, 3, 28)
HOLDOUT_START = date(2025, 4, 2)
CHECKED_MEASURES = {"a": "load_w", "rssi": "signal_dbm"}

BASE_URL = "https://energy.example"
EXPORTED_UNIT_NAMES = ["Kjølerom øst/vest", "Varmepumpe tak"]

# Local date ranges: start is inclusive, end is exclusive.
LAST_FOUR_WEEKS = {"start": date(2025, 3, 9), "end": date(2025, 4, 6)}
LAST_TWELVE_MONTHS = {"start": date(2024, 4, 6), "end": date(2025, 4, 6)}
LAST_CALENDAR_YEAR = {"start": date(2024, 1, 1), "end": date(2025, 1, 1)}
