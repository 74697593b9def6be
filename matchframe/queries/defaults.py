"""Default dates and timestamps for queries. These are fixed and never read from the system clock."""

from datetime import date, datetime, timezone

# Cutoff dates for the stored tables and for the responses that landed after them.
AS_OF = date(2025, 3, 1)
LANDED_AS_OF = date(2025, 3, 15)
SEASON = "20242025"
SEASON_END = date(2025, 6, 30)
# Last refresh time of the stored form table.
FORM_BUILT_AT = datetime(2025, 2, 1, tzinfo=timezone.utc)
# Prediction request times: two an hour apart, one after all responses have landed, and one with no new data.
REQUEST_TIMES = [
    datetime(2025, 3, day, hour, tzinfo=timezone.utc)
    for day, hour in [(2, 12), (2, 13), (16, 12), (18, 12)]
]
