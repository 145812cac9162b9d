"""The default reporting period.

Jobs take their dates as arguments instead of reading the system clock, so reruns are reproducible.
"""

from datetime import date, datetime

FIRST_MONTH = date(2024, 3, 1)
LAST_MONTH = date(2026, 2, 1)
AS_OF = date(2026, 3, 1)
RUN_TIME = datetime(2026, 3, 1)
