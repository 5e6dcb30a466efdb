"""Default business dates and actor, used when the caller does not provide them.

Jobs never read the wall clock, so reruns are deterministic. Scheduled runs pass their own dates.
"""

from datetime import date, datetime

# The export date of the stored tables, and the cutoff timestamp of the feeds.
EXPORT_DATE = date(2024, 1, 15)
RUN_AT = datetime(2024, 2, 1)

SYSTEM_ACTOR = "system"
