"""Default parameters of the jobs."""

from datetime import datetime, timezone

# Reference instant for cart expiry when a job is not given one.
DEFAULT_AS_OF = datetime(2025, 12, 1, 0, 0, 0, tzinfo=timezone.utc)
