"""Settings for the built-in queries. Operators and jobs take all of these as arguments."""

from datetime import UTC, datetime

RUN_TIME = datetime(2024, 2, 1, tzinfo=UTC)

CUMULATIVE_FIELDS = ("pulls", "stars", "total_users")
HISTOGRAM_FIELDS = ("open_issues", "active_users", "rank")
HISTOGRAM_BOUNDS = tuple(range(0, 101, 10))
