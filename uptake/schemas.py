"""Schema definitions and time series terminology.

A *series* is a measurement with its tags. A *point* is the value of one field of a series at one
timestamp, always at second precision. Tags are plain nullable string columns, so filters on them
are pushed down to the Parquet scan. Missing tags are null and compared with null-safe equality.
"""

from pyspark.sql import DataFrame

TOPIC_TAGS = ("platform", "org", "image", "repo")
TAGS = ("host", *TOPIC_TAGS)
SERIES = ("measurement", *TAGS)

SERIES_COLUMNS = ", ".join(f"{name} string" for name in SERIES)
POINTS = f"{SERIES_COLUMNS}, field string, value double, ts timestamp, seq bigint"
TARGETS = "target_id bigint, source string, org string, item string, query string"
ENDPOINTS = (
    "source string, url_template string, sends_agent boolean, needs_token boolean"
)
SNAPSHOTS = (
    "snapshot_id bigint, target_id bigint, fetched_at timestamp, "
    "status int, body string, error string"
)
COUNTME = (
    "os_name string, repo_tag string, weeknum int, hits bigint, "
    "os_version string, os_variant string, os_arch string, sys_age int"
)
MESSAGES = "seq bigint, topic string, payload string, received_at timestamp"
MESSAGE_COLUMNS = ("seq", "topic", "payload", "received_at")
ORG_MAP = "org string, project string"
METRIC_FILES = (
    "file_name string, origin_path string, modified_at timestamp, content string"
)
ARCHIVE_FILES = "path string, content string"


def series_key(points: DataFrame) -> list[str]:
    """Return the series key columns: all string columns except `field`.

    All operators therefore pick up user-added or renamed tags without them being declared.
    """
    return [
        name for name, dtype in points.dtypes if dtype == "string" and name != "field"
    ]


def tag_names(points: DataFrame) -> list[str]:
    """Return the tag columns: the series key without `measurement`."""
    return [name for name in series_key(points) if name != "measurement"]


def field_key(points: DataFrame) -> list[str]:
    """Return the key columns that identify one field of a series."""
    return [*series_key(points), "field"]
