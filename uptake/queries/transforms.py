"""Queries that reshape, relabel or clean rows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, map_keys, replace, upper

from uptake.functions import paths, text
from uptake.operators import conversions, labels, messages, reshape
from uptake.operators.labels import Relabelling, RewriteRule
from uptake.operators.reshape import Metric
from uptake.operators.series import current_points
from uptake.sources.inputs import Inputs

PUBLISHED_COUNTERS = (
    "pulls",
    "stars",
    "hits",
    "forks",
    "open_issues",
    "subscribers",
    "total_users",
    "active_users",
    "monthly_active_users",
    "banned_users",
    "rank",
)

# The first rule normalizes the topic; the rest extract tags from usage topics.
TOPIC_RULES = (
    RewriteRule("topic", r"^/+| +$", ""),
    RewriteRule("topic", r"^stats/usage/(\w+)/\w+/\w+/?$", "$1", into="platform"),
    RewriteRule("topic", r"stats/usage/.*/(.*)/.*", "$1", into="org"),
    RewriteRule("topic", r"stats/usage/.*/.*/(.*)", "$1", into="image"),
)


def merge_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge points with the same series and timestamp into one multi-field metric."""
    metrics = reshape.merge_fields(current_points(Inputs(spark, data_dir).points))
    field_arrays = {
        "field_names": map_keys("fields"),
        "field_values": F.map_values("fields"),
    }
    return metrics.withColumns(field_arrays).drop("fields")


def pivot_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the store into a wide table with one column per published counter."""
    return reshape.pivot_fields(Inputs(spark, data_dir).points, PUBLISHED_COUNTERS)


def add_active_share(metric: Metric, unwanted_field: str) -> Metric | None:
    """Example UDF: drop metrics with no platform, remove one field and derive `active_share`."""
    if metric.tags["platform"] is None:
        return None
    fields = metric.fields
    fields.pop(unwanted_field, None)
    if "active_users" in fields and fields.get("total_users", 0) > 0:
        fields["active_share"] = fields["active_users"] / fields["total_users"]
    return metric


def apply_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a user-defined Python function to each metric."""
    points = current_points(Inputs(spark, data_dir).points)
    return reshape.apply_function(
        points, add_active_share, {"unwanted_field": "fetch_seconds"}
    )


def date_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each point with its month, an offset local hour and Unix timestamps."""
    return (
        Inputs(spark, data_dir)
        .points.select("seq", "field", "ts")
        .transform(labels.date_tag, "month", "MMM")
        .transform(
            labels.date_tag,
            "local_hour",
            "yyyy-MM-dd HH",
            offset=timedelta(minutes=30),
            zone="America/Los_Angeles",
        )
        .transform(labels.date_tag, "unix_s", "unix")
        .transform(labels.date_tag, "unix_ms", "unix_ms")
        .transform(labels.date_tag, "unix_us", "unix_us")
        .transform(labels.date_tag, "unix_ns", "unix_ns")
    )


def map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map orgs to projects, keeping unmapped orgs in one column and using 'other' in a second."""
    inputs = Inputs(spark, data_dir)
    column_defaults = {"project": None, "project_or_default": "other"}
    points = inputs.points.select("seq", "field", "org")
    return labels.map_values(points, "org", inputs.org_map, column_defaults)


def relabel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate points to new names and add relabelled copies of the GitHub points."""
    migration = Relabelling(
        measurements={"usage": "adoption"},
        tags={"org": "owner"},
        fields={"pulls": "downloads"},
        set_tags={"env": "prod"},
    )
    mirror = Relabelling(prefix="code_", suffix="_copy", set_tags={"env": "mirror"})
    migrated = labels.relabel(Inputs(spark, data_dir).points, migration)
    return labels.add_copies(migrated, col("platform") == "github", mirror)


def limit_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit each point to three tags, prioritizing platform and org."""
    return labels.limit_tags(
        Inputs(spark, data_dir).points, limit=3, keep=["platform", "org"]
    )


def compose_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a legend label for each point from its tags."""
    template = "{host}:{platform}.{org}.{image}{repo}"
    labelled = labels.compose_tag(Inputs(spark, data_dir).points, "label", template)
    return labelled.select("seq", "field", "label")


def convert_tags_and_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the feed's `rank` field to a tag, and numeric `image` tags to a `version` field."""
    decoded = messages.decode(Inputs(spark, data_dir).messages)
    return (
        messages.select_stored_metrics(messages.filter_accepted(decoded))
        .transform(conversions.field_to_tag, "rank")
        .transform(conversions.tag_to_field, "image", "version")
        .transform(reshape.split_fields)
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast selected payload members, including string values, to numbers and booleans."""
    member_patterns = ["pulls", "hits", "ok", "*_users", "c*"]
    return conversions.cast_members(Inputs(spark, data_dir).messages, member_patterns)


def regex_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize topics and extract tags from them using a sequence of regex rules."""
    return labels.rewrite(
        Inputs(spark, data_dir).messages.select("seq", "topic"), TOPIC_RULES
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing dimensions and counts in the weekly hits so reports do not drop rows."""
    os_defaults = dict.fromkeys(
        ["os_name", "os_version", "os_variant", "os_arch"], "unknown"
    )
    defaults = {**os_defaults, "hits": 0, "sys_age": -1}
    return labels.fill_defaults(Inputs(spark, data_dir).countme, defaults)


def normalize_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each string normalization function to the distinct reported OS names."""
    names = Inputs(spark, data_dir).countme.select("os_name").dropna().distinct()
    name = col("os_name")
    trimmed = text.trim(col("os_name"))
    return names.withColumns(
        {
            "left_trimmed": text.trim_left(name, "\t"),
            "right_trimmed": text.trim_right(name, "\r\n"),
            "trimmed": trimmed,
            "upper_name": upper(trimmed),
            "lower_name": lower(trimmed),
            "title_name": text.title_case(trimmed),
            "bare_name": text.remove_suffix(
                text.remove_prefix(trimmed, "GNU/"), " Linux"
            ),
            "replaced": replace(trimmed, lit(":"), lit("_")),
            "short_name": trimmed.substr(1, 10),
            "decoded": text.decode_base64(trimmed),
        }
    )


def path_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive basename, dirname, stem and relative path tags from each file's origin path."""
    files = Inputs(spark, data_dir).metric_files
    clean_path = col("clean")
    return (
        files.select(
            "file_name", paths.normalize_separators(files.origin_path).alias("slashed")
        )
        .withColumn("clean", paths.normalize_path(col("slashed")))
        .withColumns(
            {
                "basename": paths.basename(clean_path),
                "dirname": paths.dirname(clean_path),
                "stem": paths.stem(clean_path),
                "rel_path": paths.relative_to(clean_path, "/var/log"),
            }
        )
    )
