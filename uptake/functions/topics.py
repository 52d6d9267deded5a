"""Topic subscriptions and their mapping to measurements and tags."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, size, when

# Tags are extracted only if every topic level is non-empty and contains only these characters.
TAGGABLE_TOPIC = r"\A[A-Za-z0-9_.-]++(?:/[A-Za-z0-9_.-]++)*+\z"


@dataclass(frozen=True)
class Subscription:
    """A topic pattern and the measurement and tags it maps to.

    In `pattern`, + matches exactly one level. `tags` maps the trailing levels to tag names
    (platform, org, image or repo); None skips a level.
    """

    pattern: str
    measurement: str
    tags: tuple[str | None, ...]

    def matches(self, levels: Column) -> Column:
        """Return whether a topic, split into levels, matches this pattern."""
        pattern_levels = self.pattern.split("/")
        is_match = size(levels) == len(pattern_levels)
        for position, level in enumerate(pattern_levels):
            if level != "+":
                is_match &= get(levels, position) == level
        return is_match

    def position_of(self, tag: str) -> int | None:
        """Return a tag's negative level index (-1 is the last level), or None if it is absent."""
        return self.tags.index(tag) - len(self.tags) if tag in self.tags else None


# The topics that the collectors publish to.
SUBSCRIPTIONS = (
    Subscription("stats/usage/+/+/+", "usage", ("platform", "org", "image")),
    Subscription("stats/social/+", "social", ("platform",)),
    Subscription("stats/social/distrowatch/+", "social", ("platform", "org")),
    Subscription("stats/social/reddit/+", "social", ("platform", "org")),
    Subscription("stats/social/github/+/+", "social", ("platform", "org", "repo")),
)


def find_subscription_index(
    levels: Column, subscriptions: Sequence[Subscription]
) -> Column:
    """Return the index of the first subscription that matches a topic, or null if none does."""
    return coalesce(
        *(when(sub.matches(levels), index) for index, sub in enumerate(subscriptions))
    )
