"""Evaluate multiple dashboard panel queries in a single scan of the store."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    get,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from uptake.functions.periods import period_start
from uptake.functions.text import render_template
from uptake.operators.aggregates import AGGREGATIONS, top_k_per_group
from uptake.operators.distribution import materialize
from uptake.operators.series import validate_step, current_points, series_filter
from uptake.schemas import series_key


@dataclass(frozen=True)
class Panel:
    """A chart definition: its point filter, time range and aggregations.

    Each series is downsampled using `within_step`. Series with the same `legend` are then combined
    into one line using `across_series`. If set, `top` keeps the N lines with the highest peaks.
    """

    dashboard: str
    title: str
    measurement: str
    field: str
    range: timedelta
    step: timedelta
    legend: str = ""
    tags: Mapping[str, str | Collection[str] | None] | None = None
    within_step: str = "last"
    across_series: str = "sum"
    top: int | None = None

    def __post_init__(self) -> None:
        validate_step(self.step)
        if self.within_step not in ("last", *AGGREGATIONS):
            raise ValueError(
                f"panel {self.title!r} cannot reduce steps by {self.within_step!r}"
            )
        if self.across_series not in AGGREGATIONS:
            raise ValueError(
                f"panel {self.title!r} cannot combine by {self.across_series!r}"
            )

    def shows(self, now: datetime) -> Column:
        """Return the filter condition for this panel's points."""
        return series_filter(
            self.measurement, self.field, now - self.range, now, self.tags or {}
        )


def evaluate_panels(
    log: DataFrame, panels: Sequence[Panel], now: datetime
) -> DataFrame:
    """Compute the `value` for each `dashboard`, `panel`, `legend` and `step_start`.

    Points are read and deduplicated once, then fanned out to every matching panel, so adding a
    panel requires no extra scan or shuffle.
    """

    def select_by_panel(values: Iterable[object]) -> Column:
        return get(array(*(lit(value) for value in values)), col("panel"))

    def aggregate(name: str) -> Column:
        return max_by("value", "ts") if name == "last" else AGGREGATIONS[name]("value")

    panel_assignments = (
        when(
            panel.shows(now),
            struct(
                lit(index).alias("panel"),
                render_template(panel.legend, absent="").alias("legend"),
                period_start("ts", panel.step).alias("step_start"),
            ),
        )
        for index, panel in enumerate(panels)
    )
    group_cols = ["panel", "legend", "step_start"]
    lines = (
        current_points(log.where(reduce(or_, (panel.shows(now) for panel in panels))))
        .select("*", inline(array(*panel_assignments)))
        .where(col("panel").isNotNull())
        .groupBy(*group_cols, *series_key(log))
        .agg(
            select_by_panel(aggregate(panel.within_step) for panel in panels).alias(
                "value"
            )
        )
        .groupBy(*group_cols)
        .agg(
            select_by_panel(aggregate(panel.across_series) for panel in panels).alias(
                "value"
            )
        )
    )
    if max_top_k := max(panel.top or 0 for panel in panels):
        lines = materialize(lines, "panel-lines")
        top_k = select_by_panel(panel.top for panel in panels)
        peaks = (
            lines.where(top_k > 0)
            .groupBy("panel", "legend")
            .agg(F.max("value").alias("peak"))
        )
        ranked = top_k_per_group(peaks, ["panel"], desc("peak"), ["legend"], max_top_k)
        top_lines = lines.join(
            ranked.where(col("rank") <= top_k), ["panel", "legend"], "left_semi"
        )
        lines = lines.where(top_k.isNull()).unionByName(top_lines)
    return lines.select(
        select_by_panel(panel.dashboard for panel in panels).alias("dashboard"),
        select_by_panel(panel.title for panel in panels).alias("panel"),
        "legend",
        "step_start",
        "value",
    )
