"""Refresh dashboards that are provisioned as JSON files."""

import json
from collections.abc import Sequence
from datetime import datetime
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame

from uptake.functions.periods import parse_duration
from uptake.operators.panels import Panel, evaluate_panels
from uptake.sources.tables import Table, replace_table

BUNDLED_DASHBOARDS = files("uptake") / "dashboards"


def load_panels(dashboard_dir: Traversable = BUNDLED_DASHBOARDS) -> list[Panel]:
    """Recursively load the panels from every dashboard file in a directory."""
    panels = []
    for entry in sorted(dashboard_dir.iterdir(), key=lambda entry: entry.name):
        if entry.is_dir():
            panels += load_panels(entry)
        elif entry.name.endswith(".json"):
            dashboard = json.loads(entry.read_text(encoding="utf-8"))
            for panel in dashboard["panels"]:
                durations = {
                    name: parse_duration(panel[name]) for name in ("range", "step")
                }
                panels.append(Panel(dashboard["title"], **{**panel, **durations}))
    return panels


def refresh_dashboards(
    log: DataFrame, panels: Sequence[Panel], now: datetime, output_path: str
) -> Table:
    """Overwrite the table that backs the dashboards, updating all panels atomically."""
    if not panels or len({(panel.dashboard, panel.title) for panel in panels}) < len(
        panels
    ):
        raise ValueError(
            "there must be panels, with titles that differ within a dashboard"
        )
    return replace_table(evaluate_panels(log, panels, now), output_path)
