"""Small synthetic input tables that exercise the boundary conditions of every rule."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import MONDAY, make_arrow_table, timestamp_at, make_payload
from tests.test_collectors import CASES
from uptake import schemas
from uptake.operators.messages import DEFAULT_HOST

# The last two sort one way by code point and the other way by UTF-16 code unit.
NAMES = [None, "acme", "Acme", "ÉCO", "éco", "a b,c=d\\", "～", "𝒳"]
VALUES = [-10.5, 0, 0, 0.25, 10, 10, 10, 100, 100.5, 2**32 - 1, 2**32 + 1]
TIME_STEPS_SECONDS = [
    0,
    1,
    29,
    30,
    299,
    300,
    301,
    600,
    3600,
    10 * 3600,
    26 * 3600,
    48 * 3600,
]
EXTREME_TIMESTAMPS = [
    datetime(1, 1, 8),
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(2300, 1, 1),
    datetime(9999, 12, 30, 23, 59, 59),
]
FIELDS = {
    ("usage", "dockerhub"): ["pulls", "stars"],
    ("usage", "epel"): ["hits"],
    ("usage", None): ["pulls", "fetch_seconds"],
    ("social", "github"): ["stars", "open_issues"],
    ("social", "distrowatch"): ["rank"],
    ("social", "reddit"): [
        "total_users",
        "active_users",
        "monthly_active_users",
        "banned_users",
    ],
}


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    """Write all input tables to `output_dir` as Parquet files."""
    rng = random.Random(seed)
    targets, snapshots = _generate_targets_and_snapshots(rng)
    org_names = [name for name in NAMES if name]
    rows_by_table = {
        "points": _generate_points(rng),
        "messages": _generate_messages(rng),
        "countme": _generate_countme_rows(rng),
        "targets": targets,
        "snapshots": snapshots,
        "endpoints": [
            ("dockerhub", "https://x.example/{org}/{item}/{org}", True, True)
        ],
        "org_map": [(name, rng.choice([*org_names, ""])) for name in org_names[1:]],
        "metric_files": [],
        "archive_files": [],
    }
    for name, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(getattr(schemas, name.upper()), rows),
            output_dir / f"{name}.parquet",
        )


def _generate_timestamps(rng: random.Random, count: int):
    """Yield timestamps that often fall on or near period and timeout boundaries."""
    ts = timestamp_at(
        days=rng.choice([-43, -15, -1]), seconds=rng.choice([-301, -1, 0])
    )
    for _ in range(count):
        ts += timedelta(seconds=rng.choice(TIME_STEPS_SECONDS))
        yield rng.choice(EXTREME_TIMESTAMPS) if rng.random() < 0.01 else ts


def _generate_unique_ids(rng: random.Random, count: int) -> list[int]:
    return rng.sample(range(-(2**61), 2**61), count)


def _generate_points(rng: random.Random) -> list[tuple]:
    rows = [
        (
            measurement,
            host,
            platform,
            org,
            image,
            None,
            field,
            float(rng.choice(VALUES)),
            ts,
        )
        for (measurement, platform), fields in FIELDS.items()
        for org in NAMES
        for host, image in [
            (DEFAULT_HOST, None),
            (rng.choice([DEFAULT_HOST, "b"]), "all"),
        ]
        for ts in _generate_timestamps(rng, 120)
        for field in fields
        if rng.random() < 0.9
    ]
    points = [
        (*row, seq)
        for row, seq in zip(rows, _generate_unique_ids(rng, len(rows)), strict=True)
    ]
    return points + rng.sample(points, 500)


def _generate_messages(rng: random.Random) -> list[tuple]:
    topics = [
        f"stats/usage/dockerhub/{org or ''}/{n}"
        for org in NAMES
        for n in ("8", "base", "a/b")
    ]
    topics += [
        "stats/social/a",
        "stats/social/a:1",
        "stats/social/ ",
        "/stats/usage/a/b/c\n",
        "",
    ]
    messages = [
        (
            topic,
            make_payload(
                ts,
                **{
                    name: rng.choice([*VALUES, None, "7", True]) for name in field_names
                },
            ),
        )
        for topic in topics
        for ts in _generate_timestamps(rng, 60)
        for field_names in [
            rng.sample(["pulls", "stars", "rank", "Stars", "a b", ""], 3)
        ]
    ]
    messages += [
        (rng.choice(topics), payload)
        for payload in [None, "", "null", "{", "{}", "[1]"] * 9
    ]
    messages += rng.choices(messages, k=300) + [messages[0]] * 600
    return [
        (seq, *message, timestamp_at(rng.uniform(0, 40 * 86_400)))
        for message, seq in zip(
            messages, _generate_unique_ids(rng, len(messages)), strict=True
        )
    ]


def _generate_countme_rows(rng: random.Random) -> list[tuple]:
    column_choices = [
        [*NAMES, "", " ", "\tAcme\r\n", "acme%", "GNU/ Linux", "QWNtZSBMaW51eA=="],
        [None, "epel-8", "epel-8", "epel-08", "epel-9\n", "epel-٩"],
        [None, -1, 0, 1, 3, 4],
        [None, 0, 1, 1, -1, 2**40],
        *[[None, "", "  ", "\t", "x"]] * 3,
        [None, -1, 1],
    ]
    return [tuple(map(rng.choice, column_choices)) for _ in range(1500)]


def _generate_targets_and_snapshots(
    rng: random.Random,
) -> tuple[list[tuple], list[tuple]]:
    # DuckDB keeps the first value of a duplicate JSON key, so leave that case to the collector tests.
    cases = [case[:3] for case in CASES if (case[2] or "").count("pull_count") < 2]
    counts = dict.fromkeys(["forks", "open_issues_count", "stargazers_count"], 0)
    cases += [("github", None, json.dumps({**counts, "subscribers_count": None}))]
    cases += [
        ("epel", query, None) for query in ["", "%", "_", "%\\", "A%", "%ME\r_", "é__"]
    ]
    variants = [(org, *case) for case in cases for org in NAMES]
    targets = [
        (target_id, source, org, rng.choice(["8", "8", "8", "a/b", None]), query)
        for target_id, (org, source, query, _) in enumerate(variants[:-1])
    ]
    fetch_times = [
        MONDAY,
        timestamp_at(days=30),
        timestamp_at(-0.5, days=30),
        timestamp_at(days=31),
        timestamp_at(0.5, days=31),
    ]
    fetch_outcomes = [
        *[(200, None)] * 5,
        (299, None),
        (300, None),
        (None, None),
        (200, ""),
        (99, None),
    ]
    fetches = [
        (target_id, rng.choice(fetch_times), status, body, error)
        for target_id, (*_, body) in enumerate(variants)
        for status, error in rng.sample(fetch_outcomes, rng.randint(0, 3))
    ]
    fetches_with_ids = zip(
        _generate_unique_ids(rng, len(fetches)), fetches, strict=True
    )
    return targets, [(snapshot_id, *fetch) for snapshot_id, fetch in fetches_with_ids]
