"""End-to-end tests for CLI subcommands, chained as they would be in a deployment."""

import shlex

import pytest

from tests.support import timestamp_at, make_point_log, make_point, collect_rows
from uptake import cli
from uptake.operators.series import current_points
from uptake.plans.maintenance import load_points
from uptake.sources.point_store import PointStore
from uptake.sources.tables import Table

RUN_TIME_ARG = "--run-time 2024-02-01"


@pytest.fixture
def run(spark, tiny_data_dir, tmp_path):
    """Return a CLI runner that expands DATA to the sample directory and ~ to `tmp_path`."""

    def run_command(line):
        args = shlex.split(line)
        cli.main(
            [
                arg.replace("DATA", tiny_data_dir).replace("~", str(tmp_path))
                for arg in args
            ],
            spark,
        )

    return run_command


@pytest.mark.parametrize("name", [command.name for command in cli.COMMANDS])
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert f"uptake {name}" in capsys.readouterr().out


def test_pipeline_from_targets_to_dashboards(spark, run, tmp_path, capsys):
    run(f"fetch --data DATA --offline --output ~/fetched {RUN_TIME_ARG}")
    run(
        f"collect --data DATA --table snapshots=~/fetched --feed ~/feed --quarantine ~/bad {RUN_TIME_ARG}"
    )
    run(
        "stream-ingest --feed ~/feed --store ~/live --quarantine ~/q1 --checkpoint ~/saved --drain"
    )
    run("ingest --feed ~/feed --store ~/store --quarantine ~/q2")
    stream_store, batch_store = (
        PointStore(spark, tmp_path / name) for name in ("live", "store")
    )
    assert (
        collect_rows(stream_store.points()) == collect_rows(batch_store.points()) != []
    )

    run("rollup --store ~/store --output ~/daily")
    run("merge --feed ~/feed --store ~/store --quarantine ~/q2 --rollup ~/daily")
    run("compact --store ~/store")
    assert collect_rows(batch_store.points().drop("seq")) == collect_rows(
        current_points(stream_store.points()).drop("seq")
    )
    run("tidy ~/store")
    assert capsys.readouterr().out.count("/_retired/") == 2

    run(
        "read --store ~/store --measurement usage --field hits --start 2024-01-01 --step 1d"
    )
    run("sql 'SELECT DISTINCT platform FROM points' --store ~/store")
    stdout = capsys.readouterr().out
    assert "step_start" in stdout and "dockerhub" in stdout
    run("dashboards --store ~/store --output ~/charts --run-time 2024-02-02")
    run("archive --store ~/store --output ~/archive --quarantine ~/q3")
    run("restore ~/archive --store ~/restored --quarantine ~/q4")
    restored_df = PointStore(spark, tmp_path / "restored").points()
    assert collect_rows(restored_df.drop("seq")) == collect_rows(
        batch_store.points().drop("seq")
    )
    retention_args = "--hourly-from 2024-01-01 --raw-from 2024-03-01"
    run(f"expire --store ~/store --summaries ~/old --quarantine ~/q5 {retention_args}")
    assert batch_store.points().isEmpty()
    assert all(
        Table(spark, tmp_path / name).parts() for name in ("charts", "archive", "old")
    )


def test_pipeline_from_poll_to_condensed_feed_and_merged_history(spark, run, tmp_path):
    run(
        f"poll --data DATA --offline --feed ~/feed --snapshots ~/got --quarantine ~/bad {RUN_TIME_ARG}"
    )
    condense_args = "--buckets usage=10,1e6 social:stars,forks=5 --rank-by pulls stars --group-by 'o*'"
    run(f"condense --feed ~/feed --output ~/counts --quarantine ~/q1 {condense_args}")
    bucket_bounds_df = Table(spark, tmp_path / "counts").read().select("le").distinct()
    assert collect_rows(bucket_bounds_df) == list(zip(["+Inf", "10", "1000000", "5"]))
    (tmp_path / "in").mkdir()
    run(
        "merge-collectors ~/in --feed ~/feed --store ~/s --output ~/history --quarantine ~/q2"
    )
    stored_df = PointStore(spark, tmp_path / "s").points()
    assert Table(spark, tmp_path / "history").read().count() == stored_df.count() > 0


def test_collect_to_store_is_idempotent(spark, run, tmp_path):
    results = []
    for _ in range(2):
        run(
            f"collect-to-store --data DATA --feed ~/f --store ~/s --quarantine ~/q {RUN_TIME_ARG}"
        )
        results.append(
            collect_rows(
                current_points(PointStore(spark, tmp_path / "s").read()).drop("seq")
            )
        )
    assert results[0] == results[1] != []


@pytest.mark.parametrize(
    "line",
    [
        "stream-record --feed ~/feed --output ~/out",
        "stream-distinct --feed ~/feed --output ~/out",
        "stream-latest --feed ~/feed --output ~/out --tag env=test",
        "stream-stats --feed ~/feed --output ~/out --period 1w",
        "stream-histogram --feed ~/feed --output ~/out --fields rank --borders 1 2.5",
        "stream-top --feed ~/feed --output ~/out --field stars --places 3",
        "stream-rates --feed ~/feed --output ~/out --period 1m",
        "stream-runs --feed ~/feed --output ~/out --timeout 1h",
        "stream-thin --feed ~/feed --output ~/out --interval 1h",
        "stream-publish --snapshots ~/in --data DATA --feed ~/feed --quarantine ~/bad",
        "watch-folder ~/in --finished ~/done --errors ~/bad --output ~/out",
    ],
)
def test_stream_starts_without_input_data(run, tmp_path, line):
    run(f"{line} --checkpoint ~/saved --drain")
    assert (tmp_path / "saved" / "metadata").exists()


@pytest.fixture(scope="module")
def small_store(spark, tmp_path_factory):
    """Store pulls (1, 1, 7) and stars (0, 1, 2) a minute apart, plus one point the day before."""
    pulls = [
        make_point(timestamp_at(minutes=n), value) for n, value in enumerate([1, 1, 7])
    ]
    stars = [make_point(timestamp_at(minutes=n), n, "stars") for n in range(3)]
    store_dir = tmp_path_factory.mktemp("store")
    load_points(
        make_point_log(spark, [*pulls, *stars, make_point(timestamp_at(-1), 99)]),
        store_dir,
    )
    return store_dir


@pytest.mark.parametrize(
    ("line", "column", "expected"),
    [
        ("stats", "sum_value", [3, 9]),
        ("value-counts --fields pulls", "n_points", [1, 2]),
        ("histogram --fields pulls --borders 5", "n_bucket", [1, 2]),
        ("quantiles --percents 75", "r7", [1.5, 4]),
        ("quantiles --percents 100 --approximate --period 52w", "estimate", [2, 7]),
        ("top --fields stars --by max --group-by", "score", [2, 2, 2]),
        ("rates --fields pulls", "rate", [0.05]),
        ("rates --per stars", "rate", [3]),
        ("runs --fields pulls --timeout 59s", "value", [1, 1, 7]),
        ("thin --fields pulls", "value", [1, 7]),
    ],
)
def test_summary_commands_write_expected_values(
    spark, run, small_store, tmp_path, line, column, expected
):
    run(f"{line} --store {small_store} --days 2024-01-01 --output ~/result")
    assert collect_rows(spark.read.parquet(str(tmp_path / "result")), column) == list(
        zip(expected)
    )


def test_fits_models_on_loaded_store(run, capsys):
    run("load --data DATA --store ~/store")
    run("forecast --store ~/store --model ~/forecaster --first-day 2024-01-08")
    run("estimate-activity --store ~/store --model ~/activity --test-from 2024-01-08")
    run("cluster-curves --data DATA --model ~/curves --clusters 2")
    for table_path, column in [
        ("forecaster/error", "relative_error"),
        ("activity/error", "mean_error"),
        ("curves/mean_curves", "mean_curve"),
    ]:
        run(f"show ~/{table_path}")
        assert column in capsys.readouterr().out


def test_query_writes_result_to_parquet(spark, run, tmp_path):
    run("query stale_targets --data DATA --output ~/stale")
    assert "reason" in spark.read.parquet(str(tmp_path / "stale")).columns
