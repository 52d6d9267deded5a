"""Tests for each CLI subcommand, using small inputs and non-default options."""

import json
import os

import pyarrow.parquet as pq
import pytest

from tests.llm.support import generate_text
from tests.support import make_arrow_table, collect_rows
from uptake.llm import commands, queries

TEXT = generate_text(1, 12)
NOTICE = "All rights reserved."
TABLES = {
    "documents": (
        "doc_id long, text string, lang string, source string",
        [(1, TEXT, "en", "a"), (2, TEXT, "en", "a"), (3, NOTICE, "de", "b")],
    ),
    "labels": ("doc_id long, toxic int", [(1, 0), (3, 0)]),
    # These URLs are synthetic test data.
    "pages": (
        "page_id long, url string",
        [(1, "a://x.example/y"), (2, "a://x.example/open/y")],
    ),
    "urls": ("url string, blocked int", []),
    "vectors": (
        "vec_id long, embedding array<float>",
        [(1, [1, 0]), (2, [2, 1]), (3, [0, 3])],
    ),
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a command and collects the requested output columns.

    A `~` in the command expands to the directory containing TABLES.
    """
    for name, (schema, rows) in TABLES.items():
        pq.write_table(make_arrow_table(schema, rows), tmp_path / name)
    (tmp_path / "recipe").write_text(
        json.dumps({"weights": {"lang": {"en": 0}}, "max_epochs": 2})
    )
    (tmp_path / "ranks").symlink_to(
        f"{os.environ['TOKENIZER_DIR']}/{queries.RANK_FILE}"
    )

    def run_command(command, *columns):
        args = [arg.replace("~", str(tmp_path)) for arg in command.split()]
        commands.main([*args, "--output", str(tmp_path / args[0])], spark)
        return collect_rows(pq.read_table(tmp_path / args[0]), *columns)

    return run_command


@pytest.mark.parametrize(
    ("line", "column", "expected"),
    [
        (
            "remove-repeats --length 30",
            "kept",
            {1: TEXT.encode(), 2: b"", 3: NOTICE.encode()},
        ),
        ("remove-passages --min-words 10", "kept", {1: TEXT, 2: "", 3: NOTICE}),
        ("scan-licenses", "labels", {1: "", 2: "", 3: "reserved"}),
        ("drop-toxic --labels ~/labels", "text", {1: TEXT, 2: TEXT, 3: NOTICE}),
        ("find-copies --state ~/state", "keep_id", {1: 2, 2: 2, 3: 3}),
        ("drop-near-copies --max-distance 1", "text", {1: TEXT, 3: NOTICE}),
    ],
)
def test_document_commands_write_expected_output(run, line, column, expected):
    assert run(f"{line} --documents ~/documents", "doc_id", column) == list(
        expected.items()
    )


def test_mix_reads_recipe_from_file(run):
    assert run("mix --documents ~/documents --recipe ~/recipe", "doc_id") == [
        (3,),
        (3,),
    ]


def test_encode_decode_round_trip(run):
    run("encode --documents ~/documents --ranks ~/ranks")
    assert run("decode --tokens ~/encode --ranks ~/ranks") == [
        (1, TEXT),
        (2, TEXT),
        (3, NOTICE),
    ]


def test_url_rules_accept_host_and_path(run):
    command = "judge-urls --pages ~/pages --labels ~/urls --block X.example --allow x.example/open/"
    assert run(command, "page_id", "verdict") == [(1, "block"), (2, "allow")]


def test_search_returns_nearest_neighbors(run):
    result = run("search --queries ~/vectors --embeddings ~/vectors --k 1 --scale 1")
    assert result == [(1, 1, 2, 2), (2, 1, 3, 3), (3, 1, 2, 3)]
