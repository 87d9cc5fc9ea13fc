"""End-to-end tests for the command-line interface."""

import re
from dataclasses import asdict
from pathlib import Path

import pytest

from landfall.catalog import JOBS
from landfall.cli import STREAMS, main
from landfall.settings import Settings
from landfall.sources.schemas import ARRIVALS_RAW
from tests.comparison import assert_rows
from tests.raw_data import (
    AIRPORT_HEADER,
    CITY_HEADER,
    SAS_LABELS_TEXT,
    arrival,
    to_sas_date,
    make_feed_row,
    write_raw_folder,
)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a function that runs a CLI command and returns its saved result, if any."""

    def run_command(*args: object):
        result_path = tmp_path_factory.mktemp("result") / "rows"
        main([*map(str, args), "--save", str(result_path)])
        return spark.read.parquet(str(result_path)) if result_path.exists() else None

    return run_command


@pytest.fixture
def extract(tmp_path) -> str:
    rows = [
        arrival(1),
        arrival(1),
        arrival(2, i94mon=6, arrdate=to_sas_date("2016-06-23")),
    ]
    return ARRIVALS_RAW.path_in(
        write_raw_folder(tmp_path / "extract", arrivals_raw=rows)
    )


def test_build_update_and_query_lake_end_to_end(run, extract, tmp_path):
    feed_rows = [make_feed_row(1, 2, i94res=102), make_feed_row(2, 3)]
    raw_dir = write_raw_folder(tmp_path / "raw", arrivals_feed=feed_rows)
    lake_dir = tmp_path / "lake"
    paths = asdict(Settings.for_raw_folder(raw_dir, str(lake_dir)))
    paths |= {"arrivals": extract, "labels": tmp_path / "codes.sas"}
    file_contents = {
        "lake.ini": "\n".join(
            ["[lake]", *(f"{name} = {path}" for name, path in paths.items())]
        ),
        "codes.sas": SAS_LABELS_TEXT,
        "airports.csv": f"{AIRPORT_HEADER}\nK1,,,,,US,US-AA,,,,,",
        "cities.csv": f"{CITY_HEADER}\nAlpha;;;;;50;;;;AA;;",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(text.encode())

    run("build", "--settings", tmp_path / "lake.ini")
    assert_rows(run("run", "weekly_arrivals", "--data", lake_dir), [(15, 1), (25, 1)])

    feed_args = ("--lake", lake_dir, "--feed", f"{raw_dir}/arrivals_feed.parquet")
    assert_rows(run("dashboard", *feed_args).select("n_arrivals", "n_before"), [(3, 1)])
    assert_rows(run("append", *feed_args).select("immi_id"), [(3,)])
    assert_rows(run("compact", "--lake", lake_dir), [(101, "AA", 3, 2, 1)])
    run("merge", *feed_args)
    top_origins_df = run(
        "run", "top_origins_by_state", "--data", lake_dir, "--set", "limit", 1
    )
    assert_rows(top_origins_df.select("residence_name", "n_arrivals"), [("ÅSLAND", 2)])

    changes_df = run(
        "refresh-airports", "--lake", lake_dir, "--files", tmp_path / "airports.csv"
    )
    assert_rows(changes_df, [("K1", "added", 0, 1)])
    run("refresh-cities", "--lake", lake_dir, "--files", tmp_path / "cities.csv")
    query = "SELECT total_population FROM demographics WHERE city_name = :city"
    assert_rows(
        run("sql", query, "--data", lake_dir, "--set", "city", "Alpha"), [(50,)]
    )
    # A synthetic SQL injection attempt, which must be treated as a literal city name.
    assert_rows(
        run("sql", query, "--data", lake_dir, "--set", "city", "' OR '' = '"), []
    )


def test_landed_extracts_are_backfilled_or_streamed(run, extract, tmp_path):
    landing_args = ("--landing", tmp_path / "landing")
    run("land", "--files", extract, *landing_args)
    ledger_df = run(
        "backfill", *landing_args, "--lake", tmp_path / "filled", "--publish"
    )
    assert_rows(ledger_df, [(2016, 4, 2, 1, 1), (2016, 6, 1, 1, 2)])
    streamed_df = run(
        "stream", "load_arrivals", *landing_args, "--lake", tmp_path / "streamed"
    )
    assert_rows(streamed_df.select("immi_id"), [(1,), (2,)])

    july_dir = write_raw_folder(
        tmp_path / "july", arrivals_raw=[arrival(n, i94mon=7) for n in (1, 3)]
    )
    run("land", "--files", ARRIVALS_RAW.path_in(july_dir), *landing_args)
    streamed_df = run(
        "stream", "load_arrivals", *landing_args, "--lake", tmp_path / "filled"
    )
    assert_rows(streamed_df.select("immi_id"), [(1,), (2,), (3,)])


def test_unknown_parameter_error_lists_valid_parameters(run, empty_dir):
    with pytest.raises(SystemExit, match="takes.*limit"):
        run("run", "preview_arrivals", "--data", empty_dir, "--set", "rows", 3)


def test_list_command_and_readme_include_every_job(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert {*JOBS, *STREAMS} <= set(re.findall(r"`(\w+)`", readme))
