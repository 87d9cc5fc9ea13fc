"""Tests for data quality enforcement: failing jobs, quarantining rows and validating exports."""

import json

import pytest

from landfall.model.arrivals import arrival_rows
from landfall.model.star import Star
from landfall.model.tables import TABLES
from landfall.plans.exports import stage_table
from landfall.quality.columns import describe_lake_columns
from landfall.quality.keys import QualityError, check_key, check_table_keys
from landfall.quality.positions import find_misplaced_airports
from landfall.quality.profile import reject_duplicate_extracts
from landfall.quality.repairs import triage
from landfall.sources.extracts import read_extracts
from landfall.sources.schemas import ARRIVALS_RAW
from landfall.storage import export
from tests.comparison import assert_rows, collect_sorted_rows
from tests.raw_data import NAN, arrival, create_df, write_raw_folder


@pytest.mark.parametrize(
    ("keys", "n_bad"),
    [
        ([1, 2], (0, 0, 0)),
        ([1, None], (1, 0, 0)),
        ([1, 1, None, None], (2, 2, 0)),
        ([], (0, 0, 1)),
    ],
)
def test_null_counts_as_one_key_value(spark, keys, n_bad):
    check = check_key(
        create_df(spark, "id int", [(key,) for key in keys]), "table", "id"
    )
    assert check.n_bad == dict(zip(("not_null", "unique", "not_empty"), n_bad))


def test_strict_mode_reports_every_failure(spark, empty_dir):
    with pytest.raises(QualityError) as exc_info:
        check_table_keys(spark, empty_dir, strict=True)
    assert str(exc_info.value).count("not_empty failed") == 5


def test_rejected_extract_is_not_written_to_landing_zone(spark, tmp_path, caplog):
    rejected = [arrival(1, i94mon=1, depdate=NAN)] * 2 + [arrival(2, i94mon=1)]
    accepted = [
        arrival(3, depdate=NAN),
        arrival(3, depdate=None),
        arrival(4, i94mon=None),
    ]
    raw_dir = write_raw_folder(tmp_path / "raw", arrivals_raw=rejected + accepted)

    reject_duplicate_extracts(spark, raw_dir, str(tmp_path / "landing"))
    assert_rows(
        read_extracts(spark, str(tmp_path / "landing")).select("cicid"),
        [(3,), (3,), (4,)],
    )
    errors = [
        record.getMessage() for record in caplog.records if record.levelname == "ERROR"
    ]
    assert errors == ["Extract 2016-1 rejected: 1 repeated rows"]
    with pytest.raises(QualityError, match="2016-1"):
        reject_duplicate_extracts(spark, raw_dir, str(tmp_path / "unused"), strict=True)
    assert not (tmp_path / "unused").exists()


def test_arrivals_are_valid_or_quarantined_with_first_failure_reason(spark, tmp_path):
    rows = [
        arrival(None, arrdate=None),
        arrival(1),
        arrival(1, arrdate=0),
        arrival(2, arrdate=0),
    ]
    rows += [arrival(3, depdate=1), arrival(4, depdate=0), arrival(5), arrival(5)]
    arrivals_df = arrival_rows(create_df(spark, ARRIVALS_RAW.schema, rows))
    valid_df, quarantine_df = triage(arrivals_df, str(tmp_path / "triage"))

    assert valid_df.columns == arrivals_df.columns
    assert_rows(valid_df.select("immi_id"), [(4,), (5,)])
    assert_rows(
        quarantine_df.select("immi_id", "reason"),
        [
            (None, "null_id"),
            (1, "repeated_id"),
            (1, "repeated_id"),
            (2, "bad_arrival_date"),
            (3, "departs_before_arrival"),
        ],
    )


def test_data_dictionary_matches_table_contents(spark, awkward_dir):
    entries = {
        row[:2]: row for row in describe_lake_columns(spark, awkward_dir).collect()
    }
    for table in TABLES:
        for name, column in zip(
            table.columns,
            zip(*collect_sorted_rows(Star(spark, awkward_dir).rows(table))),
        ):
            entry = entries.pop((table.name, name))
            values = [v for v in column if v is not None]
            cast = float if entry.data_type == "double" else str
            assert entry.meaning and entry.is_key == (name == table.key)
            assert (entry.n_rows, entry.n_null) == (
                len(column),
                len(column) - len(values),
            )
            for reported, agg_func in (
                (entry.least_value, min),
                (entry.greatest_value, max),
            ):
                assert (
                    cast(reported) == cast(agg_func(values))
                    if values
                    else reported is None
                )
    assert not entries


def test_manifest_is_written_only_for_verified_export(spark, tmp_path, monkeypatch):
    df = create_df(spark, "code string, n int", [("007", 1), (None, 2)])
    stage_table("whole", df, str(tmp_path))
    manifest = json.loads((tmp_path / "whole.manifest.json").read_text())
    assert manifest["n_rows"] == 2 and manifest["columns"][1] == {
        "name": "n",
        "type": "int",
    }
    assert manifest["files"] == sorted(
        path.as_uri() for path in tmp_path.glob("whole/part-*")
    )

    original_write = export.write_delimited
    monkeypatch.setattr(
        export,
        "write_delimited",
        lambda export_df, *args, **kwargs: original_write(
            export_df.limit(1), *args, **kwargs
        ),
    )
    with pytest.raises(QualityError, match="n_rows=1.*n_rows=2"):
        stage_table("short", df, str(tmp_path))
    assert not (tmp_path / "short.manifest.json").exists()


def test_airport_coordinate_outliers_are_detected_per_region(spark):
    texas_rows = [(f"TX{n}", "US-TX", -103.0 + n, 28.0 + n % 6) for n in range(9)]
    antimeridian_rows = [
        (f"AK{n}", "US-AK", x, 52.0)
        for n, x in enumerate([178.0, 179.0, -179.0, -177.0])
    ]
    expected_faults = {
        ("in Washington", "US-TX", -120.0, 46.0): "far_from_state",
        ("at zero", "US-TX", 0.0, 0.0): "far_from_state",
        ("turned round", "US-TX", 31.0, -99.0): "swapped",
        ("no latitude", "US-TX", -99.0, None): "missing",
        ("beyond the pole", None, 40.0, -100.0): "off_globe",
        ("alone", "US-DE", 39.0, -75.0): "unjudged",
        ("no region", None, 39.0, -75.0): "unjudged",
    }
    schema = (
        "airport_id string, region string, coordinate_x double, coordinate_y double"
    )
    flagged_df = find_misplaced_airports(
        create_df(spark, schema, [*texas_rows, *antimeridian_rows, *expected_faults])
    )
    assert_rows(
        flagged_df.select("airport_id", "fault"),
        [(row[0], f) for row, f in expected_faults.items()],
    )
