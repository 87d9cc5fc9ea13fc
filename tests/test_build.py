"""Tests for building, rebuilding and resuming a lake from source files."""

import json
import logging
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, expr, isnull, lit, spark_partition_id

from landfall.catalog import JOBS
from landfall.definitions import get_definition
from landfall.model.lake import COMPLETE, STARTED, IncompleteTableError, Lake
from landfall.model.star import Star
from landfall.model.tables import (
    AIRPORT,
    ARRIVALS,
    CALENDAR,
    COUNTRY,
    DEMOGRAPHICS,
    TABLES,
)
from landfall.plans.build import (
    describe_light_build,
    get_light_lake,
    load_table,
    resume_build,
    run_build,
    run_light_build,
)
from landfall.quality.keys import QualityError
from landfall.reports.access import read_arrivals_for_residency
from landfall.settings import Settings
from landfall.sources.readers import MalformedLinesError, read_raw
from landfall.storage.export import write_delimited
from landfall.storage.table import StoredTable
from tests.comparison import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.faults import list_data_files
from tests.raw_data import SAS_LABELS_TEXT, write_raw_folder


@pytest.fixture(scope="module")
def settings(spark, awkward_dir, tmp_path_factory) -> Settings:
    """Return settings with the edge-case data as CSV input and a URI as the output path."""
    base_dir = tmp_path_factory.mktemp("delivered")
    paths = {}
    for source in (table.source for table in TABLES[:4]):
        paths[source.name.removesuffix("_raw")] = path = str(base_dir / source.name)
        write_delimited(read_raw(spark, awkward_dir, source), path, source.separator)
    (base_dir / "codes.sas").write_bytes(SAS_LABELS_TEXT.encode())
    raw_settings = Settings.for_raw_folder(awkward_dir, (base_dir / "lake").as_uri())
    return replace(
        raw_settings, **paths, labels=str(base_dir / "codes.sas"), multi_line=True
    )


@pytest.fixture(scope="module")
def lake(spark, settings) -> Lake:
    run_build(spark, settings)
    return Lake(spark, settings.output)


def local(lake: Lake, *parts: str) -> Path:
    return Path(lake.path(*parts).removeprefix("file://"))


@pytest.mark.parametrize("table", TABLES, ids=lambda table: table.name)
def test_table_has_expected_rows_partitions_and_key_check(lake, awkward_dir, table):
    assert_matches_sql(
        lake.read(table).drop("id"), get_definition(table.name), awkward_dir
    )
    for path in list_data_files(local(lake, table.name)):
        assert (
            tuple(part.split("=")[0] for part in Path(path).parent.parts)
            == table.partition_by
        )
    (journal_path,) = local(lake, "_journal", table.name).glob("*.complete.json")
    check = json.loads(journal_path.read_text())
    assert (check["key_column"], check["n_rows"]) == (
        table.key,
        lake.read(table).count(),
    )


def test_surrogate_keys_are_unique_and_deterministic(spark, lake, awkward_dir):
    stored_rows = collect_sorted_rows(lake.read(DEMOGRAPHICS))
    assert len({row[0] for row in stored_rows} - {None}) == len(stored_rows)
    assert_rows(Star(spark, awkward_dir).demographics, stored_rows)


def test_residency_read_lists_only_matching_partition(lake):
    paths = read_arrivals_for_residency(lake, 102).inputFiles()
    assert paths and all("/residency=102/" in path for path in paths)
    assert read_arrivals_for_residency(lake, 999).isEmpty()


def test_skewed_partition_is_split_into_sorted_files_without_caching(
    spark, medium_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 40)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    session.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    skewed_key = expr("if(pmod(hash(immi_id), 3) = 0, 0, 1 + pmod(hash(immi_id), 20))")
    arrivals_df = Star(session, medium_dir).arrivals
    skewed_df = arrivals_df.withColumns(
        {"residency": skewed_key, "arrival_state": lit("AA")}
    )
    lake = Lake(session, str(tmp_path))
    with pytest.MonkeyPatch.context() as patch:
        for method in ("cache", "persist"):
            patch.setattr(type(skewed_df), method, None)
        load_table(lake, ARRIVALS, skewed_df.repartition(12))

    assert_rows(lake.read(ARRIVALS), collect_sorted_rows(skewed_df))
    hot_key_files, *other_key_files = (
        list(tmp_path.glob(f"arrivals/residency={n}/*/*.parquet")) for n in range(21)
    )
    assert len(hot_key_files) >= 3
    assert sum(len(paths) == 1 for paths in other_key_files) >= 15
    for path in hot_key_files:
        dates = pq.ParquetFile(path).read()["arrival_date"].drop_null().to_pylist()
        assert dates == sorted(dates)


def test_build_and_merge_support_hadoop_viewfs(spark, awkward_dir, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for name, folder in (("raw", awkward_dir), ("out", tmp_path)):
        hadoop_conf.set(
            f"fs.viewfs.mounttable.store.link./{name}", Path(folder).as_uri()
        )
    raw_uri = "viewfs://store/raw"
    lake_uri = "viewfs://store/out/lake"
    for job in ("build_lake", "merge_arrival_updates"):
        assert_matches_sql(
            JOBS[job](spark, raw_uri, lake_uri), get_definition(job), awkward_dir
        )


def test_existing_table_is_not_overwritten(spark, settings, lake):
    files_before = list_data_files(local(lake))
    with pytest.raises(FileExistsError):
        run_build(spark, settings)
    assert list_data_files(local(lake)) == files_before


def test_failed_check_is_logged_and_raises_only_in_strict_mode(
    spark, settings, tmp_path, caplog
):
    lake = Lake(spark, str(tmp_path))
    settings = replace(settings, output=lake.root, labels=None)
    with pytest.raises(QualityError, match="not_null failed.*unique failed"):
        run_build(spark, settings, strict=True, tables=[AIRPORT])
    assert not lake.table(AIRPORT).exists()

    caplog.clear()
    with caplog.at_level(logging.INFO, "landfall"):
        run_build(spark, settings, tables=[AIRPORT])
    assert lake.status(AIRPORT) == COMPLETE
    outcomes = ("not_null failed", "unique failed", "not_empty passed")
    assert all(f"airport.airport_id {outcome}" in caplog.text for outcome in outcomes)


def test_malformed_line_is_quarantined_and_raises_only_in_strict_mode(
    spark, empty_dir, tmp_path
):
    lake = Lake(spark, str(tmp_path / "lake"))
    path = tmp_path / "countries.csv"
    # The unclosed quote is synthetic test data.
    path.write_text('name,code\nAlpha,AA\n"Broken,BB\nCharlie,CC\n')
    settings = replace(
        Settings.for_raw_folder(empty_dir, lake.root), countries=str(path)
    )
    with pytest.raises(MalformedLinesError, match="Broken,BB"):
        run_build(spark, settings, strict=True, tables=[COUNTRY])
    run_build(spark, settings, tables=[COUNTRY])
    assert_rows(lake.read(COUNTRY), [("Alpha", "AA"), ("Charlie", "CC")])
    assert list_data_files(lake.path("quarantine", "country_lines"))


def test_build_resumes_after_write_failure(spark, awkward_dir, tmp_path):
    settings = Settings.for_raw_folder(awkward_dir, str(tmp_path))
    lake = Lake(spark, str(tmp_path))
    run_build(spark, settings, tables=TABLES[:4])
    completed_files = list_data_files(tmp_path)
    original_write = StoredTable.write_as_spread

    def failing_write(table, df, mode):
        original_write(
            table,
            df.filter(isnull(assert_true(spark_partition_id() < 1, "died"))),
            mode,
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception, match="died"):
        patch.setattr(StoredTable, "write_as_spread", failing_write)
        run_build(spark, settings, tables=[ARRIVALS])
    assert lake.status(ARRIVALS) == STARTED
    with pytest.raises(IncompleteTableError):
        lake.read(ARRIVALS)

    built_tables_df = (
        resume_build(spark, settings).filter("action = 'built'").select("table_name")
    )
    assert_rows(built_tables_df, [("arrivals",), ("calendar",)])
    assert completed_files < list_data_files(tmp_path)
    assert_matches_sql(lake.read(ARRIVALS), get_definition("arrivals"), awkward_dir)
    assert set(run_build(spark, settings, mode="resume").values()) == {"kept"}


def test_resume_does_not_overwrite_untracked_directory(spark, awkward_dir, tmp_path):
    (tmp_path / "country").mkdir()
    with pytest.raises(FileExistsError):
        run_build(
            spark, Settings.for_raw_folder(awkward_dir, str(tmp_path)), mode="resume"
        )


def test_light_build_overwrites_previous_run(spark, awkward_dir, tmp_path):
    new_raw_dir = write_raw_folder(tmp_path / "raw", countries_raw=[("Newland", "NL")])
    for data_dir in (awkward_dir, new_raw_dir):
        settings = Settings.for_raw_folder(data_dir, str(tmp_path / "lake"))
        check = run_light_build(spark, settings)

    lake = get_light_lake(spark, settings)
    assert_rows(lake.table(COUNTRY).read(), [("Newland", "NL")])
    assert lake.table(AIRPORT).read().isEmpty()
    assert not lake.table(ARRIVALS).exists()
    assert not any("=" in path for path in list_data_files(lake.path(CALENDAR.name)))

    lake.table(DEMOGRAPHICS).write(Star(spark, awkward_dir).demographics, "overwrite")
    n_columns = dict(
        collect_sorted_rows(
            describe_light_build(lake, check).select("table_name", "n_columns")
        )
    )
    assert (n_columns["demographics"], n_columns["calendar"], n_columns["airport"]) == (
        11,
        6,
        7,
    )
