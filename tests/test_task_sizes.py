"""Tests for per-task data size, shuffle volume and write amplification, using synthetic data."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from landfall.catalog import JOBS
from landfall.model.lake import Lake
from landfall.plans.backfill import Backfill, run_monthly_update
from landfall.plans.compaction import compact_table
from landfall.sources.extracts import land_extracts, read_extracts
from landfall.sources.readers import read_raw
from landfall.sources.schemas import ARRIVALS_RAW, schema_of
from landfall.storage import files
from landfall.storage.splits import read_with_small_splits
from landfall.storage.table import StoredTable
from tests.comparison import assert_rows
from tests.faults import stopped_at
from tests.metrics import stages_run
from tests.raw_data import arrival, create_arrow_table, create_df, write_raw_folder

MB = 1024**2
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def session(spark) -> SparkSession:
    """Return a session that splits files by size alone, as Spark does once all cores are in use."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.files.minPartitionNum", 1)
    return new_session


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory) -> str:
    """Create a raw directory with 20 arrivals and 4 duplicates, padded to 24 MB with random text."""
    raw_dir = write_raw_folder(tmp_path_factory.mktemp("bulky"))
    rows = [
        arrival(n, occup=random.Random(n).randbytes(MB // 2).hex()) for n in range(20)
    ]
    table = create_arrow_table(ARRIVALS_RAW.schema, rows + rows[:4])
    pq.write_table(
        table, ARRIVALS_RAW.path_in(raw_dir), row_group_size=2, compression="none"
    )
    return raw_dir


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture each DataFrame passed to the Parquet writer."""
    captured_dfs = []
    original_writer = files.parquet_writer

    def spy_writer(df: DataFrame, *args: object):
        captured_dfs.append(df)
        return original_writer(df, *args)

    monkeypatch.setattr(files, "parquet_writer", spy_writer)
    return captured_dfs


def max_split_bytes(dfs: Iterable[DataFrame]) -> int:
    """Return the size in bytes of the largest Parquet input partition across the DataFrames."""
    partition_sizes = []
    for df in dfs:
        leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName().startswith("Scan parquet"):
                partitions = leaf.inputRDD().partitions()
                partition_sizes += [
                    sum(split.length() for split in partition.files())
                    for partition in partitions
                ]
    return max(partition_sizes)


def create_raw_arrivals_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return create_df(spark, ARRIVALS_RAW.schema, rows)


def test_land_extracts_does_not_buffer_rows_for_sorting(session, tmp_path):
    landing_dir = str(tmp_path / "landing")
    raw_df = create_raw_arrivals_df(
        session, [arrival(n, i94mon=n % 12 + 1) for n in range(36)]
    ).coalesce(1)
    with stages_run(session) as stages:
        land_extracts(raw_df, landing_dir)
    assert max(stage.peakExecutionMemory() for stage in stages) == 0
    landed_df = read_extracts(session, landing_dir).select("cicid", "file_month")
    assert_rows(landed_df, [(n, n % 12 + 1) for n in range(36)])


@pytest.mark.parametrize(
    ("setting", "size"), [(None, 16 * MB), ("1GB", 16 * MB), ("4m", 4 * MB)]
)
def test_small_splits_preserve_session_config(session, bulky_dir, setting, size):
    if setting:
        session.conf.set(MAX_PARTITION_BYTES_KEY, setting)
    df = read_with_small_splits(
        session, lambda reader: reader.parquet(ARRIVALS_RAW.path_in(bulky_dir))
    )
    assert (max_split_bytes([df]), df.count()) == (size, 24)
    assert (
        df.sparkSession is session
        and session.conf.get(MAX_PARTITION_BYTES_KEY, None) == setting
    )
    assert df.select("_metadata.row_index").distinct().count() == 24


def test_small_splits_inherit_other_session_settings(session, bulky_dir):
    session.conf.set("spark.sql.files.minPartitionNum", 30)
    df = read_with_small_splits(
        session, lambda reader: reader.parquet(ARRIVALS_RAW.path_in(bulky_dir))
    )
    assert max_split_bytes([df]) < MB


def test_small_splits_work_when_session_has_spark_core_settings(session, bulky_dir):
    reject_core_confs_key = "spark.sql.legacy.setCommandRejectsSparkCoreConfs"
    session.conf.set(reject_core_confs_key, False)
    session.conf.set("spark.driver.memory", "1g")
    session.conf.unset(reject_core_confs_key)
    df = read_raw(session, bulky_dir, ARRIVALS_RAW)
    assert (max_split_bytes([df]), df.count()) == (16 * MB, 24)


def test_backfill_aggregates_extracts_in_small_splits(
    session, bulky_dir, tmp_path, written
):
    landing_dir = str(tmp_path / "landing")
    backfill = Backfill(Lake(session, str(tmp_path / "lake")))
    land_extracts(read_raw(session, bulky_dir, ARRIVALS_RAW), landing_dir)
    written.clear()
    backfill.run(landing_dir)
    assert max_split_bytes(written[:1]) <= 16 * MB
    assert_rows(backfill.ledger(), [(2016, 4, 24, 20, 20)])


def test_profiles_detect_duplicates_across_small_splits(session, bulky_dir):
    profiles_df = JOBS["explore_sources"](session, bulky_dir)
    assert max_split_bytes([profiles_df]) <= 16 * MB
    assert_rows(
        profiles_df.filter("column_name = 'cicid'"),
        [("arrivals_raw", "cicid", 24, 0, 4)],
    )


def test_compaction_distributes_small_partitions_across_tasks(session, tmp_path):
    schema = schema_of(id="bigint", part="bigint")
    table = StoredTable(session, str(tmp_path / "table"), schema, ("part",))
    table.write_as_spread(
        session.range(0, 800, numPartitions=2).selectExpr("id", "id % 80 part")
    )
    report_df = compact_table(table, rows_per_file=100)
    assert_rows(report_df, [(part, 10, 2, 1) for part in range(80)])
    task_ids_df = table.scan().selectExpr("split(_metadata.file_name, '-')[1] AS task")
    assert (
        max(n_rows for _, n_rows in task_ids_df.groupBy("task").count().collect()) <= 60
    )


def test_initial_update_writes_each_row_once_to_load_and_once_to_table(
    session, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    lake = Lake(session, str(tmp_path / "lake"))
    land_extracts(
        create_raw_arrivals_df(
            session, [arrival(n, i94mon=n % 3 + 1) for n in range(30)]
        ),
        landing_dir,
    )
    with stages_run(session) as stages:
        published_df = run_monthly_update(lake, landing_dir)
    assert (published_df.count(), sum(stage.outputRecords() for stage in stages)) == (
        30,
        60,
    )


def test_late_file_does_not_shuffle_existing_month(session, tmp_path):
    landing_dir = str(tmp_path / "landing")
    backfill = Backfill(Lake(session, str(tmp_path / "lake")))
    null_key_row = arrival(None, arrdate=None)
    land_extracts(
        create_raw_arrivals_df(session, [*map(arrival, range(999)), null_key_row]),
        landing_dir,
    )
    backfill.run(landing_dir)
    late_rows = [arrival(1), arrival(2, gender="F"), arrival(1000), null_key_row]
    land_extracts(create_raw_arrivals_df(session, late_rows), landing_dir, "append")
    with stages_run(session) as stages:
        backfill.run(landing_dir)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100
    assert_rows(backfill.ledger(), [(2016, 4, 1004, 1002, 1002)])


def test_retry_removes_uncommitted_rows_even_when_load_adds_no_rows(session, tmp_path):
    landing_dir = str(tmp_path / "landing")
    backfill = Backfill(Lake(session, str(tmp_path / "lake")))
    land_extracts(
        create_raw_arrivals_df(session, [arrival(1, i94mon=2), arrival(2, i94mon=3)]),
        landing_dir,
    )
    with stopped_at(files, "write_record"):
        backfill.run(landing_dir)
    land_extracts(
        create_raw_arrivals_df(session, [arrival(1, i94mon=1)]), landing_dir, "append"
    )
    backfill.run(landing_dir)
    assert_rows(
        backfill.ledger(), [(2016, 1, 1, 1, 1), (2016, 2, 1, 0, 1), (2016, 3, 1, 1, 2)]
    )
    assert_rows(backfill.arrivals().select("immi_id"), [(1,), (2,)])


def test_row_counts_are_reconciled_across_small_splits(session, bulky_dir):
    monthly_counts_df = JOBS["reconcile_arrival_counts"](session, bulky_dir)
    assert max_split_bytes([monthly_counts_df]) <= 16 * MB
    assert_rows(monthly_counts_df.drop("month_start"), [(24, 4, 0, 20, 20)])


def test_daily_traffic_deduplicates_across_small_splits(session, bulky_dir):
    daily_traffic_df = JOBS["calendar_traffic"](session, bulky_dir)
    assert max_split_bytes([daily_traffic_df]) <= 16 * MB
    assert_rows(daily_traffic_df.filter("n_arrivals > 0").select("n_arrivals"), [(20,)])


def test_data_dictionary_counts_rows_across_small_splits(session, bulky_dir):
    dictionary_df = JOBS["describe_lake_columns"](session, bulky_dir)
    assert max_split_bytes([dictionary_df]) <= 16 * MB
    id_stats_df = dictionary_df.filter("column_name = 'immi_id'").select(
        "n_rows", "least_value", "greatest_value"
    )
    assert_rows(id_stats_df, [(20, "0", "19")])


def test_monthly_growth_deduplicates_across_small_splits(session, bulky_dir):
    monthly_growth_df = JOBS["origin_monthly_growth"](session, bulky_dir)
    assert max_split_bytes([monthly_growth_df]) <= 16 * MB
    assert_rows(monthly_growth_df.select("residency", "n_arrivals"), [(101, 20)])


def test_preview_deduplicates_across_small_splits(session, bulky_dir):
    preview_df = JOBS["preview_arrivals"](session, bulky_dir)
    assert max_split_bytes([preview_df]) <= 16 * MB
    assert [row.immi_id for row in preview_df.collect()] == [0, 1, 2, 3, 4]


def test_arrivals_export_reads_in_small_splits(session, bulky_dir, written):
    manifests_df = JOBS["stage_warehouse_files"](session, bulky_dir)
    assert max_split_bytes(written) <= 16 * MB
    assert_rows(
        manifests_df.filter("table_name = 'arrivals'").select("n_rows"), [(20,)]
    )
