"""Test that deduplication parallelism scales with input size. All data is synthetic."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from landfall.catalog import JOBS
from landfall.operators import repeats
from landfall.quality.profile import profile_columns
from landfall.sources import schemas
from landfall.storage.splits import get_input_bytes
from tests.comparison import assert_rows, collect_sorted_rows
from tests.metrics import max_task_shuffle_read_rows, stages_run
from tests.raw_data import NAN, arrival, create_arrow_table, write_raw_folder

N_ROWS = 1200
MAX_ROWS_PER_TASK = N_ROWS // 4


def padding(seed: int) -> str:
    """Return random text that pads a table of ``N_ROWS`` rows to 24 MB."""
    return random.Random(seed).randbytes(10_000).hex()


def write_with_duplicates(
    data_dir: str, source: schemas.Source, rows: list[dict]
) -> str:
    """Write the rows to a raw data directory, duplicating the first 100."""
    table = create_arrow_table(source.schema, rows + rows[:100])
    pq.write_table(
        table, source.path_in(data_dir), row_group_size=100, compression="none"
    )
    return data_dir


@pytest.fixture(scope="module")
def padded_dir(tmp_path_factory) -> str:
    """Create a raw data directory with arrivals too large for the session's shuffle partitions."""
    data_dir = write_raw_folder(tmp_path_factory.mktemp("padded"))
    rows = [arrival(n, occup=padding(n)) for n in range(N_ROWS)]
    return write_with_duplicates(data_dir, schemas.ARRIVALS_RAW, rows)


@pytest.fixture
def merging_session(spark) -> SparkSession:
    """Create a session where AQE coalesces 200 shuffle partitions by size, as on a busy cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 200)
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", False)
    return session


def run_and_assert_no_skew(spark: SparkSession, job: str, data_dir: str) -> list[Row]:
    """Collect a job's rows, asserting it shuffles at most ``MAX_ROWS_PER_TASK`` to any task."""
    with stages_run(spark) as stages:
        rows = JOBS[job](spark, data_dir).collect()
    assert 0 < max_task_shuffle_read_rows(spark, stages) <= MAX_ROWS_PER_TASK
    return rows


def write_with_ten_splits(df: DataFrame, path: str, monkeypatch) -> DataFrame:
    df.write.parquet(path)
    parquet_df = df.sparkSession.read.parquet(path)
    monkeypatch.setattr(
        repeats, "INPUT_BYTES_PER_TASK", get_input_bytes(parquet_df) // 10 + 1
    )
    return parquet_df


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(
    spark, tmp_path, monkeypatch
):
    df = spark.range(500_000).selectExpr(f"if(id < {N_ROWS}, id, null) AS id")
    parquet_df = write_with_ten_splits(df, str(tmp_path / "rows"), monkeypatch)
    with stages_run(spark) as stages:
        assert_rows(repeats.distinct_rows(parquet_df), [(None,), *zip(range(N_ROWS))])
    assert max_task_shuffle_read_rows(spark, stages) <= MAX_ROWS_PER_TASK


def test_deduplication_ignores_sign_of_zero_and_nan(spark, tmp_path, monkeypatch):
    rows = [(n, x) for n in range(20) for x in (0.0, -0.0, NAN, -NAN, None, None)]
    df = spark.createDataFrame(rows, "n int, x double")
    parquet_df = write_with_ten_splits(df, str(tmp_path / "rows"), monkeypatch)
    assert_rows(profile_columns(parquet_df), [("n", 120, 0, 60), ("x", 120, 80, 60)])


def test_unknown_input_size_falls_back_to_session_partitioning(spark):
    df = spark.sparkContext.parallelize([(1,), (1,), (2,)], 2).toDF("id int")
    assert get_input_bytes(df) == 0
    assert_rows(repeats.distinct_rows(df), [(1,), (2,)])


@pytest.mark.parametrize(
    "job", ["reconcile_arrival_counts", "explore_sources", "describe_lake_columns"]
)
def test_edge_case_results_are_independent_of_task_count(
    spark, awkward_dir, monkeypatch, job
):
    expected = collect_sorted_rows(JOBS[job](spark, awkward_dir))
    monkeypatch.setattr(repeats, "INPUT_BYTES_PER_TASK", 1024)
    assert_rows(JOBS[job](spark, awkward_dir), expected)


def test_reconciliation_shuffles_rows_and_ids_once_each_without_skew(spark, padded_dir):
    with stages_run(spark) as stages:
        counts_df = JOBS["reconcile_arrival_counts"](spark, padded_dir)
        assert_rows(
            counts_df, [(date(2016, 4, 1), N_ROWS + 100, 100, 0, N_ROWS, N_ROWS)]
        )
    assert max_task_shuffle_read_rows(spark, stages) <= MAX_ROWS_PER_TASK
    assert sum(stage.shuffleWriteRecords() >= N_ROWS for stage in stages) == 2


def test_daily_traffic_deduplicates_without_skew(spark, padded_dir):
    daily_rows = run_and_assert_no_skew(spark, "calendar_traffic", padded_dir)
    assert [row.n_arrivals for row in daily_rows if row.n_arrivals] == [N_ROWS]


@pytest.mark.parametrize(
    ("job", "count"),
    [("overstay_rates", "n_due"), ("citizenship_by_residence", "n_arrivals")],
)
def test_reports_on_raw_columns_deduplicate_without_skew(spark, tmp_path, job, count):
    rows = [
        arrival(n, i94cit=102, dtaddto="07012016", occup=padding(n))
        for n in range(N_ROWS)
    ]
    data_dir = write_with_duplicates(
        write_raw_folder(tmp_path), schemas.ARRIVALS_RAW, rows
    )
    assert [row[count] for row in run_and_assert_no_skew(spark, job, data_dir)] == [
        N_ROWS
    ]


def test_data_dictionary_deduplicates_all_large_tables_without_skew(spark, tmp_path):
    data_dir = write_raw_folder(tmp_path)
    texts = [*map(padding, range(N_ROWS))]
    arrivals = [arrival(n, occup=text) for n, text in enumerate(texts)]
    airports = [
        {"ident": text[:12], "iso_country": "US", "gps_code": text} for text in texts
    ]
    cities = [
        {"city": text[:12], "state": text, "median_age": "30.5"} for text in texts
    ]
    write_with_duplicates(data_dir, schemas.ARRIVALS_RAW, arrivals)
    write_with_duplicates(data_dir, schemas.AIRPORTS_RAW, airports)
    write_with_duplicates(data_dir, schemas.DEMOGRAPHICS_RAW, cities)
    columns = run_and_assert_no_skew(spark, "describe_lake_columns", data_dir)
    row_counts = {column.table_name: column.n_rows for column in columns}
    assert [row_counts[name] for name in ("arrivals", "airport", "demographics")] == [
        N_ROWS
    ] * 3


def test_monthly_growth_deduplicates_without_skew(spark, padded_dir):
    monthly_rows = run_and_assert_no_skew(spark, "origin_monthly_growth", padded_dir)
    assert [(row.residency, row.n_arrivals) for row in monthly_rows] == [(101, N_ROWS)]


def test_monthly_growth_avoids_skew_with_aqe_coalescing(merging_session, padded_dir):
    monthly_rows = run_and_assert_no_skew(
        merging_session, "origin_monthly_growth", padded_dir
    )
    assert [(row.residency, row.n_arrivals) for row in monthly_rows] == [(101, N_ROWS)]


def test_preview_deduplicates_without_skew(spark, padded_dir):
    preview = run_and_assert_no_skew(spark, "preview_arrivals", padded_dir)
    assert [row.immi_id for row in preview] == [0, 1, 2, 3, 4]


def test_preview_avoids_skew_with_aqe_coalescing(merging_session, padded_dir):
    preview = run_and_assert_no_skew(merging_session, "preview_arrivals", padded_dir)
    assert [row.immi_id for row in preview] == [0, 1, 2, 3, 4]


def test_preview_shuffles_only_top_n_candidates(spark, padded_dir):
    with stages_run(spark) as stages:
        preview = JOBS["preview_arrivals"](spark, padded_dir).collect()
    assert [row.immi_id for row in preview] == [0, 1, 2, 3, 4]
    assert sum(stage.shuffleWriteRecords() for stage in stages) <= MAX_ROWS_PER_TASK


@pytest.mark.parametrize("immi_id", [7, None])
def test_preview_avoids_skew_when_all_ids_are_equal(merging_session, tmp_path, immi_id):
    rows = [arrival(immi_id, i94res=n, occup=padding(n)) for n in range(N_ROWS)]
    data_dir = write_with_duplicates(
        write_raw_folder(tmp_path), schemas.ARRIVALS_RAW, rows
    )
    preview = run_and_assert_no_skew(merging_session, "preview_arrivals", data_dir)
    assert [(row.immi_id, row.residency) for row in preview] == [
        (immi_id, n) for n in range(5)
    ]


@pytest.mark.parametrize("limit", [0, 1, 2, 5, 43, 44, 100])
def test_preview_keeps_distinct_versions_and_drops_duplicates(spark, tmp_path, limit):
    expected = [
        (-3, 101),
        (0, 101),
        (0, 102),
        (0, None),
        *((n, 101) for n in range(1, 40)),
    ]
    expected += [(None, 101), (None, None)]
    duplicates = [(-3, 101)] * 50 + [(0.5, 101), (NAN, 101)]
    rows = [
        arrival(cicid, i94res=country)
        for cicid, country in reversed(duplicates + expected)
    ]
    preview_df = JOBS["preview_arrivals"](
        spark, write_raw_folder(tmp_path, arrivals_raw=rows), limit
    )
    assert [(row.immi_id, row.residency) for row in preview_df.collect()] == expected[
        :limit
    ]


def test_export_deduplicates_without_skew(spark, padded_dir):
    manifests = run_and_assert_no_skew(spark, "stage_warehouse_files", padded_dir)
    assert [row.n_rows for row in manifests if row.table_name == "arrivals"] == [N_ROWS]
