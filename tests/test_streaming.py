"""Each stream receives two input files and is interrupted while processing the second."""

import os
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from landfall.plans.dashboard import refresh_daily_dashboard
from landfall.plans.deliveries import get_null_key_quarantine
from landfall.sources.labels import LABEL_SCHEMA
from landfall.sources.schemas import ARRIVALS_FEED, ARRIVALS_RAW
from landfall.streaming import extracts, feed, runner
from tests.comparison import assert_rows
from tests.faults import SimulatedCrash
from tests.raw_data import (
    NAN,
    arrival,
    create_arrow_table,
    to_sas_date,
    create_df,
    make_feed_row,
    write_raw_folder,
)

APRIL_15 = date(2016, 4, 15)
APRIL_25 = date(2016, 4, 25)
DEPARTURE_UPDATE = {"depdate": to_sas_date("2016-04-25")}


@pytest.fixture
def labels(spark):
    entries = [
        ("country", "101", "ÅSLAND", "valid"),
        ("state", "AA", "ALPHA STATE", "valid"),
    ]
    return create_df(spark, LABEL_SCHEMA, entries)


@pytest.fixture
def deliver(spark, tmp_path):
    """Run a job on two files, replaying the second batch after a crash between write and commit."""
    landing_dir = tmp_path / "landing"
    lake_path = str(tmp_path / "lake")
    landing_dir.mkdir()

    def crash_after_write(stream_df, sink, *args) -> None:
        def failing_sink(batch_df, batch_id) -> None:
            sink(batch_df, batch_id)
            raise SimulatedCrash("stopped by the test")

        runner.catch_up(stream_df, failing_sink, *args)

    def run(job, source, first_batch: list[dict], second_batch: list[dict]):
        pq.write_table(
            create_arrow_table(source.schema, first_batch),
            landing_dir / "first.parquet",
        )
        job(spark, str(landing_dir), lake_path)
        pq.write_table(
            create_arrow_table(source.schema, second_batch),
            landing_dir / "second.parquet",
        )
        # A copied file may keep a modification time far older than those of files already processed.
        os.utime(landing_dir / "second.parquet", (1e9, 1e9))
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="by the test"
        ):
            for module in (extracts, feed):
                patch.setattr(module, "catch_up", crash_after_write)
            job(spark, str(landing_dir), lake_path)
        return job(spark, str(landing_dir), lake_path)

    return run


def test_load_arrivals_writes_each_row_exactly_once(deliver):
    first_batch = [arrival(1), arrival(1), arrival(None, arrdate=None, i94addr="")]
    second_batch = [
        arrival(1.5, matflag="M"),
        arrival(1, i94addr="07"),
        first_batch[2] | {"cicid": NAN},
    ]
    arrivals_df = deliver(
        extracts.load_arrivals, ARRIVALS_RAW, first_batch, second_batch
    )
    assert_rows(
        arrivals_df.select("immi_id", "arrival_state"),
        [(1, "AA"), (1, "07"), (None, None)],
    )


def test_weekly_counts_include_late_rows_and_exclude_duplicates(deliver, labels):
    first_batch = [
        arrival(1),
        arrival(2, i94res=None),
        arrival(3, arrdate=to_sas_date("2022-01-01")),
    ]
    second_batch = [
        arrival(1),
        arrival(4, i94res=NAN),
        arrival(5, arrdate=0),
        arrival(6, arrdate=None),
    ]
    job = partial(extracts.count_weekly_origins, labels=labels)
    monday = date(2016, 4, 11)
    last_monday = date(2021, 12, 27)
    assert_rows(
        deliver(job, ARRIVALS_RAW, first_batch, second_batch),
        [
            (monday, 101, "ÅSLAND", 1),
            (monday, None, None, 2),
            (last_monday, 101, "ÅSLAND", 1),
        ],
    )


def test_upsert_never_overwrites_newer_message_with_older(spark, deliver, tmp_path):
    first_batch = [
        make_feed_row(5, 1, gender="F"),
        make_feed_row(6, 2, gender="M"),
        make_feed_row(7, None),
    ]
    second_batch = [
        make_feed_row(4, 1, gender="X"),
        make_feed_row(8, 2, arrdate=None),
        first_batch[2],
        make_feed_row(9, NAN),
    ]
    arrivals_df = deliver(
        feed.upsert_arrivals, ARRIVALS_FEED, first_batch, second_batch
    )
    assert_rows(
        arrivals_df.select("immi_id", "gender", "feed_seq"), [(1, "F", 5), (2, None, 8)]
    )
    quarantined_df = get_null_key_quarantine(spark, str(tmp_path / "lake")).read()
    assert_rows(quarantined_df.select("feed_seq"), [(7,), (9,)])


def test_correction_removes_count_for_previous_day_and_port(deliver):
    first_batch = [
        make_feed_row(5, 1, i94port="OLD", arrdate=None),
        make_feed_row(6, 2),
    ]
    second_batch = [
        make_feed_row(7, 1, **DEPARTURE_UPDATE),
        make_feed_row(4, 2, i94port="BBB"),
        first_batch[1],
        make_feed_row(8, None),
    ]
    counts_df = deliver(
        feed.count_daily_ports, ARRIVALS_FEED, first_batch, second_batch
    )
    assert_rows(counts_df, [(APRIL_15, "AAA", 2, 1)])


@pytest.mark.parametrize("stream_first", [True, False])
def test_stream_and_batch_give_the_same_counts_in_either_order(
    spark, tmp_path, stream_first
):
    extract_rows = [arrival(1), arrival(1, i94port="OLD"), arrival(2), arrival(None)]
    feed_rows = [
        make_feed_row(5, 1, i94port="BBB", **DEPARTURE_UPDATE),
        make_feed_row(6, 3),
    ]
    raw = write_raw_folder(
        tmp_path / "raw", arrivals_raw=extract_rows, arrivals_feed=feed_rows
    )
    landing_dir = tmp_path / "landing"
    lake_path = str(tmp_path / "lake")
    landing_dir.mkdir()
    pq.write_table(
        create_arrow_table(ARRIVALS_FEED.schema, feed_rows),
        landing_dir / "feed.parquet",
    )

    streaming_job = partial(feed.count_daily_ports, spark, str(landing_dir), lake_path)
    batch_job = partial(refresh_daily_dashboard, spark, raw, lake_path)
    first_job, second_job = (
        (streaming_job, batch_job) if stream_first else (batch_job, streaming_job)
    )
    first_job()
    for job in (second_job, batch_job):
        assert_rows(
            job().drop("n_before"), [(APRIL_15, "AAA", 3, 0), (APRIL_15, "BBB", 1, 1)]
        )


def test_replays_are_counted_but_excluded_from_error_counts(deliver, labels):
    invalid_row = make_feed_row(1, None, arrdate=NAN, i94addr="aa", dtadfile="20161230")
    late_evening_fields = {
        "received_at": datetime(2016, 12, 31, 23, 59),
        "dtadfile": "20161230",
    }
    first_batch = [invalid_row, invalid_row]
    second_batch = [
        invalid_row,
        make_feed_row(2, 1, i94addr=None) | late_evening_fields,
    ]
    assert_rows(
        deliver(
            partial(feed.monitor_feed, labels=labels),
            ARRIVALS_FEED,
            first_batch,
            second_batch,
        ),
        [(date(2017, 1, 1), 1, 2, 1, 1, 1, 1), (date(2016, 12, 31), 1, 0, 0, 0, 0, 0)],
    )


def test_arrivals_and_departures_match_across_batches_in_either_order(deliver):
    first_batch = [
        make_feed_row(1, 1),
        make_feed_row(9, 2, arrdate=None, **DEPARTURE_UPDATE),
        make_feed_row(3, 3),
    ]
    second_batch = [
        make_feed_row(4, 1, **DEPARTURE_UPDATE),
        make_feed_row(2, 2),
        make_feed_row(5, 4, **DEPARTURE_UPDATE),
        first_batch[2],
    ]
    assert_rows(
        deliver(feed.match_departures, ARRIVALS_FEED, first_batch, second_batch),
        [
            (1, "matched", APRIL_15, APRIL_25, 10),
            (2, "matched", APRIL_15, APRIL_25, 10),
            (3, "open", APRIL_15, None, None),
            (4, "departure_only", None, APRIL_25, None),
        ],
    )


def test_empty_landing_directory_returns_no_rows_and_preserves_spark_config(
    spark, tmp_path
):
    assert feed.match_departures(
        spark, str(tmp_path), str(tmp_path) + "-lake"
    ).isEmpty()
    assert all(spark.conf.get(key, None) is None for key in runner.STATE_DEFAULTS)
